"""Training examples from conversations: one per assistant turn, with all turns before it as context.

Only the reply of an example is trainable; its characters are given as the
example's loss span. Turns are written as ``<s>role``, a line break, the text
and ``</s>``. Control strings inside roles and texts are escaped with a
backslash, so no text can open or close a turn, and the conversation can be
read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.sources.shared import stage_table

OPEN, CLOSE = "<s>", "</s>"
TRAINED_ROLE = "assistant"
# strings with a meaning in this or other common chat templates
CONTROL = re.compile(r"\\|(?=</?s>|\[/?INST\]|<</?SYS>>)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
BATCH_CHARS = 8 << 20

_EXAMPLES = "conv_id long, example int, text string, loss_start int, loss_end int, last boolean"
_READ = "conv_id long, example int, n_turns long, turns_sha256 string, loss string, chars long"


def escape(text: str) -> str:
    """Put a backslash before every backslash and control string."""
    return CONTROL.sub(lambda found: "\\" + found.group(), text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as written, and where its text starts and ends."""
    # a line break would end the role, so it is spelled \n there
    head = OPEN + escape(role).replace("\n", "\\n") + "\n"
    body = escape(text)
    return head + body + CLOSE, len(head), len(head) + len(body)


def _end_of_turn(text: str, start: int) -> int:
    """Where the first closing mark from ``start`` on stands that no backslash escapes."""
    end = text.find(CLOSE, start)
    while end >= 0:
        before = end
        while before > start and text[before - 1] == "\\":
            before -= 1
        if (end - before) % 2 == 0:
            return end
        end = text.find(CLOSE, end + 1)
    raise ValueError("a turn is not closed")


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Roles and texts of a formatted example, one by one."""
    start = 0
    while start < len(text):
        body = text.index("\n", start) + 1
        end = _end_of_turn(text, body)
        role = _ESCAPED.sub(lambda found: "\n" if found[1] == "n" else found[1], text[start + len(OPEN) : body - 1])
        yield role, unescape(text[body:end])
        start = end + len(CLOSE)


def examples_of(turns: list[tuple[str, str]]) -> Iterator[tuple[str, int | None, int | None]]:
    """Each example's text and loss span.

    Turns after the last reply have none to lead to; they end one more example,
    without a loss span, so that no turn is lost.
    """
    context, open_ = "", False
    for role, text in turns:
        written, start, end = format_turn(role, text)
        before, context = len(context), context + written
        open_ = role != TRAINED_ROLE
        if not open_:
            yield context, before + start, before + end
    if open_:
        yield context, None, None


def _batched(rows: Iterator[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded text size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text] or "") + 100
        if size > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.bool_()]
    schema = pa.schema(list(zip(["conv_id", "example", "text", "loss_start", "loss_end", "last"], kinds, strict=True)))

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for conv_id, turns in zip(batch.column(0), batch.column(1), strict=True):
                turns = [(turn["role"] or "", turn["text"] or "") for turn in turns.as_py()]
                number, before = 0, None
                for example in examples_of(turns):
                    if before:
                        yield (conv_id.as_py(), number - 1, *before, False)
                    number, before = number + 1, example
                yield (conv_id.as_py(), number - 1, *before, True)

    return _batched(rows(), schema, 2)


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """One training example per assistant turn of every conversation.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Returns ``conv_id``, ``example`` (from 0), ``text``,
    ``loss_start`` and ``loss_end`` (characters of ``text`` to train on; null if
    none) and ``last`` (true for the example that holds the whole conversation).

    Null roles and texts are empty. Turns with equal or null numbers are ordered
    by role, then text, nulls first; repeated rows are turns of their own. Rows
    with a null ``conv_id`` form one conversation.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(_expand, _EXAMPLES)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    schema = pa.schema(list(zip(["conv_id", "example", "n_turns", "turns_sha256", "loss", "chars"], kinds, strict=True)))

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for values in zip(*batch.columns, strict=True):
                conv_id, example, text, start, end, last = (value.as_py() for value in values)
                turns, digest = 0, hashlib.sha256()
                for role, said in read_turns(text) if last else ():
                    turns += 1
                    for part in (role, "\n", said, "\n"):
                        digest.update(part.encode())
                loss = "" if start is None else unescape(text[start:end])
                yield conv_id, example, turns if last else None, digest.hexdigest() if last else None, loss, len(text)

    return _batched(rows(), schema, 4)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Write the examples of all conversations and sum up what they hold, as read back.

    Per conversation: ``n_turns`` and ``turns_sha256`` (of role, line break,
    text, line break per turn), ``loss_chars`` and ``loss_sha256`` (of all
    trainable text in order) and ``formatted_chars`` (of all its examples).
    """
    written = stage_table(prefix_examples(conversations), "chat-examples")
    read = written.mapInArrow(_read_back, _READ)
    replies = F.concat_ws("", F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda reply: reply["loss"]))
    summed = read.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"), replies.alias("loss"), F.sum("chars").alias("formatted_chars")
    )
    return summed.select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"
    )


def stored_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the training examples of the stored ``conversations``."""
    return conversation_digests(spark.read.parquet(f"{folder}/conversations.parquet"))
