"""Pack tokenised documents into sequences of fixed capacity, best fit over counts.

Documents become pieces of at most ``capacity`` tokens; only longer ones are
cut. The packing is planned from the histogram of piece lengths alone (at most
``capacity`` counts): best fit places whole groups of equally long pieces into
groups of equally free sequences, so planning takes the same time for a
thousand pieces or a trillion. Each piece then takes the slot planned for its
rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.llm.running import parts_for, running_total
from probeflow.sources.shared import stage_table

CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_PIECES = 600_000
CACHED_CHARS = 40  # longer words hardly repeat
TEXT_SLICE = 2 << 20

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLAN_SCHEMA = "length long, first_rank long, pieces long, first_sequence long, offset long"

# Words of these characters need no normaliser: lower case is all it would do.
_PLAIN = re.compile("[\n -~¡-¬®-ɏ]*+")
# the tokenizer's own split pattern, for such words in lower case
_LETTERS, _DIGITS = "a-zªµºß-öø-ʯⱥⱦ", "0-9²³¹¼½¾"
_SPLIT = re.compile(f"[{_LETTERS}]++|'(?:[stmd]|re|ve|ll)|[{_DIGITS}]|[^{_LETTERS}{_DIGITS}]++")


def _is_plain(text: str) -> bool:
    return _PLAIN.fullmatch(text) is not None and "<|" not in text


def _byte_letters() -> list[str]:
    """Byte-level BPE alphabet: printable Latin-1 stands for itself, the rest follows from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in plain]
    return [chr(byte if byte in plain else 256 + others.index(byte)) for byte in range(256)]


class WordTokens(dict):
    """Token ids of words, as bytes, looked up or tokenised on first sight.

    The tokenizer never merges across white space, so a text's ids are those of
    its words in a row. Most words of a corpus repeat, so the words of many texts
    are first reduced to the distinct ones. Of these, only the pieces that the
    tokenizer splits words into are kept for later texts: the same few, with other
    capitals and punctuation, make up most new words. The table is emptied when it
    is full; that changes the speed only.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()

    def __missing__(self, word: str) -> bytes:
        if _is_plain(word):
            lower = word.lower()
            pieces = [lower] if lower.isalpha() else _SPLIT.findall(lower)
            if pieces != [word]:
                return b"".join([self[piece] for piece in pieces])
            letters = word if word.isascii() else "".join([self.letters[byte] for byte in word.encode()])
            ids = [token.id for token in self.model.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        found = array("I", ids).tobytes()
        if len(word) <= CACHED_CHARS:
            self[word] = found
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text ended by id 0, and the texts' bounds."""
        if len(self) > CACHED_PIECES:
            self.clear()
        # in lower case, fewer words are distinct
        spaced = [(text.lower() if _is_plain(text) else text).replace("\n", " ") for text in texts]
        words = pc.split_pattern(pa.array(spaced, pa.large_string()), " ")
        distinct = words.flatten().dictionary_encode()
        found = [self[word] for word in distinct.dictionary.to_numpy(zero_copy_only=False).tolist()]
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        starts, place = np.cumsum(lengths) - lengths, distinct.indices.to_numpy()
        sizes = lengths[place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(starts[place] - ends[:-1], sizes) + np.arange(ends[-1])
        ids, bounds = np.frombuffer(b"".join(found), dtype=np.uint32)[source], ends[words.offsets.to_numpy()]
        return np.insert(ids, bounds[1:], 0), bounds + np.arange(len(bounds))


def _tokenize(path: str, capacity: int):
    def slices(batch: pa.RecordBatch) -> Iterator[tuple[list[int | None], list[str]]]:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size > TEXT_SLICE:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(path)
        for batch in batches:
            for doc_ids, texts in slices(batch):
                tokens, bounds = words.encode(texts)
                rows = []
                for doc_id, low, high in zip(doc_ids, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    for piece, start in enumerate(range(low, high, capacity)):
                        end = min(start + capacity, high)
                        rows.append((doc_id, piece, start - low, end - start, tokens[start:end].astype("<u4").tobytes()))
                columns = zip(*rows, strict=True)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return run


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, each ended by id 0, in pieces of at most ``capacity``.

    ``docs`` has ``doc_id`` and ``text``. Returns one row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit). A null or empty text is the end id alone.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_tokenize(tokenizer_path, capacity), PIECE_SCHEMA)


def plan_best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Slots for ``counts[length]`` pieces of each length, longest first, each where least room is left.

    Returns (length, first rank, pieces, first sequence, offset): the pieces of
    that length with consecutive ranks from ``first rank`` go to consecutive
    sequences, at ``offset`` in each.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    free: list[int] = []  # amounts of room that some sequences have, ascending
    ranges: dict[int, list[tuple[int, int]]] = {}  # room -> (first sequence, sequences)
    sequences = 0

    def release(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in ranges:
                insort(free, room)
                ranges[room] = []
            ranges[room].append((first, many))

    for length in sorted((n for n, pieces in counts.items() if pieces), reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(free, length)
            if at < len(free):
                room = free[at]
                first, many = ranges[room].pop()
                if not ranges[room]:
                    del ranges[room], free[at]
            else:
                room, first = capacity, sequences
                many = -(-left // (capacity // length))
                sequences += many
            used = min(many, left)
            plan.append((length, rank, used, first, capacity - room))
            release(room - length, first, used)
            release(room, first + used, many - used)
            rank, left = rank + used, left - used
    return plan


def pack_best_fit(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    ``pieces`` has ``length`` (1 to ``capacity``) and any other columns, except
    ``sequence_id`` and ``offset``. Sequences fill from offset 0 without gaps.
    Equal rows are pieces of their own. The pieces are written once to the
    shared folder, so their ranks are the same in every stage that reads them.
    """
    spark = pieces.sparkSession
    placed = stage_table(pieces.withColumn("_place", F.monotonically_increasing_id()), "pieces")
    counts = {row["length"]: row["count"] for row in placed.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_best_fit(counts, capacity), _PLAN_SCHEMA)
    parts = parts_for(max(counts.values(), default=0))
    spread = placed.withColumn("_spread", F.xxhash64("_place"))
    ranked = running_total(spread, ["length"], F.pmod("_spread", F.lit(parts)), ["_place"], F.lit(1), "_rank")
    # the plan's size depends on the capacity only
    slots = F.broadcast(plan.withColumnRenamed("length", "_length"))
    fits = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("first_rank") + F.col("pieces"))
    return ranked.join(slots, fits).select(
        *[F.col(f"`{c}`") for c in pieces.columns],
        (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"),
        "offset",
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of ``documents`` stands in the packed sequences, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenized_pieces(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return pack_best_fit(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
