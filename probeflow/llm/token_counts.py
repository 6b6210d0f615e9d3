"""Token counts of texts through a cache of digests.

Counting tokens is slow and corpora change little between releases, so counts
are stored in a table keyed by two digests: that of the tokenizer (its file and
the version of the library that runs it) and that of the text as the tokenizer's
own normaliser leaves it. A corpus is first reduced to digests; only contents
that the table lacks are encoded, one text of each, and appended. The counts are
then read from the table.

Most texts are told at the scan, where two filters of fixed size hold the contents
that are missing and those that are stored or occur more than once: a text that is
only in the first is encoded on the spot. Only texts in both are moved, to be
joined exactly and encoded once.

Another tokenizer file has another digest, so its counts never mix with these.
The table only ever grows, and rows that two jobs append at once agree, so it may
be shared and a failed job simply run again.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib.metadata import version

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.llm.hashing import bounded_batches, utf8_buffer
from probeflow.session import shared_work_dir
from probeflow.sources.shared import stage_table
from probeflow.sources.tables import is_dir

TOKENIZER_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
PART_CHARS = 1 << 20  # a longer text is encoded in parts where that gives the same tokens

FILTER_BITS = 1 << 26
_PART_BITS = 1 << 15  # of the bitmaps that Spark builds

STORED = "content binary, n_tokens long, tokenizer string"

_SCANNED = pa.schema([("content", pa.binary()), ("n_tokens", pa.int64()), ("text", pa.string())])

_SINGLE_SPACE = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


@dataclass(frozen=True)
class TokenizerModel:
    """A tokenizer file's content, as it travels to the tasks."""

    library: str
    content: bytes

    @staticmethod
    def load(path: str) -> "TokenizerModel":
        """Read ``path``: a ``.model`` file is sentencepiece's, a ``.json`` file tokenizers'."""
        libraries = {".model": "sentencepiece", ".json": "tokenizers"}
        library = libraries.get(os.path.splitext(path)[1])
        if library is None:
            raise ValueError(f"a tokenizer file ends in .model or .json: {path!r}")
        with open(path, "rb") as file:
            return TokenizerModel(library, file.read())

    @property
    def digest(self) -> str:
        """Names this tokenizer in the table: changes with the file and with the library's version."""
        return hashlib.sha256(f"{self.library} {version(self.library)}\n".encode() + self.content).hexdigest()

    def open(self) -> tuple[Callable[[str], str], Callable[[str], int]]:
        """Functions giving a text's normalised form and its number of tokens."""
        if self.library == "sentencepiece":
            return _open_sentencepiece(self.content)
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.content.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # special strings are found before this library normalises, so the text itself is the content
        return str, lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def _open_sentencepiece(content: bytes) -> tuple[Callable[[str], str], Callable[[str], int]]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    pieces = (model.id_to_piece(at) for at in range(model.get_piece_size()))
    # no token goes on past the end of a word, and each word begins as a text does
    parts = model.normalize("x") == "▁x" and not any("▁" in piece.lstrip("▁") for piece in pieces)

    def count(text: str) -> int:
        if len(text) <= PART_CHARS or not parts:
            return len(model.encode(text))
        total, start = 0, 0
        while start < len(text):
            cut = _SINGLE_SPACE.search(text, start + PART_CHARS)
            end = cut.start() if cut else len(text)
            total += len(model.encode(text[start:end]))
            start = end + 1
        return total

    return model.normalize, count


def _digest(normalized: str) -> bytes:
    return hashlib.sha256(normalized.encode()).digest()


def _contents(model: TokenizerModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalize, _ = model.open()
        for batch in bounded_batches(batches):
            sizes = utf8_buffer(batch.column(1))[1]
            digests = [_digest(normalize(text.as_py() or "")) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes[1:] - sizes[:-1]), pa.array(digests, pa.binary())], names=["doc_id", "n_bytes", "content"]
            )

    return run


def _filter(contents: DataFrame) -> np.ndarray:
    """A bit for each of :data:`FILTER_BITS` places, set where one of ``contents`` falls."""
    place = F.conv(F.hex(F.substring("content", 1, 4)), 16, 10).cast("long") % FILTER_BITS + 1
    parts = contents.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros((FILTER_BITS // _PART_BITS, _PART_BITS // 8), dtype=np.uint8)
    for part, bits in zip(*parts.toArrow().to_pydict().values(), strict=True):
        found[part - 1] = np.frombuffer(bits, dtype=np.uint8)
    return found.reshape(-1)


def _holds(places: np.ndarray, digest: bytes) -> bool:
    place = int.from_bytes(digest[:4]) % FILTER_BITS
    return bool(places[place >> 3] >> (place & 7) & 1)


def _scanned(model: TokenizerModel, missing: np.ndarray, shared: np.ndarray):
    """Counts of texts that surely are the only ones of a missing content, and the texts still to be joined."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalize, count = model.open()
        for batch in bounded_batches(batches):
            texts = {_digest(normalize(text)): text for text in (value.as_py() or "" for value in batch.column(1))}
            rows = [
                (digest, None, text) if _holds(shared, digest) else (digest, count(text), None)
                for digest, text in texts.items() if _holds(missing, digest)
            ]
            yield pa.RecordBatch.from_pylist([dict(zip(_SCANNED.names, row, strict=True)) for row in rows], _SCANNED)

    return run


def _encoded(model: TokenizerModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, count = model.open()
        for batch in bounded_batches(batches):
            counts = pa.array([count(text.as_py()) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], names=["content", "n_tokens"])

    return run


def stored_counts(spark: SparkSession, table: str, tokenizer: str) -> DataFrame:
    """The counts that folder ``table`` holds for the tokenizer of digest ``tokenizer``: ``content``, ``n_tokens``."""
    if not is_dir(spark, table):
        return spark.createDataFrame([], STORED).select("content", "n_tokens")
    return spark.read.schema(STORED).parquet(table).where(F.col("tokenizer") == tokenizer).select("content", "n_tokens")


def token_counts(docs: DataFrame, tokenizer_path: str, table: str) -> DataFrame:
    """Number of tokens of every text of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``table`` is
    the folder of stored counts, made if it is not there; contents it lacks are
    encoded and appended. Texts are tokenized without begin, end or other added
    tokens, and never cut short.

    One row per row of ``docs``: a null text counts as an empty one, null and
    repeated ids keep their rows.
    """
    spark = docs.sparkSession
    model = TokenizerModel.load(tokenizer_path)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    contents = stage_table(texts.mapInArrow(_contents(model), "doc_id long, n_bytes long, content binary"), "contents")
    distinct = stage_table(
        contents.groupBy("content").agg(F.count("*").alias("texts"))
        .join(stored_counts(spark, table, model.digest).select("content", F.lit(True).alias("stored")).distinct(), "content", "left"),
        "contents",
    )
    missing = distinct.where("stored is null")
    filters = _filter(missing), _filter(distinct.where("stored or texts > 1"))
    scanned = stage_table(texts.mapInArrow(_scanned(model, *filters), "content binary, n_tokens long, text string"), "contents")
    joined = scanned.where("n_tokens is null").groupBy("content").agg(F.first("text").alias("text")).join(missing.select("content"), "content", "left_semi")
    counted = scanned.where("n_tokens is not null").select("content", "n_tokens").union(joined.mapInArrow(_encoded(model), "content binary, n_tokens long"))
    counted.withColumn("tokenizer", F.lit(model.digest)).write.mode("append").partitionBy("tokenizer").parquet(table)
    known = stored_counts(spark, table, model.digest).groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))
    # a table of its own, so that Spark can split the join where many texts are equal
    counts = stage_table(distinct.join(known, "content").select("content", "n_tokens"), "contents")
    return contents.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")


def documents_token_counts(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Tokens of each of ``documents``, and whether they are more than :data:`TOKEN_LIMIT`.

    ``table`` is the folder of stored counts; by default a new one in the shared work folder.
    """
    table = table or f"{shared_work_dir(spark)}/token-counts/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), table)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
