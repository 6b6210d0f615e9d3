"""SimHash fingerprints of documents, and all pairs within a Hamming radius.

Every term of a text (a word, or two words in a row) votes once, with its weight, on
each bit, for or against by the bits of its hash; the majority sets the
fingerprint. Texts that share most of their terms differ in few bits.

Fingerprints within ``radius`` bits are found through permuted block tables:
cut into ``radius + 1`` blocks, two such fingerprints agree in at least one
block, so a table per block, keyed by that block, holds every pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.llm.hashing import distinct_per_text, mix, shingle_hashes, word_hashes
from probeflow.sources.shared import stage_table

BITS = 128
WORD_WEIGHT, PAIR_WEIGHT = 1, 2
TERMS_AT_ONCE = 1 << 16
PART_CHARS = 12 << 20  # of text that one task orders and edits


def _votes(terms: np.ndarray, bounds: np.ndarray, weight: int) -> np.ndarray:
    """For each text and bit, the weight of the terms that set it less that of the others."""
    votes = np.zeros((len(bounds) - 1, BITS), dtype=np.int64)
    for low in range(0, len(terms), TERMS_AT_ONCE):
        part = terms[low : low + TERMS_AT_ONCE]
        words = np.stack([mix(part ^ np.uint64(salt + 1)) for salt in range(BITS // 64)], axis=1)
        bits = np.unpackbits(words.view(np.uint8), axis=1)
        own = np.clip(bounds, low, low + len(part)) - low
        some = np.flatnonzero(np.diff(own))
        votes[some] += 2 * np.add.reduceat(bits, own[some], axis=0, dtype=np.int32) - np.diff(own)[some, None]
    return votes * weight


def simhash(texts: pa.Array) -> np.ndarray:
    """Fingerprints as rows of bytes. Case of A-Z and spacing do not count; no words: all bits zero."""
    words, bounds = word_hashes(texts)
    pairs = shingle_hashes(words, bounds, 2)
    votes = _votes(*distinct_per_text(words, bounds), WORD_WEIGHT) + _votes(*distinct_per_text(*pairs), PAIR_WEIGHT)
    return np.packbits(votes > 0, axis=1)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of equal bits, row by row."""
    return 1 - np.unpackbits(one ^ other, axis=1).mean(axis=1)


def _hex(prints: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in prints], pa.string())


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hexadecimal) of every row of ``docs``; a null text is an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), _hex(simhash(batch.column(1)))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint string")


def pairs_within(prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of different fingerprints at most ``radius`` bits apart.

    ``prints`` has ``fingerprint``, as :func:`fingerprint_documents` gives it;
    rows that share one are one entry here. Returns ``fingerprint``, ``other``
    (the greater of the two) and ``distance``. Null fingerprints are left out.
    """
    edges = [BITS * block // (radius + 1) for block in range(radius + 2)]
    halves = F.array(*[F.conv(F.substring("fingerprint", at, 8), 16, 10).cast("long") for at in range(1, BITS // 4, 8)])

    def block(first: int, last: int):
        """Bits ``first`` to ``last`` as text: the whole hexadecimal digits between them."""
        return F.substring("fingerprint", -(-first // 4) + 1, last // 4 - -(-first // 4))

    blocks = F.array(*[F.concat(F.lit(f"{place}:"), block(*span)) for place, span in enumerate(zip(edges, edges[1:], strict=False))])
    distinct = prints.where("fingerprint is not null").select("fingerprint").distinct()
    table = distinct.select("fingerprint", halves.alias("parts"), F.explode(blocks).alias("block"))
    other = table.select(F.col("fingerprint").alias("other"), F.col("parts").alias("other_parts"), "block")
    apart = F.aggregate(F.zip_with("parts", "other_parts", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, bits: total + bits)
    pairs = table.join(other, "block").where("fingerprint < other").withColumn("distance", apart)
    return pairs.where(F.col("distance") <= radius).select("fingerprint", "other", "distance").distinct()


def with_near_prints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """``prints`` with ``near_prints``: how many other fingerprints of the table are at most ``radius`` bits away.

    Rows that share a fingerprint have the same count, and do not count each other.
    """
    pairs = pairs_within(prints, radius).select(F.explode(F.array("fingerprint", "other")).alias("fingerprint"))
    counts = pairs.groupBy("fingerprint").agg(F.count("*").alias("near_prints"))
    return prints.join(counts, "fingerprint", "left").select(*prints.columns, F.coalesce("near_prints", F.lit(0)).alias("near_prints"))


def with_edited_texts(docs: DataFrame) -> DataFrame:
    """Compare each document with a copy whose last quarter comes from the next document.

    ``docs`` has ``doc_id`` and ``text``. The last quarter of a text's
    characters (rounded down) is replaced by as many from the start of the next
    text by ``doc_id`` (all of it, if shorter); the first follows the last.
    Returns, per row: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (likeness to the edited and to the next text). A null text is empty; rows
    with a null id come first; rows that share an id are ordered by their text.

    Texts are range-partitioned by id, so neighbours meet without a join; only
    the first text of each part is sent to the part before it as well.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("at"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // PART_CHARS) + 1
    cuts = rows.select(F.col("at").cast("double").alias("at")).approxQuantile("at", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    bucketed = rows.withColumn("_at", F.col("at").cast("double"))
    if len(splits) > 2:
        bucketed = Bucketizer(splits=splits, inputCol="_at", outputCol="_part").transform(bucketed).withColumn("part", F.col("_part").cast("int"))
    else:
        bucketed = bucketed.withColumn("part", F.lit(0))
    order = F.xxhash64("text")
    bucketed = bucketed.select("doc_id", "at", "text", "part", order.alias("tie"))
    firsts = stage_table(bucketed.groupBy("part").agg(F.min(F.struct("at", "tie")).alias("first")), "first-texts").orderBy("part").collect()
    if not firsts:
        return docs.sparkSession.createDataFrame([], _EDITED)
    before = [firsts[-1]["part"], *[row["part"] for row in firsts[:-1]]]
    # one row per part
    heads = F.broadcast(docs.sparkSession.createDataFrame([(row["part"], *row["first"], to) for row, to in zip(firsts, before, strict=True)], "part int, at long, tie long, to int"))
    guests = bucketed.join(heads, ["part", "at", "tie"]).dropDuplicates(["to"]).select("doc_id", "at", "text", F.col("to").alias("part"), "tie", F.lit(1).alias("guest"))
    placed = bucketed.withColumn("guest", F.lit(0)).union(guests)
    dealt = placed.repartitionById(len(splits) - 1, F.col("part")).sortWithinPartitions("part", "guest", "at", "tie")
    return dealt.select("doc_id", "text", "guest").mapInArrow(_edit, _EDITED)


_EDITED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit each text with the start of the one after it; the part's guest comes last and is only read."""
    ids, texts = [], []
    for batch in batches:
        ids += batch.column(0).to_pylist()
        texts += batch.column(1).to_pylist()
        for low in range(0, len(texts) - 1, 1024):
            yield _edited(ids[low : low + 1024], texts[low : low + 1025])
        ids, texts = ids[-1:], texts[-1:]


def _edited(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
    """Results of all texts but the last, which only follows."""
    own = texts[:-1]
    edited = [text[: len(text) - len(text) // 4] + after[: len(text) // 4] for text, after in zip(own, texts[1:], strict=True)]
    prints, changed = simhash(pa.array(texts, pa.string())), simhash(pa.array(edited, pa.string()))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids[: len(own)], pa.int64()),
            pa.array([len(text) for text in own], pa.int64()),
            pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
            _hex(prints[:-1]),
            _hex(changed),
            pa.array(likeness(prints[:-1], changed)),
            pa.array(likeness(prints[:-1], prints[1:])),
        ],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )


def documents_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited copies, and how many others are near each."""
    return with_near_prints(stage_table(with_edited_texts(spark.read.parquet(f"{folder}/documents.parquet")), "fingerprints"))
