"""Text quality from compressed sizes under two dictionaries.

One zstandard dictionary is built from texts labelled good and one from texts
labelled bad. A text that compresses better with the good dictionary than with
the bad one resembles good text. The difference of the two sizes, per byte of
text, becomes a probability through a logistic curve fitted on labelled texts
that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.llm.hashing import utf8_buffer

SAMPLED_TEXTS = 3000  # labelled texts per class, at most about this many, each read whole
DICTIONARY_BYTES = 16 << 10
BLOCK_BYTES = 512  # texts are compressed in blocks, so that the dictionary counts throughout
LEVEL = 3


class CompressionClassifier:
    """Scores texts by how much better one of two dictionaries compresses them."""

    def __init__(self, good: bytes, bad: bytes, slope: float = 1.0, intercept: float = 0.0) -> None:
        self.good, self.bad, self.slope, self.intercept = good, bad, slope, intercept

    @classmethod
    def fit(cls, texts: list[bytes], labels: list[int], good_share: float = 0.5) -> CompressionClassifier:
        """Dictionaries from the even texts of each class, the curve from the odd ones.

        ``good_share`` is the share of good texts where the scores will be used.
        With texts of one class only, every score is that share.
        """
        share = float(np.clip(good_share, 0.001, 0.999))
        if len(set(labels)) < 2:
            return cls(b"", b"", 0.0, float(np.log(share / (1 - share))))
        by_class = {label: [t for t, own in zip(texts, labels, strict=True) if own == label] for label in (1, 0)}
        model = cls(*(_dictionary(by_class[label][::2]) for label in (1, 0)))
        held = [(text, label) for label in (1, 0) for text in by_class[label][1::2] or by_class[label]]
        difference = model.differences([text for text, _ in held])
        model.slope, model.intercept = _logistic(difference, np.array([label for _, label in held], dtype=float), share)
        return model

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """Size with the bad dictionary less size with the good one, per byte of text."""
        sizes = np.zeros((len(texts), 2))
        for column, content in enumerate((self.good, self.bad)):
            if not content:
                continue
            shared = zstandard.ZstdCompressionDict(content)
            shared.precompute_compress(level=LEVEL)
            compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False).compress
            for row, text in enumerate(texts):
                sizes[row, column] = sum(len(compress(text[at : at + BLOCK_BYTES])) for at in range(0, len(text), BLOCK_BYTES))
        return (sizes[:, 1] - sizes[:, 0]) / np.maximum([len(text) for text in texts], 1)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.intercept, -50, 50)))


def _dictionary(texts: list[bytes]) -> bytes:
    """A dictionary trained on the blocks of ``texts``; too few to train on are the dictionary themselves."""
    blocks = [text[at : at + BLOCK_BYTES] for text in texts for at in range(0, len(text), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:DICTIONARY_BYTES] or b"\n"


def _logistic(x: np.ndarray, y: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and intercept by Newton's method, lightly regularised; class 1 has ``share`` of the weight."""
    scale = x.std() or 1.0
    design = np.stack([x / scale, np.ones_like(x)], axis=1)
    weight = np.where(y > 0, share / max(y.mean(), 1e-9), (1 - share) / max(1 - y.mean(), 1e-9))
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (weight * (p - y)) + 1e-3 * beta
        beta -= np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), gradient)
    return float(beta[0] / scale), float(beta[1])


def label_counts(rows: DataFrame, label: Column) -> dict:
    """How many rows have each non-null label."""
    counted = rows.where(label.isNotNull()).groupBy(label.alias("label")).agg(F.count("*").alias("rows"))
    return {row["label"]: row["rows"] for row in counted.orderBy("label").collect()}


def drawn(label: Column, counts: dict, per_label: int) -> Column:
    """True for about ``per_label`` rows of each label, chosen by a hash of ``doc_id``."""
    share = F.lit(0.0)
    for value, rows in counts.items():
        share = F.when(label == value, min(1.0, per_label / rows)).otherwise(share)
    return label.isNotNull() & (F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 20)) < share * float(1 << 20))


def fit_quality(docs: DataFrame, labels: DataFrame) -> CompressionClassifier:
    """Fit on a bounded sample of ``docs`` labelled 0 or 1 in ``labels.quality``."""
    labels, quality = labels.where("quality in (0, 1)"), F.col("quality")
    counts = label_counts(labels, quality)
    chosen = F.broadcast(labels.where(drawn(quality, counts, SAMPLED_TEXTS)).select("doc_id", "quality"))
    texts = docs.join(chosen, "doc_id").where("length(text) > 0")
    rows = texts.select("doc_id", "text", "quality").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["text"]))
    share = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    return CompressionClassifier.fit([row["text"].encode() for row in rows], [row["quality"] for row in rows], share)


def score_quality(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every row; a null text scores as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8_buffer(batch.column(1))
            view = memoryview(data)
            texts = [view[low:high] for low, high in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(texts))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, learned from three quarters of ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted")
    )
