"""Ranked lexical search: the best-matching documents of each item, exactly.

A document's impact vector holds, for each of its terms, how much one unit of that
term's weight adds to a score; an item's vector holds its terms' weights; the
score is their inner product. Instead of scoring every document for every item:

1. *Length order.* Impact vectors are stored with their length, longest first in
   each file, so each batch read is a bucket of vectors of similar length.
2. *Buckets.* A score is at most the product of both lengths (Cauchy-Schwarz). Once
   an item has enough documents, buckets whose longest vector cannot reach its
   worst one are passed over; vectors too short for every item are not even read.
3. *Coordinates.* Within a bucket, an item's heaviest terms are added up first.
   What the other terms can add is bounded by the lengths that are left, which
   rules out nearly all documents.
4. *Rescoring.* The survivors are scored in integers.

The longest vectors of the corpus are searched first; every task then starts from
the scores they reach.

Terms are compared by 64-bit hashes; among ten billion different terms, one that
passes for a term of ten thousand items is expected once in a million runs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.llm.hashing import bounded_batches, word_hashes
from probeflow.sources.shared import stage_table

ITEM_TERMS = 2_000_000  # items are searched in blocks of about so many terms
LONGEST = 4096  # vectors searched first
HEAVIEST = 12  # of an item's terms, added up before the others

_SEPARATORS = np.ones(256, dtype=bool)  # between terms: ASCII other than letters and digits
for _first, _last in ("09", "AZ", "az", "\x80\xff"):
    _SEPARATORS[ord(_first) : ord(_last) + 1] = False

_VECTORS = "doc_id long, n long, terms array<int>, counts array<long>"
_SCORES = "item int, doc_id long, score long"


def _lists(bounds: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values)


def _term_counts(vocabulary: np.ndarray | None = None):
    """Each text's distinct terms with their counts: hashes, or places in ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            terms, bounds = word_hashes(batch.column(1), _SEPARATORS)
            text = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            if vocabulary is not None:
                place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                known = vocabulary[place] == terms
                terms, text = place[known], text[known]
            order = np.lexsort((terms, text))
            terms, text = terms[order], text[order]
            fresh = np.ones(len(terms), dtype=bool)
            fresh[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
            starts = np.flatnonzero(fresh)
            edges = np.searchsorted(text[starts], np.arange(batch.num_rows + 1))
            kind = np.int64 if vocabulary is None else np.int32
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.diff(bounds)),
                    _lists(edges, pa.array(terms[starts].astype(kind))),
                    _lists(edges, pa.array(np.diff(np.append(starts, len(terms))))),
                ],
                names=["doc_id", "n", "terms", "counts"],
            )

    return run


@dataclass
class _Items:
    """A block of items as sparse rows, each item's heaviest terms first."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray
    light: np.ndarray  # length of an item without its heaviest terms

    @staticmethod
    def of(item: np.ndarray, terms: np.ndarray, weights: np.ndarray, items: int) -> "_Items":
        order = np.lexsort((-weights, item))
        item, terms, weights = item[order], terms[order], weights[order]
        bounds = np.searchsorted(item, np.arange(items + 1))
        squares = weights.astype(np.float64) ** 2
        lighter = np.arange(len(item)) - bounds[item] >= HEAVIEST
        lengths, light = (np.sqrt(np.bincount(item, weights=part, minlength=items)) for part in (squares, squares * lighter))
        return _Items(bounds, terms, weights, lengths, light)


class _Bucket:
    """Impact vectors of one batch, listed by term."""

    def __init__(self, batch: pa.RecordBatch, vocabulary: int):
        self.ids = batch.column(0).to_numpy()
        self.lengths = batch.column(3).to_numpy()
        terms = batch.column(1).flatten().to_numpy()
        vector = np.repeat(np.arange(batch.num_rows, dtype=np.int32), batch.column(1).value_lengths().to_numpy())
        order = np.argsort(terms, kind="stable")
        self.vectors, self.impacts = vector[order], batch.column(2).flatten().to_numpy()[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=vocabulary))])

    def listed(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectors holding ``terms``, their impacts, and the terms' weights."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        at = np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self.vectors[at], self.impacts[at], np.repeat(weights, sizes)

    def matches(self, items: _Items, item: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Vectors that score at least ``least`` (and above 0) for an item, and their scores."""
        low, high = items.bounds[item], items.bounds[item + 1]
        heavy = slice(low, min(high, low + HEAVIEST))
        vectors, impacts, weights = self.listed(items.terms[heavy], items.weights[heavy])
        count, impacts = len(self.ids), impacts.astype(np.float64)
        added = np.bincount(vectors, weights=impacts * weights, minlength=count)
        left = np.maximum(self.lengths**2 * (1 + 1e-9) - np.bincount(vectors, weights=impacts**2, minlength=count), 0)
        chosen = (added + items.light[item] * np.sqrt(left)) * (1 + 1e-9) >= max(least, 1)
        vectors, impacts, weights = self.listed(items.terms[low:high], items.weights[low:high])
        held = chosen[vectors]
        scores = np.zeros(count, dtype=np.int64)
        np.add.at(scores, vectors[held], impacts[held] * weights[held])
        found = np.flatnonzero(scores >= max(least, 1))
        return found, scores[found]


def _search(items: _Items, reached: np.ndarray, vocabulary: int, top: int):
    """The ``top`` matches of each item among a task's vectors; ``reached`` is a score that its last one has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = reached.copy()
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            bucket = _Bucket(batch, vocabulary)
            open_ = items.lengths * bucket.lengths.max() * (1 + 1e-9) >= np.maximum(least, 1)
            for item in np.flatnonzero(open_).tolist():
                found, scores = bucket.matches(items, item, least[item])
                if not len(found):
                    continue
                ids = bucket.ids[found]
                if item in best:
                    ids, scores = np.concatenate([best[item][0], ids]), np.concatenate([best[item][1], scores])
                order = np.lexsort((ids, -scores))[:top]
                best[item] = ids[order], scores[order]
                if len(order) == top:
                    least[item] = max(least[item], scores[order[-1]])
        if best:
            columns = [np.repeat(np.array(list(best), dtype=np.int32), [len(ids) for ids, _ in best.values()])]
            columns += [np.concatenate([pair[at] for pair in best.values()]) for at in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["item", "doc_id", "score"])

    return run


def _ranked(scores: DataFrame, top: int) -> DataFrame:
    return scores.selectExpr(
        "*", "row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id) AS rank"
    ).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, block: pa.Table, top: int) -> DataFrame | None:
    """The best matches of one block of items, or None if nothing can match."""
    spark = docs.sparkSession
    sizes = block["terms"].combine_chunks().value_lengths().to_numpy()
    hashes = block["terms"].combine_chunks().flatten().to_numpy().view(np.uint64)
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    if not len(vocabulary):
        return None
    vectors = stage_table(docs.mapInArrow(_term_counts(vocabulary), _VECTORS).where("n > 0"), "impacts")
    documents, words = vectors.agg(F.count("*"), F.sum("n")).first()
    if not documents:
        return None
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    holders[held["term"].to_numpy()] = held["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1))) for count in holders.tolist()], dtype=np.int64)
    counts = block["counts"].combine_chunks().flatten().to_numpy()
    items = _Items.of(np.repeat(np.arange(len(block)), sizes), terms, counts * weights[terms], len(block))

    size = f"(75 + (25 * n * {documents}L) div {words}L)"
    impacts = vectors.where("doc_id is not null and size(terms) > 0").selectExpr(
        "doc_id", "terms", f"transform(counts, count -> (1000000000L * count) div (1000 * count + 12 * {size})) AS impacts"
    )
    impacts = impacts.withColumn("length", F.expr("sqrt(aggregate(impacts, 0D, (sum, impact) -> sum + double(impact) * impact))"))
    ordered = stage_table(impacts.sortWithinPartitions(F.desc("length")), "impacts")
    rows, cut = ordered.agg(F.count("*"), F.percentile_approx("length", 1 - min(1.0, LONGEST / documents), 10_000)).first()
    if not rows:
        return None

    reached = np.zeros(len(block), dtype=np.int64)
    longest = ordered.where(F.col("length") >= cut).limit(LONGEST)
    first = _ranked(longest.mapInArrow(_search(items, reached, len(vocabulary), top), _SCORES), top).where(F.col("rank") == top).toArrow()
    reached[first["item"].to_numpy()] = first["score"].to_numpy()
    able = items.lengths > 0
    shortest = float((np.maximum(reached, 1)[able] / items.lengths[able]).min()) * (1 - 1e-9) if able.any() else math.inf
    found = ordered.where(F.col("length") >= shortest).mapInArrow(_search(items, reached, len(vocabulary), top), _SCORES)
    ids = pa.table([pa.array(np.arange(len(block), dtype=np.int32)), block["doc_id"]], names=["item", "item_id"])
    return _ranked(found, top).join(spark.createDataFrame(ids), "item").select("item_id", "rank", "doc_id", "score")


def lexical_search(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents of ``docs`` for each of ``items``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored. Terms are runs of letters and digits, with everything
    beyond ASCII counted among them, and only A-Z lower-cased. A term weighs more the fewer
    documents hold it; in a document it counts more the more often it occurs and the
    fewer terms the document has. Only scores above 0 rank, equal ones by ``doc_id``.

    Null texts have no terms. Each row of ``docs`` is a document; those without a
    ``doc_id`` count in the statistics but are never returned. Rows of ``items`` with one
    ``item_id`` (null is one too) are a single item with the terms of their distinct
    texts. Empty tables give no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    joined = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.array_join(F.array_sort(F.collect_set(F.col("text").cast("string"))), " ").alias("text"))
    asked = stage_table(joined.mapInArrow(_term_counts(), "doc_id long, n long, terms array<long>, counts array<long>").where("n > 0"), "impacts")
    blocks = (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // ITEM_TERMS + 1
    number = F.pmod(F.xxhash64("doc_id"), F.lit(blocks))
    found = None
    for block in range(blocks):
        ranked = _search_block(texts, asked.where(number == block).toArrow(), top)
        if ranked is not None:
            found = ranked if found is None else found.union(ranked)
    return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long") if found is None else found


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best-matching ``documents`` of each ``benchmark`` item."""
    return lexical_search(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
