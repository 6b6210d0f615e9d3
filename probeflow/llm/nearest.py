"""Exact k-nearest-neighbour join by inner product, over Voronoi groups.

Every vector belongs to the group of its nearest pivot. A group is summarised
by its size and radius (the largest distance of a member from the pivot). For a
query ``q`` and a group with pivot ``p`` and radius ``r`` no member scores above
``q.p + |q| r``; and since pivots are data vectors, the ``k``-th best score of
``q`` among them is a score it reaches in any case. Queries therefore go only to
the groups whose bound reaches that score, and each group is solved locally.

Queries are grouped by their own pivots too. Neighbouring groups of few queries share a
part, and a group of many is cut into several; a group of vectors is copied only to
the parts with a query that reaches it. Large groups of vectors are cut into blocks of
bounded size, so one common vector cannot fill a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probeflow.sources.shared import stage_table

PIVOTS = 128
BLOCK = 8192  # data vectors solved at once
QUERY_BLOCK = 16_384
QUERY_SLICE = 256
_EXACT = float(1 << 53)


def _matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as rows of one matrix; shorter ones end in zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; sums beyond the 64-bit range take its end value."""
    largest = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(vectors.astype(float)).max(initial=0))
    if largest * queries.shape[1] < _EXACT:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    exact = queries.astype(object) @ vectors.T.astype(object)
    return np.clip(exact, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def _assign(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = pivots.astype(float)
        norms = (centres**2).sum(axis=1)
        for batch in batches:
            vectors = _matrix(batch.column(1), pivots.shape[1]).astype(float)
            distance = (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ centres.T + norms
            group = distance.argmin(axis=1)
            away = np.sqrt(((vectors - centres[group]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(group, pa.int32()), pa.array(away)], names=["id", "vector", "group", "away"]
            )

    return run


def _reach(pivot_ids: np.ndarray, pivots: np.ndarray, groups: np.ndarray, radius: np.ndarray, k: int):
    """The groups that can hold one of the ``k`` best of each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            queries = _matrix(batch.column(1), pivots.shape[1])
            scores = inner_products(queries, pivots).astype(float)
            others = np.where(ids[:, None] == pivot_ids, -np.inf, scores)
            sure = np.sort(others, axis=1)[:, -k] if others.shape[1] >= k else np.full(len(ids), -np.inf)
            length = np.sqrt((queries.astype(float) ** 2).sum(axis=1))[:, None]
            bound = scores[:, groups] + length * radius
            slack = 1e-6 + 1e-9 * (np.abs(scores[:, groups]) + length * radius)  # rounding of the bound
            query, place = np.nonzero(bound + slack >= sure[:, None])
            yield pa.RecordBatch.from_arrays(
                [*(column.take(pa.array(query)) for column in batch.columns), pa.array(groups[place], pa.int32())],
                names=["id", "vector", "part", "group"],
            )

    return run


def query_parts(pivots: np.ndarray, counts: np.ndarray, size: int) -> list[tuple[int, int]]:
    """First part and number of parts for the queries of each pivot, about ``size`` queries to a part.

    Pivots are taken along a chain of near neighbours, so that the queries of a part are alike.
    """
    centres = pivots.astype(float)
    parts, left, part, filled, at = [(0, 1)] * len(counts), set(range(len(counts))), 0, 0, 0
    while left:
        at = min(left, key=lambda other: (((centres[other] - centres[at]) ** 2).sum(), other))
        left.remove(at)
        if filled and filled + counts[at] > size:
            part, filled = part + 1, 0
        pieces = max(-(-int(counts[at]) // size), 1)
        parts[at] = (part, pieces)
        part, filled = part + pieces - 1, size if pieces > 1 else filled + counts[at]
    return parts


def _solve(k: int, width: int):
    """The ``k`` best vectors of one block for each query sent to it."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = ([], [], [])
        if queries.num_rows and vectors.num_rows:
            ids = vectors["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, rows = ids[order], _matrix(vectors["vector"], width)[order]
            query_ids, wanted = queries["id"].to_numpy(), _matrix(queries["vector"], width)
            for low in range(0, len(query_ids), QUERY_SLICE):
                scores = inner_products(wanted[low : low + QUERY_SLICE], rows)
                for query_id, score in zip(query_ids[low : low + QUERY_SLICE], scores, strict=True):
                    other = np.flatnonzero(ids != query_id)
                    score = score[other]
                    if len(score) > k:
                        least = np.partition(score, -k)[-k]
                        above = np.flatnonzero(score > least)
                        best = np.concatenate([above, np.flatnonzero(score == least)[: k - len(above)]])
                    else:
                        best = np.arange(len(score))
                    out[0].append(np.full(len(best), query_id))
                    out[1].append(ids[other[best]])
                    out[2].append(score[best])
        columns = [np.concatenate(c) if c else np.zeros(0, dtype=np.int64) for c in out]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    return run


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` other rows with the highest inner product for each query row.

    ``vectors`` has ``id`` and ``vector`` (array of long); ``is_query`` selects
    the queries among its rows by ``id``. Returns ``query_id``, ``rank`` (from
    1), ``id`` and ``score``; ties go to the smaller id, and a query has fewer
    rows if there are fewer other vectors. Rows with a null id or vector, or a
    null component, take no part. Missing components of shorter vectors count
    as zero. A row never matches rows of its own id.
    """
    whole = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<long>")).where(
        "id is not null and vector is not null and not exists(vector, x -> x is null)"
    )
    drawn = whole.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    pivots = np.zeros((len(drawn), width), dtype=np.int64)
    for row, (_, vector) in enumerate(drawn):
        pivots[row, : len(vector)] = vector
    schema = "id long, vector array<long>, group int, away double"
    if not drawn:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    assigned = stage_table(whole.mapInArrow(_assign(pivots), schema), "voronoi")
    summary = assigned.groupBy("group").agg(
        F.count("*").alias("size"), F.max("away").alias("radius"), F.count_if(is_query).alias("queries")
    ).orderBy("group").collect()  # one row per pivot at most
    groups = np.array([row["group"] for row in summary])
    radius = np.array([row["radius"] for row in summary])
    parts = query_parts(pivots[groups], np.array([row["queries"] for row in summary]), QUERY_BLOCK)
    plan = [(row["group"], row["size"] // BLOCK + 1, *own) for row, own in zip(summary, parts, strict=True)]
    blocks = F.broadcast(vectors.sparkSession.createDataFrame(plan, "group int, blocks int, first int, pieces int"))
    part = (F.col("first") + F.pmod(F.xxhash64("id"), F.col("pieces"))).cast("int").alias("part")
    queries = assigned.where(is_query).join(blocks, "group").select("id", "vector", part)
    reach = _reach(np.array([row["id"] for row in drawn]), pivots, groups, radius, k)
    reaching = queries.mapInArrow(reach, "id long, vector array<long>, part int, group int")
    sent = reaching.join(blocks, "group").select(
        "id", "vector", "group", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    )
    # one row per pivot, with at most one number per QUERY_BLOCK / 2 queries and per pivot
    wanted = F.broadcast(reaching.groupBy("group").agg(F.collect_set("part").alias("parts")))
    held = assigned.join(blocks, "group").join(wanted, "group").select(
        "id", "vector", "group", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"), F.explode("parts").alias("part")
    )
    keys = ["group", "block", "part"]
    found = sent.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(_solve(k, width), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest ``embeddings`` of every hundredth one, on components in steps of 1/1024."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet").where(
        "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    )
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    found = nearest_by_inner_product(table.select(F.col("vec_id").alias("id"), steps.alias("vector")), F.expr("id % 100 = 0"))
    return found.withColumnRenamed("id", "vec_id")
