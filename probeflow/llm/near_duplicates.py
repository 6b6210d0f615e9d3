"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification.

1. Every text becomes its set of word shingles. Texts with the same set form
   one class, so copies are handled once, however many there are.
2. A SuperMinHash signature per set: in step ``j`` each shingle draws a value
   in ``[j, j+1)`` for one place of its own random permutation of the places.
   A place filled in one step cannot change in a later one, so the steps stop
   as soon as every place is filled; for texts of usual length that is after
   two or three steps, not one per place.
3. Signatures are cut into bands; classes that agree in a band are candidates.
   Each bucket links its members to its smallest one, so the number of
   candidate pairs is linear in the bucket. The exact similarity of the full
   sets decides each link, and union-find joins linked classes.
4. Where a bucket still holds several components, pairs across them are
   verified too, if a link is possible at all. What the bucket's smallest member
   ``p`` has in common with both sets tells: unless they share a shingle that
   ``p`` lacks, they have no more in common than each has with ``p``. So the many
   loosely edited copies of one text are not compared with each other.

A link of similarity ``s`` is missed only if no band agrees, with probability
``(1 - s**rows)**bands``: below one in 10 million at 0.85 (6 rows, 32 bands).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.llm.components import connected_components
from probeflow.llm.hashing import distinct_per_text, mix, send_small_batches, shingle_hashes, word_hashes
from probeflow.sources.shared import stage_table

BANDS = 32
FILTER_BITS = 1 << 23
_PLACE = f"pmod(xxhash64(id), {FILTER_BITS}L)"
_UNFILLED = np.uint64(0xFFFFFFFFFFFFFFFF)
_GOLDEN = 0x9E3779B97F4A7C15
_STEP = np.uint64(_GOLDEN)
_LOW_HALF = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def super_minhash(elements: np.ndarray, bounds: np.ndarray, places: int) -> np.ndarray:
    """SuperMinHash signatures of many sets; row ``i`` is of ``elements[bounds[i]:bounds[i+1]]``.

    Empty sets have all places unfilled.
    """
    sets = len(bounds) - 1
    signature = np.full(sets * places, _UNFILLED, dtype=np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    order = None
    for step in range(places):
        if not len(elements):
            break
        drawn = mix(elements + np.uint64(_GOLDEN * (step + 1) % (1 << 64)))
        place = step + (((drawn >> _HALF) * np.uint64(places - step)) >> _HALF).astype(np.int64)
        if order is not None:
            rows = np.arange(len(elements))
            swapped = order[rows, place]
            order[rows, place] = order[:, step]
            order[:, step] = swapped
            target = swapped
        else:
            target = place
        np.minimum.at(signature, owner * places + target, (np.uint64(step) << _HALF) | (drawn & _LOW_HALF))
        open_sets = (signature.reshape(sets, places) == _UNFILLED).any(axis=1)
        active = open_sets[owner]
        elements, owner = elements[active], owner[active]
        if order is None:
            order = np.tile(np.arange(places, dtype=np.int16), (len(elements), 1))
            rows, first = np.arange(len(elements)), place[active]
            order[rows, first] = 0
            order[:, 0] = first
        else:
            order = order[active]
    return signature.reshape(sets, places)


def _pieces(bounds: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of sets with about ``most`` elements each, one set at least."""
    low = 0
    while low < len(bounds) - 1:
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + most, side="right")) - 1)
        yield low, high
        low = high


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def _features(width: int, rows: int, bands: int):
    places = rows * bands

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                elements, bounds = distinct_per_text(*shingle_hashes(*word_hashes(part.column(1)), width))
                digests = np.zeros((2, part.num_rows), dtype=np.uint64)
                some = np.flatnonzero(np.diff(bounds))
                if len(some):
                    for row, salt in enumerate((0x51ED270B, 0xA24BAED4)):
                        digests[row, some] = np.add.reduceat(mix(elements ^ np.uint64(salt)), bounds[some])
                keys = np.zeros((part.num_rows, bands), dtype=np.uint64)
                for low, high in _pieces(bounds, 60_000):
                    signature = super_minhash(elements[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low], places)
                    signature = signature.reshape(high - low, bands, rows)
                    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (high - low, bands))
                    for row in range(rows):
                        key = mix(key * _STEP + signature[:, :, row])
                    keys[low:high] = key
                lists = pa.ListArray.from_arrays(
                    np.arange(0, part.num_rows * bands + 1, bands, dtype=np.int32), pa.array(_signed(keys.reshape(-1)))
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array(np.diff(bounds)), pa.array(_signed(digests[0])), pa.array(_signed(digests[1])), lists],
                    names=["id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return run


def _sets(width: int, wanted: Broadcast):
    """Shingle sets of the texts whose id may be wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = wanted.value
        for batch in batches:
            place = batch.column(2).to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array((filled[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1))
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                elements, bounds = distinct_per_text(*shingle_hashes(*word_hashes(part.column(1)), width))
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(_signed(elements)))
                yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), lists], names=["id", "shingles"])

    return run


def _filter(ids: DataFrame) -> np.ndarray:
    """A bit per hash value of the ids, in a table of fixed size whatever their number."""
    words = ids.groupBy(F.shiftright(_place(), 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast({_PLACE} & 63 as int))")).alias("bits"))
    filled = np.zeros(FILTER_BITS >> 6, dtype=np.int64)
    for row in words.collect():
        filled[row["word"]] = row["bits"]
    return filled.view(np.uint64)


def _place():
    return F.expr(_PLACE)


def _compared(texts: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """The full shingle sets of the pairs ``(a, b)`` compared.

    Adds ``common`` and ``total`` (shingles in both sets, and the sum of their
    sizes) and ``rest`` (31 bits of each shingle of ``b`` that ``a`` lacks).

    Texts are read where they lie: a bit filter of fixed size picks those that
    may be in a pair, and only their sets are shuffled.
    """
    ids = stage_table(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-ids")
    wanted = texts.sparkSession.sparkContext.broadcast(_filter(ids))
    found = texts.where("id is not null").select("id", "text", _place().alias("place")).mapInArrow(_sets(width, wanted), "id long, shingles array<long>")
    sets = stage_table(found.join(ids, "id", "left_semi"), "shingle-sets")
    joined = pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b").join(
        sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a"
    )
    rest = F.transform(F.array_except("set_b", "set_a"), lambda shingle: shingle.bitwiseAND(0x7FFFFFFF).cast("int"))
    found = joined.select("a", "b", (F.size("set_a") + F.size("set_b")).alias("total"), F.size("set_b").alias("size"), rest.alias("rest"))
    return found.select("a", "b", "total", (F.col("size") - F.size("rest")).alias("common"), "rest")


def _similar(common: Column, total: Column, percent: int) -> Column:
    """Sets of ``total`` shingles together, ``common`` of them in both, are similar enough."""
    return common * 100 >= (total - common) * percent


def _alike_in_size(one: str, other: str, percent: int):
    """Sets whose sizes alone rule the similarity out are not compared."""
    return F.least(one, other) * 100 >= F.greatest(one, other) * percent


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, rows: int | None = None, bands: int = BANDS
) -> DataFrame:
    """Group documents linked by a shingle-set similarity of at least ``percent`` hundredths.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct runs of
    ``width`` words; a shorter text is one run), ``component_id`` (the smallest
    ``doc_id`` reachable over links) and ``kept`` (true for that document).

    Null and blank texts have no shingles and link with nothing. Rows with a
    null ``doc_id`` are returned unlinked, with a null component, and kept.
    """
    send_small_batches(docs.sparkSession)
    rows = rows or (6 if percent >= 85 else 5)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    features = stage_table(
        texts.mapInArrow(_features(width, rows, bands), "id long, n_shingles long, set_a long, set_b long, bands array<long>"),
        "signatures",
    )
    named = features.where("id is not null and n_shingles > 0")
    classes = named.groupBy("set_a", "set_b").agg(F.min("id").alias("class_id"))
    firsts = named.join(classes.select(F.col("class_id").alias("id")), "id", "left_semi")
    keyed = firsts.select(F.explode("bands").alias("bucket"), "id", "n_shingles")
    buckets = (
        keyed.groupBy("bucket")
        .agg(F.min("id").alias("pivot"), F.max("id").alias("last"))
        .where("pivot < last")
        .select("bucket", "pivot")
    )
    members = stage_table(keyed.join(buckets, "bucket"), "buckets")
    stars = stage_table(
        members.where("id != pivot")
        .select(F.col("pivot").alias("a"), F.col("id").alias("b"))
        .distinct(),
        "pairs",
    )
    compared = stage_table(_compared(texts, stars, width), "compared")
    similar = _similar(F.col("common"), F.col("total"), percent)
    groups = connected_components(compared.where(similar).select("a", "b"))
    across = _pairs_across(members, firsts.select("id", "bands"), compared, groups, percent).join(stars, ["a", "b"], "left_anti")
    across = stage_table(across, "pairs")
    if across.take(1):
        more = _compared(texts, across, width).where(similar).select("a", "b")
        groups = connected_components(groups.select("id", "component_id").union(more))
    found = (
        features.join(classes, ["set_a", "set_b"], "left")
        .withColumn("class_id", F.when(F.col("n_shingles") > 0, F.col("class_id")))
        .join(groups.select(F.col("id").alias("class_id"), "component_id"), "class_id", "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "class_id", "id")))
    )
    return found.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def _pairs_across(members: DataFrame, bands: DataFrame, compared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a bucket but not yet a component, and may be linked.

    The bucket's largest component is paired only with the members outside it,
    and a pair that shares several buckets is formed in the first of them.
    """
    labelled = members.join(groups, "id", "left").select(
        "bucket", "pivot", "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
    sizes = labelled.groupBy("bucket", "component_id").agg(F.count("*").alias("size"))
    homes = sizes.groupBy("bucket").agg(F.max_by("component_id", F.struct("size", "component_id")).alias("home"), F.count("*").alias("parts")).where("parts > 1")
    with_pivot = compared.select(F.col("a").alias("pivot"), F.col("b").alias("id"), "common", "rest")
    # the pivot itself is in no pair: it has all its shingles in common with itself
    mixed = stage_table(
        labelled.join(homes.select("bucket", "home"), "bucket").join(bands, "id").join(with_pivot, ["pivot", "id"], "left")
        .withColumn("common", F.coalesce("common", "n_shingles"))
        .withColumn("rest", F.coalesce("rest", F.array().cast("array<int>"))),
        "mixed-buckets",
    )
    outside = mixed.where("component_id != home").select(
        "bucket", *[F.col(name).alias(f"x_{name}") for name in ("id", "n_shingles", "component_id", "bands", "common", "rest")]
    )
    total = F.col("n_shingles") + F.col("x_n_shingles")
    through_pivot = F.least("common", "x_common")
    beside_pivot = F.least(F.size("rest"), F.size("x_rest"))
    return (
        mixed.join(outside, "bucket")
        .where("component_id != x_component_id and (component_id = home or id < x_id)")
        .where(_alike_in_size("n_shingles", "x_n_shingles", percent))
        .where(_similar(through_pivot + beside_pivot, total, percent))
        .where("array_intersect(bands, x_bands)[0] = bucket")
        .where(_similar(through_pivot, total, percent) | F.arrays_overlap("rest", "x_rest"))
        .select(F.least("id", "x_id").alias("a"), F.greatest("id", "x_id").alias("b"))
        .distinct()
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` sharing 85% of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=85)


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept."""
    dropped = near_duplicate_groups(docs, width, percent).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select([F.col(f"`{name}`") for name in docs.columns])
