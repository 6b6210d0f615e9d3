"""Mix sources to target weights by weighted fair queueing.

Each source sends its documents in shuffled order, again from the start when it
runs out, up to ``MOST_REPEATS`` times. A document's virtual finish time is the
source's words sent by then divided by the source's target. Taking documents of
all sources in the order of that time serves every source in proportion to its
target, and the mix ends where the total budget is used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.llm.running import parts_for, running_total
from probeflow.sources.shared import stage_table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
WORDS = "[^\\x20\\x09-\\x0D]+"
_SHUFFLE_BITS = 32


def capped_targets(sizes: list[int], weights: list[float], budget: float, most: float = MOST_REPEATS) -> list[float]:
    """Share ``budget`` by weight, no share above ``most`` times its size; the excess goes to the others by weight."""
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0 and weights[i] > 0]
    left = float(budget)
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """How often, in words, the mix takes each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``. The budget is the number
    of words of all documents. Sources in code-point order, null last, have
    ``weights`` in turn. Returns one row per row of ``docs``: ``doc_id``,
    ``size`` (words), ``source_size``, ``target`` (of its source), ``taken``
    (words, repeats counted) and ``copies``. Documents are taken whole; the one
    at the end of the budget is taken if at least half of it fits.

    Null and blank texts have size 0 and are never taken. The same rows and
    seed give the same mix. Only one row per source reaches the driver.
    """
    spark = docs.sparkSession
    sizes = stage_table(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "document-sizes",
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")).collect()
    sources.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    shares = [float(weights[i % len(weights)]) for i in range(len(sources))]
    total = sum(row["source_size"] for row in sources)
    targets = capped_targets([row["source_size"] for row in sources], shares, total)
    table = spark.createDataFrame(
        [(row["source"], place, row["source_size"], target) for place, (row, target) in enumerate(zip(sources, targets, strict=True))],
        "source string, queue long, source_size long, target double",
    ).withColumnRenamed("source", "_source")
    queued = sizes.join(table, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    queued = queued.withColumn("turn", F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 64 - _SHUFFLE_BITS))
    parts = parts_for(max((row["rows"] for row in sources), default=0))
    slot = F.floor(F.col("turn") * parts / F.lit(float(1 << _SHUFFLE_BITS)))
    sent = running_total(queued.where("size > 0 and target > 0"), ["queue"], slot, ["turn", "doc_id", "row"], F.col("size"), "before")
    copies = sent.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int"))))
    finish = (F.col("repeat") * F.col("source_size") + F.col("before") + F.col("size")) / F.col("target")
    # nothing beyond the end of the budget, give or take the documents that straddle it
    timed = copies.withColumn("finish", finish).withColumn("time", F.col("finish") - F.col("size") / F.col("target") / 2)
    timed = timed.withColumn("all", F.lit(0)).where(f"repeat < {MOST_REPEATS} and time <= 2")
    moments = parts_for(sum(row["rows"] for row in sources) * MOST_REPEATS)
    order = ["time", "queue", "doc_id", "row", "repeat"]
    ordered = running_total(timed, ["all"], F.floor(F.col("time") * moments), order, F.col("size"), "used")
    taken = ordered.where(F.col("used") + F.col("size") / 2 <= total).groupBy("row").agg(F.count("*").alias("copies"))
    return queued.join(taken, "row", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken"),
        F.coalesce("copies", F.lit(0)).alias("copies"),
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it.

    Rows that share a ``doc_id`` are taken as often as the one taken most; rows
    without one are left out.
    """
    times = "_".join(["copies", *docs.columns])  # no column of docs has this name
    copies = mix_sources(docs, weights, seed).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias(times))
    repeated = docs.join(copies, "doc_id").withColumn(times, F.explode(F.sequence(F.lit(1), F.col(f"`{times}`").cast("int"))))
    return repeated.select([F.col(f"`{c}`") for c in docs.columns])


def documents_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of ``documents`` with weights 5, 2 and 1 over its sources."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
