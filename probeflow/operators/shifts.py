"""Detect lasting shifts of a mean by cumulative sums, in blocks that combine.

After each value the sum ``S`` grows by the value less its usual mean and a slack, but never
falls below 0; it passes a threshold only where values stay high. Though defined
value by value, ``S`` is the running total less its lowest point so far. Both combine over
blocks of time, so only the messages of one block are put in order together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probeflow.sources.shared import stage_table

EXACT = "decimal(38,0)"


def _carried(blocks: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    before = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumn(name, value.over(before))


def mean_shifts(values: DataFrame, key: str, order: list[str], slack: int, threshold: int, block_seconds: int = 1) -> DataFrame:
    """Episodes of ``S`` above 0 in which it exceeds ``threshold``, per ``key``.

    ``values`` has ``key``, ``value`` and the ``order`` columns, the first of them a timestamp
    and all together unique. Per episode: ``started_at``, ``first`` (the order columns of the first
    value beyond the threshold), ``message_count`` and ``peak_excess``.
    """
    usual = values.groupBy(key).agg(F.sum(F.col("value").cast("decimal(28,0)")).alias("total"), F.count("value").cast("decimal(20,0)").alias("rows"))
    usual = usual.select(key, ((F.col("total") - F.pmod("total", "rows")) / F.col("rows")).cast(EXACT).alias("usual"))
    block = F.floor(F.unix_micros(order[0]) / F.lit(block_seconds * 1_000_000))
    steps = values.join(usual, key).select(key, *order, block.alias("block"), (F.col("value") - F.col("usual") - slack).cast("decimal(28,0)").alias("step"))

    so_far = Window.partitionBy(key, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = steps.withColumn("total", F.sum("step").over(so_far)).withColumn("lowest", F.min("total").over(so_far))
    local = stage_table(local, "shifts")
    blocks = local.groupBy(key, "block").agg(F.sum("step").alias("sum"), F.min("total").alias("least"))
    blocks = _carried(blocks, key, F.sum("sum"), "start").withColumn("start", F.coalesce("start", F.lit(0)).cast(EXACT))
    blocks = _carried(blocks.withColumn("least", F.col("start") + F.col("least")), key, F.min("least"), "floor")
    excess = F.col("start") + F.col("total") - F.least(F.lit(0), F.coalesce("floor", F.lit(0)), F.col("start") + F.col("lowest"))
    sums = stage_table(local.join(blocks.select(key, "block", "start", "floor"), [key, "block"]).select(key, *order, "block", excess.cast(EXACT).alias("excess")), "shifts")

    # episodes lie between the points where the sum is 0
    rests = F.count_if(F.col("excess") == 0)
    counted = _carried(sums.groupBy(key, "block").agg(rests.alias("rests")), key, F.sum("rests"), "earlier").select(key, "block", "earlier")
    numbered = sums.withColumn("within", rests.over(so_far)).join(counted, [key, "block"])
    episode = (F.coalesce("earlier", F.lit(0)) + F.col("within")).alias("episode")
    return numbered.where("excess > 0").groupBy(key, episode).agg(
        F.min(order[0]).alias("started_at"),
        F.min(F.when(F.col("excess") > threshold, F.struct(*order))).alias("first"),
        F.count("*").alias("message_count"),
        F.max("excess").alias("peak_excess"),
    ).where("first is not null").drop("episode")
