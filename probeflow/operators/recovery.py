"""Failures that a later success of the same subscriber made good.

A subscriber may send a large share of all messages, so theirs are never put in
order as a whole. Time is cut into cells as wide as the time allowed for a
recovery: the success that ends a failure is then in the failure's own cell, or it is
the first one of the next cell. Each cell is ordered by itself, together with that first
success.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def recovered_failures(messages: DataFrame, keys: list[str], failed: Column, by: str, within_ms: int) -> DataFrame:
    """Failures, and those followed by a success, per value of ``by`` and the last of ``keys``.

    ``messages`` are distinct, with ``msg_ts``. A failure is recovered by a success
    with equal ``keys`` that comes after it by at most ``within_ms``; messages of the
    same time do not recover each other. Null keys are equal. ``mean_recovery_ms``
    is the mean time to the first such success, NULL without one.
    """
    if within_ms <= 0:
        raise ValueError("the time allowed for a recovery is positive")
    width = within_ms * 1000
    rows = messages.select(*keys, failed.alias("failed"), F.when(failed, F.col(by)).alias(by), F.unix_micros("msg_ts").alias("at"))
    rows = rows.withColumn("cell", F.floor(F.col("at") / F.lit(width)))
    # a success also stands in the cell before its own, where only the first one counts
    ahead = F.explode(F.when(F.col("failed"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1))))
    rows = rows.select("*", ahead.alias("ahead")).withColumn("cell", F.col("cell") - F.col("ahead"))
    own = F.when(F.col("ahead") == 0, F.col("at")).alias("own")
    times = rows.groupBy(*keys, "cell", "failed", by, "ahead", own).agg(F.min("at").alias("at"), F.count("*").alias("n"))
    later = Window.partitionBy(*keys, "cell").orderBy(F.negative("at")).rangeBetween(Window.unboundedPreceding, -1)
    wait = F.min(F.when(~F.col("failed"), F.col("at"))).over(later) - F.col("at")
    failures = times.withColumn("wait", wait).where("failed").withColumn("wait", F.when(F.col("wait") <= width, F.col("wait")))
    recovered = F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("n"))), F.lit(0).cast("long"))
    mean = F.sum(F.col("wait") * F.col("n")) / F.nullif(recovered, F.lit(0)) / 1000
    return failures.groupBy(keys[-1], by).agg(
        F.sum("n").alias("failed_count"), recovered.alias("recovered_count"), mean.alias("mean_recovery_ms")
    ).select(keys[-1], by, "failed_count", "recovered_count", (F.col("recovered_count") / F.col("failed_count")).alias("recovered_share"), "mean_recovery_ms")
