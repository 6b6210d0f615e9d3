"""The late-message rule of the windowed jobs, replayed over a stored topic.

A live job keeps one event-time clock per topic partition and event type: the
greatest timestamp it has read so far. A message is late, and dropped, when
its window has already ended by that clock, i.e. when an earlier message (lower
offset) of the same partition and event type has a timestamp at or after the
end of the message's window.

The clock is a running maximum in offset order. Computing it with one window
function per (partition, event type) would put a whole hot event type of a
partition into one task, so offsets are cut into fixed-width buckets:

1. inside each (partition, event type, bucket) a bounded window gives the
   running maximum of the earlier rows of the bucket;
2. a small table of per-bucket maxima gives, by a running maximum over
   buckets, the clock carried in from all earlier buckets;
3. the clock is the greater of the two.

Steps 1 and 2 both read the distinct good messages, so those (small, decoded)
rows are written once to the shared work folder instead of parsing the topic
twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probeflow.operators.messages import DEFAULT_OFFSET_BUCKET, offset_bucket
from probeflow.sources.shared import stage_table


def window_end_of(ts: Column, size_seconds: int = 1) -> Column:
    """End of the epoch-aligned window of ``size_seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    size = F.lit(size_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size) + size)


def with_clock(
    df: DataFrame,
    clock_keys: list[str],
    ts: str = "msg_ts",
    offset: str = "msg_offset",
    bucket: str = "offset_bucket",
) -> DataFrame:
    """Add ``clock_ts``: the greatest ``ts`` among rows of the same clock with lower offset.

    ``df`` must hold distinct (topic_partition, offset) rows and a ``bucket``
    column derived from the offset; ``clock_keys`` must include
    ``topic_partition``. NULL when no earlier row exists.
    """
    local_w = (
        Window.partitionBy(*clock_keys, bucket)
        .orderBy(offset)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = df.withColumn("_local_clock", F.max(ts).over(local_w))

    per_bucket = df.groupBy(*clock_keys, bucket).agg(F.max(ts).alias("_bucket_max"))
    carry_w = (
        Window.partitionBy(*clock_keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = per_bucket.select(
        *clock_keys, bucket, F.max("_bucket_max").over(carry_w).alias("_carried_clock")
    )
    joined = local.join(carried, on=[*clock_keys, bucket], how="left")
    return joined.withColumn(
        "clock_ts", F.greatest(F.col("_local_clock"), F.col("_carried_clock"))
    ).drop("_local_clock", "_carried_clock")


def mark_late(
    decoded: DataFrame,
    good: Column,
    clock_keys: tuple[str, ...] = ("topic_partition", "event_type"),
    window_seconds: int = 1,
    bucket_width: int = DEFAULT_OFFSET_BUCKET,
    columns: list[str] | None = None,
    grace_seconds: int = 0,
) -> DataFrame:
    """Distinct good messages with ``window_end``, ``clock_ts`` and ``is_late``.

    ``decoded`` holds decoded messages (copies allowed); ``good`` selects the
    messages the job accepts. Only good messages move the clock. ``columns``
    limits the decoded fields carried along (the clock keys always are).
    A window takes messages until ``grace_seconds`` after its end.
    """
    rows = decoded.filter(good)
    if columns is not None:
        keep = ["topic_partition", "msg_offset", "msg_ts", *[c for c in clock_keys if c != "topic_partition"]]
        rows = rows.select(*keep, *[c for c in columns if c not in keep])
    distinct = rows.distinct().withColumn("offset_bucket", offset_bucket(bucket_width))
    clocked = with_clock(stage_table(distinct, "late-rule"), list(clock_keys))
    end = window_end_of(F.col("msg_ts"), window_seconds)
    return clocked.withColumn("window_end", end).withColumn(
        "is_late", F.coalesce(F.col("clock_ts") >= F.col("window_end") + F.make_dt_interval(secs=F.lit(grace_seconds)), F.lit(False))
    )
