"""Sessions of activity: runs of messages with no gap longer than a limit.

Ordering all messages of a subscriber would put the busiest one into one task. Time is
instead cut into cells no wider than the gap, so two messages of a cell always
share a session: messages are first added up per subscriber and cell, before any
shuffle, and only these cells are put in order. Their number depends on the time
covered, not on how many messages a subscriber sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def activity_sessions(messages: DataFrame, key: str, failed: Column, gap_ms: int, cell_ms: int | None = None) -> DataFrame:
    """Sessions of each ``key`` over the distinct ``messages`` (with ``msg_ts``).

    A message more than ``gap_ms`` after the one before it starts a session. Per
    session: ``session_start``, ``session_end``, ``message_count``, ``failed_count`` and
    ``last_failed`` (any message at its end failed). ``cell_ms`` may narrow the cells.
    """
    if cell_ms is not None and not 0 < cell_ms <= max(gap_ms, 1):
        raise ValueError("a cell is at most as wide as the gap")
    width = (cell_ms or gap_ms) * 1000 or 1
    cell = F.floor(F.unix_micros("msg_ts") / F.lit(width))
    cells = messages.groupBy(key, cell.alias("cell")).agg(
        F.min("msg_ts").alias("start"),
        F.max(F.struct("msg_ts", failed.alias("failed"))).alias("last"),
        F.count("*").alias("messages"),
        F.count_if(failed).alias("failures"),
    )
    in_order = Window.partitionBy(key).orderBy("cell")
    apart = F.unix_micros("start") - F.unix_micros(F.lag("last.msg_ts").over(in_order)) > gap_ms * 1000
    numbered = cells.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("long")).withColumn("session", F.sum("apart").over(in_order))
    return numbered.groupBy(key, "session").agg(
        F.min("start").alias("session_start"),
        F.max("last").alias("last"),
        F.sum("messages").alias("message_count"),
        F.sum("failures").alias("failed_count"),
    ).select(key, "session_start", F.col("last.msg_ts").alias("session_end"), "message_count", "failed_count", F.col("last.failed").alias("last_failed"))
