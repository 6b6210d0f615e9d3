"""Message identity: distinct messages and offset buckets.

A topic dump may hold a message more than once (a consumer read a range
twice). Such rows share (topic_partition, msg_offset) and are identical, so
every job counts each pair once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_KEY = ["topic_partition", "msg_offset"]

# Width of the offset ranges that bound per-partition ordered work (running
# maxima of the late rule). One range holds at most this many messages of a
# topic partition, however skewed the event types or subscribers are.
DEFAULT_OFFSET_BUCKET = 1 << 18


def offset_bucket(width: int = DEFAULT_OFFSET_BUCKET, offset: str = "msg_offset") -> Column:
    return F.floor(F.col(offset) / F.lit(width)).cast("bigint")


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic_partition, msg_offset) of decoded rows.

    Apply it to decoded (small) rows: the shuffle then moves a few dozen bytes
    per message instead of the raw payload. Copies of a message are identical
    rows, so a plain ``distinct`` (a hash aggregate on the whole row,
    pre-aggregated map-side) removes them.
    """
    return df.distinct()
