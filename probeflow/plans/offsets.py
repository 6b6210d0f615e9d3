"""Consumer offsets: lag, regressions and resume points.

Consumer groups commit, per topic partition, the offset of the next message
they will read. These plans find the latest commit per group and partition,
count the stored messages still ahead of it, list commits that moved a group
backwards (messages read again after a restart), and select the messages a
group still has to process.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probeflow.operators.messages import DEFAULT_OFFSET_BUCKET, offset_bucket
from probeflow.sources import tables
from probeflow.sources.shared import stage_table


def latest_commits(commits: DataFrame) -> DataFrame:
    """Latest commit per (consumer_group, topic_partition): greatest committed_at, then commit_id."""
    latest = commits.groupBy("consumer_group", "topic_partition").agg(
        F.max(F.struct("committed_at", "commit_id", "next_offset")).alias("c")
    )
    return latest.select(
        "consumer_group", "topic_partition", F.col("c.next_offset").alias("next_offset"),
        F.col("c.committed_at").alias("committed_at"),
    )


def messages_at_or_after(offsets: DataFrame, points: DataFrame, bucket_width: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """For each row of ``points`` (topic_partition, next_offset, ...), the count of ``offsets`` at or after it.

    ``offsets`` holds distinct (topic_partition, msg_offset). Offsets are
    counted per bucket; only the bucket holding the point is compared row by
    row, so no partition's offsets are ever ordered in one task.
    """
    o = offsets.withColumn("offset_bucket", offset_bucket(bucket_width))
    per_bucket = o.groupBy("topic_partition", "offset_bucket").agg(F.count(F.lit(1)).alias("n"))
    p = points.withColumn("point_bucket", offset_bucket(bucket_width, "next_offset"))
    later = (
        p.join(per_bucket, (p["topic_partition"] == per_bucket["topic_partition"]) & (per_bucket["offset_bucket"] > p["point_bucket"]))
        .groupBy(*[p[c] for c in points.columns])
        .agg(F.sum("n").alias("later"))
    )
    same = (
        p.join(o, (p["topic_partition"] == o["topic_partition"]) & (o["offset_bucket"] == p["point_bucket"]) & (o["msg_offset"] >= p["next_offset"]))
        .groupBy(*[p[c] for c in points.columns])
        .agg(F.count(F.lit(1)).alias("same"))
    )
    out = points.join(later, points.columns, "left").join(same, points.columns, "left")
    return out.withColumn(
        "lag_messages", (F.coalesce(F.col("later"), F.lit(0)) + F.coalesce(F.col("same"), F.lit(0))).cast("bigint")
    ).drop("later", "same")


def partition_lag_at_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Per group and partition: latest commit and the stored messages at or after its offset."""
    latest = latest_commits(tables.committed_offsets(spark, folder))
    # the (partition, offset) pairs are read twice below, so they are written once
    offsets = stage_table(
        tables.signal_records(spark, folder).select("topic_partition", "msg_offset").dropDuplicates(), "offsets"
    )
    lag = messages_at_or_after(offsets, latest)
    return lag.select("consumer_group", "topic_partition", "next_offset", "committed_at", "lag_messages")


def commit_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a group backwards in a partition, with how many messages are read again."""
    c = tables.committed_offsets(spark, folder)
    w = (
        Window.partitionBy("consumer_group", "topic_partition")
        .orderBy("committed_at", "commit_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    c = c.withColumn("previous_max_offset", F.max("next_offset").over(w))
    return c.filter(F.col("next_offset") < F.col("previous_max_offset")).select(
        "commit_id", "consumer_group", "topic_partition", "next_offset", "previous_max_offset",
        (F.col("previous_max_offset") - F.col("next_offset")).alias("reread_messages"),
    )


DEFAULT_CONSUMER_GROUP = "sigproc-filter-lab"


def resume_points(commits: DataFrame, group: str) -> DataFrame:
    """Next offset to read per partition for consumer group ``group``."""
    return latest_commits(commits.filter(F.col("consumer_group") == group)).select("topic_partition", "next_offset")


def pending_messages(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Distinct messages at or after the group's resume point in their partition.

    Partitions without a commit by the group are read from their start. The
    resume points, one per topic partition, become a filter of the scan, so
    files and row groups that the group has processed are not read.
    """
    points = [p for p in resume_points(commits, group).collect() if None not in p]
    partition = F.col("topic_partition")
    unread = partition.isNull() | ~partition.isin([p["topic_partition"] for p in points])
    for p in points:
        unread |= (partition == p["topic_partition"]) & (F.col("msg_offset") >= p["next_offset"])
    return records.filter(unread).select(*tables.ENVELOPE_COLUMNS).dropDuplicates(["topic_partition", "msg_offset"])


def resume_from_committed_offsets(spark: SparkSession, folder: str, group: str = DEFAULT_CONSUMER_GROUP) -> DataFrame:
    """Messages consumer group ``group`` still has to process, from its latest commits."""
    return pending_messages(tables.signal_records(spark, folder), tables.committed_offsets(spark, folder), group)


def commit_positions(output: DataFrame, group: str) -> DataFrame:
    """New commits after ``output`` was written: per partition, the offset after the last one read."""
    return output.groupBy("topic_partition").agg((F.max("msg_offset") + 1).alias("next_offset")).select(
        # rises with time, and differs between the partitions of one commit
        (F.unix_micros(F.current_timestamp()) * 1024 + F.pmod("topic_partition", F.lit(1024))).alias("commit_id"),
        F.lit(group).alias("consumer_group"), "topic_partition", "next_offset",
        F.current_timestamp().alias("committed_at"),
    )


def process_and_commit(pending: DataFrame, output_dir: str, commits_dir: str, group: str) -> None:
    """Write ``pending`` messages, then append the group's new read positions.

    Each run writes a folder ``run=<id>`` of its own below ``output_dir``, so
    earlier output stays. The positions are computed from what was written and
    appended only afterwards, so a failure in between repeats work on restart
    but never skips a message.
    """
    folder = f"{output_dir}/run={uuid.uuid4().hex}"
    pending.write.parquet(folder)
    written = pending.sparkSession.read.parquet(folder).select("topic_partition", "msg_offset")
    commit_positions(written, group).write.mode("append").parquet(commits_dir)


# Reference SQL (DuckDB, tables as views) for the offset queries.

COMMIT_REGRESSIONS_SQL = """
WITH c AS (
  SELECT *, max(next_offset) OVER (
    PARTITION BY consumer_group, topic_partition ORDER BY committed_at, commit_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max_offset
  FROM committed_offsets
)
SELECT commit_id, consumer_group, topic_partition, next_offset, previous_max_offset,
       previous_max_offset - next_offset AS reread_messages
FROM c WHERE next_offset < previous_max_offset
"""

PARTITION_LAG_AT_COMMIT_SQL = """
WITH l AS (
  SELECT * FROM committed_offsets
  QUALIFY row_number() OVER (PARTITION BY consumer_group, topic_partition ORDER BY committed_at DESC, commit_id DESC) = 1
), m AS (
  SELECT DISTINCT topic_partition, msg_offset FROM signal_records
)
SELECT l.consumer_group, l.topic_partition, l.next_offset, l.committed_at,
       CAST(count(m.msg_offset) AS BIGINT) AS lag_messages
FROM l LEFT JOIN m ON m.topic_partition = l.topic_partition AND m.msg_offset >= l.next_offset
GROUP BY l.consumer_group, l.topic_partition, l.next_offset, l.committed_at
"""

RESUME_FROM_COMMITTED_OFFSETS_SQL = """
WITH l AS (
  SELECT topic_partition, next_offset FROM committed_offsets
  WHERE consumer_group = 'sigproc-filter-lab'
  QUALIFY row_number() OVER (PARTITION BY topic_partition ORDER BY committed_at DESC, commit_id DESC) = 1
), m AS (
  SELECT DISTINCT ON (topic_partition, msg_offset) * FROM signal_records
)
SELECT m.topic_partition, m.msg_offset, m.msg_key, m.msg_ts, m.payload
FROM m LEFT JOIN l USING (topic_partition)
WHERE l.next_offset IS NULL OR m.msg_offset >= l.next_offset
"""
