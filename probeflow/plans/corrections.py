"""Correct published counters once late or unread messages have arrived.

A counters job that resumes has already published the windows of the messages it
read before. Only windows that its unread messages fall into can change, so only
the stretch of the topic around them is read again, and only their counters are
published anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.operators import aggregates as agg
from probeflow.operators.decode import bad_for_counters, bad_reason_for_counters, decode_messages
from probeflow.operators.lateness import window_end_of
from probeflow.operators.messages import MESSAGE_KEY
from probeflow.operators.publish import counter_messages
from probeflow.plans.jobs import JOB_WINDOW, JOB_WINDOW_SECONDS
from probeflow.plans.offsets import commit_positions, pending_messages
from probeflow.sources import tables
from probeflow.sources.shared import stage_table

COUNTERS_GROUP = "sigproc-counters-main"


def unread_messages(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Decoded messages that ``group`` has not processed, with the ``reason`` if they are bad."""
    pending = pending_messages(records, commits, group)
    return stage_table(decode_messages(pending).withColumn("reason", bad_reason_for_counters()), "unread")


def corrected_counters(records: DataFrame, unread: DataFrame) -> DataFrame:
    """Counters of every window that holds a good one of the ``unread`` messages, over all its good messages.

    ``is_correction`` tells that the window also holds a message read before, so that
    its row replaces a published one. No message is late.
    """
    end = window_end_of(F.col("msg_ts"), JOB_WINDOW_SECONDS).alias("end")
    fresh = unread.where("reason is null")
    touched = stage_table(fresh.select("event_type", end).distinct(), "unread")
    first, last = touched.agg(F.min("end"), F.max("end")).first()
    in_reach = F.lit(False) if first is None else (F.col("msg_ts") >= F.lit(first) - F.expr(f"INTERVAL {JOB_WINDOW}")) & (F.col("msg_ts") < F.lit(last))
    good = decode_messages(records.where(in_reach)).where(~bad_for_counters()).select(*MESSAGE_KEY, "msg_ts", *agg.COUNTER_INPUTS)
    concerned = good.withColumn("end", end).join(touched, ["event_type", "end"], "left_semi").distinct()
    marked = concerned.join(fresh.select(*MESSAGE_KEY, F.lit(True).alias("unread")).distinct(), MESSAGE_KEY, "left")
    return agg.outcome_counters(marked, JOB_WINDOW, more={"is_correction": F.bool_or(F.col("unread").isNull())}).select(
        "event_type", "window_start", "window_end", "is_correction", *agg.COUNTER_NAMES
    )


def publish_corrections(records: DataFrame, commits: DataFrame, group: str, output_dir: str, quarantine_dir: str, commits_dir: str) -> None:
    """Publish the corrected windows of ``group``, quarantine its bad messages, then commit its new positions.

    A failure before the commit repeats the work on the next run; none is lost.
    """
    run = f"run={uuid.uuid4().hex}"
    unread = unread_messages(records, commits, group)
    counter_messages(corrected_counters(records, unread)).write.parquet(f"{output_dir}/{run}")
    unread.where("reason is not null").select(*MESSAGE_KEY, "msg_ts", "reason").write.parquet(f"{quarantine_dir}/{run}")
    commit_positions(unread, group).write.mode("append").parquet(commits_dir)


def corrected_window_results(spark: SparkSession, folder: str, group: str = COUNTERS_GROUP) -> DataFrame:
    """Corrected counters of the windows that ``group``'s unread messages fall into."""
    records = tables.signal_records(spark, folder)
    return corrected_counters(records, unread_messages(records, tables.committed_offsets(spark, folder), group))
