"""The five signalling jobs as batch jobs over a stored topic dump.

* FILTER: messages whose field at a JSON pointer contains any of some strings;
* ANONYMIZATION: every message with its subscriber number masked;
* BASIC_BLOCK_AGGREGATION: eleven outcome counters per event type and second;
* UNBIASED_BLOCK_AGGREGATION: exact error-code histogram per event type and second;
* AVERAGING_BLOCK_AGGREGATION: mean duration per event type and second.

The aggregation jobs drop late messages as a live job would (see
:mod:`probeflow.operators.lateness`) and give one final row per window.
Each function takes the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.operators import aggregates as agg
from probeflow.operators.decode import (
    bad_for_counters,
    bad_for_duration,
    bad_for_histogram,
    bad_reason_for_counters,
    bad_reason_for_duration,
    bad_reason_for_histogram,
    decode_messages,
)
from probeflow.operators.lateness import mark_late
from probeflow.operators.messages import DEFAULT_OFFSET_BUCKET, MESSAGE_KEY
from probeflow.operators.publish import counter_messages, histogram_messages, mean_messages
from probeflow.operators.records import DEFAULT_FILTER_POINTER, anonymize_records, filter_records, record_results
from probeflow.sources import tables
from probeflow.sources.shared import stage_table

JOB_WINDOW = "1 second"
JOB_WINDOW_SECONDS = 1

# Values of the FILTER job when none are configured: the hot test subscriber
# and one ordinary subscriber.
DEFAULT_FILTER_VALUES = ["970000000001", "990000000123"]


def kept_messages(decoded: DataFrame, good, bucket_width: int = DEFAULT_OFFSET_BUCKET, columns: list[str] | None = None) -> DataFrame:
    """Distinct good messages that the late rule keeps (with the decoded ``columns``)."""
    return mark_late(
        decoded, good, window_seconds=JOB_WINDOW_SECONDS, bucket_width=bucket_width, columns=columns
    ).filter(~F.col("is_late"))


def outcome_counters_from(records: DataFrame, bucket_width: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    return outcome_counters_of(decode_messages(records), bucket_width)


def outcome_counters_of(decoded: DataFrame, bucket_width: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    kept = kept_messages(decoded, ~bad_for_counters(), bucket_width, agg.COUNTER_INPUTS)
    return agg.outcome_counters(kept, JOB_WINDOW)


def error_code_histogram_from(records: DataFrame, bucket_width: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    return error_code_histogram_of(decode_messages(records), bucket_width)


def error_code_histogram_of(decoded: DataFrame, bucket_width: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    kept = kept_messages(decoded, ~bad_for_histogram(), bucket_width, agg.HISTOGRAM_INPUTS)
    return agg.error_code_histogram(kept, JOB_WINDOW)


def mean_duration_from(records: DataFrame, bucket_width: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    return mean_duration_of(decode_messages(records), bucket_width)


def mean_duration_of(decoded: DataFrame, bucket_width: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    kept = kept_messages(decoded, ~bad_for_duration(), bucket_width, agg.DURATION_INPUTS)
    return agg.duration_totals(kept, JOB_WINDOW)


def outcome_counters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Eleven outcome counters per event type and one-second window, late messages dropped."""
    return outcome_counters_from(tables.signal_records(spark, folder))


def grace_period_what_if(spark: SparkSession, folder: str, grace_seconds: int = 60) -> DataFrame:
    """The counters the job would give if windows stayed open ``grace_seconds`` longer.

    ``recovered_count`` is how many of a window's messages the job without a
    grace period drops as late.
    """
    decoded = decode_messages(tables.signal_records(spark, folder))
    marked = mark_late(decoded, ~bad_for_counters(), columns=agg.COUNTER_INPUTS, grace_seconds=grace_seconds)
    recovered = F.count_if(F.coalesce(F.col("clock_ts") >= F.col("window_end"), F.lit(False)))
    return agg.outcome_counters(marked.filter(~F.col("is_late")), JOB_WINDOW, more={"recovered_count": recovered})


def error_code_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact error-code histogram per event type and one-second window, late messages dropped."""
    return error_code_histogram_from(tables.signal_records(spark, folder))


def mean_duration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum and mean duration per event type and one-second window, late messages dropped."""
    return mean_duration_from(tables.signal_records(spark, folder))


def filter_records_job(
    spark: SparkSession,
    folder: str,
    pointer: str = DEFAULT_FILTER_POINTER,
    values: list[str] | None = None,
) -> DataFrame:
    """Messages whose text at ``pointer`` contains any of ``values``, as compact JSON."""
    values = DEFAULT_FILTER_VALUES if values is None else values
    return filter_records(tables.signal_records(spark, folder), pointer, values)


def anonymize_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable message with its own subscriber number masked everywhere."""
    return anonymize_records(tables.signal_records(spark, folder))


AGGREGATIONS = {
    "BASIC_BLOCK_AGGREGATION": (bad_reason_for_counters, outcome_counters_of, counter_messages),
    "UNBIASED_BLOCK_AGGREGATION": (bad_reason_for_histogram, error_code_histogram_of, histogram_messages),
    "AVERAGING_BLOCK_AGGREGATION": (bad_reason_for_duration, mean_duration_of, mean_messages),
}


def output_messages(records: DataFrame, job: str, pointer: str = DEFAULT_FILTER_POINTER, values: list[str] | None = None) -> DataFrame:
    """The job's output messages: key and value bytes as published to the output topic."""
    if job == "FILTER":
        out = filter_records(records, pointer, DEFAULT_FILTER_VALUES if values is None else values)
        return out.select(F.encode("msg_key", "UTF-8").alias("key"), F.encode("payload", "UTF-8").alias("value"))
    if job == "ANONYMIZATION":
        out = anonymize_records(records)
        return out.select(F.encode("msg_key", "UTF-8").alias("key"), F.encode("payload", "UTF-8").alias("value"))
    if job in AGGREGATIONS:
        _, aggregate, encoded = AGGREGATIONS[job]
        return encoded(aggregate(decode_messages(records))).select("key", "value")
    raise ValueError(f"unknown job {job!r}")


def run_batch_job(
    spark: SparkSession,
    folder: str,
    job: str,
    output_dir: str,
    quarantine_dir: str,
    pointer: str = DEFAULT_FILTER_POINTER,
    values: list[str] | None = None,
) -> None:
    """Run one job over a stored topic: publish its messages and quarantine what it rejects.

    The topic is read and parsed once, into a table that both outputs are made
    from. Both folders are written whole (overwrite), so a rerun replaces the
    previous result instead of adding to it.
    """
    records = tables.signal_records(spark, folder)
    envelope = ["topic_partition", "msg_offset", "msg_key", "msg_ts"]
    if job in AGGREGATIONS:
        reason, aggregate, encoded = AGGREGATIONS[job]
        decoded = decode_messages(records, (*envelope, "payload")).withColumn("reason", reason())
        rows = stage_table(decoded.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload"))), "decoded")
        messages = encoded(aggregate(rows)).select("key", "value")
    elif job in ("FILTER", "ANONYMIZATION"):
        results = record_results(records, job, pointer, DEFAULT_FILTER_VALUES if values is None else values)
        rows = stage_table(results.dropDuplicates(MESSAGE_KEY), "results")
        messages = rows.filter(F.col("out").isNotNull()).select(F.encode("msg_key", "UTF-8").alias("key"), F.encode("out", "UTF-8").alias("value"))
    else:
        raise ValueError(f"unknown job {job!r}")
    messages.write.mode("overwrite").parquet(output_dir)
    rejected = rows.filter(F.col("reason").isNotNull()).select(*envelope, "payload", "reason")
    rejected.dropDuplicates(MESSAGE_KEY).write.mode("overwrite").parquet(quarantine_dir)


WINDOW_KEY = ["event_type", "window_start", "window_end"]


def result_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failures and successes per event type and second (the top split of the counters job)."""
    return outcome_counters_job(spark, folder).select(*WINDOW_KEY, "failed_result", "successful_result")


def error_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per error class (first digit 4, 5 or 6 of the error code) per event type and second."""
    return outcome_counters_job(spark, folder).select(*WINDOW_KEY, "err_starts_4", "err_starts_5", "err_starts_6")


def sub_cause_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failures with a sub-cause, and of those DNS and Diameter ones, per event type and second."""
    return outcome_counters_job(spark, folder).select(*WINDOW_KEY, "has_sub_cause", "protocol_dns", "protocol_diameter")


def diameter_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Diameter failures per sub-error class (first digit 3, 4 or 5) per event type and second."""
    return outcome_counters_job(spark, folder).select(
        *WINDOW_KEY, "protocol_diameter_err_starts_3", "protocol_diameter_err_starts_4", "protocol_diameter_err_starts_5"
    )


def duration_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count and exact sum of durations per event type and second (late messages dropped)."""
    return mean_duration_job(spark, folder).select(*WINDOW_KEY, "event_count", "duration_sum")


def average_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Mean duration per event type and second (late messages dropped)."""
    return mean_duration_job(spark, folder).select(*WINDOW_KEY, "mean_duration")


def published_filter_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The FILTER job's output as topic messages: key unchanged, value the compact record."""
    return output_messages(tables.signal_records(spark, folder), "FILTER")
