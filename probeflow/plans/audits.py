"""Audits of the raw signalling topic: decoding, duplicates, bad messages, lateness.

These answer operational questions about the topic itself: what every
message decodes to, which messages were read twice or sent twice, which ones
a job must quarantine and why, how field types drift, which messages the
windowed jobs drop as late, which windows a live job still holds open, and
whether masked output still leaks a subscriber number.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probeflow.functions.json_fields import compact_json, with_pointer_field
from probeflow.operators import aggregates as agg
from probeflow.operators.decode import (
    bad_for_anonymization,
    bad_for_counters,
    bad_for_duration,
    bad_for_histogram,
    bad_json,
    bad_reason_for_anonymization,
    bad_reason_for_counters,
    bad_reason_for_duration,
    bad_reason_for_histogram,
    decode_messages,
    subscriber,
)
from probeflow.operators.lateness import mark_late, window_end_of, with_clock
from probeflow.operators.messages import (
    DEFAULT_OFFSET_BUCKET,
    MESSAGE_KEY,
    distinct_messages,
    offset_bucket,
)
from probeflow.operators.records import filter_flag_on_decoded, mask, with_masking_token
from probeflow.plans.reports import decoded_distinct
from probeflow.sources import tables
from probeflow.sources.shared import stage_table


def decode_signal_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct message decoded into the typed fields the jobs read."""
    d = decoded_distinct(spark, folder)
    valid = F.col("valid_json")
    return d.select(
        "topic_partition",
        "msg_offset",
        "msg_ts",
        "valid_json",
        "event_type",
        "result_text",
        "error_code_text",
        "error_code_long",
        F.when(valid, F.col("sub_cause_type") != "missing").alias("has_sub_cause"),
        "sub_protocol",
        "sub_error",
        "start_time",
        "end_time",
        "served_user",
    )


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """(partition, offset) pairs stored more than once, with their row count."""
    keys = tables.signal_records(spark, folder).select(*MESSAGE_KEY)
    return keys.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)


def producer_retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that repeat an earlier message of the same partition: same key, timestamp and payload.

    Payloads are compared by length and SHA-256 digest, so the shuffle moves
    a 32-byte digest instead of the record.
    """
    r = tables.signal_records(spark, folder)
    r = r.filter(F.col("payload").isNotNull() & (F.length("payload") > 0)).select(
        "topic_partition", "msg_offset", "msg_ts", "msg_key",
        F.octet_length("payload").alias("n_bytes"), F.sha2(F.col("payload"), 256).alias("digest"),
    )
    r = distinct_messages(r)
    copies = Window.partitionBy("topic_partition", "msg_ts", "msg_key", "n_bytes", "digest")
    r = r.withColumn("original_offset", F.min("msg_offset").over(copies))
    return r.filter(F.col("msg_offset") > F.col("original_offset")).select(
        "topic_partition", "msg_offset", "original_offset"
    )


def quarantine_flags(decoded: DataFrame, keep: tuple[str, ...] = (*MESSAGE_KEY, "msg_ts")) -> DataFrame:
    """Which jobs reject each message, for the messages that at least one rejects."""
    flags = decoded.select(
        *keep,
        bad_json().alias("bad_json"),
        bad_for_anonymization().alias("bad_for_anonymization"),
        bad_for_counters().alias("bad_for_counters"),
        bad_for_histogram().alias("bad_for_histogram"),
        bad_for_duration().alias("bad_for_duration"),
    )
    return flags.filter(reduce(or_, [F.col(c) for c in FLAG_COLUMNS]))


FLAG_COLUMNS = ["bad_json", "bad_for_anonymization", "bad_for_counters", "bad_for_histogram", "bad_for_duration"]


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Messages at least one job must reject, with which jobs reject them."""
    return quarantine_flags(decode_messages(tables.signal_records(spark, folder))).distinct()


def write_quarantine(spark: SparkSession, folder: str, quarantine_dir: str) -> None:
    """Write the quarantined messages with their raw payload and flags."""
    keep = (*MESSAGE_KEY, "msg_ts", "msg_key", "payload")
    bad = quarantine_flags(decode_messages(tables.signal_records(spark, folder), keep), keep)
    bad.dropDuplicates(MESSAGE_KEY).write.mode("overwrite").parquet(quarantine_dir)


PROFILED_FIELDS = [
    ("/eventRecordHeader/EventId", "event_type_type"),
    ("/eventRecordHeader/Result", "result_type"),
    ("/eventRecordHeader/StartTime", "start_time_type"),
    ("/eventRecordHeader/EndTime", "end_time_type"),
    ("/eventRecordHeader/Cause", "cause_type"),
    ("/eventRecordHeader/Cause/ErrorCode", "error_code_type"),
    ("/eventRecordHeader/Cause/SubCause", "sub_cause_type"),
    ("/eventRecordHeader/Cause/SubCause/SubProtocol", "sub_protocol_type"),
    ("/eventRecordHeader/Cause/SubCause/SubError", "sub_error_type"),
    ("/eventRecordHeader/KeyIds/ServedUser", "served_user_type"),
]


def field_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per field path and JSON type found there, over valid messages."""
    d = decoded_distinct(spark, folder, F.col("valid_json"), [c for _, c in PROFILED_FIELDS])
    pairs = F.array(*[F.struct(F.lit(p).alias("field_path"), F.col(c).alias("json_type")) for p, c in PROFILED_FIELDS])
    exploded = d.select(F.inline(pairs))
    return exploded.groupBy("field_path", "json_type").agg(F.count(F.lit(1)).alias("message_count"))


def late_messages(spark: SparkSession, folder: str, bucket_width: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Distinct messages good for the histogram job with their clock and late flag."""
    decoded = decode_messages(tables.signal_records(spark, folder))
    return mark_late(decoded, ~bad_for_histogram(), bucket_width=bucket_width)


def late_dropped_records(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the windowed jobs drop as late, with the clock that made them late."""
    late = late_messages(spark, folder).filter(F.col("is_late"))
    return late.select("topic_partition", "msg_offset", "event_type", "msg_ts", "window_end", "clock_ts")


def late_drop_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Kept and late messages per event type and hour of their own timestamp."""
    m = late_messages(spark, folder)
    grouped = m.groupBy("event_type", agg.tumbling("msg_ts", "1 hour").alias("w")).agg(
        F.count_if(~F.col("is_late")).alias("kept_count"), F.count_if(F.col("is_late")).alias("late_count")
    )
    return grouped.select("event_type", F.col("w.start").alias("window_start"), "kept_count", "late_count")


def open_windows_at_end(spark: SparkSession, folder: str) -> DataFrame:
    """One-second windows still open at the end of the data (ending after the last timestamp)."""
    good = decoded_distinct(spark, folder, ~bad_for_histogram(), ["event_type"])
    grouped = good.groupBy("event_type", agg.tumbling("msg_ts", "1 second").alias("w")).agg(
        F.count(F.lit(1)).alias("message_count"), F.max("msg_ts").alias("last_ts")
    )
    # the end of data and the windows both come from the (small) grouped rows,
    # written once so that the topic is read and parsed once
    grouped = stage_table(grouped, "open-windows")
    end_of_data = grouped.select(F.max("last_ts")).scalar()
    return grouped.filter(F.col("w.end") > end_of_data).select(
        "event_type", F.col("w.start").alias("window_start"), "message_count"
    )


def partition_minute_health(spark: SparkSession, folder: str, bucket_width: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Per partition and minute of arrival: messages, unusable payloads and messages behind the clock."""
    decoded = decode_messages(tables.signal_records(spark, folder))
    msgs = decoded.select(*MESSAGE_KEY, "msg_ts", "valid_json").distinct()
    msgs = stage_table(msgs.withColumn("offset_bucket", offset_bucket(bucket_width)), "partition-health")
    clocked = with_clock(msgs, ["topic_partition"])
    behind = F.coalesce(clocked["clock_ts"] >= window_end_of(F.col("msg_ts"), 1), F.lit(False))
    grouped = clocked.groupBy("topic_partition", agg.tumbling("msg_ts", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.count_if(~F.col("valid_json")).alias("bad_payload_count"),
        F.count_if(behind).alias("behind_count"),
    )
    return grouped.select("topic_partition", F.col("w.start").alias("window_start"), "message_count", "bad_payload_count", "behind_count")


def masked_messages(records: DataFrame, keep: list[str]) -> DataFrame:
    """Usable messages with a ``payload`` masked with their own subscriber number and the ``token``."""
    tokens = with_masking_token(records, [*keep, "payload"]).filter(F.col("token").isNotNull())
    return tokens.select(*keep, "token", mask(compact_json(F.col("payload")), F.col("token")).alias("payload"))


def anonymization_leak_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Masked messages whose 12-digit message key still appears in the masked text."""
    keep = ["topic_partition", "msg_offset", "msg_key"]
    m = masked_messages(tables.signal_records(spark, folder), keep)
    leaks = m.filter(F.col("msg_key").rlike(r"^[0-9]{12}$") & F.col("payload").contains(F.col("msg_key")))
    return leaks.select("topic_partition", "msg_offset", "msg_key", "token").dropDuplicates(MESSAGE_KEY)


def failed_events(records: DataFrame) -> DataFrame:
    """Failed events (Result text contains '1') with masked ``payload``, or raw with the ``reason`` it cannot be masked."""
    keep = ["topic_partition", "msg_offset", "msg_key", "msg_ts"]
    decoded = decode_messages(records, (*keep, "payload"))
    chosen = decoded.filter(F.col("valid_json") & F.coalesce(F.col("result_text"), F.lit("")).contains("1"))
    masked = mask(compact_json(F.col("payload")), subscriber())
    return chosen.select(
        *keep, F.when(bad_for_anonymization(), F.col("payload")).otherwise(masked).alias("payload"), bad_reason_for_anonymization().alias("reason")
    )


def filter_then_anonymize(spark: SparkSession, folder: str) -> DataFrame:
    """Failed events only, each with its subscriber number masked."""
    masked = failed_events(tables.signal_records(spark, folder)).filter(F.col("reason").isNull())
    return masked.drop("reason").dropDuplicates(MESSAGE_KEY)


def write_failed_events(spark: SparkSession, folder: str, output_dir: str, quarantine_dir: str) -> None:
    """Write the masked failed events, and apart from them those that cannot be masked, raw with the reason."""
    rows = stage_table(failed_events(tables.signal_records(spark, folder)).dropDuplicates(MESSAGE_KEY), "failed-events")
    rows.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(output_dir)
    rows.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_dir)


def anonymized_hourly_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All maskable messages, masked, with their UTC date and hour."""
    keep = ["topic_partition", "msg_offset", "msg_ts"]
    m = masked_messages(tables.signal_records(spark, folder), keep).drop("token").dropDuplicates(MESSAGE_KEY)
    micros = F.unix_micros("msg_ts")
    return m.select(
        F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int")).alias("event_date"),
        F.pmod(F.floor(micros / F.lit(3_600_000_000)), F.lit(24)).cast("int").alias("event_hour"),
        "topic_partition", "msg_offset", "msg_ts", "payload",
    )


def anonymized_hourly_export(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the hourly masked export (see :func:`write_anonymized_hourly`)."""
    return anonymized_hourly_rows(spark, folder)


def write_anonymized_hourly(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write the masked export partitioned by event_date and event_hour.

    Dynamic partition overwrite replaces exactly the partitions a run writes,
    so a rerun never duplicates rows and leaves other hours alone.
    """
    rows = anonymized_hourly_rows(spark, folder)
    (
        rows.hint("rebalance", "event_date", "event_hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date", "event_hour")
        .parquet(out_dir)
    )


def filtered_outcome_counters(
    spark: SparkSession,
    folder: str,
    pointer: str = "/eventRecordHeader/KeyIds/ServedUser",
    values: list[str] | None = None,
) -> DataFrame:
    """Hourly outcome counters over only the messages a FILTER condition keeps."""
    values = ["970000000001"] if values is None else values
    records = tables.signal_records(spark, folder)
    decoded = filter_flag_on_decoded(records, pointer, values)
    good = distinct_messages(decoded).filter(F.col("_keep") & ~bad_for_counters())
    return agg.outcome_counters(good, "1 hour", with_end=False)


def quarantine_reason_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per job, first reason and hour of arrival, for a data-quality dashboard.

    Jobs are named as in the settings (FILTER, ANONYMIZATION and the three
    aggregations); each rejected message counts once per job that rejects it.
    """
    d = decoded_distinct(spark, folder)
    reasons = F.array(
        F.struct(F.lit("FILTER").alias("job"), F.when(bad_json(), F.lit("invalid_json")).alias("reason")),
        F.struct(F.lit("ANONYMIZATION").alias("job"), bad_reason_for_anonymization().alias("reason")),
        F.struct(F.lit("BASIC_BLOCK_AGGREGATION").alias("job"), bad_reason_for_counters().alias("reason")),
        F.struct(F.lit("UNBIASED_BLOCK_AGGREGATION").alias("job"), bad_reason_for_histogram().alias("reason")),
        F.struct(F.lit("AVERAGING_BLOCK_AGGREGATION").alias("job"), bad_reason_for_duration().alias("reason")),
    )
    rejected = d.select("msg_ts", F.inline(reasons)).filter(F.col("reason").isNotNull())
    grouped = rejected.groupBy("job", "reason", agg.tumbling("msg_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("message_count")
    )
    return grouped.select("job", "reason", F.col("w.start").alias("window_start"), "message_count")


def lateness_profile(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per partition: late messages and how far behind the clock they arrive.

    ``behind`` is clock_ts - window_end in milliseconds: a grace period of at
    least that long would have kept the message. Percentiles are approximate
    (bounded summaries per partition); the count and maximum are exact.
    """
    late = late_messages(spark, folder).filter(F.col("is_late"))
    behind = (F.unix_millis("clock_ts") - F.unix_millis("window_end")).alias("behind_ms")
    grouped = late.select("topic_partition", behind).groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("late_count"),
        F.percentile_approx("behind_ms", [0.5, 0.95], accuracy).alias("q"),
        F.max("behind_ms").alias("max_behind_ms"),
    )
    return grouped.select(
        "topic_partition", "late_count",
        F.col("q")[0].alias("p50_behind_ms"), F.col("q")[1].alias("p95_behind_ms"), "max_behind_ms",
    )


def event_type_partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Good messages per event type and topic partition, and how far each one's clock is behind the newest."""
    counts = (
        decoded_distinct(spark, folder, ~bad_for_histogram(), ["event_type"])
        .groupBy("event_type", "topic_partition")
        .agg(F.count(F.lit(1)).alias("message_count"), F.max("msg_ts").alias("partition_clock"))
    )
    # a row per event type and partition is left: both totals are small
    whole, everything = Window.partitionBy("event_type"), Window.partitionBy(F.lit(0))
    return counts.withColumn("global_clock", F.max("partition_clock").over(everything)).select(
        "event_type",
        "topic_partition",
        "message_count",
        (F.col("message_count") / F.sum("message_count").over(whole)).alias("type_share"),
        "partition_clock",
        (F.unix_micros("global_clock") - F.unix_micros("partition_clock")).alias("clock_lag_us"),
    )


# Reference SQL (DuckDB, tables as views) for the audits whose result plain SQL states.

DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT topic_partition, msg_offset, CAST(count(*) AS BIGINT) AS row_count
FROM signal_records
GROUP BY topic_partition, msg_offset
HAVING count(*) > 1
"""

PRODUCER_RETRY_DUPLICATES_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic_partition, msg_offset) *
  FROM signal_records
  WHERE payload IS NOT NULL AND payload <> ''
), c AS (
  SELECT topic_partition, msg_offset,
         min(msg_offset) OVER (PARTITION BY topic_partition, msg_ts, msg_key, payload) AS original_offset
  FROM m
)
SELECT topic_partition, msg_offset, original_offset FROM c WHERE msg_offset > original_offset
"""


def pointer_texts(spark: SparkSession, folder: str, pointer: str = "/eventRecordHeader/KeyIds/ServedUser") -> DataFrame:
    """Per distinct message: whether it is valid JSON and the text at ``pointer`` ('' when missing)."""
    texts = with_pointer_field(tables.signal_records(spark, folder), [*MESSAGE_KEY, "msg_ts"], pointer)
    return texts.distinct()


def subscriber_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct message: ServedUser and the subscriber number masked by the masking job (NULL when unusable)."""
    d = decoded_distinct(spark, folder)
    return d.select(*MESSAGE_KEY, "served_user", F.when(~bad_for_anonymization(), subscriber()).alias("subscriber"))


def event_type_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages re-keyed by event type (the text of EventId), as the aggregation jobs group them."""
    d = decoded_distinct(spark, folder).filter(~bad_for_histogram())
    return d.select("event_type", *MESSAGE_KEY, "msg_ts")


def window_assignments(spark: SparkSession, folder: str, size: str = "1 second") -> DataFrame:
    """Each message with an event type and its epoch-aligned tumbling window [start, end)."""
    d = decoded_distinct(spark, folder).filter(~bad_for_histogram())
    w = agg.tumbling("msg_ts", size)
    return d.select(*MESSAGE_KEY, "event_type", "msg_ts", w.start.alias("window_start"), w.end.alias("window_end"))
