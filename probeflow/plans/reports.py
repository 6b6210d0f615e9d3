"""Reports over the whole stored signalling topic, without late dropping.

Hourly versions of the three aggregation jobs, a daily summary per event
type, error-code and sub-error rankings, per-subscriber activity and
approximate dashboards. All read distinct messages once, decode them once and
aggregate with map-side combining, so hot event types and the hot subscriber
collapse before any shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probeflow.functions.encoding import MAX_TS_MILLIS, MIN_TS_MILLIS
from probeflow.functions.json_fields import DIGITS_TEXT
from probeflow.operators import aggregates as agg
from probeflow.operators.decode import (
    DECODED_MESSAGES_CTE,
    bad_for_anonymization,
    bad_for_counters,
    bad_for_duration,
    bad_for_histogram,
    decode_messages,
    has_code,
    is_failed,
    present,
    subscriber,
)
from probeflow.operators.hotspots import failure_groups
from probeflow.operators.messages import distinct_messages
from probeflow.operators.recovery import recovered_failures
from probeflow.operators.sessions import activity_sessions
from probeflow.operators.shifts import mean_shifts
from probeflow.operators.sip import device_outcomes, sip_messages
from probeflow.session import shared_work_dir
from probeflow.sources import tables
from probeflow.sources.shared import stage_table

HOUR = "1 hour"
SKETCH_SIZE = 14  # binary logarithm of a sketch's registers: about 1% error
MINUTE = "1 minute"


def decoded_distinct(
    spark: SparkSession, folder: str, good: Column | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Decoded fields of each distinct message of the signalling topic.

    ``good`` keeps only the messages a report reads and ``columns`` the
    decoded fields it needs; both apply before de-duplication, so its
    shuffle carries only those rows and columns (copies are identical, so
    this is the same as de-duplicating first).
    """
    d = decode_messages(tables.signal_records(spark, folder))
    if good is not None:
        d = d.filter(good)
    if columns is not None:
        d = d.select("topic_partition", "msg_offset", "msg_ts", *columns)
    return distinct_messages(d)


def hourly_outcome_counters_from(records: DataFrame) -> DataFrame:
    """Outcome counters per event type and hour over the good messages of ``records``."""
    good = decode_messages(records).filter(~bad_for_counters()).select(
        "topic_partition", "msg_offset", "msg_ts", *agg.COUNTER_INPUTS
    )
    return agg.outcome_counters(distinct_messages(good), HOUR)


def hourly_outcome_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counters per event type and hour over all good messages."""
    return hourly_outcome_counters_from(tables.signal_records(spark, folder))


def hourly_error_code_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Exact error-code histogram per event type and hour over all good messages."""
    good = decoded_distinct(spark, folder, ~bad_for_histogram(), agg.HISTOGRAM_INPUTS)
    return agg.error_code_histogram(good, HOUR)


def hourly_mean_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Count, exact sum and mean duration per event type and hour over all good messages."""
    good = decoded_distinct(spark, folder, ~bad_for_duration(), agg.DURATION_INPUTS)
    return agg.duration_totals(good, HOUR)


def outcome_counters_by_start_time(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counters per event type and minute of the record's own StartTime.

    Messages whose StartTime is missing or not an integer number or a string
    of decimal digits are left out.
    """
    usable_start = (
        (F.col("start_time_type") == "integer")
        | ((F.col("start_time_type") == "string") & F.col("start_time_text").rlike(DIGITS_TEXT))
    )
    in_range = F.col("start_time").between(MIN_TS_MILLIS, MAX_TS_MILLIS)
    d = decoded_distinct(spark, folder, ~bad_for_counters() & usable_start & in_range, [*agg.COUNTER_INPUTS, "start_time"])
    good = d.withColumn("event_ts", F.timestamp_millis(F.col("start_time")))
    return agg.outcome_counters(good, MINUTE, ts="event_ts", with_end=False)


def daily_event_type_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per event type and UTC day: volume, failures, failure share, mean duration, top code."""
    needed = ["event_type", "result_text", "start_time_type", "end_time_type", "start_time", "end_time",
              "cause_type", "error_code_type", "error_code_long"]
    d = decoded_distinct(spark, folder, ~bad_for_histogram(), needed)
    d = d.withColumn(
        "event_date", F.date_from_unix_date(F.floor(F.unix_micros("msg_ts") / F.lit(86_400_000_000)).cast("int"))
    )
    has_both = present("start_time_type") & present("end_time_type")
    duration = F.when(has_both, agg.duration())
    code = F.when(has_code(), F.col("error_code_long"))
    # one pass: counts per (event type, day, code), then per (event type, day)
    per_code = d.groupBy("event_type", "event_date", code.alias("code")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_failed()).alias("failed"),
        F.sum(duration.cast("decimal(19,0)")).alias("duration_sum"),
        F.count(duration).alias("duration_n"),
    )
    # most frequent code, ties to the smaller code: the max of (count, inverted code)
    best = F.max(F.when(F.col("code").isNotNull(), F.struct(F.col("n"), F.bitwise_not("code").alias("inverted"))))
    out = per_code.groupBy("event_type", "event_date").agg(
        F.sum("n").alias("message_count"),
        F.sum("failed").alias("failed_count"),
        (F.sum("duration_sum") / F.sum("duration_n")).alias("mean_duration"),
        best.alias("best"),
    )
    return out.select(
        "event_type",
        "event_date",
        F.col("message_count").cast("bigint"),
        F.col("failed_count").cast("bigint"),
        (F.col("failed_count") / F.col("message_count")).alias("failed_share"),
        F.col("mean_duration").cast("double"),
        F.bitwise_not("best.inverted").alias("top_error_code"),
    )


def top_error_codes_per_event_type(spark: SparkSession, folder: str, top_n: int = 3) -> DataFrame:
    """The ``top_n`` most frequent error codes of each event type (ties to the smaller code)."""
    d = decoded_distinct(spark, folder, ~bad_for_histogram() & has_code(), ["event_type", "error_code_long"])
    counts = d.groupBy("event_type", F.col("error_code_long").alias("error_code")).agg(
        F.count(F.lit(1)).alias("message_count")
    )
    w = Window.partitionBy("event_type").orderBy(F.col("message_count").desc(), F.col("error_code").asc())
    ranked = counts.withColumn("code_rank", F.row_number().over(w)).filter(F.col("code_rank") <= top_n)
    return ranked.select("event_type", F.col("code_rank").cast("int"), "error_code", "message_count")


def sub_error_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per event type, hour, exact sub-protocol and sub-error."""
    d = decoded_distinct(
        spark, folder,
        ~bad_for_histogram() & is_failed() & (F.col("cause_type") == "object") & (F.col("sub_cause_type") == "object"),
        ["event_type", "sub_protocol", "sub_error"],
    )
    grouped = d.groupBy(
        "event_type", agg.tumbling("msg_ts", HOUR).alias("window"), "sub_protocol", "sub_error"
    ).agg(F.count(F.lit(1)).alias("failure_count"))
    return grouped.select(
        "event_type", F.col("window.start").alias("window_start"), "sub_protocol", "sub_error", "failure_count"
    )


def subscriber_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages with a usable ServedUser, with their ``subscriber`` number."""
    d = decoded_distinct(
        spark, folder, ~bad_for_anonymization(), ["served_user", "event_type", "event_type_type", "result_text"]
    )
    return d.withColumn("subscriber", subscriber())


def subscriber_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber: messages, failures and distinct event types.

    The distinct count is planned as a two-level aggregation keyed by
    (subscriber, event type) first, so the hot subscriber is pre-aggregated
    per input partition.
    """
    s = subscriber_messages(spark, folder)
    return s.groupBy("subscriber").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.count_if(is_failed()).alias("failed_count"),
        F.count_distinct(F.col("event_type")).alias("event_type_count"),
    )


def subscriber_sessions(spark: SparkSession, folder: str, gap_ms: int = 30_000) -> DataFrame:
    """Each subscriber's sessions of activity, split where nothing came for more than ``gap_ms``."""
    return activity_sessions(subscriber_messages(spark, folder), "subscriber", is_failed(), gap_ms)


def sip_messages_table(spark: SparkSession, folder: str) -> DataFrame:
    """The SIP messages of all records, written as a table to the shared folder and read from it."""
    return stage_table(sip_messages(tables.signal_records(spark, folder)), "sip-messages")


def device_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, failures and distinct subscribers per handset software (User-Agent).

    Messages are added up per device and subscriber first, so neither a common
    device nor the messages without one are counted in a single task.
    """
    outcomes = device_outcomes(tables.signal_records(spark, folder))
    users = outcomes.groupBy("user_agent", "subscriber").agg(F.count("*").alias("messages"), F.count_if(is_failed()).alias("failures"))
    counts = users.groupBy("user_agent").agg(
        F.sum("messages").alias("message_count"), F.sum("failures").alias("failed_count"), F.count("subscriber").alias("subscriber_count")
    )
    return counts.select("user_agent", "message_count", "failed_count", (F.col("failed_count") / F.col("message_count")).alias("failed_share"), "subscriber_count")


def failure_hotspots(spark: SparkSession, folder: str, min_messages: int = 20, min_lift: float = 1.5) -> DataFrame:
    """What failing messages have in common: event type, handset software, topic partition or any mix of these.

    Messages are added up per combination before the groups are formed, so a
    common event type or device costs no more than a rare one.
    """
    outcomes = device_outcomes(tables.signal_records(spark, folder)).where("event_type is not null")
    attributes = ["event_type", "user_agent", "topic_partition"]
    counts = outcomes.groupBy(*attributes).agg(F.count("*").alias("messages"), F.count_if(is_failed()).alias("failures"))
    return failure_groups(stage_table(counts, "failure-hotspots"), attributes, min_messages, min_lift)


def failure_recovery_report(spark: SparkSession, folder: str, within_ms: int = 300_000) -> DataFrame:
    """Per event type and error code, the failures that the same subscriber overcame within ``within_ms``.

    A success of the same event type in any topic partition counts, if it came later.
    """
    good = ~bad_for_anonymization() & present("event_type_type") & present("result_type")
    messages = decoded_distinct(spark, folder, good, ["served_user", "event_type", "result_text", "error_code_text"])
    named = messages.select("msg_ts", subscriber().alias("subscriber"), "event_type", "result_text", F.col("error_code_text").alias("error_code"))
    return recovered_failures(named, ["subscriber", "event_type"], is_failed(), "error_code", within_ms)


def store_subscriber_sketches(spark: SparkSession, folder: str, table: str) -> None:
    """Write one summary of distinct subscribers per event type and hour to ``table``.

    Hours that are stored again replace their earlier summaries.
    """
    hour = F.date_format("msg_ts", "yyyy-MM-dd-HH").alias("hour")
    messages = subscriber_messages(spark, folder).filter(present("event_type_type"))
    hourly = messages.groupBy("event_type", hour).agg(
        F.count(F.lit(1)).alias("message_count"), F.hll_sketch_agg("subscriber", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    hourly.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(table)


def daily_distinct_subscribers(spark: SparkSession, table: str) -> DataFrame:
    """Messages and distinct subscribers per event type and day, and per day (event type NULL), from stored summaries alone."""
    hourly = spark.read.schema("event_type string, message_count bigint, sketch binary, hour string").parquet(table)
    days = hourly.withColumn("day", F.to_date(F.substring("hour", 1, 10)))
    values = [F.sum("message_count").alias("message_count"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("subscriber_estimate")]
    total = days.groupBy("day").agg(*values).select(F.lit(None).cast("string").alias("event_type"), "day", "message_count", "subscriber_estimate")
    return days.groupBy("event_type", "day").agg(*values).union(total)


def stored_subscriber_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Daily distinct subscribers, by way of hourly summaries stored in the shared folder."""
    table = f"{shared_work_dir(spark)}/subscriber-sketches/{uuid.uuid4().hex}"
    store_subscriber_sketches(spark, folder, table)
    return daily_distinct_subscribers(spark, table)


def duration_shift_alerts(spark: SparkSession, folder: str, slack: int = 200, threshold: int = 10_000) -> DataFrame:
    """Episodes in which an event type's durations (ms) stay above its usual mean."""
    good = decoded_distinct(spark, folder, ~bad_for_duration(), agg.DURATION_INPUTS)
    # written once: each type's mean is needed before its first message is judged
    duration = F.col("end_time").cast("decimal(19,0)") - F.col("start_time").cast("decimal(19,0)")
    values = stage_table(good.select("event_type", "msg_ts", "topic_partition", "msg_offset", duration.alias("value")), "durations")
    shifts = mean_shifts(values, "event_type", ["msg_ts", "topic_partition", "msg_offset"], slack, threshold)
    return shifts.select(
        "event_type", "first.topic_partition", "first.msg_offset", "started_at", F.col("first.msg_ts").alias("alerted_at"),
        "message_count", F.col("peak_excess").try_cast("bigint").alias("peak_excess"),
    )


def top_subscribers(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` subscribers with the most messages (ties by subscriber)."""
    counts = subscriber_messages(spark, folder).groupBy("subscriber").agg(F.count(F.lit(1)).alias("message_count"))
    top = counts.orderBy(F.col("message_count").desc(), F.col("subscriber").asc()).limit(top_n)
    w = Window.orderBy(F.col("message_count").desc(), F.col("subscriber").asc())
    return top.select(F.row_number().over(w).cast("int").alias("subscriber_rank"), "subscriber", "message_count")


def approx_distinct_subscribers_hourly(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Exact message count and HyperLogLog++ estimate of distinct subscribers per event type and hour."""
    # subscriber messages are valid JSON already; EventId must be present
    s = subscriber_messages(spark, folder).filter(present("event_type_type"))
    grouped = s.groupBy("event_type", agg.tumbling("msg_ts", HOUR).alias("window")).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.approx_count_distinct("subscriber", rsd).alias("subscriber_estimate"),
    )
    return grouped.select(
        "event_type", F.col("window.start").alias("window_start"), "message_count",
        F.col("subscriber_estimate").cast("bigint"),
    )


def approx_duration_quantiles_hourly(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of duration per event type and hour.

    ``percentile_approx`` keeps a bounded quantile summary per group, with a
    rank error of at most n / accuracy.
    """
    d = decoded_distinct(spark, folder, ~bad_for_duration(), agg.DURATION_INPUTS)
    duration = agg.duration()
    grouped = d.groupBy("event_type", agg.tumbling("msg_ts", HOUR).alias("window")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.percentile_approx(duration, [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return grouped.select(
        "event_type",
        F.col("window.start").alias("window_start"),
        "event_count",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"),
    )


def approx_heavy_subscribers(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Subscribers holding at least ``share`` of all messages, with their counts.

    One pass of map-side combined counts per subscriber; the threshold comes
    from the total of the same counts, so nothing is collected to the driver.
    The counts (one small row per subscriber) are written once so the topic
    is parsed once. Counts are exact, which is within any approximation bound.
    """
    counts = subscriber_messages(spark, folder).groupBy("subscriber").agg(F.count(F.lit(1)).alias("estimated_count"))
    counts = stage_table(counts, "subscriber-counts")
    total = counts.select(F.sum("estimated_count")).scalar()
    return counts.filter(F.col("estimated_count") >= F.lit(share) * total).select("subscriber", "estimated_count")


# Reference SQL (DuckDB, tables as views) for the hourly reports.

HOURLY_OUTCOME_COUNTERS_SQL = (
    "WITH " + DECODED_MESSAGES_CTE.strip() + ",\n" + """good AS (
  SELECT *, coalesce(result_text = '1', false) AS failed FROM decoded_messages
  WHERE valid_json AND event_id_json_type IS NOT NULL AND result_json_type IS NOT NULL
), counted AS (
  SELECT * FROM good
  WHERE NOT (failed AND (
        coalesce(cause_json_type, '') <> 'OBJECT' OR error_code_json_type IS NULL
        OR (sub_cause_json_type IS NOT NULL AND sub_protocol_json_type IS NULL)
        OR (coalesce(sub_protocol_text = 'Diameter', false) AND sub_error_json_type IS NULL)))
)
SELECT event_id_text AS event_type, time_bucket(INTERVAL 1 HOUR, msg_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
  time_bucket(INTERVAL 1 HOUR, msg_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 1 HOUR AS window_end,
  CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed_result,
  CAST(count(*) FILTER (WHERE NOT failed) AS BIGINT) AS successful_result,
  CAST(count(*) FILTER (WHERE failed AND starts_with(error_code_text, '4')) AS BIGINT) AS err_starts_4,
  CAST(count(*) FILTER (WHERE failed AND starts_with(error_code_text, '5')) AS BIGINT) AS err_starts_5,
  CAST(count(*) FILTER (WHERE failed AND starts_with(error_code_text, '6')) AS BIGINT) AS err_starts_6,
  CAST(count(*) FILTER (WHERE failed AND sub_cause_json_type IS NOT NULL) AS BIGINT) AS has_sub_cause,
  CAST(count(*) FILTER (WHERE failed AND sub_cause_json_type IS NOT NULL AND sub_protocol_text = 'DNS') AS BIGINT) AS protocol_dns,
  CAST(count(*) FILTER (WHERE failed AND sub_cause_json_type IS NOT NULL AND sub_protocol_text = 'Diameter') AS BIGINT) AS protocol_diameter,
  CAST(count(*) FILTER (WHERE failed AND sub_cause_json_type IS NOT NULL AND sub_protocol_text = 'Diameter' AND starts_with(sub_error_text, '3')) AS BIGINT) AS protocol_diameter_err_starts_3,
  CAST(count(*) FILTER (WHERE failed AND sub_cause_json_type IS NOT NULL AND sub_protocol_text = 'Diameter' AND starts_with(sub_error_text, '4')) AS BIGINT) AS protocol_diameter_err_starts_4,
  CAST(count(*) FILTER (WHERE failed AND sub_cause_json_type IS NOT NULL AND sub_protocol_text = 'Diameter' AND starts_with(sub_error_text, '5')) AS BIGINT) AS protocol_diameter_err_starts_5
FROM counted GROUP BY 1, 2
"""
)

HOURLY_MEAN_DURATION_SQL = (
    "WITH " + DECODED_MESSAGES_CTE.strip() + """
SELECT event_id_text AS event_type, time_bucket(INTERVAL 1 HOUR, msg_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
  time_bucket(INTERVAL 1 HOUR, msg_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 1 HOUR AS window_end,
  CAST(count(*) AS BIGINT) AS event_count,
  CAST(sum(end_time_long - start_time_long) AS BIGINT) AS duration_sum,
  sum(end_time_long - start_time_long) / count(*) AS mean_duration
FROM decoded_messages
WHERE valid_json AND event_id_json_type IS NOT NULL AND start_time_json_type IS NOT NULL AND end_time_json_type IS NOT NULL
GROUP BY 1, 2
"""
)

HOURLY_ERROR_CODE_HISTOGRAM_SQL = (
    "WITH " + DECODED_MESSAGES_CTE.strip() + """,
good AS (
  SELECT event_id_text AS event_type, time_bucket(INTERVAL 1 HOUR, msg_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         CASE WHEN cause_json_type = 'OBJECT' AND error_code_json_type IS NOT NULL THEN error_code_long END AS code
  FROM decoded_messages WHERE valid_json AND event_id_json_type IS NOT NULL
), per_code AS (
  SELECT event_type, window_start, code, count(*) AS n FROM good GROUP BY ALL
)
SELECT event_type, window_start, window_start + INTERVAL 1 HOUR AS window_end,
  CAST(coalesce(map_from_entries(list(struct_pack(k := code, v := n) ORDER BY code) FILTER (WHERE code IS NOT NULL)), MAP {}) AS MAP(BIGINT, BIGINT)) AS histogram
FROM per_code GROUP BY event_type, window_start
"""
)
