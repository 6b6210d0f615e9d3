"""Window aggregations of the three aggregation jobs.

* outcome counters: eleven counts of failures, successes and failure classes;
* error-code histogram: the number of messages per exact error code;
* duration totals: count, exact sum and mean of EndTime - StartTime.

All are grouped by event type and an epoch-aligned tumbling window on the
message timestamp. Every aggregate is a plain Spark aggregate, so Spark
pre-aggregates each input partition before the shuffle and a hot event type
costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probeflow.operators.decode import has_code, is_failed, present

# The eleven outcome counters, in their published order.
COUNTER_NAMES = [
    "failed_result",
    "successful_result",
    "err_starts_4",
    "err_starts_5",
    "err_starts_6",
    "has_sub_cause",
    "protocol_dns",
    "protocol_diameter",
    "protocol_diameter_err_starts_3",
    "protocol_diameter_err_starts_4",
    "protocol_diameter_err_starts_5",
]

# Decoded columns each aggregation reads (besides the message key and time).
COUNTER_INPUTS = ["event_type", "result_text", "error_code_text", "sub_cause_type", "sub_protocol", "sub_error"]
HISTOGRAM_INPUTS = ["event_type", "cause_type", "error_code_type", "error_code_long"]
DURATION_INPUTS = ["event_type", "start_time", "end_time"]

# Sub-protocol names matched exactly (case and spaces count).
DNS = "DNS"
DIAMETER = "Diameter"


def _starts(col: str, digit: str) -> Column:
    return F.coalesce(F.col(col).startswith(digit), F.lit(False))


def counter_conditions() -> dict[str, Column]:
    """Boolean condition of each counter over a decoded message."""
    failed = is_failed()
    sub = failed & present("sub_cause_type")
    dns = sub & F.coalesce(F.col("sub_protocol") == DNS, F.lit(False))
    diameter = sub & F.coalesce(F.col("sub_protocol") == DIAMETER, F.lit(False))
    return {
        "failed_result": failed,
        "successful_result": ~failed,
        "err_starts_4": failed & _starts("error_code_text", "4"),
        "err_starts_5": failed & _starts("error_code_text", "5"),
        "err_starts_6": failed & _starts("error_code_text", "6"),
        "has_sub_cause": sub,
        "protocol_dns": dns,
        "protocol_diameter": diameter,
        "protocol_diameter_err_starts_3": diameter & _starts("sub_error", "3"),
        "protocol_diameter_err_starts_4": diameter & _starts("sub_error", "4"),
        "protocol_diameter_err_starts_5": diameter & _starts("sub_error", "5"),
    }


def counter_aggregates() -> list[Column]:
    return [F.count_if(cond).alias(name) for name, cond in counter_conditions().items()]


def tumbling(ts: str, size: str) -> Column:
    """Epoch-aligned, half-open window [start, start + size) holding ``ts``."""
    return F.window(F.col(ts), size)


def outcome_counters(
    messages: DataFrame, size: str, ts: str = "msg_ts", with_end: bool = True, more: dict[str, Column] | None = None
) -> DataFrame:
    """The eleven counters, and aggregates named in ``more``, per event type and window over good messages."""
    grouped = messages.groupBy("event_type", tumbling(ts, size).alias("window")).agg(
        *counter_aggregates(), *[column.alias(name) for name, column in (more or {}).items()]
    )
    return _flatten_window(grouped, with_end, [*COUNTER_NAMES, *(more or {})])


def error_code_histogram(messages: DataFrame, size: str, ts: str = "msg_ts") -> DataFrame:
    """Map of exact error code to message count per event type and window.

    Messages without a code keep their group (as an empty map). The first
    aggregation counts (group, code) pairs with map-side combining; the second
    only sees one row per distinct code of a group.
    """
    code = F.when(has_code(), F.col("error_code_long"))
    per_code = messages.groupBy(
        "event_type", tumbling(ts, size).alias("window"), code.alias("code")
    ).agg(F.count(F.lit(1)).alias("n"))
    entries = F.sort_array(
        F.collect_list(F.when(F.col("code").isNotNull(), F.struct(F.col("code"), F.col("n"))))
    )
    grouped = per_code.groupBy("event_type", "window").agg(F.map_from_entries(entries).alias("histogram"))
    return _flatten_window(grouped, True, ["histogram"])


def duration() -> Column:
    """EndTime - StartTime of a decoded message; NULL only if the difference overflows a BIGINT."""
    return F.try_subtract(F.col("end_time"), F.col("start_time"))


def duration_aggregates() -> list[Column]:
    """Count and exact sum of durations; :func:`with_mean_duration` completes them."""
    return [F.count(F.lit(1)).alias("event_count"), F.sum(duration().cast("decimal(19,0)")).alias("duration_sum")]


def with_mean_duration(totals: DataFrame) -> DataFrame:
    """Add the mean of :func:`duration_aggregates`, and make their sum a BIGINT (NULL beyond one)."""
    mean = F.col("duration_sum").cast("double") / F.col("event_count").cast("double")
    return totals.withColumn("mean_duration", mean).withColumn("duration_sum", F.col("duration_sum").try_cast("bigint"))


def duration_totals(messages: DataFrame, size: str, ts: str = "msg_ts") -> DataFrame:
    """Count, exact sum (NULL beyond a BIGINT) and mean of EndTime - StartTime per event type and window."""
    grouped = messages.groupBy("event_type", tumbling(ts, size).alias("window")).agg(*duration_aggregates())
    return _flatten_window(with_mean_duration(grouped), True, ["event_count", "duration_sum", "mean_duration"])


def _flatten_window(df: DataFrame, with_end: bool, values: list[str]) -> DataFrame:
    cols = [F.col("event_type"), F.col("window.start").alias("window_start")]
    if with_end:
        cols.append(F.col("window.end").alias("window_end"))
    return df.select(*cols, *values)
