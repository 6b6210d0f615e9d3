"""Decode raw signalling messages into the typed fields the jobs read.

Each message is parsed once. The result keeps, for every field the jobs look
at, its JSON type ('missing', 'null', 'string', ...) next to its text or long
value, so each job can apply its own rule for bad messages without parsing the
record again.

Fields (all under ``eventRecordHeader``): EventId, Result, StartTime, EndTime,
Cause.ErrorCode, Cause.SubCause.SubProtocol, Cause.SubCause.SubError and
KeyIds.ServedUser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probeflow.functions.json_fields import json_type_of, long_by_type, mark_rewritten_numbers, materialize, member, text_by_type, top_level, validity
from probeflow.session import apply_required_conf

HEADER = "eventRecordHeader"

# Position of the subscriber number inside ServedUser, e.g. the 12 digits
# after '<priv1>sip:' (1-based start, length), and the minimum length of a
# usable ServedUser.
SUBSCRIBER_START = 12
SUBSCRIBER_LENGTH = 12
SERVED_USER_MIN_LENGTH = 23

# Text of Result that marks a failed event; anything else is a success.
FAILED_RESULT_TEXT = "1"

# Names of the decoded columns, in output order.
DECODED_COLUMNS = [
    "valid_json",
    "event_type_type", "event_type",
    "result_type", "result_text",
    "start_time_type", "start_time_text", "start_time",
    "end_time_type", "end_time",
    "cause_type",
    "error_code_type", "error_code_text", "error_code_long",
    "sub_cause_type",
    "sub_protocol_type", "sub_protocol",
    "sub_error_type", "sub_error",
    "served_user_type", "served_user",
]


# Text schema of the header: every leaf read as its text; a nested object whose
# value has another type reads as NULL without losing its siblings.
HEADER_TEXT_SCHEMA = (
    "EventId string, Result string, StartTime string, EndTime string, "
    "Cause struct<ErrorCode string, SubCause struct<SubProtocol string, SubError string>>, "
    "KeyIds struct<ServedUser string>"
)

# Decoded fields: (name, JSON path below the header).
FIELDS = [
    ("event_id", "EventId"),
    ("result", "Result"),
    ("start", "StartTime"),
    ("end", "EndTime"),
    ("cause", "Cause"),
    ("code", "Cause.ErrorCode"),
    ("sub", "Cause.SubCause"),
    ("proto", "Cause.SubCause.SubProtocol"),
    ("sub_error", "Cause.SubCause.SubError"),
    ("user", "KeyIds.ServedUser"),
]


# Fields read as objects (their members are read, their text is not).
OBJECT_PATHS = {"Cause", "Cause.SubCause"}


def decode_messages(
    messages: DataFrame, keep: tuple[str, ...] = ("topic_partition", "msg_offset", "msg_ts"), columns: list[str] = DECODED_COLUMNS
) -> DataFrame:
    """Decode the ``payload`` of each message into ``columns``, all of :data:`DECODED_COLUMNS` or those that a job reads.

    Keeps the envelope columns in ``keep``. Three parses per message: the
    record (validity and the header's text), then the small header text
    twice, once for the text of every leaf and once as a variant that tells
    missing, explicit null and the JSON type apart. The decoded row is small
    (a few short strings and longs), so later shuffles move these rows, never
    the payloads.
    """
    apply_required_conf(messages.sparkSession)
    keep = list(keep)
    marked = F.col("_marked")
    df = messages.select(*keep, mark_rewritten_numbers(F.col("payload")).alias("_marked"))
    df = df.select(*keep, marked, top_level(marked, [HEADER]).alias("_top"))
    df = df.select(*keep, validity(marked, F.col("_top")).alias("valid_json"), member(F.col("_top"), HEADER).alias("_hdr"))
    hdr = F.when(F.col("valid_json"), F.col("_hdr"))
    df = df.select(*keep, "valid_json", F.from_json(hdr, HEADER_TEXT_SCHEMA).alias("_hs"), F.try_parse_json(hdr).alias("_hv"))

    def raw(path: str) -> Column:
        if path in OBJECT_PATHS:
            # only the JSON type of these is read
            return F.lit(None).cast("string")
        col = F.col("_hs")
        for part in path.split("."):
            col = col.getField(part)
        return col

    fields = []
    for name, path in FIELDS:
        fields += [raw(path).alias(f"_{name}_raw"), F.try_variant_get(F.col("_hv"), f"$.{path}", "variant").alias(f"_{name}_var")]
    df = df.select(*keep, "valid_json", *fields)
    typed = [json_type_of(F.col(f"_{n}_raw"), F.col(f"_{n}_var")).alias(f"_{n}_jt") for n, _ in FIELDS]
    df = df.select(*keep, "valid_json", *[F.col(f"_{n}_raw") for n, _ in FIELDS], *typed)

    def jt(n: str) -> Column:
        return F.col(f"_{n}_jt")

    def text(n: str) -> Column:
        return text_by_type(F.col(f"_{n}_raw"), jt(n))

    def long(n: str) -> Column:
        return long_by_type(F.col(f"_{n}_raw"), jt(n))

    decoded = [
        F.col("valid_json"),
        jt("event_id").alias("event_type_type"),
        text("event_id").alias("event_type"),
        jt("result").alias("result_type"),
        text("result").alias("result_text"),
        jt("start").alias("start_time_type"),
        text("start").alias("start_time_text"),
        long("start").alias("start_time"),
        jt("end").alias("end_time_type"),
        long("end").alias("end_time"),
        jt("cause").alias("cause_type"),
        jt("code").alias("error_code_type"),
        text("code").alias("error_code_text"),
        long("code").alias("error_code_long"),
        jt("sub").alias("sub_cause_type"),
        jt("proto").alias("sub_protocol_type"),
        text("proto").alias("sub_protocol"),
        jt("sub_error").alias("sub_error_type"),
        text("sub_error").alias("sub_error"),
        jt("user").alias("served_user_type"),
        text("user").alias("served_user"),
    ]
    # columns left out here are not computed at all: nothing after this step can drop them from the row
    return materialize(df, keep, [value for name, value in zip(DECODED_COLUMNS, decoded, strict=True) if name in columns])


def present(type_col: str) -> Column:
    return F.col(type_col) != "missing"


def is_failed() -> Column:
    """Result text exactly '1' (so 2, 1.0 and null are successes)."""
    return F.coalesce(F.col("result_text") == FAILED_RESULT_TEXT, F.lit(False))


def has_code() -> Column:
    """The message carries an error code: Cause is an object holding ErrorCode."""
    return (F.col("cause_type") == "object") & present("error_code_type")


def bad_json() -> Column:
    return ~F.col("valid_json")


def bad_for_histogram() -> Column:
    """Rejected by the error-code histogram job: bad JSON or no EventId."""
    return bad_json() | ~present("event_type_type")


def bad_for_duration() -> Column:
    """Rejected by the mean-duration job: also StartTime or EndTime missing."""
    return bad_for_histogram() | ~present("start_time_type") | ~present("end_time_type")


def bad_for_counters() -> Column:
    """Rejected by the outcome-counter job.

    Bad JSON, EventId or Result missing, or a failure whose Cause is missing or
    not an object or lacks ErrorCode, whose SubCause lacks SubProtocol, or whose
    SubProtocol is exactly 'Diameter' with no SubError.
    """
    failure_unusable = is_failed() & (
        (F.col("cause_type") != "object")
        | ~present("error_code_type")
        | (present("sub_cause_type") & ~present("sub_protocol_type"))
        | (F.coalesce(F.col("sub_protocol") == "Diameter", F.lit(False)) & ~present("sub_error_type"))
    )
    return bad_for_histogram() | ~present("result_type") | failure_unusable


def bad_for_anonymization() -> Column:
    """Rejected by the masking job: no usable ServedUser string."""
    usable = (F.col("served_user_type") == "string") & (
        F.length(F.col("served_user")) >= SERVED_USER_MIN_LENGTH
    )
    return bad_json() | ~F.coalesce(usable, F.lit(False))


def subscriber() -> Column:
    """The subscriber number: 12 characters of ServedUser from position 12."""
    return F.substring(F.col("served_user"), SUBSCRIBER_START, SUBSCRIBER_LENGTH)


def bad_reason_for_counters() -> Column:
    """First reason a message is rejected by the counter job, or NULL."""
    return (
        F.when(bad_json(), F.lit("invalid_json"))
        .when(~present("event_type_type"), F.lit("missing_event_id"))
        .when(~present("result_type"), F.lit("missing_result"))
        .when(is_failed() & (F.col("cause_type") != "object"), F.lit("failure_without_cause"))
        .when(is_failed() & ~present("error_code_type"), F.lit("failure_without_error_code"))
        .when(is_failed() & present("sub_cause_type") & ~present("sub_protocol_type"), F.lit("sub_cause_without_protocol"))
        .when(bad_for_counters(), F.lit("diameter_without_sub_error"))
    )


def bad_reason_for_histogram() -> Column:
    return F.when(bad_json(), F.lit("invalid_json")).when(
        ~present("event_type_type"), F.lit("missing_event_id")
    )


def bad_reason_for_duration() -> Column:
    return (
        F.when(bad_json(), F.lit("invalid_json"))
        .when(~present("event_type_type"), F.lit("missing_event_id"))
        .when(~present("start_time_type"), F.lit("missing_start_time"))
        .when(~present("end_time_type"), F.lit("missing_end_time"))
    )


def bad_reason_for_anonymization() -> Column:
    return (
        F.when(bad_json(), F.lit("invalid_json"))
        .when(F.col("served_user_type") == "missing", F.lit("missing_served_user"))
        .when(F.col("served_user_type") != "string", F.lit("served_user_not_string"))
        .when(bad_for_anonymization(), F.lit("served_user_too_short"))
    )


# Reference SQL (DuckDB): a CTE named decoded_messages with the decoded fields of
# each distinct message (``*_json_type`` is NULL when the field is missing).
# DuckDB reads the first of duplicated JSON keys where the jobs read the last,
# so it agrees with the jobs on records without duplicated keys.
DECODED_MESSAGES_CTE = """
decoded_messages AS (
  SELECT topic_partition, msg_offset, msg_ts, valid_json,
    json_type(jp, '$.eventRecordHeader.EventId') AS event_id_json_type,
    CASE json_type(jp, '$.eventRecordHeader.EventId') WHEN 'VARCHAR' THEN json_extract_string(jp, '$.eventRecordHeader.EventId') WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE CAST(json_extract(jp, '$.eventRecordHeader.EventId') AS VARCHAR) END AS event_id_text,
    json_type(jp, '$.eventRecordHeader.Result') AS result_json_type,
    CASE json_type(jp, '$.eventRecordHeader.Result') WHEN 'VARCHAR' THEN json_extract_string(jp, '$.eventRecordHeader.Result') WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE CAST(json_extract(jp, '$.eventRecordHeader.Result') AS VARCHAR) END AS result_text,
    json_type(jp, '$.eventRecordHeader.StartTime') AS start_time_json_type,
    CASE json_type(jp, '$.eventRecordHeader.StartTime') WHEN 'VARCHAR' THEN json_extract_string(jp, '$.eventRecordHeader.StartTime') WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE CAST(json_extract(jp, '$.eventRecordHeader.StartTime') AS VARCHAR) END AS start_time_text,
    json_type(jp, '$.eventRecordHeader.EndTime') AS end_time_json_type,
    CASE json_type(jp, '$.eventRecordHeader.EndTime') WHEN 'VARCHAR' THEN json_extract_string(jp, '$.eventRecordHeader.EndTime') WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE CAST(json_extract(jp, '$.eventRecordHeader.EndTime') AS VARCHAR) END AS end_time_text,
    json_type(jp, '$.eventRecordHeader.Cause') AS cause_json_type,
    CASE json_type(jp, '$.eventRecordHeader.Cause') WHEN 'VARCHAR' THEN json_extract_string(jp, '$.eventRecordHeader.Cause') WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE CAST(json_extract(jp, '$.eventRecordHeader.Cause') AS VARCHAR) END AS cause_text,
    json_type(jp, '$.eventRecordHeader.Cause.ErrorCode') AS error_code_json_type,
    CASE json_type(jp, '$.eventRecordHeader.Cause.ErrorCode') WHEN 'VARCHAR' THEN json_extract_string(jp, '$.eventRecordHeader.Cause.ErrorCode') WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE CAST(json_extract(jp, '$.eventRecordHeader.Cause.ErrorCode') AS VARCHAR) END AS error_code_text,
    json_type(jp, '$.eventRecordHeader.Cause.SubCause') AS sub_cause_json_type,
    CASE json_type(jp, '$.eventRecordHeader.Cause.SubCause') WHEN 'VARCHAR' THEN json_extract_string(jp, '$.eventRecordHeader.Cause.SubCause') WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE CAST(json_extract(jp, '$.eventRecordHeader.Cause.SubCause') AS VARCHAR) END AS sub_cause_text,
    json_type(jp, '$.eventRecordHeader.Cause.SubCause.SubProtocol') AS sub_protocol_json_type,
    CASE json_type(jp, '$.eventRecordHeader.Cause.SubCause.SubProtocol') WHEN 'VARCHAR' THEN json_extract_string(jp, '$.eventRecordHeader.Cause.SubCause.SubProtocol') WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE CAST(json_extract(jp, '$.eventRecordHeader.Cause.SubCause.SubProtocol') AS VARCHAR) END AS sub_protocol_text,
    json_type(jp, '$.eventRecordHeader.Cause.SubCause.SubError') AS sub_error_json_type,
    CASE json_type(jp, '$.eventRecordHeader.Cause.SubCause.SubError') WHEN 'VARCHAR' THEN json_extract_string(jp, '$.eventRecordHeader.Cause.SubCause.SubError') WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE CAST(json_extract(jp, '$.eventRecordHeader.Cause.SubCause.SubError') AS VARCHAR) END AS sub_error_text,
    json_type(jp, '$.eventRecordHeader.KeyIds.ServedUser') AS served_user_json_type,
    CASE json_type(jp, '$.eventRecordHeader.KeyIds.ServedUser') WHEN 'VARCHAR' THEN json_extract_string(jp, '$.eventRecordHeader.KeyIds.ServedUser') WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE CAST(json_extract(jp, '$.eventRecordHeader.KeyIds.ServedUser') AS VARCHAR) END AS served_user_text,
    CASE WHEN json_type(jp, '$.eventRecordHeader.StartTime') IS NULL THEN NULL WHEN json_type(jp, '$.eventRecordHeader.StartTime') IN ('NULL', 'OBJECT', 'ARRAY') THEN 0 WHEN json_type(jp, '$.eventRecordHeader.StartTime') = 'BOOLEAN' THEN CASE WHEN json_extract_string(jp, '$.eventRecordHeader.StartTime') = 'true' THEN 1 ELSE 0 END ELSE coalesce(TRY_CAST(trim(json_extract_string(jp, '$.eventRecordHeader.StartTime')) AS BIGINT), TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(jp, '$.eventRecordHeader.StartTime')) AS DOUBLE)) AS BIGINT), 0) END AS start_time_long,
    CASE WHEN json_type(jp, '$.eventRecordHeader.EndTime') IS NULL THEN NULL WHEN json_type(jp, '$.eventRecordHeader.EndTime') IN ('NULL', 'OBJECT', 'ARRAY') THEN 0 WHEN json_type(jp, '$.eventRecordHeader.EndTime') = 'BOOLEAN' THEN CASE WHEN json_extract_string(jp, '$.eventRecordHeader.EndTime') = 'true' THEN 1 ELSE 0 END ELSE coalesce(TRY_CAST(trim(json_extract_string(jp, '$.eventRecordHeader.EndTime')) AS BIGINT), TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(jp, '$.eventRecordHeader.EndTime')) AS DOUBLE)) AS BIGINT), 0) END AS end_time_long,
    CASE WHEN json_type(jp, '$.eventRecordHeader.Cause.ErrorCode') IS NULL THEN NULL WHEN json_type(jp, '$.eventRecordHeader.Cause.ErrorCode') IN ('NULL', 'OBJECT', 'ARRAY') THEN 0 WHEN json_type(jp, '$.eventRecordHeader.Cause.ErrorCode') = 'BOOLEAN' THEN CASE WHEN json_extract_string(jp, '$.eventRecordHeader.Cause.ErrorCode') = 'true' THEN 1 ELSE 0 END ELSE coalesce(TRY_CAST(trim(json_extract_string(jp, '$.eventRecordHeader.Cause.ErrorCode')) AS BIGINT), TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(jp, '$.eventRecordHeader.Cause.ErrorCode')) AS DOUBLE)) AS BIGINT), 0) END AS error_code_long
  FROM (
    SELECT *, CASE WHEN valid_json THEN payload END AS jp
    FROM (
      SELECT DISTINCT ON (topic_partition, msg_offset) *,
             coalesce(payload <> '' AND json_valid(payload), false) AS valid_json
      FROM signal_records
    )
  )
)
"""
