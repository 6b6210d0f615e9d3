"""Record-level operators of the FILTER and ANONYMIZATION jobs.

Both keep the record as text: a record is re-serialised as compact JSON (key
order and number text kept) and, for masking, every occurrence of the
subscriber number is replaced literally. Neither goes through a fixed schema,
so fields the jobs do not know survive untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probeflow.functions.json_fields import compact_json, with_pointer_field, with_pointer_texts
from probeflow.operators.decode import (
    bad_for_anonymization,
    bad_reason_for_anonymization,
    decode_messages,
    subscriber,
)
from probeflow.operators.watchlist import watchlist_matches
from probeflow.sources.shared import stage_table

# Replacement text written over every occurrence of the subscriber number.
MASK = "xxxxxx"

DEFAULT_FILTER_POINTER = "/eventRecordHeader/KeyIds/ServedUser"


def contains_any(text: Column, values: list[str]) -> Column:
    """True when ``text`` contains at least one of ``values`` (case-sensitive substrings).

    An empty list matches nothing; an empty string in the list matches all.
    """
    distinct = sorted(set(values))
    if not distinct:
        return F.lit(False)
    if "" in distinct:
        return F.lit(True)
    return reduce(lambda a, b: a | b, [text.contains(F.lit(v)) for v in distinct])


def raw_prefilter(payload: Column, values: list[str]) -> Column | None:
    """A cheap test on the raw record that every match of ``values`` passes, or None.

    When no value is empty or holds a quote, backslash, slash or control
    character, a field whose text contains a value can only come from a
    record that holds the value literally, or that uses a \\u escape (which
    could spell any character). Records failing this test cannot match and
    are dropped before any JSON parsing.
    """
    def plain(v: str) -> bool:
        return v != "" and not any(c in v for c in '"\\/') and all(ord(c) >= 0x20 for c in v)

    distinct = sorted(set(values))
    if not distinct or not all(plain(v) for v in distinct):
        return None
    return reduce(lambda a, b: a | b, [payload.contains(F.lit(v)) for v in distinct] + [payload.contains(F.lit("\\u"))])


def filter_matches(
    records: DataFrame, pointer: str = DEFAULT_FILTER_POINTER, values: list[str] | None = None, reread: bool = True
) -> DataFrame:
    """Envelope and ``pointer_text`` of the messages the filter keeps (payload left out).

    ``reread`` tells that ``records`` may hold a message more than once; it is then returned once.
    """
    keep = ["topic_partition", "msg_offset", "msg_key", "msg_ts"]
    pre = raw_prefilter(F.col("payload"), list(values or []))
    if pre is not None:
        records = records.filter(pre)
    flagged = with_pointer_field(records, keep + ["payload"], pointer).select(*keep, "valid_json", "pointer_text")
    kept = flagged.filter(F.col("valid_json") & contains_any(F.col("pointer_text"), list(values or [])))
    kept = kept.drop("valid_json")
    return kept.dropDuplicates(["topic_partition", "msg_offset"]) if reread else kept


def filter_records(records: DataFrame, pointer: str = DEFAULT_FILTER_POINTER, values: list[str] | None = None) -> DataFrame:
    """Messages whose text at ``pointer`` contains any of ``values``, as compact JSON.

    One row per distinct (topic_partition, msg_offset); invalid JSON never
    passes. The match is evaluated first, so only kept messages are
    re-serialised and shuffled for de-duplication.
    """
    values = list(values or [])
    keep = ["topic_partition", "msg_offset", "msg_key", "msg_ts", "payload"]
    pre = raw_prefilter(F.col("payload"), values)
    if pre is not None:
        records = records.filter(pre)
    flagged = with_pointer_field(records, keep, pointer)
    kept = flagged.filter(F.col("valid_json") & contains_any(F.col("pointer_text"), values))
    out = kept.select(
        "topic_partition", "msg_offset", "msg_key", "msg_ts", compact_json(F.col("payload")).alias("payload")
    )
    return out.dropDuplicates(["topic_partition", "msg_offset"])


# Pointers to fields the decoder already reads, with the decoded text column.
DECODED_POINTERS = {
    "/eventRecordHeader/EventId": "event_type",
    "/eventRecordHeader/Result": "result_text",
    "/eventRecordHeader/StartTime": "start_time_text",
    "/eventRecordHeader/Cause/ErrorCode": "error_code_text",
    "/eventRecordHeader/Cause/SubCause/SubProtocol": "sub_protocol",
    "/eventRecordHeader/Cause/SubCause/SubError": "sub_error",
    "/eventRecordHeader/KeyIds/ServedUser": "served_user",
}


def filter_flag_on_decoded(records: DataFrame, pointer: str, values: list[str]) -> DataFrame:
    """Decoded messages with ``_keep``: valid JSON whose text at ``pointer`` contains a value.

    Pointers to decoded fields reuse the decoder's single parse; any other
    pointer is read first and the record decoded after.
    """
    base = ("topic_partition", "msg_offset", "msg_ts")
    if pointer in DECODED_POINTERS:
        decoded = decode_messages(records, base)
        text = F.coalesce(F.col(DECODED_POINTERS[pointer]), F.lit(""))
    else:
        flagged = with_pointer_field(records, [*base, "payload"], pointer)
        decoded = decode_messages(flagged, (*base, "pointer_text"))
        text = F.col("pointer_text")
    return decoded.withColumn("_keep", F.col("valid_json") & contains_any(text, values))


def with_masking_token(records: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``valid_json``, ``token`` (subscriber number, NULL when unusable) and ``bad_reason``."""
    decoded = decode_messages(records, tuple(keep), ["valid_json", "served_user_type", "served_user"])
    return decoded.select(
        *keep,
        "valid_json",
        F.when(~bad_for_anonymization(), subscriber()).alias("token"),
        bad_reason_for_anonymization().alias("bad_reason"),
    )


def mask(compact: Column, token: Column) -> Column:
    """Replace every occurrence of ``token`` literally, left to right, by the mask."""
    return F.replace(compact, token, F.lit(MASK))


def anonymize_records(records: DataFrame) -> DataFrame:
    """Every usable message with its own subscriber number masked everywhere.

    Messages without a usable ServedUser never reach the output. One row per
    distinct (topic_partition, msg_offset).
    """
    keep = ["topic_partition", "msg_offset", "msg_key", "msg_ts", "payload"]
    tokens = with_masking_token(records, keep).filter(F.col("token").isNotNull())
    masked = tokens.select(
        "topic_partition",
        "msg_offset",
        "msg_key",
        "msg_ts",
        mask(compact_json(F.col("payload")), F.col("token")).alias("payload"),
    )
    return masked.dropDuplicates(["topic_partition", "msg_offset"])


def record_results(records: DataFrame, job: str, pointer: str = DEFAULT_FILTER_POINTER, values: list[str] | None = None) -> DataFrame:
    """Per message of a FILTER or ANONYMIZATION job: ``out`` if it is published, ``reason`` and raw ``payload`` if rejected.

    Messages that are neither (valid records a filter does not keep) are
    dropped here, before any shuffle. Re-read messages are returned again.
    """
    keep = ["topic_partition", "msg_offset", "msg_key", "msg_ts", "payload"]
    if job == "FILTER":
        flagged = with_pointer_field(records, keep, pointer)
        published = F.col("valid_json") & contains_any(F.col("pointer_text"), list(values or []))
        text, reason = compact_json(F.col("payload")), F.when(~F.col("valid_json"), F.lit("invalid_json"))
    else:
        flagged = with_masking_token(records, keep)
        published = F.col("token").isNotNull()
        text, reason = mask(compact_json(F.col("payload")), F.col("token")), F.col("bad_reason")
    # filtered on the decoded fields: a filter on ``out`` would serialise each record once more
    return flagged.filter(published | reason.isNotNull()).select(
        "topic_partition", "msg_offset", "msg_key", "msg_ts",
        F.when(published, text).alias("out"), reason.alias("reason"), F.when(reason.isNotNull(), F.col("payload")).alias("payload"),
    )


def parsed_records(records: DataFrame, pointers: list[str]) -> DataFrame:
    """What any number of jobs read from each record: decoded fields, the texts at ``pointers`` and the compact JSON.

    The texts are ``pointer_text_<i>`` and the JSON is ``payload``, NULL if not valid.
    Jobs that start from these rows need not parse the record again.
    """
    envelope = ["topic_partition", "msg_offset", "msg_key", "msg_ts"]
    texts = [f"pointer_text_{i}" for i in range(len(pointers))]
    found = with_pointer_texts(records, [*envelope, "payload"], pointers)
    decoded = decode_messages(found, (*envelope, "payload", *texts))
    return decoded.withColumn("payload", F.when(F.col("valid_json"), compact_json(F.col("payload"))))


def parsed_record_results(parsed: DataFrame, job: str, pointer_text: str | None = None, values: list[str] | None = None) -> DataFrame:
    """:func:`record_results` of records parsed by :func:`parsed_records`, without the raw payload.

    ``pointer_text`` names the column with the text that a FILTER job looks at.
    """
    if job == "FILTER":
        published = F.col("valid_json") & contains_any(F.col(pointer_text), list(values or []))
        text, reason = F.col("payload"), F.when(~F.col("valid_json"), F.lit("invalid_json"))
    else:
        published = ~bad_for_anonymization()
        text, reason = mask(F.col("payload"), subscriber()), bad_reason_for_anonymization()
    results = parsed.select(
        "topic_partition", "msg_offset", "msg_key", "msg_ts", F.when(published, text).alias("out"), reason.alias("reason")
    )
    return results.filter(F.col("out").isNotNull() | F.col("reason").isNotNull())


def filter_by_watchlist(records: DataFrame, watchlist: DataFrame, pointer: str = DEFAULT_FILTER_POINTER) -> DataFrame:
    """Each distinct message with every string of ``watchlist`` (one column) that its text at ``pointer`` contains.

    Keeps the messages that :func:`filter_records` keeps with these strings as values.
    """
    envelope = ["topic_partition", "msg_offset", "msg_key", "msg_ts"]
    flagged = with_pointer_field(records, envelope, pointer).where("valid_json").drop("valid_json")
    texts = stage_table(flagged.distinct(), "watched-texts")
    found = stage_table(watchlist_matches(texts.select("pointer_text"), watchlist), "watched-texts")
    return texts.join(found, F.col("pointer_text") == F.col("text")).select("topic_partition", "msg_offset", "watched", "msg_key", "msg_ts")
