"""The SIP messages nested in a signalling record.

A record's ``eventInfo.SipMessages`` lists the messages of one event in order, each
with its header fields in order; names may repeat, and an element may be of any
JSON type. They are read as variants from one parse of the record, so numbers
keep their digits and a value of an unexpected type hides nothing beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probeflow.functions.json_fields import json_type_of, long_by_type, mark_numbers, materialize, member, text_by_type, top_level, validity, without_mark
from probeflow.operators.decode import HEADER, SERVED_USER_MIN_LENGTH, SUBSCRIBER_LENGTH, SUBSCRIBER_START
from probeflow.session import apply_required_conf

EVENT_INFO = "eventInfo"
MESSAGES = (
    "array<struct<Time: variant, Direction: variant, StartLine: struct<Request: variant>, "
    "HeaderFields: array<struct<Name: variant, Values: array<variant>>>>>"
)


def _at(value: Column, path: str, kind: str = "variant") -> Column:
    return F.try_variant_get(value, path, kind)


def _text(value: Column) -> Column:
    """Text of a variant by the rules of the decoded fields; NULL when missing."""
    raw = _at(value, "$", "string")
    return text_by_type(raw, json_type_of(raw, value))


def _long(value: Column) -> Column:
    raw = _at(value, "$", "string")
    return long_by_type(raw, json_type_of(raw, value))


def _messages(info: Column) -> Column:
    """The SIP messages, an element that is no object being NULL; NULL when there is no array.

    One cast takes the whole array apart. Each variant read on its own would be
    copied with all that is nested in it, once per reader.
    """
    return _at(info, "$.SipMessages", MESSAGES)


def _marked_text(value: Column) -> Column:
    """Like :func:`_text`, with numbers still marked."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.isin("STRING", "BOOLEAN"), _at(value, "$", "string"))
        .when(kind == "VOID", F.lit("null"))
        .when(value.isNotNull(), F.lit(""))
    )


def _headers(message: Column) -> Column:
    """Header fields that are objects, in order, each with its name and values."""
    fields = F.filter(message["HeaderFields"], lambda field: field.isNotNull())
    marked = F.transform(fields, lambda field: F.struct(
        _marked_text(field["Name"]).alias("name"), F.transform(field["Values"], _marked_text).alias("values")
    ))
    return F.transform(marked, lambda field: F.struct(
        without_mark(field["name"]).alias("name"), F.transform(field["values"], without_mark).alias("values")
    ))


def _named(name: str):
    return lambda header: F.coalesce(F.lower(header["name"]) == name, F.lit(False))


def _parsed(records: DataFrame, keep: list[str], members: dict[str, str]) -> DataFrame:
    """``keep`` with ``valid_json`` and ``members`` of each record, as variants under the names they map to."""
    apply_required_conf(records.sparkSession)
    marked = records.select(*keep, mark_numbers(F.col("payload")).alias("_marked"))
    top = marked.select(*keep, "_marked", top_level(F.col("_marked"), list(members), "variant").alias("_top"))
    found = [member(F.col("_top"), name).alias(alias) for name, alias in members.items()]
    return materialize(top, keep, [validity(F.col("_marked"), F.col("_top")).alias("valid_json"), *found])


def sip_messages(records: DataFrame) -> DataFrame:
    """One row per element of each valid record's SIP messages.

    ``message_index`` is the element's place from 0. An element that is no object
    has only its place; ``headers`` is NULL where there is no array of them, and
    ``call_id`` is the first value of the first Call-ID header.
    """
    key = ["topic_partition", "msg_offset"]
    valid = _parsed(records, key, {EVENT_INFO: "info"}).where("valid_json")
    rows = valid.select(*key, F.posexplode(_messages(F.col("info"))).alias("message_index", "message"))
    message = F.col("message")
    fields = materialize(rows, [*key, "message_index"], [
        _long(message["Time"]).alias("time_ms"),
        _text(message["Direction"]).alias("direction"),
        _text(message["StartLine"]["Request"]).alias("request"),
        _headers(message).alias("headers"),
    ])
    call_id = F.get(F.get(F.filter("headers", _named("call-id")), F.lit(0))["values"], F.lit(0))
    # copies of a message are identical; whole rows are told apart by hash, without a sort
    return fields.select(*key, "message_index", "time_ms", "direction", "request", call_id.alias("call_id"), "headers").distinct()


def device_outcomes(records: DataFrame) -> DataFrame:
    """Per distinct message with a Result: its event type, Result text, handset software and subscriber number.

    ``user_agent`` is the first value of the first User-Agent header that has one, over
    all SIP messages in order; NULL without such a header.
    """
    key = ["topic_partition", "msg_offset"]
    headers = F.flatten(F.transform(_messages(F.col("info")), lambda message: F.coalesce(_headers(message), F.array())))
    agents = F.filter(headers, lambda header: _named("user-agent")(header) & (F.size(header["values"]) > 0))
    served = _at(F.col("header"), "$.KeyIds.ServedUser")
    user = F.when(json_type_of(_at(served, "$", "string"), served) == "string", _text(served))
    outcomes = materialize(_parsed(records, key, {HEADER: "header", EVENT_INFO: "info"}).where("valid_json"), key, [
        _text(_at(F.col("header"), "$.EventId")).alias("event_type"),
        _text(_at(F.col("header"), "$.Result")).alias("result_text"),
        F.get(F.get(agents, F.lit(0))["values"], F.lit(0)).alias("user_agent"),
        F.when(F.length(user) >= SERVED_USER_MIN_LENGTH, F.substring(user, SUBSCRIBER_START, SUBSCRIBER_LENGTH)).alias("subscriber"),
    ])
    return outcomes.where("result_text is not null").distinct()
