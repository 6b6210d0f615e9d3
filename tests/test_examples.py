"""Example records through the operators: filters, masking, counters, histograms, durations.

All records here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from probeflow.functions.json_fields import with_pointer_field
from probeflow.operators import aggregates as agg
from probeflow.operators.decode import bad_for_counters, bad_for_histogram, decode_messages
from probeflow.operators.records import anonymize_records, filter_records
from probeflow.sources.tables import SIGNAL_RECORDS_SCHEMA

SERVED = "<priv1>sip:360000000042@ims.example.org</priv1>"
T0 = datetime(2024, 1, 1, 0, 0, 0)


def envelope(spark, payloads, ts=None):
    rows = [(i, 0, "k", p, ts or T0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, SIGNAL_RECORDS_SCHEMA)


def header(**fields):
    return json.dumps({"eventRecordHeader": fields})


@pytest.mark.parametrize(
    "user, values, kept",
    [
        (SERVED, ["nope", "360000000042"], True),
        (SERVED, ["nope", "never"], False),
        (SERVED, ["SIP:"], False),
        (SERVED, [], False),
        (None, ["42"], False),
        (None, [""], True),
        (["42"], ["42"], False),
        ("null", ["null"], True),
        (1420, ["42"], True),
    ],
)
def test_filter_cases(spark, user, values, kept):
    if user is None:
        doc = {"eventRecordHeader": {"KeyIds": {}}}
    elif user == "null":
        doc = {"eventRecordHeader": {"KeyIds": {"ServedUser": None}}}
    else:
        doc = {"eventRecordHeader": {"KeyIds": {"ServedUser": user}}}
    out = filter_records(envelope(spark, [json.dumps(doc)]), "/eventRecordHeader/KeyIds/ServedUser", values)
    assert (out.count() == 1) == kept


def test_filter_pointer_array_index_and_escapes(spark):
    doc = {"a/b": {"~k": [{"x": "first"}, {"x": "second"}]}, "m": {"0": "zero-key"}}
    df = envelope(spark, [json.dumps(doc)])
    assert filter_records(df, "/a~1b/~0k/1/x", ["second"]).count() == 1
    assert filter_records(df, "/a~1b/~0k/0/x", ["second"]).count() == 0
    assert filter_records(df, "/m/0", ["zero"]).count() == 1
    assert filter_records(df, "/a~1b/~0k/5/x", [""]).count() == 1


def test_filter_finds_values_spelled_with_escapes(spark):
    # made-up records: the subscriber number written with \\u escapes, and a value holding a slash
    escaped = '{"eventRecordHeader":{"KeyIds":{"ServedUser":"<priv1>sip:\\u0033\\u00360000000042@x</priv1>"}}}'
    slashed = '{"eventRecordHeader":{"KeyIds":{"ServedUser":"<priv1>sip:a\\/b@x</priv1>"}}}'
    df = envelope(spark, [escaped, slashed])
    assert [r["msg_offset"] for r in filter_records(df, "/eventRecordHeader/KeyIds/ServedUser", ["360000000042"]).collect()] == [0]
    assert [r["msg_offset"] for r in filter_records(df, "/eventRecordHeader/KeyIds/ServedUser", ["a/b"]).collect()] == [1]


def test_prefilter_only_for_plain_values(spark):
    from probeflow.operators.records import raw_prefilter

    assert raw_prefilter(F.col("payload"), ["360000000042"]) is not None
    for values in ([], [""], ["a/b"], ['say "x"'], ["tab\there"]):
        assert raw_prefilter(F.col("payload"), values) is None


def test_filter_drops_bad_json_even_with_empty_value(spark):
    df = envelope(spark, [None, "", '{"eventRecordHeader": {', header(EventId=1)])
    out = filter_records(df, "/eventRecordHeader/EventId", [""])
    assert [r["msg_offset"] for r in out.collect()] == [3]


def test_anonymization_golden_string(spark):
    record = (
        '{ "eventRecordHeader": {"KeyIds": {"ServedUser": "<priv1>sip:360000000042@ims.example.org</priv1>", '
        '"Impi": "<priv30>360000000042@example.org</priv30>"}}, "eventInfo": {"SipMessages": [{"Time": 7, '
        '"StartLine": {"Request": "INVITE tel:+360000000042"}, "HeaderFields": [{"Name": "Contact", "Values": '
        '["a360000000042b;dev=\\"imei:1-2-3\\""]}]}]}, "DiameterMessages": [{"Time": 8, "SessionId": "s;360000000042"}] }'
    )
    expected = (
        '{"eventRecordHeader":{"KeyIds":{"ServedUser":"<priv1>sip:xxxxxx@ims.example.org</priv1>",'
        '"Impi":"<priv30>xxxxxx@example.org</priv30>"}},"eventInfo":{"SipMessages":[{"Time":7,'
        '"StartLine":{"Request":"INVITE tel:+xxxxxx"},"HeaderFields":[{"Name":"Contact","Values":'
        '["axxxxxxb;dev=\\"imei:1-2-3\\""]}]}]},"DiameterMessages":[{"Time":8,"SessionId":"s;xxxxxx"}]}'
    )
    out = anonymize_records(envelope(spark, [record])).collect()
    assert [r["payload"] for r in out] == [expected]
    assert out[0]["msg_key"] == "k"


@pytest.mark.parametrize(
    "user",
    [None, "<priv1>anon</priv1>", 360000000042, {"a": "<priv1>sip:360000000042@ims.example.org</priv1>"}],
)
def test_anonymization_never_passes_unusable_records(spark, user):
    keys = {} if user is None else {"ServedUser": user}
    out = anonymize_records(envelope(spark, [json.dumps({"eventRecordHeader": {"KeyIds": keys}})]))
    assert out.count() == 0


def counters_of(spark, headers):
    decoded = decode_messages(envelope(spark, [json.dumps({"eventRecordHeader": h}) for h in headers]))
    good = decoded.filter(~bad_for_counters())
    rows = agg.outcome_counters(good, "1 hour").collect()
    return rows, decoded.filter(bad_for_counters()).count()


def only(names):
    return {n: int(n in names) for n in agg.COUNTER_NAMES}


@pytest.mark.parametrize(
    "h, expected",
    [
        ({"EventId": "e", "Result": 0}, only({"successful_result"})),
        ({"EventId": "e", "Result": 1, "Cause": {"ErrorCode": 400}}, only({"failed_result", "err_starts_4"})),
        ({"EventId": "e", "Result": 1, "Cause": {"ErrorCode": 500}}, only({"failed_result", "err_starts_5"})),
        ({"EventId": "e", "Result": 1, "Cause": {"ErrorCode": 600}}, only({"failed_result", "err_starts_6"})),
        ({"EventId": "e", "Result": 2, "Cause": {"ErrorCode": 500, "SubCause": {"SubProtocol": "DNS"}}}, only({"successful_result"})),
        ({"EventId": "e", "Result": "1", "Cause": {"ErrorCode": 4001}}, only({"failed_result", "err_starts_4"})),
        ({"EventId": "e", "Result": 1, "Cause": {"ErrorCode": 302, "SubCause": {"SubProtocol": "DNS", "SubError": 5012}}},
         only({"failed_result", "has_sub_cause", "protocol_dns"})),
        ({"EventId": "e", "Result": 1, "Cause": {"ErrorCode": 302, "SubCause": {"SubProtocol": "diameter", "SubError": 5012}}},
         only({"failed_result", "has_sub_cause"})),
        ({"EventId": "e", "Result": 1, "Cause": {"ErrorCode": 302, "SubCause": {"SubProtocol": "Diameter", "SubError": 2001}}},
         only({"failed_result", "has_sub_cause", "protocol_diameter"})),
        ({"EventId": "e", "Result": 1, "Cause": {"ErrorCode": 302, "SubCause": {"SubProtocol": "Diameter", "SubError": 3002}}},
         only({"failed_result", "has_sub_cause", "protocol_diameter", "protocol_diameter_err_starts_3"})),
        ({"EventId": "e", "Result": 1, "Cause": {"ErrorCode": 302, "SubCause": {"SubProtocol": "Diameter", "SubError": "4010"}}},
         only({"failed_result", "has_sub_cause", "protocol_diameter", "protocol_diameter_err_starts_4"})),
        ({"EventId": "e", "Result": 1.0}, only({"successful_result"})),
        ({"EventId": "e", "Result": None}, only({"successful_result"})),
    ],
)
def test_outcome_counter_cases(spark, h, expected):
    rows, bad = counters_of(spark, [h])
    assert bad == 0
    assert {n: rows[0][n] for n in agg.COUNTER_NAMES} == expected


@pytest.mark.parametrize(
    "h",
    [
        {"EventId": "e", "Result": 1},
        {"EventId": "e", "Result": 1, "Cause": "500"},
        {"EventId": "e", "Result": 1, "Cause": {"ErrorCode": 500, "SubCause": {"SubProtocol": "Diameter"}}},
        {"EventId": "e", "Result": 1, "Cause": {"ErrorCode": 500, "SubCause": {"SubError": 1}}},
        {"Result": 0},
        {"EventId": "e"},
    ],
)
def test_bad_counter_records(spark, h):
    rows, bad = counters_of(spark, [h])
    assert rows == [] and bad == 1


def test_adding_a_failure_raises_only_its_counters(spark):
    base = [{"EventId": "e", "Result": 1, "Cause": {"ErrorCode": 400}}, {"EventId": "e", "Result": 0}]
    before, _ = counters_of(spark, base)
    after, _ = counters_of(spark, base + [{"EventId": "e", "Result": 1, "Cause": {"ErrorCode": 600}}])
    diff = {n: after[0][n] - before[0][n] for n in agg.COUNTER_NAMES}
    assert diff == only({"failed_result", "err_starts_6"})


def histogram_of(spark, headers):
    decoded = decode_messages(envelope(spark, [json.dumps({"eventRecordHeader": h}) for h in headers]))
    rows = agg.error_code_histogram(decoded.filter(~bad_for_histogram()), "1 hour").collect()
    return [dict(r["histogram"]) for r in rows]


@pytest.mark.parametrize(
    "codes, expected",
    [
        ([{"ErrorCode": 400}], {400: 1}),
        ([{"ErrorCode": 400}, {"ErrorCode": 400}], {400: 2}),
        ([{"ErrorCode": 400}, {"ErrorCode": 500}], {400: 1, 500: 1}),
        ([None, {}], {}),
        ([{"ErrorCode": "abc"}, {"ErrorCode": None}], {0: 2}),
        ([{"ErrorCode": "404"}, {"ErrorCode": 404.9}, {"ErrorCode": True}], {404: 2, 1: 1}),
    ],
)
def test_histogram_cases(spark, codes, expected):
    headers = [{"EventId": "e", "Result": 0} | ({} if c is None else {"Cause": c}) for c in codes]
    assert histogram_of(spark, headers) == [expected]


def test_histogram_counts_codes_of_successes(spark):
    assert histogram_of(spark, [{"EventId": "e", "Result": 0, "Cause": {"ErrorCode": 400}}]) == [{400: 1}]


@pytest.mark.parametrize(
    "durations, count, total, mean",
    [([5], 1, 5, 5.0), ([5, 5, 6, 5], 4, 21, 5.25), ([-4, 0, 10], 3, 6, 2.0)],
)
def test_duration_cases(spark, durations, count, total, mean):
    headers = [{"EventId": "e", "StartTime": 100, "EndTime": 100 + d} for d in durations]
    decoded = decode_messages(envelope(spark, [json.dumps({"eventRecordHeader": h}) for h in headers]))
    row = agg.duration_totals(decoded, "1 hour").collect()[0]
    assert (row["event_count"], row["duration_sum"], row["mean_duration"]) == (count, total, mean)


def test_event_type_text_keeps_numbers_and_strings_apart(spark):
    df = envelope(spark, ['{"eventRecordHeader":{"EventId":7}}', '{"eventRecordHeader":{"EventId":"7 "}}',
                          '{"eventRecordHeader":{"EventId":null}}', '{"eventRecordHeader":{"EventId":{"a":1}}}'])
    got = [r["event_type"] for r in decode_messages(df).orderBy("msg_offset").collect()]
    assert got == ["7", "7 ", "null", ""]


def test_duplicate_keys_take_the_last(spark):
    df = envelope(spark, ['{"eventRecordHeader":{"Result":1.0,"Result":1,"Cause":{"ErrorCode":1,"ErrorCode":2}}}'])
    row = decode_messages(df).collect()[0]
    assert (row["result_text"], row["error_code_long"]) == ("1", 2)


def test_decoding_parses_each_record_once(spark):
    """The physical plan holds one parse per level, however many fields are read."""
    df = decode_messages(envelope(spark, [header(EventId=1)])).filter(~bad_for_counters())
    plan = df._jdf.queryExecution().executedPlan().toString()
    top_parses = plan.count("StructField(eventRecordHeader,StringType,true)")
    assert top_parses == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_bad_json_is_not_counted_anywhere(spark):
    df = envelope(spark, ["{", "[1,2", "nul", "   ", '{"eventRecordHeader": 5}'])
    d = decode_messages(df).orderBy("msg_offset").collect()
    assert [r["valid_json"] for r in d] == [False, False, False, False, True]
    assert d[-1]["event_type"] is None
    assert decode_messages(df).filter(~bad_for_histogram()).count() == 0
    assert decode_messages(df).select(F.col("valid_json")).count() == 5


def test_pointer_text_of_numbers_as_written(spark):
    # made-up record with decimal, integer and boolean leaves inside arrays
    doc = """{"a":{"b":[1.0,2.50,7,true,null,{"c":1}],"0":{"k":-3}},"q'x":{"y":"z"}}"""
    df = envelope(spark, [doc])
    cases = {"/a/b/0": "1.0", "/a/b/1": "2.50", "/a/b/2": "7", "/a/b/3": "true", "/a/b/4": "null", "/a/b/5": "", "/a/0/k": "-3", "/q'x/y": "z"}
    for pointer, want in cases.items():
        got = with_pointer_field(df, ["msg_offset"], pointer).collect()[0]["pointer_text"]
        assert got == want, pointer


def test_extreme_times_do_not_fail_jobs(spark):
    # made-up records with times far outside any real clock
    headers = [
        {"EventId": "e", "Result": 0, "StartTime": 9223372036854775807, "EndTime": -9223372036854775807},
        {"EventId": "e", "Result": 0, "StartTime": 100, "EndTime": 105},
    ]
    decoded = decode_messages(envelope(spark, [json.dumps({"eventRecordHeader": h}) for h in headers]))
    row = agg.duration_totals(decoded, "1 hour").collect()[0]
    assert row["event_count"] == 2 and row["duration_sum"] == 5


# Made-up records for what is JSON, and how numbers read.
NOT_JSON = ["{'a':1}", '{"a":1} xyz', '{"a":1}{"a":2}', '{"a":NaN}', '{"a":01}', '{"a":1.}']


def test_only_strict_json_is_valid(spark):
    rows = decode_messages(envelope(spark, [*NOT_JSON, '{"a":1}', "[1]", "5"])).orderBy("msg_offset").collect()
    assert [r["valid_json"] for r in rows] == [False] * len(NOT_JSON) + [True] * 3


def test_numbers_keep_their_text_in_published_records(spark):
    from probeflow.functions.json_fields import compact_json

    doc = '{"a": 1.50, "b": [1e3, -0.0, 970000000001.0], "c": "7.10 \\" 8"}'
    text = envelope(spark, [doc]).select(compact_json(F.col("payload")).alias("p")).collect()[0]["p"]
    assert text == '{"a":1.50,"b":[1e3,-0.0,970000000001.0],"c":"7.10 \\" 8"}'


def test_compact_json_of_odd_records(spark):
    from probeflow.functions.json_fields import compact_json

    # made-up records: each with the text it is published as
    long = "9" * 600
    cases = {
        " 1.50": "1.50", "-0": "-0", '[ 1, -0 ,2.0 ]': "[1,-0,2.0]", '{"a" :\n 7, "b": "x: 1.5"}': '{"a":7,"b":"x: 1.5"}',
        '{"a": 123456789012345678901234567890}': '{"a":123456789012345678901234567890}', '{"a": %s}' % long: '{"a":%s}' % long,
        '{"a": 1, "a": 2}': '{"a":1,"a":2}', "null": "null", " [ ] ": "[]", '"text"': "text", "": None, "{": None,
    }
    rows = envelope(spark, [*cases, None]).select("msg_offset", compact_json(F.col("payload")).alias("p")).orderBy("msg_offset").collect()
    assert [row["p"] for row in rows] == [*cases.values(), None]


def test_masking_reaches_numbers(spark):
    user = "<priv1>sip:970000000001@ims.example.org</priv1>"
    doc = '{"eventRecordHeader":{"KeyIds":{"ServedUser":"%s"}},"n":970000000001.0}' % user
    from probeflow.operators.records import anonymize_records

    (row,) = anonymize_records(envelope(spark, [doc])).collect()
    assert "970000000001" not in row["payload"] and row["payload"].endswith('"n":xxxxxx.0}')


def test_integer_reads(spark):
    cases = {'"5d"': 0, '"400f"': 0, '"0x1p3"': 0, "9007199254740993.0": 9007199254740993, '"486"': 486, "4.99e2": 499, "-1.9": -1, "true": 1}
    docs = ['{"eventRecordHeader":{"Cause":{"ErrorCode":%s}}}' % value for value in cases]
    rows = decode_messages(envelope(spark, docs)).orderBy("msg_offset").collect()
    assert [r["error_code_long"] for r in rows] == list(cases.values())


def test_pointer_into_a_top_level_array(spark):
    (row,) = with_pointer_field(envelope(spark, ['[{"a":2.50}]']), ["msg_offset"], "/0/a").collect()
    assert (row["valid_json"], row["pointer_text"]) == (True, "2.50")


def test_numbers_at_a_pointer_keep_their_text(spark):
    # made-up numbers around the limits of what a variant keeps as written
    numbers = ["1", "-0", "1.50", "9223372036854775807", "9223372036854775808", "1" * 38, "1" * 39, "1" * 1001]
    docs = ['{"a": %s}' % n for n in numbers]
    rows = with_pointer_field(envelope(spark, [*docs, "2" * 1001, None]), ["msg_offset"], "/a").orderBy("msg_offset").collect()
    assert [(r["valid_json"], r["pointer_text"]) for r in rows] == [*[(True, n) for n in numbers], (True, ""), (False, None)]


def test_plain_integers_are_not_marked(spark):
    from probeflow.functions.json_fields import _REWRITTEN_IN_VARIANT, mark_rewritten_values

    docs = ['{"a": 12, "b": [970000000001, -3]}', '{"a": 12.0}', " 7"]
    found = envelope(spark, docs).select("msg_offset", mark_rewritten_values(F.col("payload"), _REWRITTEN_IN_VARIANT).alias("p"))
    assert [row["p"] for row in found.orderBy("msg_offset").collect()] == [docs[0], '{"a": "\\u000112.0"}', ' "\\u00017"']
