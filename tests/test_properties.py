"""Randomly shaped records (made up for the tests) through the decoder and the counters.

Headers mix every JSON type at every field the jobs read, so the decoder's
lenient rules and the bad-message rules meet cases the stored tables lack.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from probeflow.operators import aggregates as agg
from probeflow.operators.decode import bad_for_counters, bad_for_histogram, decode_messages
from probeflow.operators.records import anonymize_records
from probeflow.sources.tables import SIGNAL_RECORDS_SCHEMA
from tests import model

scalar = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-5000, 700000),
    st.sampled_from(["1", "0", "2", "400", "4001", "abc", "", " 12", "n/a", "5.9", "DNS", "Diameter", "diameter ", "3002"]),
    st.sampled_from([1.0, 2.5, -0.5]),
)
value = st.one_of(scalar, st.lists(scalar, max_size=2), st.dictionaries(st.sampled_from(["a", "b"]), scalar, max_size=2))


sub_cause = st.fixed_dictionaries({}, optional={"SubProtocol": value, "SubError": value})
cause = st.one_of(value, st.fixed_dictionaries({}, optional={"ErrorCode": value, "SubCause": st.one_of(value, sub_cause)}))
header = st.fixed_dictionaries(
    {},
    optional={
        "EventId": st.one_of(st.sampled_from(["e1", "e2", 7]), value),
        "Result": value,
        "StartTime": value,
        "EndTime": value,
        "Cause": cause,
        "KeyIds": st.one_of(value, st.fixed_dictionaries({}, optional={"ServedUser": st.one_of(value, st.just("<priv1>sip:360000000042@ims.example.org</priv1>"))})),
    },
)

T0 = datetime(2024, 1, 1)


def envelope(spark, headers):
    rows = [(i, 0, "k", json.dumps({"eventRecordHeader": h}), T0 + timedelta(milliseconds=37 * i)) for i, h in enumerate(headers)]
    return spark.createDataFrame(rows, SIGNAL_RECORDS_SCHEMA), rows


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(header, min_size=1, max_size=40))
def test_random_headers_follow_the_model(spark, headers):
    df, rows = envelope(spark, headers)
    recs = [model.Record({"topic_partition": r[1], "msg_offset": r[0], "msg_key": r[2], "payload": r[3], "msg_ts": r[4]}) for r in rows]
    decoded = decode_messages(df)
    got = {r["msg_offset"]: r for r in decoded.collect()}
    for rec in recs:
        row = got[rec.offset]
        assert row["event_type"] == model.text(rec.event_id)
        assert row["result_text"] == model.text(rec.result)
        assert row["error_code_long"] == model.long_of(rec.code)
        assert row["start_time"] == model.long_of(rec.start)
        assert row["sub_protocol"] == model.text(rec.proto)
        assert row["served_user"] == model.text(rec.user)

    counters = agg.outcome_counters(decoded.filter(~bad_for_counters()), "1 hour").collect()
    want = model.counters_by_window(recs, 3600, lambda r: not r.bad_counters())
    assert {(r["event_type"], r["window_start"]): [r[c] for c in agg.COUNTER_NAMES] for r in counters} == want
    for r in counters:
        n = sum(not x.bad_counters() and x.event_type == r["event_type"] for x in recs)
        assert r["failed_result"] + r["successful_result"] == n
        assert r["err_starts_4"] + r["err_starts_5"] + r["err_starts_6"] <= r["failed_result"]
        assert r["protocol_dns"] + r["protocol_diameter"] <= r["has_sub_cause"] <= r["failed_result"]
        assert sum(r[f"protocol_diameter_err_starts_{d}"] for d in "345") <= r["protocol_diameter"]

    hist = agg.error_code_histogram(decoded.filter(~bad_for_histogram()), "1 hour").collect()
    assert sum(sum(dict(r["histogram"]).values()) for r in hist) == sum(1 for x in recs if not x.bad_histogram() and x.has_code)

    for row in anonymize_records(df).collect():
        rec = recs[row["msg_offset"]]
        assert rec.token() is not None and row["payload"] == model.dump(rec.doc).replace(rec.token(), "xxxxxx")
