"""Subscriber sessions, SIP messages and device failures against the plain-Python model."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from probeflow.operators.decode import is_failed
from probeflow.operators.sessions import activity_sessions
from probeflow.operators.sip import device_outcomes, sip_messages
from probeflow.plans import reports
from probeflow.sources import tables
from tests import model


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def sessions_of(messages: list[tuple], gap: timedelta) -> set[tuple]:
    """Replay (subscriber, time, failed) messages in order of time."""
    by_user, found = defaultdict(list), set()
    for user, ts, failed in messages:
        by_user[user].append((ts, failed))
    for user, rows in by_user.items():
        rows.sort()
        session = [rows[0]]
        for row in [*rows[1:], None]:
            if row is not None and row[0] - session[-1][0] <= gap:
                session.append(row)
                continue
            end = session[-1][0]
            found.add((user, session[0][0], end, len(session), sum(f for _, f in session), any(f for ts, f in session if ts == end)))
            session = [row]
    return found


def test_stored_sessions(spark, folder):
    records = [r for r in model.load_records(folder) if r.token()]
    want = sessions_of([(r.token(), model.naive(r.ts), r.failed) for r in records], timedelta(seconds=30))
    assert set(map(tuple, reports.subscriber_sessions(spark, folder).collect())) == want


@pytest.mark.parametrize("gap_ms, cell_ms", [(1000, None), (1000, 1), (1000, 333), (0, None)])
def test_sessions_at_the_gap(spark, gap_ms, cell_ms):
    start = datetime(2026, 6, 1)
    steps = [0, 0, 1000, 999, 1001, 1, 2000, 0, 500, 500, 1000]
    times = [start + timedelta(milliseconds=sum(steps[: i + 1])) for i in range(len(steps))]
    rows = [("a", ts, "1" if i % 3 == 0 else "0") for i, ts in enumerate(times)] + [("b", start, "1"), ("b", start, "0")]
    found = activity_sessions(spark.createDataFrame(rows, "user string, msg_ts timestamp, result_text string"), "user", is_failed(), gap_ms, cell_ms)
    assert set(map(tuple, found.collect())) == sessions_of([(u, ts, r == "1") for u, ts, r in rows], timedelta(milliseconds=gap_ms))


def test_cells_wider_than_the_gap_are_refused(spark):
    with pytest.raises(ValueError, match="wide"):
        activity_sessions(spark.range(1), "id", F.lit(True), 10, 11)


def sip_rows(record: model.Record) -> list[tuple]:
    messages = model.at(record.doc, ("eventInfo", "SipMessages")) if record.valid else model.MISSING
    rows = []
    for index, message in enumerate(messages if model.json_type(messages) == "array" else []):
        headers = model.at(message, ("HeaderFields",))
        listed = None
        if model.json_type(headers) == "array":
            listed = []
            for header in headers:
                if isinstance(header, model.Pairs):
                    values = header.get("Values")
                    listed.append((model.text(header.get("Name")), [model.text(v) for v in values] if model.json_type(values) == "array" else None))
        call = next((values for name, values in listed or [] if (name or "").lower() == "call-id"), None)
        fields = [model.at(message, path) for path in (("Time",), ("Direction",), ("StartLine", "Request"))]
        rows.append((record.tp, record.offset, index, model.long_of(fields[0]), *map(model.text, fields[1:]), call[0] if call else None, listed))
    return rows


def plain(row) -> tuple:
    return (*row[:7], None if row.headers is None else [tuple(header) for header in row.headers])


def device_of(record: model.Record) -> str | None:
    for row in sip_rows(record):
        for name, values in row[7] or []:
            if (name or "").lower() == "user-agent" and values:
                return values[0]
    return None


def test_stored_sip_messages(spark, folder):
    want = [row for r in model.load_records(folder) for row in sip_rows(r)]
    assert sorted(map(plain, reports.sip_messages_table(spark, folder).collect()), key=lambda r: r[:3]) == sorted(want, key=lambda r: r[:3])


def test_stored_device_failures(spark, folder):
    groups = defaultdict(list)
    for r in model.load_records(folder):
        if r.valid and r.result is not model.MISSING:
            groups[device_of(r)].append(r)
    want = {(device, len(rs), sum(r.failed for r in rs), sum(r.failed for r in rs) / len(rs), len({r.token() for r in rs} - {None})) for device, rs in groups.items()}
    assert set(map(tuple, reports.device_failure_report(spark, folder).collect())) == want


# made up for the test: values of unexpected types, repeated names and keys, numbers with fractions
SHAPES = [
    [], None, "text", {"a": 1}, [7, None, "x", [1], {}],
    [{"Time": 1.5, "Direction": None, "StartLine": {"Request": 2.50}, "HeaderFields": None}],
    [{"Time": "12", "StartLine": "none", "HeaderFields": [{"Name": "CALL-id", "Values": []}, {"Name": "Call-ID", "Values": ["b"]}]}],
    [{"HeaderFields": [3, {"Name": "User-Agent"}, {"Name": "user-AGENT", "Values": []}, {"Name": "User-Agent", "Values": "no list"}]},
     {"HeaderFields": [{"Name": "User-Agent", "Values": [1.0, "later"]}, {"Name": "User-Agent", "Values": ["second"]}, {"Values": [True, None, {}]}]}],
]


def test_unexpected_shapes(spark):
    payloads = [json.dumps({"eventRecordHeader": {"Result": 1, "KeyIds": {"ServedUser": "x" * 23}}, "eventInfo": {"SipMessages": shape}}) for shape in SHAPES]
    payloads += ['{"eventInfo": 3}', "{", None, "[1]", payloads[-1].replace('"eventInfo"', '"eventInfo": {}, "eventInfo"')]
    rows = [{"topic_partition": 0, "msg_offset": i, "msg_key": None, "msg_ts": datetime(2026, 6, 1), "payload": p} for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows * 2, "topic_partition int, msg_offset long, msg_key string, msg_ts timestamp, payload string")
    expected = [model.Record(row) for row in rows]
    assert sorted(map(plain, sip_messages(records).collect()), key=lambda r: r[:3]) == [row for r in expected for row in sip_rows(r)]
    found = {row.msg_offset: row.user_agent for row in device_outcomes(records).collect()}
    assert found == {r.offset: device_of(r) for r in expected if r.valid and r.result is not model.MISSING}


def test_sip_array_is_taken_apart_once(spark, sf0001):
    records = tables.signal_records(spark, sf0001)
    for rows in (sip_messages(records), device_outcomes(records)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("$.SipMessages") == 1 and "$.HeaderFields" not in plan
