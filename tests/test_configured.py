"""The configured entry point runs the job its deployment's settings name."""

from __future__ import annotations

import pytest

from probeflow.plans import jobs
from tests import model


def _pairs(df):
    return sorted(((b"" if r["key"] is None else bytes(r["key"])), bytes(r["value"])) for r in df.select("key", "value").collect())


def test_write_quarantine_keeps_raw_payloads(spark, sf001, scratch):
    from probeflow.plans import audits

    out = f"{scratch}/q"
    audits.write_quarantine(spark, sf001, out)
    rows = spark.read.parquet(out).collect()
    assert len(rows) == audits.quarantine_bad_records(spark, sf001).count()
    assert any(r["payload"] is None or r["payload"] == "" for r in rows)


def test_failed_events_are_masked_or_quarantined(spark, sf001, scratch):
    from probeflow.plans import audits
    from tests import model

    audits.write_failed_events(spark, sf001, f"{scratch}/out", f"{scratch}/quarantine")
    out, quarantine = spark.read.parquet(f"{scratch}/out"), spark.read.parquet(f"{scratch}/quarantine")
    assert _rows(out) == _rows(audits.filter_then_anonymize(spark, sf001))
    unmaskable = {(r.tp, r.offset) for r in model.load_records(sf001) if r.valid and r.token() is None}
    assert {(r["topic_partition"], r["msg_offset"]) for r in quarantine.collect()} <= unmaskable


def test_failed_event_without_subscriber_number_keeps_payload_and_reason(spark):
    from probeflow.plans import audits
    from tests.test_examples import envelope

    # made up for the test: this ServedUser is too short to hold a number
    record = '{"eventRecordHeader": {"Result": 1, "KeyIds": {"ServedUser": "short"}}}'
    (row,) = audits.failed_events(envelope(spark, [record])).collect()
    assert (row["payload"], row["reason"]) == (record, "served_user_too_short")


def _rows(df):
    return sorted(map(repr, df.collect()))
