"""Reports, audits and encoders against the plain-Python model."""

from __future__ import annotations

import json
import math
import struct
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from probeflow.operators.aggregates import COUNTER_NAMES
from probeflow.plans import audits, jobs, reports, results, routing
from tests import model


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(folder):
    return model.load_records(folder)


def _hist_good(r):
    return not r.bad_histogram()


def _counter_good(r):
    return not r.bad_counters()


def test_top_error_codes(spark, folder, records):
    counts = defaultdict(Counter)
    for r in records:
        if _hist_good(r) and r.has_code:
            counts[r.event_type][model.long_of(r.code)] += 1
    want = {}
    for et, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        for i, (code, n) in enumerate(ranked, start=1):
            want[(et, i)] = (code, n)
    got = {(r["event_type"], r["code_rank"]): (r["error_code"], r["message_count"]) for r in reports.top_error_codes_per_event_type(spark, folder).collect()}
    assert got == want


def test_sub_error_histogram(spark, folder, records):
    want = Counter()
    for r in records:
        if _hist_good(r) and r.failed and isinstance(r.cause, model.Pairs) and isinstance(r.sub, model.Pairs):
            want[(r.event_type, model.window_start(r.ts, 3600), model.text(r.proto), model.text(r.sub_error))] += 1
    got = {(r["event_type"], r["window_start"], r["sub_protocol"], r["sub_error"]): r["failure_count"] for r in reports.sub_error_histogram(spark, folder).collect()}
    assert got == dict(want)


def test_daily_report(spark, folder, records):
    groups = defaultdict(list)
    for r in records:
        if _hist_good(r):
            groups[(r.event_type, model.naive(r.ts).date())].append(r)
    got = {(r["event_type"], r["event_date"]): r for r in reports.daily_event_type_report(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, rs in groups.items():
        row = got[k]
        assert row["message_count"] == len(rs)
        assert row["failed_count"] == sum(r.failed for r in rs)
        assert row["failed_share"] == pytest.approx(row["failed_count"] / len(rs))
        durs = [model.long_of(r.end) - model.long_of(r.start) for r in rs if r.start is not model.MISSING and r.end is not model.MISSING]
        assert (row["mean_duration"] is None) if not durs else row["mean_duration"] == pytest.approx(sum(durs) / len(durs))
        codes = Counter(model.long_of(r.code) for r in rs if r.has_code)
        top = min(codes.items(), key=lambda kv: (-kv[1], kv[0]))[0] if codes else None
        assert row["top_error_code"] == top


def test_top_subscribers(spark, folder, records):
    c = Counter(r.token() for r in records if r.token() is not None)
    ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    got = [(r["subscriber_rank"], r["subscriber"], r["message_count"]) for r in reports.top_subscribers(spark, folder).orderBy("subscriber_rank").collect()]
    assert got == [(i + 1, s, n) for i, (s, n) in enumerate(ranked)]


def test_counters_by_start_time(spark, folder, records):
    def usable(r):
        t = model.json_type(r.start)
        return not r.bad_counters() and (t == "integer" or (t == "string" and r.start.isascii() and r.start.isdigit()))

    want = defaultdict(lambda: [0] * 11)
    for r in records:
        if usable(r):
            ms = model.long_of(r.start)
            start = datetime(1970, 1, 1) + timedelta(milliseconds=ms - ms % 60000)
            want[(r.event_type, start)] = [a + b for a, b in zip(want[(r.event_type, start)], r.counters())]
    got = {(r["event_type"], r["window_start"]): [r[c] for c in COUNTER_NAMES] for r in reports.outcome_counters_by_start_time(spark, folder).collect()}
    assert got == dict(want)


def test_partition_minute_health(spark, folder, records):
    by_tp = defaultdict(list)
    for r in records:
        by_tp[r.tp].append(r)
    want = {}
    for tp, rs in by_tp.items():
        rs.sort(key=lambda r: r.offset)
        clock = None
        for r in rs:
            end = model.window_start(r.ts, 1) + timedelta(seconds=1)
            behind = clock is not None and model.naive(clock) >= end
            k = (tp, model.window_start(r.ts, 60))
            n, b, h = want.get(k, (0, 0, 0))
            want[k] = (n + 1, b + int(not r.valid), h + int(behind))
            clock = r.ts if clock is None or r.ts > clock else clock
    got = {(r["topic_partition"], r["window_start"]): (r["message_count"], r["bad_payload_count"], r["behind_count"]) for r in audits.partition_minute_health(spark, folder).collect()}
    assert got == want


def test_approx_distinct_subscribers(spark, folder, records):
    groups = defaultdict(list)
    for r in records:
        if _hist_good(r) and r.token() is not None:
            groups[(r.event_type, model.window_start(r.ts, 3600))].append(r.token())
    rows = reports.approx_distinct_subscribers_hourly(spark, folder).collect()
    assert {(r["event_type"], r["window_start"]) for r in rows} == set(groups)
    for r in rows:
        toks = groups[(r["event_type"], r["window_start"])]
        d = len(set(toks))
        assert r["message_count"] == len(toks)
        assert abs(r["subscriber_estimate"] - d) <= max(1, 0.05 * d)


def test_approx_duration_quantiles(spark, folder, records):
    groups = defaultdict(list)
    for r in records:
        if not r.bad_duration():
            groups[(r.event_type, model.window_start(r.ts, 3600))].append(model.long_of(r.end) - model.long_of(r.start))
    rows = reports.approx_duration_quantiles_hourly(spark, folder).collect()
    assert len(rows) == len(groups)
    for r in rows:
        ds = sorted(groups[(r["event_type"], r["window_start"])])
        n = len(ds)
        assert r["event_count"] == n and r["p50"] <= r["p95"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(ds) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


def test_approx_heavy_subscribers(spark, folder, records):
    c = Counter(r.token() for r in records if r.token() is not None)
    n = sum(c.values())
    got = {r["subscriber"]: r["estimated_count"] for r in reports.approx_heavy_subscribers(spark, folder).collect()}
    assert {s for s, k in c.items() if k >= 0.01 * n} <= set(got)
    assert all(c[s] >= 0.005 * n and abs(k - c[s]) <= 0.001 * n for s, k in got.items())


def test_open_windows_at_end(spark, folder, records):
    good = [r for r in records if _hist_good(r)]
    end = max(model.naive(r.ts) for r in good)
    want = Counter()
    for r in good:
        start = model.window_start(r.ts, 1)
        if start + timedelta(seconds=1) > end:
            want[(r.event_type, start)] += 1
    got = {(r["event_type"], r["window_start"]): r["message_count"] for r in audits.open_windows_at_end(spark, folder).collect()}
    assert got == dict(want)


def test_late_drop_counts(spark, folder, records):
    late = model.late_flags(records, _hist_good)
    want = defaultdict(lambda: [0, 0])
    for r in records:
        if _hist_good(r):
            want[(r.event_type, model.window_start(r.ts, 3600))][int(late[(r.tp, r.offset)])] += 1
    got = {(r["event_type"], r["window_start"]): [r["kept_count"], r["late_count"]] for r in audits.late_drop_counts_hourly(spark, folder).collect()}
    assert got == dict(want)


def test_filtered_outcome_counters(spark, folder, records):
    want = defaultdict(lambda: [0] * 11)
    for r in records:
        t = model.text(r.user) or ""
        if r.valid and "970000000001" in t and not r.bad_counters():
            k = (r.event_type, model.window_start(r.ts, 3600))
            want[k] = [a + b for a, b in zip(want[k], r.counters())]
    got = {(r["event_type"], r["window_start"]): [r[c] for c in COUNTER_NAMES] for r in audits.filtered_outcome_counters(spark, folder).collect()}
    assert got == dict(want)


def test_filter_then_anonymize(spark, folder, records):
    want = {}
    for r in records:
        if r.valid and "1" in (model.text(r.result) or "") and r.token() is not None:
            want[(r.tp, r.offset)] = model.dump(r.doc).replace(r.token(), "xxxxxx")
    got = {(r["topic_partition"], r["msg_offset"]): r["payload"] for r in audits.filter_then_anonymize(spark, folder).collect()}
    assert got == want


def test_anonymization_leak_audit(spark, folder, records):
    want = {}
    for r in records:
        tok = r.token()
        if tok is None:
            continue
        masked = model.dump(r.doc).replace(tok, "xxxxxx")
        key = r.key
        if key is not None and len(key) == 12 and key.isascii() and key.isdigit() and key in masked:
            want[(r.tp, r.offset)] = (key, tok)
    got = {(r["topic_partition"], r["msg_offset"]): (r["msg_key"], r["token"]) for r in audits.anonymization_leak_audit(spark, folder).collect()}
    assert got == want


def test_anonymized_hourly_export(spark, folder, records, scratch):
    rows = audits.anonymized_hourly_export(spark, folder).collect()
    assert len(rows) == sum(r.token() is not None for r in records)
    for row in rows:
        ts = row["msg_ts"]
        assert (row["event_date"], row["event_hour"]) == (ts.date(), ts.hour)
    out = f"{scratch}/export"
    audits.write_anonymized_hourly(spark, folder, out)
    audits.write_anonymized_hourly(spark, folder, out)
    assert spark.read.parquet(out).count() == len(rows)


def _text_at(r, pointer):
    if not r.valid:
        return None
    segs = [s.replace("~1", "/").replace("~0", "~") for s in pointer[1:].split("/")] if pointer else []
    return model.text(model.at(r.doc, tuple(segs))) or ""


def test_multi_condition_routing(spark, folder, records):
    conds = routing._conditions(spark, folder)
    want = set()
    for dep, pointer, values in conds:
        for r in records:
            t = _text_at(r, pointer)
            if t is not None and any(v in t for v in values):
                want.add((dep, r.tp, r.offset))
    got = {(r["deployment"], r["topic_partition"], r["msg_offset"]) for r in routing.multi_condition_routing(spark, folder).collect()}
    assert got == want
    counts = {r["deployment"]: r["matched_count"] for r in routing.condition_match_counts(spark, folder).collect()}
    assert counts == {d: sum(1 for w in want if w[0] == d) for d, _, _ in conds}


def test_published_messages_decode_back(spark, folder, records):
    late = model.late_flags(records, _counter_good)
    counters = model.counters_by_window(records, 1, _counter_good, late)
    for row in results.publish_counter_messages(spark, folder).collect():
        key = bytes.fromhex(row["key_hex"])
        assert key[:-8].decode() == row["event_type"]
        ms = int.from_bytes(key[-8:], "big", signed=True)
        assert datetime(1970, 1, 1) + timedelta(milliseconds=ms) == row["window_start"]
        value = json.loads(row["value_text"])
        assert list(value) == COUNTER_NAMES and " " not in row["value_text"]
        assert list(value.values()) == counters[(row["event_type"], row["window_start"])]
    durations = model.durations_by_window(records, 1, model.late_flags(records, lambda r: not r.bad_duration()))
    for row in results.publish_mean_messages(spark, folder).collect():
        n, s = durations[(row["event_type"], row["window_start"])]
        assert row["value_hex"] == struct.pack(">f", s / n).hex().upper()
    hist = model.histogram_by_window(records, 1, model.late_flags(records, _hist_good))
    for row in results.publish_histogram_messages(spark, folder).collect():
        h = hist[(row["event_type"], row["window_start"])]
        assert row["value_text"] == json.dumps({str(k): v for k, v in sorted(h.items())}, separators=(",", ":"))


def test_merge_and_rollup(spark, folder, scratch):
    archive = results.archived_counters(spark, folder).collect()
    fresh = jobs.outcome_counters_job(spark, folder).collect()
    merged = {(r["event_type"], r["window_start"]): r for r in results.merge_window_results_table(spark, folder).collect()}
    fresh_keys = {(r["event_type"], r["window_start"]) for r in fresh}
    assert set(merged) == fresh_keys | {(r["event_type"], r["window_start"]) for r in archive}
    assert all(merged[k]["source"] == "recomputed" for k in fresh_keys)
    rollup = results.archived_counters_hourly_rollup(spark, folder).collect()
    assert sum(r["window_count"] for r in rollup) == len(archive)
    assert sum(r["failed_result"] for r in rollup) == sum(r["failed_result"] for r in archive)
    updates = jobs.outcome_counters_job(spark, folder).withColumn("source", F.lit("recomputed"))
    table = f"{scratch}/counters"
    results.merge_into_counters_table(spark, table, updates)
    results.merge_into_counters_table(spark, table, updates)
    assert results.read_counters_table(spark, table).count() == len(fresh)


def json_array_is_empty(condition):
    parts = condition.split(" in ")
    try:
        return len(parts) > 1 and json.loads(parts[1]) == []
    except ValueError:
        return False


def test_grace_period_recovers_late_messages(spark, sf0001):
    from probeflow.plans import jobs

    strict = {(r.event_type, r.window_start): r.failed_result + r.successful_result for r in jobs.outcome_counters_job(spark, sf0001).collect()}
    none = jobs.grace_period_what_if(spark, sf0001, 0).collect()
    assert {(r.event_type, r.window_start): r.failed_result + r.successful_result for r in none} == strict
    assert all(r.recovered_count == 0 for r in none)
    hour = jobs.grace_period_what_if(spark, sf0001, 3600).collect()
    assert {(r.event_type, r.window_start): r.failed_result + r.successful_result - r.recovered_count for r in hour if (r.event_type, r.window_start) in strict} == strict
    assert sum(r.recovered_count for r in hour) > 0


def test_event_type_partition_skew_laws(spark, sf0001):
    from collections import defaultdict

    from probeflow.plans import audits

    rows, shares = audits.event_type_partition_skew(spark, sf0001).collect(), defaultdict(float)
    for row in rows:
        shares[row.event_type] += row.type_share
    assert all(abs(share - 1) < 1e-9 for share in shares.values())
    assert min(row.clock_lag_us for row in rows) == 0
