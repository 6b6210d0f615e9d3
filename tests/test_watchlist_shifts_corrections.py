"""Watchlists, duration shifts, stored sketches and corrected windows against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from probeflow.operators.records import filter_by_watchlist
from probeflow.operators.shifts import mean_shifts
from probeflow.operators.watchlist import watchlist_matches
from probeflow.plans import corrections, jobs, offsets, reports
from probeflow.sources import tables
from tests import model


def test_watchlist_equals_testing_every_pair(spark):
    chance = random.Random(6)
    texts = ["".join(chance.choice("abé") for _ in range(chance.randrange(40))) for _ in range(120)] + [None, "", "a", "99000012"]
    watched = ["".join(chance.choice("abé") for _ in range(chance.randrange(1, 20))) for _ in range(150)] + [texts[3], texts[3] + "x", None, "a", "a"]
    for strings in (watched, [*watched, ""]):
        found = watchlist_matches(spark.createDataFrame([(t,) for t in texts], "t string"), spark.createDataFrame([(w,) for w in strings], "w string"))
        want = {(t, w) for t in texts for w in strings if t is not None and w is not None and w in t}
        rows = list(map(tuple, found.collect()))
        assert set(rows) == want and len(rows) == len(want)


def test_watchlist_keeps_what_the_filter_keeps(spark, odd):
    values = ["970000000001", "99000000", "000012"]
    records = tables.signal_records(spark, odd)
    found = filter_by_watchlist(records, spark.createDataFrame([(v,) for v in values], "w string")).collect()
    want = {(r.tp, r.offset, v) for r in model.load_records(odd) if r.valid for v in values if v in (model.text(r.user) or "")}
    assert {(r.topic_partition, r.msg_offset, r.watched) for r in found} == want and len(found) == len(want)
    kept = {(r.topic_partition, r.msg_offset) for r in jobs.filter_records_job(spark, odd, values=values).collect()}
    assert {row[:2] for row in want} == kept


def shifts_of(rows: list[tuple], slack: int, threshold: int) -> set[tuple]:
    """Replay (key, ts, partition, offset, value) rows one by one."""
    by_key, found = defaultdict(list), set()
    for key, *row in rows:
        by_key[key].append(row)
    for key, own in by_key.items():
        usual = sum(row[3] for row in own) // len(own)
        total, episode = 0, []
        for row in [*sorted(own), None]:
            total = max(0, total + row[3] - usual - slack) if row else 0
            if total > 0:
                episode.append((*row[:3], total))
                continue
            first = next((e for e in episode if e[3] > threshold), None)
            if first:
                found.add((key, first[1], first[2], episode[0][0], first[0], len(episode), max(e[3] for e in episode)))
            episode = []
    return found


@pytest.mark.parametrize("block_seconds", [1, 7, 100_000])
def test_shifts_equal_a_replay(spark, block_seconds):
    chance = random.Random(8)
    start = datetime(2026, 6, 1)
    rows = []
    for i in range(900):
        level = 30 if i // 60 % 4 == 0 else 0
        rows.append((chance.choice("aab"), start + timedelta(milliseconds=100 * chance.randrange(i, i + 5)), i % 3, i, chance.randrange(-9, 10) + level))
    rows += [("c", start, 0, 5000, 7)]
    values = spark.createDataFrame(rows, "key string, ts timestamp, part int, place long, value long")
    found = mean_shifts(values, "key", ["ts", "part", "place"], 2, 40, block_seconds).collect()
    want = shifts_of(rows, 2, 40)
    assert len(want) > 3
    assert {(r.key, r["first"].part, r["first"].place, r.started_at, r["first"].ts, r.message_count, int(r.peak_excess)) for r in found} == want


def test_stored_duration_shifts(spark, odd):
    rows = [(r.event_type, model.naive(r.ts), r.tp, r.offset, model.long_of(r.end) - model.long_of(r.start)) for r in model.load_records(odd) if not r.bad_duration()]
    want = shifts_of(rows, 200, 10_000)
    assert set(map(tuple, reports.duration_shift_alerts(spark, odd).collect())) == want and want


def test_daily_subscribers_from_stored_sketches(spark, sf001, scratch):
    exact, counts = defaultdict(set), defaultdict(int)
    for r in model.load_records(sf001):
        if r.token() and r.event_id is not model.MISSING:
            for event_type in (r.event_type, None):
                exact[event_type, model.naive(r.ts).date()].add(r.token())
                counts[event_type, model.naive(r.ts).date()] += 1
    for _ in range(2):  # storing the hours again changes nothing
        reports.store_subscriber_sketches(spark, sf001, f"{scratch}/sketches")
        found = {(r.event_type, r.day): r for r in reports.daily_distinct_subscribers(spark, f"{scratch}/sketches").collect()}
        assert {key: row.message_count for key, row in found.items()} == counts
        assert all(abs(row.subscriber_estimate - len(exact[key])) <= max(1, 0.05 * len(exact[key])) for key, row in found.items())


def test_corrected_windows(spark, sf001, scratch):
    pending = {(r.topic_partition, r.msg_offset) for r in offsets.resume_from_committed_offsets(spark, sf001, corrections.COUNTERS_GROUP).collect()}
    windows = defaultdict(list)
    for r in model.load_records(sf001):
        if not r.bad_counters():
            windows[r.event_type, model.window_start(r.ts, 1)].append(r)
    want = set()
    for (event_type, start), rows in windows.items():
        new = [(r.tp, r.offset) in pending for r in rows]
        if any(new):
            want.add((event_type, start, start + timedelta(seconds=1), not all(new), *map(sum, zip(*(r.counters() for r in rows)))))
    assert set(map(tuple, corrections.corrected_window_results(spark, sf001).collect())) == want and want

    records, commits = tables.signal_records(spark, sf001), tables.committed_offsets(spark, sf001)
    folders = [f"{scratch}/{name}" for name in ("out", "quarantine", "commits")]
    corrections.publish_corrections(records, commits, corrections.COUNTERS_GROUP, *folders)
    assert spark.read.parquet(folders[0]).count() == len(want)
    after = commits.unionByName(spark.read.parquet(folders[2]))
    assert corrections.corrected_counters(records, corrections.unread_messages(records, after, corrections.COUNTERS_GROUP)).count() == 0
