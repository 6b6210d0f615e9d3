"""Recovered failures and failure hotspots against plain versions. The messages are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from probeflow.operators.hotspots import failure_groups
from probeflow.operators.recovery import recovered_failures
from probeflow.plans import reports
from probeflow.plans.reports import decoded_distinct
from tests import model

T0 = datetime(2024, 1, 1)


def _recoveries(rows, within):
    """``rows``: (subscriber, event type, error code, time, failed)."""
    successes = defaultdict(list)
    for user, event, _, at, failed in rows:
        if not failed:
            successes[user, event].append(at)
    waits = defaultdict(list)
    for user, event, code, at, failed in rows:
        if failed:
            after = [s - at for s in successes[user, event] if timedelta(0) < s - at <= within]
            waits[event, code].append(min(after, default=None))
    out = {}
    for key, found in waits.items():
        done = [w / timedelta(milliseconds=1) for w in found if w is not None]
        out[key] = (len(found), len(done), len(done) / len(found), pytest.approx(sum(done) / len(done)) if done else None)
    return out


@pytest.mark.parametrize("within_ms", [1, 7, 50, 10_000])
def test_recoveries_equal_a_plain_search(spark, within_ms):
    rng = random.Random(within_ms)
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), rng.choice(["e", "f", None]), rng.choice(["408", "500", None]),
         T0 + timedelta(microseconds=500 * rng.randrange(-400, 400)), rng.random() < 0.6)
        for _ in range(400)
    ]
    frame = spark.createDataFrame([*rows, ("c", "only failures", "1", T0, True)], "subscriber string, event_type string, code string, msg_ts timestamp, bad boolean")
    found = recovered_failures(frame, ["subscriber", "event_type"], F.col("bad"), "code", within_ms)
    want = _recoveries([*rows, ("c", "only failures", "1", T0, True)], timedelta(milliseconds=within_ms))
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == want
    assert recovered_failures(frame.limit(0), ["subscriber", "event_type"], F.col("bad"), "code", within_ms).count() == 0


def test_recovery_report_over_the_topic(spark, sf0001):
    found = {(r[0], r[1]): tuple(r)[2:] for r in reports.failure_recovery_report(spark, sf0001).collect()}
    good = "valid_json and served_user_type = 'string' and length(served_user) >= 23 and event_type_type <> 'missing' and result_type <> 'missing'"
    messages = decoded_distinct(spark, sf0001).where(good).collect()
    rows = [(m.served_user[11:23], m.event_type, m.error_code_text, model.naive(m.msg_ts), m.result_text == "1") for m in messages]
    assert found == _recoveries(rows, timedelta(minutes=5))


def _hotspots(rows, attributes, least, lift):
    """``rows``: (attribute values, messages, failures)."""
    total, bad = sum(r[1] for r in rows), sum(r[2] for r in rows)
    groups = defaultdict(lambda: [0, 0])
    for values, messages, failures in rows:
        for size in range(1, attributes + 1):
            for chosen in combinations(range(attributes), size):
                if all(values[i] is not None for i in chosen):
                    group = groups[tuple(values[i] if i in chosen else None for i in range(attributes))]
                    group[0] += messages
                    group[1] += failures
    return {k: (m, f) for k, (m, f) in groups.items() if bad and m >= least and Fraction(f, m) >= Fraction(str(lift)) * Fraction(bad, total)}


def test_hotspots_equal_a_plain_count(spark):
    rng = random.Random(3)
    rows = [((rng.choice("ab"), rng.choice(["x", "y", "z", None]), p), n := rng.randrange(1, 30), rng.randrange(n + 1)) for p in range(8)]
    rows.append((("even", "even", 9), 30, 0))
    schema = "event string, agent string, part int, messages long, failures long"
    frame = spark.createDataFrame([(*values, m, f) for values, m, f in rows], schema)
    for least, lift in ((1, 0.5), (20, 1.0), (20, 1.5)):
        found = failure_groups(frame, ["event", "agent", "part"], least, lift).collect()
        assert {tuple(r)[:3]: tuple(r)[3:5] for r in found} == _hotspots(rows, 3, least, lift)
    half = spark.createDataFrame([("a", "x", 1, 20, 15), ("b", "x", 2, 20, 5)], schema)  # exactly 1.5 times the mean
    assert {r.event for r in failure_groups(half, ["event", "agent", "part"], 20, 1.5).collect()} == {"a", None}
    calm = frame.withColumn("failures", F.lit(0).cast("long"))
    assert failure_groups(calm, ["event", "agent", "part"], 1, 1.5).count() == 0
    assert failure_groups(frame.limit(0), ["event", "agent", "part"], 1, 1.5).count() == 0


def test_hotspots_over_the_topic(spark, sf0001):
    found = reports.failure_hotspots(spark, sf0001, 5, 1.1).collect()
    assert found and all(r.message_count >= 5 and r.lift >= 1.1 - 1e-9 for r in found)
    by_type = defaultdict(lambda: [0, 0])
    for m in decoded_distinct(spark, sf0001).where("valid_json and event_type_type <> 'missing' and result_type <> 'missing'").collect():
        by_type[m.event_type][0] += 1
        by_type[m.event_type][1] += m.result_text == "1"
    total, bad = map(sum, zip(*by_type.values(), strict=True))
    want = {k: tuple(v) for k, v in by_type.items() if v[0] >= 5 and Fraction(v[1], v[0]) >= Fraction("1.1") * Fraction(bad, total)}
    assert {r.event_type: (r.message_count, r.failed_count) for r in found if r.user_agent is None and r.topic_partition is None} == want
