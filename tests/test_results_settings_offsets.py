"""Result-topic codecs, settings and offsets against plain-Python versions."""

from __future__ import annotations

import json
import math
import random
import struct
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from probeflow.functions import encoding as enc
from probeflow.operators.aggregates import COUNTER_NAMES
from probeflow.plans import offsets, results
from probeflow.sources import tables


def naive(ts):
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def test_float_bits_match_ieee(spark):
    rng = random.Random(7)
    values = [0.0, -0.5, 5.25, 1 / 3, 2.0 / 3, 1e-3, 123456.789, -98765.4321, 3.4e38, 1e-40, 16777217.0, 0.1]
    values += [rng.uniform(-1e9, 1e9) for _ in range(300)] + [rng.uniform(-1, 1) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(enc.float_hex(F.col("x"))).collect()]
    want = [struct.pack(">f", v).hex().upper() for v in values]
    assert got == want


def test_float_round_trip(spark):
    rng = random.Random(3)
    values = [rng.uniform(-1e6, 1e6) for _ in range(200)] + [0.0, 5.25, -2.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(enc.float_from_bytes(F.unhex(enc.float_hex(F.col("x"))))).collect()]
    want = [struct.unpack(">f", struct.pack(">f", v))[0] for v in values]
    assert got == want


def test_windowed_key_round_trip(spark):
    rows = [("9", datetime(2026, 6, 1, 6, 0, 1)), ("Ψ-ü x", datetime(1969, 12, 31, 23, 59, 59)), ("", datetime(2026, 1, 1))]
    df = spark.createDataFrame(rows, "event_type string, window_start timestamp")
    key = enc.windowed_key(F.col("event_type"), F.col("window_start"))
    out = df.select(enc.key_event_type(key).alias("e"), enc.key_window_start(key).alias("w"), F.hex(key).alias("h")).collect()
    assert [r["w"] for r in out[:2]] == [w for _, w in rows[:2]]
    assert [r["e"] for r in out[:2]] == ["9", "Ψ-ü x"]
    # keys under 9 bytes carry neither an event type nor a window
    assert out[2]["e"] is None and out[2]["w"] is None
    millis = int(rows[0][1].replace(tzinfo=timezone.utc).timestamp() * 1000)
    assert out[0]["h"] == ("9".encode().hex() + millis.to_bytes(8, "big", signed=True).hex()).upper()


def _bytes(b):
    return None if b is None else bytes(b)


def _result_rows(folder):
    rows = pq.read_table(f"{folder}/result_messages.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["topic_partition"], r["msg_offset"]), r)
    return list(seen.values())


def _decode_value(topic, payload):
    if payload is None:
        return None
    if topic == results.MEAN_TOPIC:
        return struct.unpack(">f", payload)[0] if len(payload) == 4 else None
    try:
        obj = json.loads(payload.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    if not isinstance(obj, dict) or any(not isinstance(v, int) or isinstance(v, bool) for v in obj.values()):
        return None
    if topic == results.COUNTERS_TOPIC:
        if any(k not in COUNTER_NAMES for k in obj):
            return None
        return tuple(obj.get(n, 0) for n in COUNTER_NAMES)
    if topic == results.HISTOGRAM_TOPIC:
        if any(not k.lstrip("-").isdigit() or k.startswith("+") for k in obj):
            return None
        return {int(k): v for k, v in obj.items()}
    return None


def test_load_window_results(spark, folder_pair):
    folder = folder_pair
    got = {(r["topic"], r["topic_partition"], r["msg_offset"]): r for r in results.load_window_results(spark, folder).collect()}
    msgs = _result_rows(folder)
    assert len(got) == len(msgs)
    for m in msgs:
        row = got[(m["topic"], m["topic_partition"], m["msg_offset"])]
        key = m["msg_key"]
        if key is None or len(key) < 9:
            assert row["event_type"] is None and row["window_start"] is None
        else:
            assert row["event_type"] == key[:-8].decode("utf-8", errors="replace")
            millis = int.from_bytes(key[-8:], "big", signed=True)
            if -62135596800000 <= millis <= 253402300799999:
                assert row["window_start"] == datetime(1970, 1, 1) + (datetime.fromtimestamp(millis / 1000, timezone.utc).replace(tzinfo=None) - datetime(1970, 1, 1))
        value = _decode_value(m["topic"], m["payload"])
        assert row["decode_ok"] == (value is not None), (m["topic"], m["payload"])
        if value is None:
            continue
        if m["topic"] == results.COUNTERS_TOPIC:
            assert tuple(row[n] for n in COUNTER_NAMES) == value
        elif m["topic"] == results.HISTOGRAM_TOPIC:
            assert dict(row["histogram"]) == value
        else:
            assert row["mean_duration"] == value or (math.isnan(value) and math.isnan(row["mean_duration"]))


@pytest.fixture(params=["sf001", "odd"])
def folder_pair(request):
    return request.getfixturevalue(request.param)


def test_compaction(spark, folder_pair):
    msgs = _result_rows(folder_pair)
    latest = {}
    for m in msgs:
        k = (m["topic"], m["msg_key"])
        rank = (m["msg_ts"], m["topic_partition"], m["msg_offset"])
        if k not in latest or rank > latest[k][0]:
            latest[k] = (rank, m)
    want = {k: (m["msg_offset"], m["payload"]) for k, (_, m) in latest.items() if m["payload"] is not None}
    compacted = results.compact_window_results(spark, folder_pair)
    got = {(r["topic"], _bytes(r["msg_key"])): (r["msg_offset"], _bytes(r["payload"])) for r in compacted.collect()}
    assert got == want
    again = results.compact_results(compacted.withColumn("msg_key", F.col("msg_key")))
    assert again.count() == compacted.count()


def test_republished(spark, folder_pair):
    groups = {}
    for m in _result_rows(folder_pair):
        groups.setdefault((m["topic"], m["msg_key"]), []).append(m)
    want = {
        k: (len(v), len({m["payload"] for m in v}), min(naive(m["msg_ts"]) for m in v), max(naive(m["msg_ts"]) for m in v))
        for k, v in groups.items() if len(v) >= 2
    }
    got = {
        (r["topic"], _bytes(r["msg_key"])): (r["message_count"], r["distinct_payloads"], r["first_ts"], r["last_ts"])
        for r in results.republished_window_results(spark, folder_pair).collect()
    }
    assert got == want


def _settings(folder):
    return pq.read_table(f"{folder}/job_settings.parquet").to_pylist()


def _values(text):
    """Values of a condition's JSON array, or None when it is not an array of scalars."""
    try:
        arr = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, TypeError):
        return None
    if not isinstance(arr, list) or any(v is None or isinstance(v, (dict, list)) for v in arr):
        return None
    return [json.dumps(v) if not isinstance(v, str) else v for v in arr]


def _condition(cond):
    if cond is None:
        return None
    parts = cond.split(" in ")
    if len(parts) < 2 or not (parts[0] == "" or parts[0].startswith("/")):
        return None
    values = _values(parts[1])
    return None if values is None else (parts[0], values)


def _commits(folder):
    return pq.read_table(f"{folder}/committed_offsets.parquet").to_pylist()


def _offsets(folder):
    return {(r["topic_partition"], r["msg_offset"]) for r in pq.read_table(f"{folder}/signal_records.parquet", columns=["topic_partition", "msg_offset"]).to_pylist()}


@pytest.mark.parametrize("width", [1 << 18, 16])
def test_partition_lag(spark, folder_pair, width):
    commits, offs = _commits(folder_pair), _offsets(folder_pair)
    latest = {}
    for c in commits:
        k = (c["consumer_group"], c["topic_partition"])
        if k not in latest or (c["committed_at"], c["commit_id"]) > (latest[k]["committed_at"], latest[k]["commit_id"]):
            latest[k] = c
    want = {k: sum(1 for tp, o in offs if tp == k[1] and o >= c["next_offset"]) for k, c in latest.items()}
    points = offsets.latest_commits(tables.committed_offsets(spark, folder_pair))
    offsets_df = tables.signal_records(spark, folder_pair).select("topic_partition", "msg_offset").dropDuplicates()
    got = {(r["consumer_group"], r["topic_partition"]): r["lag_messages"] for r in offsets.messages_at_or_after(offsets_df, points, width).collect()}
    assert got == want


def test_commit_regressions(spark, folder_pair):
    commits = sorted(_commits(folder_pair), key=lambda c: (c["consumer_group"], c["topic_partition"], c["committed_at"], c["commit_id"]))
    want, best = {}, {}
    for c in commits:
        k = (c["consumer_group"], c["topic_partition"])
        if k in best and c["next_offset"] < best[k]:
            want[c["commit_id"]] = best[k] - c["next_offset"]
        best[k] = max(best.get(k, c["next_offset"]), c["next_offset"])
    got = {r["commit_id"]: r["reread_messages"] for r in offsets.commit_regressions(spark, folder_pair).collect()}
    assert got == want


def test_resume_from_committed_offsets(spark, folder_pair):
    group = offsets.DEFAULT_CONSUMER_GROUP
    latest = {}
    for c in _commits(folder_pair):
        if c["consumer_group"] != group:
            continue
        tp = c["topic_partition"]
        if tp not in latest or (c["committed_at"], c["commit_id"]) > (latest[tp]["committed_at"], latest[tp]["commit_id"]):
            latest[tp] = c
    want = {(tp, o) for tp, o in _offsets(folder_pair) if tp not in latest or o >= latest[tp]["next_offset"]}
    got = [(r["topic_partition"], r["msg_offset"]) for r in offsets.resume_from_committed_offsets(spark, folder_pair).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_process_and_commit_moves_the_resume_point(spark, sf0001, scratch):
    pending = offsets.resume_from_committed_offsets(spark, sf0001)
    expected = {r["topic_partition"]: r["m"] + 1 for r in pending.groupBy("topic_partition").agg(F.max("msg_offset").alias("m")).collect()}
    offsets.process_and_commit(pending, f"{scratch}/out", f"{scratch}/commits", "g1")
    commits = spark.read.parquet(f"{scratch}/commits").collect()
    assert {r["topic_partition"]: r["next_offset"] for r in commits} == expected
    assert {r["consumer_group"] for r in commits} == {"g1"}
    assert spark.read.parquet(f"{scratch}/out").count() == pending.count()


def test_writers_lay_out_tables(spark, sf001, scratch):
    from probeflow.plans import routing

    results.write_compacted(results.compact_window_results(spark, sf001), f"{scratch}/compacted")
    compacted = spark.read.parquet(f"{scratch}/compacted")
    assert compacted.count() == results.compact_window_results(spark, sf001).count()
    assert set(r["topic"] for r in compacted.select("topic").distinct().collect()) <= {results.COUNTERS_TOPIC, results.HISTOGRAM_TOPIC, results.MEAN_TOPIC}
    routing.write_routes(spark, sf001, f"{scratch}/routes")
    routes = spark.read.parquet(f"{scratch}/routes")
    assert routes.count() == routing.multi_condition_routing(spark, sf001).count()
    assert "payload" in routes.columns and "deployment" in routes.columns
    msgs = results.counter_messages(results.jobs.outcome_counters_job(spark, sf001))
    results.write_messages(msgs, f"{scratch}/topic")
    assert spark.read.parquet(f"{scratch}/topic").columns == ["key", "value"]


def test_results_that_do_not_decode(spark):
    """Made-up payloads: broken UTF-8, a code beyond a BIGINT, two spellings of a code, trailing text."""
    from datetime import datetime

    from probeflow.plans.results import decode_results

    payloads = [b"\xff\xfe{}", b'{"99999999999999999999":1}', b'{"400":1,"0400":2}', b'{"400":1} x', b'{"400":1}']
    key = b"call" + (1_780_000_000_000).to_bytes(8, "big")
    rows = [(i, 0, "probe-errhist", key, p, datetime(2026, 6, 1)) for i, p in enumerate(payloads)]
    rows.append((9, 0, "probe-errhist", b"\xff" * 12, b"{}", datetime(2026, 6, 1)))
    schema = "msg_offset long, topic_partition int, topic string, msg_key binary, payload binary, msg_ts timestamp"
    found = {r.msg_offset: (r.decode_ok, r.histogram) for r in decode_results(spark.createDataFrame(rows, schema)).drop("window_start").collect()}
    assert found == {0: (False, None), 1: (False, None), 2: (False, None), 3: (False, None), 4: (True, {400: 1}), 9: (True, {})}


def test_resume_commit_resume_finds_each_message_once(spark, sf0001, scratch):
    records, commits = tables.signal_records(spark, sf0001), tables.committed_offsets(spark, sf0001)
    group = offsets.DEFAULT_CONSUMER_GROUP
    first = offsets.pending_messages(records, commits, group).where("msg_offset % 2 = 0 or topic_partition > 0")
    offsets.process_and_commit(first, f"{scratch}/out", f"{scratch}/commits", group)
    offsets.process_and_commit(first.limit(0), f"{scratch}/out", f"{scratch}/commits", group)
    assert spark.read.parquet(f"{scratch}/out").count() == first.count()
    added = spark.read.parquet(f"{scratch}/commits")
    assert added.where("commit_id is null").count() == 0
    assert added.select("commit_id").distinct().count() == added.count()
