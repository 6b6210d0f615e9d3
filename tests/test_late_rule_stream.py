"""The counters stream with original clocks equals the batch job, however its input is cut."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from probeflow.plans import jobs
from probeflow.sources import tables
from probeflow.streaming import late_rule


def counters(df) -> set[tuple]:
    return set(map(tuple, df.select(*late_rule.COUNTER_COLUMNS).collect()))


@pytest.mark.parametrize("cuts", [[0.5], [0.02, 0.3, 0.31, 0.8]])
def test_equals_the_batch_job_after_every_increment(spark, sf0001, scratch, cuts):
    rows = pq.read_table(f"{sf0001}/signal_records.parquet")
    offsets, partitions = rows["msg_offset"].to_pylist(), rows["topic_partition"].to_pylist()
    most = {p: max(o for o, own in zip(offsets, partitions) if own == p) for p in set(partitions)}
    chance = random.Random(4)
    topic, read, low = f"{scratch}/signal_records.parquet", [], -1.0
    for cut in [*cuts, 1.0]:
        places = [i for i, (o, p) in enumerate(zip(offsets, partitions)) if low < o / most[p] <= cut]
        places += chance.sample(read, min(len(read), 40))  # read again
        chance.shuffle(places)
        spark.createDataFrame(rows.take(pa.array(places, pa.int64()))).write.mode("append").parquet(topic)
        read, low = read + places, cut
        # stopped after each increment and started again
        stream = late_rule.start_late_rule_counters(tables.signal_records_stream(spark, scratch), f"{scratch}/out", f"{scratch}/checkpoint")
        stream.awaitTermination()
        assert counters(late_rule.late_rule_counters(spark, f"{scratch}/out")) == counters(jobs.outcome_counters_job(spark, scratch))
    last = spark.read.parquet(f"{scratch}/out/quarantine")
    assert last.count() == last.select("topic_partition", "msg_offset").distinct().count() > 0


def test_stored_topic(spark, sf001):
    assert counters(late_rule.live_late_rule_stream(spark, sf001)) == counters(jobs.outcome_counters_job(spark, sf001))
