"""Streaming jobs fed one file at a time: window closing, lateness, restarts, exactly-once output.

The records are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from probeflow.operators import aggregates as agg
from probeflow.operators.decode import  decode_messages
from probeflow.operators.messages import distinct_messages
from probeflow.operators.records import record_results
from probeflow.plans import jobs
from probeflow.sources import tables
from probeflow.sources.tables import SIGNAL_RECORDS_SCHEMA

T0 = datetime(2024, 1, 1)


def _record(offset, millis, **header):
    h = {"EventId": "e", "Result": 0} | header
    return (offset, 0, "k", json.dumps({"eventRecordHeader": h}), T0 + timedelta(milliseconds=millis))


def _add_file(spark, source, rows):
    spark.createDataFrame(rows, SIGNAL_RECORDS_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{source}/signal_records.parquet"
    )


def _emitted(spark, path):
    try:
        rows = spark.read.parquet(path).collect()
    except Exception:
        return set()
    return {(int((r["window_start"] - T0).total_seconds() * 1000), r["successful_result"]) for r in rows}


def _closed_batch(spark, folder, good, build):
    decoded = distinct_messages(decode_messages(tables.signal_records(spark, folder))).filter(good)
    end = decoded.select(F.max("msg_ts")).collect()[0][0]
    return build(decoded).filter(F.col("window_end") <= F.lit(end))


@pytest.mark.parametrize("job", ["FILTER", "ANONYMIZATION"])
def test_record_jobs_serialise_each_record_once(spark, sf0001, job):
    results = record_results(tables.signal_records(spark, sf0001), job, values=["970000000001"])
    plan = results._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("get_json_object(") == 1
