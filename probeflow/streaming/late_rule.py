"""The outcome counters as a stream that drops late messages as the original job does.

A watermark is one clock for the whole stream, and it moves only between
micro-batches, so its results depend on how the input is cut. Here every topic
partition and event type has a clock of its own, read in offset order. Each
micro-batch takes the clocks and read positions its predecessor left, replays the
late rule over its new messages, and writes four small tables of its own, replaced
if the batch runs again:

* ``counts``: what the batch adds to each event type and window;
* ``clocks`` and ``positions``: the state after it;
* ``quarantine``: its bad messages, with the reason.

A window's counters are the sum over all batches, so after every batch they equal
those of a batch job over everything read so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probeflow.operators import aggregates as agg
from probeflow.operators.decode import bad_reason_for_counters, decode_messages
from probeflow.operators.lateness import mark_late
from probeflow.operators.messages import MESSAGE_KEY
from probeflow.sources import tables
from probeflow.sources.shared import stage_table
from probeflow.streaming.jobs import COUNTER_COLUMNS, JOB_WINDOW, fresh_paths

CLOCKS = "topic_partition int, event_type string, clock timestamp"
POSITIONS = "topic_partition int, position long"
COUNTS = ", ".join(["event_type string", "window_start timestamp", "window_end timestamp", *(f"{name} bigint" for name in agg.COUNTER_NAMES)])


def _state(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The state that the batch before ``batch_id`` left."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch={batch_id - 1}")


def count_batch(records: DataFrame, batch_id: int, folder: str) -> None:
    """Add one micro-batch of the topic to the tables below ``folder``."""
    spark = records.sparkSession
    positions = _state(spark, f"{folder}/positions", batch_id, POSITIONS)
    clocks = _state(spark, f"{folder}/clocks", batch_id, CLOCKS)
    read_again = F.coalesce(F.col("msg_offset") <= F.col("position"), F.lit(False))
    fresh = records.join(positions, "topic_partition", "left").where(~read_again).drop("position")
    decoded = stage_table(decode_messages(fresh).withColumn("reason", bad_reason_for_counters()), "late-rule-batch")
    good = F.col("reason").isNull()

    own = mark_late(decoded, good, columns=agg.COUNTER_INPUTS)
    clock = F.greatest("clock_ts", "clock")
    kept = own.join(clocks, ["topic_partition", "event_type"], "left").where(F.coalesce(clock < F.col("window_end"), F.lit(True)))
    results = {
        "counts": agg.outcome_counters(kept, JOB_WINDOW),
        "clocks": clocks.union(decoded.where(good).select("topic_partition", "event_type", "msg_ts"))
        .groupBy("topic_partition", "event_type").agg(F.max("clock").alias("clock")),
        "positions": positions.union(decoded.select(*MESSAGE_KEY)).groupBy("topic_partition").agg(F.max("position").alias("position")),
        "quarantine": decoded.where(~good).select(*MESSAGE_KEY, "msg_ts", "reason").distinct(),
    }
    for name, rows in results.items():
        rows.write.mode("overwrite").parquet(f"{folder}/{name}/batch={batch_id}")


def start_late_rule_counters(records: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count the outcomes of a stream of ``records`` into tables below ``folder``.

    New messages of a topic partition have greater offsets than those read before;
    a message that returns in a later batch is passed over. Started again with the
    same folders, it goes on where it stopped.
    """
    writer = records.writeStream.foreachBatch(lambda batch, batch_id: count_batch(batch, batch_id, folder))
    trigger = {"availableNow": True} if available_now else {"processingTime": JOB_WINDOW}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def late_rule_counters(spark: SparkSession, folder: str) -> DataFrame:
    """The counters so far, one row per event type and window."""
    counts = spark.read.schema(COUNTS).parquet(f"{folder}/counts")
    summed = [F.sum(name).alias(name) for name in agg.COUNTER_NAMES]
    return counts.groupBy("event_type", "window_start", "window_end").agg(*summed).select(*COUNTER_COLUMNS)


def live_late_rule_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counters of the stored topic read as a stream, each partition and event type with its own clock."""
    paths = fresh_paths(spark, "late_rule_counters")
    start_late_rule_counters(tables.signal_records_stream(spark, folder), paths.output, paths.checkpoint).awaitTermination()
    return late_rule_counters(spark, paths.output)
