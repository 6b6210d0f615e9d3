"""The windows that a stopped counters stream still holds.

A window is published when the stream's clock reaches its end. Until then its
counters are only in the checkpoint's state, and are lost if that is dropped. They
are read from there in parallel, one task per state partition, without the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.operators import aggregates as agg


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Event type, window and counters so far of each window in the ``checkpoint`` of a counters stream.

    The stream must be stopped. The state is that of its last finished micro-batch.
    """
    operators = spark.read.format("state-metadata").load(checkpoint)
    counting = operators.where("operatorName = 'stateStoreSave'").select("operatorId").distinct().collect()
    if len(counting) != 1:
        raise ValueError(f"{checkpoint} holds {len(counting)} aggregations; a counters stream has one")
    state = spark.read.format("statestore").option("operatorId", counting[0]["operatorId"]).load(checkpoint)
    # the state names every counter 'count'; they are in the order of the aggregates
    counters = F.col("value").cast("struct<" + ", ".join(f"{name}: bigint" for name in agg.COUNTER_NAMES) + ">")
    return state.select(
        F.col("key.event_type").alias("event_type"), F.col("key.window.start").alias("window_start"),
        F.col("key.window.end").alias("window_end"), counters.alias("counters"),
    ).select("event_type", "window_start", "window_end", "counters.*")
