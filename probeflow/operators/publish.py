"""Window results as output-topic messages: binary windowed key and encoded value.

* counters: a JSON object with all eleven counters, zeros included;
* histograms: a JSON object from decimal code to count, codes ascending;
* mean durations: the mean as a 4-byte big-endian IEEE float (not JSON).

Keys are the UTF-8 event type followed by the window start as 8 big-endian
bytes of epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeflow.functions import encoding as enc
from probeflow.operators.aggregates import COUNTER_NAMES


def counter_messages(counters: DataFrame) -> DataFrame:
    """Output-topic messages (key and value bytes) of outcome-counter rows."""
    return counters.select(
        "event_type",
        "window_start",
        enc.windowed_key(F.col("event_type"), F.col("window_start")).alias("key"),
        F.encode(F.to_json(F.struct(*COUNTER_NAMES)), "UTF-8").alias("value"),
    )


def histogram_messages(histograms: DataFrame) -> DataFrame:
    """Output-topic messages of histogram rows: JSON object code -> count, codes ascending."""
    return histograms.select(
        "event_type",
        "window_start",
        enc.windowed_key(F.col("event_type"), F.col("window_start")).alias("key"),
        F.encode(F.to_json(F.col("histogram")), "UTF-8").alias("value"),
    )


def mean_messages(means: DataFrame) -> DataFrame:
    """Output-topic messages of mean-duration rows: the mean as a 4-byte big-endian float."""
    return means.select(
        "event_type",
        "window_start",
        enc.windowed_key(F.col("event_type"), F.col("window_start")).alias("key"),
        F.unhex(enc.float_hex(F.col("mean_duration"))).alias("value"),
    )
