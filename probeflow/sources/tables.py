"""Readers for the stored topic dumps and settings tables.

Every table lives in one folder as ``<name>.parquet``. The readers select the
declared envelope columns by name, so a scan reads only the columns a job
needs (Parquet column pruning) and filters on real columns reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.session import apply_required_conf

# Envelope of the signalling event topic dump.
SIGNAL_RECORDS_SCHEMA = (
    "msg_offset BIGINT, topic_partition INT, msg_key STRING, payload STRING, msg_ts TIMESTAMP"
)
# Envelope of the output topics holding published window results.
RESULT_MESSAGES_SCHEMA = (
    "msg_offset BIGINT, topic_partition INT, topic STRING, msg_key BINARY, payload BINARY, msg_ts TIMESTAMP"
)
JOB_SETTINGS_SCHEMA = (
    "revision_id BIGINT, deployment STRING, operation_type STRING, operation_condition STRING, "
    "bootstrap_server STRING, num_stream_threads STRING, commit_interval_ms STRING, "
    "tls_enable STRING, metrics_recording_level STRING, changed_at TIMESTAMP"
)
COMMITTED_OFFSETS_SCHEMA = (
    "commit_id BIGINT, consumer_group STRING, topic_partition INT, next_offset BIGINT, committed_at TIMESTAMP"
)

ENVELOPE_COLUMNS = ["topic_partition", "msg_offset", "msg_key", "msg_ts", "payload"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Read a table with its declared schema: columns by name, types as declared."""
    apply_required_conf(spark)
    return spark.read.schema(schema).parquet(table_path(folder, name))


def signal_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw signalling topic dump: one row per message read (copies included)."""
    return _read(spark, folder, "signal_records", SIGNAL_RECORDS_SCHEMA)


def result_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The dump of output topics holding published window results."""
    return _read(spark, folder, "result_messages", RESULT_MESSAGES_SCHEMA)


def job_settings(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "job_settings", JOB_SETTINGS_SCHEMA)


def committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "committed_offsets", COMMITTED_OFFSETS_SCHEMA)


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def signal_records_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The signalling topic dump read as an unbounded stream of files.

    When ``signal_records.parquet`` is a folder, files added to it are new
    increments; when it is a single file in ``folder``, files of ``folder``
    named ``signal_records*.parquet`` are. A Kafka topic gives the same
    envelope through :func:`kafka_signal_records_stream`.
    """
    apply_required_conf(spark)
    reader = spark.readStream.schema(SIGNAL_RECORDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, "signal_records")
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "signal_records*.parquet").parquet(folder)


def kafka_signal_records_stream(spark: SparkSession, topic: str, options: dict[str, str]) -> DataFrame:
    """The signalling topic read from Kafka, in the envelope of the stored dump.

    ``options`` are the client's, ``kafka.bootstrap.servers`` among them.
    """
    apply_required_conf(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    return reader.options(**options).load().select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("msg_ts"),
    )
