"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job depends on, whatever the cluster:
# - UTC so that dates and hours derived from timestamps are the UTC ones;
# - duplicate JSON keys accepted (the last occurrence wins, as in common JSON
#   parsers) instead of turning a whole field into NULL;
# - partial JSON results, so a field of an unexpected type reads as NULL
#   without hiding its siblings;
# - adaptive execution to coalesce small shuffles and split skewed ones.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Scans parse every record, so they are CPU-bound: a lower open cost lets
# Spark cut small inputs into one split per core instead of a few large ones.
SCAN_CONF = {
    "spark.sql.files.openCostInBytes": str(1 << 20),
}

STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def apply_required_conf(spark: SparkSession) -> None:
    """Set the runtime settings the decoders need on an existing session."""
    for key, value in REQUIRED_CONF.items():
        if key == "spark.sql.session.timeZone":
            continue
        spark.conf.set(key, value)


def build_session(
    master: str | None = None,
    app_name: str = "probeflow",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs need.

    ``shuffle_partitions`` should be sized so that one shuffle partition of the
    largest aggregation fits comfortably in executor memory; on a cluster
    reading tens of terabytes that is thousands, locally the core count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf.update(SCAN_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf["spark.sql.streaming.stateStore.providerClass"] = STATE_STORE_PROVIDER
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming checkpoints write below it, so on a
    cluster it must be a shared file system that every executor can reach.
    When it is unset, a local session uses a folder below
    ``spark.sql.warehouse.dir``; on a cluster that is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir") + "/probeflow-work"
    return folder.rstrip("/")
