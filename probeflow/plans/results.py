"""Published window results: encode, load back, compact and merge.

The aggregation jobs publish one message per closed window to an output
topic. These plans encode computed results in that format, decode archived
output-topic dumps back into typed rows, keep the latest message per key as a
log-compacted topic would, roll archived counters up to hours, and maintain a
counters table that merges archived and freshly computed windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.functions import encoding as enc
from probeflow.functions.json_fields import INTEGER_TEXT, strict_elements
from probeflow.operators.aggregates import COUNTER_NAMES
from probeflow.operators.publish import counter_messages, histogram_messages, mean_messages
from probeflow.plans import jobs
from probeflow.sources import tables

COUNTERS_TOPIC = "probe-counters"
HISTOGRAM_TOPIC = "probe-errhist"
MEAN_TOPIC = "probe-meandur"

RESULT_KEY = ["topic", "topic_partition", "msg_offset"]


def publish_counter_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Counter-job results encoded as output messages (hex key, JSON value)."""
    m = counter_messages(jobs.outcome_counters_job(spark, folder))
    return m.select("event_type", "window_start", F.hex("key").alias("key_hex"), F.decode("value", "UTF-8").alias("value_text"))


def publish_histogram_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram-job results encoded as output messages (hex key, JSON value)."""
    m = histogram_messages(jobs.error_code_histogram_job(spark, folder))
    return m.select("event_type", "window_start", F.hex("key").alias("key_hex"), F.decode("value", "UTF-8").alias("value_text"))


def publish_mean_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean-duration results encoded as output messages (hex key, hex float bits)."""
    m = mean_messages(jobs.mean_duration_job(spark, folder))
    return m.select("event_type", "window_start", F.hex("key").alias("key_hex"), F.hex("value").alias("value_hex"))


def write_messages(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Write key and value bytes to a folder (a stand-in for an output topic)."""
    messages.select("key", "value").write.mode(mode).parquet(path)


def distinct_results(results: DataFrame) -> DataFrame:
    return results.dropDuplicates(RESULT_KEY)


def _counts(text: Column) -> Column:
    """A JSON object of integers as a map; NULL for any other text."""
    parsed = strict_elements(text, "map<string,bigint>", '{"_end":1}')
    return F.when((F.size(parsed) == 2) & text.rlike(r"^\s*\{"), F.get(parsed, 0))


def _counters_from_text(text: Column) -> tuple[Column, list[Column]]:
    m = _counts(text)
    allowed = F.array(*[F.lit(n) for n in COUNTER_NAMES])
    ok = (
        m.isNotNull()
        & F.forall(F.map_keys(m), lambda k: F.array_contains(allowed, k))
        & F.forall(F.map_values(m), lambda v: v.isNotNull())
    )
    values = [F.when(ok, F.coalesce(m.getItem(n), F.lit(0).cast("bigint"))).alias(n) for n in COUNTER_NAMES]
    return ok, values


def _histogram_from_text(text: Column) -> tuple[Column, Column]:
    m = _counts(text)
    # codes beyond a BIGINT, and two spellings of one code, do not decode
    codes = F.transform(F.map_keys(m), lambda k: F.when(k.rlike(INTEGER_TEXT), k.try_cast("bigint")))
    ok = (
        m.isNotNull()
        & F.forall(codes, lambda code: code.isNotNull())
        & (F.size(F.array_distinct(codes)) == F.size(codes))
        & F.forall(F.map_values(m), lambda v: v.isNotNull())
    )
    hist = F.transform_keys(m, lambda k, v: k.cast("bigint"))
    return ok, F.when(ok, hist)


def decode_results(results: DataFrame) -> DataFrame:
    """Typed rows of output-topic messages: event type, window, and the value of its topic."""
    text = enc.utf8_text(F.col("payload"))
    counters_ok, counter_cols = _counters_from_text(text)
    hist_ok, hist = _histogram_from_text(text)
    mean = enc.float_from_bytes(F.col("payload"))
    topic = F.col("topic")
    is_counters = topic == COUNTERS_TOPIC
    is_hist = topic == HISTOGRAM_TOPIC
    is_mean = topic == MEAN_TOPIC
    decode_ok = F.coalesce(
        F.when(is_counters, counters_ok).when(is_hist, hist_ok).when(is_mean, mean.isNotNull()), F.lit(False)
    )
    return results.select(
        "topic",
        "topic_partition",
        "msg_offset",
        "msg_ts",
        enc.key_event_type(F.col("msg_key")).alias("event_type"),
        enc.key_window_start(F.col("msg_key")).alias("window_start"),
        decode_ok.alias("decode_ok"),
        *[F.when(is_counters & decode_ok, c).alias(n) for n, c in zip(COUNTER_NAMES, counter_cols)],
        F.when(is_hist & decode_ok, hist).alias("histogram"),
        F.when(is_mean & decode_ok, mean).alias("mean_duration"),
    )


def load_window_results(spark: SparkSession, folder: str) -> DataFrame:
    """Archived output-topic messages decoded into typed rows, one per distinct message."""
    return decode_results(distinct_results(tables.result_messages(spark, folder)))


def compact_results(results: DataFrame) -> DataFrame:
    """Latest message per (topic, key) by (msg_ts, topic_partition, msg_offset); null payloads delete.

    The latest message is a max over a struct, a plain aggregate that is
    combined map-side, so a key published many times is reduced before the
    shuffle.
    """
    latest = distinct_results(results).groupBy("topic", "msg_key").agg(
        F.max(F.struct("msg_ts", "topic_partition", "msg_offset", "payload")).alias("m")
    )
    return latest.filter(F.col("m.payload").isNotNull()).select(
        "topic", "msg_key", "m.topic_partition", "m.msg_offset", "m.msg_ts", "m.payload"
    )


def compact_window_results(spark: SparkSession, folder: str) -> DataFrame:
    """The archived output topics compacted: latest non-deleted message per topic and key."""
    return compact_results(tables.result_messages(spark, folder))


def write_compacted(compacted: DataFrame, path: str) -> None:
    """Write the compacted topics as a table partitioned by topic."""
    compacted.write.mode("overwrite").partitionBy("topic").parquet(path)


def republished_window_results(spark: SparkSession, folder: str) -> DataFrame:
    """Keys published more than once per topic, with how many distinct payloads they carried."""
    msgs = distinct_results(tables.result_messages(spark, folder))
    grouped = msgs.groupBy("topic", "msg_key").agg(
        F.count(F.lit(1)).alias("message_count"),
        (F.count_distinct("payload") + F.max(F.col("payload").isNull().cast("int"))).cast("bigint").alias("distinct_payloads"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
    )
    return grouped.filter(F.col("message_count") >= 2)


def archived_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded counters of the compacted counters topic, rows with a usable key and value."""
    compacted = compact_results(tables.result_messages(spark, folder).filter(F.col("topic") == COUNTERS_TOPIC))
    decoded = decode_results(compacted.withColumn("msg_ts", F.col("msg_ts")))
    return decoded.filter(
        F.col("decode_ok") & F.col("event_type").isNotNull() & F.col("window_start").isNotNull()
    ).select("event_type", "window_start", *COUNTER_NAMES)


def archived_counters_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Archived one-second counters summed per event type and hour, with the window count."""
    a = archived_counters(spark, folder)
    grouped = a.groupBy("event_type", F.window("window_start", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("window_count"), *[F.sum(n).cast("bigint").alias(n) for n in COUNTER_NAMES]
    )
    return grouped.select("event_type", F.col("w.start").alias("window_start"), "window_count", *COUNTER_NAMES)


def upsert_counters(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows of ``updates`` replace stored rows with the same (event_type, window_start)."""
    keys = ["event_type", "window_start"]
    cols = ["event_type", "window_start", "source", *COUNTER_NAMES]
    untouched = stored.join(updates.select(*keys), keys, "left_anti")
    return untouched.select(*cols).unionByName(updates.select(*cols))


def merge_window_results_table(spark: SparkSession, folder: str) -> DataFrame:
    """Archived published counters merged with freshly computed ones, new replacing old."""
    archive = archived_counters(spark, folder).withColumn("source", F.lit("archive"))
    fresh = jobs.outcome_counters_job(spark, folder).withColumn("source", F.lit("recomputed"))
    return upsert_counters(archive, fresh)


def merge_into_counters_table(spark: SparkSession, table_dir: str, updates: DataFrame) -> str:
    """Upsert ``updates`` into a persistent counters table stored as versioned Parquet folders.

    Each merge writes a complete new version ``<table_dir>/v=<n>`` and never
    rewrites an existing one, so readers of the previous version are not
    disturbed; :func:`read_counters_table` reads the newest version.
    Returns the path of the version written.
    """
    current = read_counters_table(spark, table_dir)
    version = 0 if current is None else _latest_version(spark, table_dir) + 1
    merged = updates if current is None else upsert_counters(current, updates)
    target = f"{table_dir.rstrip('/')}/v={version}"
    merged.write.mode("errorifexists").parquet(target)
    return target


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def _latest_version(spark: SparkSession, table_dir: str) -> int:
    versions = _versions(spark, table_dir)
    return versions[-1] if versions else -1


def read_counters_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete version of a counters table, or None when there is none."""
    latest = _latest_version(spark, table_dir)
    if latest < 0:
        return None
    return spark.read.parquet(f"{table_dir.rstrip('/')}/v={latest}")


# Reference SQL (DuckDB, tables as views) for compaction and republication.

COMPACT_WINDOW_RESULTS_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, topic_partition, msg_offset) * FROM result_messages
), r AS (
  SELECT *, row_number() OVER (
    PARTITION BY topic, msg_key ORDER BY msg_ts DESC, topic_partition DESC, msg_offset DESC) AS rn
  FROM m
)
SELECT topic, msg_key, topic_partition, msg_offset, msg_ts, payload
FROM r WHERE rn = 1 AND payload IS NOT NULL
"""

REPUBLISHED_WINDOW_RESULTS_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, topic_partition, msg_offset) * FROM result_messages
)
SELECT topic, msg_key, CAST(count(*) AS BIGINT) AS message_count,
       CAST(count(DISTINCT payload) + max(CASE WHEN payload IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_payloads,
       min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM m
GROUP BY topic, msg_key
HAVING count(*) >= 2
"""
