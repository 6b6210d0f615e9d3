"""Run every deployed FILTER condition over the topic in one pass.

Each current FILTER deployment (newest revision per deployment, with a
parseable condition) names a JSON pointer and a set of strings. The record is
parsed once for all pointers; each message then carries the list of
deployments whose condition it matches, computed with array expressions over
the (small) set of conditions, so no join and no pairing of messages with
deployments they do not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.functions.json_fields import with_pointer_texts
from probeflow.operators.messages import MESSAGE_KEY
from probeflow.plans.settings import current_filter_deployments
from probeflow.sources import tables


def _conditions(spark: SparkSession, folder: str) -> list[tuple[str, str, list[str]]]:
    """(deployment, pointer, values) of the current FILTER deployments.

    The settings table holds one row per revision and does not grow with the
    topic, so its conditions are read once to become literals of the plan.
    """
    rows = current_filter_deployments(spark, folder).select("deployment", "pointer", "vals").collect()
    return sorted((r["deployment"], r["pointer"], list(r["vals"])) for r in rows)


def route_messages(records: DataFrame, conditions: list[tuple[str, str, list[str]]], columns: list[str] = MESSAGE_KEY) -> DataFrame:
    """One row per (deployment, distinct message) whose pointer text contains a value of the deployment.

    Messages are matched where they are read; only matching ones, with
    ``columns``, are shuffled to drop re-read copies.
    """
    pointers = sorted({p for _, p, _ in conditions})
    index = {p: i for i, p in enumerate(pointers)}
    texts = with_pointer_texts(records, columns, pointers) if pointers else records.select(
        *columns, F.lit(True).alias("valid_json")
    )
    texts = texts.filter(F.col("valid_json"))
    matches = []
    for deployment, pointer, values in conditions:
        text = F.col(f"pointer_text_{index[pointer]}")
        hit = F.exists(F.array(*[F.lit(v) for v in values]), lambda v: text.contains(v)) if values else F.lit(False)
        matches.append(F.when(hit, F.lit(deployment)))
    routed = texts.select(*columns, F.array_compact(F.array(*matches)).alias("deployments")) if matches else texts.select(
        *columns, F.array().cast("array<string>").alias("deployments")
    )
    matched = routed.filter(F.size("deployments") > 0).dropDuplicates(MESSAGE_KEY)
    return matched.select(F.explode("deployments").alias("deployment"), *columns)


def multi_condition_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Which messages each current FILTER deployment would publish."""
    return route_messages(tables.signal_records(spark, folder), _conditions(spark, folder))


def condition_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per current FILTER deployment: pointer, number of distinct values and matched messages."""
    deployments = current_filter_deployments(spark, folder).select(
        "deployment", "pointer", F.size("vals").cast("bigint").alias("value_count")
    )
    counts = multi_condition_routing(spark, folder).groupBy("deployment").agg(F.count(F.lit(1)).alias("matched_count"))
    joined = deployments.join(counts, "deployment", "left")
    return joined.select(
        "deployment", "pointer", "value_count", F.coalesce(F.col("matched_count"), F.lit(0)).cast("bigint").alias("matched_count")
    )


def write_routes(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Publish each deployment's matching messages to its own output folder (partition by deployment)."""
    routes = route_messages(tables.signal_records(spark, folder), _conditions(spark, folder), tables.ENVELOPE_COLUMNS)
    routes.write.mode("overwrite").partitionBy("deployment").parquet(out_dir)
