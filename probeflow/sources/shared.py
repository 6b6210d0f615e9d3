"""Intermediate tables written to the shared work folder.

A plan that needs the same derived rows twice (for example the late rule,
which reads decoded messages once for per-bucket maxima and once for each
message's own clock) would otherwise parse every record twice. Writing the
small derived rows once, as Parquet in the shared folder named by
``spark.checkpoint.dir``, cuts the lineage there: both uses read the table,
and a lost executor costs a re-read, not a re-parse of the topic.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from probeflow.session import shared_work_dir


_staged: list[str] = []


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared work folder and read it back."""
    spark = df.sparkSession
    path = f"{shared_work_dir(spark)}/staged/{label}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    _staged.append(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_staged_tables(spark: SparkSession) -> int:
    """Delete the tables that this process has staged so far, and return how many.

    Call it once the results that read them are written.
    """
    removed = 0
    while _staged:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_staged.pop())
        removed += bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True))
    return removed
