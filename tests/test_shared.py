"""Staged tables are removed on request, and only those."""

import os

from probeflow.sources.shared import remove_staged_tables, stage_table


def test_staged_tables_can_be_removed(spark):
    remove_staged_tables(spark)
    table = stage_table(spark.range(5), "numbers")
    path = table.inputFiles()[0].removeprefix("file://").replace("file:", "")
    assert table.count() == 5 and os.path.exists(path)
    assert remove_staged_tables(spark) == 1 and not os.path.exists(path)
    assert remove_staged_tables(spark) == 0
