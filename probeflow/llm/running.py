"""Running totals and ranks over groups of any size.

A window over a whole group sorts it in one task. Here each group is cut into
parts that follow its order; the parts' sums form a small table, and only rows
of one part are ordered together.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 50_000


def parts_for(rows: int) -> int:
    """How many parts keep a group of ``rows`` rows at about :data:`ROWS_PER_PART` each."""
    return rows // ROWS_PER_PART + 1


def running_totals(
    df: DataFrame,
    group: list[str],
    part: Column,
    order: list[str],
    values: dict[str, Column],
    total: Callable[[str], Column] = F.sum,
    plus: Callable[[Column, Column], Column] = operator.add,
) -> DataFrame:
    """Add, under each name of ``values``, that value's total over the earlier rows of the row's group.

    ``part`` must not decrease along ``order``, and ``group`` columns are never
    null. Ties in ``order`` count in any order. ``total`` aggregates values and
    ``plus`` joins two totals; both take 0 as no value.
    """
    none = F.lit(0).cast("long")
    rows = df.withColumn("_part", part).withColumns({f"_value_{name}": value.cast("long") for name, value in values.items()})
    sums = rows.groupBy(*group, "_part").agg(*[total(f"_value_{name}").alias(f"_sum_{name}") for name in values])
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*group, "_part", *[F.coalesce(total(f"_sum_{name}").over(before), none).alias(f"_start_{name}") for name in values])
    within = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.withColumns({f"_inner_{name}": F.coalesce(total(f"_value_{name}").over(within), none) for name in values})
    joined = inner.join(starts, [*group, "_part"])
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[plus(F.col(f"_start_{name}"), F.col(f"_inner_{name}")).alias(name) for name in values],
    )


def running_total(df: DataFrame, group: list[str], part: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of each row's group (see :func:`running_totals`)."""
    return running_totals(df, group, part, order, {name: value})
