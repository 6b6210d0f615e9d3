"""Combinations of attributes under which messages fail far more often than on average."""

from __future__ import annotations

from decimal import Decimal
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def failure_groups(counts: DataFrame, attributes: list[str], min_messages: int, min_lift: float) -> DataFrame:
    """Groups with at least ``min_messages`` that fail at least ``min_lift`` times as often as all messages.

    ``counts`` holds ``messages`` and ``failures`` per combination of all ``attributes``; it
    is read twice. The groups are those of every non-empty set of attributes, and an
    attribute outside the set is NULL. Messages without a value for an attribute take no
    part in sets that include it. Without any failure there are no groups.
    """
    messages, failures = counts.agg(F.sum("messages"), F.sum("failures")).first()
    sets = [chosen for size in range(1, len(attributes) + 1) for chosen in combinations(attributes, size)]
    # each row is copied once per set, so the groups of all sets are added up in one shuffle
    member = [
        F.when(
            F.greatest(F.lit(False), *[F.col(a).isNull() for a in chosen]), F.lit(None)
        ).otherwise(F.struct(F.lit(place).alias("set"), *[(F.col(a) if a in chosen else F.lit(None).cast(counts.schema[a].dataType)).alias(a) for a in attributes]))
        for place, chosen in enumerate(sets)
    ]
    copies = counts.select(F.explode(F.array_compact(F.array(*member))).alias("group"), "messages", "failures")
    groups = copies.groupBy("group").agg(F.sum("messages").alias("message_count"), F.sum("failures").alias("failed_count"))
    share = F.col("failed_count") / F.col("message_count")
    # compared as products of whole numbers, so that equal shares count as equal
    least = Decimal(failures or 0) * Decimal(str(min_lift))
    often = F.col("failed_count").cast("decimal(18,0)") * F.lit(Decimal(messages or 0)) >= F.col("message_count").cast("decimal(18,0)") * F.lit(least)
    found = groups.where((F.col("message_count") >= min_messages) & often & F.lit(bool(failures)))
    overall = (failures or 0) / (messages or 1) or None
    return found.select(
        *[F.col(f"group.{a}").alias(a) for a in attributes], "message_count", "failed_count",
        share.alias("failed_share"), (share / F.lit(overall).cast("double")).alias("lift"),
    )
