"""The neighbour join with many parts of queries, against a full comparison."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from probeflow.llm import nearest


@pytest.mark.parametrize("query_block", [3, 40, 16_384])
def test_neighbours_do_not_depend_on_how_queries_are_split(spark, monkeypatch, query_block):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", query_block)
    monkeypatch.setattr(nearest, "BLOCK", 60)
    monkeypatch.setattr(nearest, "PIVOTS", 24)
    rng = np.random.default_rng(query_block)
    centres = rng.integers(-300, 300, (8, 5))
    vectors = centres[rng.integers(0, 8, 600)] + rng.integers(-9, 9, (600, 5))
    vectors[200:400] = vectors[7]  # a third of all rows, queries among them
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    found = defaultdict(list)
    for r in nearest.nearest_by_inner_product(frame, F.expr("id % 5 = 0"), 4).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.id, r.score))
    assert len(found) == 120
    for query, own in found.items():
        scores = vectors @ vectors[query]
        assert own == [(i, scores[i]) for i in sorted((i for i in range(600) if i != query), key=lambda i: (-scores[i], i))[:4]]
    none = nearest.nearest_by_inner_product(frame, F.expr("id < 0"), 4)
    assert none.count() == 0


def test_parts_hold_neighbouring_groups_of_bounded_size():
    pivots = np.array([[0], [100], [1], [101], [2]])
    parts = nearest.query_parts(pivots, np.array([4, 5, 4, 25, 0]), 10)
    assert parts[0] == parts[2] == parts[4] == (0, 1)
    assert parts[1] == (1, 1) and parts[3] == (2, 3)
