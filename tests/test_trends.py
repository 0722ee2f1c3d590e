"""Shifts of key values over time and items that occur together."""

import pytest
from pyspark.sql import functions as F

from starskew.operators.joins import JoinPolicy
from starskew.operators.trends import found_together, key_share_drift


def test_drift_counts_values_that_come_and_go(spark):
    rows = [(1, "a", None), (1, "a", None), (1, "b", None), (1, None, None), (4, "c", None), (4, None, None), (5, "c", "x"), (5, None, "x")]
    found = key_share_drift(spark.createDataFrame(rows, "t int, k string, j string"), ["k", "j"], F.col("t"))
    assert {tuple(r) for r in found.collect()} == {
        (1, "k", 4, 3, 3, None, None, None),
        (4, "k", 2, 2, 1, 0.75, "c", 0.5),
        (5, "k", 2, 2, 0, 0.0, None, 0.0),  # of equal changes NULL comes first
        (1, "j", 4, 1, 1, None, None, None),
        (4, "j", 2, 1, 0, 0.0, None, 0.0),
        (5, "j", 2, 1, 1, 1.0, "x", 1.0),
    }
    assert key_share_drift(spark.createDataFrame([], "t int, k string"), ["k"], F.col("t")).count() == 0


@pytest.mark.parametrize("policy", [JoinPolicy(), JoinPolicy(broadcast_max_rows=0, hot_key_rows=1)])
def test_items_found_together(spark, policy):
    rows = [(1, "b"), (1, "a"), (1, "a"), (1, None), (2, "a"), (2, ""), (3, "b"), (3, "a"), (4, "B"), (5, None)]
    found = found_together(spark.createDataFrame(rows, "g int, i string"), "g", "i", policy)
    assert {tuple(r) for r in found.collect()} == {("a", "b", 3, 2, 2, 2 * 4 / 6), ("", "a", 1, 3, 1, 4 / 3)}
