"""Members without recent sales leave every stored table; other sales keep their rows."""

import os
from collections import Counter
from datetime import datetime

import pytest

from starskew.operators.joins import JoinPolicy
from starskew.plans.backfill import backfill
from starskew.plans.enrich import star_join
from starskew.plans.forget import forget_members, inactive_members
from starskew.plans.spec import JoinSpec
from starskew.sinks.tables import write_partitions

SPEC_SCHEMA = (
    "base_table string, join_type string, join_table string, join_column_source string, "
    "join_column_target string, final_select_column string, filter_join string, join_alias string, output_name string"
)
SHEET = [("fact_sales", "LEFT", "d", "k", "code", "name", None, "a", None)]
OLD, NEW = datetime(2024, 5, 1), datetime(2025, 1, 1)

# Made-up sales: "a" bought only long ago, "b" also later, "c" long ago in a partition of its own.
SALES = [
    (1, "a", OLD, 1), (1, "a", OLD, 1), (2, "b", OLD, 1), (3, "b", NEW, 2), (4, None, OLD, 2),
    (5, "A", NEW, 2), (6, "c", OLD, None), (7, "", NEW, 3), (8, "t", None, 3),
]
MEMBERS = [("a", "A"), ("a", "A2"), ("b", "B"), ("c", None), ("never", "N"), (None, "anonymous"), (None, "unknown")]


def _stored(spark, folder):
    spec = JoinSpec.from_dataframe(spark.createDataFrame(SHEET, SPEC_SCHEMA))
    sales = spark.createDataFrame(SALES, "id int, k string, at timestamp, m int")
    write_partitions(sales, f"{folder}/fact", ["m"])
    spark.createDataFrame(MEMBERS, "code string, name string").write.parquet(f"{folder}/d")
    backfill(sales, {"d": spark.read.parquet(f"{folder}/d")}, spec, ["m"], f"{folder}/out", keep=["id"])
    return spec


def _forget(spark, folder, spec, policy):
    fact = spark.read.schema("id int, k string, at timestamp, m int").parquet(f"{folder}/fact")
    dims = {"d": spark.read.parquet(f"{folder}/d")}
    members = inactive_members(fact, "k", "at", datetime(2025, 1, 1))
    return forget_members(
        spark, members, fact, f"{folder}/fact", dims, "d", f"{folder}/d", spec, ["m"], f"{folder}/out", ["id"], policy
    )


def _written(folder):
    return {os.path.join(p, f): os.path.getmtime(os.path.join(p, f)) for p, _, files in os.walk(folder) for f in files if f[0] == "p"}


@pytest.mark.parametrize("policy", [JoinPolicy(), JoinPolicy(broadcast_max_rows=0, hot_key_rows=1)])
def test_inactive_members_leave_all_tables(spark, scratch, policy):
    spec = _stored(spark, scratch)
    before = _written(scratch)
    assert {p["m"] for p in _forget(spark, scratch, spec, policy)} == {1, None}
    kept = {path for path, time in _written(scratch).items() if before.get(path) == time}
    assert kept == {path for path in before if "/m=2/" in path or "/m=3/" in path}

    fact, members = spark.read.parquet(f"{scratch}/fact"), spark.read.parquet(f"{scratch}/d")
    want = Counter((i, None if k in ("a", "c") else k, at, m) for i, k, at, m in SALES)
    assert Counter(map(tuple, fact.select("id", "k", "at", "m").collect())) == want
    assert Counter(map(tuple, members.collect())) == Counter(row for row in MEMBERS if row[0] not in ("a", "c"))
    enriched = Counter(map(tuple, spark.read.parquet(f"{scratch}/out").select("id", "m", "name").collect()))
    assert enriched == Counter(map(tuple, star_join(fact, {"d": members}, spec, keep=["id", "m"]).collect()))
    assert enriched[(1, 1, "anonymous")] == enriched[(1, 1, "unknown")] == 2

    once = _written(scratch)
    assert _forget(spark, scratch, spec, policy) == []
    assert _written(scratch) == once


def test_only_left_joins_can_forget(spark, scratch):
    spec = _stored(spark, scratch)
    with pytest.raises(ValueError):
        _forget(spark, scratch, spec.with_join_type("inner"), JoinPolicy())
