"""Jobs over the whole sales history, and repairs, against SQL and small made-up tables."""

import os
import uuid
from collections import Counter

import duckdb
import pytest

from starskew.jobs import repairs, sales
from starskew.operators.repairs import repair_keys, unknown_keys
from starskew.plans.backfill import backfill, in_partitions, refresh_for_late_rows
from starskew.plans.enrich import star_join
from starskew.plans.publish import publish_enrichment
from starskew.plans.spec import JoinSpec, SpecError

SPEC_SCHEMA = (
    "base_table string, join_type string, join_table string, join_column_source string, "
    "join_column_target string, final_select_column string, filter_join string, join_alias string, output_name string"
)
SHEET = [("fact_sales", "LEFT", "d", "k", "k", "name", None, "a", None)]


def _tuples(rows):
    return Counter(tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in row) for row in rows)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (sales.enrich_as_of_sale, sales.ENRICH_AS_OF_SALE_SQL),
        (sales.monthly_sales, sales.MONTHLY_SALES_SQL),
        (repairs.possible_joins, repairs.POSSIBLE_JOINS_SQL),
        (repairs.repaired_fact_keys, repairs.REPAIRED_FACT_KEYS_SQL),
    ],
)
def test_job_equals_its_sql(spark, tables_root, job, sql):
    folder = os.path.join(tables_root, "sf0.001")
    con = duckdb.connect()
    for table in ("fact_pos_txn", "dim_store", "dim_product", "dim_customer", "dim_promo"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    found = job(spark, folder)
    want = con.execute(f"SELECT {', '.join(found.columns)} FROM ({sql})").fetchall()
    assert want and _tuples(found.collect()) == _tuples(want)


def test_keys_are_repaired_only_when_one_code_fits(spark):
    rows = [(1, " a1 "), (2, "A1"), (3, "b"), (4, None), (5, "zz"), (6, "")]
    fact = spark.createDataFrame(rows, "id int, k string")
    codes = spark.createDataFrame([("A1",), ("B",), ("b ",), (None,)], "k string")
    fixed = repair_keys(fact, unknown_keys(fact, {"k": codes}), ["k"])
    want = [(1, "A1", 1, 0), (2, "A1", 0, 0), (3, "b", 0, 1), (4, None, 0, 0), (5, "zz", 0, 1), (6, "", 0, 1)]
    assert sorted(map(tuple, fixed.collect())) == want
    again = repair_keys(fixed.select("id", "k"), unknown_keys(fixed, {"k": codes}), ["k"])
    assert again.where("repaired_keys > 0").count() == 0


def test_filters_over_both_rows_match_each_valid_version(spark):
    spec = JoinSpec.from_dataframe(spark.createDataFrame(SHEET, SPEC_SCHEMA))
    spec = spec.with_pair_filter("a", "dim.since <= day", ["since"])
    fact = spark.createDataFrame([("a", 1), ("a", 5), (None, 9)], "k string, day int")
    dims = {"d": spark.createDataFrame([("a", "old", 2), ("a", "new", 4), (None, "none", 0)], "k string, name string, since int")}
    got = Counter(map(tuple, star_join(fact, dims, spec, keep=["day"]).collect()))
    assert got == Counter([(1, None), (5, "old"), (5, "new"), (9, "none")])


def test_late_dimension_rows_rewrite_only_changed_partitions(spark, scratch):
    spec = JoinSpec.from_dataframe(spark.createDataFrame(SHEET, SPEC_SCHEMA))
    rows = [(1, "a", 1), (1, "a", 1), (2, "b", 2), (3, "c", 3), (4, None, None)]
    fact = spark.createDataFrame(rows, "id int, k string, m int")
    schema = "k string, name string"
    early, late = [("b", "B")], [("a", "A"), ("c", None), (None, "N")]
    path = f"{scratch}/out"
    backfill(fact, {"d": spark.createDataFrame(early, schema)}, spec, ["m"], path, keep=["id"])
    before = {f: os.path.getmtime(f"{path}/{f}") for f in os.listdir(path) if f.startswith("m=")}
    dims = {"d": spark.createDataFrame(early + late, schema)}
    arrived = spark.createDataFrame(late, schema)
    changes = refresh_for_late_rows(spark, fact, dims, spec, ["m"], path, "d", arrived, keep=["id"])
    want = {(1, 1, None, -2), (1, 1, "A", 2), (4, None, None, -1), (4, None, "N", 1)}
    assert set(map(tuple, changes.collect())) == want
    after = Counter(map(tuple, spark.read.parquet(path).select("id", "m", "name").collect()))
    assert after == Counter(map(tuple, star_join(fact, dims, spec, keep=["id", "m"]).collect()))
    kept = {f for f, written in before.items() if os.path.getmtime(f"{path}/{f}") == written}
    assert kept == {"m=2", "m=3"}  # c's name is NULL, so its partition is unchanged


def test_publishing_finds_the_partition_and_guards_taken_names(spark, scratch):
    source, target = (f"{name}_{uuid.uuid4().hex[:8]}" for name in ("source", "target"))
    for database in (source, target):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/{database}'")
    fact = spark.createDataFrame([("a", 9), ("b", 12), ("b", 12), ("c", None)], "k string, m int")
    fact.write.partitionBy("m").saveAsTable(f"{source}.fact_sales")
    spark.createDataFrame([("a", "A", 1), ("b", "B", 2)], "k string, name string, size int").write.saveAsTable(f"{source}.d")
    sheet = spark.createDataFrame(SHEET, SPEC_SCHEMA)
    names = publish_enrichment(spark, f"{source}.fact_sales", sheet, target)
    assert [r["name"] for r in spark.table(names.result).collect()] == ["B", "B"]
    with pytest.raises(FileExistsError):
        publish_enrichment(spark, f"{source}.fact_sales", sheet, target)
    wider = spark.createDataFrame([*SHEET, (*SHEET[0][:5], "size", None, "a", None)], SPEC_SCHEMA)
    publish_enrichment(spark, f"{source}.fact_sales", wider, target, overwrite=True)
    assert spark.table(names.result).columns == ["name", "size"]
    assert len(spark.catalog.listTables(target)) == 3
    with pytest.raises(SpecError):
        publish_enrichment(spark, f"{source}.missing", sheet.withColumn("join_type", sheet.join_table), target)


def _plan(frame, capsys):
    capsys.readouterr()
    frame.explain()
    return capsys.readouterr().out


def test_rows_are_dealt_before_small_dimensions_widen_them(spark, capsys):
    spec = JoinSpec.from_dataframe(spark.createDataFrame(SHEET, SPEC_SCHEMA))
    fact = spark.createDataFrame([(1, "a", 1), (2, None, 2)], "id int, k string, m int")
    dims = {"d": spark.createDataFrame([("a", "A"), (None, "N")], "k string, name string")}
    rows = star_join(fact, dims, spec, keep=["id", "m"], dealt=["m"])
    plan = _plan(rows, capsys)
    assert 0 < plan.index("BroadcastHashJoin") < plan.index("REBALANCE_PARTITIONS_BY_COL")
    assert Counter(map(tuple, rows.collect())) == Counter([(1, 1, "A"), (2, 2, "N")])


def test_the_partition_list_is_broadcast_whatever_its_estimated_size(spark, capsys):
    rows = spark.createDataFrame([(1, 1), (2, None), (3, 3)], "id int, m int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        held = in_partitions(rows, rows.where("id < 3"), ["m"])
        assert "SortMergeJoin" not in _plan(held, capsys)
        assert sorted(r["id"] for r in held.collect()) == [1, 2]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_values_are_counted_before_known_ones_are_dropped(spark, capsys):
    fact = spark.createDataFrame([("a",), ("a",), (" A",), (" A",), ("x",)], "k string")
    found = unknown_keys(fact, {"k": spark.createDataFrame([("a",)], "k string")})
    assert "Expand" not in _plan(found, capsys)  # reads the counts, not the fact's rows
    assert {(r["value"], r["rows"], r["code"]) for r in found.collect()} == {(" A", 2, "a"), ("x", 1, None)}


def test_a_row_that_meets_late_rows_through_two_joins_changes_once(spark, scratch):
    sheet = [*SHEET, ("fact_sales", "LEFT", "d", "k2", "k", "name", None, "b", "name2")]
    spec = JoinSpec.from_dataframe(spark.createDataFrame(sheet, SPEC_SCHEMA))
    fact = spark.createDataFrame([(1, "a", "a", 1), (2, "b", "a", 1), (3, "b", "b", 2)], "id int, k string, k2 string, m int")
    early, arrived = (spark.createDataFrame([row], "k string, name string") for row in (("b", "B"), ("a", "A")))
    backfill(fact, {"d": early}, spec, ["m"], f"{scratch}/out", keep=["id"])
    dims = {"d": early.union(arrived)}
    changes = refresh_for_late_rows(spark, fact, dims, spec, ["m"], f"{scratch}/out", "d", arrived, keep=["id"])
    want = {(1, 1, None, None, -1), (1, 1, "A", "A", 1), (2, 1, "B", None, -1), (2, 1, "B", "A", 1)}
    assert set(map(tuple, changes.collect())) == want
