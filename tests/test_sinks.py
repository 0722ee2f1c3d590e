import uuid

import pytest

from starskew.operators.profile import profile_keys
from starskew.plans.backfill import COMPLETED_FOLDER, backfill, completed_partitions, enrich_new_partitions
from starskew.plans.spec import JoinSpec
from starskew.sinks.tables import StageNames, export_profile_csv, materialize_stages, stage_tag, write_partitions

SPEC = [("fact_sales", "LEFT", "d", "k", "k", "name", None, "a", None)]
SPEC_SCHEMA = (
    "base_table string, join_type string, join_table string, join_column_source string, "
    "join_column_target string, final_select_column string, filter_join string, join_alias string, output_name string"
)


def test_stage_tag():
    assert stage_tag("T_Sales_Fact_V1") == "sales_fact"
    assert stage_tag("fact_sales") == "sales"
    assert stage_tag("orders") == "orders"
    assert stage_tag("fact_pos_txn") == "pos"
    assert StageNames.for_fact("fact_pos_txn", "db").result == "db.final_opti_pos"


def test_stages_refuse_existing_tables(spark, scratch):
    db = f"stages_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/{db}'")
    lookup = spark.createDataFrame([("a", None, "x"), (None, "b", "y")], "k1 string, k2 string, v string")
    result = spark.createDataFrame([("x",)], "v string")
    names = materialize_stages(spark, lookup, ["k1", "k2"], result, "fact_sales", db)
    keyed = spark.table(names.keyed_lookup).collect()
    assert sorted(r["concated"] for r in keyed) == ["MISSING_b", "a_MISSING"]
    assert spark.table(names.keyed_lookup).columns[0] == "concated"
    with pytest.raises(FileExistsError):
        materialize_stages(spark, lookup, ["k1", "k2"], result, "fact_sales", db)
    materialize_stages(spark, lookup, ["k1", "k2"], result, "fact_sales", db, overwrite=True)
    assert spark.table(names.result).count() == 1


def test_profile_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "k string")
    prof = profile_keys(df, ["k"])
    written = export_profile_csv(spark, prof, f"{scratch}/all", f"{scratch}/flagged")
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, prof.collect()))
    header = open(next(__import__("glob").iglob(f"{scratch}/all/part-*.csv"))).readline().strip()
    assert header.split(",") == prof.columns
    with pytest.raises(Exception):
        export_profile_csv(spark, prof, f"{scratch}/all", f"{scratch}/flagged2")


def test_partition_overwrite_replaces_only_written_partitions(spark, scratch):
    path = f"{scratch}/out"
    write_partitions(spark.createDataFrame([(1, 2026, 1), (2, 2026, None)], "v int, y int, m int"), path, ["y", "m"])
    write_partitions(spark.createDataFrame([(9, 2026, 1)], "v int, y int, m int"), path, ["y", "m"])
    got = sorted((r["v"], r["m"]) for r in spark.read.parquet(path).collect())
    assert got == [(2, None), (9, 1)]


def _fixture(spark):
    rows = [(i, 2026, m, "a" if i % 2 else None) for m in (1, 2, None) for i in range(5)]
    fact = spark.createDataFrame(rows, "id int, y int, m int, k string")
    dims = {"d": spark.createDataFrame([("a", "A"), (None, "N")], "k string, name string")}
    spec = JoinSpec.from_dataframe(spark.createDataFrame(SPEC, SPEC_SCHEMA))
    return fact, dims, spec


def test_incremental_run_skips_complete_and_redoes_interrupted(spark, scratch):
    fact, dims, spec = _fixture(spark)
    path = f"{scratch}/inc"
    # A run that wrote month 1 but stopped before recording it.
    backfill(fact, dims, spec, ["y", "m"], path, [{"y": 2026, "m": 1}], keep=["id"])
    assert completed_partitions(spark, path, ["y", "m"]) == []
    written = enrich_new_partitions(spark, fact, dims, spec, ["y", "m"], path, keep=["id"], partitions_per_step=2)
    assert len(written) == 3
    again = enrich_new_partitions(spark, fact, dims, spec, ["y", "m"], path, keep=["id"])
    assert again == []
    out = spark.read.parquet(path)
    assert out.count() == 15
    assert out.select("id", "y", "m").distinct().count() == 15
    assert spark.read.parquet(f"{path}/{COMPLETED_FOLDER}").count() == 3


def test_enrichment_by_partition_counts_rows_in_and_out(spark):
    from starskew.plans.reports import enrichment_by_partition

    fact, dims, spec = _fixture(spark)
    dims = {"d": spark.createDataFrame([("a", "A"), ("a", "A2"), (None, "N")], "k string, name string")}
    rows = {(r["y"], r["m"]): r for r in enrichment_by_partition(fact, dims, spec, ["y", "m"]).collect()}
    assert set(rows) == {(2026, 1), (2026, 2), (2026, None)}
    for r in rows.values():
        # Two of five rows carry key "a", which two dimension rows hold.
        assert (r["fact_rows"], r["enriched_rows"]) == (5, 7)
        assert r["fanout"] == 7 / 5


def test_rerun_replaces_exactly_one_partition(spark, scratch):
    from starskew.plans.backfill import rerun_partition

    fact, dims, spec = _fixture(spark)
    path = f"{scratch}/rerun"
    backfill(fact, dims, spec, ["y", "m"], path, keep=["id"])
    rerun_partition(spark, fact, dims, spec, ["y", "m"], path, {"y": 2026, "m": 2}, keep=["id"])
    assert spark.read.parquet(path).count() == 15
    # The partition is gone from the fact now; its output copy must go too.
    shrunk = fact.where("m IS NULL OR m <> 2")
    rerun_partition(spark, shrunk, dims, spec, ["y", "m"], path, {"y": 2026, "m": 2}, keep=["id"])
    out = spark.read.parquet(path)
    assert out.where("m = 2").count() == 0 and out.count() == 10


def test_rerun_into_a_new_output(spark, scratch):
    from starskew.plans.backfill import rerun_partition

    fact, dims, spec = _fixture(spark)
    path = f"{scratch}/fresh"
    rerun_partition(spark, fact, dims, spec, ["y", "m"], path, {"y": 2026, "m": 1}, keep=["id"])
    out = spark.read.parquet(path)
    assert out.count() == 5 and out.select("m").distinct().collect()[0]["m"] == 1


def test_rerun_keeps_values_under_their_names(spark, scratch):
    from starskew.sinks.tables import replace_partition

    path, part = f"{scratch}/names", {"y": 2026}
    replace_partition(spark, spark.createDataFrame([("a", "b", 2026)], "name string, city string, y int"), path, ["y"], part)
    replace_partition(spark, spark.createDataFrame([("c", "d", 2026)], "city string, name string, y int"), path, ["y"], part)
    assert [(r["name"], r["city"]) for r in spark.read.parquet(path).collect()] == [("d", "c")]
    with pytest.raises(ValueError):
        replace_partition(spark, spark.createDataFrame([("c", 2026)], "city string, y int"), path, ["y"], part)


def test_rerun_of_an_absent_partition_gives_no_rows(spark, scratch):
    from starskew.plans.backfill import rerun_partition

    fact, dims, spec = _fixture(spark)
    path = f"{scratch}/absent"
    schema = rerun_partition(spark, fact, dims, spec, ["y", "m"], path, {"y": 2026, "m": 7}, keep=["id"])
    out = spark.read.schema(schema).parquet(path)
    assert out.columns == ["id", "y", "m", "name"] and out.count() == 0


def test_incremental_run_follows_the_fact(spark, scratch):
    from starskew.plans.backfill import in_partitions

    fact, dims, spec = _fixture(spark)
    path = f"{scratch}/follow"
    enrich_new_partitions(spark, fact, dims, spec, ["y", "m"], path, keep=["id"])
    late = fact.where("m IS NULL OR m = 1").unionByName(spark.createDataFrame([(99, 2026, 1, "a")], fact.schema))
    assert enrich_new_partitions(spark, late, dims, spec, ["y", "m"], path, keep=["id"]) == [(2026, 1)]
    out = in_partitions(spark.read.parquet(path), late, ["y", "m"])
    assert out.count() == 11 and out.where("m = 2").count() == 0 and out.where("id = 99").count() == 1


def test_stages_without_a_hot_key(spark, scratch):
    from starskew.sinks.tables import materialize_stages

    db = f"stages_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/{db}'")
    result = spark.createDataFrame([(1,)], "v int")
    names = materialize_stages(spark, None, [], result, "fact_pos_txn", db, overwrite=True)
    assert [tuple(r) for r in spark.table(names.lookup).collect()] == [("",)]
    assert spark.table(names.keyed_lookup).count() == 1 and spark.table(names.result).count() == 1
