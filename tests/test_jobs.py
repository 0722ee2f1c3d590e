"""The retail jobs on the smallest tables, and the shape of their plans."""

import os

import pytest

from starskew.jobs import enrichment, joins, keys, partitions, profiling, reports

SLOW_PATHS = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


@pytest.fixture(scope="module")
def tables(tables_root):
    return os.path.join(tables_root, "sf0.001")


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_flagship_equals_plain_star_join(spark, tables):
    auto = enrichment.enrich_latest_partition(spark, tables)
    plain = enrichment.plain_star_join(spark, tables)
    assert auto.columns == plain.columns
    assert auto.exceptAll(plain).count() == 0 and plain.exceptAll(auto).count() == 0
    assert enrichment.rewrite_differences(spark, tables).count() == 0


def test_enrichment_plan_stays_in_the_jvm(spark, tables, capsys):
    plan = _plan(enrichment.skew_aware_enrichment(spark, tables), capsys)
    for bad in SLOW_PATHS:
        assert bad not in plan
    assert "PushedFilters: [IsNotNull(load_year), IsNotNull(load_month), EqualTo(load_year,2026)" in plan


def test_profile_scans_the_fact_once(spark, tables, capsys):
    df = profiling.key_profile(spark, tables)
    df.collect()
    plan = _plan(df, capsys)
    assert "isFinalPlan=true" in plan
    # The fact is read once, by the job writing the code counts; the plan reads those.
    assert "fact_pos_txn.parquet" not in plan, plan
    assert "FileScan parquet" in plan


def test_semi_and_anti_partition_the_latest_rows(spark, tables):
    semi = joins.store_semi_join(spark, tables).count()
    anti = joins.store_anti_join(spark, tables).count()
    assert semi + anti == partitions.newest_partition_rows(spark, tables).count()


def test_hot_keys_are_spec_columns(spark, tables):
    names = {r[0] for r in enrichment.detected_hot_keys(spark, tables).collect()}
    assert names <= {"store_code", "product_code", "customer_code", "promo_code", "channel"}


def test_reports_cover_every_join(spark, tables):
    rates = reports.join_match_rates(spark, tables).collect()
    assert [r["join_alias"] for r in rates] == ["st", "pr", "cu", "pm", "st_all"]
    assert all(0 <= r["match_rate"] <= 1 for r in rates)
    check = reports.join_spec_check(spark, tables).collect()
    assert all(r["status"] == "valid" for r in check)


def test_value_counts_sum_to_rows(spark, tables):
    n = partitions.newest_partition_rows(spark, tables).count()
    counts = keys.key_frequencies(spark, tables).groupBy("column_name").sum("row_count").collect()
    assert {r[1] for r in counts} == {n}


def test_command_line_names_every_job_once():
    from starskew.jobs.catalog import JOBS

    assert len(set(JOBS.values())) == len(JOBS)
    assert all(callable(job) for job in JOBS.values())


def test_command_line_writes_a_result(spark, tables, scratch):
    from starskew.__main__ import main

    main(["newest-partition", tables, "--output", f"{scratch}/latest"])
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/latest").collect()] == [(2026, 12)]
