"""Checks of the join specification against the data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from starskew.jobs.common import PARTITION_COLUMNS, SPEC_TABLE, Retail
from starskew.jobs.sqltext import LATEST_FACT, enrichment_sql
from starskew.plans import reports
from starskew.plans.spec import validate_join_spec


# Share of the latest partition's rows above which a key counts as hot in the
# split report: a key holding more than 1% of the rows.
HOT_KEY_SHARE = 0.01


def hot_key_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per join, the latest partition's keys holding more than 1% of its rows,
    with the salt buckets a shuffled join would split them into."""
    r = Retail.checked(spark, tables_dir)
    spec = r.spec
    part = r.latest
    least = max(1, math.ceil(part.count() * HOT_KEY_SHARE))
    return reports.hot_key_split_plan(part, spec, r.policy, least)


def partition_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows and enriched rows of every partition, with their ratio."""
    r = Retail.checked(spark, tables_dir)
    spec = r.spec
    return reports.enrichment_by_partition(r.fact, r.dims, spec, PARTITION_COLUMNS, r.policy)


def join_spec_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each specification row marked valid or rejected, with the reason."""
    r = Retail(spark, tables_dir)
    return validate_join_spec(r.tables[SPEC_TABLE])


def join_match_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per join, the share of latest-partition rows finding a dimension row."""
    r = Retail.checked(spark, tables_dir)
    return reports.enrichment_match_rates(r.latest, r.dims, r.spec, r.policy)


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per join, fact key values with no dimension row, with row counts."""
    r = Retail.checked(spark, tables_dir)
    return reports.orphan_key_report(r.latest, r.dims, r.spec, r.policy)


def repeated_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per join, dimension key values held by several eligible rows."""
    r = Retail.checked(spark, tables_dir)
    return reports.dimension_duplicate_keys(r.dims, r.spec)


def join_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per join, rows added to the latest partition by repeated dimension keys."""
    r = Retail.checked(spark, tables_dir)
    return reports.join_fanout_report(r.latest, r.dims, r.spec, r.policy)


# DuckDB statements returning the same rows, for checking the jobs above. The
# retail specification's joins: alias, table, fact key, dimension key, filter.
_JOINS = (
    ("st", "dim_store", "store_code", "store_code", "is_active = 'Y'"),
    ("pr", "dim_product", "product_code", "product_code", "is_current = 'Y'"),
    ("cu", "dim_customer", "customer_code", "customer_code", None),
    ("pm", "dim_promo", "promo_code", "promo_code", None),
    ("st_all", "dim_store", "store_code", "store_code", None),
)


def _eligible(table: str, flt: str | None) -> str:
    return f"(SELECT * FROM {table}{' WHERE ' + flt if flt else ''})"


def _has_match(table: str, src: str, tgt: str, flt: str | None) -> str:
    return f"EXISTS (SELECT 1 FROM {_eligible(table, flt)} d WHERE d.{tgt} IS NOT DISTINCT FROM f.{src})"


JOIN_MATCH_RATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS join_alias, '{t}' AS join_table, count(*) AS fact_rows, "
    f"coalesce(sum(CASE WHEN {_has_match(t, s, k, flt)} THEN 1 ELSE 0 END), 0) AS matched_rows, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE coalesce(sum(CASE WHEN {_has_match(t, s, k, flt)} THEN 1 ELSE 0 END), 0) / count(*) END AS match_rate "
    f"FROM ({LATEST_FACT}) f"
    for a, t, s, k, flt in _JOINS
)
ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS join_alias, f.{s} AS key_value, count(*) AS row_count FROM ({LATEST_FACT}) f "
    f"WHERE NOT {_has_match(t, s, k, flt)} GROUP BY f.{s}"
    for a, t, s, k, flt in _JOINS
)
REPEATED_DIMENSION_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS join_alias, '{t}' AS join_table, {k} AS key_value, count(*) AS dim_rows "
    f"FROM {_eligible(t, flt)} GROUP BY {k} HAVING count(*) > 1"
    for a, t, s, k, flt in _JOINS
)
JOIN_FANOUT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS join_alias, '{t}' AS join_table, (SELECT count(*) FROM ({LATEST_FACT})) AS fact_rows, "
    f"count(*) AS joined_rows, count(*) - (SELECT count(*) FROM ({LATEST_FACT})) AS extra_rows "
    f"FROM ({LATEST_FACT}) f LEFT JOIN {_eligible(t, flt)} d ON f.{s} IS NOT DISTINCT FROM d.{k}"
    for a, t, s, k, flt in _JOINS
)
JOIN_SPEC_CHECK_SQL = """
WITH n AS (
    SELECT row_number() OVER () AS r,
           nullif(trim(base_table), '') AS base_table, nullif(trim(join_type), '') AS join_type,
           nullif(trim(join_table), '') AS join_table, nullif(trim(join_column_source), '') AS src,
           nullif(trim(join_column_target), '') AS tgt, nullif(trim(final_select_column), '') AS final_select_column,
           nullif(trim(join_alias), '') AS join_alias, nullif(trim(output_name), '') AS output_name,
           nullif(trim(filter_join), '') AS filter_join
    FROM join_spec),
m AS (SELECT *, join_table IS NOT DISTINCT FROM (SELECT max(base_table) FROM n) AS is_fact,
             regexp_replace(lower(join_type), '\\s+', ' ', 'g') AS jt,
             coalesce(output_name, final_select_column) AS out_name FROM n),
u AS (SELECT out_name, count(*) AS uses FROM (
        SELECT DISTINCT base_table, join_type, join_table, src, tgt, final_select_column, join_alias, output_name,
               filter_join, out_name FROM m) GROUP BY out_name),
c AS (SELECT m.*, u.uses FROM m LEFT JOIN u ON m.out_name IS NOT DISTINCT FROM u.out_name),
w AS (SELECT *, CASE
        WHEN join_table IS NULL THEN 'join_table is blank'
        WHEN NOT is_fact AND (src IS NULL OR tgt IS NULL) THEN 'a dimension row needs join_column_source and join_column_target'
        WHEN NOT (join_type IS NULL AND is_fact) AND coalesce(jt NOT IN ('inner', 'left', 'left outer', 'right',
             'right outer', 'full', 'full outer', 'semi', 'left semi', 'anti', 'left anti'), true) THEN 'unknown join type'
        WHEN jt IN ('semi', 'left semi', 'anti', 'left anti') AND final_select_column IS NOT NULL THEN 'a semi or anti join returns no attributes'
        WHEN out_name IS NOT NULL AND uses > 1 THEN 'output name used by another row'
      END AS why FROM c)
SELECT join_alias, join_table, final_select_column, output_name,
       CASE WHEN why IS NULL THEN 'valid' ELSE 'rejected' END AS status, why AS reason
FROM w
"""
HOT_KEY_SPLITS_SQL = f"""
WITH f AS ({LATEST_FACT}),
t AS (SELECT greatest(1, CAST(ceil(count(*) * 0.01) AS BIGINT)) AS hot FROM f),
c AS ({" UNION ALL ".join(f"SELECT '{a}' AS join_alias, {s} AS key_value, count(*) AS row_count FROM f GROUP BY {s}" for a, _, s, _, _ in _JOINS)})
SELECT join_alias, key_value, row_count, CAST(ceil(row_count / 1000000) AS INTEGER) AS salt_buckets
FROM c, t WHERE row_count > t.hot
"""
PARTITION_FANOUT_SQL = f"""
WITH e AS ({enrichment_sql("SELECT * FROM fact_pos_txn", keep="f.load_year, f.load_month")}),
i AS (SELECT load_year, load_month, count(*) AS fact_rows FROM fact_pos_txn GROUP BY ALL),
o AS (SELECT load_year, load_month, count(*) AS enriched_rows FROM e GROUP BY ALL)
SELECT i.load_year, i.load_month, i.fact_rows, o.enriched_rows, o.enriched_rows / i.fact_rows AS fanout
FROM i JOIN o ON i.load_year = o.load_year AND i.load_month IS NOT DISTINCT FROM o.load_month
"""
