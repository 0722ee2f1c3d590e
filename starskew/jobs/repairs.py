"""Drafting the join sheet of a fact, and repairing its keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starskew.jobs.common import DIMENSION_TABLES, PARTITION_COLUMNS, Retail
from starskew.operators.repairs import join_candidates, repair_keys, unknown_keys
from starskew.sinks.storage import materialize, run_id

_IDS = ("txn_id", "line_no")
# Each fact key and the dimension that holds its codes in the column of the same name.
KEY_DIMENSIONS = {
    "store_code": "dim_store",
    "product_code": "dim_product",
    "customer_code": "dim_customer",
    "promo_code": "dim_promo",
}


def possible_joins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which dimension columns each text column of the fact could join to, and how well."""
    r = Retail(spark, tables_dir)
    return join_candidates(r.fact, {name: r.dims[name] for name in DIMENSION_TABLES})


def repaired_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row with keys repaired that miss their dimension by case or outer spaces.

    One folder of this run holds ``repairs`` (each distinct repair with its row
    count), ``rows`` and ``quarantine`` (the rows that still have unknown keys).
    """
    r = Retail(spark, tables_dir)
    base = r.output_path("repaired_fact_keys", run_id())
    fact = r.fact.select(*_IDS, *PARTITION_COLUMNS, *KEY_DIMENSIONS)
    unknown = materialize(unknown_keys(fact, {c: r.dims[d].select(c) for c, d in KEY_DIMENSIONS.items()}))
    unknown.where("code IS NOT NULL").write.parquet(f"{base}/repairs")
    repair_keys(fact, unknown, list(KEY_DIMENSIONS), r.policy).write.parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    rows.where("unknown_keys > 0").write.parquet(f"{base}/quarantine")
    return rows


# DuckDB statements returning the same rows, for checking the jobs above.
_NOT_TEXT = ", ".join(
    f"'{c}'" for c in (
        "txn_id", "line_no", "qty", "unit_price", "amount", "event_ts", "loaded_at", "load_year", "load_month",
        "store_sk", "opened_on", "sq_meters", "product_sk", "list_price", "valid_from", "valid_to", "customer_sk",
        "signup_date", "promo_sk", "discount_pct",
    )
)


def _candidates_sql() -> str:
    """One statement over every text column of the fact and the dimensions."""
    dims = " UNION ALL ".join(
        f"SELECT '{d}' AS dim_table, dim_column, value, count(*) AS n FROM "
        f"(UNPIVOT (SELECT COLUMNS(lambda c: c NOT IN ({_NOT_TEXT})) FROM {d}) ON COLUMNS(*) INTO NAME dim_column VALUE value) "
        "GROUP BY ALL"
        for d in DIMENSION_TABLES
    )
    return f"""
WITH f AS (SELECT fact_column, value, count(*) AS n FROM
    (UNPIVOT (SELECT COLUMNS(lambda c: c NOT IN ({_NOT_TEXT})) FROM fact_pos_txn) ON COLUMNS(*) INTO NAME fact_column VALUE value)
    GROUP BY ALL),
d AS ({dims}),
t AS (SELECT fact_column, count(*) AS fact_values, sum(n) AS filled FROM f GROUP BY ALL),
u AS (SELECT dim_table, dim_column, max(n) = 1 AS is_unique FROM d GROUP BY ALL)
SELECT fact_column, dim_table, dim_column, fact_values, count(*) AS shared_values,
       CAST(sum(f.n) AS BIGINT) AS matched_rows, sum(f.n) / filled AS match_rate, is_unique
FROM f JOIN d USING (value) JOIN t USING (fact_column) JOIN u USING (dim_table, dim_column)
GROUP BY fact_column, dim_table, dim_column, fact_values, filled, is_unique
"""


POSSIBLE_JOINS_SQL = _candidates_sql()


def _repair_sql() -> str:
    ctes, cols, joins = [], [], []
    for i, (c, d) in enumerate(KEY_DIMENSIONS.items()):
        ctes.append(f"""k{i} AS (SELECT DISTINCT {c} AS code FROM {d} WHERE {c} IS NOT NULL),
s{i} AS (SELECT lower(trim(code)) AS plain, min(code) AS code FROM k{i} GROUP BY 1 HAVING count(*) = 1)""")
        cols.append(f"CASE WHEN k{i}.code IS NULL AND s{i}.code IS NOT NULL THEN s{i}.code ELSE f.{c} END AS {c}")
        joins.append(f"LEFT JOIN k{i} ON f.{c} = k{i}.code LEFT JOIN s{i} ON lower(trim(f.{c})) = s{i}.plain")
    n = range(len(KEY_DIMENSIONS))
    repaired = " + ".join(f"CAST(k{i}.code IS NULL AND s{i}.code IS NOT NULL AS INT)" for i in n)
    unknown = " + ".join(
        f"CAST(f.{c} IS NOT NULL AND k{i}.code IS NULL AND s{i}.code IS NULL AS INT)" for i, c in enumerate(KEY_DIMENSIONS)
    )
    return (
        f"WITH {', '.join(ctes)} SELECT txn_id, line_no, load_year, load_month, {', '.join(cols)}, "
        f"{repaired} AS repaired_keys, {unknown} AS unknown_keys FROM fact_pos_txn f {' '.join(joins)}"
    )


REPAIRED_FACT_KEYS_SQL = _repair_sql()
