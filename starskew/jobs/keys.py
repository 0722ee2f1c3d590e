"""Key transforms and key-value reports of the latest partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starskew.jobs.common import KEY_COLUMNS, Retail
from starskew.jobs.sqltext import LATEST_FACT, spark_hash_code
from starskew.operators import keys, reports
from starskew.operators.trends import key_share_drift

_IDS = ("txn_id", "line_no")


def key_hash_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key replaced by its non-negative 64-bit hash code."""
    r = Retail(spark, tables_dir)
    return keys.hash_encode(r.latest, KEY_COLUMNS, keep=_IDS)


def rows_with_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest partition with a unique 64-bit row id."""
    r = Retail(spark, tables_dir)
    return keys.with_row_id(r.latest)


def keys_split_and_rejoined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key columns split into three groups sharing a row id and joined back on it."""
    r = Retail(spark, tables_dir)
    groups = [("store_code", "product_code"), ("customer_code", "promo_code"), ("channel",)]
    return keys.split_and_rejoin(r.latest, groups)


def keys_with_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with NULL replaced by the text MISSING."""
    r = Retail(spark, tables_dir)
    return keys.fill_null_keys(r.latest, KEY_COLUMNS, keep=_IDS)


def combined_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The underscore-joined key (NULL as MISSING) beside the stored keys."""
    r = Retail(spark, tables_dir)
    return keys.composite_key(r.latest, KEY_COLUMNS, keep=_IDS)


def hot_key_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (store_code, customer_code, promo_code) tuples, NULL a value."""
    r = Retail(spark, tables_dir)
    return keys.distinct_keys(r.latest, ("store_code", "customer_code", "promo_code"))


def combined_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (store, promo) pairs whose joined key equals another pair's."""
    r = Retail(spark, tables_dir)
    return reports.composite_key_collisions(r.latest, ("store_code", "promo_code"))


def missing_text_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per specification key: NULL rows and literal MISSING rows."""
    r = Retail.checked(spark, tables_dir)
    return reports.sentinel_value_conflicts(r.latest, list(r.spec.source_columns))


def key_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per value of each key, with its share."""
    r = Retail(spark, tables_dir)
    return reports.key_value_counts(r.latest, KEY_COLUMNS)


def top_key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent values of each key."""
    r = Retail(spark, tables_dir)
    return reports.hot_key_values(r.latest, KEY_COLUMNS, 3)


def monthly_key_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the values of each join key shift from month to month, over all fact rows by load date."""
    month = F.trunc(F.to_date("loaded_at"), "month")
    return key_share_drift(Retail(spark, tables_dir).fact, KEY_COLUMNS, month).withColumnRenamed("period", "month")


# DuckDB statements returning the same rows, for checking the jobs above.
KEY_HASH_CODES_SQL = (
    "SELECT txn_id, line_no, "
    + ", ".join(f"{spark_hash_code(c)} AS {c}_hash" for c in KEY_COLUMNS)
    + f"\nFROM ({LATEST_FACT})"
)
KEYS_WITH_MISSING_SQL = (
    "SELECT txn_id, line_no, "
    + ", ".join(f"coalesce({c}, 'MISSING') AS {c}" for c in KEY_COLUMNS)
    + f"\nFROM ({LATEST_FACT})"
)
COMBINED_KEYS_SQL = (
    "SELECT " + " || '_' || ".join(f"coalesce({c}, 'MISSING')" for c in KEY_COLUMNS)
    + " AS concated, txn_id, line_no, " + ", ".join(KEY_COLUMNS) + f"\nFROM ({LATEST_FACT})"
)
HOT_KEY_COMBINATIONS_SQL = f"SELECT DISTINCT store_code, customer_code, promo_code FROM ({LATEST_FACT})"
COMBINED_KEY_COLLISIONS_SQL = f"""
WITH pairs AS (
    SELECT DISTINCT coalesce(store_code, 'MISSING') AS store_code, coalesce(promo_code, 'MISSING') AS promo_code
    FROM ({LATEST_FACT})),
keyed AS (SELECT store_code || '_' || promo_code AS concated, store_code, promo_code FROM pairs)
SELECT concated, store_code, promo_code FROM keyed
WHERE concated IN (SELECT concated FROM keyed GROUP BY concated HAVING count(*) > 1)
"""
MISSING_TEXT_CONFLICTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} = 'MISSING') AS missing_text_rows, "
    f"(count(*) FILTER (WHERE {c} IS NULL) > 0 AND count(*) FILTER (WHERE {c} = 'MISSING') > 0) AS conflict "
    f"FROM ({LATEST_FACT})"
    for c in KEY_COLUMNS
)
_KEY_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS key_value, count(*) AS row_count FROM ({LATEST_FACT}) GROUP BY {c}"
    for c in KEY_COLUMNS
)
KEY_FREQUENCIES_SQL = f"""
SELECT column_name, key_value, row_count, row_count / sum(row_count) OVER (PARTITION BY column_name) AS share
FROM ({_KEY_COUNTS_SQL})
"""
TOP_KEY_VALUES_SQL = f"""
SELECT column_name, CAST(rank AS INTEGER) AS rank, key_value, row_count, share FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, key_value ASC NULLS FIRST) AS rank
    FROM ({KEY_FREQUENCIES_SQL}))
WHERE rank <= 3
"""
MONTHLY_KEY_DRIFT_SQL = """
WITH cells AS (
  SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS month,
         unnest(['store_code', 'product_code', 'customer_code', 'promo_code', 'channel']) AS column_name,
         unnest([store_code, product_code, customer_code, promo_code, channel]) AS value
  FROM fact_pos_txn),
months AS (SELECT month, count(*) // 5 AS n, lag(month) OVER (ORDER BY month) AS last FROM cells GROUP BY 1),
counts AS (SELECT month, column_name, value, count(*) AS c FROM cells GROUP BY ALL),
shares AS (
  SELECT month, column_name, value, CAST(sum(c) AS HUGEINT) AS c, CAST(sum(p) AS HUGEINT) AS p
  FROM (SELECT month, column_name, value, c, 0 AS p FROM counts
        UNION ALL SELECT m.month, column_name, value, 0, c FROM counts JOIN months m ON counts.month = m.last)
  GROUP BY ALL),
moved AS (
  SELECT b.*, m.n, o.n AS o, c * o.n - p * m.n AS change
  FROM shares b JOIN months m USING (month) LEFT JOIN months o ON o.month = m.last),
top AS (
  SELECT * FROM moved
  QUALIFY row_number() OVER (PARTITION BY month, column_name ORDER BY change DESC, value IS NOT NULL, value) = 1),
fresh AS (SELECT column_name, month, count(*) AS k FROM (SELECT column_name, value, min(month) AS month FROM counts GROUP BY ALL) GROUP BY ALL)
SELECT month, column_name, CAST(m.n AS BIGINT) AS row_count, count(*) FILTER (WHERE m.c > 0) AS distinct_values,
       coalesce(any_value(fresh.k), 0) AS new_values, sum(abs(m.change)) / 2.0 / (CAST(any_value(m.n) AS DOUBLE) * any_value(m.o)) AS drift,
       any_value(CASE WHEN top.o IS NOT NULL THEN top.value END) AS rising_value,
       any_value(top.change / (CAST(top.n AS DOUBLE) * top.o)) AS rise
FROM moved m JOIN top USING (month, column_name) LEFT JOIN fresh USING (month, column_name)
GROUP BY month, column_name, m.n
"""
