"""Partitions, scans and samples of the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starskew.jobs.common import KEY_COLUMNS, PARTITION_COLUMNS, Retail
from starskew.jobs.sqltext import LATEST_FACT
from starskew.operators.reports import partition_row_counts
from starskew.sources import partitions as parts
from starskew.sources.sampling import estimate_size, sample_rows
from starskew.sources.tables import scan_columns

SCANNED_KEYS = ("store_code", "product_code", "customer_code", "promo_code")


def fact_key_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fact rows, only the four join key columns."""
    r = Retail(spark, tables_dir)
    return scan_columns(r.fact, SCANNED_KEYS)


def fact_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed (load_year, load_month) pairs."""
    r = Retail(spark, tables_dir)
    return parts.stored_partitions(r.fact, PARTITION_COLUMNS)


def newest_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest partition by typed values, NULL month lowest."""
    r = Retail(spark, tables_dir)
    return parts.latest_partition(parts.stored_partitions(r.fact, PARTITION_COLUMNS), PARTITION_COLUMNS)


def newest_partition_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partition whose Hive-style name sorts last as text."""
    r = Retail(spark, tables_dir)
    return parts.latest_partition_lexical(parts.stored_partitions(r.fact, PARTITION_COLUMNS), PARTITION_COLUMNS)


def newest_partition_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the rows stored in the latest partition."""
    return Retail(spark, tables_dir).latest


def rows_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per partition."""
    r = Retail(spark, tables_dir)
    return partition_row_counts(r.fact, PARTITION_COLUMNS)


def key_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable one-percent Bernoulli sample of the latest partition's keys (seed 42)."""
    r = Retail(spark, tables_dir)
    return sample_rows(r.latest.select(*KEY_COLUMNS), 0.01, 42)


def key_size_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GiB held by the latest partition's keys, estimated from a one-percent sample."""
    r = Retail(spark, tables_dir)
    return estimate_size(r.latest, KEY_COLUMNS, 0.01, 42)


# DuckDB statements returning the same rows, for checking the jobs above.
FACT_KEY_COLUMNS_SQL = "SELECT store_code, product_code, customer_code, promo_code FROM fact_pos_txn"
FACT_PARTITIONS_SQL = "SELECT DISTINCT load_year, load_month FROM fact_pos_txn"
NEWEST_PARTITION_SQL = (
    "SELECT load_year, load_month FROM (SELECT DISTINCT load_year, load_month FROM fact_pos_txn)\n"
    "ORDER BY load_year DESC, load_month DESC NULLS LAST LIMIT 1"
)
NEWEST_PARTITION_BY_NAME_SQL = """
SELECT load_year, load_month, partition_name FROM (
    SELECT DISTINCT load_year, load_month,
           'load_year=' || load_year || '/load_month=' ||
           coalesce(CAST(load_month AS VARCHAR), '__HIVE_DEFAULT_PARTITION__') AS partition_name
    FROM fact_pos_txn)
ORDER BY partition_name DESC LIMIT 1
"""
NEWEST_PARTITION_ROWS_SQL = LATEST_FACT
ROWS_PER_PARTITION_SQL = "SELECT load_year, load_month, count(*) AS row_count FROM fact_pos_txn GROUP BY ALL"
