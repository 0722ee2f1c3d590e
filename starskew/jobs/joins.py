"""Single joins of the latest partition to one dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starskew.jobs.common import Retail
from starskew.jobs.sqltext import LATEST_FACT
from starskew.operators.joins import keyed_join

_FACT_COLS = ("txn_id", "line_no")


def _store_join(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    r = Retail(spark, tables_dir)
    fact = r.latest.select(*_FACT_COLS, "store_code")
    store = r.dims["dim_store"].select(
        F.col("store_code").alias("dim_store_code"), "store_name", "is_active"
    )
    out = keyed_join(fact, store, ["store_code"], ["dim_store_code"], how, r.policy)
    if how in ("left_semi", "left_anti"):
        return out.select(*_FACT_COLS, "store_code")
    return out.select(*_FACT_COLS, "store_code", "dim_store_code", "store_name", "is_active")


def store_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest partition left-joined to stores on store code, NULL matching NULL."""
    return _store_join(spark, tables_dir, "left")


def store_inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest partition inner-joined to stores on store code, NULL matching NULL."""
    return _store_join(spark, tables_dir, "inner")


def store_right_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores right-joined to the latest partition, keeping stores without sales."""
    return _store_join(spark, tables_dir, "right")


def store_full_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full outer join of the latest partition and the stores, NULL matching NULL."""
    return _store_join(spark, tables_dir, "full")


def store_semi_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-partition rows whose store code exists among the stores."""
    return _store_join(spark, tables_dir, "left_semi")


def store_anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-partition rows whose store code no store row holds."""
    return _store_join(spark, tables_dir, "left_anti")


def promo_sentinel_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join on promo code with NULL read as the text MISSING on both sides."""
    r = Retail(spark, tables_dir)
    fact = r.latest.select(*_FACT_COLS, "promo_code")
    promo = r.dims["dim_promo"].select(F.col("promo_code").alias("dim_promo_code"), "promo_name", "discount_pct")
    policy = r.policy.with_null_match("sentinel")
    out = keyed_join(fact, promo, ["promo_code"], ["dim_promo_code"], "left", policy)
    return out.select(*_FACT_COLS, "promo_code", "promo_name", "discount_pct")


def current_product_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join to product versions whose is_current is exactly 'Y'.

    The version filter belongs to the join: a fact row whose versions all fail
    it is kept with NULL product columns.
    """
    r = Retail(spark, tables_dir)
    fact = r.latest.select(*_FACT_COLS, "product_code")
    product = (
        r.dims["dim_product"]
        .where(F.col("is_current") == F.lit("Y"))
        .select(F.col("product_code").alias("dim_product_code"), "brand", "category")
    )
    out = keyed_join(fact, product, ["product_code"], ["dim_product_code"], "left", r.policy)
    return out.select(*_FACT_COLS, "product_code", "brand", "category")


# DuckDB statements returning the same rows, for checking the jobs above.
_STORE_JOIN_SQL = (
    "SELECT f.txn_id, f.line_no, f.store_code, d.store_code AS dim_store_code, d.store_name, d.is_active\n"
    "FROM ({fact}) f {how} JOIN dim_store d ON f.store_code IS NOT DISTINCT FROM d.store_code"
)
STORE_LEFT_JOIN_SQL = _STORE_JOIN_SQL.format(fact=LATEST_FACT, how="LEFT")
STORE_INNER_JOIN_SQL = _STORE_JOIN_SQL.format(fact=LATEST_FACT, how="INNER")
STORE_RIGHT_JOIN_SQL = _STORE_JOIN_SQL.format(fact=LATEST_FACT, how="RIGHT")
STORE_FULL_JOIN_SQL = _STORE_JOIN_SQL.format(fact=LATEST_FACT, how="FULL")
STORE_SEMI_JOIN_SQL = (
    f"SELECT f.txn_id, f.line_no, f.store_code FROM ({LATEST_FACT}) f\n"
    "WHERE EXISTS (SELECT 1 FROM dim_store d WHERE d.store_code IS NOT DISTINCT FROM f.store_code)"
)
STORE_ANTI_JOIN_SQL = (
    f"SELECT f.txn_id, f.line_no, f.store_code FROM ({LATEST_FACT}) f\n"
    "WHERE NOT EXISTS (SELECT 1 FROM dim_store d WHERE d.store_code IS NOT DISTINCT FROM f.store_code)"
)
PROMO_SENTINEL_JOIN_SQL = (
    "SELECT f.txn_id, f.line_no, f.promo_code, d.promo_name, d.discount_pct\n"
    f"FROM ({LATEST_FACT}) f LEFT JOIN dim_promo d\n"
    "  ON coalesce(f.promo_code, 'MISSING') = coalesce(d.promo_code, 'MISSING')"
)
CURRENT_PRODUCT_JOIN_SQL = (
    "SELECT f.txn_id, f.line_no, f.product_code, d.brand, d.category\n"
    f"FROM ({LATEST_FACT}) f LEFT JOIN dim_product d\n"
    "  ON f.product_code IS NOT DISTINCT FROM d.product_code AND d.is_current = 'Y'"
)
