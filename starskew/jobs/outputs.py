"""Enrichments written as partitioned outputs: backfills, reruns, increments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starskew.jobs.common import FACT_TABLE, HOT_KEYS, PARTITION_COLUMNS, Retail
from starskew.jobs.sqltext import enrichment_sql
from starskew.plans.auto import detect_hot_keys
from starskew.plans.backfill import backfill, enrich_new_partitions, enrichment_rules, in_partitions, rerun_partition
from starskew.plans.lookups import enrich_with_stored_lookup
from starskew.plans.publish import publish_release
from starskew.sinks.releases import Releases
from starskew.sinks.storage import source_tag
from starskew.sinks.tables import StageNames
from starskew.sources.partitions import partition_predicate, scan_partition, stored_partitions

_IDS = ("txn_id", "line_no")

# The month reprocessed by the single-partition rerun.
RERUN_PARTITION = {"load_year": 2026, "load_month": 11}


def _read_output(r: Retail, path: str, names: list[str]) -> DataFrame:
    """The output's rows, without partitions that have left the fact."""
    out = in_partitions(r.spark.read.parquet(path), r.fact, PARTITION_COLUMNS)
    return out.select(*_IDS, *PARTITION_COLUMNS, *names)


def enrich_every_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: every partition enriched and written partitioned like the fact."""
    r = Retail.checked(spark, tables_dir)
    spec = r.spec  # validated before the fact is read
    path = r.output_path("enrich_every_partition")
    backfill(r.fact, r.dims, spec, PARTITION_COLUMNS, path, keep=_IDS, policy=r.policy)
    return _read_output(r, path, spec.output_names)


def enrich_pending_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich only partitions not yet complete in the output, then return the whole output.

    A changed specification or dimension starts an output of its own, as every row may differ.
    """
    r = Retail.checked(spark, tables_dir)
    spec = r.spec
    path = r.output_path("enrich_pending_partitions", enrichment_rules(spec, r.dims, r.policy))
    enrich_new_partitions(spark, r.fact, r.dims, spec, PARTITION_COLUMNS, path, keep=_IDS, policy=r.policy)
    return _read_output(r, path, spec.output_names)


def growing_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich pending partitions from a stored lookup of hot-key combinations, and return the lookup.

    Each combination meets the dimensions once, when its first partition is loaded.
    """
    r = Retail.checked(spark, tables_dir)
    path = r.output_path("growing_key_lookup", enrichment_rules(r.spec, r.dims, r.policy))
    return enrich_with_stored_lookup(
        spark, r.fact, r.dims, r.spec, HOT_KEYS, PARTITION_COLUMNS, path, keep=_IDS, policy=r.policy
    )


def enrich_one_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-enrich one named partition, replacing only that partition of the output."""
    r = Retail.checked(spark, tables_dir)
    spec = r.spec
    path = r.output_path("enrich_one_partition")
    schema = rerun_partition(spark, r.fact, r.dims, spec, PARTITION_COLUMNS, path, RERUN_PARTITION, keep=_IDS, policy=r.policy)
    out = spark.read.schema(schema).parquet(path).where(partition_predicate(RERUN_PARTITION))
    return out.select(*[F.col(n) for n in spec.output_names])


def last_release_withdrawn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the three newest partitions one after another, withdraw the last, and read what is then current.

    The keys that are hot in the newest partition are resolved by lookup in all three.
    """
    r = Retail.checked(spark, tables_dir)
    rules = enrichment_rules(r.spec, r.dims, r.policy)
    database = f"starskew_releases_{source_tag(r.folder)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{r.output_path('releases', 'database')}'")
    releases = Releases(spark, r.output_path("releases", "tables"), database)
    _, hot = detect_hot_keys(r.latest, r.spec)
    newest = stored_partitions(r.fact, PARTITION_COLUMNS).sort(*map(F.desc_nulls_last, PARTITION_COLUMNS)).limit(3).collect()
    for value in (row.asDict() for row in reversed(newest)):
        part = scan_partition(r.fact, value)
        publish_release(releases, f"{value} {rules} {hot}", part, r.dims, r.spec, hot, FACT_TABLE, r.policy)
    releases.withdraw()
    return spark.table(f"{database}.{StageNames.for_fact(FACT_TABLE).result}")


# DuckDB statements returning the same rows, for checking the jobs above.
ENRICH_EVERY_PARTITION_SQL = enrichment_sql(
    "SELECT * FROM fact_pos_txn", keep="f.txn_id, f.line_no, f.load_year, f.load_month"
)
ENRICH_ONE_PARTITION_SQL = enrichment_sql(
    "SELECT * FROM fact_pos_txn WHERE load_year = {load_year} AND load_month = {load_month}".format(**RERUN_PARTITION)
)
GROWING_KEY_LOOKUP_SQL = """
SELECT c.store_code, c.customer_code, c.promo_code, st.store_name, st.region_name, cu.loyalty_tier, pm.promo_name,
       pm.discount_pct, st_all.store_name AS store_name_any_status,
       CAST(first_load // 100 AS INTEGER) AS first_load_year, CAST(nullif(first_load % 100, 0) AS INTEGER) AS first_load_month
FROM (SELECT store_code, customer_code, promo_code, min(100 * load_year + coalesce(load_month, 0)) AS first_load
      FROM fact_pos_txn GROUP BY ALL) c
LEFT JOIN (SELECT * FROM dim_store WHERE is_active = 'Y') st ON c.store_code IS NOT DISTINCT FROM st.store_code
LEFT JOIN dim_customer cu ON c.customer_code IS NOT DISTINCT FROM cu.customer_code
LEFT JOIN dim_promo pm ON c.promo_code IS NOT DISTINCT FROM pm.promo_code
LEFT JOIN dim_store st_all ON c.store_code IS NOT DISTINCT FROM st_all.store_code
"""
LAST_RELEASE_WITHDRAWN_SQL = enrichment_sql("""
SELECT f.* FROM fact_pos_txn f
JOIN (SELECT DISTINCT load_year, load_month FROM fact_pos_txn ORDER BY load_year DESC, load_month DESC NULLS LAST LIMIT 1 OFFSET 1) p
  ON f.load_year = p.load_year AND f.load_month IS NOT DISTINCT FROM p.load_month
""")
