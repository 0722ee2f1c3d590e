"""Enriching the latest partition with the attributes of the join specification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starskew.jobs.common import HOT_KEYS, PARTITION_COLUMNS, Retail
from starskew.jobs.sqltext import LATEST_FACT, enrichment_sql, profile_sql, values_sql
from starskew.operators.reports import multiset_difference
from starskew.plans import enrich
from starskew.plans.auto import auto_enrich, detect_hot_keys
from starskew.plans.reports import lookup_size_report
from starskew.sinks.storage import materialize, run_id
from starskew.sinks.tables import StageNames, materialize_stages

ENRICH_KEEP = ("txn_id", "line_no", "store_code", "product_code", "customer_code", "promo_code", "amount")


def plain_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every join of the specification applied to the latest partition in spec order."""
    r = Retail.checked(spark, tables_dir)
    return enrich.star_join(r.latest, r.dims, r.spec, policy=r.policy)


def attributes_of_wide_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fully joined latest partition reduced to the specification's outputs."""
    r = Retail.checked(spark, tables_dir)
    wide = enrich.star_join_wide(r.latest, r.dims, r.spec, r.policy)
    return enrich.select_attributes(wide, r.spec)


def hot_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot-key joins resolved once per distinct hot-key combination of the latest partition."""
    r = Retail.checked(spark, tables_dir)
    return enrich.build_key_lookup(r.latest, r.dims, r.spec, HOT_KEYS, r.policy)


def lookup_joined_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot-key lookup attached to every latest-partition row by one left join."""
    r = Retail.checked(spark, tables_dir)
    # Written once: the join back measures it first.
    lookup = materialize(enrich.build_key_lookup(r.latest, r.dims, r.spec, HOT_KEYS, r.policy))
    keys = enrich.lookup_keys(r.spec, HOT_KEYS)
    return enrich.join_back(r.latest, lookup, keys, "left", r.policy, keep=("txn_id", "line_no"))


def skew_aware_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest partition enriched with store, customer and promo joins routed through the lookup."""
    r = Retail.checked(spark, tables_dir)
    return enrich.skew_aware_join(r.latest, r.dims, r.spec, HOT_KEYS, policy=r.policy)


def skew_aware_inner_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The skew-aware enrichment with every join made inner."""
    r = Retail.checked(spark, tables_dir)
    return enrich.skew_aware_join(r.latest, r.dims, r.spec.with_join_type("inner"), HOT_KEYS, policy=r.policy)


def skew_aware_sentinel_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The skew-aware enrichment with NULL keys read as MISSING on both sides."""
    r = Retail.checked(spark, tables_dir)
    policy = r.policy.with_null_match("sentinel")
    return enrich.skew_aware_join(r.latest, r.dims, r.spec, HOT_KEYS, policy=policy)


def sentinel_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plain enrichment with NULL keys read as MISSING on both sides."""
    r = Retail.checked(spark, tables_dir)
    return enrich.star_join(r.latest, r.dims, r.spec, policy=r.policy.with_null_match("sentinel"))


def enrichment_with_fact_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The automatic enrichment keeping receipt ids, keys and amount beside the attributes."""
    r = Retail.checked(spark, tables_dir)
    return auto_enrich(r.fact, r.dims, r.spec, PARTITION_COLUMNS, keep=ENRICH_KEEP, policy=r.policy, whole_table=True).result


def lexical_latest_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment of the partition whose name sorts last as text."""
    r = Retail.checked(spark, tables_dir)
    return auto_enrich(r.fact, r.dims, r.spec, PARTITION_COLUMNS, policy=r.policy, order="lexical", whole_table=True).result


def detected_hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of the specification's fact keys flagged as skewed on the latest partition."""
    r = Retail.checked(spark, tables_dir)
    profile, _ = detect_hot_keys(r.latest, r.spec)
    return profile.where("is_skewed").select("column_name")


def rewrite_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute tuples whose count differs between the plain join and the rewrite.

    The rewrite routes the detected hot keys. Empty when the rewrite is right.
    """
    r = Retail.checked(spark, tables_dir)
    _, hot = detect_hot_keys(r.latest, r.spec)
    plain = enrich.star_join(r.latest, r.dims, r.spec, policy=r.policy)
    rewrite = enrich.skew_aware_join(r.latest, r.dims, r.spec, hot, policy=r.policy)
    return multiset_difference(plain, rewrite, r.spec.output_names, "plain_count", "rewrite_count")


def lookup_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the hot-key lookup against the latest partition."""
    r = Retail.checked(spark, tables_dir)
    return lookup_size_report(r.latest, r.dims, r.spec, HOT_KEYS, r.policy)


def _fresh_database(r: Retail, job: str) -> str:
    run = run_id()
    name = f"starskew_{job}_{run}"
    location = r.output_path(job, run)
    r.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def enrich_latest_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship: validate the spec, profile the latest partition, route hot keys, save.

    The result is written as table ``final_opti_pos`` in a database of this run
    and returned from that table.
    """
    r = Retail.checked(spark, tables_dir)
    run = auto_enrich(r.fact, r.dims, r.spec, PARTITION_COLUMNS, policy=r.policy, whole_table=True)
    db = _fresh_database(r, "enrich_latest_partition")
    name = StageNames.for_fact(r.spec.base_table, db).result
    run.result.write.format("parquet").mode("errorifexists").saveAsTable(name)
    return spark.table(name)


def saved_enrichment_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The skew-aware enrichment with its lookup, keyed lookup and result saved as tables.

    Hot keys are the detected ones. The lookup is built once and both saved and
    joined back from that copy.
    """
    r = Retail.checked(spark, tables_dir)
    spec = r.spec
    part = r.latest
    _, hot = detect_hot_keys(part, spec)
    lookup, result = enrich.skew_aware_stages(part, r.dims, spec, hot, policy=r.policy)
    if lookup is None and enrich.lookup_keys(spec, hot):
        lookup = enrich.build_key_lookup(part, r.dims, spec, hot, r.policy)
    db = _fresh_database(r, "saved_enrichment_stages")
    names = materialize_stages(spark, lookup, enrich.lookup_keys(spec, hot), result, spec.base_table, database=db)
    return spark.table(names.result)


# DuckDB statements returning the same rows, for checking the jobs above.
PLAIN_STAR_JOIN_SQL = enrichment_sql()
SENTINEL_ENRICHMENT_SQL = enrichment_sql(mode="sentinel")
INNER_ENRICHMENT_SQL = enrichment_sql(how="INNER")
ENRICHMENT_WITH_FACT_COLUMNS_SQL = enrichment_sql(
    keep="f.txn_id, f.line_no, f.store_code, f.product_code, f.customer_code, f.promo_code, f.amount"
)
LEXICAL_LATEST_FACT_SQL = """
WITH names AS (
    SELECT DISTINCT load_year, load_month,
           'load_year=' || load_year || '/load_month=' ||
           coalesce(CAST(load_month AS VARCHAR), '__HIVE_DEFAULT_PARTITION__') AS partition_name
    FROM fact_pos_txn),
best AS (SELECT * FROM names ORDER BY partition_name DESC LIMIT 1)
SELECT f.* FROM fact_pos_txn f JOIN best b
  ON f.load_year = b.load_year AND f.load_month IS NOT DISTINCT FROM b.load_month
"""
LEXICAL_LATEST_ENRICHMENT_SQL = enrichment_sql(LEXICAL_LATEST_FACT_SQL)
HOT_KEY_LOOKUP_SQL = f"""
SELECT c.store_code, c.customer_code, c.promo_code, st.store_name, st.region_name, cu.loyalty_tier,
       pm.promo_name, pm.discount_pct, st_all.store_name AS store_name_any_status
FROM (SELECT DISTINCT store_code, customer_code, promo_code FROM ({LATEST_FACT})) c
LEFT JOIN (SELECT * FROM dim_store WHERE is_active = 'Y') st ON c.store_code IS NOT DISTINCT FROM st.store_code
LEFT JOIN dim_customer cu ON c.customer_code IS NOT DISTINCT FROM cu.customer_code
LEFT JOIN dim_promo pm ON c.promo_code IS NOT DISTINCT FROM pm.promo_code
LEFT JOIN dim_store st_all ON c.store_code IS NOT DISTINCT FROM st_all.store_code
"""
LOOKUP_JOINED_BACK_SQL = f"""
SELECT f.txn_id, f.line_no, l.store_name, l.region_name, l.loyalty_tier, l.promo_name, l.discount_pct,
       l.store_name_any_status
FROM ({LATEST_FACT}) f LEFT JOIN ({HOT_KEY_LOOKUP_SQL}) l
  ON f.store_code IS NOT DISTINCT FROM l.store_code
 AND f.customer_code IS NOT DISTINCT FROM l.customer_code
 AND f.promo_code IS NOT DISTINCT FROM l.promo_code
"""
LOOKUP_SIZE_SQL = f"""
SELECT fact_rows, distinct_combinations, lookup_rows,
       CASE WHEN fact_rows = 0 THEN NULL ELSE distinct_combinations / fact_rows END AS combination_ratio
FROM (SELECT (SELECT count(*) FROM ({LATEST_FACT})) AS fact_rows,
             (SELECT count(*) FROM (SELECT DISTINCT store_code, customer_code, promo_code FROM ({LATEST_FACT}))) AS distinct_combinations,
             (SELECT count(*) FROM ({HOT_KEY_LOOKUP_SQL})) AS lookup_rows)
"""
EMPTY_DIFFERENCE_SQL = """
SELECT NULL::VARCHAR AS store_name, NULL::VARCHAR AS region_name, NULL::VARCHAR AS brand, NULL::VARCHAR AS category,
       NULL::VARCHAR AS loyalty_tier, NULL::VARCHAR AS promo_name, NULL::DOUBLE AS discount_pct, NULL::VARCHAR AS channel,
       NULL::VARCHAR AS store_name_any_status, NULL::BIGINT AS plain_count, NULL::BIGINT AS rewrite_count
WHERE false
"""
DETECTED_HOT_KEYS_SQL = (
    "SELECT column_name FROM ("
    + profile_sql(values_sql(("store_code", "product_code", "customer_code", "promo_code", "channel")))
    + ") WHERE is_skewed"
)
