"""Sales reported and enriched as they were when each sale happened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starskew.jobs.common import PARTITION_COLUMNS, Retail
from starskew.jobs.sqltext import enrichment_sql
from starskew.operators.joins import keyed_join, small_sides, with_row_place
from starskew.operators.periods import period_bins
from starskew.operators.trends import found_together
from starskew.plans.backfill import backfill, in_partitions
from starskew.sinks.storage import run_id

_IDS = ("txn_id", "line_no")

# Which versions of a product and which promotions were valid at a sale.
PRODUCT_AT_SALE = "dim.valid_from <= event_ts AND (dim.valid_to IS NULL OR event_ts < dim.valid_to)"
PROMOTION_AT_SALE = "to_date(event_ts) BETWEEN dim.valid_from AND dim.valid_to"


def enrich_as_of_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row with the product version and promotion valid at its event time.

    The other joins follow the specification. The output is written partitioned
    like the fact, in a folder of this run.
    """
    r = Retail.checked(spark, tables_dir)
    validity = ("valid_from", "valid_to")
    spec = r.spec
    for alias, condition in (("pr", PRODUCT_AT_SALE), ("pm", PROMOTION_AT_SALE)):
        join = spec.join(alias)
        bins = period_bins(r.dims[join.table], join.target_keys, "event_ts", *validity)
        spec = spec.with_pair_filter(alias, condition, validity, bins)
    path = r.output_path("enrich_as_of_sale", run_id())
    backfill(r.fact, r.dims, spec, PARTITION_COLUMNS, path, keep=(*_IDS, "event_ts"), policy=r.policy)
    out = in_partitions(spark.read.parquet(path), r.fact, PARTITION_COLUMNS)
    return out.select(*_IDS, *PARTITION_COLUMNS, *spec.output_names)


# The dimension attributes of the monthly report: join, attribute, surrogate key.
REPORT_ATTRIBUTES = (("st", "region_name", "store_sk"), ("pr", "category", "product_sk"), ("cu", "loyalty_tier", "customer_sk"))


def _tidy(text: Column) -> Column:
    """Lower case without outer spaces; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts, lines, units and net amount per month, region, category, tier and currency.

    A receipt line counts once however often it was loaded, and takes its
    attributes from the matching dimension row of the greatest surrogate key.
    """
    r = Retail.checked(spark, tables_dir)
    joins = [r.spec.join(alias) for alias, _, _ in REPORT_ATTRIBUTES]
    keys = list(dict.fromkeys(k for j in joins for k in j.source_keys))
    details = F.struct("event_ts", "currency", "qty", "amount", *keys)
    lines = r.fact.groupBy(*_IDS).agg(F.min(details).alias("line")).select("txn_id", "line.*")

    sides = []
    for join, (alias, attribute, surrogate) in zip(joins, REPORT_ATTRIBUTES, strict=True):
        rows = r.dims[join.table].where(join.filter or "true")
        newest = F.max(F.struct(surrogate, attribute)).getField(attribute)
        names = [F.col(k).alias(f"_{alias}{i}") for i, k in enumerate(join.target_keys)]
        sides.append(rows.groupBy(*names).agg(_tidy(newest).alias(attribute)))
    small = small_sides(sides, r.policy)
    if not all(small):
        lines = with_row_place(lines)  # written once, before the joins that split hot keys
    for join, side, fits in zip(joins, sides, small, strict=True):
        right = side.columns[:-1]
        lines = keyed_join(lines, side, list(join.source_keys), right, "left", r.policy, right_small=fits).drop(*right)

    groups = [F.trunc(F.to_date("event_ts"), "month").alias("sale_month"), *[a for _, a, _ in REPORT_ATTRIBUTES]]
    return lines.groupBy(*groups, _tidy(F.col("currency")).alias("currency")).agg(
        F.count_distinct("txn_id").alias("receipts"),
        F.count(F.lit(1)).alias("receipt_lines"),
        F.sum("qty").alias("units"),
        F.sum(F.col("amount").cast("decimal(18,2)")).alias("net_amount"),
    )


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two products on one receipt, how much more often than by chance they are bought together.

    Returned lines do not count; a line without a quantity does.
    """
    r = Retail(spark, tables_dir)
    bought = r.fact.where(F.coalesce(F.col("qty") >= 0, F.lit(True)))
    pairs = found_together(bought, "txn_id", "product_code", r.policy)
    return pairs.toDF("product_a", "product_b", "receipts_a", "receipts_b", "receipts_both", "lift")


# DuckDB statements returning the same rows, for checking the jobs above.
ENRICH_AS_OF_SALE_SQL = (
    enrichment_sql("SELECT * FROM fact_pos_txn", keep="f.txn_id, f.line_no, f.load_year, f.load_month")
    .replace("(SELECT * FROM dim_product WHERE is_current = 'Y') pr ON", """dim_product pr
  ON pr.valid_from <= f.event_ts AND (pr.valid_to IS NULL OR f.event_ts < pr.valid_to) AND""")
    .replace("dim_promo pm ON", "dim_promo pm ON CAST(f.event_ts AS DATE) BETWEEN pm.valid_from AND pm.valid_to AND")
)
MONTHLY_SALES_SQL = """
WITH lines AS (SELECT DISTINCT ON (txn_id, line_no) * FROM fact_pos_txn),
st AS (SELECT store_code, arg_max(coalesce(region_name, ''), store_sk) AS region_name
       FROM dim_store WHERE is_active = 'Y' GROUP BY 1),
pr AS (SELECT product_code, arg_max(coalesce(category, ''), product_sk) AS category
       FROM dim_product WHERE is_current = 'Y' GROUP BY 1),
cu AS (SELECT customer_code, arg_max(coalesce(loyalty_tier, ''), customer_sk) AS loyalty_tier
       FROM dim_customer GROUP BY 1)
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS sale_month,
       nullif(lower(trim(region_name)), '') AS region_name, nullif(lower(trim(category)), '') AS category,
       nullif(lower(trim(loyalty_tier)), '') AS loyalty_tier, nullif(lower(trim(currency)), '') AS currency,
       count(DISTINCT txn_id) AS receipts, count(*) AS receipt_lines, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS net_amount
FROM lines l
LEFT JOIN st ON l.store_code IS NOT DISTINCT FROM st.store_code
LEFT JOIN pr ON l.product_code IS NOT DISTINCT FROM pr.product_code
LEFT JOIN cu ON l.customer_code IS NOT DISTINCT FROM cu.customer_code
GROUP BY ALL
"""
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT txn_id, product_code AS p FROM fact_pos_txn WHERE product_code IS NOT NULL AND coalesce(qty, 0) >= 0),
counts AS (SELECT p, count(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS receipts_both
          FROM held a JOIN held b ON a.txn_id = b.txn_id AND a.p < b.p GROUP BY ALL)
SELECT product_a, product_b, ca.n AS receipts_a, cb.n AS receipts_b, receipts_both,
       receipts_both * CAST((SELECT count(DISTINCT txn_id) FROM held) AS DOUBLE) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM pairs JOIN counts ca ON ca.p = product_a JOIN counts cb ON cb.p = product_b
"""
