"""Key and measure profiles of the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starskew.jobs.common import KEY_COLUMNS, MEASURES, PARTITION_COLUMNS, Retail
from starskew.jobs.sqltext import LATEST_FACT, profile_sql, quartile_bins_sql, values_sql
from starskew.operators import distribution, profile, reports
from starskew.sinks.storage import run_id
from starskew.sinks.tables import export_profile_csv

# Columns checked by the skewed-key listing: the keys plus the currency code.
SKEW_CHECK_COLUMNS = (*KEY_COLUMNS, "currency")


def key_code_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, stddev, min, quartiles and max of each key's hash codes."""
    r = Retail(spark, tables_dir)
    return profile.summarize_columns(r.latest, KEY_COLUMNS)


def measure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, stddev, min, quartiles and max of quantity, price and amount."""
    r = Retail(spark, tables_dir)
    return profile.summarize_numeric_columns(r.latest, MEASURES)


def key_quartile_skewness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and Bowley skewness of each key's hash codes."""
    r = Retail(spark, tables_dir)
    return profile.profile_keys(r.latest, KEY_COLUMNS).select("column_name", "p25", "p50", "p75", "iqr_skewness")


def key_skew_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The skew flag of each key, threshold 0.5."""
    r = Retail(spark, tables_dir)
    return profile.profile_keys(r.latest, KEY_COLUMNS).select("column_name", "iqr_skewness", "is_skewed")


def skewed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of the checked fact columns flagged as skewed."""
    r = Retail(spark, tables_dir)
    return profile.skewed_keys(profile.profile_keys(r.latest, SKEW_CHECK_COLUMNS))


def exact_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full key profile with exact quartiles."""
    r = Retail(spark, tables_dir)
    return profile.profile_keys(r.latest, KEY_COLUMNS, method="exact")


def key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full key profile: summary, quartile skewness and flag per key.

    Quartiles are computed exactly, which is within any approximate tolerance
    and, unlike merging sketches, spreads over the cluster.
    """
    r = Retail(spark, tables_dir)
    return profile.profile_keys(r.latest, KEY_COLUMNS)


def measure_quartile_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each measure in the four bins between min, quartiles and max."""
    r = Retail(spark, tables_dir)
    return distribution.quantile_histogram(r.latest, MEASURES)


def amount_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of the line amount on a 200-point grid."""
    r = Retail(spark, tables_dir)
    return distribution.density_curve(r.latest, "amount", 200)


def key_code_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each key's hash codes in the four bins between min, quartiles and max."""
    r = Retail(spark, tables_dir)
    return distribution.key_hash_histogram(r.latest, KEY_COLUMNS)


def skew_flag_against_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's skew flag beside its real top-value share."""
    r = Retail(spark, tables_dir)
    return reports.skew_flag_vs_frequency(r.latest, KEY_COLUMNS)


def partition_key_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact key profile and flag of every partition."""
    r = Retail(spark, tables_dir)
    return reports.profile_every_partition(r.fact, KEY_COLUMNS, PARTITION_COLUMNS)


def exported_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key profile written as two CSV folders (all rows, flagged rows); returns the written rows."""
    r = Retail(spark, tables_dir)
    base = r.output_path("exported_key_profile", run_id())
    prof = profile.profile_keys(r.latest, KEY_COLUMNS)
    return export_profile_csv(spark, prof, f"{base}/profile", f"{base}/skewed")


# DuckDB statements returning the same rows, for checking the jobs above.
_KEY_PROFILE_SQL = profile_sql(values_sql(KEY_COLUMNS))
_PROFILE_COLS = "column_name, count, mean, stddev, min, p25, p50, p75, max"
KEY_CODE_SUMMARY_SQL = f"SELECT {_PROFILE_COLS} FROM ({_KEY_PROFILE_SQL})"
MEASURE_SUMMARY_SQL = f"SELECT {_PROFILE_COLS} FROM ({profile_sql(values_sql(MEASURES, hashed=False), value_type='DOUBLE')})"
KEY_QUARTILE_SKEWNESS_SQL = f"SELECT column_name, p25, p50, p75, iqr_skewness FROM ({_KEY_PROFILE_SQL})"
KEY_SKEW_FLAGS_SQL = f"SELECT column_name, iqr_skewness, is_skewed FROM ({_KEY_PROFILE_SQL})"
SKEWED_COLUMNS_SQL = f"SELECT column_name FROM ({profile_sql(values_sql(SKEW_CHECK_COLUMNS))}) WHERE is_skewed"
KEY_PROFILE_SQL = _KEY_PROFILE_SQL
KEY_CODE_BINS_SQL = f"SELECT column_name, bin, lower, upper, row_count FROM ({quartile_bins_sql(values_sql(KEY_COLUMNS), 'BIGINT')})"
MEASURE_QUARTILE_BINS_SQL = f"""
SELECT column_name, bin, lower, upper, row_count,
       CASE WHEN upper = lower THEN NULL ELSE row_count / (n * (upper - lower)) END AS density
FROM ({quartile_bins_sql(values_sql(MEASURES, hashed=False), 'DOUBLE')})
"""
AMOUNT_DENSITY_SQL = f"""
WITH vals AS ({values_sql(['amount'], hashed=False)}),
s AS (SELECT count(*) AS n, min(value) AS lo, max(value) AS hi,
             stddev_samp(value) * pow(count(*), -0.2) AS h FROM vals),
grid AS (SELECT CAST(j AS INTEGER) AS point, lo + j * (hi - lo) / 199 AS x, n, h FROM s, range(200) t(j) WHERE n > 0)
SELECT 'amount' AS column_name, g.point, g.x,
       CASE WHEN g.h IS NULL OR g.h = 0 OR isnan(g.h) THEN NULL
            ELSE sum(exp(-pow((g.x - v.value) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) END AS density
FROM grid g, vals v
GROUP BY g.point, g.x, g.n, g.h
"""
SKEW_FLAG_AGAINST_FREQUENCY_SQL = f"""
WITH f AS ({LATEST_FACT}),
shares AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, max(cnt) / sum(cnt) AS top_share FROM (SELECT {c}, count(*) AS cnt FROM f GROUP BY {c})" for c in KEY_COLUMNS)})
SELECT s.column_name, s.top_share, p.iqr_skewness, p.is_skewed
FROM shares s JOIN ({_KEY_PROFILE_SQL}) p USING (column_name)
"""
PARTITION_KEY_PROFILES_SQL = f"""
SELECT load_year, load_month, column_name, count, p25, p50, p75, max, iqr_skewness, is_skewed
FROM ({profile_sql(values_sql(KEY_COLUMNS, 'SELECT * FROM fact_pos_txn', group_cols=PARTITION_COLUMNS), group_cols=PARTITION_COLUMNS)})
"""
