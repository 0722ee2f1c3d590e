"""The fact read as a stream of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starskew.jobs.common import FACT_TABLE, KEY_COLUMNS, PARTITION_COLUMNS, Retail
from starskew.jobs.sqltext import enrichment_sql, profile_sql, values_sql
from starskew.operators.sketches import trailing_key_profile
from starskew.sinks.storage import source_tag
from starskew.streaming import (
    fact_stream,
    running_key_profile,
    stream_enrich,
    stream_key_counts,
    stream_key_sketches,
    stream_load,
)

_IDS = ("txn_id", "line_no")
# A backlog is worked off in batches of so many files.
FILES_PER_BATCH = 1_000
# Keys are routed by how they were distributed over a quarter.
TRAILING_MONTHS = 3


def streamed_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact files enriched as they arrive and appended to a partitioned output.

    Output and checkpoint belong to the input folder and the specification, so
    running the job again enriches only files that arrived since.
    """
    r = Retail(spark, tables_dir)
    spec = r.spec
    base = r.output_path("streamed_enrichment", source_tag(repr(spec)))
    stream = fact_stream(spark, r.tables.location(FACT_TABLE), r.fact.schema, FILES_PER_BATCH)
    query = stream_enrich(
        stream, r.dims, spec, f"{base}/out", f"{base}/checkpoint",
        keep=(*_IDS, *PARTITION_COLUMNS), partition_cols=PARTITION_COLUMNS, policy=r.policy,
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/out").select(*_IDS, *PARTITION_COLUMNS, *spec.output_names)


def streamed_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running key profile after every arrived fact file has been counted.

    Running the job again counts only files that arrived since.
    """
    r = Retail(spark, tables_dir)
    base = r.output_path("streamed_key_profile")
    stream = fact_stream(spark, r.tables.location(FACT_TABLE), r.fact.schema, FILES_PER_BATCH)
    query = stream_key_counts(stream, KEY_COLUMNS, f"{base}/counts", f"{base}/checkpoint")
    query.awaitTermination()
    return running_key_profile(spark, f"{base}/counts", KEY_COLUMNS)


def quarterly_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every month of loading, the key profile of the three months that end with it.

    Each month's rows are sketched when they arrive; running the job again reads only
    files that arrived since. Quartiles are off by at most a thousandth of the rows.
    """
    r = Retail(spark, tables_dir)
    base = r.output_path("quarterly_key_profile")
    stream = fact_stream(spark, r.tables.location(FACT_TABLE), r.fact.schema, FILES_PER_BATCH)
    dated = stream.select(F.trunc(F.to_date("loaded_at"), "month").alias("loaded_month"), *KEY_COLUMNS)
    stream_key_sketches(dated, KEY_COLUMNS, ["loaded_month"], f"{base}/sketches", f"{base}/checkpoint").awaitTermination()
    return trailing_key_profile(spark.read.parquet(f"{base}/sketches"), F.col("loaded_month"), TRAILING_MONTHS)


def loaded_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales history after every arrived fact file has been loaded, each receipt line once.

    Running the job again loads only files that arrived since.
    """
    r = Retail(spark, tables_dir)
    base = r.output_path("loaded_sales")
    stream = fact_stream(spark, r.tables.location(FACT_TABLE), r.fact.schema, FILES_PER_BATCH)
    stream_load(stream, _IDS, PARTITION_COLUMNS, f"{base}/history", f"{base}/batches", f"{base}/checkpoint").awaitTermination()
    return spark.read.schema(r.fact.schema).parquet(f"{base}/history").select(*r.fact.columns)


# DuckDB statements returning the same rows, for checking the jobs above.
STREAMED_ENRICHMENT_SQL = enrichment_sql(
    "SELECT * FROM fact_pos_txn", keep="f.txn_id, f.line_no, f.load_year, f.load_month"
)
STREAMED_KEY_PROFILE_SQL = profile_sql(values_sql(KEY_COLUMNS, "SELECT * FROM fact_pos_txn"))
LOADED_SALES_SQL = "SELECT DISTINCT ON (txn_id, line_no) * FROM fact_pos_txn"
