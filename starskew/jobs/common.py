"""The retail tables and the names every job shares."""

from __future__ import annotations

from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starskew.operators.joins import DEFAULT_POLICY, JoinPolicy
from starskew.plans.spec import JoinSpec
from starskew.sinks.storage import source_tag, work_path
from starskew.sources.partitions import latest_partition_value, scan_partition
from starskew.sources.tables import TableSet

FACT_TABLE = "fact_pos_txn"
SPEC_TABLE = "join_spec"
DIMENSION_TABLES = ("dim_store", "dim_product", "dim_customer", "dim_promo")
PARTITION_COLUMNS = ("load_year", "load_month")
# Fact join keys profiled for skew.
KEY_COLUMNS = ("store_code", "product_code", "customer_code", "promo_code", "channel")
# Numeric measures of a receipt line.
MEASURES = ("qty", "unit_price", "amount")
# Keys routed through the distinct-combination lookup when they are not detected.
HOT_KEYS = ("store_code", "customer_code", "promo_code")


class Retail:
    """The tables of one folder, with the latest partition resolved once."""

    def __init__(self, spark: SparkSession, tables_dir: str, policy: JoinPolicy = DEFAULT_POLICY):
        self.spark = spark
        self.folder = tables_dir
        self.tables = TableSet(spark, tables_dir)
        self.policy = policy

    @classmethod
    def checked(cls, spark: SparkSession, tables_dir: str) -> Retail:
        """The tables after their join specification has passed its checks.

        A rejected specification raises here, before any job reads the fact.
        """
        retail = cls(spark, tables_dir)
        _ = retail.spec
        return retail

    @property
    def fact(self) -> DataFrame:
        return self.tables[FACT_TABLE]

    @property
    def dims(self) -> TableSet:
        return self.tables

    @cached_property
    def spec(self) -> JoinSpec:
        """The validated join specification (raises before any fact data is read)."""
        return JoinSpec.from_dataframe(self.tables[SPEC_TABLE])

    @cached_property
    def latest_value(self) -> dict[str, Any] | None:
        return latest_partition_value(self.fact, PARTITION_COLUMNS, whole_table=True)

    @property
    def latest(self) -> DataFrame:
        return scan_partition(self.fact, self.latest_value)

    def output_path(self, job: str, *more: str) -> str:
        """A folder for ``job``'s output, separate for each input folder."""
        return work_path(self.spark, "jobs", job, source_tag(self.folder), *more)
