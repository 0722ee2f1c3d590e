"""Partitions of a fact table: listing them, choosing the latest, reading one.

A partition is one combination of values of the partition columns. Folder names
tell them for a table kept in partition folders, and ``SHOW PARTITIONS`` for a
catalog table, so no file is opened. Other tables are asked for their values.

Only the chosen partition's values ever reach the driver: one small row. The
fact is then filtered with literal predicates, which Spark turns into partition
pruning or Parquet row-group skipping.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Hive's directory name for a NULL partition value.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

PartitionValue = dict[str, Any]

ORDERS = ("typed", "lexical")


def list_partitions(df: DataFrame, part_cols: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``part_cols``, values typed, NULL kept."""
    return df.select(*part_cols).distinct()


def _typed(names: DataFrame, part_cols: Sequence[str], table: DataFrame) -> DataFrame:
    """Partition values from one text column of names such as ``m=9/r=b%3Ac``, typed as in ``table``.

    Values are URL-decoded (a literal ``+`` is protected first), and the default
    partition name becomes NULL.
    """
    kv = F.str_to_map(F.col(names.columns[0]), F.lit("/"), F.lit("="))
    cols = []
    for c in part_cols:
        raw = kv[F.lit(c)]
        decoded = F.url_decode(F.regexp_replace(raw, r"\+", "%2B"))
        value = F.when(raw == F.lit(DEFAULT_PARTITION_NAME), F.lit(None)).otherwise(decoded)
        cols.append(value.cast(table.schema[c].dataType).alias(c))
    return names.select(*cols)


def list_catalog_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Typed partition values of a partitioned catalog table, from ``SHOW PARTITIONS`` only."""
    part_cols = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    if not part_cols:
        raise ValueError(f"{table} is not partitioned")
    return _typed(spark.sql(f"SHOW PARTITIONS {table}"), part_cols, spark.table(table))


def list_folder_partitions(table: DataFrame, part_cols: Sequence[str]) -> DataFrame | None:
    """Typed partition values of a table kept in folders such as ``m=9/r=a``, from their names only.

    ``table`` must be a whole table as it was read, since names know nothing of
    filters. A folder whose files hold no rows counts. ``None`` if the files do not
    all lie in folders of ``part_cols``, or there are none.
    """
    found = set()
    for file in table.inputFiles():
        folders = unquote(file).split("/")[-1 - len(part_cols) : -1]
        if [name.partition("=")[0] for name in folders] != list(part_cols):
            return None
        found.add("/".join(folders))
    if not found:
        return None
    names = table.sparkSession.createDataFrame([(name,) for name in sorted(found)], "partition string")
    return _typed(names, part_cols, table)


def stored_partitions(table: DataFrame, part_cols: Sequence[str]) -> DataFrame:
    """The partitions of a whole table: from folder names if it has such, else from its rows."""
    named = list_folder_partitions(table, part_cols)
    return list_partitions(table, part_cols) if named is None else named


# Characters Hive writes as %XX in partition directory names, besides the
# control characters 0x01-0x1F and 0x7F; '%' itself is escaped first.
_ESCAPED = ['"', "#", "'", "*", "/", ":", "=", "?", "\\", "{", "[", "]", "^"]


def _escape(text: Column) -> Column:
    out = F.regexp_replace(text, "%", "%25")
    for ch in _ESCAPED + [chr(i) for i in range(1, 32)] + [chr(127)]:
        out = F.replace(out, F.lit(ch), F.lit(f"%{ord(ch):02X}"))
    return out


def partition_names(parts: DataFrame, part_cols: Sequence[str]) -> Column:
    """The Hive-style name ``k1=v1/k2=v2`` of each partition row.

    Values are written as text with Hive's escapes, and NULL as the default
    partition name, so the names sort as ``SHOW PARTITIONS`` lists them.
    """
    pieces = [
        F.concat(
            F.lit(f"{c}="),
            F.coalesce(_escape(F.col(c).cast("string")), F.lit(DEFAULT_PARTITION_NAME)),
        )
        for c in part_cols
    ]
    return F.concat_ws("/", *pieces)


def latest_partition(parts: DataFrame, part_cols: Sequence[str]) -> DataFrame:
    """The greatest partition by typed values, compared column by column.

    Numbers compare as numbers (month 12 after month 9) and NULL is lower than
    any value of the same column. One row, or none when ``parts`` is empty.
    """
    best = parts.agg(F.max(F.struct(*part_cols)).alias("p"))
    return best.where(F.col("p").isNotNull()).select(*[F.col(f"p.{c}").alias(c) for c in part_cols])


def latest_partition_lexical(parts: DataFrame, part_cols: Sequence[str]) -> DataFrame:
    """The partition whose Hive-style name is greatest in byte order.

    So month 9 beats month 12, and a NULL partition, named with the default
    partition name, beats the numbered months of its year. Returns the partition
    values and ``partition_name``; one row, or none for an empty table.
    """
    named = parts.select(*part_cols).withColumn("partition_name", partition_names(parts, part_cols))
    best = named.agg(F.max(F.struct("partition_name", *part_cols)).alias("p"))
    return best.where(F.col("p").isNotNull()).select(
        *[F.col(f"p.{c}").alias(c) for c in part_cols], F.col("p.partition_name").alias("partition_name")
    )


def scan_latest_catalog_partition(spark: SparkSession, table: str) -> DataFrame:
    """Rows of a catalog table's newest partition, found from the catalog's partition list.

    No fact data is read to find it. A table without partition columns is read
    whole, and one without partitions gives no rows.
    """
    rows = spark.read.table(table)
    part_cols = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    if not part_cols:
        return rows
    newest = latest_partition(list_catalog_partitions(spark, table), part_cols).first()
    return scan_partition(rows, None if newest is None else newest.asDict())


def latest_partition_value(
    df: DataFrame, part_cols: Sequence[str], order: str = "typed", whole_table: bool = False
) -> PartitionValue | None:
    """Resolve the latest partition of ``df`` once and return its values.

    This is the only point where data reaches the driver: one row of partition
    values. ``None`` means the table has no rows. ``whole_table`` says that ``df`` is a
    table as it was read; if it is kept in partition folders, their names tell the
    latest one, and only files of that partition are opened.
    """
    if order not in ORDERS:
        raise ValueError(f"order must be one of {ORDERS}, not {order!r}")
    pick = latest_partition if order == "typed" else latest_partition_lexical
    named = list_folder_partitions(df, part_cols) if whole_table else None
    while named is not None:
        row = pick(named, part_cols).first()
        if row is None:
            return None
        value = {c: row[c] for c in part_cols}
        if not scan_partition(df, value).isEmpty():
            return value
        named = named.where(~F.coalesce(partition_predicate(value), F.lit(False)))
    # The greatest typed value needs no distinct first: one partial aggregate.
    row = pick(df.select(*part_cols) if order == "typed" else list_partitions(df, part_cols), part_cols).first()
    return None if row is None else {c: row[c] for c in part_cols}


def partition_predicate(value: Mapping[str, Any]) -> Column:
    """Literal predicate selecting one partition; a NULL value matches NULL only."""
    cond = F.lit(True)
    for c, v in value.items():
        cond = cond & (F.col(c).isNull() if v is None else (F.col(c) == F.lit(v)))
    return cond


def any_partition(values: Sequence[Mapping[str, Any]]) -> Column:
    """Literal predicate selecting several partitions."""
    return reduce(Column.__or__, map(partition_predicate, values), F.lit(False))


def scan_partition(df: DataFrame, value: Mapping[str, Any] | None) -> DataFrame:
    """Rows of one partition, every column as stored; no rows for ``None``."""
    if value is None:
        return df.where(F.lit(False))
    return df.where(partition_predicate(value))


def scan_latest_partition(
    df: DataFrame, part_cols: Sequence[str], order: str = "typed"
) -> DataFrame:
    """Rows of the latest partition only (typed order by default).

    A table with no partition columns is read whole.
    """
    if not part_cols:
        return df
    return scan_partition(df, latest_partition_value(df, part_cols, order))
