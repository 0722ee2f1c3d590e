"""Reading facts, dimensions, partitions and samples."""

from starskew.sources.partitions import (
    DEFAULT_PARTITION_NAME,
    PartitionValue,
    latest_partition,
    latest_partition_lexical,
    latest_partition_value,
    list_partitions,
    partition_names,
    partition_predicate,
    scan_latest_partition,
    scan_partition,
)
from starskew.sources.sampling import estimate_size, sample_rows
from starskew.sources.tables import TableSet, read_table, scan_columns

__all__ = [
    "DEFAULT_PARTITION_NAME",
    "PartitionValue",
    "TableSet",
    "estimate_size",
    "latest_partition",
    "latest_partition_lexical",
    "latest_partition_value",
    "list_partitions",
    "partition_names",
    "partition_predicate",
    "read_table",
    "sample_rows",
    "scan_columns",
    "scan_latest_partition",
    "scan_partition",
]
