"""Locating tables by name: a folder of Parquet datasets or the session catalog."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, name: str, folder: str | None = None) -> DataFrame:
    """Read table ``name``.

    With ``folder`` the table is the Parquet dataset ``<folder>/<name>.parquet``
    (a file or a directory, partitioned or not); otherwise ``name`` is looked up
    in the session catalog and may be qualified with a database.
    """
    if folder is None:
        return spark.read.table(name)
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def scan_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep only ``cols``; the Parquet scan then reads only those columns."""
    return df.select(*list(cols))


@dataclass
class TableSet:
    """Named tables resolved lazily, each read at most once per instance.

    ``overrides`` maps names to ready DataFrames (for tests or derived inputs);
    anything else is read from ``folder`` or, without one, the catalog, in
    ``database`` if one is given.
    """

    spark: SparkSession
    folder: str | None = None
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    database: str | None = None
    _cache: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._cache:
            qualified = f"{self.database}.{name}" if self.database and self.folder is None else name
            self._cache[name] = read_table(self.spark, qualified, self.folder)
        return self._cache[name]

    def location(self, name: str) -> str:
        """Where table ``name`` lives, for jobs that must stream or re-read it."""
        if self.folder is None:
            raise ValueError("catalog tables have no folder location")
        return os.path.join(self.folder, f"{name}.parquet")
