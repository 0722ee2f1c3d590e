"""Sets of tables published as complete releases, which readers always see as a whole.

Every table of a release is written to a part of its own. A release exists once one
row of the release log names the parts of all its tables. Readers use one view per
table; each view shows the part that the log gives for the current release. So one
small write switches all tables at once, and withdrawing a release is one more row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starskew.sinks.storage import run_id

# The folder column that tells the parts of a table.
_PART = "release_part"
_LOG = "release long, withdrawn boolean, parts map<string,string>"
_WRITTEN = "source string, name string, part string"


@dataclass(frozen=True)
class Releases:
    """The releases kept in the folder ``path`` and shown as views in ``database``.

    One writer publishes at a time; any number may read.
    """

    spark: SparkSession
    path: str
    database: str

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _add(self, name: str, schema: str, row: tuple) -> None:
        self.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{self.path}/{name}")

    def available(self) -> list[int]:
        """Published releases that were not withdrawn, oldest first: one number for each run."""
        log = self._read("log", _LOG).groupBy("release").agg(F.bool_or("withdrawn").alias("withdrawn"))
        return [row["release"] for row in log.where("NOT withdrawn").sort("release").collect()]

    def publish(self, source: str, tables: Mapping[str, Callable[[], DataFrame]]) -> int:
        """Write all tables, then show them in place of the release before; returns the new number.

        ``source`` names what the tables are made from. If a run for it stopped between
        two tables, those that it finished are used and only the others are made. Until
        all are there, readers keep the old release. The tables of all releases have the
        same names and columns.
        """
        log = self._read("log", _LOG)
        used = log.select(F.explode(F.map_values("parts")).alias("part"))
        left = self._read("written", _WRITTEN).where(F.col("source") == source).join(used, "part", "left_anti")
        parts = {row["name"]: row["part"] for row in left.collect()}
        for name, make in tables.items():
            if name not in parts:
                parts[name] = f"p{run_id()}"
                made = make()
                self._check(name, made)
                made.write.parquet(f"{self.path}/{name}/{_PART}={parts[name]}")
                self._add("written", _WRITTEN, (source, name, parts[name]))
        number = 1 + (log.agg(F.max("release")).first()[0] or 0)
        self._add("log", _LOG, (number, False, {name: parts[name] for name in tables}))
        for name in tables:
            self._show(name)
        return number

    def withdraw(self) -> int | None:
        """Take back the current release, so that readers get the one before; reads no table's rows."""
        numbers = self.available()
        if not numbers:
            return None
        self._add("log", _LOG, (numbers[-1], True, {}))
        return numbers[-1]

    def _check(self, name: str, table: DataFrame) -> None:
        try:
            held = self.spark.read.parquet(f"{self.path}/{name}").drop(_PART)
        except AnalysisException:
            return  # the first release
        if held.columns != table.columns:
            raise ValueError(f"{name} has had the columns {held.columns}, not {table.columns}")

    def _show(self, name: str) -> None:
        """Make the view of a table, unless it is there: it finds the current release by itself."""
        if self.spark.catalog.tableExists(f"{self.database}.{name}"):
            return
        columns = ", ".join(f"`{c}`" for c in self.spark.read.parquet(f"{self.path}/{name}").columns if c != _PART)
        self.spark.sql(f"""
            CREATE VIEW {self.database}.{name} AS SELECT {columns} FROM parquet.`{self.path}/{name}`
            WHERE {_PART} = (SELECT max_by(part, release)
                          FROM (SELECT release, max(parts['{name}']) AS part FROM parquet.`{self.path}/log`
                                GROUP BY release HAVING NOT bool_or(withdrawn)))""")
