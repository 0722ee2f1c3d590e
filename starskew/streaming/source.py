"""Reading fact files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def fact_stream(
    spark: SparkSession, location: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``location``.

    ``location`` is a folder that receives files, or one file, in which case its
    folder is watched for that name only. The schema is fixed up front, so a
    file with other columns fails instead of changing the stream.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, location, schema):
        folder, name = location.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def _is_single_file(spark: SparkSession, location: str, schema: T.StructType) -> bool:
    """Whether ``location`` is one file rather than a folder, on any file system.

    Looks at the path of one row; a folder without rows yet is a folder.
    """
    row = spark.read.schema(schema).parquet(location).select("_metadata.file_path").first()
    return row is not None and row["file_path"].endswith("/" + location.rstrip("/").rsplit("/", 1)[-1])
