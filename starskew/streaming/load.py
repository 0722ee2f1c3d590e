"""Loading arriving fact files into a partitioned history, each receipt line once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starskew.functions.keys import keys_match
from starskew.sinks.storage import materialize
from starskew.sources.partitions import any_partition


def stream_load(
    stream: DataFrame,
    ids: Sequence[str],
    part_cols: Sequence[str],
    history_path: str,
    log_path: str,
    checkpoint_path: str,
    available_now: bool = True,
):
    """Start a query adding the rows of ``stream`` to the history at ``history_path``, unless it has them.

    Rows equal in ``ids`` are copies of one row, equal in ``part_cols`` too, however
    late they come. So a batch is compared only with the partitions that it holds
    rows of, and only by ``ids``. A batch that a stopped run left half written adds just what is
    missing when it runs again. ``log_path`` gets one row per batch: batch, arrived
    and added. Returns the ``StreamingQuery``.
    """
    ids, part_cols = list(ids), list(part_cols)

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = materialize(batch)
        new = rows
        # One short row for each partition in the batch.
        partitions = [row.asDict() for row in rows.select(*part_cols).distinct().collect()]
        try:
            held = spark.read.schema(batch.schema).parquet(history_path).where(any_partition(partitions)).select(*ids)
        except AnalysisException:
            held = None  # nothing was loaded yet
        if held is not None:
            held = held.toDF(*[f"_held_{c}" for c in ids])
            new = new.join(held, keys_match([new[c] for c in ids], [held[c] for c in held.columns], "safe"), "left_anti")
        # Copies share their partition and their hash, so one range holds all of them. It also
        # holds few partitions: the same shuffle serves to drop copies and to write the rest.
        place = F.xxhash64(*ids).alias("_place")
        dealt = new.select("*", place).repartitionByRange(*part_cols, "_place")
        new = materialize(dealt.dropDuplicates([*part_cols, "_place", *ids]).drop("_place"))
        counts = spark.createDataFrame([(batch_id, rows.count(), new.count())], "batch long, arrived long, added long")
        counts.coalesce(1).write.mode("ignore").parquet(f"{log_path}/run={batch_id}")
        new.write.mode("append").partitionBy(*part_cols).parquet(history_path)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(add)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
