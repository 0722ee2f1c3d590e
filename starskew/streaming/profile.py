"""A running key-skew profile over a stream of fact rows.

Each micro-batch is reduced to code counts ``(column_name, value, cnt)`` and
written under its batch id; a replayed batch overwrites its own folder, so the
counts are exact once however often a batch is retried. The profile at any time
is the exact profile of all counts written so far.

Where quartiles may be off by a thousandth of the rows, ``stream_key_sketches``
stores a few sketches for each micro-batch instead of one row for each distinct code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starskew.operators.profile import key_codes, profile_counts, value_counts
from starskew.operators.sketches import sketch_keys


def stream_key_counts(
    stream: DataFrame,
    cols: Sequence[str],
    counts_path: str,
    checkpoint_path: str,
    available_now: bool = True,
):
    """Start a query writing per-batch hash-code counts of ``cols`` to ``counts_path``.

    Returns the ``StreamingQuery``.
    """
    cols = list(cols)
    codes = key_codes(stream, cols)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = value_counts(batch, cols, value_type="long")
        counts.write.mode("overwrite").parquet(f"{counts_path}/batch={batch_id}")

    writer = codes.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_key_sketches(
    stream: DataFrame,
    cols: Sequence[str],
    group_cols: Sequence[str],
    sketches_path: str,
    checkpoint_path: str,
):
    """Start a query that works off the stream and writes per-batch sketches of ``cols`` for each group.

    A replayed batch overwrites its own folder. Returns the ``StreamingQuery``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sketch_keys(batch, cols, group_cols).write.mode("overwrite").parquet(f"{sketches_path}/batch={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    return writer.trigger(availableNow=True).start()


def running_key_profile(spark: SparkSession, counts_path: str, cols: Sequence[str]) -> DataFrame:
    """The key profile of every row counted so far (exact quartiles, skew flag)."""
    counts = spark.read.parquet(counts_path).select("column_name", "value", "cnt")
    return profile_counts(counts, list(cols))
