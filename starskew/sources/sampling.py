"""Repeatable row samples and the size estimate built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GIB = 1024**3


def _check_fraction(fraction: float) -> None:
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must satisfy 0 < fraction <= 1, got {fraction}")


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement.

    Each row is kept with probability ``fraction``, by a seeded hash of its file
    and position. The same files, fraction and seed give the same rows, however
    Spark splits the files. Rows that come from no file are drawn by Spark's own
    sampling, which repeats only for equal partitions.
    """
    _check_fraction(fraction)
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_path", "_metadata.row_index"), F.lit(1 << 53))
    try:
        return df.where(drawn < F.lit(round(fraction * (1 << 53))))
    except AnalysisException:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def row_bytes(cols: Sequence[str]) -> F.Column:
    """UTF-8 byte length of the row's values as text, NULL counting zero."""
    total = F.lit(0).cast("long")
    for c in cols:
        total = total + F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)).cast("long")
    return total


def estimate_size(
    df: DataFrame, cols: Sequence[str], fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Estimate the GiB held by ``cols`` from a sample.

    One row: ``sampled_rows``, ``sampled_bytes`` (value bytes of the sampled rows)
    and ``estimated_gib = sampled_bytes / fraction / 1024**3``. Measured on value
    bytes, not on a printed row, so column names do not inflate it.
    """
    _check_fraction(fraction)
    sample = sample_rows(df.select(*cols), fraction, seed)
    agg = sample.agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        F.coalesce(F.sum(row_bytes(cols)), F.lit(0)).cast("long").alias("sampled_bytes"),
    )
    return agg.withColumn(
        "estimated_gib", F.col("sampled_bytes").cast("double") / F.lit(float(fraction)) / F.lit(float(GIB))
    )
