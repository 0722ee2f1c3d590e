"""Enriching fact rows as their files arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starskew.operators.joins import DEFAULT_POLICY, JoinPolicy
from starskew.plans.enrich import Dimensions, star_join
from starskew.plans.spec import JoinSpec


def stream_enrich(
    stream: DataFrame,
    dims: Dimensions,
    spec: JoinSpec,
    output_path: str,
    checkpoint_path: str,
    keep: Sequence[str] = (),
    partition_cols: Sequence[str] = (),
    policy: JoinPolicy = DEFAULT_POLICY,
    available_now: bool = True,
):
    """Start a query appending the enriched rows of ``stream`` to ``output_path``.

    Dimensions are static tables joined to each micro-batch (broadcast when
    their size is proven small). The Parquet file sink records every committed
    batch in its log and the checkpoint records the files consumed, so a
    restarted query resumes without losing or repeating rows; readers of
    ``output_path`` see committed files only. With ``available_now`` the query
    processes what has arrived and stops. Returns the ``StreamingQuery``.
    """
    enriched = star_join(stream, dims, spec, keep=list(keep), policy=policy)
    writer = (
        enriched.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(output_path)
