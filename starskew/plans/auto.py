"""The automatic enrichment: latest partition, key profile, routed joins."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from starskew.functions.stats import SKEW_THRESHOLD
from starskew.operators.joins import DEFAULT_POLICY, JoinPolicy
from starskew.operators.profile import flagged_names, skew_flags
from starskew.plans.enrich import Dimensions, dimension_sizes, skew_aware_join
from starskew.plans.spec import JoinSpec
from starskew.sources.partitions import latest_partition_value, scan_partition


@dataclass
class EnrichmentRun:
    """What one automatic enrichment decided and produced."""

    spec: JoinSpec
    partition: dict[str, Any] | None
    profile: DataFrame
    hot_keys: list[str]
    result: DataFrame


def resolve_spec(spec: JoinSpec | DataFrame) -> JoinSpec:
    """Validate a specification table (raising on rejected rows) or pass one through."""
    return spec if isinstance(spec, JoinSpec) else JoinSpec.from_dataframe(spec)


def detect_hot_keys(
    part: DataFrame, spec: JoinSpec, threshold: float = SKEW_THRESHOLD
) -> tuple[DataFrame, list[str]]:
    """Profile the specification's fact keys on ``part`` and name the flagged ones.

    Quartiles are exact, so the routing is reproducible. The profile holds
    count, quartiles, max, skewness and flag per key (``profile_keys`` adds the
    mean and deviation). Only the flagged names (at most one short row per key)
    reach the driver.
    """
    profile = skew_flags(part, list(spec.source_columns), threshold)
    return profile, flagged_names(profile)


def auto_enrich(
    fact: DataFrame,
    dims: Dimensions,
    spec: JoinSpec | DataFrame,
    part_cols: Sequence[str],
    keep: Sequence[str] = (),
    policy: JoinPolicy = DEFAULT_POLICY,
    threshold: float = SKEW_THRESHOLD,
    order: str = "typed",
    whole_table: bool = False,
) -> EnrichmentRun:
    """Enrich the newest partition of ``fact`` per ``spec``.

    Steps: validate the specification before touching the fact; resolve the
    latest partition once (``order="lexical"`` picks the greatest partition
    name in text order instead); profile the keys on that partition; route flagged keys
    through the distinct-combination lookup and join the rest directly. Which
    keys are flagged never changes the rows, only the plan.
    """
    spec = resolve_spec(spec)
    # The dimension size probe reads no fact data, so it runs beside the
    # partition lookup and the key profile.
    with ThreadPoolExecutor(max_workers=1) as pool:
        sizes = pool.submit(dimension_sizes, spec, dims, policy)
        value = latest_partition_value(fact, part_cols, order, whole_table) if part_cols else {}
        part = scan_partition(fact, value) if part_cols else fact
        profile, hot = detect_hot_keys(part, spec, threshold)
        small = sizes.result()
    result = skew_aware_join(part, dims, spec, hot, keep, policy, small=small)
    return EnrichmentRun(spec, value, profile, hot, result)
