"""Every ready-made job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starskew.jobs import enrichment, joins, keys, outputs, partitions, profiling, repairs, reports, sales, streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "enrich-latest-partition": enrichment.enrich_latest_partition,
    "star-join": enrichment.plain_star_join,
    "skew-aware-join": enrichment.skew_aware_enrichment,
    "skew-aware-inner-join": enrichment.skew_aware_inner_enrichment,
    "skew-aware-sentinel-join": enrichment.skew_aware_sentinel_enrichment,
    "sentinel-enrichment": enrichment.sentinel_enrichment,
    "lexical-latest-enrichment": enrichment.lexical_latest_enrichment,
    "enrichment-with-fact-columns": enrichment.enrichment_with_fact_columns,
    "hot-key-lookup": enrichment.hot_key_lookup,
    "lookup-joined-back": enrichment.lookup_joined_back,
    "attributes-of-wide-join": enrichment.attributes_of_wide_join,
    "detected-hot-keys": enrichment.detected_hot_keys,
    "rewrite-differences": enrichment.rewrite_differences,
    "lookup-size": enrichment.lookup_size,
    "saved-enrichment-stages": enrichment.saved_enrichment_stages,
    "store-left-join": joins.store_left_join,
    "store-inner-join": joins.store_inner_join,
    "store-right-join": joins.store_right_join,
    "store-full-join": joins.store_full_join,
    "store-semi-join": joins.store_semi_join,
    "store-anti-join": joins.store_anti_join,
    "promo-sentinel-join": joins.promo_sentinel_join,
    "current-product-join": joins.current_product_join,
    "key-hash-codes": keys.key_hash_codes,
    "rows-with-ids": keys.rows_with_ids,
    "keys-split-and-rejoined": keys.keys_split_and_rejoined,
    "keys-with-missing": keys.keys_with_missing,
    "combined-keys": keys.combined_keys,
    "hot-key-combinations": keys.hot_key_combinations,
    "combined-key-collisions": keys.combined_key_collisions,
    "missing-text-conflicts": keys.missing_text_conflicts,
    "key-frequencies": keys.key_frequencies,
    "monthly-key-drift": keys.monthly_key_drift,
    "top-key-values": keys.top_key_values,
    "enrich-every-partition": outputs.enrich_every_partition,
    "enrich-pending-partitions": outputs.enrich_pending_partitions,
    "growing-key-lookup": outputs.growing_key_lookup,
    "last-release-withdrawn": outputs.last_release_withdrawn,
    "enrich-one-partition": outputs.enrich_one_partition,
    "fact-key-columns": partitions.fact_key_columns,
    "fact-partitions": partitions.fact_partitions,
    "newest-partition": partitions.newest_partition,
    "newest-partition-by-name": partitions.newest_partition_by_name,
    "newest-partition-rows": partitions.newest_partition_rows,
    "rows-per-partition": partitions.rows_per_partition,
    "key-sample": partitions.key_sample,
    "key-size-estimate": partitions.key_size_estimate,
    "key-code-summary": profiling.key_code_summary,
    "measure-summary": profiling.measure_summary,
    "key-quartile-skewness": profiling.key_quartile_skewness,
    "key-skew-flags": profiling.key_skew_flags,
    "skewed-columns": profiling.skewed_columns,
    "exact-key-profile": profiling.exact_key_profile,
    "key-profile": profiling.key_profile,
    "measure-quartile-bins": profiling.measure_quartile_bins,
    "amount-density": profiling.amount_density,
    "key-code-bins": profiling.key_code_bins,
    "skew-flag-against-frequency": profiling.skew_flag_against_frequency,
    "partition-key-profiles": profiling.partition_key_profiles,
    "exported-key-profile": profiling.exported_key_profile,
    "join-spec-check": reports.join_spec_check,
    "join-match-rates": reports.join_match_rates,
    "orphan-keys": reports.orphan_keys,
    "repeated-dimension-keys": reports.repeated_dimension_keys,
    "join-fanout": reports.join_fanout,
    "hot-key-splits": reports.hot_key_splits,
    "partition-fanout": reports.partition_fanout,
    "enrich-as-of-sale": sales.enrich_as_of_sale,
    "monthly-sales": sales.monthly_sales,
    "products-bought-together": sales.products_bought_together,
    "possible-joins": repairs.possible_joins,
    "repaired-fact-keys": repairs.repaired_fact_keys,
    "loaded-sales": streams.loaded_sales,
    "streamed-enrichment": streams.streamed_enrichment,
    "streamed-key-profile": streams.streamed_key_profile,
}
