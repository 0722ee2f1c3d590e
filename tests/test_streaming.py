from collections import Counter

from starskew.operators.profile import profile_keys
from starskew.plans.enrich import star_join
from starskew.plans.spec import JoinSpec
from starskew.streaming import fact_stream, running_key_profile, stream_enrich, stream_key_counts, stream_load

SPEC = [("fact", "LEFT", "d", "k", "k", "name", "ok = 'Y'", "a", None)]
SPEC_SCHEMA = (
    "base_table string, join_type string, join_table string, join_column_source string, "
    "join_column_target string, final_select_column string, filter_join string, join_alias string, output_name string"
)
FACT_SCHEMA = "id int, k string"


def _write_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, FACT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stream_enrichment_equals_batch_and_survives_restart(spark, scratch):
    src = f"{scratch}/src"
    first = [(1, "a"), (2, None), (3, "zz")]
    second = [(4, "a"), (5, "a")]
    _write_files(spark, src, [first])
    dims = {"d": spark.createDataFrame([("a", "A", "Y"), (None, "N", "Y"), ("a", "A2", "N")], "k string, name string, ok string")}
    spec = JoinSpec.from_dataframe(spark.createDataFrame(SPEC, SPEC_SCHEMA))
    schema = spark.createDataFrame([], FACT_SCHEMA).schema
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    stream_enrich(fact_stream(spark, src, schema, 1), dims, spec, out, ck, keep=["id"]).awaitTermination()
    _write_files(spark, src, [second])
    # The restarted query reads only the new file.
    stream_enrich(fact_stream(spark, src, schema, 1), dims, spec, out, ck, keep=["id"]).awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(out).collect())
    want = Counter(tuple(r) for r in star_join(spark.read.parquet(src), dims, spec, keep=["id"]).collect())
    assert got == want and sum(got.values()) == 5


def test_stream_profile_equals_batch_profile(spark, scratch):
    src = f"{scratch}/src"
    batches = [[(i, f"k{i % 3}") for i in range(10)], [(i, None) for i in range(4)], [(1, "k1")]]
    _write_files(spark, src, batches)
    schema = spark.createDataFrame([], FACT_SCHEMA).schema
    counts, ck = f"{scratch}/counts", f"{scratch}/ck"
    stream_key_counts(fact_stream(spark, src, schema, 1), ["k"], counts, ck).awaitTermination()
    # A rerun with the same checkpoint finds nothing new and double-counts nothing.
    stream_key_counts(fact_stream(spark, src, schema, 1), ["k"], counts, ck).awaitTermination()
    streamed = running_key_profile(spark, counts, ["k"]).first().asDict()
    batch = profile_keys(spark.read.parquet(src), ["k"]).first().asDict()
    assert streamed == batch
    assert streamed["count"] == 15


def test_loaded_history_holds_each_line_once(spark, scratch):
    schema = "t long, l int, note string, y int, m int"
    rows = [(1, 1, "a", 2026, 1), (1, 1, "a", 2026, 1), (1, 2, None, 2026, None), (2, 1, "b", 2026, 2)]

    def load(*arriving):
        spark.createDataFrame(arriving, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = fact_stream(spark, f"{scratch}/in", spark.createDataFrame([], schema).schema)
        stream_load(stream, ["t", "l"], ["y", "m"], f"{scratch}/history", f"{scratch}/log", f"{scratch}/checkpoint").awaitTermination()
        return sorted(map(tuple, spark.read.schema(schema).parquet(f"{scratch}/history").collect()))

    assert load(*rows) == sorted(set(rows))
    late = (3, 1, "late", 2026, 1)
    assert load(*rows, late) == sorted({*rows, late})
    log = spark.read.parquet(f"{scratch}/log").select("batch", "arrived", "added")
    assert sorted(map(tuple, log.collect())) == [(0, 4, 3), (1, 5, 1)]
