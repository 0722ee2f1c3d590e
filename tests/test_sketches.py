import datetime
import random

from pyspark.sql import functions as F

from starskew.functions.keys import hash_code
from starskew.operators.profile import profile_keys
from starskew.operators.sketches import RANK_ERROR, merged_key_profile, sketch_keys, trailing_key_profile
from starskew.streaming import fact_stream, stream_key_sketches

JAN, FEB, APR = (datetime.date(2026, m, 1) for m in (1, 2, 4))


def test_merged_sketches_of_few_rows_equal_the_whole_profile(spark):
    rows = [(i % 3, f"k{i % 7}", None if i % 5 else "x") for i in range(200)]
    df = spark.createDataFrame(rows, "part int, k string, constant string")
    merged = merged_key_profile(sketch_keys(df, ["k", "constant"], ["part"]))
    whole = {r["column_name"]: r.asDict() for r in profile_keys(df, ["k", "constant"]).collect()}
    found = {r["column_name"]: r.asDict() for r in merged.collect()}
    assert found.keys() == whole.keys()
    for name, want in whole.items():
        for field, value in want.items():
            got = found[name][field]
            assert abs(got - value) <= 1e-9 * abs(value) if isinstance(value, float) else got == value, (name, field)


def test_quartiles_of_many_keys_stay_within_the_rank_error(spark):
    rng = random.Random(3)
    rows = [(part, f"c{int(rng.paretovariate(0.3)) % 10**9}") for part in range(6) for _ in range(20_000)]
    df = spark.createDataFrame(rows, "part int, k string")
    found = merged_key_profile(sketch_keys(df, ["k"], ["part"])).first()
    codes = df.select(hash_code("k").alias("code"))
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        below, upto = codes.agg(F.count_if(F.col("code") < found[name]), F.count_if(F.col("code") <= found[name])).first()
        assert below / len(rows) - RANK_ERROR <= q <= upto / len(rows) + RANK_ERROR


def test_trailing_profiles_follow_arriving_files(spark, scratch):
    schema = "month date, k string"

    def load(*arriving):
        spark.createDataFrame(arriving, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = fact_stream(spark, f"{scratch}/in", spark.createDataFrame([], schema).schema)
        stream_key_sketches(stream, ["k"], ["month"], f"{scratch}/sketches", f"{scratch}/checkpoint").awaitTermination()
        profile = trailing_key_profile(spark.read.parquet(f"{scratch}/sketches"), F.col("month"), 3)
        return {r["month"]: r["count"] for r in profile.collect()}

    # March has no rows, so it gets no profile; April's still reaches back to February.
    assert load((JAN, "a"), (JAN, None), (FEB, "b"), (APR, "a")) == {JAN: 2, FEB: 3, APR: 2}
    assert load((FEB, "late")) == {JAN: 2, FEB: 4, APR: 3}


def test_no_rows_give_no_profile(spark):
    assert merged_key_profile(sketch_keys(spark.createDataFrame([], "k string"), ["k"])).count() == 0
