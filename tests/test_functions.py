import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starskew.functions import (
    composite_key,
    fill_missing,
    hash_code,
    keys_match,
    order_bucket,
    quartile_skewness,
    skew_flag,
)


def test_hash_code_matches_known_values(spark):
    df = spark.createDataFrame([(None,), ("",), ("a",), ("héllo",)], "s string")
    got = [r[0] for r in df.select(hash_code("s")).collect()]
    assert got == [42, 142593372, 1485273170, 1212979866]


def test_hash_code_widens_before_abs(spark):
    # -1206686999 hashes to -2**31; the absolute value must not overflow.
    df = spark.createDataFrame([(-1206686999,)], "v int")
    assert df.select(hash_code("v")).first()[0] == 2147483648


def test_fill_missing_and_composite_key(spark):
    df = spark.createDataFrame([(None, "b_c"), ("", None), ("MISSING", "x")], "a string, b string")
    rows = df.select(fill_missing("a").alias("a"), composite_key(["a", "b"]).alias("k")).collect()
    assert [(r.a, r.k) for r in rows] == [("MISSING", "MISSING_b_c"), ("", "_MISSING"), ("MISSING", "MISSING_x")]


def test_keys_match_modes(spark):
    df = spark.createDataFrame([(None, None), (None, "MISSING"), ("a", "a"), ("a", "A")], "l string, r string")
    safe = [r[0] for r in df.select(keys_match(["l"], ["r"], "safe")).collect()]
    sentinel = [r[0] for r in df.select(keys_match(["l"], ["r"], "sentinel")).collect()]
    assert safe == [True, False, True, False]
    assert sentinel == [True, True, True, False]


def test_skewness_and_flag_rules(spark):
    rows = [
        (1, 2, 3, 9),  # symmetric: skewness 0, not flagged
        (42, 42, 100, 200),  # skewness 1
        (5, 5, 5, 9),  # flat quartiles with a tail: NULL skewness, flagged
        (5, 5, 5, 5),  # constant: NULL skewness, not flagged
        (None, None, None, None),  # empty column
    ]
    df = spark.createDataFrame(rows, "p25 long, p50 long, p75 long, mx long")
    skew = quartile_skewness(F.col("p25"), F.col("p50"), F.col("p75"))
    out = df.select(skew.alias("s"), skew_flag(skew, F.col("p25"), F.col("p50"), F.col("p75"), F.col("mx")).alias("f"))
    got = [(r.s, r.f) for r in out.collect()]
    assert got == [(0.0, False), (1.0, True), (None, True), (None, False), (None, False)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=True, width=64), min_size=1, max_size=40))
def test_order_bucket_never_decreases(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select("v", order_bucket(F.col("v")).alias("b")).collect()
    pairs = sorted((r.v, r.b) for r in rows)
    for (v1, b1), (v2, b2) in zip(pairs, pairs[1:]):
        assert v1 <= v2 and b1 <= b2, (v1, b1, v2, b2)
    assert all(not math.isnan(r.v) for r in rows)
