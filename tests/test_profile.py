import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starskew.operators import profile
from starskew.operators.profile import (
    exact_quantiles,
    profile_keys,
    summarize,
    summarize_numeric_columns,
    value_counts,
)


def brute_quantile(values, num, den):
    """Smallest value with at least num/den of the values at or below it."""
    s = sorted(values)
    n = len(s)
    for v in s:
        if den * sum(1 for x in s if x <= v) >= num * n:
            return v
    return None


def test_raw_values_summary(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "x long")
    r = summarize(df, ["x"]).first()
    assert (r["count"], r["min"], r["p25"], r["p50"], r["p75"], r["max"]) == (4, 1, 1, 2, 3, 4)
    assert r["mean"] == 2.5
    assert math.isclose(r["stddev"], 1.2909944487358056, rel_tol=1e-12)


def test_no_rows_gives_count_zero_and_nulls(spark):
    empty = spark.createDataFrame([], "k string")
    r = profile_keys(empty, ["k"]).first()
    assert r["column_name"] == "k" and r["count"] == 0
    assert r["mean"] is None and r["p50"] is None and r["iqr_skewness"] is None
    assert r["is_skewed"] is False


def test_constant_column_is_not_flagged(spark):
    df = spark.createDataFrame([("x",)] * 10, "k string")
    r = profile_keys(df, ["k"]).first()
    assert r["iqr_skewness"] is None and r["is_skewed"] is False
    assert r["stddev"] == 0.0


def test_one_row_has_no_deviation(spark):
    r = profile_keys(spark.createDataFrame([("x",)], "k string"), ["k"]).first()
    assert r["count"] == 1 and r["stddev"] is None


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.one_of(st.integers(-5, 5), st.floats(-1e6, 1e6, allow_nan=False), st.none()),
        min_size=0,
        max_size=60,
    )
)
def test_exact_quantiles_match_brute_force(spark, values):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    counts = value_counts(df, ["x"], value_type="double", drop_nulls=True)
    got = exact_quantiles(counts, ["column_name"]).collect()
    present = [float(v) for v in values if v is not None]
    if not present:
        assert got == []
        return
    row = got[0]
    assert row["p25"] == brute_quantile(present, 1, 4)
    assert row["p50"] == brute_quantile(present, 1, 2)
    assert row["p75"] == brute_quantile(present, 3, 4)


def test_quantiles_per_group_with_null_group(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 100))) for g in (None, 1, 2) for _ in range(50)]
    df = spark.createDataFrame(rows, "g int, x double")
    out = summarize(df, ["x"], group_cols=["g"], value_type="double").collect()
    assert len(out) == 3
    for r in out:
        vals = [x for g, x in rows if g == r["g"]]
        assert r["count"] == 50
        assert r["p50"] == brute_quantile(vals, 1, 2)
        assert math.isclose(r["mean"], sum(vals) / 50, rel_tol=1e-12)


def test_numeric_summary_ignores_nulls(spark):
    df = spark.createDataFrame([(1, None), (None, 2.0), (3, 4.0)], "a int, b double")
    got = {r["column_name"]: r for r in summarize_numeric_columns(df, ["a", "b"]).collect()}
    assert got["a"]["count"] == 2 and got["a"]["max"] == 3.0
    assert got["b"]["count"] == 2 and got["b"]["p25"] == 2.0


def test_exact_and_approximate_agree_on_small_data(spark):
    rng = random.Random(5)
    df = spark.createDataFrame([(f"k{rng.randint(0, 40)}",) for _ in range(500)], "k string")
    exact = profile_keys(df, ["k"]).first()
    approx = profile_keys(df, ["k"], method="approx").first()
    for c in ("count", "min", "max", "p25", "p50", "p75"):
        assert exact[c] == approx[c], c


def test_profile_skips_nothing_but_the_requested_columns(spark):
    df = spark.createDataFrame([("a", "b", 1)], "x string, y string, row_id long")
    names = sorted(r["column_name"] for r in profile_keys(df, ["x", "y"]).collect())
    assert names == ["x", "y"]


def test_skew_flags_agree_with_full_profile(spark):
    from starskew.operators.profile import skew_flags

    rng = random.Random(9)
    df = spark.createDataFrame(
        [(rng.choice(["a", "b", None, "c"]), rng.choice(["x"] * 5 + ["y"])) for _ in range(300)], "k1 string, k2 string"
    )
    cols = ["column_name", "count", "p25", "p50", "p75", "max", "iqr_skewness", "is_skewed"]
    full = {r["column_name"]: tuple(r[c] for c in cols) for r in profile_keys(df, ["k1", "k2"]).collect()}
    light = {r["column_name"]: tuple(r[c] for c in cols) for r in skew_flags(df, ["k1", "k2"]).collect()}
    assert full == light
    empty = skew_flags(spark.createDataFrame([], "k string"), ["k"]).first()
    assert (empty["count"], empty["is_skewed"]) == (0, False)


def test_quantiles_of_many_values_in_one_bucket(spark, monkeypatch):
    monkeypatch.setattr(profile, "PIECE_VALUES", 40)
    monkeypatch.setattr(profile, "PIECE_PARTS", 8)
    pieces, narrowed = [], profile.narrowed

    def watched(fine, keys):
        fine = narrowed(fine, keys)
        pieces.extend(row["count"] for row in fine.groupBy(*keys, "__qi").count().collect())
        return fine

    monkeypatch.setattr(profile, "narrowed", watched)
    # All within one bucket of the first cut; most lie close together, and one value repeats often.
    values = [10**9 + i for i in range(900)] + [10**9 + 2**i for i in range(10, 20)] + [10**9 + 5] * 300
    rows = [("g", v) for v in values] + [(None, v) for v in values[:7]]
    counts = spark.createDataFrame(rows, "g string, value long").groupBy("g", "value").agg(F.count("*").alias("cnt"))
    found = {r["g"]: (r["p25"], r["p50"], r["p75"]) for r in profile.exact_quantiles(counts, ["g"]).collect()}
    exact = lambda own: tuple(sorted(own)[-(-len(own) * q // 4) - 1] for q in (1, 2, 3))
    assert found == {"g": exact(values), None: exact(values[:7])}
    assert max(pieces) <= 40
