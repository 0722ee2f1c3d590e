import math
import random

from starskew.operators.distribution import density_curve, key_hash_histogram, quantile_histogram


def _brute_q(vals, num, den):
    s = sorted(vals)
    for v in s:
        if den * sum(1 for x in s if x <= v) >= num * len(s):
            return v


def test_quartile_bins_count_every_value_once(spark):
    rng = random.Random(11)
    vals = [float(rng.choice([1, 2, 2, 3, 5, 8, 8, 8, 13])) for _ in range(200)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = sorted(quantile_histogram(df, ["x"]).collect(), key=lambda r: r["bin"])
    present = [v for v in vals if v is not None]
    edges = [min(present), _brute_q(present, 1, 4), _brute_q(present, 1, 2), _brute_q(present, 3, 4), max(present)]
    assert [r["bin"] for r in rows] == [1, 2, 3, 4]
    assert sum(r["row_count"] for r in rows) == len(present)
    for r in rows:
        lo, hi = edges[r["bin"] - 1], edges[r["bin"]]
        want = sum(1 for v in present if lo <= v < hi or (r["bin"] == 4 and v == hi))
        assert (r["lower"], r["upper"], r["row_count"]) == (lo, hi, want)
        if hi == lo:
            assert r["density"] is None
        else:
            assert math.isclose(r["density"], want / (len(present) * (hi - lo)))


def test_key_bins_have_four_rows_even_for_a_constant(spark):
    df = spark.createDataFrame([("same",)] * 7, "k string")
    rows = key_hash_histogram(df, ["k"]).collect()
    assert sorted((r["bin"], r["row_count"]) for r in rows) == [(1, 0), (2, 0), (3, 0), (4, 7)]


def test_density_matches_direct_sum(spark):
    rng = random.Random(2)
    vals = [rng.gauss(50, 10) for _ in range(300)] + [50.0] * 20
    df = spark.createDataFrame([(v,) for v in vals], "amount double")
    rows = {r["point"]: r for r in density_curve(df, "amount", 200).collect()}
    n = len(vals)
    mean = sum(vals) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    h = s * n ** (-0.2)
    lo, hi = min(vals), max(vals)
    for j in (0, 57, 120, 199):
        x = lo + j * (hi - lo) / 199
        want = sum(math.exp(-(((x - v) / h) ** 2) / 2) for v in vals) / (n * h * math.sqrt(2 * math.pi))
        assert math.isclose(rows[j]["x"], x, rel_tol=1e-12)
        assert math.isclose(rows[j]["density"], want, rel_tol=1e-9)
    assert len(rows) == 200


def test_density_far_from_most_values(spark):
    rng = random.Random(5)
    vals = [rng.gauss(0, 1) for _ in range(2000)] + [400.0, 401.5, -90.0]
    df = spark.createDataFrame([(v,) for v in vals], "amount double")
    n, mean = len(vals), sum(vals) / len(vals)
    h = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1)) * n ** (-0.2)
    for r in density_curve(df, "amount", 60).collect():
        want = sum(math.exp(-(((r["x"] - v) / h) ** 2) / 2) for v in vals) / (n * h * math.sqrt(2 * math.pi))
        assert math.isclose(r["density"], want, rel_tol=1e-9, abs_tol=1e-300)


def test_density_edge_cases(spark):
    one = spark.createDataFrame([(3.0,), (3.0,)], "amount double")
    rows = density_curve(one, "amount").collect()
    assert len(rows) == 200 and all(r["density"] is None for r in rows)
    none = spark.createDataFrame([(None,)], "amount double")
    assert density_curve(none, "amount").count() == 0


def test_column_without_values_gets_four_empty_bins(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "x double, y double")
    rows = quantile_histogram(df, ["x", "y"]).where("column_name = 'x'").collect()
    assert sorted(r["bin"] for r in rows) == [1, 2, 3, 4]
    assert all(r["row_count"] == 0 and r["lower"] is None and r["density"] is None for r in rows)


def test_key_bins_match_brute_force(spark):
    from starskew.operators.profile import key_codes

    rng = random.Random(8)
    keys = [rng.choice([None, "s1", "s2", "s3", "x", "y", "z", "MALL_10"]) for _ in range(300)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    codes = [r[0] for r in key_codes(df, ["k"]).collect()]
    e = [min(codes), _brute_q(codes, 1, 4), _brute_q(codes, 1, 2), _brute_q(codes, 3, 4), max(codes)]
    rows = {r["bin"]: r for r in key_hash_histogram(df, ["k"]).collect()}
    for b in range(1, 5):
        want = sum(1 for c in codes if e[b - 1] <= c < e[b] or (b == 4 and c == e[4]))
        assert (rows[b]["lower"], rows[b]["upper"], rows[b]["row_count"]) == (e[b - 1], e[b], want)
    assert sum(r["row_count"] for r in rows.values()) == len(codes)
