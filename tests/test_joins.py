"""Joins on nullable keys, under every execution shape the policy can pick."""

from collections import Counter

import pytest

from starskew.operators.joins import JoinPolicy, keyed_join, proven_small, spark_join_type

FACT = [
    (1, "a_b", "c"),
    (2, "a", "b_c"),
    (3, None, "c"),
    (4, "MISSING", "c"),
    (5, "zz", "c"),
    (6, "dup", "c"),
    (7, "off", "nope"),
]
D1 = [("a_b", "AB", "Y"), ("a", "A", "Y"), (None, "UNKNOWN", "Y"), ("dup", "D1", "Y"), ("dup", "D2", "Y"), ("off", "OFF", "N")]

BROADCAST = JoinPolicy()
# Never broadcast, and treat every key as hot so each is split into salt buckets.
SALTED = JoinPolicy(broadcast_max_rows=0, hot_key_rows=1)
PLAIN = JoinPolicy(broadcast_max_rows=0, salting=False)
POLICIES = [BROADCAST, SALTED, PLAIN]


def _frames(spark):
    fact = spark.createDataFrame(FACT, "id int, k1 string, k2 string")
    d1 = spark.createDataFrame(D1, "dk string, name1 string, active string")
    return fact, d1


def _ids(rows):
    return Counter(r["id"] for r in rows)


@pytest.mark.parametrize("policy", POLICIES, ids=["broadcast", "salted", "plain"])
def test_left_join_with_filter_keeps_every_fact_row(spark, policy):
    fact, d1 = _frames(spark)
    eligible = d1.where("active = 'Y'")
    out = keyed_join(fact, eligible, ["k1"], ["dk"], "left", policy).collect()
    got = Counter((r["id"], r["name1"]) for r in out)
    assert got == Counter(
        {(1, "AB"): 1, (2, "A"): 1, (3, "UNKNOWN"): 1, (4, None): 1, (5, None): 1, (6, "D1"): 1, (6, "D2"): 1, (7, None): 1}
    )


@pytest.mark.parametrize("policy", POLICIES, ids=["broadcast", "salted", "plain"])
def test_join_types(spark, policy):
    fact, d1 = _frames(spark)
    e = d1.where("active = 'Y'")
    assert _ids(keyed_join(fact, e, ["k1"], ["dk"], "inner", policy).collect()) == Counter([1, 2, 3, 6, 6])
    assert _ids(keyed_join(fact, e, ["k1"], ["dk"], "left_semi", policy).collect()) == Counter([1, 2, 3, 6])
    assert _ids(keyed_join(fact, e, ["k1"], ["dk"], "left_anti", policy).collect()) == Counter([4, 5, 7])


@pytest.mark.parametrize("policy", POLICIES, ids=["broadcast", "salted", "plain"])
def test_right_and_full_keep_unmatched_dimension_rows(spark, policy):
    fact, d1 = _frames(spark)
    flagged = d1.selectExpr("dk", "name1", "coalesce(active = 'Y', false) AS ok")
    right = keyed_join(fact, flagged, ["k1"], ["dk"], "right", policy, right_condition="ok").collect()
    assert Counter((r["id"], r["name1"]) for r in right if r["id"] is None) == Counter({(None, "OFF"): 1})
    assert len(right) == 6
    full = keyed_join(fact, flagged, ["k1"], ["dk"], "full", policy, right_condition="ok").collect()
    assert len(full) == 9


@pytest.mark.parametrize("policy", POLICIES, ids=["broadcast", "salted", "plain"])
def test_sentinel_mode_meets_missing_text(spark, policy):
    fact, d1 = _frames(spark)
    e = d1.where("active = 'Y'")
    out = keyed_join(fact, e, ["k1"], ["dk"], "left", policy.with_null_match("sentinel")).collect()
    names = {r["id"]: r["name1"] for r in out if r["id"] in (3, 4)}
    assert names == {3: "UNKNOWN", 4: "UNKNOWN"}


def test_multi_column_keys_never_merge_through_text(spark):
    fact = spark.createDataFrame([(1, "a_b", "c"), (2, "a", "b_c")], "id int, x string, y string")
    dim = spark.createDataFrame([("a_b", "c", "first")], "dx string, dy string, v string")
    out = keyed_join(fact, dim, ["x", "y"], ["dx", "dy"], "left", SALTED).collect()
    assert {r["id"]: r["v"] for r in out} == {1: "first", 2: None}


def test_proven_small_checks_rows_and_bytes(spark):
    df = spark.range(100).selectExpr("cast(id as string) as s")
    assert proven_small(df, 100, 10_000)
    assert not proven_small(df, 99, 10_000)
    assert not proven_small(df, 100, 50)
    assert not proven_small(df, 0, 10_000)


def test_join_type_names():
    assert spark_join_type(" Left  Outer ") == "left"
    assert spark_join_type("LEFT ANTI") == "left_anti"
    assert spark_join_type("semi") == "left_semi"
    with pytest.raises(ValueError):
        spark_join_type("cross")


def test_salted_plan_splits_hot_keys(spark, capsys):
    fact = spark.createDataFrame([("hot",)] * 50 + [("cold",)], "k string")
    dim = spark.createDataFrame([("hot", 1), ("cold", 2)], "dk string, v int")
    out = keyed_join(fact, dim, ["k"], ["dk"], "left", JoinPolicy(broadcast_max_rows=0, hot_key_rows=10))
    assert out.count() == 51
    capsys.readouterr()
    out.explain()
    plan = capsys.readouterr().out
    assert "__lsalt" in plan and "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_hot_key_counts_one_pass_per_key_set(spark):
    from starskew.operators.joins import hot_key_counts

    rows = [("a", "x")] * 5 + [(None, "x")] * 3 + [("MISSING", "y")] * 2 + [("b", None)]
    df = spark.createDataFrame(rows, "k1 string, k2 string")
    safe, both, again = hot_key_counts(df, [["k1"], ["k1", "k2"], ["k1"]], JoinPolicy(hot_key_rows=2))
    assert sorted((r["k1"] or "", r["__rows"]) for r in safe.collect()) == [("", 3), ("a", 5)]
    assert sorted((r["k1"] or "", r["k2"], r["__rows"]) for r in both.collect()) == [("", "x", 3), ("a", "x", 5)]
    assert again.count() == 2
    (sentinel,) = hot_key_counts(df, [["k1"]], JoinPolicy(hot_key_rows=2, null_match="sentinel"))
    assert sorted((r["k1"], r["__rows"]) for r in sentinel.collect()) == [("MISSING", 5), ("a", 5)]


def test_sentinel_salting_never_duplicates_rows(spark):
    fact = spark.createDataFrame([(i, None if i % 2 else "MISSING") for i in range(40)], "id int, k string")
    dim = spark.createDataFrame([(None, "n"), ("z", "zz")], "dk string, v string")
    policy = JoinPolicy(broadcast_max_rows=0, hot_key_rows=3, null_match="sentinel")
    out = keyed_join(fact, dim, ["k"], ["dk"], "left", policy).collect()
    assert len(out) == 40 and all(r["v"] == "n" for r in out)


def test_outer_joins_equal_spark_native_on_random_keys(spark):
    import random

    from starskew.functions.keys import keys_match

    rng = random.Random(21)
    pool = [None, "a", "b", "MISSING", ""]
    fact = spark.createDataFrame([(i, rng.choice(pool)) for i in range(60)], "id int, k string")
    dim = spark.createDataFrame(
        [(rng.choice(pool + ["zz"]), f"v{i}", rng.choice([True, False, None])) for i in range(12)],
        "dk string, v string, ok boolean",
    ).selectExpr("dk", "v", "coalesce(ok, false) AS ok")
    for how in ("right", "full"):
        native = fact.join(dim, keys_match([fact["k"]], [dim["dk"]]) & dim["ok"], how)
        for policy in POLICIES:
            ours = keyed_join(fact, dim, ["k"], ["dk"], how, policy, right_condition="ok")
            assert Counter(map(tuple, ours.collect())) == Counter(map(tuple, native.collect())), (how, policy)


def test_equal_rows_of_a_hot_key_spread_over_all_buckets(spark):
    from pyspark.sql import functions as F

    from starskew.operators.joins import ROW_PLACE, with_row_place

    placed = with_row_place(spark.range(4000).select(F.lit("hot").alias("k")))
    sizes = [r["count"] for r in placed.groupBy(F.pmod(ROW_PLACE, F.lit(8))).count().collect()]
    assert len(sizes) == 8 and min(sizes) > 350 and max(sizes) < 650


def test_thousands_of_hot_keys_join_like_spark(spark):
    fact = spark.range(9000).selectExpr("id % 3000 AS k")
    dim = spark.range(0, 3500, 2).selectExpr("id AS dk", "id * 2 AS v")
    ours = keyed_join(fact, dim, ["k"], ["dk"], "left", JoinPolicy(broadcast_max_rows=0, hot_key_rows=2))
    native = fact.join(dim, fact["k"] == dim["dk"], "left")
    assert ours.columns == native.columns
    assert Counter(map(tuple, ours.collect())) == Counter(map(tuple, native.collect()))


@pytest.mark.parametrize("null_match", ["safe", "sentinel"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_rows_of_hot_keys_are_not_shuffled_when_stored(spark, scratch, capsys, how, null_match):
    from starskew.functions.keys import keys_match

    keys = [None] * 40 + ["hot"] * 30 + ["MISSING"] * 3 + ["a", "b", "b", "zz"]
    spark.createDataFrame(list(enumerate(keys)), "id int, k string").write.parquet(f"{scratch}/fact")
    fact = spark.read.parquet(f"{scratch}/fact")
    dim = spark.createDataFrame([(None, 0), ("hot", 1), ("hot", 2), *[(c, 3) for c in "abcdefgh"]], "dk string, v int")
    policy = JoinPolicy(broadcast_max_rows=5, hot_key_rows=10, null_match=null_match)
    ours = keyed_join(fact, dim, ["k"], ["dk"], how, policy, left_stored=True)
    native = fact.join(dim, keys_match([fact["k"]], [dim["dk"]], null_match), how)
    assert ours.columns == native.columns
    assert Counter(map(tuple, ours.collect())) == Counter(map(tuple, native.collect()))
    capsys.readouterr()
    ours.explain()
    plan = capsys.readouterr().out
    # The hot keys' rows are taken out before the shuffle, so no salt has to spread them.
    assert "LeftAnti, BuildRight" in plan and "Union" in plan and "__lsalt" not in plan


def test_stored_rows_join_alike_with_no_hot_key_or_too_many_dimension_rows_of_one(spark, scratch):
    spark.createDataFrame([(i, "h" if i % 2 else f"c{i}") for i in range(40)], "id int, k string").write.parquet(f"{scratch}/fact")
    fact = spark.read.parquet(f"{scratch}/fact")
    dim = spark.createDataFrame([("h", i) for i in range(9)] + [("c2", 0)], "dk string, v int")
    native = Counter(map(tuple, fact.join(dim, fact["k"] == dim["dk"], "left").collect()))
    for hot_key_rows in (10, 100):
        policy = JoinPolicy(broadcast_max_rows=5, hot_key_rows=hot_key_rows)
        ours = keyed_join(fact, dim, ["k"], ["dk"], "left", policy, left_stored=True)
        assert Counter(map(tuple, ours.collect())) == native
