from collections import Counter

from starskew.operators.keys import composite_key, distinct_keys, fill_null_keys, hash_encode, split_and_rejoin, with_row_id
from starskew.operators.reports import (
    composite_key_collisions,
    hot_key_values,
    key_value_counts,
    multiset_difference,
    partition_row_counts,
    sentinel_value_conflicts,
)

# Made-up store and promo codes, including a collision the underscore-joined key allows.
ROWS = [
    ("MALL", "10_OFF"),
    ("MALL_10", "OFF"),
    ("MALL", "10_OFF"),
    (None, "MISSING"),
    (None, None),
    ("s1", None),
    ("s1", None),
    ("S1 ", "x"),
]


def _df(spark):
    return spark.createDataFrame(ROWS, "store string, promo string")


def test_value_counts_and_shares(spark):
    rows = key_value_counts(_df(spark), ["store", "promo"]).collect()
    got = {(r["column_name"], r["key_value"]): (r["row_count"], r["share"]) for r in rows}
    assert got[("store", None)] == (2, 2 / 8)
    assert got[("store", "s1")] == (2, 2 / 8)
    assert got[("store", "S1 ")] == (1, 1 / 8)
    assert sum(c for (col, _), (c, _) in got.items() if col == "promo") == 8


def test_top_values_break_ties_by_value_null_first(spark):
    rows = hot_key_values(_df(spark), ["store"], 3).collect()
    assert [(r["rank"], r["key_value"], r["row_count"]) for r in rows] == [(1, None, 2), (2, "MALL", 2), (3, "s1", 2)]


def test_top_values_over_many_values(spark):
    data = [(f"v{i % 500}",) for i in range(5000)] + [("hot",)] * 40
    rows = hot_key_values(spark.createDataFrame(data, "k string"), ["k"], 3).collect()
    assert [r["key_value"] for r in rows] == ["hot", "v0", "v1"]


def test_collisions_and_sentinel_conflicts(spark):
    coll = composite_key_collisions(_df(spark), ["store", "promo"]).collect()
    assert sorted(tuple(r) for r in coll) == [("MALL_10_OFF", "MALL", "10_OFF"), ("MALL_10_OFF", "MALL_10", "OFF")]
    conf = {r["column_name"]: r for r in sentinel_value_conflicts(_df(spark), ["store", "promo"]).collect()}
    assert (conf["promo"]["null_rows"], conf["promo"]["missing_text_rows"], conf["promo"]["conflict"]) == (3, 1, True)
    assert conf["store"]["conflict"] is False


def test_key_transforms(spark):
    df = _df(spark)
    filled = fill_null_keys(df, ["store", "promo"]).collect()
    assert all(r["store"] is not None and r["promo"] is not None for r in filled)
    keyed = composite_key(df, ["store", "promo"]).collect()
    assert keyed[0]["concated"] == "MALL_10_OFF" and keyed[4]["concated"] == "MISSING_MISSING"
    assert keyed[4]["store"] is None
    codes = hash_encode(df, ["store"]).collect()
    assert codes[4]["store_hash"] == 42
    assert distinct_keys(df, ["store", "promo"]).count() == 6


def test_row_ids_are_unique_and_rejoin_exactly(spark):
    df = spark.createDataFrame(ROWS * 50, "store string, promo string").repartition(3)
    ided = with_row_id(df)
    assert ided.select("row_id").distinct().count() == len(ROWS) * 50
    back = split_and_rejoin(df, [("store",), ("promo",)])
    assert Counter((r["store"], r["promo"]) for r in back.collect()) == Counter(ROWS * 50)


def test_multiset_difference(spark):
    a = spark.createDataFrame([("x", None), ("x", None), ("y", 1.0)], "s string, d double")
    b = spark.createDataFrame([("x", None), ("y", 1.0), ("z", 2.0)], "s string, d double")
    rows = multiset_difference(a, b, ["s", "d"], "l", "r").collect()
    assert sorted((r["s"], r["l"], r["r"]) for r in rows) == [("x", 2, 1), ("z", 0, 1)]
    assert multiset_difference(a, a, ["s", "d"], "l", "r").count() == 0


def test_partition_row_counts_keep_null_partition(spark):
    df = spark.createDataFrame([(2026, None), (2026, None), (2026, 1)], "y int, m int")
    assert sorted((r["m"] or 0, r["row_count"]) for r in partition_row_counts(df, ["y", "m"]).collect()) == [(0, 2), (1, 1)]


def test_hot_key_split_plan_counts_and_buckets(spark):
    from starskew.operators.joins import JoinPolicy
    from starskew.plans.reports import hot_key_split_plan
    from starskew.plans.spec import JoinSpec

    schema = (
        "base_table string, join_type string, join_table string, join_column_source string, "
        "join_column_target string, final_select_column string, filter_join string, join_alias string, output_name string"
    )
    spec = JoinSpec.from_dataframe(
        spark.createDataFrame(
            [("f", "LEFT", "d", "store", "k", "n", None, "a", None), ("f", "LEFT", "d", "store", "k", "m", None, "b", None)],
            schema,
        )
    )
    rows = [(None,)] * 25 + [("s1",)] * 9 + [("s2",)] * 3
    out = hot_key_split_plan(spark.createDataFrame(rows, "store string"), spec, JoinPolicy(hot_key_rows=4))
    got = sorted((r["join_alias"], r["key_value"] or "", r["row_count"], r["salt_buckets"]) for r in out.collect())
    assert got == [("a", "", 25, 7), ("a", "s1", 9, 3), ("b", "", 25, 7), ("b", "s1", 9, 3)]


def test_top_values_match_brute_force_on_random_keys(spark):
    import random

    rng = random.Random(17)
    pool = [None, "", "a", "A", "a ", "b", "MISSING", "é"]
    data = [(rng.choice(pool), rng.choice(pool)) for _ in range(400)]
    df = spark.createDataFrame(data, "x string, y string")
    got = {(r["column_name"], r["rank"]): (r["key_value"], r["row_count"]) for r in hot_key_values(df, ["x", "y"], 3).collect()}
    for i, col in enumerate(["x", "y"]):
        counts = Counter(row[i] for row in data)
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is not None, (kv[0] or "").encode()))
        for rank, (value, n) in enumerate(ranked[:3], start=1):
            assert got[(col, rank)] == (value, n)
