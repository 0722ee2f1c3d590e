"""The skew-aware rewrite returns the plain star join's rows for any hot keys."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starskew.operators.joins import JoinPolicy
from starskew.plans.auto import auto_enrich
from starskew.plans.enrich import build_key_lookup, join_back, lookup_keys, skew_aware_join, star_join
from starskew.plans.spec import JoinSpec, SpecError, validate_join_spec

SPEC_SCHEMA = (
    "base_table string, join_type string, join_table string, join_column_source string, "
    "join_column_target string, final_select_column string, filter_join string, join_alias string, output_name string"
)
SPEC_ROWS = [
    ("fact", "LEFT", "d1", "k1", "k", "name1", "active = 'Y'", "a", None),
    (" fact", " left ", "d1 ", "k1", "k", "active", "  active = 'Y' ", "a", None),
    ("fact", "LEFT", "d2", "k2", "k", "name2", None, "b", None),
    ("fact", None, "fact", "tag", None, "tag", None, None, None),
    ("fact", "LEFT", "d1", "k1", "k", "name1", "", "a_all", "name1_any"),
]
KEYS = st.sampled_from([None, "a", "b", "a_b", "MISSING", "", "A "])


def _spec(spark, rows=SPEC_ROWS):
    return spark.createDataFrame(rows, SPEC_SCHEMA)


def _dims(spark, d1_rows, d2_rows):
    return {
        "d1": spark.createDataFrame(d1_rows, "k string, name1 string, active string"),
        "d2": spark.createDataFrame(d2_rows, "k string, name2 string"),
    }


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_spec_is_trimmed_grouped_and_ordered(spark):
    spec = JoinSpec.from_dataframe(_spec(spark))
    assert spec.base_table == "fact"
    assert [j.alias for j in spec.joins] == ["a", "b", "a_all"]
    a = spec.join("a")
    assert (a.table, a.how, a.source_keys, a.attributes) == ("d1", "left", ("k1",), ("name1", "active"))
    assert a.filter == "(active = 'Y')"
    assert spec.join("a_all").filter is None
    assert spec.output_names == ["name1", "active", "name2", "tag", "name1_any"]
    assert list(spec.source_columns) == ["k1", "k2", "tag"]


def test_validation_rejects_bad_rows(spark):
    rows = [
        ("fact", "LEFT", "d1", "k1", "k", "name1", None, "a", None),
        ("fact", "sideways", "d2", "k2", "k", "name2", None, "b", None),  # unknown type
        ("fact", "LEFT", None, "k2", "k", "x", None, "c", None),  # blank table
        ("fact", "LEFT", "d2", None, "k", "y", None, "d", None),  # no fact key
        ("fact", "semi", "d2", "k2", "k", "z", None, "e", None),  # attribute on semi
        ("fact", "LEFT", "d3", "k3", "k", "name1", None, "f", None),  # name clash
        ("fact", "LEFT", "d1", "k1", "k", "name1", None, "a", None),  # exact copy of row 1
        ("fact", None, "fact", "tag", None, "tag", None, None, None),  # pass-through
    ]
    report = validate_join_spec(_spec(spark, rows)).collect()
    status = [r["status"] for r in report]
    assert status == ["rejected", "rejected", "rejected", "rejected", "rejected", "rejected", "rejected", "valid"]
    with pytest.raises(SpecError):
        JoinSpec.from_dataframe(_spec(spark, rows))


def test_exact_copies_are_one_request(spark):
    rows = SPEC_ROWS[:1] + SPEC_ROWS[:1] + SPEC_ROWS[2:4] + SPEC_ROWS[3:4]
    assert all(r["status"] == "valid" for r in validate_join_spec(_spec(spark, rows)).collect())
    assert JoinSpec.from_dataframe(_spec(spark, rows)).output_names == ["name1", "name2", "tag"]


def test_missing_header_or_mixed_base_fails(spark):
    with pytest.raises(SpecError):
        JoinSpec.from_dataframe(_spec(spark).drop("filter_join"))
    rows = [SPEC_ROWS[0], ("other",) + SPEC_ROWS[2][1:]]
    with pytest.raises(SpecError):
        JoinSpec.from_dataframe(_spec(spark, rows))


facts = st.lists(st.tuples(KEYS, KEYS, st.sampled_from(["x", None])), min_size=0, max_size=25)
dim1 = st.lists(st.tuples(KEYS, st.sampled_from(["n1", "n2"]), st.sampled_from(["Y", "N", None])), max_size=8)
dim2 = st.lists(st.tuples(KEYS, st.sampled_from(["m1", "m2"])), max_size=6)
hot = st.sampled_from([[], ["k1"], ["k2"], ["k1", "k2"], ["tag"]])
policies = st.sampled_from([JoinPolicy(), JoinPolicy(broadcast_max_rows=0, hot_key_rows=1)])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow], derandomize=True)
@given(facts, dim1, dim2, hot, policies, st.sampled_from(["left", "inner", "safe-sentinel"]))
def test_rewrite_equals_star_join(spark, fact_rows, d1_rows, d2_rows, hot_keys, policy, mode):
    fact = spark.createDataFrame(fact_rows, "k1 string, k2 string, tag string")
    dims = _dims(spark, d1_rows, d2_rows)
    spec = JoinSpec.from_dataframe(_spec(spark))
    if mode == "inner":
        spec = spec.with_join_type("inner")
    if mode == "safe-sentinel":
        policy = policy.with_null_match("sentinel")
    plain = star_join(fact, dims, spec, keep=["k1"], policy=policy)
    rewrite = skew_aware_join(fact, dims, spec, hot_keys, keep=["k1"], policy=policy)
    assert _multiset(plain) == _multiset(rewrite)


def test_right_join_spec_runs_plainly(spark):
    rows = [("fact", "RIGHT", "d1", "k1", "k", "name1", "active = 'Y'", "a", None)]
    spec = JoinSpec.from_dataframe(_spec(spark, rows))
    fact = spark.createDataFrame([("a", "b", "t")], "k1 string, k2 string, tag string")
    dims = _dims(spark, [("a", "n1", "Y"), ("b", "n2", "N")], [])
    out = skew_aware_join(fact, dims, spec, ["k1"])
    assert _multiset(out) == Counter({("n1",): 1, ("n2",): 1})


def test_lookup_and_join_back(spark):
    fact = spark.createDataFrame([("a", "a", "t"), ("a", "a", "t"), (None, "b", "t")], "k1 string, k2 string, tag string")
    dims = _dims(spark, [("a", "n1", "Y"), ("a", "n2", "Y"), (None, "u", "Y")], [("a", "m1")])
    spec = JoinSpec.from_dataframe(_spec(spark))
    lookup = build_key_lookup(fact, dims, spec, ["k1"])
    assert lookup.columns == ["k1", "name1", "active", "name1_any"]
    assert lookup.count() == 2 * 2 + 1
    back = join_back(fact, lookup, lookup_keys(spec, ["k1"]), keep=["k2"])
    assert back.count() == 2 * 4 + 1


def test_auto_enrich_routes_and_keeps_rows(spark):
    rows = [(2025, 1, "a", "a", "t")] + [(2026, 2, "a" if i % 3 else None, "b", "t") for i in range(30)]
    fact = spark.createDataFrame(rows, "y int, m int, k1 string, k2 string, tag string")
    dims = _dims(spark, [("a", "n1", "Y"), (None, "u", "Y")], [("b", "m1")])
    spec = JoinSpec.from_dataframe(_spec(spark))
    run = auto_enrich(fact, dims, spec, ["y", "m"])
    assert run.partition == {"y": 2026, "m": 2}
    part = fact.where("y = 2026")
    assert _multiset(run.result) == _multiset(star_join(part, dims, spec))


def test_filter_must_name_dimension_columns(spark):
    rows = [("fact", "LEFT", "d2", "k2", "k", "name2", "tag = 'x'", "b", None)]
    spec = JoinSpec.from_dataframe(_spec(spark, rows))
    fact = spark.createDataFrame([("a", "b", "x")], "k1 string, k2 string, tag string")
    with pytest.raises(SpecError):
        star_join(fact, _dims(spark, [], [("b", "m1")]), spec)


def test_long_sheet_is_accepted(spark):
    from pyspark.sql import functions as F

    long = spark.range(10_500).select(
        F.lit("fact").alias("base_table"), F.lit("LEFT").alias("join_type"), F.lit("d").alias("join_table"),
        F.lit("k").alias("join_column_source"), F.lit("k").alias("join_column_target"),
        F.concat(F.lit("a"), F.col("id").cast("string")).alias("final_select_column"),
        F.lit(None).cast("string").alias("filter_join"),
    )
    assert len(JoinSpec.from_dataframe(long).outputs) == 10_500


def test_join_type_synonyms_and_attribute_named_like_a_key(spark):
    rows = [
        ("fact", "LEFT", "d", "k1", "k", "k0", None, "a", None),
        ("fact", "left  outer", "d", "k1", "k", "ok", None, "a", None),
    ]
    spec = JoinSpec.from_dataframe(_spec(spark, rows))
    fact = spark.createDataFrame([("a",), ("b",)], "k1 string")
    dims = {"d": spark.createDataFrame([("a", 1, 2)], "k string, k0 int, ok int")}
    for policy in (JoinPolicy(), JoinPolicy(broadcast_max_rows=0, hot_key_rows=1)):
        assert _multiset(star_join(fact, dims, spec, policy=policy)) == {(1, 2): 1, (None, None): 1}


def test_pass_through_only_sheet_gives_empty_reports(spark):
    from starskew.plans import reports

    spec = JoinSpec.from_dataframe(_spec(spark, [("fact", None, "fact", "tag", None, "tag", None, None, None)]))
    fact = spark.createDataFrame([("x",)], "tag string")
    for report in (reports.enrichment_match_rates, reports.orphan_key_report, reports.join_fanout_report):
        assert report(fact, {}, spec).count() == 0
    assert reports.hot_key_split_plan(fact, spec).count() == 0 and reports.dimension_duplicate_keys({}, spec).count() == 0
