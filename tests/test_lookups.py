"""Outputs and lookups that are kept between runs."""

import glob
from collections import Counter

import pytest

from starskew.plans.backfill import enrich_new_partitions, enrichment_rules
from starskew.plans.enrich import star_join
from starskew.plans.lookups import enrich_with_stored_lookup
from starskew.plans.spec import JoinSpec

SPEC_SCHEMA = (
    "base_table string, join_type string, join_table string, join_column_source string, "
    "join_column_target string, final_select_column string, filter_join string, join_alias string, output_name string"
)
SHEET = [
    ("f", "LEFT", "d", "k", "k", "name", None, "a", None),
    ("f", "LEFT", "e", "j", "j", "place", None, "b", None),
]
FACT = "k string, j string, n int, y int, m int"


def _spec(spark, rows=SHEET):
    return JoinSpec.from_dataframe(spark.createDataFrame(rows, SPEC_SCHEMA))


def _dims(spark, *more):
    names = [("x", "X", "big"), ("x", "X2", "big"), (None, "none", "big"), *more]
    return {
        "d": spark.createDataFrame(names, "k string, name string, size string"),
        "e": spark.createDataFrame([("p", "P"), (None, "Q")], "j string, place string"),
    }


@pytest.fixture
def write_fact(spark, scratch):
    """Add rows to a stored fact and read it back."""

    def write(*rows):
        spark.createDataFrame(rows, FACT).coalesce(1).write.mode("append").partitionBy("y", "m").parquet(f"{scratch}/fact")
        return spark.read.schema(FACT).parquet(f"{scratch}/fact")

    return write


def _rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("how", ["LEFT", "INNER"])
def test_stored_lookup_resolves_each_combination_once(spark, scratch, write_fact, how):
    spec, dims, path = _spec(spark, [(a, how, *rest) for a, _, *rest in SHEET]), _dims(spark), f"{scratch}/out"
    run = lambda fact: enrich_with_stored_lookup(spark, fact, dims, spec, ["k"], ["y", "m"], path, keep=["n"], partitions_per_step=1)
    lookup_rows = lambda: sum(spark.read.parquet(part).count() for part in glob.glob(f"{path}/lookup/[!p]*"))
    first = run(write_fact(("x", "p", 1, 2026, 2), ("x", "p", 1, 2026, 2), (None, "p", 2, 2026, None), ("new", None, 3, 2026, 1)))
    held = {("x", "X", 2026, 2), ("x", "X2", 2026, 2), (None, "none", 2026, None)} | ({("new", None, 2026, 1)} if how == "LEFT" else set())
    assert first.columns == ["k", "name", "first_y", "first_m"] and _rows(first) == Counter(held)
    before = lookup_rows()
    fact = write_fact(("x", None, 4, 2026, 3), ("other", "p", 5, 2026, 3))
    second = _rows(run(fact))
    assert second == Counter(held | ({("other", None, 2026, 3)} if how == "LEFT" else set()))
    assert lookup_rows() == before + (how == "LEFT")  # the combination met before was not resolved again
    enriched = spark.read.parquet(f"{path}/enriched").select("n", "y", "m", "name", "place")
    assert _rows(enriched) == _rows(star_join(fact, dims, spec, keep=["n", "y", "m"]))
    assert _rows(run(fact)) == second and lookup_rows() == before + (how == "LEFT")


def test_stored_lookup_of_an_empty_fact(spark, scratch):
    empty = spark.createDataFrame([], FACT)
    lookup = enrich_with_stored_lookup(spark, empty, _dims(spark), _spec(spark), ["k"], ["y", "m"], scratch)
    assert lookup.columns == ["k", "name", "first_y", "first_m"] and lookup.count() == 0
    with pytest.raises(ValueError):
        enrich_with_stored_lookup(spark, empty, _dims(spark), _spec(spark), ["n"], ["y", "m"], scratch)


def test_outputs_follow_the_sheet_and_the_dimensions(spark, scratch, write_fact):
    fact = write_fact(("x", "p", 1, 2026, 1), ("late", "p", 2, 2026, 2))
    with_size = [*SHEET, ("f", "LEFT", "d", "k", "k", "size", None, "a", None)]
    filtered = [("f", "LEFT", "d", "k", "k", "name", "name <> 'X2'", "a", None), SHEET[1]]
    tags = set()
    for sheet, dims in ((SHEET, _dims(spark)), (with_size, _dims(spark)), (filtered, _dims(spark)), (SHEET, _dims(spark, ("late", "L", "s")))):
        spec = _spec(spark, sheet)
        tag = enrichment_rules(spec, dims)
        assert tag == enrichment_rules(_spec(spark, sheet), dims)
        tags.add(tag)
        path = f"{scratch}/out/{tag}"
        assert len(enrich_new_partitions(spark, fact, dims, spec, ["y", "m"], path, keep=["n"])) == 2
        assert enrich_new_partitions(spark, fact, dims, spec, ["y", "m"], path, keep=["n"]) == []
        found = spark.read.parquet(path).select("n", "y", "m", *spec.output_names)
        assert _rows(found) == _rows(star_join(fact, dims, spec, keep=["n", "y", "m"]))
    assert len(tags) == 4
