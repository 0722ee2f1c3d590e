"""Joins that start from a dimension."""

from collections import Counter

import pytest

from starskew.plans.enrich import star_join
from starskew.plans.snowflake import star_of_snowflake
from starskew.plans.spec import SpecError

SHEET = (
    "base_table string, join_type string, join_table string, join_column_source string, "
    "join_column_target string, final_select_column string, filter_join string, join_alias string, output_name string"
)
FROM_FACT = ("f", "LEFT", "cu", "c", "c", "tier", None, "cu", None)
FROM_CUSTOMER = ("cu", "LEFT", "st", "home", "s", "name", None, "hs", "home_name")
FROM_STORE = ("st", "LEFT", "re", "region", "r", "name", None, "re", "home_region")


@pytest.fixture
def dims(spark):
    return {
        "cu": spark.createDataFrame([("a", "gold", "s1"), ("a", "tin", None), ("b", "tin", "s9")], "c string, tier string, home string"),
        "st": spark.createDataFrame([("s1", "One", "r"), (None, "None", None)], "s string, name string, region string"),
        "re": spark.createDataFrame([("r", "North")], "r string, name string"),
    }


def test_attributes_come_from_the_row_that_was_found(spark, dims):
    fact = spark.createDataFrame([(1, "a"), (2, "b"), (3, "unknown")], "n int, c string")
    for sheet in ([FROM_FACT, FROM_CUSTOMER, FROM_STORE], [FROM_STORE, FROM_CUSTOMER, FROM_FACT]):
        spec, wide = star_of_snowflake(spark.createDataFrame(sheet, SHEET), "f", dims)
        found = star_join(fact, wide, spec, keep=["n"])
        assert found.columns == ["n", "tier", "home_name", "home_region"]
        assert Counter(map(tuple, found.collect())) == Counter(
            [(1, "gold", "One", "North"), (1, "tin", "None", None), (2, "tin", None, None), (3, None, None, None)]
        )


@pytest.mark.parametrize(
    "sheet, reason",
    [
        ([FROM_FACT, FROM_STORE], "no row joins"),
        ([FROM_FACT, FROM_CUSTOMER, ("st", "LEFT", "cu", "s", "home", "tier", None, "back", "back_tier")], "circle"),
        ([FROM_FACT, ("cu", "INNER", *FROM_CUSTOMER[2:])], "left joins"),
        ([FROM_FACT, ("f", "LEFT", "cu", "d", "c", "tier", None, "second", "second_tier"), FROM_CUSTOMER], "several joins"),
    ],
)
def test_bad_sheets_are_rejected(spark, dims, sheet, reason):
    with pytest.raises(SpecError, match=reason):
        star_of_snowflake(spark.createDataFrame(sheet, SHEET), "f", dims)
