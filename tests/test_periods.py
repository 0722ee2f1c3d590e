"""Events find the periods that hold them, whatever the number of periods a key has."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starskew.operators.joins import JoinPolicy
from starskew.operators.periods import period_bins
from starskew.plans.enrich import star_join
from starskew.plans.spec import JoinSpec

SPEC_SCHEMA = (
    "base_table string, join_type string, join_table string, join_column_source string, "
    "join_column_target string, final_select_column string, filter_join string, join_alias string, output_name string"
)
SHEET = [("fact_sales", "LEFT", "d", "k", "k", "name", None, "a", None)]
VALID = "dim.since <= at AND (dim.until IS NULL OR at < dim.until)"
START = datetime(2020, 1, 1)


def _day(n, hour=0):
    return START + timedelta(days=n, hours=hour)


def _periods():
    """A key with 1,000 versions, one with gaps, overlaps and reversed ends, one with a single open version."""
    rows = [("many", f"v{i}", _day(2 * i, 6), _day(2 * i + 2, 6) if i < 999 else None) for i in range(1000)]
    rows += [("odd", "long", _day(0), _day(1900)), ("odd", "short", _day(50), _day(51)), ("odd", "short", _day(50), _day(51))]
    rows += [("odd", "reversed", _day(60), _day(40)), ("odd", "empty", _day(70), _day(70)), ("odd", "no start", None, _day(80))]
    return [*rows, (None, "no key", _day(10), None), ("one", "open", _day(5), None)]


@pytest.mark.parametrize("policy", [JoinPolicy(), JoinPolicy(broadcast_max_rows=0, hot_key_rows=50)])
def test_each_event_meets_the_periods_that_hold_it(spark, policy):
    periods = _periods()
    events = [(i, k, _day(n, i % 24)) for i, n in enumerate(range(-30, 2100, 7)) for k in ("many", "odd", "one", None, "none")]
    events += [(-1, "many", None), (-2, "odd", _day(50)), (-3, "many", _day(2, 6)), (-3, "many", _day(2, 6))]
    dim = spark.createDataFrame(periods, "k string, name string, since timestamp, until timestamp")
    fact = spark.createDataFrame(events, "id int, k string, at timestamp")
    bins = period_bins(dim, ["k"], "at", "since", "until")
    spec = JoinSpec.from_dataframe(spark.createDataFrame(SHEET, SPEC_SCHEMA)).with_pair_filter("a", VALID, ["since", "until"], bins)
    want = Counter()
    for i, k, at in events:
        names = [
            name for key, name, since, until in periods
            if key == k and at and since and since <= at and (until is None or at < until)
        ]
        want.update((i, at, name) for name in names or [None])
    assert Counter(map(tuple, star_join(fact, {"d": dim}, spec, ["id", "at"], policy).collect())) == want

    cut = dim.select("k", F.explode(bins.of_period()).alias("bin"))
    assert cut.count() <= 10 * len(periods)
    assert cut.where("k = 'many'").groupBy("bin").count().agg(F.max("count")).first()[0] <= 2


def test_few_periods_need_no_bins(spark):
    schema = "k string, since date, until date"
    few = [("a", date(2024, 1, 1), None), (None, None, None)]
    assert period_bins(spark.createDataFrame(few, schema), ["k"], "at", "since", "until") is None
    assert period_bins(spark.createDataFrame([], schema), ["k"], "at", "since", "until") is None
    unbounded = [("a", None, None)] * 9
    assert period_bins(spark.createDataFrame(unbounded, schema), ["k"], "at", "since", "until") is None
    one_day = period_bins(spark.createDataFrame([("a", date(2024, 1, 1), None)] * 9, schema), ["k"], "at", "since", "until")
    assert (one_day.first, one_day.last, one_day.width) == (19723, 19723, 1)
