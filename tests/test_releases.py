"""Releases of several tables: switched at once, finished after a stop, and withdrawn."""

import uuid

import pytest

from starskew.sinks.releases import Releases


@pytest.fixture
def releases(spark, scratch):
    database = f"releases_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/{database}'")
    return Releases(spark, f"{scratch}/tables", database)


def _tables(spark, value, made=None):
    def maker(name):
        def make():
            if made is not None:
                made.append(name)
            return spark.createDataFrame([(value, name)], "v int, t string")

        return make

    return {"one": maker("one"), "two": maker("two")}


def _shown(releases):
    return [tuple(r) for name in ("one", "two") for r in releases.spark.table(f"{releases.database}.{name}").collect()]


def test_readers_see_whole_releases(spark, releases):
    assert releases.withdraw() is None
    assert releases.publish("jan", _tables(spark, 1)) == 1
    assert _shown(releases) == [(1, "one"), (1, "two")]
    assert releases.publish("feb", _tables(spark, 2)) == 2
    assert _shown(releases) == [(2, "one"), (2, "two")]
    assert releases.withdraw() == 2 and _shown(releases) == [(1, "one"), (1, "two")]
    assert releases.publish("feb", _tables(spark, 3)) == 3 and _shown(releases) == [(3, "one"), (3, "two")]
    assert releases.withdraw() == 3 and releases.withdraw() == 1 and _shown(releases) == []
    assert releases.available() == []


def test_a_stopped_release_stays_hidden_until_it_is_finished(spark, releases):
    releases.publish("jan", _tables(spark, 1))

    def stop():
        raise RuntimeError("stopped between two tables")

    with pytest.raises(RuntimeError):
        releases.publish("feb", {**_tables(spark, 2), "two": stop})
    assert _shown(releases) == [(1, "one"), (1, "two")]
    made = []
    releases.publish("feb", _tables(spark, 2, made))
    assert made == ["two"] and _shown(releases) == [(2, "one"), (2, "two")]


def test_a_release_with_other_columns_is_refused(spark, releases):
    releases.publish("jan", _tables(spark, 1))
    with pytest.raises(ValueError):
        releases.publish("feb", {**_tables(spark, 2), "two": lambda: spark.range(1)})
    assert _shown(releases) == [(1, "one"), (1, "two")]
