import glob
import uuid

from starskew.sources.partitions import (
    latest_partition,
    latest_partition_lexical,
    latest_partition_value,
    list_catalog_partitions,
    list_folder_partitions,
    list_partitions,
    scan_latest_partition,
    scan_partition,
)
from starskew.sources.sampling import estimate_size, sample_rows

# Values chosen so that typed and text order disagree, with an escaped value
# and a NULL partition.
ROWS = [(1, 9, "a"), (2, 10, "a"), (3, 9, "b:c/d"), (4, None, "a")]


def _table(spark):
    return spark.createDataFrame(ROWS, "v int, m int, r string")


def test_typed_and_lexical_latest(spark):
    parts = list_partitions(_table(spark), ["m", "r"])
    assert parts.count() == 4
    assert [tuple(r) for r in latest_partition(parts, ["m", "r"]).collect()] == [(10, "a")]
    lex = latest_partition_lexical(parts, ["m", "r"]).collect()
    assert [tuple(r) for r in lex] == [(None, "a", "m=__HIVE_DEFAULT_PARTITION__/r=a")]


def test_null_month_is_lowest_within_a_year(spark):
    df = spark.createDataFrame([(2026, None), (2026, 12), (2025, 5)], "y int, m int")
    assert latest_partition_value(df, ["y", "m"]) == {"y": 2026, "m": 12}
    only_null = spark.createDataFrame([(2026, None), (2025, 5)], "y int, m int")
    assert latest_partition_value(only_null, ["y", "m"]) == {"y": 2026, "m": None}


def test_empty_table_has_no_latest_partition(spark):
    empty = spark.createDataFrame([], "y int, m int")
    assert latest_partition_value(empty, ["y", "m"]) is None
    assert scan_latest_partition(empty, ["y", "m"]).count() == 0
    assert latest_partition(list_partitions(empty, ["y", "m"]), ["y", "m"]).count() == 0


def test_scan_partition_matches_null_only_to_null(spark):
    df = _table(spark)
    assert [r.v for r in scan_partition(df, {"m": None, "r": "a"}).collect()] == [4]
    assert sorted(r.v for r in scan_partition(df, {"m": 9}).collect()) == [1, 3]


def test_catalog_partitions_are_decoded_and_typed(spark, scratch):
    db = f"parts_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/{db}'")
    _table(spark).write.partitionBy("m", "r").saveAsTable(f"{db}.t")
    parts = list_catalog_partitions(spark, f"{db}.t")
    got = sorted(((r.m if r.m is not None else -1), r.r) for r in parts.collect())
    assert got == [(-1, "a"), (9, "a"), (9, "b:c/d"), (10, "a")]
    assert dict(parts.dtypes)["m"] == "int"


def test_partition_filter_reaches_the_scan(spark, scratch, capsys):
    path = f"{scratch}/t"
    _table(spark).write.partitionBy("m", "r").parquet(path)
    df = spark.read.parquet(path)
    part = scan_latest_partition(df, ["m", "r"])
    capsys.readouterr()
    part.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters" in plan and "isnotnull(m" in plan
    assert [r.v for r in part.collect()] == [2]


def test_sample_is_repeatable_and_bounded(spark):
    df = spark.range(20000).selectExpr("cast(id as string) as k")
    a = sorted(r.k for r in sample_rows(df, 0.01, 7).collect())
    b = sorted(r.k for r in sample_rows(df, 0.01, 7).collect())
    assert a == b
    n = 20000
    assert abs(len(a) - 0.01 * n) <= 5 * (0.0099 * n) ** 0.5 + 1


def test_sample_fraction_is_checked(spark):
    import pytest

    df = spark.range(3)
    for bad in (0, -0.1, 1.5):
        with pytest.raises(ValueError):
            sample_rows(df, bad)


def test_estimate_size_counts_value_bytes(spark):
    df = spark.createDataFrame([("ab", None), ("é", "xyz")], "a string, b string")
    row = estimate_size(df, ["a", "b"], fraction=1.0).first()
    assert (row.sampled_rows, row.sampled_bytes) == (2, 2 + 2 + 3)
    assert row.estimated_gib == 7 / 1.0 / 1024**3


def test_partition_names_use_hive_escapes(spark):
    from starskew.sources.partitions import partition_names

    parts = list_partitions(_table(spark), ["m", "r"])
    names = sorted(r[0] for r in parts.select(partition_names(parts, ["m", "r"])).collect())
    assert names == ["m=10/r=a", "m=9/r=a", "m=9/r=b%3Ac%2Fd", "m=__HIVE_DEFAULT_PARTITION__/r=a"]


def test_sample_does_not_depend_on_file_splits(spark, scratch):
    from starskew.sources.sampling import sample_rows

    spark.range(200_000).repartition(2).write.parquet(f"{scratch}/rows")
    before, found = spark.conf.get("spark.sql.files.maxPartitionBytes"), []
    try:
        for size in ("64k", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found.append(sorted(r["id"] for r in sample_rows(spark.read.parquet(f"{scratch}/rows"), 0.01).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] and 1_700 < len(found[0]) < 2_300


def test_newest_folder_is_found_without_opening_older_files(spark, scratch):
    _table(spark).write.partitionBy("m", "r").parquet(f"{scratch}/t")
    spark.range(0).selectExpr("1 AS v").write.parquet(f"{scratch}/t/m=11/r=a")  # a partition whose file holds no rows
    for file in glob.glob(f"{scratch}/t/m=9/r=b*/*.parquet") + glob.glob(f"{scratch}/t/m=_*/*/*.parquet"):
        with open(file, "wb") as broken:
            broken.write(b"made up: not a Parquet file")
    table = spark.read.schema("v int, m int, r string").parquet(f"{scratch}/t")
    parts = list_folder_partitions(table, ["m", "r"])
    assert sorted(map(tuple, parts.collect()), key=str) == sorted([(9, "a"), (9, "b:c/d"), (10, "a"), (11, "a"), (None, "a")], key=str)
    assert latest_partition_value(table, ["m", "r"], whole_table=True) == {"m": 10, "r": "a"}
    assert list_folder_partitions(table, ["v"]) is None
    assert list_folder_partitions(_table(spark), ["m"]) is None
