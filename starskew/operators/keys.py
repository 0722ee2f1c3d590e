"""Row-level key transforms: hash codes, NULL stand-ins, combined keys, row ids."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starskew.functions.keys import MISSING, composite_key as composite_key_expr, fill_missing, hash_code
from starskew.sinks.storage import materialize


def hash_encode(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), suffix: str = "_hash") -> DataFrame:
    """``keep`` columns, then ``<col><suffix>``: the hash code of each key column."""
    return df.select(*keep, *[hash_code(c).alias(f"{c}{suffix}") for c in cols])


def fill_null_keys(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), sentinel: str = MISSING) -> DataFrame:
    """``keep`` columns, then each key with NULL replaced by ``sentinel``, names kept."""
    return df.select(*keep, *[fill_missing(c, sentinel).alias(c) for c in cols])


def composite_key(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), sep: str = "_", name: str = "concated"
) -> DataFrame:
    """The combined key first, then ``keep`` and the key columns as stored."""
    return df.select(composite_key_expr(cols, sep).alias(name), *keep, *cols)


def distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; NULL is a value of its own.

    A hash aggregate that combines map-side, so a combination held by most rows
    is reduced inside each task before the shuffle.
    """
    return df.select(*cols).distinct()


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a unique, non-null 64-bit id (not consecutive, not ordered).

    Applied directly to a file scan the ids are a pure function of the file
    split and the row's position in it, so a recomputed task reproduces them.
    After a shuffle they are not; materialize the result before using it twice.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def join_on_id(parts: Sequence[DataFrame], id_col: str = "row_id") -> DataFrame:
    """Inner-join column groups that share ``id_col`` back into one frame."""
    if not parts:
        raise ValueError("nothing to join")
    return reduce(lambda a, b: a.join(b, id_col, "inner"), parts)


def split_and_rejoin(df: DataFrame, groups: Sequence[Sequence[str]], id_col: str = "row_id") -> DataFrame:
    """Give rows an id, split the columns into ``groups`` and join them back on it.

    The ids are written once (Parquet in the shared checkpoint folder) before
    the groups are split off: after a shuffle, row order and therefore
    ``monotonically_increasing_id`` differ between recomputations, so reading
    the groups from separate computations could pair values of different rows.
    """
    ided = materialize(with_row_id(df, id_col))
    parts = [ided.select(id_col, *g) for g in groups]
    out = join_on_id(parts, id_col)
    return out.select(id_col, *[c for g in groups for c in g])
