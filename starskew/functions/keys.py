"""Expressions over join keys.

Every function returns a ``Column`` built from Spark's own expressions, so the
work stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text that stands in for a NULL key in sentinel mode.
MISSING = "MISSING"

NULL_MATCH_MODES = ("safe", "sentinel")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_code(c: str | Column) -> Column:
    """Non-negative 64-bit hash code of a key.

    Spark's ``hash`` is 32-bit Murmur3 with seed 42; a NULL input gives 42. The
    result is widened to a long *before* taking the absolute value, so the code
    of a value hashing to -2**31 is 2**31 instead of an overflow.
    """
    return F.abs(F.hash(_col(c)).cast("long"))


def fill_missing(c: str | Column, sentinel: str = MISSING) -> Column:
    """The key as text with NULL replaced by ``sentinel``; other values unchanged."""
    return F.coalesce(_col(c).cast("string"), F.lit(sentinel))


def composite_key(cols: Sequence[str | Column], sep: str = "_", sentinel: str = MISSING) -> Column:
    """Join the NULL-filled keys with ``sep``.

    This is the text-joined combined key. Different tuples can give the
    same text (``('a_b', 'c')`` and ``('a', 'b_c')``), so joins in this library
    never match on it; it exists for reports and saved stages.
    """
    return F.concat_ws(sep, *[fill_missing(c, sentinel) for c in cols])


def keys_match(
    left: Sequence[str | Column],
    right: Sequence[str | Column],
    null_match: str = "safe",
    sentinel: str = MISSING,
) -> Column:
    """Equality of two key lists, column by column.

    ``null_match="safe"`` makes NULL equal NULL (``<=>``), which Spark still plans
    as an equi-join. ``"sentinel"`` compares the keys as text after replacing
    NULL by ``sentinel`` on both sides, so a NULL also meets a stored ``'MISSING'``.
    """
    if null_match not in NULL_MATCH_MODES:
        raise ValueError(f"null_match must be one of {NULL_MATCH_MODES}, not {null_match!r}")
    if len(left) != len(right) or not left:
        raise ValueError("key lists must be non-empty and of equal length")
    cond = None
    for lc, rc in zip(left, right):
        if null_match == "safe":
            part = _col(lc).eqNullSafe(_col(rc))
        else:
            part = fill_missing(lc, sentinel) == fill_missing(rc, sentinel)
        cond = part if cond is None else cond & part
    return cond


def row_fingerprint(cols: Sequence[str]) -> Column:
    """A deterministic 64-bit value computed from a row's content.

    Used to spread the rows of one hot key over several salt buckets. It is a
    pure function of the row, so a recomputed task assigns the same buckets.
    """
    return F.xxhash64(*[F.col(c) for c in cols])
