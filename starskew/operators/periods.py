"""Joining events to periods that hold them, without trying every period of a key.

A key with a thousand versions would have each of its events compared with all of
them. Cut into bins of some days, periods become rows of ``(key, bin)``, and an event meets only
those that touch its own bin. The bins only narrow the search: the join's
condition still decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _day(column: str) -> Column:
    return F.unix_date(F.to_date(column))


@dataclass(frozen=True)
class PeriodBins:
    """Bins of ``width`` days from ``first`` to ``last``; earlier and later days belong to the outer bins.

    ``time`` is the event's column, ``start`` and ``end`` the period's. Days count from 1970.
    """

    time: str
    start: str
    end: str
    first: int
    last: int
    width: int

    def _bin(self, day: Column) -> Column:
        inside = F.least(F.greatest(day, F.lit(self.first)), F.lit(self.last))
        return F.floor((inside - self.first) / self.width).cast("int")

    def of_event(self) -> Column:
        """The event's bin; NULL without a time."""
        return F.when(F.col(self.time).isNotNull(), self._bin(_day(self.time)))

    def of_period(self) -> Column:
        """All bins of a period, both end days included; an end that is NULL is open. NULL if it ends before it starts."""
        start, end = F.coalesce(_day(self.start), F.lit(self.first)), F.coalesce(_day(self.end), F.lit(self.last))
        open_ended = F.col(self.start).isNull() | F.col(self.end).isNull()
        return F.when(open_ended | (start <= end), F.sequence(self._bin(start), self._bin(F.greatest(start, end))))


def period_bins(
    periods: DataFrame, keys: Sequence[str], time: str, start: str, end: str, copies: int = 8
) -> PeriodBins | None:
    """Bins for joining events to ``periods``, or ``None`` if no key has more than ``copies`` of them.

    The width follows from the periods' mean length, so that each becomes at most
    ``copies + 2`` rows on average, however long some are. One job over the keys and both ends.
    """
    first, last = _day(start), _day(end)
    by_key = periods.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.min(F.coalesce(first, last)).alias("first"),
        F.max(F.greatest(first, last)).alias("last"),
        F.sum(F.greatest(last - first, F.lit(0))).alias("closed"),
        F.sum(F.when(last.isNull(), first)).alias("open_from"),
        F.count_if(first.isNotNull() & last.isNull()).alias("open"),
        F.count_if(first.isNull()).alias("endless"),
    )
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "closed", "open_from", "open", "endless")]
    found = by_key.agg(F.max("n").alias("most"), F.min("first").alias("first"), F.max("last").alias("last"), *sums).first()
    if found["most"] is None or found["most"] <= copies or found["first"] is None:
        return None
    low, high = min(found["first"], found["last"]), found["last"]
    days = found["closed"] + found["open"] * high - found["open_from"] + found["endless"] * (high - low)
    return PeriodBins(time, start, end, low, high, max(1, -(-days // (copies * found["n"]))))
