"""Prefix sums and maxima of an array, as one native expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.binding import let


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums, maxima or the like of an array. The reach doubles in each pass, so the cost is n log n."""

    def scan(start: Column) -> Column:
        passes = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(start), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(passes, lambda done: F.pow(2, done).cast("int")), start, widen
        )

    def widen(totals: Column, reach: Column) -> Column:
        return F.transform(
            totals,
            lambda own, at: F.when(
                at >= reach, combine(totals[at - reach], own)
            ).otherwise(own),
        )

    return let(values, scan)
