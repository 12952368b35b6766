"""Histogram binning: fixed right-closed intervals and equal-width bins fitted to the data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_labels(edges: Sequence[float]) -> list[str]:
    """Return ordered labels for the right-closed intervals between the edges, e.g. ``(-1, 1]``."""
    return [f"({low:g}, {high:g}]" for low, high in pairwise(edges)]


def right_closed_range(value: Column, edges: Sequence[float]) -> Column:
    """Return the label of the interval containing the value, or null if it is out of range."""
    intervals = zip(pairwise(edges), range_labels(edges))
    return F.coalesce(
        *(
            F.when((value > low) & (value <= high), label)
            for (low, high), label in intervals
        )
    )


@dataclass(frozen=True)
class EqualWidthBins:
    """Left-closed bins indexed ``first`` to ``last``; bin ``n`` starts at ``n * step``."""

    step: Decimal
    first: int
    last: int

    @classmethod
    def covering(cls, low: float, high: float, max_bins: int) -> EqualWidthBins:
        """Cover a range using the smallest step of 1, 2 or 5 times a power of ten that fits."""
        start = Decimal(repr(low))
        stop = Decimal(repr(high))
        min_step = (stop - start or abs(start) or Decimal(1)) / max_bins
        candidate_steps = (
            Decimal(factor).scaleb(min_step.adjusted()) for factor in (1, 2, 5, 10)
        )
        step = next(step for step in candidate_steps if step >= min_step)
        first_bin = math.floor(start / step)
        return cls(step, first_bin, max(first_bin, math.ceil(stop / step) - 1))

    def edge(self, bin_index: Column) -> Column:
        """Return the left edge of a bin. Dividing last keeps edges such as 0.3 exact."""
        numerator, denominator = self.step.as_integer_ratio()
        return bin_index * float(numerator) / float(denominator)

    def number(self, value: Column) -> Column:
        """Return the bin index of a value. The upper bound of the range falls in the last bin."""
        nearest_edge = F.rint(value / float(self.step))
        bin_index = F.when(self.edge(nearest_edge) > value, nearest_edge - 1).otherwise(
            nearest_edge
        )
        return F.least(bin_index, F.lit(float(self.last))) + 0.0
