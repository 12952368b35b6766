"""Per-row array expressions that run in near-linear time in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of non-negative numbers, doubling the stride each pass."""
    passes = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )

    def apply_pass(acc: Column, pass_index: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), pass_index)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return F.aggregate(passes, values, apply_pass)


def drop_nested_spans(
    spans: Column, exempt: Callable[[Column], Column] | None = None
) -> Column:
    """Drop spans contained in another span, unless ``exempt``, and return the rest sorted by start.

    Spans are structs with a ``start``, an exclusive ``end`` and a ``rank``. Among spans with
    identical bounds, the one with the lowest rank is treated as the outer span.
    """

    def with_sort_key(span: Column) -> Column:
        return F.struct(span["start"], -span["end"], span["rank"], span.alias("span"))

    def filter_spans(sorted_spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            is_outermost = (i == 0) | (span["end"] > F.get(max_ends, i - 1))
            return is_outermost | exempt(span) if exempt else is_outermost

        return F.filter(sorted_spans, should_keep)

    return bind_once(
        F.sort_array(F.transform(spans, with_sort_key))["span"],
        lambda ordered: bind_once(
            prefix_scan(ordered["end"], F.greatest),
            lambda ends: filter_spans(ordered, ends),
        ),
    )
