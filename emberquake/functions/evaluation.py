"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expression once per row, even if downstream filters reference it.

    Predicate pushdown inlines a projected expression into every filter that Catalyst moves below
    the projection, which repeats JSON, CSV and date parsing. Filters on generator output are not
    pushed down, so the value is wrapped in a single-element array and exploded.
    """
    return F.explode(F.array(expression))
