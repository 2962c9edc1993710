"""Helpers that evaluate an expensive expression only once per row.

Catalyst inlines an expression wherever it is referenced: in every ``when`` branch, in lambda
bodies, and in pushed-down filters.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a top-level column so that downstream filters reuse it instead of recomputing it."""
    return F.explode(F.array(value))
