"""Let bindings and optimization barriers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    A column alias is not enough: Spark inlines the aliased expression during predicate pushdown, and would then
    re-evaluate it for each array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def optimization_barrier(value: Column) -> Column:
    """Wrap a ``select`` expression so that the optimizer cannot inline it into downstream operators.

    Required for results of nested array functions: Spark fails to plan a Python UDF whose argument contains one.
    """
    return F.explode(F.array(value))
