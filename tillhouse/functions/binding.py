"""Let-binding for intermediate values in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it.

    Spark interprets `func` and compiles the enclosing projection into many small methods instead
    of one. This suits rarely taken branches of a wide projection: a single generated method would
    exceed the JVM's 8,000-byte JIT compilation limit and run at less than half the speed.
    """
    return transform(array(value), func)[0]
