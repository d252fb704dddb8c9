"""Let bindings for reusing an intermediate value inside a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced multiple times."""
    return F.transform(F.array(value), lambda x: func(x))[0]
