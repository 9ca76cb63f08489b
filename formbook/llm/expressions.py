"""Column expression helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`.

    Spark would otherwise re-evaluate it at every reference in a higher-order array function.
    """
    return F.transform(F.array(value), func)[0]
