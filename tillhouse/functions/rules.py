"""Column expressions for row-level rules."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    labels = [F.when(condition, label) for label, condition in cases.items()]
    return F.coalesce(*labels, F.lit(otherwise).cast("string"))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def count_or_zero(count: Column | str) -> Column:
    """Return a count or integer sum as a bigint, replacing null with 0."""
    return F.coalesce(count, F.lit(0)).cast("bigint")
