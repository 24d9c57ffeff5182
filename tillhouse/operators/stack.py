"""Union of multiple DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Return the UNION ALL of one or more DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
