"""Selection of the first n-tile of a ranking without a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1024
# Maximum size of the top-k that selects the remaining rows from the cutoff bin.
TOP_K = 10_000


def select_first_ntile(df: DataFrame, order: Sequence[Column], tiles: int) -> DataFrame:
    """Return the first ceil(N / `tiles`) of N rows, ascending by the numeric `order` columns.

    A histogram locates the bin containing the cutoff. That bin is subdivided until few enough rows
    remain to be selected from it, moving to the next `order` column once its values are all equal.
    Each pass collects at most a few thousand counts to the driver. `df` should be materialized,
    and `order` must uniquely identify each row.
    """
    is_selected = F.lit(False)
    is_candidate = F.lit(True)
    remaining = None
    for sort_col in order:
        bin_number = F.floor(
            32 * F.signum(sort_col) * F.log1p(F.abs(sort_col.cast("double")))
        )
        while True:
            grouped = df.filter(is_candidate).groupBy(bin_number)
            bins = sorted(
                grouped.agg(F.min(sort_col), F.max(sort_col), F.count("*")).collect()
            )
            if not bins:
                return df
            if remaining is None:
                remaining = -(-sum(row_count for *_, row_count in bins) // tiles)
            for _, low, high, row_count in bins:
                if row_count >= remaining:
                    break
                remaining -= row_count
            is_selected |= is_candidate & (sort_col < low)
            is_candidate &= sort_col.between(low, high)
            if remaining <= TOP_K:
                return df.filter(is_selected).union(
                    df.filter(is_candidate).orderBy(*order).limit(remaining)
                )
            if low == high:
                break
            offset = (sort_col.cast("decimal(30,2)") - F.lit(low)).cast("double")
            bin_number = F.floor(offset * (BINS / float(high - low)))
    raise ValueError("the order leaves rows tied")
