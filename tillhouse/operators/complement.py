"""Find unobserved combinations of two dimensions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate number of right-side keys per hash block. This bounds the size of every array below.
PARTNERS_PER_BLOCK = 2048


def find_missing_pairs(
    left: DataFrame,
    left_key: str,
    right: DataFrame,
    right_key: str,
    observed_pairs: DataFrame,
    block_size: int = PARTNERS_PER_BLOCK,
) -> DataFrame:
    """Return every pair of `left` and `right` rows that is absent from `observed_pairs`.

    `left` is the large side (products) and `right` the small one (branches). To avoid building and
    shuffling the full cross join, each left row's observed keys are subtracted from the array of
    right keys, so only the missing pairs are generated.
    """
    num_blocks = max(1, math.ceil(right.count() / block_size))
    block = F.pmod(F.hash(right_key), F.lit(num_blocks)).alias("_block")
    keys_by_block = right.groupBy(block).agg(F.collect_list(right_key).alias("_listed"))
    observed_keys = (
        observed_pairs.select(left_key, right_key)
        .distinct()
        .join(right.select(right_key), right_key, "left_semi")
        .groupBy(left_key, block)
        .agg(F.collect_list(right_key).alias("_met"))
    )
    missing_keys = F.coalesce(F.array_except("_listed", "_met"), "_listed")
    return (
        left.withColumn(
            "_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        .join(observed_keys, [left_key, "_block"], "left")
        .join(keys_by_block, "_block")
        .select(*left.columns, F.explode(missing_keys).alias(right_key))
        .join(right, right_key)
    )
