"""Foreign key checks and ON DELETE actions.

The key column has the same name in both tables and is unique in the parent. The child is always
the left side of the join, so Spark can either broadcast the parent or split a skewed partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import salted_lookup_join


def filter_by_foreign_key(
    children: DataFrame, parents: DataFrame, column: str
) -> DataFrame:
    """Return the child rows whose `column` matches a parent row."""
    return children.join(parents.select(column), column, "left_semi").select(
        children.columns
    )


def lookup_parents(children: DataFrame, **parents: DataFrame) -> DataFrame:
    """Left-join each named foreign key to its parent table, for use by `known` and `is_orphan`."""
    for column, parent in parents.items():
        lookup = parent.select(F.col(column).alias(_found_column_name(column)))
        children = children.join(
            lookup, F.col(column) == F.col(_found_column_name(column)), "left"
        )
    return children


def lookup_parents_salted(
    children: DataFrame, keys_df: DataFrame, **parents: DataFrame
) -> DataFrame:
    """Like `lookup_parents`, but salt the keys that are skewed in `keys_df`, such as a feed."""
    for column, parent in parents.items():
        lookup = parent.select(column, F.col(column).alias(_found_column_name(column)))
        children = salted_lookup_join(children, lookup, [column], keys_df)
    return children


def known(column: str) -> Column:
    """Check that the key matches a parent (false for null keys). Requires `lookup_parents`."""
    return F.col(_found_column_name(column)).isNotNull()


def is_orphan(column: str) -> Column:
    """Check that the key is non-null and has no matching parent. Requires `lookup_parents`."""
    return F.col(column).isNotNull() & ~known(column)


def nullify_orphan_keys(
    children: DataFrame, parents: DataFrame, column: str
) -> DataFrame:
    """Keep all child rows, setting `column` to null where it has no matching parent."""
    joined = lookup_parents(children, **{column: parents})
    return joined.withColumn(column, F.col(_found_column_name(column))).select(
        children.columns
    )


def cascade(children: DataFrame, deleted: DataFrame, column: str) -> DataFrame:
    """Apply ON DELETE CASCADE: drop child rows that reference a deleted parent."""
    return children.join(deleted.select(column), column, "left_anti").select(
        children.columns
    )


def set_null(children: DataFrame, deleted: DataFrame, column: str) -> DataFrame:
    """Apply ON DELETE SET NULL: keep all child rows and null out references to deleted parents."""
    joined = lookup_parents(children, **{column: deleted})
    return joined.withColumn(column, F.when(~known(column), F.col(column))).select(
        children.columns
    )


def _found_column_name(column: str) -> str:
    return f"_found_{column}"
