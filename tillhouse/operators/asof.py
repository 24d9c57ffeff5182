"""As-of join: match each row to the state in effect at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordered import with_preceding_aggregates


def as_of_join(
    df: DataFrame,
    changes: DataFrame,
    on: str,
    row_order: tuple[str, str],
    change_order: tuple[str, str],
    values: Sequence[str],
) -> DataFrame:
    """Add `values` from the latest change with the same `on` key at or before each row's time.

    `row_order` and `change_order` each name a non-null time column and a tiebreaker id. The values
    are null if there is no preceding change. Both sides are unioned into one timeline instead of
    joined, so the work is linear even if one key has most rows and most changes.
    """
    sort_columns = ["_time", "_is_row", "_tie"]

    def with_sort_columns(
        side: DataFrame, order: tuple[str, str], is_row: bool
    ) -> DataFrame:
        time, tiebreaker = order
        return side.withColumns(
            dict(zip(sort_columns, [F.col(time), F.lit(is_row), F.col(tiebreaker)]))
        )

    states = with_sort_columns(changes, change_order, False).select(
        on, *sort_columns, F.struct(*values).alias("_state")
    )
    timeline = with_sort_columns(df, row_order, True).unionByName(
        states, allowMissingColumns=True
    )
    return (
        with_preceding_aggregates(
            timeline, [on], sort_columns, latest={"_held": F.col("_state")}
        )
        .filter("_is_row")
        .select(*df.columns, "_held.*")
    )
