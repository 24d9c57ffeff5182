"""Star schema for the sales plans, backed by a loaded warehouse or by the source tables.

Jobs that take a `folder` accept either. Joining products by surrogate key attributes a sale to the
product version it was loaded with; joining by natural id attributes it to the current version.
"""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, date_from_key
from tillhouse.functions.money import with_tally
from tillhouse.plans.sales import (
    filter_dated_orders,
    aggregate_by_order,
    get_orders_with_totals,
    with_category,
    with_dated_order,
    with_region,
)
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.sources.source import Source
from tillhouse.sources.store import Snapshot

ORDER_DIMENSIONS = ("branch", "customer", "employee")
DIMENSIONS = ("product", *ORDER_DIMENSIONS)

_SOURCE_TABLES = {
    "product": "retail_products",
    "branch": "retail_branches",
    "customer": "retail_customers",
    "employee": "retail_employees",
}


class Star(ABC):
    """Sales facts that reference four dimensions, each by `<dimension>_key` and `<dimension>_id`.

    The dimensions are named product, branch, customer and employee.
    """

    @abstractmethod
    def items(self) -> DataFrame:
        """Return all order items, even without a dated order, for plans that need no order data."""

    @abstractmethod
    def during(self, start: date, end: date) -> "Star":
        """Return a star limited to sales in [`start`, `end`), using predicate pushdown."""

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return sale lines: order_id, order_date, keys and ids, quantity, unit_price and tally."""

    @abstractmethod
    def orders(self) -> DataFrame:
        """Return sale lines aggregated per order into `lines`, `units` and `tally`."""

    @abstractmethod
    def takings(self) -> DataFrame:
        """Return `lines` or `orders`, whichever is cheaper, for plans that only sum `tally`."""

    @abstractmethod
    def days(self) -> DataFrame:
        """Return `full_date` values spanning all dated orders, including those without items."""

    @abstractmethod
    def dimension(self, name: str) -> DataFrame:
        """Return a dimension with its keys, including all historical versions."""

    @abstractmethod
    def known(self, name: str) -> DataFrame:
        """Return one row per known id, even if its category or region is unknown."""

    def current(self, name: str) -> DataFrame:
        """Return a dimension without its expired versions."""
        dim_df = self.dimension(name)
        return dim_df.filter("is_current") if "is_current" in dim_df.columns else dim_df


class WarehouseStar(Star):
    """Star schema over a published warehouse snapshot, where items are already joined to orders."""

    def __init__(self, warehouse: Snapshot, facts: DataFrame | None = None):
        self._warehouse = warehouse
        self._chosen_facts = facts

    def items(self) -> DataFrame:
        columns = SOURCE_SCHEMAS["retail_order_items"].names
        facts_df, excluded_df = map(
            self._warehouse.read, ("fact_retail", "set_aside_items")
        )
        return facts_df.select(columns).union(excluded_df.select(columns))

    def during(self, start: date, end: date) -> Star:
        date_key_col = F.col("date_key")
        in_range = (date_key_col >= date_key(F.lit(start))) & (
            date_key_col < date_key(F.lit(end))
        )
        return WarehouseStar(self._warehouse, self._facts().filter(in_range))

    def lines(self) -> DataFrame:
        return _with_order_date(with_tally(self._facts()))

    def orders(self) -> DataFrame:
        # An order may have been resent with a different header. Use the first one loaded.
        dim_columns = [
            f"{name}_{suffix}" for name in ORDER_DIMENSIONS for suffix in ("key", "id")
        ]
        header_aggs = [
            F.min_by(name, "fact_key").alias(name)
            for name in ("date_key", *dim_columns)
        ]
        return _with_order_date(aggregate_by_order(self._facts(), *header_aggs))

    def takings(self) -> DataFrame:
        return self.lines()

    def days(self) -> DataFrame:
        return self._warehouse.read("dim_time")

    def dimension(self, name: str) -> DataFrame:
        return self._warehouse.read(f"dim_{name}")

    def known(self, name: str) -> DataFrame:
        return self.current(name).drop(f"{name}_key")

    def _facts(self) -> DataFrame:
        filtered_df = self._chosen_facts
        return (
            self._warehouse.read("fact_retail") if filtered_df is None else filtered_df
        )


class SourceStar(Star):
    """Star schema view directly over the source tables, using natural ids as dimension keys."""

    def __init__(self, source: Source, orders: DataFrame | None = None):
        self._source, self._chosen_orders = source, orders

    def items(self) -> DataFrame:
        return self._source.order_items

    def during(self, start: date, end: date) -> Star:
        order_ts = F.col("order_timestamp")
        start_ts, end_ts = (F.lit(day).cast("timestamp_ntz") for day in (start, end))
        in_range = (order_ts >= start_ts) & (order_ts < end_ts)
        return SourceStar(self._source, self._headers().filter(in_range))

    def lines(self) -> DataFrame:
        return _with_natural_keys(
            with_dated_order(self.items(), self._headers()), *DIMENSIONS
        )

    def orders(self) -> DataFrame:
        return _with_natural_keys(
            get_orders_with_totals(self.items(), self._headers()), *ORDER_DIMENSIONS
        )

    def takings(self) -> DataFrame:
        return self.orders()

    def days(self) -> DataFrame:
        return filter_dated_orders(self._source.orders).select(
            F.col("order_date").alias("full_date")
        )

    def dimension(self, name: str) -> DataFrame:
        return _with_natural_keys(get_dimension_members(self._source, name), name)

    def known(self, name: str) -> DataFrame:
        return self._source.table(_SOURCE_TABLES[name])

    def _headers(self) -> DataFrame:
        return (
            self._source.orders if self._chosen_orders is None else self._chosen_orders
        )


def open_star(spark: SparkSession, folder: str) -> Star:
    """Open the warehouse published in `folder`, falling back to a view of its source tables."""
    snapshot = Snapshot(spark, folder)
    if "fact_retail" in snapshot:
        return WarehouseStar(snapshot)
    return SourceStar(Source(spark, folder))


def get_dimension_members(source: Source, name: str) -> DataFrame:
    """Return a dimension's source rows, denormalized with their parent table where applicable."""
    match name:
        case "product":
            return with_category(source.products, source.categories)
        case "branch":
            return with_region(source.branches, source.regions)
        case "customer":
            return source.customers
        case "employee":
            # Sales are attributed to the order's branch, not the rep's current branch.
            return source.employees.drop("branch_id")
    raise ValueError(f"unknown dimension {name!r}")


def _with_order_date(facts_df: DataFrame) -> DataFrame:
    return facts_df.withColumn("order_date", date_from_key(F.col("date_key")))


def _with_natural_keys(df: DataFrame, *dimensions: str) -> DataFrame:
    return df.withColumns({f"{name}_key": F.col(f"{name}_id") for name in dimensions})
