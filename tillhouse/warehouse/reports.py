"""Materialized dashboard reports and the incrementally refreshed category sales report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key
from tillhouse.functions.money import TOTAL_TYPE, sum_amounts, with_tally
from tillhouse.intake.inserts import get_new_items
from tillhouse.intake.screening import filter_valid, validate_sale_lines
from tillhouse.operators.conflicts import merge_aggregates
from tillhouse.operators.sizing import scale_tasks_to_input
from tillhouse.operators.stack import union_all
from tillhouse.plans import answers
from tillhouse.plans.answers import CATEGORY_MONTH, aggregate_by_category_month
from tillhouse.plans.sales import filter_dated_orders, sale_lines, with_category
from tillhouse.plans.star import DIMENSIONS, SourceStar, Star, WarehouseStar
from tillhouse.scratch import materialize, create_scratch_folder
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import ITEM_KEY
from tillhouse.sources.source import Source
from tillhouse.sources.store import Draft, Snapshot
from tillhouse.warehouse.dimensions import LOAD_DATE, open_warehouse
from tillhouse.warehouse.fact import FACT_TABLE
from tillhouse.warehouse.load import ABORTED, load_empty_tables, source_problems

DASHBOARD_REPORTS = {
    "category_sales_by_month": answers.monthly_category_sales,
    "revenue_by_branch": answers.branch_revenue,
    "revenue_by_region": answers.region_revenue,
    "top_decile_customer_categories": answers.top_decile_categories,
    "weekly_avg_order_value": answers.weekly_order_value,
    "unsold_products_by_branch": answers.unsold_pairs,
    "rep_performance_by_quarter": answers.quarterly_rep_revenue,
}

CATEGORY_SALES_TABLE = "category_sales"
MERGED_LINES_TABLE = "category_sales_merged_lines"


def dashboard_refresh(
    spark: SparkSession, folder: str, report_dir: str | None = None
) -> DataFrame:
    """Overwrite the seven dashboard reports in `report_dir` from a single warehouse snapshot.

    `folder` is the warehouse directory. If it contains source tables instead, they are first loaded
    into scratch space. If invalid sale lines abort that load, the reports use a temporary star
    schema that includes them. Duplicate keys or missing required values in the source raise
    `ValueError`, leaving existing reports unchanged. Returns each written report's row count and
    revenue.
    """
    star = _get_or_load_star_schema(spark, folder)
    reports = Draft(spark, report_dir or create_scratch_folder(spark, "reports"))

    def write_report(name: str) -> None:
        reports.replace(name, DASHBOARD_REPORTS[name](star))

    run_concurrently(spark, [partial(write_report, name) for name in DASHBOARD_REPORTS])
    reports.publish()
    return union_all(
        _summarize_report(name, reports.read(name)) for name in DASHBOARD_REPORTS
    )


def refresh_category_sales(
    spark: SparkSession, source_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Merge new sales from the feeds into the monthly category report, and return the report.

    The report is built from the source tables if it is missing from `report_dir`. Only rows with
    new sale lines are upserted. Merged lines are published with them, so reruns are idempotent.
    """
    source = Source(spark, source_dir)
    reports = Draft(spark, report_dir or create_scratch_folder(spark, "reports"))
    products = with_category(source.products, source.categories)
    if CATEGORY_SALES_TABLE not in reports:
        monthly_sales = aggregate_by_category_month(
            sale_lines(source), products, "product_id"
        ).drop("lines")
        reports.replace(
            CATEGORY_SALES_TABLE,
            monthly_sales.withColumn("added_lines", F.lit(0).cast("bigint")),
        )
        reports.publish()
    feed = validate_sale_lines(
        source.incoming_order_items, source.incoming_orders, source.products
    )
    feed = materialize(
        filter_valid(feed).select(
            *ITEM_KEY, "line_id", "order_timestamp", "quantity", "unit_price"
        )
    )
    merged_lines = reports.read_or_empty(MERGED_LINES_TABLE, like=feed)
    processed_keys = source.order_items.select(ITEM_KEY).unionByName(
        merged_lines.select(ITEM_KEY)
    )
    new_lines = filter_dated_orders(
        reports.append(MERGED_LINES_TABLE, get_new_items(feed, processed_keys))
    )
    incremental_sales = aggregate_by_category_month(
        with_tally(new_lines), products, "product_id"
    )
    updated_totals = merge_aggregates(
        materialize(incremental_sales.withColumnRenamed("lines", "added_lines")),
        reports.read(CATEGORY_SALES_TABLE),
        CATEGORY_MONTH,
    )
    reports.upsert(CATEGORY_SALES_TABLE, updated_totals, CATEGORY_MONTH)
    reports.publish()
    return reports.read(CATEGORY_SALES_TABLE)


def _get_or_load_star_schema(spark: SparkSession, folder: str) -> Star:
    snapshot = Snapshot(spark, folder)
    if FACT_TABLE in snapshot:
        return WarehouseStar(snapshot)
    source = Source(spark, folder)
    warehouse = open_warehouse(spark, None)
    # The load sorts every sale line, so scale the task count with the input to avoid spills.
    with scale_tasks_to_input(source.order_items, source.orders):
        statuses = load_empty_tables(warehouse, source, LOAD_DATE)
    if statuses[FACT_TABLE] == ABORTED:
        if errors := source_problems(source):
            raise ValueError(
                f"no reports can be made from {folder}: {'; '.join(errors)}"
            )
        return _build_reporting_star_schema(source)
    return WarehouseStar(warehouse)


def _build_reporting_star_schema(source: Source) -> Star:
    """Write an unpublished star schema of all sale lines, valid or not, using natural keys."""
    source_star = SourceStar(source)
    staging = open_warehouse(source.spark, None)
    lines = source_star.lines().withColumn("date_key", date_key("order_date"))
    tables = {f"dim_{name}": source_star.dimension(name) for name in DIMENSIONS}
    tables[FACT_TABLE] = lines.drop("order_timestamp", "order_date", "tally")
    run_concurrently(
        source.spark, [partial(staging.replace, *table) for table in tables.items()]
    )
    return WarehouseStar(staging)


def _summarize_report(name: str, report: DataFrame) -> DataFrame:
    revenue_columns = [
        column for column in report.columns if column in ("revenue", "total_revenue")
    ]
    revenue = (
        sum_amounts(revenue_columns[0])
        if revenue_columns
        else F.lit(None).cast(TOTAL_TYPE)
    )
    return report.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("row_count"),
        revenue.alias("revenue"),
    )
