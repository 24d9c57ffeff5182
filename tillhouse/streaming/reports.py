"""Reports that are updated incrementally as orders and their lines arrive.

Each job upserts only the rows changed by a micro-batch into a table in `output_dir` (scratch space
by default), and returns the full table once it has processed all available input.

Joins with stored tables run per micro-batch rather than as stream-static joins. This allows lines
to be pre-aggregated, skewed partitions to be split, and the orders scan to be pruned to the batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_parts, hour_start, interval_seconds
from tillhouse.functions.money import safe_divide, sum_tally
from tillhouse.operators.conflicts import (
    merge_aggregates,
    filter_new_or_earlier,
    first_per_key,
    prune_by_id_ranges,
    filter_new_keys,
    get_stored_matches,
)
from tillhouse.operators.references import filter_by_foreign_key
from tillhouse.plans.answers import CATEGORY_MONTH, aggregate_by_category_month
from tillhouse.plans.sales import (
    sale_lines,
    get_orders_with_totals,
    with_category,
    with_dated_order,
)
from tillhouse.scratch import materialize
from tillhouse.sources.source import Source
from tillhouse.sources.store import Draft
from tillhouse.streaming.runner import DEFAULT_TRIGGER, Pace, read_stream, run_stream

LATE_AFTER_SECONDS = 24 * 3600


def stream_category_sales(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain units and revenue per category and month in `category_sales`."""
    report_table = "category_sales"

    def process_batch(store: Draft, items: DataFrame) -> None:
        source = Source(spark, source_dir)
        lines = with_dated_order(
            items, prune_by_id_ranges(source.orders, items, "order_id")
        )
        products = with_category(source.products, source.categories)
        monthly_totals = materialize(
            aggregate_by_category_month(lines, products, "product_id").drop("lines")
        )
        existing = store.read_or_empty(report_table, like=monthly_totals)
        store.upsert(
            report_table,
            merge_aggregates(monthly_totals, existing, CATEGORY_MONTH),
            CATEGORY_MONTH,
        )

    stream = read_stream(spark, source_dir, "retail_order_items", pace)
    return run_stream(stream, output_dir, report_table, process_batch, pace).read(
        report_table
    )


def stream_customer_lifetime_value(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain `customer_lifetime_value`: line count, spend, first/last order time per customer."""
    report_table = "customer_lifetime_value"
    key = ["customer_id"]

    def process_batch(store: Draft, items: DataFrame) -> None:
        orders = prune_by_id_ranges(Source(spark, source_dir).orders, items, "order_id")
        customer_totals = materialize(
            get_orders_with_totals(items, orders)
            .groupBy(key)
            .agg(
                F.sum("lines").alias("lines"),
                sum_tally().alias("total_purchase"),
                F.min("order_timestamp").alias("first_order_at"),
                F.max("order_timestamp").alias("last_order_at"),
            )
        )
        existing = store.read_or_empty(report_table, like=customer_totals)
        updates = merge_aggregates(
            customer_totals, existing, key, first_order_at=F.min, last_order_at=F.max
        )
        store.upsert(report_table, updates, key)

    stream = read_stream(spark, source_dir, "retail_order_items", pace)
    return run_stream(stream, output_dir, report_table, process_batch, pace).read(
        report_table
    )


def stream_weekly_avg_order_value(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain order count, revenue and average order value per year and ISO week.

    Results are written to `weekly_order_value`. Every line adds revenue. An order is counted in the
    first micro-batch with one of its lines, and tracked in `counted_orders` to avoid recounting it.
    """
    report_table = "weekly_order_value"
    counted_table = "counted_orders"
    key = ["year", "week"]

    def process_batch(store: Draft, items: DataFrame) -> None:
        orders = prune_by_id_ranges(Source(spark, source_dir).orders, items, "order_id")
        week_columns = calendar_parts("order_date", *key)
        order_totals = materialize(
            get_orders_with_totals(items, orders).select(
                "order_id", *week_columns, "tally"
            )
        )
        new_orders = order_totals.drop("tally")
        if counted_table in store:
            counted_orders = prune_by_id_ranges(
                store.read(counted_table), order_totals, "order_id"
            )
            new_orders = filter_new_keys(new_orders, counted_orders, ["order_id"])
        appended_orders = store.append(counted_table, new_orders)
        weekly_totals = materialize(
            order_totals.drop("order_id")
            .unionByName(appended_orders, allowMissingColumns=True)
            .groupBy(key)
            .agg(F.count("order_id").alias("orders"), sum_tally().alias("revenue"))
        )
        updates = merge_aggregates(
            weekly_totals, store.read_or_empty(report_table, like=weekly_totals), key
        )
        avg_order_value = safe_divide(F.col("revenue"), F.col("orders"))
        store.upsert(
            report_table, updates.withColumn("avg_order_value", avg_order_value), key
        )

    stream = read_stream(spark, source_dir, "retail_order_items", pace)
    return run_stream(stream, output_dir, report_table, process_batch, pace).read(
        report_table
    )


def stream_branch_hourly_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain order counts per branch and hour of sale in `branch_hourly_orders`.

    Also counts orders without a sales rep and orders sent more than a day after the sale.
    No stored table is needed, so deduplication and aggregation state stay in Spark's state store.
    """
    report_table = "branch_hourly_orders"
    headers = read_stream(spark, source_dir, "incoming_orders", pace)
    sold_at = F.col("order_timestamp")
    is_late = F.col("sent_at") > sold_at + interval_seconds(LATE_AFTER_SECONDS)
    hourly_counts = (
        deduplicate_stream(
            headers.dropna(subset=["branch_id", "order_timestamp"]), "order_id"
        )
        .groupBy("branch_id", hour_start(sold_at).alias("hour_start"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("employee_id").isNull()).alias("without_rep"),
            F.count_if(is_late).alias("late_orders"),
        )
    )

    def process_batch(store: Draft, updates: DataFrame) -> None:
        store.upsert(report_table, updates, ["branch_id", "hour_start"])

    return run_stream(
        hourly_counts, output_dir, report_table, process_batch, pace, stateful=True
    ).read(report_table)


def stream_first_branch_sales(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain `first_sales`: each product's first incoming sale at a branch that never sold it.

    A late-arriving line from an earlier order replaces the recorded first sale. Lines are buffered
    in `waiting_lines` until their header appears in `incoming_orders`.
    """
    report_table = "first_sales"
    key = ["product_id", "branch_id"]
    order_by = ["first_sold_at", "order_id"]
    # Materialize once to avoid rescanning all historical sales in every micro-batch.
    historical_keys = materialize(
        sale_lines(Source(spark, source_dir)).select(key).distinct()
    )

    def process_batch(store: Draft, lines: DataFrame) -> None:
        source = Source(spark, source_dir)
        lines = (
            lines.filter(F.col("quantity") > 0)
            .select("order_id", "product_id")
            .dropna()
        )
        waiting_lines = store.read_or_empty("waiting_lines", like=lines)
        lines = materialize(lines.union(waiting_lines).distinct())
        headers = prune_by_id_ranges(source.incoming_orders, lines, "order_id").select(
            "order_id", "branch_id", F.col("order_timestamp").alias("first_sold_at")
        )
        headers = materialize(
            get_stored_matches(headers, lines, ["order_id"]).distinct()
        )
        store.replace("waiting_lines", lines.join(headers, "order_id", "left_anti"))
        orders = filter_by_foreign_key(headers.dropna(), source.branches, "branch_id")
        sales = lines.join(orders, "order_id").select(*key, *order_by)
        earliest_sales = materialize(
            filter_by_foreign_key(
                first_per_key(sales, key, order_by), source.products, "product_id"
            )
        )
        new_sales = filter_new_keys(earliest_sales, historical_keys, key)
        existing = store.read_or_empty(report_table, like=new_sales)
        store.upsert(
            report_table, filter_new_or_earlier(new_sales, existing, key, order_by), key
        )

    stream = read_stream(spark, source_dir, "incoming_order_items", pace)
    return run_stream(
        stream, output_dir, report_table, process_batch, pace, retries=True
    ).read(report_table)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each `key` over the lifetime of the stream.

    Streaming deduplication shuffles all rows for a key to one task. To limit skew from heavily
    duplicated keys, a first pass salts the key with the input partition id and emits only one row
    per key and input partition.
    """
    partially_deduplicated = stream.withColumn(
        "_salt", F.spark_partition_id()
    ).dropDuplicates([key, "_salt"])
    return partially_deduplicated.drop("_salt").dropDuplicates([key])
