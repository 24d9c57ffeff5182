"""Point-of-sale streaming jobs: order intake, fact lines, and alerts for orders without lines.

These jobs keep their state in tables published to `output_dir` (scratch space by default), so the
state can be queried and late-arriving rows can correct earlier results. Each micro-batch prunes its
scans of the growing tables to its own order id ranges.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import hour_start, interval_seconds
from tillhouse.functions.rules import first_matching_label
from tillhouse.intake.inserts import get_new_items
from tillhouse.intake.screening import (
    NO_ORDER,
    filter_invalid,
    filter_valid,
    validate_headers,
    validate_sale_lines,
)
from tillhouse.operators.conflicts import (
    filter_new_or_earlier,
    build_id_range_filter,
    prune_by_id_ranges,
    filter_new_keys,
    get_stored_matches,
)
from tillhouse.operators.references import (
    known,
    lookup_parents,
    nullify_orphan_keys,
    filter_by_foreign_key,
)
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import ITEM_KEY
from tillhouse.sources.source import Source
from tillhouse.sources.store import Draft, Snapshot
from tillhouse.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    split_headers_and_lines,
    read_stream,
    read_order_streams,
    run_stream,
)
from tillhouse.warehouse.fact import SALE_COLUMNS, with_measures

_SECONDS_PER_HOUR = 3600
_ORPHAN_REASONS = ("bad_customer", "bad_branch")


def stream_order_intake(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Route each new order header to `accepted_orders` or `quarantined_orders`.

    Each order is validated once, on first arrival. Returns all processed orders with a `status`.
    """

    def process_batch(store: Draft, headers: DataFrame) -> None:
        if "accepted_orders" in store:
            processed = prune_by_id_ranges(
                _read_processed_orders(store), headers, "order_id"
            )
            headers = materialize(
                filter_new_keys(headers.distinct(), processed, ["order_id"])
            )
        validated = materialize(validate_headers(headers, Source(spark, source_dir)))
        store.append("accepted_orders", filter_valid(validated))
        store.append(
            "quarantined_orders",
            filter_invalid(validated).withColumnRenamed("reason", "status"),
        )

    stream = read_stream(spark, source_dir, "incoming_orders", pace)
    store = run_stream(stream, output_dir, "order_intake", process_batch, pace)
    return _read_processed_orders(store).select(
        "order_id", "order_timestamp", "sent_at", "status"
    )


def stream_fact_append(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Write a row to `fact_lines` once a valid line and its header have both arrived.

    Lines are buffered in `waiting_lines` until their header arrives (with no timeout), and in
    `held_back_lines` until their customer and branch exist. Invalid lines go to
    `quarantined_lines`. Lines are deduplicated by order and product, keeping the lowest line_id
    even if it arrives last. Returns all fact lines written so far.
    """

    def process_batch(store: Draft, batch: DataFrame) -> None:
        source = Source(spark, source_dir)
        headers, lines = split_headers_and_lines(batch)
        headers = store.append_new("order_headers", headers.distinct(), "order_id")
        waiting_lines = store.read_or_empty("waiting_lines", like=lines)
        lines = lines.unionByName(
            filter_by_foreign_key(waiting_lines, headers, "order_id")
        )
        if "held_back_lines" in store:
            orphan_lines = store.read("held_back_lines").withColumn(
                "reason", F.lit(None).cast("string")
            )
            lines = lines.union(
                filter_valid(_flag_orphan_orders(orphan_lines, source)).select(
                    lines.columns
                )
            )
        lines = materialize(lines)
        range_filter = build_id_range_filter(lines, "order_id")
        headers = get_stored_matches(
            store.read("order_headers").filter(range_filter), lines, ["order_id"]
        )
        validated = materialize(
            _flag_orphan_orders(
                validate_sale_lines(lines, headers, source.products), source
            )
        )
        fact_upserts = _build_fact_upserts(
            filter_valid(validated), source, store, range_filter
        )
        is_missing_header = F.col("reason") == NO_ORDER
        is_orphan = F.col("reason").isin(*_ORPHAN_REASONS)
        invalid_lines = validated.filter(~is_missing_header & ~is_orphan)

        def update_pending_lines(table_name: str, pending: DataFrame) -> None:
            unprocessed = store.read_or_empty(table_name, like=pending).join(
                lines, "line_id", "left_anti"
            )
            store.replace(table_name, pending.unionByName(unprocessed))

        run_concurrently(
            spark,
            [
                lambda: store.upsert("fact_lines", fact_upserts, ITEM_KEY),
                lambda: update_pending_lines(
                    "waiting_lines",
                    validated.filter(is_missing_header).select(lines.columns),
                ),
                lambda: update_pending_lines(
                    "held_back_lines", validated.filter(is_orphan)
                ),
                lambda: store.append_new("quarantined_lines", invalid_lines, "line_id"),
            ],
        )

    stream = read_order_streams(spark, source_dir, pace)
    store = run_stream(
        stream, output_dir, "fact_append", process_batch, pace, retries=True
    )
    return store.read("fact_lines").drop("line_id")


def stream_orders_without_items(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain `alerts` for orders that have no line sent within an hour of their header.

    An order stays in `waiting_orders` until the line feed's event time passes its one-hour deadline
    or the job has caught up. An alert is marked `withdrawn` if a line sent on time arrives late.
    Only changed alerts are written. Returns the active alerts.
    """

    def upsert_alerts(store: Draft, orders: DataFrame, withdrawn: Column) -> None:
        alerts = orders.select(
            "order_id", "branch_id", "sent_at", withdrawn.alias("withdrawn")
        )
        store.upsert("alerts", alerts, ["order_id"])

    def process_batch(store: Draft, batch: DataFrame) -> None:
        headers, lines = split_headers_and_lines(batch)
        new_line_times = store.append("line_times", _get_hourly_line_bounds(lines))
        watermark = new_line_times.select("last")
        watermark = watermark.union(store.read_or_empty("latest_line", like=watermark))
        watermark = store.replace(
            "latest_line", watermark.agg(F.max("last").alias("last"))
        )

        orders = headers.select("order_id", "branch_id", "sent_at")
        orders = orders.union(store.read_or_empty("waiting_orders", like=orders))
        range_filter = build_id_range_filter(
            orders.select("order_id").union(lines.select("order_id")), "order_id"
        )
        active_alerts = orders.limit(0)
        if "alerts" in store:
            active_alerts = (
                store.read("alerts")
                .filter(range_filter & ~F.col("withdrawn"))
                .drop("withdrawn")
            )
        orders = orders.union(
            filter_by_foreign_key(active_alerts, new_line_times, "order_id")
        ).distinct()
        flagged_orders = _with_timely_flag(
            orders, store.read("line_times").filter(range_filter)
        )
        flagged_orders = materialize(
            lookup_parents(flagged_orders, order_id=active_alerts)
        )

        has_timely_line = F.col("timely")
        has_alert = known("order_id")
        is_overdue = F.coalesce(
            F.col("sent_at") + interval_seconds(_SECONDS_PER_HOUR) < watermark.scalar(),
            F.lit(False),
        )
        alert_changed = F.when(has_alert, has_timely_line).otherwise(
            ~has_timely_line & is_overdue
        )
        upsert_alerts(
            store, flagged_orders.filter(alert_changed), withdrawn=has_timely_line
        )
        waiting_orders = flagged_orders.filter(
            ~has_alert & ~has_timely_line & ~is_overdue
        )
        store.replace("waiting_orders", waiting_orders.select(orders.columns))

    stream = read_order_streams(spark, source_dir, pace)
    snapshot = run_stream(
        stream, output_dir, "orders_without_items", process_batch, pace
    )
    store = Draft(spark, snapshot.root)
    if store.has_rows("waiting_orders"):
        waiting_orders = store.read("waiting_orders")
        upsert_alerts(store, waiting_orders, withdrawn=F.lit(False))
        store.replace("waiting_orders", waiting_orders.limit(0))
        store.publish()
    return store.read("alerts").filter(~F.col("withdrawn")).drop("withdrawn")


def _read_processed_orders(store: Snapshot) -> DataFrame:
    accepted = store.read("accepted_orders").withColumn("status", F.lit("accepted"))
    return accepted.unionByName(store.read("quarantined_orders"))


def _flag_orphan_orders(validated: DataFrame, source: Source) -> DataFrame:
    orphan_conditions = ~known("customer_id"), ~known("branch_id")
    orphan_reason = first_matching_label(dict(zip(_ORPHAN_REASONS, orphan_conditions)))
    customers = get_stored_matches(source.customers, validated, ["customer_id"])
    joined = lookup_parents(validated, customer_id=customers, branch_id=source.branches)
    return joined.withColumn("reason", F.coalesce("reason", orphan_reason)).select(
        validated.columns
    )


def _build_fact_upserts(
    valid_lines: DataFrame, source: Source, store: Snapshot, range_filter: Column
) -> DataFrame:
    """Return fact lines whose (order_id, product_id) key is new or stored with a higher line_id."""
    lines = with_measures(
        get_new_items(valid_lines, source.order_items.filter(range_filter))
    )
    sales = nullify_orphan_keys(lines, source.employees, "employee_id").select(
        *SALE_COLUMNS, "line_id"
    )
    if "fact_lines" not in store:
        return sales
    existing = store.read("fact_lines").filter(range_filter)
    return filter_new_or_earlier(materialize(sales), existing, ITEM_KEY, ["line_id"])


def _get_hourly_line_bounds(lines: DataFrame) -> DataFrame:
    """Return the earliest and latest line `sent_at` for each order and clock hour.

    These bounds are sufficient: if any line in a clock hour falls within a two-hour window, so does
    at least one of the bounds.
    """
    return (
        lines.groupBy("order_id", hour_start(F.col("sent_at")).alias("hour"))
        .agg(F.min("sent_at").alias("first"), F.max("sent_at").alias("last"))
        .drop("hour")
    )


def _with_timely_flag(orders: DataFrame, line_times: DataFrame) -> DataFrame:
    """Add a `timely` column that is true if a line was sent within an hour of the order header."""
    matched_times = get_stored_matches(line_times, orders, ["order_id"])
    bounds = F.col("sent_at") - interval_seconds(_SECONDS_PER_HOUR), F.col(
        "sent_at"
    ) + interval_seconds(_SECONDS_PER_HOUR)
    has_timely_line = (
        F.count_if(F.col("first").between(*bounds) | F.col("last").between(*bounds)) > 0
    )
    joined = orders.join(matched_times, "order_id", "left")
    return joined.groupBy(orders.columns).agg(has_timely_line.alias("timely"))
