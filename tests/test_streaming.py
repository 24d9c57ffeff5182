"""Streams give the batch answer however their input is split, and wherever they are stopped."""

import os
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.support import (
    SHOP_TABLES,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_table,
)
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.store import Draft, Snapshot
from tillhouse.sql_specs import load_sql_spec
from tillhouse.streaming import history, orders, reports
from tillhouse.streaming.runner import Pace

POS_TABLES = ["incoming_orders", "incoming_order_items"]

STREAMED_TABLES = {
    orders.stream_order_intake: ["incoming_orders"],
    orders.stream_fact_append: POS_TABLES,
    orders.stream_orders_without_items: POS_TABLES,
    reports.stream_category_sales: ["retail_order_items"],
    reports.stream_customer_lifetime_value: ["retail_order_items"],
    reports.stream_weekly_avg_order_value: ["retail_order_items"],
    reports.stream_branch_hourly_orders: ["incoming_orders"],
    reports.stream_first_branch_sales: ["incoming_order_items"],
    history.stream_product_scd2: ["product_updates"],
}

NOON = "2025-01-03 12:00"


class Feeds:
    """A source folder whose `streamed` tables start empty and get their rows file by file."""

    def __init__(self, folder: Path, tables: dict, streamed: list[str]):
        self.source = str(folder / "source")
        self.output = str(folder / "output")
        for table in SCHEMAS:
            path = Path(self.source, f"{table}.parquet")
            if table in streamed:
                path.mkdir(parents=True)
            else:
                write_table(path, table, tables.get(table, []))

    def deliver(self, table: str, rows: list[tuple], age_days: int = 0) -> None:
        folder = Path(self.source, f"{table}.parquet")
        arriving = folder / "_arriving"
        written_at = time.time() - age_days * 86_400
        write_table(arriving, table, rows)
        os.utime(arriving, (written_at, written_at))
        arriving.rename(folder / f"{len(list(folder.iterdir()))}.parquet")


@contextmanager
def running(spark, job, feeds: Feeds):
    """Keep `job` running. Yields a function that waits for a number of published batches."""
    session = spark.newSession()

    def after_batches(batches: int) -> Snapshot:
        deadline = time.monotonic() + 60
        while (tables := Snapshot(spark, feeds.output)).version < batches:
            assert time.monotonic() < deadline and not stream.done()
            time.sleep(0.2)
        return tables

    with ThreadPoolExecutor() as pool:
        stream = pool.submit(
            job, session, feeds.source, feeds.output, Pace(every="1 second")
        )
        try:
            yield after_batches
        finally:
            for query in session.streams.active:
                query.stop()


def _run_with_stops(spark, job, folder: Path, stops: dict) -> tuple:
    """Three shuffled batches. The second is stopped before it publishes, and then just after."""
    tables = generate_edge_case_tables(seed=2)
    feeds = Feeds(folder, tables, STREAMED_TABLES[job])
    for table in STREAMED_TABLES[job]:
        random.Random(4).shuffle(tables[table])

    def deliver(part: int) -> None:
        for table in STREAMED_TABLES[job]:
            feeds.deliver(table, tables[table][part::3])

    def run():
        return job(spark, feeds.source, feeds.output, Pace(max_files=1))

    deliver(0)
    run()
    deliver(1)
    deliver(2)
    for moment in ("before", "after"):
        stops[Snapshot(spark, feeds.output).root] = moment
        with pytest.raises(StreamingQueryException, match=f"stopped {moment}"):
            run()
    return run().toArrow(), run_sql(feeds.source, load_sql_spec(job.__name__))


@pytest.fixture(scope="module")
def stopped_runs(spark, tmp_path_factory):
    """Runs all jobs at once, with a `publish` that fails on request."""
    stops, publish = {}, Draft.publish

    def publish_or_stop(draft: Draft) -> None:
        moment = stops.pop(draft.root, None)
        if moment != "before":
            publish(draft)
        if moment:
            raise InterruptedError(f"stopped {moment} publishing")

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        patch.setattr(Draft, "publish", publish_or_stop)
        return {
            job: pool.submit(
                _run_with_stops, spark, job, tmp_path_factory.mktemp("stream"), stops
            )
            for job in STREAMED_TABLES
        }


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_no_row_is_lost_or_repeated_across_batches_and_stops(stopped_runs, job):
    actual, expected = stopped_runs[job].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


def test_a_line_waits_for_its_header_and_yields_to_a_lower_line_id(spark, tmp_path):
    feeds = Feeds(tmp_path, SHOP_TABLES, POS_TABLES)

    def quantities():
        return collect_sorted_rows(
            orders.stream_fact_append(spark, feeds.source, feeds.output), "quantity"
        )

    assert quantities() == []
    faulty = (9, 3, 99, 1, "4.00", NOON)
    feeds.deliver("incoming_order_items", [(8, 3, 30, 8, "4.00", NOON), faulty])
    assert quantities() == []
    feeds.deliver("incoming_orders", [(3, 40, NOON, 10, 20, False, NOON)])
    assert quantities() == [(8,)]
    feeds.deliver("incoming_order_items", [(7, 3, 30, 7, "4.00", NOON), faulty])
    assert quantities() == [(7,)]
    tables = Snapshot(spark, feeds.output)
    quarantine = tables.read("quarantined_lines")
    assert collect_sorted_rows(quarantine, "line_id", "reason") == [
        (9, "unknown_product")
    ]
    assert not tables.has_rows("waiting_lines")


def test_a_held_back_line_is_written_once_its_customer_is_known(spark, tmp_path):
    feeds = Feeds(tmp_path, SHOP_TABLES, [*POS_TABLES, "retail_customers"])
    feeds.deliver("incoming_orders", [(3, 40, NOON, 10, 20, False, NOON)])
    feeds.deliver("incoming_order_items", [(8, 3, 30, 8, "4.00", NOON)])
    assert orders.stream_fact_append(spark, feeds.source, feeds.output).isEmpty()
    feeds.deliver("retail_customers", SHOP_TABLES["retail_customers"])
    assert orders.stream_fact_append(spark, feeds.source, feeds.output).count() == 1
    tables = Snapshot(spark, feeds.output)
    assert not tables.has_rows("held_back_lines") and not tables.has_rows(
        "quarantined_lines"
    )


def test_a_first_sale_counts_even_if_its_line_comes_before_its_header(spark, tmp_path):
    feeds = Feeds(tmp_path, SHOP_TABLES, POS_TABLES)
    feeds.deliver("incoming_order_items", [(8, 3, 31, 1, "12.50", NOON)])
    assert reports.stream_first_branch_sales(
        spark, feeds.source, feeds.output
    ).isEmpty()
    feeds.deliver("incoming_orders", [(3, 40, NOON, 11, 20, False, NOON)])
    resumed = reports.stream_first_branch_sales(spark, feeds.source, feeds.output)
    assert collect_sorted_rows(resumed, "product_id", "branch_id", "order_id") == [
        (31, 11, 3)
    ]
    assert not Snapshot(spark, feeds.output).has_rows("waiting_lines")


def test_a_small_batch_skips_old_files_even_with_one_late_id(spark, tmp_path):
    feeds = Feeds(tmp_path, SHOP_TABLES, [*POS_TABLES, "retail_order_items"])
    feeds.deliver(
        "retail_order_items", [(order, 30, 1, "4.00") for order in range(100, 900)]
    )
    # The rows of this file are damaged on purpose. Only its footer can still be read.
    [old] = Path(feeds.source, "retail_order_items.parquet").iterdir()
    old.write_bytes(old.read_bytes()[:4] + b"\xff" * 2000 + old.read_bytes()[2004:])
    ids = [7, 1000, 1001, 1002]
    feeds.deliver(
        "incoming_orders", [(order, 40, NOON, 10, 20, False, NOON) for order in ids]
    )
    feeds.deliver(
        "incoming_order_items", [(order, order, 30, 1, "4.00", NOON) for order in ids]
    )
    assert orders.stream_fact_append(spark, feeds.source, feeds.output).count() == 4


def test_an_alert_is_withdrawn_only_for_a_line_that_was_sent_in_time(spark, tmp_path):
    feeds = Feeds(tmp_path, SHOP_TABLES, POS_TABLES)

    def alerts():
        result = orders.stream_orders_without_items(spark, feeds.source, feeds.output)
        return collect_sorted_rows(result, "order_id")

    feeds.deliver(
        "incoming_orders", [(order, 40, NOON, 10, 20, False, NOON) for order in (3, 4)]
    )
    assert alerts() == [(3,), (4,)]
    feeds.deliver(
        "incoming_order_items",
        [
            (1, 3, 30, 1, "4.00", "2025-01-03 13:00"),
            (2, 4, 30, 1, "4.00", "2025-01-03 13:00:01"),
        ],
    )
    assert alerts() == [(4,)]


def test_a_running_stream_takes_a_file_written_long_before_it_arrived(spark, tmp_path):
    feeds = Feeds(tmp_path, SHOP_TABLES, ["incoming_orders"])
    feeds.deliver("incoming_orders", [(3, 40, NOON, 10, 20, False, NOON)])
    with running(spark, orders.stream_order_intake, feeds) as after_batches:
        after_batches(1)
        feeds.deliver(
            "incoming_orders", [(4, 40, NOON, 10, 20, False, NOON)], age_days=365
        )
        assert collect_sorted_rows(
            after_batches(2).read("accepted_orders"), "order_id"
        ) == [(3,), (4,)]


def test_a_stream_refuses_to_start_over_on_tables_that_it_has_filled(spark, tmp_path):
    feeds = Feeds(tmp_path, SHOP_TABLES, [])
    reports.stream_category_sales(spark, feeds.source, feeds.output)
    restored = tmp_path / "restored"
    shutil.copytree(
        feeds.output, restored, ignore=shutil.ignore_patterns("_checkpoints")
    )
    with pytest.raises(StreamingQueryException, match="count twice"):
        reports.stream_category_sales(spark, feeds.source, str(restored))


def test_a_running_stream_holds_an_alert_back_until_its_hour_has_passed(
    spark, tmp_path
):
    feeds = Feeds(tmp_path, SHOP_TABLES, POS_TABLES)
    feeds.deliver("incoming_orders", [(3, 40, NOON, 10, 20, False, NOON)])
    with running(spark, orders.stream_orders_without_items, feeds) as after_batches:
        assert not after_batches(1).has_rows("alerts")
        feeds.deliver(
            "incoming_order_items", [(1, 4, 30, 1, "4.00", "2025-01-03 14:00")]
        )
        assert collect_sorted_rows(after_batches(2).read("alerts"), "order_id") == [
            (3,)
        ]


def test_a_missing_feed_is_an_error_rather_than_an_empty_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="incoming_orders"):
        orders.stream_order_intake(spark, str(tmp_path))
