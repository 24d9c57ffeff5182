"""Test the physical plan properties required to scale to large tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    SHOP_TABLES,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_shop,
    write_table,
)
from tillhouse.intake.deletes import delete_by_id
from tillhouse.intake.inserts import order_intake
from tillhouse.models.forecast import category_units_forecast
from tillhouse.models.recommendations import customer_product_recommendations
from tillhouse.operators import sizing
from tillhouse.operators.ordered import with_rank
from tillhouse.operators.sizing import fits_in_broadcast
from tillhouse.operators.skew import salted_lookup_join
from tillhouse.plans import answers, branches, customers, questions, trends
from tillhouse.plans.sales import with_category
from tillhouse.plans.star import SourceStar
from tillhouse.quality.constraints import duplicate_key_check
from tillhouse.sources.files import FileSystem
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.sources.source import Source, WorkingCopy
from tillhouse.sql_specs import load_sql_spec
from tillhouse.warehouse.fact import resolve_item_keys
from tillhouse.warehouse.increments import fact_incremental_append
from tillhouse.warehouse.load import load_retail_fact
from tillhouse.warehouse.reports import dashboard_refresh


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "query", [trends.weekly_order_value_trend, customers.customer_decile_migration]
)
def test_date_filters_are_pushed_down(
    spark, small_data, small_warehouse, written_plans, query
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "500")
    for folder, column in (
        (small_data, "order_timestamp"),
        (small_warehouse, "date_key"),
    ):
        written_plans.clear()
        query(session, folder)
        assert f"GreaterThanOrEqual({column}," in written_plans[0]
        assert f"LessThan({column}," in written_plans[0]


def test_top_decile_scans_fact_once_and_aggregates_before_join(
    shuffling_spark, small_warehouse, written_plans
):
    result = questions.top_decile_customer_categories(shuffling_spark, small_warehouse)
    [plan] = written_plans
    assert not any("fact_retail" in file for file in result.inputFiles())
    assert len(re.findall(r"FileScan parquet \[[^]]*quantity", plan)) == 1
    agg_join_pattern = (
        r"Join \[customer_key.*\n.*Sort.*\n.*Aggregate\(keys=\[customer_key#\w+\]"
    )
    assert re.search(agg_join_pattern, plan)


def test_large_refresh_scales_load_partitions_and_avoids_customer_product_shuffle(
    shuffling_spark, small_data, written_plans, monkeypatch
):
    items_path = Path(small_data, "retail_order_items.parquet")
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", items_path.stat().st_size // 4)
    monkeypatch.setattr(answers, "SINGLE_READ_BYTES", 0)
    actual = dashboard_refresh(shuffling_spark, small_data).toArrow()
    assert_same_rows(actual, run_sql(small_data, load_sql_spec("dashboard_refresh")))
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\), ", "".join(written_plans)
    )
    assert shuffles and not any(
        "customer_key" in keys and "product_key" in keys for keys in shuffles
    )
    [load_plan] = (plan for plan in written_plans if " AS fact_key" in plan)
    assert (
        min(map(int, re.findall(r"hashpartitioning\(order_id#\w+, (\d+)\)", load_plan)))
        > 4
    )


def test_rank_first_top_decile_matches_sql_spec_on_edge_cases(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(answers, "SINGLE_READ_BYTES", 0)
    actual = questions.top_decile_customer_categories(spark, awkward_data).toArrow()
    expected = run_sql(awkward_data, load_sql_spec("top_decile_customer_categories"))
    assert_same_rows(actual, expected, ordered=True)


def test_fact_keys_compress_to_under_one_byte_each(small_warehouse):
    files = Path(small_warehouse).glob("fact_retail/*/table=fact_retail/*.parquet")
    key_chunks = [pq.read_metadata(file).row_group(0).column(0) for file in files]
    assert sum(c.total_compressed_size for c in key_chunks) < sum(
        c.num_values for c in key_chunks
    )


def test_scans_prune_unused_columns(spark, small_data):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "500")
    plan = get_executed_plan(questions.weekly_avg_order_value(session, small_data))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "order_id:bigint,order_timestamp:timestamp_ntz",
        "order_id:bigint,quantity:int,unit_price:decimal(10,2)",
    }
    assert "IsNotNull(order_timestamp)" in plan


def test_order_totals_shuffle_each_table_once(shuffling_spark, small_data):
    assert (
        get_executed_plan(trends.order_totals(shuffling_spark, small_data)).count(
            "Exchange"
        )
        == 2
    )


@pytest.mark.parametrize(
    "query", [branches.top_products_per_branch, branches.assortment_gaps]
)
def test_top_n_applies_partial_limit_before_shuffle(shuffling_spark, small_data, query):
    plan = get_executed_plan(query(shuffling_spark, small_data))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_catalogue_is_broadcast_only_within_size_threshold(spark, tmp_path):
    session = spark.newSession()
    source = Source(session, write_shop(tmp_path / "a folder at 100%"))
    catalogue = with_category(source.products, source.categories)
    assert fits_in_broadcast(catalogue)
    assert not fits_in_broadcast(session.range(10**12))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert not fits_in_broadcast(catalogue)


def test_single_group_is_distributed_evenly_across_partitions(shuffling_spark):
    df = shuffling_spark.range(8_000).withColumn("group", F.lit(1))
    ranked = with_rank(df, ["group", "id"])
    row_counts = [
        shuffling_spark.read.parquet(file).count() for file in ranked.inputFiles()
    ]
    assert len(row_counts) == 4
    assert max(row_counts) < 3_000


def test_fact_load_splits_skewed_customer_order_and_product_keys(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    # Scale the AQE skew join size thresholds down to match the small test tables.
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_tables = {
        "retail_orders": [
            "id AS order_id",
            "if(id % 3 = 0, 40, id) AS customer_id",
            "timestamp_ntz '2024-05-05 10:00:00' AS order_timestamp",
            "10L AS branch_id",
        ],
        "retail_order_items": [
            "if(id % 3 = 0, 1, id) AS order_id",
            "if(id % 3 = 1, 30, id + 100) AS product_id",
            "int(id % 7 + 1) AS quantity",
            "cast(id / 100 AS decimal(10, 2)) AS unit_price",
        ],
    }
    for table in SOURCE_SCHEMAS:
        path = tmp_path / f"{table}.parquet"
        if table in skewed_tables:
            session.range(60_000).selectExpr(skewed_tables[table]).write.parquet(
                str(path)
            )
        else:
            write_table(path, table, SHOP_TABLES[table])
    source = Source(session, str(tmp_path))
    plan = get_executed_plan(
        resolve_item_keys(source.order_items, source.orders, SourceStar(source))
    )
    skew_join_keys = set(re.findall(r"Join\(skew=true\) \[([a-z_]+)", plan))
    salted_keys = set(re.findall(r"Join\S* \[([a-z_]+)#\w+, _salt", plan))
    assert "order_id" in skew_join_keys and salted_keys >= {
        "customer_id",
        "branch_id",
        "product_id",
    }


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_salted_join_distributes_hot_key_evenly_without_aqe(shuffling_spark, hot):
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(60_000).selectExpr("id", f"if(id % 3 = 0, {hot}, id) AS key")
    lookup = session.range(50_000).selectExpr("id AS key", "-id AS value")
    joined = salted_lookup_join(df, lookup, ["key"], df)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(lookup, "key", "left")
    )
    assert max(
        collect_sorted_rows(joined.groupBy(F.spark_partition_id()).count(), "count")
    ) < (6_000,)


def delete_some_orders(spark, folder):
    requests = spark.range(100).withColumn("table_name", F.lit("retail_orders"))
    return delete_by_id(WorkingCopy(spark, folder), requests)


@pytest.mark.parametrize(
    "job",
    [
        trends.sales_rollup,
        delete_some_orders,
        customer_product_recommendations,
        category_units_forecast,
        duplicate_key_check,
    ],
)
def test_shuffle_partitions_scale_with_input_size(
    shuffling_spark, small_data, written_plans, monkeypatch, job
):
    item_files = Source(shuffling_spark, small_data).order_items.inputFiles()
    input_bytes = sum(
        FileSystem(shuffling_spark, file).size(file) for file in item_files
    )
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", input_bytes // 4)
    job(shuffling_spark, small_data)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), ", "".join(written_plans)
    )
    assert partition_counts and min(map(int, partition_counts)) > 4
    assert shuffling_spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_fact_lines_remain_partitioned_by_order(shuffling_spark, small_data):
    source = Source(shuffling_spark, small_data)
    lines = resolve_item_keys(source.order_items, source.orders, SourceStar(source))
    rows = lines.withColumn("task", F.spark_partition_id()).collect()
    order_ids = {row.order_id for row in rows}
    assert len({(row.order_id, row.task) for row in rows}) == len(order_ids)


def test_each_order_is_written_to_single_fact_file(
    shuffling_spark, small_data, tmp_path
):
    fact = load_retail_fact(shuffling_spark, small_data, str(tmp_path))
    file_counts = (
        fact.select("order_id", F.input_file_name())
        .distinct()
        .groupBy("order_id")
        .count()
    )
    assert len(fact.inputFiles()) > 1 and set(
        collect_sorted_rows(file_counts, "count")
    ) == {(1,)}


def find_order_product_scans(plans: list[str]) -> list[str]:
    return re.findall(
        r"FileScan parquet \[order_id#\w+,product_id#\w+\].*", "".join(plans)
    )


@pytest.mark.parametrize("job", [order_intake, fact_incremental_append])
def test_incremental_loads_push_down_order_id_range(
    spark, small_data, written_plans, job
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    job(session, small_data)
    scans = find_order_product_scans(written_plans)
    assert scans and all("GreaterThanOrEqual(order_id," in scan for scan in scans)
