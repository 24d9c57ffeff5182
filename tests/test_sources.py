"""Test source table ingestion from CSV dumps and Parquet directories."""

import uuid
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest

from tests.support import collect_sorted_rows, write_shop, write_source
from tillhouse.sources.csv_dump import LandingError, land_dump, read_csv, write_dump
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.sources.source import Source
from tillhouse.sources.store import Snapshot

PRODUCT_HEADER = "product_id,category_id,name,price\n"


def assert_same_source(actual: Source, expected: Source) -> None:
    for table in SOURCE_SCHEMAS:
        assert actual.table(table).dtypes == expected.table(table).dtypes
        assert collect_sorted_rows(actual.table(table)) == collect_sorted_rows(
            expected.table(table)
        ), table


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_csv_round_trip_preserves_all_values(shuffling_spark, tmp_path, request, data):
    source_dir = request.getfixturevalue(data)
    dump_dir = str(tmp_path / "dump")
    write_dump(shuffling_spark, source_dir, dump_dir)
    landed = land_dump(shuffling_spark, dump_dir, str(tmp_path / "landed"))
    assert_same_source(landed, Source(shuffling_spark, source_dir))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic names and addresses, deliberately built from special characters.
    special_chars = ['"', ",", "\\", "\n", "\r", " ", "\0", "#", "\ufeff", "a"]
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(special_chars, repeat=length)
    ]
    source_dir = write_source(
        tmp_path / "source",
        retail_customers=[
            (n, text, "", texts[-n], "", text) for n, text in enumerate(texts)
        ],
        retail_orders=[(1, 1, datetime.min, 1, None), (2, 1, datetime.max, 1, None)],
    )
    write_dump(spark, source_dir, str(tmp_path / "dump"))
    landed = land_dump(spark, str(tmp_path / "dump"), str(tmp_path / "landed"))
    assert_same_source(landed, Source(spark, source_dir))


def test_empty_csv_field_is_null_unless_quoted(spark, tmp_path):
    # Synthetic customer records.
    (tmp_path / "part.csv").write_text(
        'customer_id,first_name,last_name,phone,email,address\n1,A,B,0,a,\n2,A,B,0,b,""\n'
    )
    customers = read_csv(spark, str(tmp_path), SOURCE_SCHEMAS["retail_customers"])
    assert collect_sorted_rows(customers, "customer_id", "address") == [
        (1, None),
        (2, ""),
    ]


def test_dump_with_missing_table_is_rejected(spark, tmp_path):
    with pytest.raises(LandingError, match="retail_orders"):
        land_dump(spark, str(tmp_path), str(tmp_path / "landed"))


# Deliberately malformed test records.
@pytest.mark.parametrize(
    "text",
    [
        PRODUCT_HEADER + "one,1,Tea,1.00\n",
        PRODUCT_HEADER + "1,1,Tea,1.005\n",
        PRODUCT_HEADER + "1,1,Tea,100000000.00\n",
        PRODUCT_HEADER + "1,1,,1.00\n",
        PRODUCT_HEADER + "1,1,Tea\n",
        PRODUCT_HEADER + "1,1,Tea,1.00,spare\n",
        "category_id,product_id,name,price\n1,1,Tea,1.00\n",
    ],
)
def test_schema_violation_aborts_entire_load(spark, tmp_path, text):
    for table, schema in SOURCE_SCHEMAS.items():
        (tmp_path / table).mkdir()
        (tmp_path / table / "part.csv").write_text(",".join(schema.names) + "\n")
    (tmp_path / "retail_products" / "part.csv").write_text(text)
    with pytest.raises(LandingError, match="retail_products"):
        land_dump(spark, str(tmp_path), str(tmp_path / "landed"))
    assert not Snapshot(spark, str(tmp_path / "landed")).tables


def test_reads_table_from_parquet_directory(spark, tmp_path):
    shop = Source(spark, write_shop(tmp_path / "shop"))
    shop.orders.repartition(2).write.parquet(
        str(Path(tmp_path, "split", "retail_orders.parquet"))
    )
    assert collect_sorted_rows(
        Source(spark, str(tmp_path / "split")).orders
    ) == collect_sorted_rows(shop.orders)
