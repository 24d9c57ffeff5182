"""Helpers for writing small source datasets and comparing results against DuckDB queries."""

from collections.abc import Collection, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.schemas import SCHEMAS

# A minimal retail dataset in which all foreign keys are valid. All personal data is fictional.
SHOP_TABLES = {
    "retail_regions": [(1, "North")],
    "retail_categories": [(1, "Teas"), (2, "Tools"), (3, "Books")],
    "retail_branches": [(10, "Aldwick", 1), (11, "Brenwick", 1)],
    "retail_employees": [(20, "Ada", "Stone", "ada@staff.example", 10)],
    "retail_products": [(30, 1, "Green tea", "4.00"), (31, 2, "Hammer", "12.50")],
    "retail_customers": [
        (40, "Bo", "Reed", "999 0000 001", "bo@home.example", "1 Quay"),
        (41, "Cy", "Marsh", "999 0000 002", "cy@home.example", None),
    ],
    "retail_orders": [
        (1, 40, "2024-12-28 10:00", 10, 20),
        (2, 41, "2024-12-31 11:00", 11, None),
    ],
    "retail_order_items": [(1, 30, 2, "4.00"), (1, 31, 1, "12.50"), (2, 30, 1, "3.50")],
}


def write_table(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write `rows` as one Parquet file of `table`. Decimals and timestamps may be strings."""
    schema = to_arrow_schema(SCHEMAS[table].toNullable())
    records = [
        {
            field.name: _coerce_value(value, field.type)
            for value, field in zip(row, schema, strict=True)
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_source(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write a source folder with the given rows and return its path. Omitted tables are empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_shop(folder: Path, **extra_rows: Sequence[tuple]) -> str:
    """Write `SHOP_TABLES` plus `extra_rows` to a source folder and return its path."""
    return write_source(
        folder,
        **{
            table: [*SHOP_TABLES.get(table, []), *extra_rows.get(table, [])]
            for table in SCHEMAS
        },
    )


def run_sql(folder: str, query: str) -> pa.Table:
    """Run `query` in DuckDB against the tables in a source folder."""
    with duckdb.connect() as conn:
        for table in [
            *SCHEMAS,
            *(path.stem for path in Path(folder).glob("legacy_*.parquet")),
        ]:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as row tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: pa.Table,
    expected: pa.Table,
    ignoring: Collection[str] = (),
    ordered: bool = False,
) -> None:
    """Assert that column names, types and rows match, allowing for floating-point rounding."""
    actual = actual.drop_columns(list(ignoring))
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    if not ordered:
        sort_keys = [(name, "ascending") for name in exact_columns]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in set(actual.column_names) - set(exact_columns):
        expected_approx = [
            None if value is None else pytest.approx(value, rel=1e-9)
            for value in expected[name].to_pylist()
        ]
        assert actual[name].to_pylist() == expected_approx, name


def _coerce_value(value: object, arrow_type: pa.DataType) -> object:
    if isinstance(value, str) and pa.types.is_decimal(arrow_type):
        return Decimal(value)
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value)
    return value
