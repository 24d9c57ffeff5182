"""Operational CLI commands that take directory paths and return a result DataFrame."""

import json
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.intake.deletes import delete_by_id
from tillhouse.quality.audits import table_inventory
from tillhouse.sources.csv_dump import land_dump, write_dump
from tillhouse.sources.database import Database, extract_source
from tillhouse.sources.source import Source, WorkingCopy
from tillhouse.sources.store import Draft, Snapshot
from tillhouse.warehouse.history import PRODUCT_TABLE, reclassify_product


def extract_database(
    spark: SparkSession, url: str, target_dir: str, properties_file: str | None = None
) -> DataFrame:
    """Extract the source tables from a JDBC database and return a table inventory.

    `properties_file` is a JSON file of connection properties, which keeps the password off the
    command line.
    """
    properties = (
        json.loads(Path(properties_file).read_text()) if properties_file else {}
    )
    return table_inventory(extract_source(spark, Database(url, properties), target_dir))


def export_csv(spark: SparkSession, source_dir: str, dump_dir: str) -> DataFrame:
    """Export the source tables as a CSV dump and return a table inventory."""
    write_dump(spark, source_dir, dump_dir)
    return table_inventory(Source(spark, source_dir))


def import_csv(spark: SparkSession, dump_dir: str, target_dir: str) -> DataFrame:
    """Load a CSV dump into typed source tables and return a table inventory."""
    return table_inventory(land_dump(spark, dump_dir, target_dir))


def reclassify(
    spark: SparkSession,
    source_dir: str,
    copy_dir: str,
    warehouse_dir: str,
    merge_date: date,
    product_id: int,
    category_id: int,
) -> DataFrame:
    """Update a product's category in the source and warehouse, and return its version history."""
    warehouse = Draft(spark, warehouse_dir)
    working_copy = WorkingCopy(spark, source_dir, copy_dir)
    if (
        reclassify_product(working_copy, warehouse, merge_date, product_id, category_id)
        is None
    ):
        raise ValueError(f"product {product_id} cannot move to category {category_id}")
    return (
        warehouse.read(PRODUCT_TABLE)
        .filter(F.col("product_id") == product_id)
        .orderBy("product_key")
    )


def delete_rows(
    spark: SparkSession,
    source_dir: str,
    requests_path: str,
    copy_dir: str | None = None,
) -> DataFrame:
    """Delete rows listed in a Parquet table (table_name, id), enforcing referential integrity."""
    return delete_by_id(
        WorkingCopy(spark, source_dir, copy_dir), spark.read.parquet(requests_path)
    )


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a published table, such as a report or a quarantine table."""
    return Snapshot(spark, folder).read(table)


def compact_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Compact a published table fragmented by small appends and return its row count."""
    draft = Draft(spark, folder)
    draft.compact(table)
    draft.publish()
    return draft.read(table).agg(F.count("*").alias("row_count"))


def list_unused_folders(spark: SparkSession, folder: str) -> DataFrame:
    """List the data folders not referenced by the latest snapshot in `folder`.

    No job removes them, because a reader, a running job or a working copy may still use them.
    """
    unused = F.lit(Snapshot(spark, folder).unused_folders()).cast("array<string>")
    return spark.tvf.explode(unused).toDF("folder")
