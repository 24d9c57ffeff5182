"""Dry runs of the SCD2 merge on real source data, in scratch space.

They let an operator preview repeated, interrupted and same-day merges without affecting the
production warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.stack import union_all
from tillhouse.scratch import create_scratch_folder
from tillhouse.sources.source import Source, WorkingCopy
from tillhouse.sources.store import Draft, Snapshot
from tillhouse.warehouse.dimensions import ensure_dimension, open_warehouse
from tillhouse.warehouse.history import (
    MERGE_DATE,
    PRODUCT_TABLE,
    reclassify_product,
    updated_catalogue,
    write_scd2_merge,
)

INTERIM_MERGE_DATE = date(2025, 2, 1)


def simulate_product_scd2_restart(
    spark: SparkSession,
    source_dir: str,
    interim_date: date = INTERIM_MERGE_DATE,
    merge_date: date = MERGE_DATE,
) -> DataFrame:
    """Run the same merge twice, then interrupt a later one between write and publish and retry it.

    Returns, per `run`, the number of new versions published and the version counts visible to
    readers afterwards. The interim merge includes only updates made before `interim_date`.
    """
    source = Source(spark, source_dir)
    warehouse_dir = create_scratch_folder(spark, "warehouse")
    ensure_dimension(Draft(spark, warehouse_dir), source, PRODUCT_TABLE)

    def run_merge(
        run_id: int,
        run_date: date,
        changed_before: date | None,
        skip_publish: bool = False,
    ) -> DataFrame:
        warehouse = Draft(spark, warehouse_dir)
        versions_before = warehouse.read(PRODUCT_TABLE).count()
        write_scd2_merge(warehouse, updated_catalogue(source, changed_before), run_date)
        if not skip_publish:
            warehouse.publish()
        published_df = Snapshot(spark, warehouse_dir).read(PRODUCT_TABLE)
        return published_df.agg(
            F.lit(run_id).alias("run"),
            (F.count("*") - versions_before).alias("reclassified"),
            F.count("*").alias("versions"),
            F.count_if("is_current").alias("current_versions"),
        )

    return union_all(
        [
            run_merge(1, interim_date, changed_before=interim_date),
            run_merge(2, interim_date, changed_before=interim_date),
            run_merge(3, merge_date, changed_before=None, skip_publish=True),
            run_merge(4, merge_date, changed_before=None),
        ]
    )


def simulate_product_reclassification(
    spark: SparkSession, source_dir: str, merge_date: date = MERGE_DATE, moves: int = 2
) -> DataFrame:
    """Reclassify the first product `moves` times in one day, and return the numbered versions.

    A version superseded on the day it was created has `valid_from` equal to `valid_to`.
    """
    working_copy = WorkingCopy(spark, source_dir)
    warehouse = open_warehouse(spark, None)
    for _ in range(moves):
        reclassify_product(working_copy, warehouse, merge_date)
    # Key order is creation order: a merge adds at most one version per product, with a higher key.
    version_window = Window.partitionBy("product_id").orderBy("product_key")
    return warehouse.read(PRODUCT_TABLE).select(
        "product_id",
        F.row_number().over(version_window).alias("version"),
        "category_id",
        "valid_from",
        "valid_to",
        "is_current",
    )
