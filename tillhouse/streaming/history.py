"""SCD Type 2 category history from product updates that may be late, duplicated or out of order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.intake.products import UPDATE_ORDER
from tillhouse.intake.screening import (
    filter_invalid,
    filter_valid,
    validate_product_updates,
)
from tillhouse.operators.conflicts import build_id_range_filter, get_stored_matches
from tillhouse.operators.ordered import with_preceding_aggregates
from tillhouse.operators.references import filter_by_foreign_key
from tillhouse.scratch import materialize, create_scratch_folder
from tillhouse.sources.source import Source
from tillhouse.sources.store import Draft
from tillhouse.streaming.runner import DEFAULT_TRIGGER, Pace, read_stream, run_stream
from tillhouse.warehouse.dimensions import LOAD_DATE, as_current_versions

HISTORY_TABLE = "product_category_history"
ASSIGNMENTS_TABLE = "category_assignments"


def stream_product_scd2(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Maintain an SCD Type 2 version for every category change and return the full history.

    Every valid update with a category is stored, including no-ops, because a late-arriving update
    can turn a no-op into a change. Each micro-batch rebuilds history only for affected products.
    """
    source = Source(spark, source_dir)
    output_dir = output_dir or create_scratch_folder(spark, "stream")
    _initialise_history(Draft(spark, output_dir), source, load_date)

    def process_batch(store: Draft, batch: DataFrame) -> None:
        updates = materialize(validate_product_updates(batch, source.categories))
        store.append_new(
            "quarantined_product_updates", filter_invalid(updates), "update_id"
        )
        batch_assignments = (
            filter_valid(updates)
            .select("product_id", "category_id", *UPDATE_ORDER)
            .dropna()
        )
        new_assignments = store.append_new(
            ASSIGNMENTS_TABLE, batch_assignments, "update_id"
        )
        range_filter = build_id_range_filter(new_assignments, "product_id")
        first_versions = (
            store.read(HISTORY_TABLE).filter(range_filter).filter("version = 1")
        )
        affected_products = materialize(
            get_stored_matches(first_versions, new_assignments, ["product_id"])
        )
        assignments = filter_by_foreign_key(
            store.read(ASSIGNMENTS_TABLE).filter(range_filter),
            affected_products,
            "product_id",
        )
        # A new update never reduces the version count, so the upsert leaves no stale versions.
        versions = build_category_versions(affected_products, assignments, load_date)
        store.upsert(HISTORY_TABLE, versions, ["product_id", "version"])

    stream = read_stream(spark, source_dir, "product_updates", pace)
    return run_stream(stream, output_dir, "product_history", process_batch, pace).read(
        HISTORY_TABLE
    )


def build_category_versions(
    first_versions: DataFrame, assignments: DataFrame, load_date: date
) -> DataFrame:
    """Build each product's SCD Type 2 versions from its initial category and later assignments."""
    # A first version has a null changed_at, so it sorts before all of its product's updates.
    events = first_versions.select("product_id", "category_id").unionByName(
        assignments, allowMissingColumns=True
    )
    category = F.col("category_id")
    changes = with_preceding_aggregates(
        events, ["product_id"], UPDATE_ORDER, latest={"before": category}
    ).filter(~category.eqNullSafe(F.col("before")))
    numbered_changes = with_preceding_aggregates(
        changes, ["product_id"], UPDATE_ORDER, sums={"earlier": F.lit(1)}
    )
    versions = numbered_changes.select(
        "product_id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        "category_id",
        F.greatest(F.col("changed_at").cast("date"), F.lit(load_date)).alias(
            "valid_from"
        ),
    )
    end_dates = versions.select(
        "product_id",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(end_dates, ["product_id", "version"], "left").withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def _initialise_history(store: Draft, source: Source, load_date: date) -> None:
    if HISTORY_TABLE not in store:
        products = filter_by_foreign_key(
            source.products, source.categories, "category_id"
        )
        first_versions = products.select(
            "product_id", F.lit(1).alias("version"), "category_id"
        )
        store.replace(
            HISTORY_TABLE,
            as_current_versions(first_versions, load_date).orderBy("product_id"),
        )
        store.publish()
