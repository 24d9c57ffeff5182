"""Access to the source tables and feeds stored in a folder."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.scratch import create_scratch_folder
from tillhouse.sources.schemas import FEED_SCHEMAS, SCHEMAS
from tillhouse.sources.store import Draft, Snapshot, StoredTable

# Manifest metadata key that distinguishes a working copy from one recreated in the same folder.
COPY_ID = "copy_id"


def _table_property(name: str) -> property:
    return property(lambda source: source.table(name), doc=f"The table {name}.")


class Source:
    """Reads tables on demand using their declared schemas.

    A table is read from `<folder>/<name>.parquet` (a file or a folder of files), unless a job has
    published it in that folder. The output of a landing, extract or intake job can therefore also
    be used as a source.
    """

    _store_type = Snapshot

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = self._store_type(spark, folder)

    def table(self, name: str) -> DataFrame:
        if name in self.store:
            return self.store.read(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            *self.location(name).folders
        )

    def location(self, name: str) -> StoredTable:
        if name in self.store:
            return self.store.tables[name]
        return StoredTable(
            SCHEMAS[name].jsonValue(), [f"{self.store.root}/{name}.parquet"]
        )

    regions = _table_property("retail_regions")
    categories = _table_property("retail_categories")
    branches = _table_property("retail_branches")
    employees = _table_property("retail_employees")
    products = _table_property("retail_products")
    customers = _table_property("retail_customers")
    orders = _table_property("retail_orders")
    order_items = _table_property("retail_order_items")
    product_updates = _table_property("product_updates")
    incoming_customers = _table_property("incoming_customers")
    incoming_orders = _table_property("incoming_orders")
    incoming_order_items = _table_property("incoming_order_items")


class WorkingCopy(Source):
    """A shallow clone of the source in `copy_dir` (or scratch space), writable through `store`.

    Each table shares the source's files until it is rewritten, so cloning copies no data.
    A previously published clone is resumed, with the feeds currently in `source_dir`.
    """

    _store_type = Draft
    store: Draft

    def __init__(
        self, spark: SparkSession, source_dir: str, copy_dir: str | None = None
    ):
        super().__init__(spark, copy_dir or create_scratch_folder(spark, "source"))
        self.store.notes.setdefault(COPY_ID, uuid.uuid4().hex)
        original = Source(spark, source_dir)
        for name in SCHEMAS:
            if name in FEED_SCHEMAS or name not in self.store:
                self.store.link(name, original.location(name))
