"""Spark helpers shared by the operators: document keys, materialization and Arrow UDFs."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import copy_context
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import slice_by_bytes, release_memory
from tillhouse.scratch import materialize, create_scratch_folder, scratch_scope
from tillhouse.sources.files import FileSystem

DOC_KEY = ["doc_rank", "text_hash"]

_NULL_ID_RANK = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_to: set[str] = set()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_rank() -> Column:
    """Return the sort key for document precedence: ascending id, nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_RANK)).alias(
        "doc_rank"
    )


def doc_key_columns() -> list[Column]:
    """Return the `DOC_KEY` columns, a join key that works even for null or duplicate ids."""
    return [doc_rank(), F.xxhash64(F.col("text").cast("string")).alias("text_hash")]


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `DOC_KEY` and nest the original columns in a `row` struct to avoid name collisions."""
    return docs.select(*doc_key_columns(), F.struct("*").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once per row even if `body` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared scratch storage and delete the shuffle files no longer needed."""
    conf = rows.sparkSession.conf
    previous = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete its intermediate results."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(stored, build())


def apply_text_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    returns: str,
    slice_bytes: int = 1 << 18,
) -> Column:
    """Apply `function` to the `text` column, passing whole texts about `slice_bytes` at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [function(chunk) for chunk in slice_by_bytes(texts, slice_bytes)]
        )
        release_memory()
        return result

    ship_library(spark)
    return F.arrow_udf(apply_in_slices, returns)(text_or_empty())


def ship_library(spark: SparkSession) -> None:
    """Distribute this library so that Python workers can import it without having it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it was loaded from an archive that Spark already distributes.
    if sc.applicationId in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(spark, "code")
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    fs = FileSystem(spark, folder)
    fs.create(folder, zip_name, buffer.getvalue())
    sc.addPyFile(fs.absolute(f"{folder}/{zip_name}"))
    _shipped_to.add(sc.applicationId)
