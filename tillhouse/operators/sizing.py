"""Broadcast decisions and task sizing based on input file size."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import FileSystem

# Narrow rows take ten to thirty times their compressed size in a hash table or a sort.
BYTES_PER_TASK = 8 << 20

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def fits_in_broadcast(df: DataFrame) -> bool:
    """Return whether the total input file size is within spark.sql.autoBroadcastJoinThreshold.

    `df` must not have more rows than its input files. Spark's own estimate is unusable for a table
    joined to its parent, since it multiplies the sizes of the two sides.
    """
    spark, files = df.sparkSession, df.inputFiles()
    threshold = spark._jconf.autoBroadcastJoinThreshold()
    file_sizes = (FileSystem(spark, file).size(file) for file in map(unquote, files))
    return bool(files) and all(
        total_bytes <= threshold for total_bytes in accumulate(file_sizes)
    )


def get_input_bytes(*tables: DataFrame) -> int:
    """Return the total size in bytes of the distinct input files of `tables`."""
    files = {unquote(file) for table in tables for file in table.inputFiles()}
    return sum(FileSystem(tables[0].sparkSession, file).size(file) for file in files)


def scale_tasks_to_input(*tables: DataFrame) -> AbstractContextManager[None]:
    """Return a context in which actions use one task per `BYTES_PER_TASK` of input in `tables`.

    Larger inputs get more tasks rather than larger ones. Session settings that already produce
    smaller tasks are preserved.
    """
    spark = tables[0].sparkSession
    num_tasks = get_input_bytes(*tables) // BYTES_PER_TASK + 1
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    sizes = {
        name: min(BYTES_PER_TASK, parse_bytes(spark.conf.get(name)))
        for name in _TASK_SIZE_SETTINGS
    }
    return with_settings(
        spark,
        sizes
        | {
            _SHUFFLE_PARTITIONS_SETTING: max(
                num_tasks, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
            )
        },
    )


@contextmanager
def with_settings(
    spark: SparkSession, settings: Mapping[str, int | bool]
) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
