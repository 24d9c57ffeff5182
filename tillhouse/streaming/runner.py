"""Read feeds as streams and publish each micro-batch with exactly-once semantics.

The feeds have unbounded lateness, so no job sets a watermark, which would drop late rows.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.scratch import materialize, create_scratch_folder, scratch_scope
from tillhouse.sources.files import FileSystem
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.store import Draft, Snapshot, empty_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limits and trigger interval for a streaming job.

    By default a job processes the available files and stops. Setting `every` to an interval such
    as "1 minute" makes it keep polling for new files. `max_files` overrides `max_bytes`, whose
    default is sized for a cluster on the order of a hundred cores.
    """

    max_bytes: int = 64 << 30
    max_files: int | None = None
    every: str | None = None


DEFAULT_TRIGGER = Pace()


def read_stream(
    spark: SparkSession, source_dir: str, table: str, trigger_config: Pace
) -> DataFrame:
    """Stream `<table>.parquet` in `source_dir`, either a single file or a landing directory."""
    if not FileSystem(spark, source_dir).exists(f"{source_dir}/{table}.parquet"):
        raise FileNotFoundError(f"{source_dir} has no {table}.parquet to stream from")
    # By default Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if trigger_config.max_files is None:
        reader = reader.option("maxBytesPerTrigger", trigger_config.max_bytes)
    else:
        reader = reader.option("maxFilesPerTrigger", trigger_config.max_files)
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.schema(SCHEMAS[table]).parquet(f"{source_dir}/{{{table}.parquet}}")


def read_order_streams(
    spark: SparkSession, source_dir: str, trigger_config: Pace
) -> DataFrame:
    """Union the order header and order line streams so their batches are committed together."""
    headers, lines = (
        read_stream(spark, source_dir, table, trigger_config).select(
            F.struct("*").alias(struct_name)
        )
        for struct_name, table in (
            ("header", "incoming_orders"),
            ("line", "incoming_order_items"),
        )
    )
    return headers.unionByName(lines, allowMissingColumns=True)


def split_headers_and_lines(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch from `read_order_streams` into order headers and order lines."""
    headers = batch_df.filter(F.col("header").isNotNull()).select("header.*")
    return headers, batch_df.filter(F.col("line").isNotNull()).select("line.*")


def run_stream(
    stream: DataFrame,
    output_dir: str | None,
    job_name: str,
    apply_batch: Callable[[Draft, DataFrame], object],
    trigger_config: Pace,
    stateful: bool = False,
    retries: bool = False,
) -> Snapshot:
    """Update the tables in `output_dir` with `apply_batch` per batch; return the final snapshot.

    A batch's writes are published together with its batch ID. On restart, Spark replays the
    uncommitted batch, which is skipped if it was already published and applied otherwise.

    Spark commits streaming state as a batch is read, so each batch of a `stateful` stream is
    materialized exactly once to a scratch table, even if it is then skipped.

    Set `retries` for jobs that retry pending rows against a stored table. They receive an empty
    batch when there are no new files.
    """
    spark = stream.sparkSession
    output_dir = output_dir or create_scratch_folder(spark, "stream")
    draft = Draft(spark, output_dir)
    checkpoint_dir = f"{output_dir}/_checkpoints/{job_name}"
    initial_version = draft.version

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = {"stream": _read_stream_id(spark, checkpoint_dir), "batch": batch_id}
        last_published = draft.notes.get(job_name)
        if last_published and last_published["stream"] != progress["stream"]:
            raise RuntimeError(
                f"{checkpoint_dir} was reset, so rows would count twice in {output_dir}"
            )
        with scratch_scope(spark):
            input_df = materialize(batch_df, read_with=spark) if stateful else batch_df
            if last_published == progress:
                log.info("%s: batch %d is published already", job_name, batch_id)
                return
            apply_batch(draft, input_df)
            draft.notes[job_name] = progress
            draft.publish()

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    # If no file has arrived yet, an empty batch creates the job's tables.
    if job_name not in draft.notes or (retries and draft.version == initial_version):
        apply_batch(draft, empty_dataframe(spark, stream.schema))
        draft.publish()
    return Snapshot(spark, output_dir)


def _read_stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """Read the streaming query ID, which is stable for the lifetime of the checkpoint."""
    return json.loads(
        FileSystem(spark, checkpoint_dir).read_text(f"{checkpoint_dir}/metadata")
    )["id"]
