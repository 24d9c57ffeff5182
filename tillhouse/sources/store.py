"""Publish multiple Parquet tables atomically.

Every write goes to a new folder. A small versioned manifest, written last, lists the folders that
make up each table. Readers use the latest manifest, so they never see output from an in-progress
or aborted run, and a job can replace a table it is reading. Files are never overwritten or deleted.

    <root>/<table>/write-<id>/*.parquet
    <root>/_manifests/0000000001.json
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.conflicts import prune_by_id_ranges, filter_new_keys
from tillhouse.operators.stack import union_all
from tillhouse.sources.files import FileSystem

MANIFEST_FOLDER = "_manifests"
WRITE_PREFIX = "write-"

# Each append or upsert adds a layer. At this limit, the newest layers are compacted into one.
MAX_LAYERS = 16

# Parquet v2 delta-encodes increasing keys and ids, so they take very little space.
_DENSE_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}


class PublishConflict(RuntimeError):
    """Raised when a concurrent run published first. A retry starts from that run's version."""


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and data folders. If `key` is set, later folders take precedence per key."""

    schema: dict
    folders: Sequence[str]
    key: Sequence[str] = ()

    def moved(self, old_root: str, new_root: str) -> Self:
        """Return a copy with the paths under `old_root` rebased onto `new_root`."""
        folders = [
            (
                new_root + path.removeprefix(old_root)
                if path.startswith(f"{old_root}/")
                else path
            )
            for path in self.folders
        ]
        return replace(self, folders=folders)


class Snapshot:
    """A read-only view of the tables last published under `root`, isolated from later versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        self.version = 0
        self.tables: dict[str, StoredTable] = {}
        self.notes: dict[str, object] = {}
        manifest_folder = f"{self.root}/{MANIFEST_FOLDER}"
        filenames = [
            name
            for name in self._files.names_in(manifest_folder)
            if name.endswith(".json")
        ]
        if filenames:
            manifest = json.loads(
                self._files.read_text(f"{manifest_folder}/{max(filenames)}")
            )
            self.version = manifest["version"]
            self.notes = manifest["notes"]
            self.tables = {
                name: StoredTable(**table).moved(manifest["root"], self.root)
                for name, table in manifest["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def has_rows(self, name: str) -> bool:
        return name in self and not self.read(name).isEmpty()

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise LookupError(f"no table {name} is published in {self.root}")
        return self._read_layers(self.tables[name])

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """Return the table, or an empty DataFrame with the schema of `like` if it is missing."""
        return (
            self.read(name)
            if name in self
            else empty_dataframe(self.spark, like.schema)
        )

    def unused_folders(self) -> list[str]:
        """List data folders this snapshot does not reference (old versions and aborted runs)."""
        referenced = {
            folder for table in self.tables.values() for folder in table.folders
        }
        referenced |= {folder.rpartition("/")[0] for folder in referenced}
        return sorted(
            set(self._files.matching(f"{self.root}/*/{WRITE_PREFIX}*")) - referenced
        )

    def _read_layers(self, table: StoredTable, first: int = 0) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        folders = table.folders[first:]
        if table.key and len(folders) > 1:
            layers = [self._scan(schema, [folder]) for folder in folders]
            return _merge_layers_by_key(layers, list(table.key))
        return self._scan(schema, folders)

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if folders:
            return self.spark.read.schema(schema).parquet(*folders)
        return empty_dataframe(self.spark, schema)


class Draft(Snapshot):
    """A transaction on `root`. It reads its own writes; other readers see them after `publish`."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and return the stored table."""
        self.tables[name] = StoredTable(df.schema.jsonValue(), [self._write(name, df)])
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return the appended rows, read back from storage."""
        df = self._conform(name, df)
        return self._extend(name, df.schema, [self._write(name, df)])

    def append_new(self, name: str, df: DataFrame, *key: str) -> DataFrame:
        """Append only the rows whose `key` is not already stored, so reruns are idempotent."""
        if name in self:
            df = filter_new_keys(
                df, prune_by_id_ranges(self.read(name), df, key[0]), key
            )
        return self.append(name, df)

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert `df` by `key`, writing only the changes as a layer that is merged on read."""
        df = self._conform(name, df)
        return self._extend(name, df.schema, [self._write(name, df)], key)

    def replace_routed(
        self, df: DataFrame, partition_col: str, columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Replace several tables in one write, routing each row to the table in `partition_col`.

        `columns` maps each table name to its columns.
        """
        folder = self._new_folder(next(iter(columns)))
        df.write.options(**_DENSE_PARQUET).partitionBy(partition_col).parquet(folder)
        entries = self._files.names_in(folder)
        for name, column_names in columns.items():
            paths = [
                f"{folder}/{entry}"
                for entry in entries
                if entry == f"{partition_col}={name}"
            ]
            self.tables[name] = StoredTable(
                df.select(*column_names).schema.jsonValue(), paths
            )

    def link(self, name: str, table: StoredTable) -> None:
        """Register an external table without copying it. Its files must remain in place."""
        self.tables[name] = table

    def compact(self, name: str) -> None:
        """Compact all of the table's layers into a single folder."""
        self._fold(name, first=0)

    def publish(self, only: Collection[str] | None = None) -> None:
        """Atomically commit all tables in the draft, or just those listed in `only`."""
        tables = self.tables
        if only is not None:
            tables = Snapshot(self.spark, self.root).tables | {
                name: tables[name] for name in only
            }
        version = self.version + 1
        manifest = {
            "root": self.root,
            "version": version,
            "notes": self.notes,
            "tables": {name: asdict(table) for name, table in sorted(tables.items())},
        }
        try:
            self._files.create_text(
                f"{self.root}/{MANIFEST_FOLDER}",
                f"{version:010d}.json",
                json.dumps(manifest),
            )
        except FileExistsError as exc:
            raise PublishConflict(
                f"{self.root} changed since this run read it"
            ) from exc
        self.version = version

    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{WRITE_PREFIX}{uuid.uuid4().hex}"

    def _write(self, name: str, df: DataFrame) -> str:
        folder = self._new_folder(name)
        df.write.parquet(folder)
        return folder

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        if name not in self:
            return df
        schema = StructType.fromJson(self.tables[name].schema)
        return df.select([F.col(field.name).cast(field.dataType) for field in schema])

    def _extend(
        self,
        name: str,
        schema: StructType,
        folders: Sequence[str],
        key: Sequence[str] = (),
    ) -> DataFrame:
        if name in self and len(self.tables[name].folders) >= MAX_LAYERS:
            self._fold(name, self._first_small_layer(name))
        table = self.tables.get(name) or StoredTable(schema.jsonValue(), [])
        self.tables[name] = StoredTable(
            table.schema, [*table.folders, *folders], key or table.key
        )
        return self._scan(schema, folders)

    def _first_small_layer(self, name: str) -> int:
        """Return the index of the first layer no larger than all later layers combined.

        Compacting from there rewrites each row only O(log n) times. Falls back to the
        second-to-last layer if none qualifies.
        """
        sizes = [
            FileSystem(self.spark, path).size(path)
            for path in self.tables[name].folders
        ]
        candidates = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        return next(candidates, len(sizes) - 2)

    def _fold(self, name: str, first: int) -> None:
        """Compact the layers from `first` on, sorted by key (or first column) for data skipping."""
        table = self.tables[name]
        df = self._read_layers(table, first)
        compacted_folder = self._write(name, df.orderBy(*table.key or df.columns[:1]))
        self.tables[name] = replace(
            table, folders=[*table.folders[:first], compacted_folder]
        )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def _merge_layers_by_key(layers: Sequence[DataFrame], key: list[str]) -> DataFrame:
    """Return each key's rows from the latest layer that contains that key."""
    base, *deltas = layers
    changes = union_all(
        layer.withColumn("_layer", F.lit(i)) for i, layer in enumerate(deltas)
    )
    latest_layers = changes.groupBy(key).agg(F.max("_layer").alias("_layer"))
    latest_rows = changes.join(latest_layers, [*key, "_layer"], "left_semi").drop(
        "_layer"
    )
    return (
        base.join(latest_layers, key, "left_anti")
        .unionByName(latest_rows)
        .select(base.columns)
    )
