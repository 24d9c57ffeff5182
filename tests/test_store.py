"""Test that publishing is atomic, snapshot-isolated and non-destructive."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillhouse.commands import list_unused_folders
from tillhouse.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tillhouse.sources import store
from tillhouse.sources.store import Draft, PublishConflict, Snapshot


def values(spark, rows_sql: str):
    return spark.sql(f"SELECT * FROM VALUES {rows_sql} AS t(id, label)")


def test_writes_are_not_visible_until_published(spark, tmp_path):
    draft = Draft(spark, str(tmp_path))
    draft.replace("first", spark.range(2))
    draft.replace("second", spark.range(3))
    assert draft.read("first").count() == 2
    with pytest.raises(LookupError):
        Snapshot(spark, str(tmp_path)).read("first")
    draft.publish()
    assert set(Snapshot(spark, str(tmp_path)).tables) == {"first", "second"}


def test_snapshot_is_isolated_from_later_overwrite(spark, tmp_path):
    draft = Draft(spark, str(tmp_path))
    draft.replace("numbers", spark.range(4))
    draft.publish()
    old_snapshot = Snapshot(spark, str(tmp_path))
    draft.replace("numbers", draft.read("numbers").filter("id > 2"))
    draft.publish()
    assert old_snapshot.read("numbers").count() == 4
    assert collect_sorted_rows(Snapshot(spark, str(tmp_path)).read("numbers")) == [(3,)]


def test_second_concurrent_publish_raises_conflict(spark, tmp_path):
    first_draft = Draft(spark, str(tmp_path))
    second_draft = Draft(spark, str(tmp_path))
    first_draft.replace("numbers", spark.range(1))
    second_draft.replace("numbers", spark.range(2))
    first_draft.publish()
    with pytest.raises(PublishConflict):
        second_draft.publish()
    assert Snapshot(spark, str(tmp_path)).read("numbers").count() == 1


def test_append_conforms_rows_to_table_schema(spark, tmp_path):
    draft = Draft(spark, str(tmp_path))
    draft.replace("numbers", spark.range(1))
    appended = draft.append("numbers", values(spark, "(7, 'extra')"))
    assert collect_sorted_rows(appended) == [(7,)]
    assert collect_sorted_rows(draft.read("numbers")) == [(0,), (7,)]


def test_upsert_replaces_all_rows_for_key_and_compacts_at_layer_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_LAYERS", 3)
    draft = Draft(spark, str(tmp_path))
    draft.upsert("labels", values(spark, "(1, 'a'), (1, 'b'), (2, 'c')"), ["id"])
    for label in "wxyz":
        draft.upsert("labels", values(spark, f"(1, '{label}')"), ["id"])
        assert collect_sorted_rows(draft.read("labels")) == [(1, label), (2, "c")]
        assert len(draft.tables["labels"].folders) <= 3


def test_small_appends_are_compacted_without_rewriting_large_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_LAYERS", 4)
    draft = Draft(spark, str(tmp_path))
    draft.append("numbers", spark.range(50_000))
    [large_folder] = draft.tables["numbers"].folders
    for size in [0, 1] * 5:
        draft.append("numbers", spark.range(size))
        assert len(draft.tables["numbers"].folders) <= 4
    assert draft.tables["numbers"].folders[0] == large_folder
    assert draft.read("numbers").count() == 50_005


def test_route_with_no_rows_creates_empty_table(spark, tmp_path):
    draft = Draft(spark, str(tmp_path))
    df = values(spark, "(1, 'a')").withColumn("route", F.lit("full"))
    draft.replace_routed(df, "route", {"full": ["label"], "bare": ["id"]})
    assert collect_sorted_rows(draft.read("full")) == [("a",)]
    assert draft.read("bare").columns == ["id"]
    assert not draft.has_rows("bare")


def test_copied_store_reads_its_own_files(spark, tmp_path):
    draft = Draft(spark, str(tmp_path / "original"))
    draft.replace("numbers", spark.range(2))
    draft.publish()
    shutil.copytree(tmp_path / "original", tmp_path / "backup")
    files = Snapshot(spark, str(tmp_path / "backup")).read("numbers").inputFiles()
    assert files and all("/backup/" in file for file in files)


def test_replaced_and_unpublished_writes_are_listed_as_unused(spark, tmp_path):
    draft = Draft(spark, str(tmp_path))
    draft.replace("numbers", spark.range(1))
    [replaced] = draft.tables["numbers"].folders
    draft.replace_routed(values(spark, "(1, 'numbers')"), "label", {"numbers": ["id"]})
    draft.replace("others", spark.range(1))
    draft.publish()
    draft.replace("others", spark.range(2))
    [unpublished] = draft.tables["others"].folders
    assert collect_sorted_rows(list_unused_folders(spark, str(tmp_path))) == [
        (replaced,),
        (unpublished,),
    ]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped = materialize(spark.range(2))
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        assert Path(scoped_file).exists()
    assert not Path(scoped_file).exists()
    assert unscoped.count() == 2


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(cluster_session, "test")
