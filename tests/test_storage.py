"""Test stored tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from lexitally.sources import stored_table
from lexitally.sources.scratch import materialize, new_scratch_path, scratch_scope
from lexitally.sources.stored_table import Batch, StoredTable
from tests.helpers import create_df, collect_sorted

SCHEMA = "part int, value string"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path), SCHEMA, partition_by="part")


def test_replace_overwrites_only_specified_partitions(spark, open_table):
    open_table().append(create_df(spark, [(1, "a"), (2, "b"), (3, "c")], SCHEMA))
    open_table().replace(create_df(spark, [(2, "new")], SCHEMA), partitions=[2, 3])

    assert collect_sorted(open_table().read()) == [(1, "a"), (2, "new")]
    assert collect_sorted(open_table().read([2, 9])) == [(2, "new")]


def test_append_is_idempotent_per_batch(spark, open_table):
    for batch in (
        Batch("feed", 0),
        Batch("feed", 1),
        Batch("feed", 0),
        Batch("other"),
        Batch("feed", 1),
    ):
        open_table().append(
            create_df(spark, [(batch.number, batch.source)], SCHEMA), batch
        )
    assert collect_sorted(open_table().read()) == [
        (0, "feed"),
        (0, "other"),
        (1, "feed"),
    ]


def test_fragmented_partition_is_compacted(spark, monkeypatch, open_table):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS_PER_PARTITION", 2)
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "c")]
    for row in reversed(rows):
        open_table().append(create_df(spark, [row], SCHEMA))

    assert collect_sorted(open_table().read()) == rows
    assert len(open_table().read([1]).inputFiles()) == 1


def test_concurrent_write_fails_and_uncommitted_files_are_ignored(spark, open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(create_df(spark, [(1, "first")], SCHEMA))
    with pytest.raises(FileExistsError):
        second_writer.append(create_df(spark, [(1, "second")], SCHEMA))

    assert collect_sorted(open_table().read()) == [(1, "first")]
    assert len(open_table().unused_folders()) == 1


def test_run_removes_only_its_own_superseded_files(spark, tmp_path, open_table):
    open_table().append(create_df(spark, [(1, "earlier run")], SCHEMA))
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    table = open_table()
    for version in "abcd":
        table.replace(create_df(spark, [(1, version)], SCHEMA))

    assert previous_run_dir.exists()
    assert len(list((tmp_path / "data").iterdir())) == 3


def test_scratch_data_persists_in_checkpoint_dir_until_scope_exit(spark):
    with scratch_scope(spark):
        part_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert part_file.exists() and part_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not part_file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "table")
