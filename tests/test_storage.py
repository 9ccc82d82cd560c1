"""Tests that stored tables and exports are written atomically and round-trip exactly."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from outturn.session import run_concurrently
from outturn.storage.csv_export import CsvExport, read_csv, write_csv
from outturn.storage.files import SharedPath
from outturn.storage.publishing import ParquetLayer
from outturn.storage.scratch import materialize, short_lived
from outturn.storage.stored_table import StoredTable
from tests.odd_rows import LABELS
from tests.support import assert_same_rows, inject_task_failure, table, collect_tuples

PARITY_EXPR = "id % 2"


@pytest.fixture
def stored(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "my numbers"))


def read_sorted_ids(stored: StoredTable, partitions=None) -> list[int]:
    return sorted(row_id for (row_id,) in collect_tuples(stored.read(partitions)))


def test_replace_accepts_dataframe_derived_from_same_table(spark, stored):
    stored.replace(spark.range(3))
    original_df = stored.read()
    stored.replace(original_df.selectExpr("id * 10 AS id"))
    assert read_sorted_ids(stored) == [0, 10, 20]
    assert_same_rows(original_df, [(0,), (1,), (2,)])
    assert len(stored.superseded_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, stored):
    with pytest.raises(Exception, match="stopped midway"):
        stored.replace(inject_task_failure(spark.range(100)))
    assert not stored.exists()
    with pytest.raises(FileNotFoundError):
        stored.read()
    stored.replace(spark.range(2), "first")
    with pytest.raises(Exception, match="stopped midway"):
        stored.replace(inject_task_failure(spark.range(100)), "second")
    assert (read_sorted_ids(stored), stored.last_load()) == ([0, 1], "first")


def test_skip_if_empty_preserves_existing_layer(spark, tmp_path):
    layer = ParquetLayer(spark, str(tmp_path / "layer"))
    layer.replace(spark.range(0), skip_if_empty=True)
    assert collect_tuples(layer.read()) == []
    assert layer.replace(spark.range(2), skip_if_empty=True)
    assert not layer.replace(spark.range(0), skip_if_empty=True)
    assert_same_rows(layer.read(), [(0,), (1,)])


def test_layer_remains_plain_parquet_across_runs(spark, tmp_path):
    path = tmp_path / "my layer"
    pq.write_table(spark.range(3).toArrow(), path)
    for _ in range(2):
        layer = ParquetLayer(spark, str(path))
        layer.replace(layer.read().selectExpr("id * 10 AS id"))
    with pytest.raises(Exception, match="stopped midway"):
        layer.replace(inject_task_failure(spark.range(100)))
    expected = [(0,), (100,), (200,)]
    assert_same_rows(spark.read.parquet(str(path), recursiveFileLookup=True), expected)
    assert_same_rows(pq.read_table(path), expected)
    assert len(layer.publication.replaced_folders()) == 2
    assert not list(tmp_path.glob("_publishing/*/draft-*"))


@pytest.mark.parametrize("renames_done", [1, 2, 3])
def test_interrupted_swap_recovers_without_data_loss(
    spark, tmp_path, monkeypatch, renames_done
):
    layer = ParquetLayer(spark, str(tmp_path / "layer"))
    original_move = SharedPath.move_to
    layer.replace(spark.range(1))
    remaining_moves = [original_move] * renames_done
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            SharedPath, "move_to", lambda *paths: remaining_moves.pop()(*paths)
        )
        layer.replace(spark.range(5, 6))
    layer.replace(layer.read().selectExpr("id + 1 AS id"))
    assert collect_tuples(pq.read_table(tmp_path / "layer")) == [(6,)]


def test_cleanup_bounds_storage_and_removes_only_own_writes(spark, stored):
    previous_run_dir = Path(stored.path, "data/write-of-an-earlier-run")
    previous_run_dir.mkdir(parents=True)
    stored.replace_parts(spark.range(2, numPartitions=1), expr(PARITY_EXPR), [])
    for batch in range(20):
        stored.replace_parts(
            stored.read(["1"]).selectExpr("id + 2 AS id"), expr(PARITY_EXPR), ["1"]
        )
        assert len(list(Path(stored.path).rglob("*.parquet"))) <= 4, batch
    assert read_sorted_ids(stored) == [0, 41]
    assert len(list(Path(stored.path).rglob("*.json"))) == 3
    assert previous_run_dir.exists()


def test_put_is_idempotent_per_load_id(spark, stored):
    for load_id, row_id in (("a", 1), ("b", 2), ("a", 1)):
        stored.put(spark.range(row_id, row_id + 1), load_id)
    assert read_sorted_ids(stored) == [1, 2]


def test_only_stale_partitions_are_replaced(spark, stored):
    stored.replace_parts(spark.range(4), expr(PARITY_EXPR), [])
    even_files = stored.read(["0"]).inputFiles()
    stored.replace_parts(spark.range(7, 8), expr(PARITY_EXPR), ["1"])
    assert read_sorted_ids(stored) == [0, 2, 7]
    assert stored.read(["0"]).inputFiles() == even_files
    with pytest.raises(ValueError, match="not outdated"):
        stored.replace_parts(spark.range(1), expr(PARITY_EXPR), ["1"])
    assert read_sorted_ids(stored) == [0, 2, 7]


def test_concurrent_write_conflict_fails_later_commit(spark, stored, monkeypatch):
    other_writer = StoredTable(spark, stored.path)
    original_write = stored._write

    def write_after_concurrent_commit(df):
        other_writer.append(spark.range(1))
        return original_write(df)

    monkeypatch.setattr(stored, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        stored.append(spark.range(5, 6))
    assert read_sorted_ids(other_writer) == [0]


def test_csv_round_trips_except_empty_strings_become_null(spark, tmp_path):
    schema = "first string, amount double, day date, last string"
    labels = [
        *LABELS,
        '"',
        '""',
        "\\",
        "\\N",
        "#comment",
        "\r",
        "\n",
        "﻿x",
        "a\x00b",
        "first",
    ]
    amounts = (0.1 + 0.2, 1e-320, -1.2345678912345e21, None)
    rows = [
        (label, amounts[n % 4], date(1582, 10, 31), label)
        for n, label in enumerate(labels)
    ]
    rows.append((None, None, None, None))
    write_csv(table(spark, schema, rows), str(tmp_path / "export"))
    expected = [tuple(None if cell == "" else cell for cell in row) for row in rows]
    actual = collect_tuples(read_csv(spark, str(tmp_path / "export"), schema))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_failed_publish_preserves_previous_export(spark, tmp_path):
    export = CsvExport(spark, str(tmp_path))
    export.publish({"a": spark.range(1), "b": spark.range(2)})
    assert export.tables() == ["a", "b"]
    with pytest.raises(Exception, match="stopped midway"):
        export.publish(
            {"a": spark.range(3), "b": inject_task_failure(spark.range(100))}
        )
    assert collect_tuples(export.read("a")) == [(0,)]
    assert [
        spark.read.csv(str(tmp_path / name), header=True).count() for name in "ab"
    ] == [1, 2]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(file.startswith(checkpoint_dir.as_uri()) for file in files)


def test_short_lived_removes_only_scratch_tables_in_its_scope(spark):
    def create_scratch_file(**options) -> Path:
        (file,) = materialize(
            spark.range(1, numPartitions=1), "numbers", **options
        ).inputFiles()
        return Path(file.removeprefix("file://"))

    existing_file = create_scratch_file()
    with short_lived(spark):
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, [create_scratch_file]),
        ]
        retained_file = create_scratch_file(lasting=True)
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert (
        existing_file.exists()
        and retained_file.exists()
        and create_scratch_file().exists()
    )
