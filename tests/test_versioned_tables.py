"""Tests for table versioning, tombstones, compaction, the change feed and bucket splitting."""

import random
import time
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df, rows_written, collect_tuples
from tonewatch.plans import storage
from tonewatch.sources import folders, tables
from tonewatch.sources.catalog import load_vendor_csv, read_table
from tonewatch.sources.csv_files import read_csv
from tonewatch.sources.tables import TableStore

ROWS_SCHEMA = "id int, text string, part int"
KEYED_SCHEMA = "id int, n bigint"
INITIAL_ROWS = [(1, "a", 0), (2, "b", 1)]


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "an output"))


def create_failing_df(spark) -> DataFrame:
    text_col = F.when(F.col("id") < 5000, "new").otherwise(
        F.raise_error("made up for the test")
    )
    return spark.range(6000, numPartitions=1).select(
        "id", text_col.alias("text"), F.lit(0).alias("part")
    )


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_failed_edit_rolls_back_without_orphan_files(spark, store, partition_by):
    table = store.table("t", ROWS_SCHEMA, partition_by)
    table.replace(create_df(spark, ROWS_SCHEMA, INITIAL_ROWS))
    with rows_written(store.folder) as write_counts, pytest.raises(
        Exception, match="made up for the test"
    ):
        with table.edit() as edit:
            edit.properties["day"] = "later"
            edit.delete_matching(create_df(spark, "id int", [(1,)]))
            edit.add(create_df(spark, ROWS_SCHEMA, [(3, "c", 0)]))
            edit.add(create_failing_df(spark))
    assert (
        collect_tuples(read_table(spark, table.path)),
        table.properties(),
        write_counts,
    ) == (INITIAL_ROWS, {}, {})


@pytest.mark.parametrize("kind", ["save", "save_clustered", "export"])
def test_failed_overwrite_preserves_data_and_next_write_succeeds(spark, store, kind):
    def write(df: DataFrame) -> None:
        getattr(store, kind)(
            "t", df, **({"by": ["id"]} if kind == "save_clustered" else {})
        )

    def read() -> list[tuple]:
        path = store.path("t")
        return collect_tuples(
            read_csv(spark, path, ROWS_SCHEMA)
            if kind == "export"
            else read_table(spark, path)
        )

    write(create_df(spark, ROWS_SCHEMA, INITIAL_ROWS))
    with pytest.raises(Exception, match="made up for the test"):
        write(create_failing_df(spark))
    assert read() == INITIAL_ROWS
    write(create_df(spark, ROWS_SCHEMA, INITIAL_ROWS[:1]))
    assert read() == INITIAL_ROWS[:1]


@pytest.mark.parametrize("kind", ["plain", "versioned"])
def test_failed_commit_rename_preserves_existing_rows(spark, store, monkeypatch, kind):
    def write(rows: list[tuple]) -> None:
        if kind == "plain":
            store.save("t", create_df(spark, ROWS_SCHEMA, rows))
        else:
            store.table("t", ROWS_SCHEMA).replace(create_df(spark, ROWS_SCHEMA, rows))

    def fail_on_staging_rename(
        session, source: str, target: str, original_rename=folders.rename
    ) -> None:
        if Path(source).name.startswith("_"):
            raise OSError("made up for the test")
        original_rename(session, source, target)

    write(INITIAL_ROWS)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made up for the test"
    ):
        patch.setattr(
            tables if kind == "plain" else folders, "rename", fail_on_staging_rename
        )
        write([(3, "never seen", 0)])
    assert collect_tuples(read_table(spark, store.path("t"))) == INITIAL_ROWS
    write(INITIAL_ROWS[:1])
    assert collect_tuples(read_table(spark, store.path("t"))) == INITIAL_ROWS[:1]


def test_malformed_csv_load_preserves_existing_vendor_table(spark, tmp_path):
    (tmp_path / "good.csv").write_text("watch_id,vendor_id\n1,007\n")
    (tmp_path / "bad.csv").write_text("watch_id,vendor_id\n2,008\nthree,009\n")
    load_vendor_csv(spark, str(tmp_path / "good.csv"), "kept", "vendors")
    with pytest.raises(Exception, match="three"):
        load_vendor_csv(spark, str(tmp_path / "bad.csv"), "kept", "vendors")
    assert collect_tuples(read_table(spark, "kept.vendors")) == [(1, "007")]


def test_unversioned_directory_is_not_overwritten(spark, store):
    store.save("t", create_df(spark, ROWS_SCHEMA, INITIAL_ROWS))
    with pytest.raises(FileExistsError, match="not a versioned table"):
        store.table("t", ROWS_SCHEMA).truncate()
    assert collect_tuples(store.table("t", ROWS_SCHEMA).read()) == INITIAL_ROWS


def test_delete_writes_tombstones_that_apply_only_to_earlier_commits(spark, store):
    table = store.table("t", ROWS_SCHEMA)
    table.replace(spark.range(10_000).selectExpr("id % 1000 AS id", "'old' AS text"))
    with rows_written(store.folder) as write_counts, table.edit() as edit:
        edit.add(create_df(spark, ROWS_SCHEMA, [(7, "same commit")]))
        edit.delete_matching(create_df(spark, "id int", [(7,), (7,)]))
    table.append(create_df(spark, ROWS_SCHEMA, [(7, "later")]))
    assert write_counts == {"t": 2} and table.read().count() == 9992
    assert collect_tuples(table.read().filter("id = 7").select("text")) == [
        ("later",),
        ("same commit",),
    ]


def test_purge_rewrites_only_partitions_above_deleted_row_threshold(spark, store):
    table = store.table("t", ROWS_SCHEMA, "part")
    table.replace(spark.range(300).selectExpr("id", "id div 100 AS part"))
    table.delete_matching(spark.range(50, 101))
    expected = collect_tuples(table.read())
    with rows_written(store.folder) as write_counts:
        table.purge()
    assert write_counts == {"t": 50 + 1} and collect_tuples(table.read()) == expected
    table.purge(dead_share=0)
    assert (
        not table.history.current().tombstones
        and collect_tuples(table.read()) == expected
    )


def test_lists_and_compares_versions_and_finds_unused_paths(spark, store):
    table = store.table("t", ROWS_SCHEMA, "part")
    table.replace(create_df(spark, ROWS_SCHEMA, INITIAL_ROWS))
    with table.edit() as edit:
        edit.drop_partitions([1])
        edit.add(
            create_df(spark, ROWS_SCHEMA, [(2, "b", 1), (2, "b", 1), (3, None, 1)])
        )
    for _ in range(2):
        store.report("plain", table.read())
    assert collect_tuples(
        storage.list_table_versions(spark, store.folder, "t").select("version")
    ) == [(1,), (2,)]
    changes_df = storage.compare_table_versions(spark, store.folder, "t", since=1)
    assert collect_tuples(changes_df) == [(2, "b", 1, 1, 2), (3, None, 1, 0, 1)]
    with pytest.raises(FileNotFoundError, match="no version 3"):
        storage.compare_table_versions(spark, store.folder, "t", since=3)

    [(replaced_path,)] = collect_tuples(
        storage.list_unused_paths(spark, store.folder, keep=2)
    )
    assert Path(replaced_path).name.startswith("reports-plain-")
    [first_write_dir] = Path(table.path).glob("_rows/write_id=1-*")
    assert store.unused_paths(keep=1) == [
        replaced_path,
        f"{table.path}/_versions/0000000001.json",
        f"{first_write_dir}/part=1",
    ]


def test_clock_rollback_does_not_lose_upserts(spark, store, monkeypatch):
    for value, now in enumerate((3, 2, 1)):
        monkeypatch.setattr(time, "time_ns", lambda now=now: now)
        store.keyed_table("t", KEYED_SCHEMA, ["id"]).upsert(
            create_df(spark, KEYED_SCHEMA, [(1, value)])
        )
    table = store.keyed_table("t", KEYED_SCHEMA, ["id"])
    assert (collect_tuples(table.read()), table.version()) == ([(1, 2)], 3)


def test_upsert_rejects_older_batch_id_after_checkpoint_loss(spark, store):
    table = store.keyed_table("t", KEYED_SCHEMA, ["id"])
    table.upsert(create_df(spark, KEYED_SCHEMA, [(1, 1)]), batch_id=5)
    with pytest.raises(ValueError, match="went back"):
        table.upsert(create_df(spark, KEYED_SCHEMA, [(1, 1)]), batch_id=0)
