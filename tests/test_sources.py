"""Tests for table storage, CSV I/O, the catalog and scratch space."""

import os
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_names
from tests.support import create_df, settings, collect_tuples, write_inputs
from tonewatch.session import MAX_LEGAL_FORMS
from tonewatch.sources import scratch
from tonewatch.sources.catalog import load_vendor_csv
from tonewatch.sources.csv_files import read_csv, read_vendor_csv
from tonewatch.sources.inputs import Inputs
from tonewatch.sources.tables import TableStore

ROWS_SCHEMA = "id int, text string, part int"
KEYED_SCHEMA = "id int, n bigint"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def list_parquet_files(folder) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def test_missing_table_is_empty_and_missing_columns_are_null(spark, store):
    table = store.table("t", ROWS_SCHEMA)
    assert collect_tuples(table.read()) == []
    table.append(create_df(spark, "text string, id int", [("a", 1)]))
    table.append(create_df(spark, ROWS_SCHEMA, [(2, "b", 0)]))
    assert collect_tuples(table.read()) == [(1, "a", None), (2, "b", 0)]
    table.truncate()
    assert table.exists() and collect_tuples(table.read()) == []


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(spark, store):
    table = store.table("t", ROWS_SCHEMA, partition_by="part")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for partition in (0, 1):
            table.replace(create_df(spark, ROWS_SCHEMA, [(1, "a", partition)]))
    assert collect_tuples(table.read()) == [(1, "a", 1)]


def test_delete_does_not_rewrite_data_files(spark, store):
    table = store.table("t", ROWS_SCHEMA, partition_by="part")
    table.replace(
        create_df(
            spark, ROWS_SCHEMA, [(1, "x", 0), (2, "x", 1), (3, None, 1), (4, "y", 2)]
        )
    )
    original_files = list_parquet_files(f"{table.path}/_rows")
    table.delete_where(F.col("text") == "x")
    assert collect_tuples(table.read()) == [(3, None, 1), (4, "y", 2)]
    table.delete_matching(create_df(spark, "id int", [(3,), (3,), (None,)]))
    assert collect_tuples(table.read()) == [(4, "y", 2)]
    assert list_parquet_files(f"{table.path}/_rows") == original_files != set()


def test_failed_replace_preserves_existing_rows(spark, store):
    table = store.table("t", ROWS_SCHEMA, partition_by="part")
    table.replace(create_df(spark, ROWS_SCHEMA, [(1, "a", 0), (2, "b", 1)]))
    with pytest.raises(Exception, match="made up for the test"):
        table.replace(
            table.read().withColumn(
                "text", F.raise_error("made up for the test").cast("string")
            )
        )
    assert collect_tuples(table.read()) == [(1, "a", 0), (2, "b", 1)]
    table.replace(table.read().filter("id = 2").withColumn("text", F.upper("text")))
    assert collect_tuples(table.read()) == [(2, "B", 1)]


def test_upserts_replace_rows(spark, store):
    table = store.keyed_table("t", KEYED_SCHEMA, ["id"])
    for changes in (
        [(0, None), (1, 1)],
        [(0, None), (2, 1), (3, 1)],
        [(2, 5), (3, None), (6, 5)],
        [],
    ):
        table.upsert(create_df(spark, KEYED_SCHEMA, changes))
    assert collect_tuples(table.read()) == [
        (0, None),
        (1, 1),
        (2, 5),
        (3, None),
        (6, 5),
    ]


def test_clustered_write_sorts_ranges_and_splits_hot_key_across_files(spark, store):
    df = spark.range(4000).select(
        F.when(F.col("id") % 4 > 0, 1000).otherwise(F.col("id")).alias("key")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store.save_clustered("t", df, by=["key"])
    keys_per_file = [
        pq.read_table(path)["key"].to_pylist()
        for path in sorted(list_parquet_files(store.path("t")))
    ]
    assert [key for keys in keys_per_file for key in keys] == [
        key for (key,) in collect_tuples(df)
    ]
    assert max(map(len, keys_per_file)) < 1500


def test_csv_round_trips_edge_case_values(spark, store):
    # Synthetic malformed text.
    texts = [
        "#x",
        '""',
        "\0",
        "\r",
        "\\",
        "NULL",
        "007",
        *generate_edge_case_names(random.Random(4), 3000),
    ]
    df = create_df(
        spark,
        "first string, id int, last string",
        [(text, n, text) for n, text in enumerate(texts)],
    )
    for _ in range(2):
        path = store.export("csv", df, bom=True)
    assert collect_tuples(read_csv(spark, path, df.schema)) == collect_tuples(
        df.replace("", None)
    )


def test_vendor_csv_requires_name_column(spark, tmp_path):
    (tmp_path / "good.csv").write_bytes(
        'Vendor,VendorName,Note\r\n007,NA,"a,b"\r\n'.encode("utf-8-sig")
    )
    (tmp_path / "bad.csv").write_text("Vendor,Name\n1,x\n")
    vendors_df = read_vendor_csv(spark, str(tmp_path / "good.csv"))
    assert (vendors_df.columns, collect_tuples(vendors_df)) == (
        ["vendor_id", "vendor_name", "Note"],
        [("007", "NA", "a,b")],
    )
    with pytest.raises(ValueError, match="VendorName"):
        read_vendor_csv(spark, str(tmp_path / "bad.csv"))


@pytest.mark.parametrize(
    "mode, ids", [("overwrite", [2]), ("append", [1, 2]), ("create", [1])]
)
@pytest.mark.parametrize("catalog", ["remembering", "forgetful"])
def test_load_modes(spark, tmp_path, mode, ids, catalog):
    namespace = f"{catalog}_{mode}"
    location = (
        os.path.relpath(tmp_path / "it's here") if catalog == "forgetful" else None
    )
    for watch_id in (1, 2):
        (tmp_path / f"{watch_id}.csv").write_text(
            f"watch_id,vendor_id\n{watch_id},007\n", "utf-8-sig"
        )
        if catalog == "forgetful":
            spark.sql(f"DROP TABLE IF EXISTS {namespace}.vendors")
        loaded_df = load_vendor_csv(
            spark,
            str(tmp_path / f"{watch_id}.csv"),
            namespace,
            "vendors",
            mode,
            location,
        )
    assert collect_tuples(loaded_df) == [(watch_id, "007") for watch_id in ids]


def test_staged_data_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        assert collect_tuples(staged_df) == [(0,), (1,), (2,)]
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_file.is_relative_to(
            scratch.get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not staged_file.exists()


def test_cluster_requires_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_legal_forms_must_be_supplied(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="legal_forms.parquet must list"):
        Inputs(spark, str(tmp_path)).spellings()


def test_rejects_too_many_legal_forms_unless_limit_is_raised(spark, tmp_path):
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path, legal_forms=[(number, f"f{number}") for number in range(10_001)]
        ),
    )
    with pytest.raises(ValueError, match=MAX_LEGAL_FORMS):
        inputs.spellings()
    with settings(spark, {MAX_LEGAL_FORMS: "10001"}):
        assert len(inputs.spellings()) == 10_001
