"""Tests for replacing catalog tables."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_tuples
from tonewatch.sources.catalog import load_table, read_table


@pytest.mark.parametrize("kind", ["managed", "external"])
def test_table_stays_readable_until_replacement_completes(spark, tmp_path, kind):
    def load_and_collect(df) -> list[tuple]:
        return collect_tuples(
            load_table(df, f"replaced_{kind}", "t", location=location)
        )

    table_name = f"replaced_{kind}.t"
    location = str(tmp_path / "100% here") if kind == "external" else None
    load_and_collect(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        load_and_collect(
            spark.range(0, 9, 1, 3).select(
                F.when(F.col("id") < 8, F.col("id")).otherwise(
                    F.raise_error("disk full")
                )
            )
        )
    assert collect_tuples(read_table(spark, table_name)) == [(0,), (1,)]

    assert load_and_collect(spark.table(table_name).filter("id > 0")) == [(1,)]
    assert load_and_collect(
        spark.table(table_name).withColumn("Location", F.lit("elsewhere"))
    ) == [(1, "elsewhere")]
    assert load_and_collect(spark.table(table_name).limit(0)) == []
    assert spark.catalog.getTable(table_name).tableType == kind.upper()


def test_failure_between_renames_restores_original_table(spark, monkeypatch):
    def fail_on_staging_rename(statement: str):
        if statement.startswith("ALTER TABLE `switched`.`t_draft"):
            raise OSError("the catalog is away")
        return original_sql(statement)

    original_sql = spark.sql
    load_table(spark.range(1), "switched", "t")
    monkeypatch.setattr(spark, "sql", fail_on_staging_rename)
    with pytest.raises(OSError):
        load_table(spark.range(5), "switched", "t")
    assert collect_tuples(read_table(spark, "switched.t")) == [(0,)]
    assert [
        table.name
        for table in spark.catalog.listTables("switched")
        if not table.isTemporary
    ] == ["t"]
