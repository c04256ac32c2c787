"""Test helpers for building small tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tonewatch.sources import schemas

INPUT_TABLES = (
    "news_articles",
    "article_meta",
    "vendor_files",
    "vendor_rows",
    "watchlist",
    "screened_log",
    "name_corrections",
    "extra_aliases",
    "translation_cache",
    "translator_replies",
    "legal_forms",
    "mention_reviews",
    "documents",
)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

# Minimal set of company legal forms used by the small test cases.
LEGAL_FORMS = list(enumerate(["ltd.", "inc.", "gmbh", "s.a.", "s.a. de c.v."]))


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in (field.split() for field in schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    n_rows = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return n_rows + sum(
        count_shuffled_rows(plan.children().apply(index))
        for index in range(plan.children().size())
    )


def get_input_schema(table_name: str) -> str:
    return getattr(schemas, table_name.upper())


def write_inputs(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the named input tables as Parquet and return the directory path. Includes legal_forms by default."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in ({"legal_forms": LEGAL_FORMS} | tables).items():
        pq.write_table(
            create_arrow_table(get_input_schema(name), rows), folder / f"{name}.parquet"
        )
    return str(folder)


def article(
    url,
    organizations,
    tone=-3.0,
    persons=None,
    loaded=utc(2024, 5, 6),
    published=20240506120000,
) -> tuple:
    """Build a news_articles row, defaulting to a recent article with a negative tone."""
    return (
        loaded,
        published,
        "paper.example",
        url,
        persons,
        organizations,
        None if tone is None else f"{tone},0",
    )


class InputTables:
    """Exposes a directory of input tables as DuckDB views and as Python rows."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            self._database.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )

    def query(self, sql: str) -> pa.Table:
        return self._database.sql(sql).to_arrow_table()

    def rows(self, table_or_sql: str) -> list[dict]:
        sql = f"FROM {table_or_sql}" if table_or_sql.isidentifier() else table_or_sql
        return collect_dicts(self.query(sql))


def collect_dicts(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, normalizing timestamps to UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return table.cast(
        pa.schema(
            (field.name, _normalize_arrow_type(field.type)) for field in table.schema
        )
    ).to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as a sorted list of tuples."""
    return sorted((tuple(row.values()) for row in collect_dicts(df)), key=_row_sort_key)


def collect_urls(df: DataFrame) -> list[str]:
    return [url for (url,) in collect_tuples(df.select("document_identifier"))]


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    actual = actual.toArrow()
    assert [(f.name, _normalize_arrow_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_arrow_type(f.type)) for f in expected.schema
    ]
    assert_same_rows(actual, collect_dicts(expected))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[dict], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates. Extra keys in expected rows are ignored."""
    columns = actual.columns if isinstance(actual, DataFrame) else actual.column_names
    actual_rows, expected_rows = (
        sorted(
            (tuple(row[column] for column in columns) for row in rows),
            key=_row_sort_key,
        )
        for rows in (collect_dicts(actual), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _close(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def rows_written(folder: Path | str) -> Iterator[Counter]:
    """Count rows in Parquet files added during the block, per top-level entry in folder. Counts are set on exit."""
    row_counts = Counter()
    existing_files = {path.name for path in Path(folder).rglob("*.parquet")}
    yield row_counts
    for path in Path(folder).rglob("*.parquet"):
        if path.name not in existing_files and (
            n_rows := pq.read_metadata(path).num_rows
        ):
            row_counts[path.relative_to(folder).parts[0]] += n_rows


def _normalize_arrow_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(dtype):
        return ARROW_TYPES["timestamp"]
    return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype


def _row_sort_key(row: tuple) -> list:
    """Build a sort key that compares non-float values first, so rounding errors cannot change their order."""
    exact_key = [
        (1, value) if value is not None and not isinstance(value, float) else (0,)
        for value in row
    ]
    return exact_key + [
        (1, value) if isinstance(value, float) else (0,) for value in row
    ]


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected
