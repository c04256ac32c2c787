"""Parquet page-level data skipping for point lookups in large tables.

Files are sorted by a 64-bit key hash and written with small pages. Parquet stores min/max statistics for each page,
so a scan filtered by hash reads about one page per requested hash for each write to the table.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.session import estimate_size_bytes, temporarily
from tonewatch.sources.scratch import materialize

PAGE_ROWS = 256
# With more than one lookup hash per this many stored bytes, nearly every page would be read anyway.
BYTES_PER_HASH = 2048
# Maximum number of hashes to collect to the driver and push down to a scan.
MAX_HASHES = 20_000

# Spark pushes IN lists up to this length down to Parquet as individual values. Longer lists prune pages only by range.
_LIST_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_LIST_LENGTH = 128


def get_small_page_options(hash_column: str) -> dict[str, object]:
    """Return Parquet writer options for page skipping in files sorted by ``hash_column``."""
    return {
        "parquet.page.row.count.limit": PAGE_ROWS,
        f"parquet.enable.dictionary#{hash_column}": False,
    }


def isin_values(expression: str, values: Iterable[int]) -> Column:
    """Build an IN predicate with a single JVM call; ``Column.isin`` makes several per value."""
    return F.expr(f"{expression} IN ({', '.join(f'{value}L' for value in values)})")


def prefilter_by_hash(stored: DataFrame, hashes_df: DataFrame) -> DataFrame:
    """Return a superset of the ``stored`` rows whose hash appears in the single-column ``hashes_df``.

    The caller must still join on the exact key. If there are too many hashes for skipping to help, return all rows.
    """
    [hash_column], max_hashes = hashes_df.columns, min(
        MAX_HASHES, estimate_size_bytes(stored) // BYTES_PER_HASH
    )
    if (
        not max_hashes
        or len(hashes := hashes_df.distinct().take(max_hashes + 1)) > max_hashes
    ):
        return stored
    if not hashes:
        return stored.limit(0)
    with temporarily(stored.sparkSession, _LIST_SETTING, _LIST_LENGTH):
        return materialize(
            stored.filter(
                _chunked_isin(hash_column, sorted(value for (value,) in hashes))
            )
        )


def _chunked_isin(column: str, values: Sequence[int]) -> Column:
    if len(values) <= _LIST_LENGTH:
        return isin_values(column, values)
    mid = len(values) // 2
    return _chunked_isin(column, values[:mid]) | _chunked_isin(column, values[mid:])
