"""Consecutive row numbering without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.sources.scratch import materialize

# monotonically_increasing_id() stores the row position in this many low bits and the partition ID above them.
_POSITION_BITS = 33


def assign_ids(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive IDs from ``start``, ordered by ``order_by``, which must have no ties.

    Rows are range-partitioned, sorted and materialized with their position in the partition, so task retries
    cannot change the IDs. Only one count per partition is collected, to compute the partition offsets.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(id_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(id_col, _POSITION_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())

    offsets = [start]
    for i in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(i, 0))
    # Use a single JSON literal, since a list literal would create one child expression per partition.
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[partition_id]
    return indexed_df.withColumn(id_col, offset + F.col(id_col) % (1 << _POSITION_BITS))


def assign_batches(
    df: DataFrame, order_by: Sequence[Column | str], size: int
) -> DataFrame:
    """Split the ordered rows into batches of ``size``, adding 1-based ``batch_no`` and ``batch_position`` columns."""
    numbered_df = assign_ids(df, order_by, "batch_position", start=0)
    return numbered_df.select(
        *df.columns,
        (F.expr(f"batch_position div {size:d}") + 1).alias("batch_no"),
        (F.col("batch_position") % size + 1).cast("int").alias("batch_position"),
    )


def require_unique_ids(df: DataFrame, column: str) -> None:
    """Raise ``ValueError`` if the column contains null or duplicate values."""
    violation = (
        df.groupBy(column)
        .count()
        .filter(F.col(column).isNull() | (F.col("count") > 1))
        .first()
    )
    if violation is not None:
        raise ValueError(
            f"{column} must be unique and not null, but {violation[column]} occurs {violation['count']}x"
        )
