"""Join, prefix sum and column helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tonewatch.operators.skew import ROW_OVERHEAD_BYTES, fits_broadcast
from tonewatch.session import get_broadcast_limit, get_parallelism
from tonewatch.sources.scratch import materialize

HOT_KEYS_PER_TASK = 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), body)[0]


def wrap_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(expr.alias(name) for name, expr in temp_columns.items()),
    )


def unwrap_rows(
    df: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct. Each of ``result_columns`` replaces the column of the same name or is appended."""
    new_columns = {
        name.lower(): expr.alias(name) for name, expr in (result_columns or {}).items()
    }
    row_columns = [
        new_columns.pop(name.lower(), F.col("row")[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*row_columns, *new_columns.values())


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size of each row's values in bytes."""
    return sum(
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        size = F.aggregate(
            value,
            F.lit(8),
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
        return F.coalesce(size, F.lit(8))
    return (
        F.coalesce(F.octet_length(value), F.lit(0)) + 8
        if isinstance(data_type, StringType | BinaryType)
        else F.lit(8)
    )


def skew_aware_left_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], frequency_col: str
) -> DataFrame:
    """Left-join ``df`` to a materialized lookup table without shuffling a hot key into a single partition.

    ``lookup_df`` must have one row per non-null join key, with that key's row count in ``frequency_col``. It is
    broadcast if its measured size fits the broadcast limit. Otherwise only the hot keys are broadcast, the rest are
    shuffled, and ``df`` is scanned twice. A hot key accounts for a large fraction of a task's rows, so there are at
    most a few per task.
    """
    spark = df.sparkSession
    n_bytes, n_rows = lookup_df.agg(
        F.sum(estimate_row_bytes(lookup_df) + ROW_OVERHEAD_BYTES), F.sum(frequency_col)
    ).first()
    if not n_bytes or n_bytes <= get_broadcast_limit(spark):
        return df.join(F.broadcast(lookup_df), on, "left")
    hot_keys_df = F.broadcast(
        lookup_df.filter(
            F.col(frequency_col) > n_rows / (HOT_KEYS_PER_TASK * get_parallelism(spark))
        )
    )
    return (
        df.join(hot_keys_df, on, "left_anti")
        .join(lookup_df, on, "left")
        .unionByName(df.join(hot_keys_df, on))
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join ``df`` on all columns of the materialized ``keys_df``, using null-safe equality."""
    aliased_keys_df = keys_df.select(
        [F.col(name).alias(f"listed_{name}") for name in keys_df.columns]
    )
    join_condition = reduce(
        and_,
        (F.col(name).eqNullSafe(F.col(f"listed_{name}")) for name in keys_df.columns),
    )
    return df.join(
        (
            F.broadcast(aliased_keys_df)
            if fits_broadcast(keys_df, estimate_row_bytes(keys_df))
            else aliased_keys_df
        ),
        join_condition,
        how,
    )


def add_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **summands: Column
) -> DataFrame:
    """Add an exclusive prefix sum for each integer summand. ``order_by`` must have no ties.

    Rows are range-partitioned and materialized so that task retries cannot change the boundaries. Each partition
    is then summed independently. Only the partition totals are collected, to offset the subsequent partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", F.spark_partition_id())
    )
    totals_df = partitioned_df.groupBy("range_no").agg(
        *(F.sum(expr).alias(name) for name, expr in summands.items())
    )
    partition_totals = {row.range_no: row for row in totals_df.collect()}
    window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def get_partition_offset(name: str) -> Column:
        totals = (
            partition_totals[index][name] if index in partition_totals else 0
            for index in range(max(partition_totals, default=0))
        )
        return long_array_literal(accumulate(totals, initial=0))[F.col("range_no")]

    prefix_sums = {
        name: get_partition_offset(name) + F.sum(expr).over(window) - expr
        for name, expr in summands.items()
    }
    return partitioned_df.withColumns(prefix_sums).drop("range_no")


def long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant bigint array from a single JSON literal, avoiding one expression per element."""
    return F.from_json(F.lit(str(list(values))), "array<bigint>")
