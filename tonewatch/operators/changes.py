"""Report the changes a job made to a stored table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compare_row_counts(by: Column | str, **named_dfs: DataFrame) -> DataFrame:
    """Count rows per value of ``by``, with one count column per DataFrame, named after its keyword argument."""
    tagged_dfs = (
        df.select(by, F.lit(name).alias("counted_as")) for name, df in named_dfs.items()
    )
    combined = reduce(DataFrame.union, tagged_dfs)
    count_cols = (
        F.count_if(F.col("counted_as") == name).alias(name) for name in named_dfs
    )
    return combined.groupBy(combined.columns[0]).agg(*count_cols)


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts (``n_before``, ``n_after``) differ between two versions of a table."""
    counts = compare_row_counts(
        F.struct(*after.columns).alias("row"), n_before=before, n_after=after
    )
    return counts.filter(F.col("n_before") != F.col("n_after")).select(
        "row.*", "n_before", "n_after"
    )
