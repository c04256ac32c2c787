"""Select the surviving row in each duplicate group and drop the rest.

Rows are identified by the composite key (``id``, ``text_hash``), so null or non-unique ids are handled safely.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.frames import wrap_rows, filter_by_keys, unwrap_rows
from tonewatch.llm.words import text_or_empty
from tonewatch.sources.scratch import materialize


def identity_columns(id_col: str, text_col: str) -> dict[str, Column]:
    return {"id": F.col(id_col), "text_hash": F.xxhash64(text_or_empty(text_col))}


def select_survivor(keep: str) -> Column:
    """Build an aggregate that selects the key of the row with the ``smallest`` or ``largest`` id, nulls last."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    agg_func, rank = (
        (F.min, F.isnull("id")) if keep == "smallest" else (F.max, F.isnotnull("id"))
    )
    return agg_func(F.struct(rank.alias("rank"), "id", "text_hash")).alias("winner")


def verdict(survivor_id_col: str) -> list[Column]:
    """Build the deduplication result columns from ``winner`` and ``group_size``, which are null for unique rows."""
    is_unique = F.isnull("winner")
    is_survivor = F.col("id").eqNullSafe(F.col("winner.id")) & (
        F.col("text_hash") == F.col("winner.text_hash")
    )
    return [
        F.when(is_unique, F.col("id"))
        .otherwise(F.col("winner.id"))
        .alias(survivor_id_col),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | is_survivor).alias("kept"),
        F.col("text_hash"),
    ]


def filter_survivors(
    docs: DataFrame, dedup_results: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return the documents marked as ``kept``, deduplicated on id and text."""
    affected_keys = materialize(
        dedup_results.filter(F.col("group_size") > 1)
        .groupBy(F.col(id_col).alias("id"), "text_hash", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    keyed_rows = wrap_rows(docs, **identity_columns(id_col, text_col))
    survivors = filter_by_keys(
        keyed_rows, affected_keys.select("id", "text_hash"), "left_anti"
    ).select("row")
    duplicate_keys = affected_keys.filter("kept").select("id", "text_hash")
    if not duplicate_keys.isEmpty():
        duplicate_groups = filter_by_keys(
            keyed_rows, duplicate_keys, "left_semi"
        ).groupBy("id", "text_hash")
        survivors = survivors.union(
            duplicate_groups.agg(F.min_by("row", F.to_json("row")).alias("row")).select(
                "row"
            )
        )
    return unwrap_rows(survivors)
