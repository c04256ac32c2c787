"""Exact deduplication by 128-bit content hash, verified by byte comparison. Uses no Python UDFs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.frames import skew_aware_left_join, filter_by_keys
from tonewatch.llm.survivors import (
    identity_columns,
    filter_survivors,
    select_survivor,
    verdict,
)
from tonewatch.llm.words import text_or_empty
from tonewatch.sources.scratch import materialize

TextFunction = Callable[[Column], Column]


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicates documents whose text is identical after ``normalize``.

    Each group keeps its smallest or largest id, depending on ``keep``. A null id is kept only if all ids in the
    group are null. Different texts with the same ``digest`` are never merged, so a crafted MD5 collision affects
    only performance.

    Rows are grouped by hash first, and only texts with a duplicate hash are compared. Map-side aggregation
    combines duplicates before the shuffle, so groups can be arbitrarily large.

    Null text is treated as empty, and texts are compared in full regardless of length. Other columns may have any
    name and are never read. Empty input produces empty output.
    """

    normalize: TextFunction | None = None
    keep: str = "smallest"
    digest: TextFunction = md5_bytes
    id_col: str = "doc_id"
    text_col: str = "text"

    def find(self, docs: DataFrame, **derived_columns: TextFunction) -> DataFrame:
        """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_hash`` for each input row.

        Rows with the same id and text each count towards the group size and get the same result. Each entry in
        ``derived_columns`` adds a column computed from the normalised text during the hashing pass.
        """
        content_df = self._contents(docs)
        derived_exprs = [
            func(F.col("content")).alias(name) for name, func in derived_columns.items()
        ]
        hashed_df = materialize(
            content_df.select("id", "text_hash", "digest", *derived_exprs)
        )

        duplicate_digests_df = materialize(
            hashed_df.groupBy("digest").count().filter(F.col("count") > 1)
        )
        candidate_ids_df = skew_aware_left_join(
            hashed_df.select("id", "digest"), duplicate_digests_df, "digest", "count"
        ).dropna(subset="count")
        candidates_df = filter_by_keys(
            content_df, materialize(candidate_ids_df.select("id")), "left_semi"
        )
        groups_df = materialize(self._equal_bytes(candidates_df).drop("content"))

        collisions_df = materialize(
            groups_df.groupBy("digest")
            .count()
            .filter(F.col("count") > 1)
            .select("digest")
        )
        if collisions_df.isEmpty():
            result_df = skew_aware_left_join(
                hashed_df, groups_df, "digest", "group_size"
            )
        else:
            non_colliding_df, non_colliding_groups_df = (
                filter_by_keys(df, collisions_df, "left_anti")
                for df in (hashed_df, groups_df)
            )
            colliding_df = materialize(
                filter_by_keys(candidates_df, collisions_df, "left_semi").select(
                    "*", *derived_exprs
                )
            )
            resolved_df = skew_aware_left_join(
                colliding_df,
                materialize(self._equal_bytes(colliding_df)),
                ["digest", "content"],
                "group_size",
            )
            result_df = skew_aware_left_join(
                non_colliding_df, non_colliding_groups_df, "digest", "group_size"
            ).unionByName(resolved_df.drop("content"))
        return result_df.select(
            F.col("id").alias(self.id_col), *verdict("keep_id"), *derived_columns
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Return exactly one row per duplicate group, preserving the input columns."""
        return filter_survivors(docs, self.find(docs), self.id_col, self.text_col)

    def _contents(self, docs: DataFrame) -> DataFrame:
        text = text_or_empty(self.text_col)
        columns = identity_columns(self.id_col, self.text_col) | {
            "content": self.normalize(text) if self.normalize else text
        }
        content_df = docs.select([expr.alias(name) for name, expr in columns.items()])
        return content_df.withColumn("digest", self.digest(F.col("content")))

    def _equal_bytes(self, df: DataFrame) -> DataFrame:
        return df.groupBy("digest", "content").agg(
            select_survivor(self.keep), F.count("*").alias("group_size")
        )
