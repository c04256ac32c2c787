"""Mix data sources to target weights with token-level precision, without Python UDFs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.frames import (
    wrap_rows,
    skew_aware_left_join,
    add_prefix_sums,
    unwrap_rows,
)
from tonewatch.llm.words import count_words, first_words, text_or_empty
from tonewatch.sources.scratch import materialize

# Maps a source's name and rank to its weight. Ranks are zero-based, in code point order with nulls last.
WeightFunction = Callable[[Column, Column], Column]


def cycling_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns the given weights to sources round-robin by rank."""
    return lambda _, rank: F.lit([float(weight) for weight in cycle])[
        (rank % len(cycle)).cast("int")
    ]


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up sources by name. Unlisted and null sources get ``default_weight``."""

    def get_weight(source: Column, _: Column) -> Column:
        weight_map = F.create_map(
            [
                F.lit(value)
                for name, weight in weights.items()
                for value in (name, float(weight))
            ]
        )
        return F.coalesce(weight_map[source], F.lit(float(default_weight)))

    return get_weight


@dataclass(frozen=True)
class Mixer:
    """Samples ``share`` times a corpus's token count from its sources, in proportion to their ``weights``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight.
    A source is repeated for as many full epochs as its token budget allows. To fill the remainder, its documents are
    ordered by a hash of ``seed``, id and text, and selected until their running total reaches the budget, truncating
    the last document if needed. ``measure`` counts a text's tokens and ``truncate`` keeps its leading tokens; by
    default, tokens are words.

    The result is independent of row order and partitioning. Null is treated as a separate source. Rows with the same
    id and text are sampled identically and split the final tokens of a budget equally, rounded down. Texts are never
    shuffled unless there are too many sources to broadcast one row per source.

    Null and empty texts have size 0, and texts are measured in full regardless of length. Other columns may have any
    name and are passed through or ignored. Empty input produces empty output.
    """

    weights: WeightFunction
    share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0
    measure: Callable[[Column], Column] = count_words
    truncate: Callable[[Column, Column], Column] = first_words
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def allot(self, docs: DataFrame) -> DataFrame:
        """Return each input row's id, ``size``, ``source_size``, source ``target`` and number of tokens ``taken``."""
        doc_sizes = self._sized(docs)
        full_copies, partial_tokens = self._draw()
        return skew_aware_left_join(
            doc_sizes, self._cuts(doc_sizes), "source_key", "n_rows"
        ).select(
            F.col("id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            (full_copies * F.col("size") + partial_tokens).alias("taken"),
        )

    def mix(
        self,
        docs: DataFrame,
        length_col: str | None = None,
        epoch_col: str | None = None,
    ) -> DataFrame:
        """Return the mixed corpus, with the input columns and one row per sampled copy of a document.

        If a budget ends within a document, its last copy is truncated and ``length_col`` is set to the new character
        count. ``epoch_col`` adds the zero-based copy index. Sources with no tokens produce no rows.
        """
        full_copies, partial_tokens = self._draw()
        n_copies = full_copies + (partial_tokens > 0).cast("int")
        with_cutoffs = skew_aware_left_join(
            wrap_rows(docs, **self._keys()),
            self._cuts(self._sized(docs)),
            "source_key",
            "n_rows",
        )
        sampled = with_cutoffs.withColumn(
            "epoch", F.explode(F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1)))
        )

        is_truncated = F.col("epoch") == full_copies
        row = F.col("row")
        truncated_text = self.truncate(row[self.text_col], partial_tokens)
        updates = {
            self.text_col: F.when(is_truncated, truncated_text).otherwise(
                row[self.text_col]
            )
        }
        if length_col:
            updates[length_col] = F.when(
                is_truncated, F.length(truncated_text)
            ).otherwise(row[length_col])
        if epoch_col:
            updates[epoch_col] = F.col("epoch")
        return unwrap_rows(sampled, updates)

    def _keys(self) -> dict[str, Column]:
        # The prefix gives the null source a non-null join key that sorts last.
        source_key = F.coalesce(
            F.concat(F.lit("0"), F.col(self.source_col).cast("string")), F.lit("1")
        )
        return {
            "source_key": source_key,
            "key": F.xxhash64(F.lit(self.seed), self.id_col, self.text_col),
        }

    def _sized(self, docs: DataFrame) -> DataFrame:
        size = self.measure(text_or_empty(self.text_col)).cast("bigint")
        return materialize(
            wrap_rows(docs, id=F.col(self.id_col), size=size, **self._keys()).drop(
                "row"
            )
        )

    def _cuts(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute each source's full ``epochs``, the ``cut_key`` ending its partial epoch, and the tokens left there."""
        budgets = self._budgets(doc_sizes)
        key_totals = doc_sizes.groupBy("source_key", "key").agg(
            F.sum("size").alias("tokens"), F.count("*").alias("n_alike")
        )
        running_totals = add_prefix_sums(
            key_totals, ["source_key", "key"], before=F.col("tokens")
        )
        remaining = F.col("cut_at") - F.col("before")
        cutoffs = (
            skew_aware_left_join(
                running_totals,
                budgets.select("source_key", "n_rows", "cut_at"),
                "source_key",
                "n_rows",
            )
            .filter((remaining >= 0) & (remaining < F.col("tokens")))
            .select(
                "source_key",
                F.col("key").alias("cut_key"),
                _integer_divide(remaining, F.col("n_alike")).alias("cut_tokens"),
            )
        )
        return materialize(budgets.drop("cut_at").join(cutoffs, "source_key", "left"))

    def _budgets(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute each source's token ``target`` and ``cut_at``, the global token offset where its last epoch ends."""
        totals = doc_sizes.groupBy("source_key").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
        )
        sources = add_prefix_sums(
            totals, ["source_key"], rank=F.lit(1), start=F.col("source_size")
        )
        source_name = F.when(
            F.col("source_key") != "1", F.substr("source_key", F.lit(2))
        )
        weight = F.greatest(
            self.weights(source_name, F.col("rank")).cast("double"), F.lit(0.0)
        )
        limit = F.col("source_size") * float(self.max_epochs)
        sources = materialize(sources.withColumns({"weight": weight, "limit": limit}))

        target = F.least("limit", F.col("weight") * self._tokens_per_weight(sources))
        budget = F.floor(target + 0.5)
        epoch_size = F.greatest("source_size", F.lit(1))
        return sources.select(
            "source_key",
            "n_rows",
            "source_size",
            target.alias("target"),
            _integer_divide(budget, epoch_size).alias("epochs"),
            (F.col("start") + budget % epoch_size).alias("cut_at"),
        )

    def _tokens_per_weight(self, sources: DataFrame) -> float:
        """Compute tokens per unit weight by water-filling, so uncapped sources cover the shortfall of capped ones."""
        level = 0.0
        while True:
            is_capped = F.col("weight") * level >= F.col("limit")
            remaining_budget = F.sum(
                F.col("source_size") * float(self.share)
                - F.when(is_capped, F.col("limit")).otherwise(0)
            )
            next_level = sources.agg(
                F.try_divide(
                    remaining_budget, F.sum(F.when(~is_capped, F.col("weight")))
                )
            ).first()[0]
            if next_level is None or next_level <= level:
                return level
            level = next_level

    @staticmethod
    def _draw() -> tuple[Column, Column]:
        """Return expressions for a row's number of full copies and the token count of its partial copy."""
        full_copies = F.col("epochs") + F.when(
            F.col("key") < F.col("cut_key"), 1
        ).otherwise(0)
        return full_copies, F.when(
            F.col("key") == F.col("cut_key"), F.col("cut_tokens")
        ).otherwise(0)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
