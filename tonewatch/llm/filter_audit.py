"""How document filters overlap: what each would remove at each step of every order, and its fair share of the total.

The filters are the players of a game in which a coalition is worth the documents that fail any of its members. All
figures follow from those worths, so the documents are only counted once, by the set of filters that they fail.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.frames import skew_aware_left_join, unwrap_rows
from tonewatch.llm.words import text_or_empty
from tonewatch.sources.scratch import materialize

# n filters give n! n rows for each part, which is 322,560 for this many.
MAX_FILTERS = 8

_LABEL_COLUMNS = ("part", "filter_order", "step")
_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}


def coalition_worths(by_failures: Sequence[int]) -> list[int]:
    """From the number of documents that fail exactly each set of filters, the number that fail any of each set.

    A set is the bits of its index. The documents that a coalition keeps are those that fail only its complement.
    """
    within = np.reshape(by_failures, [2] * (len(by_failures).bit_length() - 1))
    for axis in range(within.ndim):
        within = within.cumsum(axis)
    kept = within.ravel()[::-1]
    return (kept[0] - kept).tolist()


def compute_potentials(worths: Sequence[int]) -> list[int]:
    """Hart and Mas-Colell's (1989) potential of each coalition, times the factorial of its size to keep it whole.

    A coalition's potential is its worth plus the potentials that it has without each member, divided by its size.
    """
    scaled = [0]
    for coalition in range(1, len(worths)):
        members = [
            1 << bit for bit in range(coalition.bit_length()) if coalition >> bit & 1
        ]
        without_each = sum(scaled[coalition ^ member] for member in members)
        scaled.append(factorial(len(members) - 1) * worths[coalition] + without_each)
    return scaled


def _iter_step_metrics(
    n_filters: int, by_failures: Sequence[int], *losses: Sequence[int]
) -> Iterator[tuple]:
    """For every order and step: the order, the step, the ``_COUNTS``, each loss, and the Shapley value."""
    worths = coalition_worths(by_failures)
    lost = list(map(coalition_worths, losses))
    potential = compute_potentials(worths)
    everyone = len(worths) - 1
    n_docs = sum(by_failures)
    for order in permutations(range(n_filters)):
        before = 0
        for step, number in enumerate(order, 1):
            player = 1 << number
            after, others = before | player, everyone ^ player
            removed = worths[after] - worths[before]
            counts = (
                n_docs - worths[after],
                removed,
                worths[player] - removed,
                worths[everyone] - worths[others],
            )
            shapley = potential[everyone] - n_filters * potential[others]
            yield order, step, *counts, *(
                game[after] - game[before] for game in lost
            ), shapley
            before = after


def _iter_pair_interactions(
    n_filters: int, by_failures: Sequence[int]
) -> Iterator[tuple]:
    """For every two filters: their numbers, and the second differences of the worths and of the potential."""
    worths = coalition_worths(by_failures)
    potential = compute_potentials(worths)
    everyone = len(worths) - 1
    for first, second in combinations(range(n_filters), 2):
        one, other = 1 << first, 1 << second
        rest = everyone ^ one ^ other
        fail_both = worths[one] + worths[other] - worths[one | other]
        fail_only_both = (
            worths[rest | one] + worths[rest | other] - worths[everyone] - worths[rest]
        )
        with_either = n_filters * (potential[rest | one] + potential[rest | other])
        shapley_taken = (
            with_either
            - potential[everyone]
            - n_filters * (n_filters - 1) * potential[rest]
        )
        yield first, second, fail_both, fail_only_both, shapley_taken


def _find_cheapest_order(
    prices: Sequence[float], by_failures: Sequence[int]
) -> tuple[tuple[int, ...], float, float]:
    """The order that costs least, its cost, and that of the filters as they are listed.

    What reaches a step depends only on the coalition before it, so each coalition's best order extends a smaller one's.
    """
    n_docs = sum(by_failures)
    kept = [n_docs - worth for worth in coalition_worths(by_failures)]
    best = [(0.0, ())]
    for coalition in range(1, len(kept)):
        endings = (
            (last, coalition ^ 1 << last)
            for last in range(len(prices))
            if coalition >> last & 1
        )
        best.append(
            min(
                (best[rest][0] + prices[last] * kept[rest], (*best[rest][1], last))
                for last, rest in endings
            )
        )
    cost, order = best[-1]
    return (
        order,
        cost,
        sum(price * kept[(1 << number) - 1] for number, price in enumerate(prices)),
    )


@dataclass(frozen=True)
class FilterAudit:
    """``filters`` maps each filter's name to the condition under which a document fails it.

    ``losses`` maps the names of further counts to the documents that they count, such as those known to be good. A
    condition that is null is not met. ``separator`` stands between the names in an order.

    Every task counts its own rows before the shuffle, so a part may be of any size. Repeated rows each count, a null
    part is the empty one, and no rows give no rows. Only the columns in the conditions are read, whatever the others
    are called.
    """

    filters: Mapping[str, Column]
    losses: Mapping[str, Column] = field(default_factory=dict)
    separator: str = " > "

    def __post_init__(self) -> None:
        if not 0 < len(self.filters) <= MAX_FILTERS:
            raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
        if taken := {
            *_LABEL_COLUMNS,
            *_COUNT_COLUMNS,
            "shapley",
            "filter",
        }.intersection(map(str.lower, self.losses)):
            raise ValueError(f"a loss cannot be called {sorted(taken)}")

    def run(self, docs: DataFrame, part: Column) -> DataFrame:
        """One row, zeros included, per ``part``, ``filter_order`` and ``step`` (from 1), with that step's ``filter``.

        The counts are the documents ``kept`` after the step and ``removed`` by it, those that fail its filter but are
        ``redundant`` as they were removed earlier, the ``unique_fails`` that fail no other filter, and each loss among
        the removed. ``shapley`` is what the filter removes summed over all orders: n! times its Shapley value.
        """
        names = list(self.filters)
        separator = self.separator

        def solve(*games: list[int]) -> Iterator[tuple]:
            for order, step, *figures in _iter_step_metrics(len(names), *games):
                yield separator.join(
                    names[number] for number in order
                ), step, *figures, names[order[step - 1]]

        counts = dict.fromkeys([*_COUNT_COLUMNS, *self.losses, "shapley"], "bigint")
        return self._by_part(
            docs,
            part,
            solve,
            {"filter_order": "string", "step": "int", **counts, "filter": "string"},
        )

    def interactions(self, docs: DataFrame, part: Column) -> DataFrame:
        """One row per ``part`` and two filters, ``first`` and ``second`` as they are listed.

        It counts the documents that ``fail_both``, and those that ``fail_only_both``: they would stay if both filters
        were given up, but not if just one was. ``shapley_taken`` is what either filter's share would gain without the
        other, which is the same for both, in the units of ``shapley``.
        """
        names = list(self.filters)

        def solve(by_failures: list[int], *_losses: list[int]) -> Iterator[tuple]:
            for first, second, *figures in _iter_pair_interactions(
                len(names), by_failures
            ):
                yield names[first], names[second], *figures

        counts = dict.fromkeys(
            ["fail_both", "fail_only_both", "shapley_taken"], "bigint"
        )
        return self._by_part(
            docs, part, solve, {"first": "string", "second": "string", **counts}
        )

    def cheapest_order(
        self, docs: DataFrame, part: Column, costs: Mapping[str, float] | None = None
    ) -> DataFrame:
        """For each ``part`` the ``filter_order`` with the lowest ``cost``, beside the ``listed_cost`` of the given one.

        A filter takes its entry of ``costs``, or else 1, for every document that reaches it. At a tie the filter that
        is listed earlier goes first.
        """
        names, separator, costs = list(self.filters), self.separator, costs or {}
        if unknown := costs.keys() - self.filters.keys():
            raise ValueError(f"there is no filter called {sorted(unknown)}")
        prices = [float(costs.get(name, 1)) for name in names]

        def solve(by_failures: list[int], *_losses: list[int]) -> Iterator[tuple]:
            order, *figures = _find_cheapest_order(prices, by_failures)
            yield separator.join(names[number] for number in order), *figures

        return self._by_part(
            docs,
            part,
            solve,
            {"filter_order": "string", "cost": "double", "listed_cost": "double"},
        )

    def _by_part(
        self,
        docs: DataFrame,
        part: Column,
        solve: Callable[..., Iterable[tuple]],
        columns: Mapping[str, str],
    ) -> DataFrame:
        """Count each part's documents, and each loss, by the filters that they fail, and let ``solve`` make rows of it.

        ``columns`` maps the names of those rows' values to their types.
        """
        columns, n_coalitions = {"part": "string", **columns}, 1 << len(self.filters)
        schema = pa.schema((name, _ARROW_TYPES[kind]) for name, kind in columns.items())

        def expand(patterns: pa.Table) -> pa.Table:
            games = np.zeros((patterns.num_columns - 2, n_coalitions), np.int64)
            games[:, patterns["failures"].to_numpy()] = [
                column.to_numpy() for column in patterns.columns[2:]
            ]
            label = patterns["part"][0].as_py()
            rows = [(label, *row) for row in solve(*games.tolist())]
            return (
                pa.table(list(zip(*rows)), schema=schema)
                if rows
                else schema.empty_table()
            )

        failures = sum(
            F.when(fails, 1 << bit).otherwise(0)
            for bit, fails in enumerate(self.filters.values())
        )
        groups = docs.groupBy(
            F.coalesce(part.cast("string"), F.lit("")).alias("part"),
            failures.alias("failures"),
        )
        lost = (
            F.count_if(counted).alias(f"loss_{number}")
            for number, counted in enumerate(self.losses.values())
        )
        result = ", ".join(f"`{name}` {kind}" for name, kind in columns.items())
        return (
            groups.agg(F.count("*").alias("n_docs"), *lost)
            .groupBy("part")
            .applyInArrow(expand, result)
        )


def flag_duplicates(
    docs: DataFrame, *keep: Column | str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The ``keep`` columns of every row, and ``is_later_copy``: whether a row with a smaller id has the same text.

    The texts are read once, whole, and compared by SHA-256; a null one equals an empty one. Rows that tie in the
    smallest id are all first. A null id is neither smaller nor greater than another.
    """
    digest = F.unhex(F.sha2(text_or_empty(text_col), 256)).alias("digest")
    hashed = materialize(
        docs.select(F.struct(*keep).alias("row"), F.col(id_col).alias("id"), digest)
    )
    texts = hashed.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count("*").alias("n_copies")
    )
    marked = skew_aware_left_join(
        hashed, materialize(texts.filter(F.col("n_copies") > 1)), "digest", "n_copies"
    )
    return unwrap_rows(
        marked, {"is_later_copy": (F.col("id") > F.col("first_id")).eqNullSafe(True)}
    )
