"""Detect periodic runs in a sequence using Lyndon arrays.

A Lyndon word is lexicographically smaller than all its other rotations. For every run, under one of two opposite
symbol orderings, the Lyndon rotation of the period is the longest Lyndon word at its position (Bannai et al., 2017).
The first phase of Baier's suffix sorting algorithm (2016) computes these words directly, without sorting suffixes.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Run(NamedTuple):
    start: int
    length: int
    period: int


def find_lyndon_ends(positions_by_symbol: Iterable[list[int]], n: int) -> list[int]:
    """Return the exclusive end index of the longest Lyndon word starting at each position.

    ``positions_by_symbol`` lists each symbol's positions, in descending symbol order.

    Positions are grouped by context, initially their symbol, and groups are processed in descending order. When a
    group is processed, each member's context is its longest Lyndon word and is appended to the context of the nearest
    preceding position in a lower group. Those positions move to a new group immediately above their old one.

    A group is identified by the list of subgroups split from it, which are in descending order and are processed
    before it. Most groups are singletons, represented by the position alone.
    """
    previous = list(range(-1, n))
    ends = list(range(1, n + 2))
    group_by_position = [None] * (n + 1)

    def create_group(members: list[int]) -> int | tuple:
        if len(members) == 1:
            group_by_position[members[0]] = None
            return members[0]
        subgroups = []
        for member in members:
            group_by_position[member] = subgroups
        return iter(subgroups), subgroups, members

    stack = [(iter(list(map(create_group, positions_by_symbol))), None, ())]
    while stack:
        higher_groups, group, members = stack[-1]
        for position in higher_groups:
            if type(position) is tuple:
                stack.append(position)
                break
            parent = previous[position]
            ends[parent] = end = ends[position]
            previous[end] = parent
            if group_by_position[parent] is not None:
                group_by_position[parent].append(parent)
                group_by_position[parent] = None
        else:
            stack.pop()
            append_counts = {}
            for position in members:
                if group_by_position[position] is group:
                    parent = previous[position]
                    ends[parent] = end = ends[position]
                    previous[end] = parent
                    if group_by_position[parent] is not None:
                        append_counts[parent] = append_counts.get(parent, 0) + 1
            parents_by_context = {}
            for parent, count in append_counts.items():
                parents_by_context.setdefault(
                    (-count, id(group_by_position[parent])), []
                ).append(parent)
            for key in sorted(parents_by_context):
                group_by_position[parents_by_context[key][0]].append(
                    create_group(parents_by_context[key])
                )
    return ends[:n]


def longest_common_extension(
    symbols: Sequence, first: int, second: int, backwards: bool = False
) -> int:
    """Count consecutive matching symbols from two positions, or before them if ``backwards``, by exponential search."""

    def blocks_match(n_matched: int, size: int) -> bool:
        offset = -n_matched - size if backwards else n_matched
        return (
            symbols[first + offset : first + offset + size]
            == symbols[second + offset : second + offset + size]
        )

    max_length, length, size = first if backwards else len(symbols) - second, 0, 1
    while length + size <= max_length and blocks_match(length, size):
        length, size = length + size, 2 * size
    while size := size // 2:
        if length + size <= max_length and blocks_match(length, size):
            length += size
    return length


def _find_doubled_roots(symbols: Sequence, ends: Sequence[int]) -> list[int]:
    """Return the positions of Lyndon words followed by another with the same length and first symbol.

    Every run of at least three periods contains one.
    """
    n = len(symbols)
    candidates = (
        root
        for root, end in enumerate(ends)
        if end < n and symbols[root] == symbols[end]
    )
    return [
        root
        for root in candidates
        if ends[ends[root]] - ends[root] == ends[root] - root
    ]


def _find_inner_roots(symbols: Sequence, ends: Sequence[int]) -> list[int]:
    """Return the positions of Lyndon words preceded by their own last symbol.

    Every run of at least two periods contains one.
    """
    return [
        root
        for root, end in enumerate(ends)
        if root and symbols[root - 1] == symbols[end - 1]
    ]


def _extend_roots(
    symbols: Sequence, ends: Sequence[int], roots: Iterable[int]
) -> Iterator[Run]:
    """Extend each Lyndon root, left to right, to the maximal span whose period is the root's length."""
    run_end_by_period = {}
    for root in roots:
        end, period = ends[root], ends[root] - root
        if run_end_by_period.get(period, 0) < end:
            start = root - longest_common_extension(symbols, root, end, backwards=True)
            run_end_by_period[period] = end + longest_common_extension(
                symbols, root, end
            )
            yield Run(start, run_end_by_period[period] - start, period)


def find_runs(
    symbols: Sequence[Hashable], min_repeats: int, min_length: int
) -> list[Run]:
    """Return all runs with at least ``min_repeats`` periods and ``min_length`` symbols, sorted by start and period.

    ``min_repeats`` must be at least 2.
    """
    positions_by_symbol = defaultdict(list)
    runs = set()
    for position, symbol in enumerate(symbols):
        positions_by_symbol[symbol].append(position)
    find_roots = _find_doubled_roots if min_repeats >= 3 else _find_inner_roots
    # Any symbol ordering works, so use the order of first appearance.
    for order in (positions_by_symbol.values(), reversed(positions_by_symbol.values())):
        ends = find_lyndon_ends(order, len(symbols))
        candidate_runs = _extend_roots(symbols, ends, find_roots(symbols, ends))
        runs.update(
            run
            for run in candidate_runs
            if run.length >= max(min_length, min_repeats * run.period)
        )
    return sorted(runs, key=lambda run: (run.start, run.period))
