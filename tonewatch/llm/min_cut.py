"""Binary labelling using a minimum s-t cut."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, with True for each node on the source side of the cut.

    A positive terminal capacity is the capacity from the source to the node, i.e. the cost of labelling it False. A
    negative one gives its capacity to the sink. An edge (node, node, capacity) costs its capacity if the labels differ.
    Ties are broken in favour of the fewest True labels.

    Computes a maximum flow using shortest augmenting paths, from one node with excess supply at a time. If a search
    finds no path, the visited nodes can never reach the sink and are skipped in later searches.
    """
    supply = list(terminal_capacities)
    residual = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    on_source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not on_source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, supply, residual, on_source_side
            )
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                supply[start],
                -supply[end],
                *(residual[tail][head] for tail, head in path)
            )
            supply[start] -= flow
            supply[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return on_source_side


def _find_augmenting_path(
    start: int,
    supply: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for the nearest node with residual capacity to the sink.

    Return the predecessor of each visited node, and the node found or None.
    """
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if supply[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None
