"""Graph algorithms implemented as iterative joins.

Edges have ``source`` and ``target`` columns. Every step aggregates before shuffling and joins with
``skew_join``, so a high-degree node does not overload a single task.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.operators.skew import skew_join
from tonewatch.sources.scratch import IterationCheckpointer, materialize
from tonewatch.sources.tables import TableStore

STEPS_PER_SNAPSHOT = 5


def to_bidirectional_edges(
    pairs: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Expand each pair into two directed edges, preserving the other columns."""
    directions = F.array(
        F.struct(F.col(left_col).alias("source"), F.col(right_col).alias("target")),
        F.struct(F.col(right_col).alias("source"), F.col(left_col).alias("target")),
    )
    return pairs.select("*", F.inline(directions)).drop(left_col, right_col)


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to the minimum node (``root``) of its connected component.

    Edges must satisfy ``source > target``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Each iteration halves the length of a chain, and the number of edges never grows.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.take(
        edges.filter(F.col("source") > F.col("target")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpointer.take(_small_star(_large_star(edges)))
    return edges.select(F.col("source").alias("node"), F.col("target").alias("root"))


def _min_targets(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source").agg(F.min("target").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's target with that node's minimum target, if it has one."""
    joined = skew_join(
        edges,
        _min_targets(edges).withColumnRenamed("source", "target"),
        "target",
        "left",
    )
    return joined.select("source", F.coalesce("least", "target").alias("target"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's edge to its minimum target, and connect its other targets to that minimum."""
    source = F.when(F.col("target") == F.col("least"), F.col("source")).otherwise(
        F.col("target")
    )
    joined = skew_join(edges, _min_targets(edges), "source")
    return joined.select(
        source.alias("source"), F.col("least").alias("target")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node has exactly one incident edge."""
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("end", "node")
    )
    return (
        endpoints.groupBy("node")
        .agg(((F.min("end") == 0) & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def find_nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the nearest ``seed`` and its distance in ``hops`` for each reachable ``node``.

    Runs a multi-source breadth-first search over symmetric edges, breaking ties by the smallest seed. A level's
    neighbours can only be in the previous, current or next level, so each step reads two levels and writes one.
    """
    store = TableStore(edges.sparkSession)
    frontier = prev_frontier = store.save(
        "levels/hops=0", seeds.select("node", F.col("node").alias("seed"))
    )
    for hops in itertools.count(1):
        if frontier.isEmpty():
            return store.spark.read.schema(
                f"{frontier.schema.toDDL()}, hops int"
            ).parquet(store.path("levels"))
        messages = skew_join(
            edges, frontier.withColumnRenamed("node", "source"), "source"
        )
        candidates = messages.select(F.col("target").alias("node"), "seed")
        # Visited nodes are marked by a row with a null seed.
        grouped = candidates.unionByName(
            frontier.union(prev_frontier).drop("seed"), allowMissingColumns=True
        ).groupBy("node")
        reached = grouped.agg(
            F.min("seed").alias("seed"),
            (F.count("seed") == F.count("*")).alias("is_new"),
        )
        frontier, prev_frontier = (
            store.save(f"levels/hops={hops}", reached.filter("is_new").drop("is_new")),
            frontier,
        )


def smooth_node_values(
    edges: DataFrame, values: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve smoothed = (1 - damping) * value + damping * (weighted mean of the neighbours' smoothed).

    The edges must be symmetric and have a ``weight``; ``values`` must have a positive ``value`` for each connected
    ``node``. Returns those nodes with ``smoothed`` within a relative ``tolerance`` of the solution.

    Uses Chebyshev iteration, which needs about half as many joins as fixed-point iteration. The convergence
    check guarantees the error bound: if every node's residual is at most ``tolerance`` times its constant term,
    every node's relative error is at most ``tolerance``.
    """
    edges_with_loops = materialize(_add_self_loops(edges))
    checkpointer = IterationCheckpointer()
    state = values.select(
        "node",
        "value",
        F.col("value").alias("smoothed"),
        F.col("value").alias("previous"),
    )
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    for step in itertools.count(1):
        state = _smoothing_step(
            edges_with_loops, state, damping, momentum if step > 1 else 1.0
        )
        if step % STEPS_PER_SNAPSHOT == 0:
            state = checkpointer.take(state)
            max_residual = F.greatest(
                tolerance * (1 - damping) * F.col("value"), 1e-12 * F.col("previous")
            )
            if state.filter(
                (F.col("residual") > max_residual) & ~F.isnan("residual")
            ).isEmpty():
                return state.select(
                    "node", F.col("previous").alias("smoothed"), "degree"
                )


def _add_self_loops(edges: DataFrame) -> DataFrame:
    """Add a null-weight self-loop to each node so that one join yields both its own and its neighbours' state."""
    self_loops = edges.select("source").distinct().withColumn("target", F.col("source"))
    return edges.unionByName(self_loops, allowMissingColumns=True)


def _smoothing_step(
    edges: DataFrame, state: DataFrame, damping: float, momentum: float
) -> DataFrame:
    """Compute the next iteration's state. Its ``residual`` refers to the values now in ``previous``."""
    is_self_loop = F.col("weight").isNull()
    node_state = {
        column: F.max(F.when(is_self_loop, F.col(column)))
        for column in ("value", "smoothed", "previous")
    }
    neighbour_mean = F.sum(F.col("weight") * F.col("smoothed")) / F.sum("weight")
    updated = (1 - damping) * node_state["value"] + damping * neighbour_mean
    messages = skew_join(
        edges, state.select(F.col("node").alias("source"), *node_state), "source"
    )
    return messages.groupBy(F.col("target").alias("node")).agg(
        node_state["value"].alias("value"),
        (node_state["previous"] + momentum * (updated - node_state["previous"])).alias(
            "smoothed"
        ),
        node_state["smoothed"].alias("previous"),
        F.abs(updated - node_state["smoothed"]).alias("residual"),
        F.count("weight").alias("degree"),
    )
