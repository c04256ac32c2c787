"""Check the graph jobs against reference graph traversals and a direct linear solver."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df, collect_dicts, collect_tuples
from tonewatch.operators import graph, skew
from tonewatch.operators import network as ties
from tonewatch.plans import network, network_sql, risk_sql

HITS_SCHEMA = "vendor_id string, document_identifier string"


def build_adjacency_map(edges) -> dict[str, dict[str, int]]:
    neighbours = defaultdict(dict)
    for source, target, weight in edges:
        neighbours[source][target] = neighbours[target][source] = weight
    return neighbours


def solve_linear_system(neighbours: dict, values: dict) -> dict:
    node_index = {
        node: index
        for index, node in enumerate(node for node in neighbours if neighbours[node])
    }
    coefficients = np.eye(len(node_index))
    for node, index in node_index.items():
        for neighbour, weight in neighbours[node].items():
            coefficients[index, node_index[neighbour]] -= (
                weight / sum(neighbours[node].values()) / 2
            )
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, [values[node] / 2 for node in node_index]
            ).tolist(),
        )
    )


@pytest.fixture
def neighbours(tables):
    pairs = tables.rows(network_sql.CO_MENTIONS)
    return build_adjacency_map(
        (pair["vendor_a"], pair["vendor_b"], pair["n_shared"]) for pair in pairs
    )


def test_exposure_hops_match_breadth_first_search(spark, tables, neighbours):
    nearest = {
        row["vendor_id"]: (0, row["vendor_id"])
        for row in tables.rows(risk_sql.RISKIEST_VENDORS_SQL)
    }
    queue = sorted(nearest)
    for vendor in queue:
        for neighbour in neighbours[vendor].keys() - nearest.keys():
            nearest[neighbour] = (nearest[vendor][0] + 1, nearest[vendor][1])
            queue.append(neighbour)
    expected = [
        row
        | dict(
            zip(("hops", "nearest_source"), nearest.get(row["vendor_id"], (None, None)))
        )
        for row in tables.rows(risk_sql.RISK_SCORES_SQL)
    ]
    assert_same_rows(network.vendor_exposure_hops(spark, tables.folder), expected)


def test_propagated_risk_matches_linear_system_solution(spark, tables, neighbours):
    scores = {
        row["vendor_id"]: row["risk_score"]
        for row in tables.rows(risk_sql.RISK_SCORES_SQL)
    }
    exposures = scores | solve_linear_system(neighbours, scores)
    expected = [
        {
            "vendor_id": vendor,
            "risk_score": score,
            "n_neighbours": len(neighbours[vendor]),
            "exposure": exposures[vendor],
        }
        for vendor, score in scores.items()
    ]
    assert_same_rows(
        network.propagate_vendor_risk(spark, tables.folder), expected, tolerance=1e-4
    )


def test_smoothing_is_accurate_for_nodes_far_from_outlier(spark):
    edges = [(node, node + 1, 2 + node % 3) for node in range(25)]
    values = {node: 1e9 if node == 0 else 2.0 for node in range(26)}
    edges_df = graph.to_bidirectional_edges(
        create_df(spark, "a int, b int, weight bigint", edges), "a", "b"
    )
    smoothed_df = graph.smooth_node_values(
        edges_df, create_df(spark, "node int, value double", values.items()), 0.5, 1e-4
    )
    expected = solve_linear_system(build_adjacency_map(edges), values)
    assert {
        row["node"]: row["smoothed"] for row in collect_dicts(smoothed_df)
    } == pytest.approx(expected, rel=1e-4)


def test_connected_components_of_long_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(300, 600))]
    edges_df = create_df(
        spark, "source int, target int", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in [*range(301, 600), 999]
    ]
    assert collect_tuples(graph.find_component_roots(edges_df)) == expected


def test_shared_articles_handles_large_and_duplicate_vendor_groups(spark):
    rng = random.Random(3)
    vendors = [f"v{number}" for number in range(400)]
    groups = [rng.sample(vendors, size) for size in [1, 2, 3, 5] * 40 + [150, 200, 300]]
    groups += groups[-6:-1] + groups[:20] * 2
    hits_df = create_df(
        spark,
        HITS_SCHEMA,
        [(vendor, f"u{url}") for url, group in enumerate(groups) for vendor in group],
    )
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    assert collect_tuples(ties.shared_articles(hits_df)) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= 2
    )


def test_article_mentioning_all_vendors_avoids_pair_explosion(spark):
    hits = [(f"v{number}", "directory") for number in range(100_000)] + [
        ("v1", "story"),
        ("v2", "story"),
    ]
    assert collect_tuples(
        ties.shared_articles(create_df(spark, HITS_SCHEMA, hits))
    ) == [("v1", "v2", 2)]


def test_salted_groups_emit_each_pair_once(spark):
    size = 3 * skew.MEMBERS_PER_SLICE
    members = [(0, number, size) for number in range(size)] + [(1, 7, 1)]
    pairs_df = skew.pairs_within_groups(
        create_df(spark, "club int, member int, group_size int", members),
        "club",
        "member",
    )
    assert collect_tuples(pairs_df) == [
        (0, *pair) for pair in combinations(range(size), 2)
    ]
