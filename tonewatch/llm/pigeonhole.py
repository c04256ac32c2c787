"""Exact Hamming-distance search over 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, so that the thresholds sum to
d - m + 1. Two fingerprints within distance d are then within the threshold in at least one partition (Qin et al.,
"GPH: Similarity Search in Hamming Space", 2018). Any such allocation finds all matching pairs; a good one also
produces few false-positive candidates.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.frames import long_array_literal, skew_aware_left_join
from tonewatch.operators.graph import find_component_roots
from tonewatch.sources.scratch import materialize

BITS = 64
# Three partitions are cheapest up to about a billion fingerprints, and two wider ones beyond.
PARTITION_COUNTS = (2, 3)
# Shuffling one probe takes about as long as verifying this many candidates.
PROBE_COST = 100
HISTOGRAM_BITS = 11
# The planner treats fingerprints within this multiple of the maximum distance as one near-duplicate cluster.
CLUSTER_SPAN = 3
SAMPLE_PAIRS_PER_VALUE = 4
TILE_ROWS = 2048
DENSE_BUCKET_THRESHOLD = 64
COMPARISONS_PER_BLOCK = 1 << 16
PAIRS_PER_BLOCK = 1 << 20

_SLICE_COLUMNS = ["resident_slices", "probe_slices"]


@dataclass(frozen=True)
class BitPartition:
    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return _build_bitmask(self.bits)

    @property
    def flips(self) -> list[int]:
        """All XOR masks that flip at most ``threshold`` of this partition's bits."""
        return [
            _build_bitmask(bits)
            for count in range(self.threshold + 1)
            for bits in combinations(self.bits, count)
        ]


@dataclass(frozen=True)
class SearchPlan:
    max_distance: int
    partitions: tuple[BitPartition, ...]


def _build_bitmask(bits: Sequence[int]) -> int:
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def plan_search(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> SearchPlan:
    """Choose partitions and thresholds from the bit statistics of all ``fingerprint`` values.

    The input should be deduplicated and materialized.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    moments = _aggregate_counts(
        fingerprints, _compute_bit_moments, (BITS + 1, BITS + 1)
    )
    layouts = [
        group_correlated_bits(moments, n_partitions)
        for n_partitions in PARTITION_COUNTS
    ]

    bit_slices = sorted(
        {
            bit_slice
            for layout in layouts
            for bits in layout
            for bit_slice in _slice_bits(bits)
        }
    )
    histograms = _aggregate_counts(
        fingerprints,
        lambda values: _compute_histograms(values, bit_slices),
        (len(bit_slices), 1 << HISTOGRAM_BITS),
    )
    distributions = {
        bit_slice: _compute_distance_distribution(histogram)
        for bit_slice, histogram in zip(bit_slices, histograms)
    }

    partitions = [bits for layout in layouts for bits in layout]
    sample_counts = _aggregate_counts(
        fingerprints,
        lambda values: _sample_pair_distances(values, partitions, max_distance),
        (len(partitions), 2, BITS + 1),
    )
    cluster_ratios = {
        bits: cluster_counts.cumsum() / (total_counts.cumsum() + 1)
        for bits, (cluster_counts, total_counts) in zip(partitions, sample_counts)
    }

    def estimate_costs(bits: tuple[int, ...]) -> list[float]:
        distribution = reduce(
            np.convolve, (distributions[bit_slice] for bit_slice in _slice_bits(bits))
        )[: len(bits) + 1]
        return _estimate_threshold_costs(
            distribution,
            cluster_ratios[bits][: len(distribution)],
            float(moments[BITS, BITS]),
            tile_rows,
        )

    plans = [
        (*allocate_thresholds(list(map(estimate_costs, layout)), max_distance), layout)
        for layout in layouts
    ]
    _, thresholds, layout = min(plans)
    return SearchPlan(max_distance, tuple(map(BitPartition, layout, thresholds)))


def group_correlated_bits(
    moments: np.ndarray, n_partitions: int
) -> list[tuple[int, ...]]:
    """Greedily group the most correlated bits into ``n_partitions`` partitions of near-equal width.

    This concentrates the least selective bits in a few partitions, which then get low thresholds.
    """
    means = moments / max(moments[BITS, BITS], 1)
    covariance = means[:BITS, :BITS] - np.outer(means[BITS, :BITS], means[BITS, :BITS])
    stddev = np.sqrt(np.diag(covariance))
    # Treat constant bits as perfectly correlated with each other, since they add no information either.
    both_constant = np.outer(stddev == 0, stddev == 0)
    affinity = (
        np.abs(covariance) / np.maximum(np.outer(stddev, stddev), 1e-12) + both_constant
    )

    unassigned, layout = list(range(BITS)), []
    for width in map(len, np.array_split(range(BITS), n_partitions)):
        selected = []
        while len(selected) < width:
            selected.append(
                unassigned.pop(
                    int(
                        affinity[np.ix_(unassigned, selected or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        layout.append(tuple(selected))
    return layout


def allocate_thresholds(
    costs: Sequence[Sequence[float]], max_distance: int
) -> tuple[float, tuple[int, ...]]:
    """Return the minimum total cost and the thresholds that achieve it.

    ``costs[i][t + 1]`` is the cost of threshold t in partition i. A threshold t covers t + 1 differing bits, and
    together the thresholds must cover ``max_distance + 1``.
    """
    best = {0: (0.0, ())}
    for partition_costs in costs:
        next_best = {}
        for covered, (total_cost, thresholds) in best.items():
            for n_bits, cost in enumerate(
                partition_costs[: max_distance + 2 - covered]
            ):
                candidate = (total_cost + cost, (*thresholds, n_bits - 1))
                next_best[covered + n_bits] = min(
                    candidate, next_best.get(covered + n_bits, candidate)
                )
        best = next_best
    return best[max_distance + 1]


def _estimate_threshold_costs(
    distribution: np.ndarray,
    cluster_ratios: np.ndarray,
    n_fingerprints: float,
    tile_rows: int,
) -> list[float]:
    """Estimate a partition's search cost for each threshold, starting at -1.

    ``distribution[k]`` is the fraction of all pairs that differ in k bits of the partition. ``cluster_ratios[t]`` is
    the fraction of candidates at threshold t that fall within a near-duplicate cluster, where a probe is compared
    with only one tile of residents.
    """
    width = len(distribution) - 1
    n_candidates = n_fingerprints**2 * np.cumsum(distribution)
    n_probes = n_fingerprints * np.cumsum(
        [float(math.comb(width, n_flipped)) for n_flipped in range(width + 1)]
    )
    skip_ratio = 1 - tile_rows / max(
        n_fingerprints * distribution[0] * cluster_ratios[0], tile_rows
    )
    return [
        0.0,
        *(
            n_candidates * (1 - cluster_ratios * skip_ratio)
            + PROBE_COST * n_probes
            + np.arange(width + 1) ** 2
        ),
    ]


def _slice_bits(bits: tuple[int, ...]) -> list[tuple[int, ...]]:
    return [
        bits[start : start + HISTOGRAM_BITS]
        for start in range(0, len(bits), HISTOGRAM_BITS)
    ]


def _compute_distance_distribution(histogram: np.ndarray) -> np.ndarray:
    """Return the fraction of all value pairs at each Hamming distance."""
    values = np.flatnonzero(histogram)
    frequencies = histogram[values] / max(histogram.sum(), 1)
    distribution = np.zeros(HISTOGRAM_BITS + 1)
    for value, frequency in zip(values, frequencies):
        distribution += frequency * np.bincount(
            np.bitwise_count(values ^ value), frequencies, len(distribution)
        )
    return distribution


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return (values[:, None] >> np.arange(BITS)) & 1


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _compute_bit_moments(values: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set together. An extra always-set bit gives the per-bit and total counts."""
    bits = np.column_stack([_unpack_bits(values), np.ones(len(values))])
    return (bits.T @ bits).astype(np.int64)


def _compute_histograms(
    values: np.ndarray, bit_slices: Sequence[tuple[int, ...]]
) -> np.ndarray:
    bits = _unpack_bits(values)
    keys = (
        bits[:, bit_slice] @ (1 << np.arange(len(bit_slice)))
        for bit_slice in bit_slices
    )
    return np.stack([np.bincount(key, minlength=1 << HISTOGRAM_BITS) for key in keys])


def _sample_pair_distances(
    values: np.ndarray, partitions: Sequence[tuple[int, ...]], max_distance: int
) -> np.ndarray:
    """Sample random pairs and return two distance histograms per partition: same-cluster pairs and all pairs."""
    shuffled = np.random.default_rng(0).permutation(values)
    differing_bits = np.concatenate(
        [
            shuffled[shift:] ^ shuffled[:-shift]
            for shift in range(1, SAMPLE_PAIRS_PER_VALUE + 1)
        ]
    )
    in_cluster = _popcount(differing_bits) <= CLUSTER_SPAN * max_distance
    partition_distances = (
        _popcount(differing_bits & _build_bitmask(bits)) for bits in partitions
    )
    return np.array(
        [
            [
                np.bincount(sample, minlength=BITS + 1)
                for sample in (distances[in_cluster], distances)
            ]
            for distances in partition_distances
        ]
    )


def _aggregate_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum the resulting fixed-shape count arrays."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(shape, np.int64),
        )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})

    sums = (
        fingerprints.mapInArrow(compute_partial_sums, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return totals


def find_spanning_edges(
    fingerprints: DataFrame, plan: SearchPlan, tile_rows: int
) -> DataFrame:
    """Return edges (``source`` > ``target``) with the same connected components as all pairs within the distance.

    For each bit partition, a fingerprint is indexed in one bucket (as a ``resident``) and probes the buckets within
    the threshold. Each task verifies its probes against the residents and returns a spanning forest rather than
    every matching pair.

    Skewed buckets, with more than ``tile_rows`` residents, are searched in two passes. The first compares each probe
    with one slice of residents, which takes linear time and connects nearly all of a near-duplicate cluster. The
    second compares every probe with every resident, unless both are already in the bucket's largest component,
    where an edge would be redundant.
    """
    partitions = [
        partition for partition in plan.partitions if partition.threshold >= 0
    ]
    masks = long_array_literal([partition.mask for partition in partitions])
    flips = F.array([long_array_literal(partition.flips) for partition in partitions])[
        F.col("part")
    ]
    keyed = _explode_bucket_keys(fingerprints, masks)
    hot_keys = keyed.groupBy("part", "key").count().filter(F.col("count") > tile_rows)
    skewed_buckets = _compute_slice_counts(
        _explode_bucket_entries(hot_keys, flips), F.col("count"), tile_rows
    )

    entries = skew_aware_left_join(
        _explode_bucket_entries(keyed, flips), skewed_buckets, "bucket", "n_visits"
    ).fillna(1, _SLICE_COLUMNS)
    edges = _verify_candidates(_split_buckets_by_slice(entries), plan.max_distance)
    split_buckets = skewed_buckets.filter(F.col("resident_slices") > 1).drop(
        *_SLICE_COLUMNS
    )
    if split_buckets.isEmpty():
        return edges

    roots = find_component_roots(edges).withColumnRenamed("node", "fingerprint")
    with_roots = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    second_pass_entries = skew_aware_left_join(
        _explode_bucket_entries(_explode_bucket_keys(with_roots, masks), flips),
        split_buckets,
        "bucket",
        "n_visits",
    ).dropna(subset="n_visits")
    remaining_entries = _isolate_dominant_components(
        materialize(second_pass_entries.drop("n_visits")), tile_rows
    )
    return _verify_candidates(remaining_entries, plan.max_distance).union(roots)


def _explode_bucket_keys(fingerprints: DataFrame, masks: Column) -> DataFrame:
    """Explode each row into one row per bit partition (``part``), with the masked fingerprint as its ``key``."""
    with_masks = fingerprints.select("*", F.posexplode(masks).alias("part", "mask"))
    return with_masks.withColumn(
        "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
    ).drop("mask")


def _explode_bucket_entries(keyed: DataFrame, flips: Column) -> DataFrame:
    """Explode each row into one ``resident`` entry and one entry per probe.

    For two keys within the threshold, only the larger probes the smaller.
    """
    probe_key = F.col("key").bitwiseXOR(F.coalesce("flip", F.lit(0)))
    return (
        keyed.withColumn(
            "flip", F.explode(F.array_prepend(flips, F.lit(None).cast("bigint")))
        )
        .filter(probe_key <= F.col("key"))
        .withColumns(
            {"bucket": F.xxhash64("part", probe_key), "resident": F.isnull("flip")}
        )
        .drop("part", "key", "flip")
    )


def _compute_slice_counts(
    entries: DataFrame, weight: Column, tile_rows: int
) -> DataFrame:
    """Compute the number of resident and probe slices per bucket. The count is null for a side with no entries."""

    def count_slices(side_filter: Column) -> Column:
        return F.ceil(F.sum(F.when(side_filter, weight)) / tile_rows)

    return materialize(
        entries.groupBy("bucket").agg(
            count_slices(F.col("resident")).alias("resident_slices"),
            count_slices(~F.col("resident")).alias("probe_slices"),
            F.sum(weight).alias("n_visits"),
        )
    )


def _split_buckets_by_slice(entries: DataFrame) -> DataFrame:
    """Salt each bucket into one sub-bucket per resident slice.

    A fingerprint's probe and resident entries are salted independently, so matches connect the slices.
    """
    salt = F.pmod(
        F.xxhash64("bucket", "fingerprint", "resident"), F.col("resident_slices")
    )
    return entries.select(
        F.xxhash64("bucket", salt).alias("bucket"),
        "fingerprint",
        "resident",
        F.lit(1).alias("resident_slices"),
        F.ceil(F.col("probe_slices") / F.col("resident_slices")).alias("probe_slices"),
    )


def _isolate_dominant_components(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Move the residents of each bucket's largest component to a separate bucket, probed only by other components."""
    component_sizes = entries.groupBy("bucket", "root").count()
    largest_components = component_sizes.groupBy("bucket").agg(
        F.max_by("root", F.struct("count", "root")).alias("largest"),
        F.sum("count").alias("n_visits"),
    )
    in_largest = F.col("root") == F.col("largest")
    sub_buckets = F.when(F.col("resident"), F.array(in_largest)).when(
        in_largest, F.lit([False])
    )
    rebucketed = (
        skew_aware_left_join(
            entries, materialize(largest_components), "bucket", "n_visits"
        )
        .withColumn(
            "inner_half", F.explode(sub_buckets.otherwise(F.lit([False, True])))
        )
        .select(
            F.xxhash64("bucket", "inner_half").alias("bucket"),
            "fingerprint",
            "resident",
        )
    )
    return skew_aware_left_join(
        rebucketed,
        _compute_slice_counts(rebucketed, F.lit(1), tile_rows),
        "bucket",
        "n_visits",
    ).dropna(subset=_SLICE_COLUMNS)


def _verify_candidates(entries: DataFrame, max_distance: int) -> DataFrame:
    """Return spanning-forest edges connecting each probe to the residents of its bucket within ``max_distance``."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduce_to_forests(
            edges
            for tiles in _rebatch_by_tile(batches)
            for edges in _find_tile_edges(tiles, max_distance)
        )

    tiles = (
        _replicate_to_tiles(entries).repartition("tile").sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(verify_partition, "source bigint, target bigint")


def _replicate_to_tiles(entries: DataFrame) -> DataFrame:
    """Replicate entries so that each (resident slice, probe slice) pair in a bucket forms one tile."""

    def select_by_side(resident_value: Column, probe_value: Column) -> Column:
        return F.when(F.col("resident"), resident_value).otherwise(probe_value)

    resident_slices = F.col("resident_slices")
    probe_slices = F.col("probe_slices")
    other_slice = F.col("other_slice")
    own_slice = F.pmod(
        F.xxhash64("fingerprint"), select_by_side(resident_slices, probe_slices)
    )
    replicated = entries.withColumn(
        "other_slice",
        F.explode(
            F.sequence(F.lit(0), select_by_side(probe_slices, resident_slices) - 1)
        ),
    )
    tile_id = F.xxhash64(
        "bucket",
        select_by_side(own_slice, other_slice),
        select_by_side(other_slice, own_slice),
    )
    return replicated.select(tile_id.alias("tile"), "fingerprint", "resident")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile so that no tile is split across output tables."""
    buffer = []
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = (
            int(np.searchsorted(tile_ids, tile_ids[-1])) if len(tile_ids) else 0
        )
        if last_tile_start:
            yield pa.Table.from_batches([*buffer, batch[:last_tile_start]])
            buffer = []
        buffer.append(batch[last_tile_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _split_by_label(rows: np.ndarray, labels: np.ndarray) -> Iterator[np.ndarray]:
    return filter(len, np.split(rows, np.flatnonzero(np.diff(labels)) + 1))


def _find_tile_edges(entries: pa.Table, max_distance: int) -> Iterator[np.ndarray]:
    """Verify each probe against the residents of its tile in blocks, yielding edges as 2 x N fingerprint arrays."""
    tile_ids, values, is_resident = (column.to_numpy() for column in entries.columns)
    residents = values[is_resident]
    probes = values[~is_resident]
    probe_tile_ids = tile_ids[~is_resident]
    starts, ends = (
        np.searchsorted(tile_ids[is_resident], probe_tile_ids, side)
        for side in ("left", "right")
    )
    counts = ends - starts

    # Candidates from many sparse tiles are flattened into one array; each dense tile is compared as a matrix.
    sparse = np.flatnonzero(counts < DENSE_BUCKET_THRESHOLD)
    dense = np.flatnonzero(counts >= DENSE_BUCKET_THRESHOLD)
    for rows in _split_by_label(
        sparse, np.cumsum(counts[sparse]) // COMPARISONS_PER_BLOCK
    ):
        offsets = np.repeat(ends[rows] - np.cumsum(counts[rows]), counts[rows])
        left = np.repeat(probes[rows], counts[rows])
        right = residents[offsets + np.arange(len(offsets))]
        is_match = (_popcount(left ^ right) <= max_distance) & (left != right)
        yield np.stack([left[is_match], right[is_match]])
    for rows in _split_by_label(dense, starts[dense]):
        edges = np.hstack(
            [
                *_find_dense_edges(
                    probes[rows],
                    residents[starts[rows[0]] : ends[rows[0]]],
                    max_distance,
                )
            ]
        )
        yield edges[:, edges[0] != edges[1]]


def _find_dense_edges(
    probes: np.ndarray, residents: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield edges linking each probe to its first matching resident, and linking residents that match the same probe."""
    roots = np.arange(len(residents), dtype=np.int32)
    block_rows = max(COMPARISONS_PER_BLOCK // len(residents), 1)
    for start in range(0, len(probes), block_rows):
        block = probes[start : start + block_rows]
        is_match = _popcount(block[:, None] ^ residents) <= max_distance
        matched_rows = np.flatnonzero(is_match.any(axis=1))
        is_match = is_match[matched_rows]
        first_match = is_match.argmax(axis=1)
        yield np.stack([block[matched_rows], residents[first_match]])
        rows, other_matches = np.divmod(
            np.flatnonzero(is_match & (roots != roots[first_match, None])),
            len(residents),
        )
        roots = _merged(roots, first_match[rows], other_matches)
    yield np.stack([residents, residents[roots]])


def _reduce_to_forests(edge_blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Compact edges into a spanning forest whenever the buffer fills, and flush the forest once it too is large."""
    buffer, n_edges = [], 0
    for edges in edge_blocks:
        buffer.append(edges)
        n_edges += edges.shape[1]
        if n_edges > PAIRS_PER_BLOCK:
            buffer = [_build_spanning_forest(np.hstack(buffer))]
            n_edges = 0
            if buffer[0].shape[1] > PAIRS_PER_BLOCK:
                yield pa.record_batch(list(buffer.pop()), ["source", "target"])
    if buffer:
        yield pa.record_batch(
            list(_build_spanning_forest(np.hstack(buffer))), ["source", "target"]
        )


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    roots = _merged(np.arange(len(nodes)), *node_indices.reshape(edges.shape))
    is_non_root = roots != np.arange(len(nodes))
    return np.stack([nodes[is_non_root], nodes[roots[is_non_root]]])


def _merged(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the edges from ``left`` to ``right`` and return the smallest node in each node's component.

    The input ``roots`` array is mutated.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
