"""Find near-duplicate names by the Jaccard similarity of their character trigrams.

An all-pairs comparison is infeasible. Two similar names must share one of the few rarest n-grams of each,
so those n-grams serve as blocking keys (prefix filtering; Bayardo et al., 2007). This misses no matches, and a
word common to half the list generates no candidates. Blocks are subdivided by name length and pruned by the
n-gram's position (length and positional filtering; Xiao et al., 2008), which also misses no matches.

Candidate pairs still grow superlinearly, so they are never shuffled or stored. Each row carries its n-grams into
its blocks, and a pair is verified right after the join, in the block of its first shared n-gram.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.text import grams
from tonewatch.operators.numbering import assign_ids
from tonewatch.operators.skew import skew_join, repartition_evenly
from tonewatch.session import get_parallelism
from tonewatch.sources.scratch import materialize, staged

GRAM_WIDTH = 3
DIGEST_WORDS = 3

# Keeps floating-point error from filtering out a pair that lies exactly at the threshold.
_EPSILON = 1e-9

# Names are bucketed into size classes by n-gram count; class boundaries grow by this ratio.
SIZE_CLASS_RATIO = 1.2
# Above roughly this many n-grams, a name shares a rare one with most others in its language, so the same pairs would
# recur in many blocks. Each such size class uses a single block instead, with a wider digest to prune candidates.
LONG_NAME_GRAMS = 128
LONG_DIGEST_WORDS = 24
_ANY_GRAM = -1

# A block is salted into slices if it exceeds a quarter of a task's comparisons, or has more n-grams than fit in a task.
SLICES_PER_TASK = 4
SLICE_GRAMS = 1 << 21

_BLOCKING_KEY = ["gram", "leader_class"]


def find_similar_names(
    names: DataFrame, column: str, threshold: float = 0.6
) -> DataFrame:
    """Return all distinct name pairs ``name_a`` < ``name_b`` with a Jaccard ``similarity`` >= ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    distinct_names = (
        names.select(F.col(column).alias("name"))
        .filter(F.length("name") >= GRAM_WIDTH)
        .distinct()
    )
    with staged(distinct_names) as staged_names:
        profiles = materialize(
            _grams_by_rarity(staged_names).withColumns(_digest_columns(DIGEST_WORDS))
        )

    block_members = _assign_blocks(profiles, threshold)
    skewed_blocks = _find_skewed_blocks(block_members)
    long_profiles = profiles.filter(F.col("size") > LONG_NAME_GRAMS).withColumns(
        _digest_columns(LONG_DIGEST_WORDS)
    )
    short_pairs = _join_within_blocks(
        block_members.filter(F.col("gram") != _ANY_GRAM), skewed_blocks
    )
    long_pairs = _join_within_blocks(
        _assign_blocks(long_profiles, threshold).filter(F.col("gram") == _ANY_GRAM),
        skewed_blocks,
    )
    return _verify_candidate_pairs(short_pairs, threshold, DIGEST_WORDS).union(
        _verify_candidate_pairs(long_pairs, threshold, LONG_DIGEST_WORDS)
    )


def _verify_candidate_pairs(
    candidates: DataFrame, threshold: float, digest_words: int
) -> DataFrame:
    """Return the pairs that reach the threshold, deduplicated by keeping each only in its first shared block."""
    pruned = candidates.filter(_may_reach_threshold(threshold, digest_words))
    is_ordered = (F.col("first_size") < F.col("second_size")) | (
        F.col("first_name") < F.col("second_name")
    )
    prefixes = (
        F.slice(f"{side}_grams", 1, F.col(f"{side}_place"))
        for side in ("first", "second")
    )
    overlap = F.size(F.array_intersect("first_grams", "second_grams"))
    # A filter would be pushed into the join condition, which would then read the n-grams of every candidate pair.
    with_overlap = pruned.withColumn(
        "in_both",
        F.explode(F.when(is_ordered & ~F.arrays_overlap(*prefixes), F.array(overlap))),
    )
    return with_overlap.select(
        F.least("first_name", "second_name").alias("name_a"),
        F.greatest("first_name", "second_name").alias("name_b"),
        (
            F.col("in_both")
            / (F.col("first_size") + F.col("second_size") - F.col("in_both"))
        ).alias("similarity"),
    ).filter(F.col("similarity") >= threshold)


def _grams_by_rarity(names: DataFrame) -> DataFrame:
    """Return each ``name`` with its distinct ``grams``, encoded as global frequency ranks and sorted rarest first."""
    keyed = names.select(F.xxhash64("name").alias("id"), "name")
    occurrences = repartition_evenly(keyed).select(
        "id", F.explode(F.array_distinct(grams("name", GRAM_WIDTH))).alias("gram")
    )
    occurrences = occurrences.withColumn("gram", F.xxhash64("gram"))
    ranks = assign_ids(occurrences.groupBy("gram").count(), ["count", "gram"], "rank")
    # As the preserved side of an outer join the exploded rows cannot be broadcast by mistake.
    ranked = skew_join(
        occurrences, ranks.select("gram", F.col("rank").cast("int")), "gram", "left"
    )
    return keyed.join(
        ranked.groupBy("id").agg(F.sort_array(F.collect_list("rank")).alias("grams")),
        "id",
    ).drop("id")


def _assign_blocks(profiles: DataFrame, threshold: float) -> DataFrame:
    """Explode each profile into one row per block, with the n-gram's position (``place``) and a ``leads`` flag.

    In a similar pair, the overlap covers at least ``threshold`` of the longer name's n-grams and a larger fraction
    of the shorter's. So the first shared n-gram comes early in the longer name, and earlier still in the shorter
    (the leader). The later its position, the smaller the possible overlap and the shorter the leader must be.
    """
    size, position = F.col("size"), F.col("place")

    def prefix_length(min_overlap_ratio: float) -> Column:
        return size - F.ceil(size * min_overlap_ratio - _EPSILON).cast("int") + 1

    def size_class(n_grams: Column) -> Column:
        return F.floor(F.log(SIZE_CLASS_RATIO, F.greatest(n_grams, F.lit(1))))

    min_size = F.ceil(size * threshold - _EPSILON)
    max_size = F.least(
        size, F.floor((size - position) * (1 + 1 / threshold) - size + _EPSILON)
    )
    is_leader = (position < prefix_length(2 * threshold / (1 + threshold))) & (
        F.col("leader_class") == size_class(size)
    )
    block_by_gram = F.col("leader_class") <= size_class(F.lit(LONG_NAME_GRAMS))
    return (
        profiles.select(
            "*",
            F.posexplode_outer(F.slice("grams", 1, prefix_length(threshold))).alias(
                "place", "gram"
            ),
        )
        .withColumn(
            "leader_class",
            F.explode_outer(F.sequence(size_class(min_size), size_class(max_size))),
        )
        .filter(block_by_gram | (position == 0))
        .withColumns(
            {
                "gram": F.when(block_by_gram, F.col("gram")).otherwise(_ANY_GRAM),
                "leads": is_leader,
            }
        )
    )


def _join_within_blocks(members: DataFrame, skewed_blocks: DataFrame) -> DataFrame:
    """Join each block's leaders (``first_`` columns) to all of its members (``second_`` columns).

    In ``skewed_blocks``, the leaders are salted and the members are replicated once per salt.
    """
    payload_columns = members.drop(*_BLOCKING_KEY, "leads").columns
    n_slices = F.coalesce("slices", F.lit(1))

    def build_join_side(df: DataFrame, prefix: str, salt: Column) -> DataFrame:
        renamed = (
            F.col(column).alias(f"{prefix}_{column}") for column in payload_columns
        )
        return df.select(*_BLOCKING_KEY, salt.alias("salt"), *renamed)

    with_slices = skew_join(members, skewed_blocks, _BLOCKING_KEY, "left")
    leaders = build_join_side(
        with_slices.filter("leads"), "first", F.pmod(F.xxhash64("name"), n_slices)
    )
    replicated = build_join_side(
        with_slices, "second", F.explode(F.sequence(F.lit(0), n_slices - 1))
    )
    # A sort-merge join buffers the right-side rows of one join key, which here is one slice.
    return replicated.join(leaders.hint("merge"), [*_BLOCKING_KEY, "salt"])


def _find_skewed_blocks(members: DataFrame) -> DataFrame:
    """Return the blocks that need multiple ``slices``. Sizing by share of total work keeps them few at any scale."""
    n_pairs = (F.count_if("leads") * F.count("*").cast("double")).alias("n_pairs")
    n_grams = F.sum(F.when(F.col("leads"), F.col("size"))).alias("n_grams")
    with staged(
        members.groupBy(_BLOCKING_KEY).agg(n_pairs, n_grams).filter("n_pairs > 1")
    ) as sizes:
        pairs_per_slice = (sizes.agg(F.sum("n_pairs")).first()[0] or 1) / (
            SLICES_PER_TASK * get_parallelism(members.sparkSession)
        )
        n_slices = F.ceil(
            F.greatest(
                F.col("n_pairs") / pairs_per_slice, F.col("n_grams") / SLICE_GRAMS
            )
        )
        return materialize(
            sizes.select(*_BLOCKING_KEY, n_slices.alias("slices")).filter("slices > 1")
        )


def _digest_columns(n_words: int) -> dict[str, Column]:
    """Build columns for the n-gram count and a bitmap of ``n_words`` 64-bit words; each n-gram toggles one bit."""

    def build_word(index: int) -> Column:
        bit_mask = (
            f"if(pmod(gram >> 6, {n_words}) = {index}, shiftleft(1L, gram & 63), 0L)"
        )
        return F.expr(f"aggregate(grams, 0L, (bits, gram) -> bits ^ {bit_mask})")

    return {"size": F.size("grams")} | {
        f"bits_{index}": build_word(index) for index in range(n_words)
    }


def _may_reach_threshold(threshold: float, digest_words: int) -> Column:
    """Check that the first name is no longer than the second and that the pair could reach the threshold.

    Assumes they share no earlier n-gram. The Hamming distance between the digests is a lower bound on the number of
    differing n-grams, and the overlap cannot exceed the n-grams remaining in either name.
    """
    first_size = F.col("first_size")
    second_size = F.col("second_size")
    hamming_distance = sum(
        F.expr(f"bit_count(first_bits_{word} ^ second_bits_{word})")
        for word in range(digest_words)
    )
    max_overlap = F.least(
        first_size - F.col("first_place"), second_size - F.col("second_place")
    )
    min_diff = F.greatest(hamming_distance, first_size + second_size - 2 * max_overlap)
    return (
        min_diff
        <= (first_size + second_size) * ((1 - threshold) / (1 + threshold) + _EPSILON)
    ) & (first_size <= second_size)
