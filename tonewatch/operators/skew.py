"""Skew-resistant joins and groupings for data in which a hot key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.session import get_broadcast_limit, get_parallelism, will_auto_broadcast
from tonewatch.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 32
NUM_SALTS = 1 << 14
SALT_BLOCK_BITS = 12
MEMBERS_PER_SLICE = 128


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin, ahead of text processing that costs far more than the shuffle."""
    return df.repartition(get_parallelism(df.sparkSession))


def fits_broadcast(df: DataFrame, row_bytes: Column) -> bool:
    """Check whether the total size, at ``row_bytes`` plus overhead per row, fits the session's broadcast limit."""
    total_bytes = df.agg(F.sum(row_bytes + ROW_OVERHEAD_BYTES)).first()[0] or 0
    return total_bytes <= get_broadcast_limit(df.sparkSession)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which Spark can split the partition of a hot key.

    Adaptive query execution (AQE) broadcasts a side that turns out small, and otherwise splits skewed partitions.
    But it splits only a join whose inputs come directly from shuffles and whose partitioning nothing downstream
    relies on, so an aggregation on the same key just before or after the join would leave the hot key in
    one task. Wrapping the join key in an identity expression forces dedicated shuffles for the join.
    """
    join_keys = [on] if isinstance(on, str) else on
    key_aliases = {key: f"{key}_joined" for key in join_keys}
    condition = " AND ".join(
        f"greatest({key}, {key}) = greatest({alias}, {alias})"
        for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform a many-to-many inner or left join, salting keys with a high fan-out.

    AQE splits by input size, and so misses a key whose output is huge. Hot keys on the right side are
    salted, and the matching left rows are replicated once per salt.
    """
    slice_counts = (
        right.dropna(subset=key)
        .groupBy(key)
        .agg(F.ceil(F.count("*") / MEMBERS_PER_SLICE).alias("slices"))
    )
    hot_keys = slice_counts.filter(F.col("slices") > 1)
    if will_auto_broadcast(right) or hot_keys.isEmpty():
        return skew_join(left, right, key, how)
    hot_keys = materialize(hot_keys)
    n_slices = F.coalesce("slices", F.lit(1))
    # Materialize the salts so that a task retry cannot change them.
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), n_slices)
    salted = materialize(
        skew_join(right, hot_keys, key, "left").withColumn("salt", salt).drop("slices")
    )
    replicated = skew_join(left, hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_slices - 1))
    )
    joined = skew_join(
        replicated, salted.withColumn("is_match", F.lit(True)), [key, "salt"], how
    )
    return joined.filter(F.col("is_match") | F.isnull("slices")).drop(
        "slices", "salt", "is_match"
    )


def salted_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join ``df`` to a lookup table with one row per string key, salting to spread hot keys.

    Repeated values compress so well that AQE, which detects skew by size, can miss them. So the salt changes
    every few thousand rows, and each lookup row is replicated only for the salts its key occurs with: once for
    most keys, and many times for a hot key. Salting is skipped if Spark will broadcast the lookup table.
    """
    if will_auto_broadcast(lookup):
        return skew_join(df, lookup, key, "left")
    block_id = F.shiftright(F.monotonically_increasing_id(), SALT_BLOCK_BITS)
    # Materialize the salts so that a task retry cannot change them.
    salted = materialize(
        df.withColumn("salt", F.pmod(F.xxhash64(block_id), F.lit(NUM_SALTS)))
    )
    if fits_broadcast(salted, F.octet_length(key)):
        # Spark pushes this semi join down to the scan, so unmatched lookup rows are never aggregated or shuffled.
        lookup = lookup.join(F.broadcast(salted.select(key).dropna()), key, "left_semi")
    replicated = lookup.join(salted.select(key, "salt").distinct(), key)
    return skew_join(salted, replicated, [key, "salt"], "left").drop("salt")


def top_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their row number in ``rank_col``.

    Spark applies a limit on ``row_number`` in every task before the shuffle, so large groups are not shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def pairs_within_groups(
    members: DataFrame, group_col: str, member_col: str, is_leader: Column | None = None
) -> DataFrame:
    """Return the member pairs ``first`` < ``second`` within each group, where ``first`` satisfies ``is_leader``.

    By default every member is a leader. The ``group_size`` column must hold the approximate number of leaders.
    A group's output grows superlinearly, which AQE cannot predict, so large groups are salted: each
    task joins one slice of the leaders with a replica of the group.
    """
    n_slices = F.ceil(F.col("group_size") / MEMBERS_PER_SLICE)
    leaders = members if is_leader is None else members.filter(is_leader)
    salted = leaders.select(
        group_col,
        F.col(member_col).alias("first"),
        F.pmod(F.xxhash64(member_col), n_slices).alias("salt"),
    )
    replicated = members.select(
        group_col,
        F.col(member_col).alias("second"),
        F.explode(F.sequence(F.lit(0), n_slices - 1)).alias("salt"),
    )
    pairs = salted.join(replicated.hint("merge"), [group_col, "salt"])
    return pairs.filter(F.col("first") < F.col("second")).drop("salt")
