"""Vendor relationships: resolve rows that belong to the same party and analyze the co-mention graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.operators import graph
from tonewatch.operators.aliases import row_aliases, vendor_codes
from tonewatch.operators.matching import vendor_hits
from tonewatch.operators.risk import rank_vendors_by_risk, vendor_risk
from tonewatch.operators.skew import pairs_within_groups, skew_join
from tonewatch.sources.scratch import materialize


def alias_groups(vendors: DataFrame) -> DataFrame:
    """Group rows into parties: connected components over shared aliases or codes, identified by their lowest ID."""
    keys = row_aliases(vendors).select(
        "watch_id", F.concat(F.lit("name "), "alias").alias("key")
    )
    codes = vendors.select(
        "watch_id", F.concat(F.lit("code "), "vendor_id").alias("key")
    ).dropna()
    keys = keys.unionByName(codes)
    # Linking each row to the lowest ID that shares its key gives the same components as linking all pairs.
    min_ids = keys.groupBy("key").agg(
        F.min("watch_id").alias("target"), F.count("*").alias("holders")
    )
    edges = skew_join(keys, min_ids.filter(F.col("holders") > 1), "key")
    roots = graph.find_component_roots(
        edges.select(F.col("watch_id").alias("source"), "target")
    )

    with_roots = vendors.join(roots, F.col("watch_id") == F.col("node"), "left")
    members = with_roots.select(
        "watch_id", "vendor_id", F.coalesce("root", "watch_id").alias("group_id")
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_rows"),
        F.count_distinct("vendor_id").alias("group_vendors"),
    )
    return skew_join(members.drop("vendor_id"), group_sizes, "group_id")


def party_risk(negative_news: DataFrame, vendors: DataFrame) -> DataFrame:
    """Compute risk metrics for each party in ``alias_groups``, counting each article once per party."""
    groups = materialize(alias_groups(vendors))
    parties = vendors.join(groups, "watch_id").withColumn(
        "vendor_id", F.col("group_id")
    )
    group_roots = groups.filter(
        F.col("watch_id") == F.col("group_id")
    ).withColumnRenamed("watch_id", "vendor_id")
    return group_roots.join(
        vendor_risk(vendor_hits(negative_news, parties), group_roots), "vendor_id"
    ).drop("vendor_id")


def shared_articles(hits: DataFrame) -> DataFrame:
    """Return the pairs ``vendor_a`` < ``vendor_b`` with hits on at least two shared URLs, counted in ``n_shared``.

    URLs that mention the same vendors are grouped into one vendor set. To avoid generating all pairs for an
    article that lists thousands of vendors, each vendor is excluded from its largest single-URL set. Two vendors
    with two shared URLs are still paired in the smaller set (prefix filtering). The only shared URL this can
    miss is that of the smaller of their two excluded sets, which is looked up afterwards.
    """
    members = materialize(_group_by_vendor_set(hits))
    single_url_set = F.when(F.col("n_urls") == 1, F.struct("group_size", "cast_id"))
    excluded_sets = members.groupBy("vendor_id").agg(
        F.max(single_url_set).alias("sat_out")
    )
    prefix_members = skew_join(members, excluded_sets, "vendor_id").filter(
        ~F.col("cast_id").eqNullSafe(F.col("sat_out.cast_id"))
    )

    # Each pair is ordered by excluded set, so the set to look up is always the first vendor's.
    pairs = pairs_within_groups(
        prefix_members.withColumn("member", F.struct("sat_out", "vendor_id", "n_urls")),
        "cast_id",
        "member",
    )
    candidates = pairs.groupBy(
        F.col("first.vendor_id").alias("partner"),
        "second.vendor_id",
        "first.sat_out.cast_id",
    ).agg(F.sum("first.n_urls").alias("n_met"))
    with_excluded_counts = skew_join(
        candidates, members, ["vendor_id", "cast_id"], "left"
    )
    return with_excluded_counts.select(
        F.least("partner", "vendor_id").alias("vendor_a"),
        F.greatest("partner", "vendor_id").alias("vendor_b"),
        (F.col("n_met") + F.coalesce("n_urls", F.lit(0))).alias("n_shared"),
    ).filter(F.col("n_shared") >= 2)


def _group_by_vendor_set(hits: DataFrame) -> DataFrame:
    """Return the members of each distinct set of two or more co-mentioned vendors, with its URL count (``n_urls``).

    A set is identified by a 128-bit XOR of its members' hashes, so it is never collected into a single row.
    """
    hash_halves = (
        F.bit_xor(F.xxhash64(F.lit(seed), "vendor_id")).alias(f"half_{seed}")
        for seed in (1, 2)
    )
    urls = hits.groupBy("document_identifier").agg(
        F.struct(*hash_halves).alias("cast_id"), F.count("*").alias("group_size")
    )
    vendor_sets = (
        urls.filter(F.col("group_size") >= 2)
        .groupBy("cast_id", "group_size")
        .agg(
            F.count("*").alias("n_urls"),
            F.min("document_identifier").alias("document_identifier"),
        )
    )
    return skew_join(hits, vendor_sets, "document_identifier").select(
        "cast_id", "group_size", "n_urls", "vendor_id"
    )


def co_mentions(hits: DataFrame) -> DataFrame:
    """Return ``shared_articles`` with ``overlap``, the Jaccard similarity of the two vendors' URL sets."""
    hits = materialize(hits.select("vendor_id", "document_identifier"))
    pairs = shared = shared_articles(hits)
    url_counts = hits.groupBy("vendor_id").count()
    for side in "ab":
        pairs = skew_join(
            pairs, url_counts.toDF(f"vendor_{side}", f"total_{side}"), f"vendor_{side}"
        )
    union_size = F.col("total_a") + F.col("total_b") - F.col("n_shared")
    return pairs.select(
        *shared.columns, (F.col("n_shared") / union_size).alias("overlap")
    )


def _co_mention_edges(hits: DataFrame) -> DataFrame:
    pairs = materialize(shared_articles(hits).withColumnRenamed("n_shared", "weight"))
    return graph.to_bidirectional_edges(pairs, "vendor_a", "vendor_b")


def exposure_hops(hits: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return each vendor's nearest top-risk vendor and the hop count to it, or nulls if none is reachable."""
    hits = materialize(hits.drop("published_at"))
    nearest_seeds = graph.find_nearest_seeds(
        _co_mention_edges(hits),
        rank_vendors_by_risk(hits).select(F.col("vendor_id").alias("node")),
    )
    vendor_hops = nearest_seeds.select(
        F.col("node").alias("vendor_id"), "hops", F.col("seed").alias("nearest_source")
    )
    return vendor_codes(vendors).join(vendor_hops, "vendor_id", "left")


def propagated_risk(
    hits: DataFrame, vendors: DataFrame, damping: float = 0.5, tolerance: float = 9e-5
) -> DataFrame:
    """Compute each vendor's ``exposure``: its own risk score blended with the exposure of co-mentioned vendors."""
    hits = materialize(hits)
    scores = materialize(vendor_risk(hits, vendors).select("vendor_id", "risk_score"))
    smoothed = graph.smooth_node_values(
        _co_mention_edges(hits), scores.toDF("node", "value"), damping, tolerance
    )
    # Cap at the maximum score: the exact solution is a mean of scores, but the estimate can overshoot by the tolerance.
    exposure = F.least(
        F.coalesce("smoothed", "risk_score"), scores.agg(F.max("risk_score")).scalar()
    )
    return scores.join(smoothed, F.col("vendor_id") == F.col("node"), "left").select(
        "vendor_id",
        "risk_score",
        F.coalesce("degree", F.lit(0)).alias("n_neighbours"),
        exposure.alias("exposure"),
    )
