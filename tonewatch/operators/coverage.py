"""Screening coverage metrics: what each rule filters out and what each name source contributes."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.aliases import NAME_COLUMNS, build_search_keys, vendor_names
from tonewatch.operators.aliases import row_aliases, vendor_codes
from tonewatch.operators.articles import explode_entities, negative_records, parse_tone
from tonewatch.operators.matching import (
    count_matching_records,
    join_on_alias,
    vendor_mentions,
)
from tonewatch.operators.skew import skew_join
from tonewatch.rules import Rules

# Bit flags for the name sources, and the bitmask of sources enabled in each curation scenario.
_LISTED, _CORRECTED, _ADDED = 1, 2, 4
SCENARIOS = {
    "base": _LISTED,
    "corrections": _LISTED | _CORRECTED,
    "aliases": _LISTED | _ADDED,
    "both": _LISTED | _CORRECTED | _ADDED,
}


def compute_filter_funnel(
    articles: DataFrame, vendors: DataFrame, rules: Rules
) -> DataFrame:
    """Compute the count and share of records per outlet that each rule filters out or that match a vendor."""
    outcome = (
        F.when(F.col("partition_time") < F.lit(rules.cutoff), "too_old")
        .when(F.col("tone").isNull(), "no_tone")
        .when(F.col("tone") >= rules.threshold, "not_negative")
        .when(
            F.col("persons").isNull() & F.col("organizations").isNull(), "no_entities"
        )
        .when(F.col("document_identifier").isNull(), "no_url")
        .otherwise("no_vendor")
    )
    initial_outcomes = parse_tone(articles).select(
        "source_name", outcome.alias("outcome"), F.lit(1).alias("n_records")
    )

    # Records that pass every rule start as 'no_vendor'. Matches are then subtracted from it and added to 'matched'.
    aliases = row_aliases(vendors).select("alias").distinct()
    match_counts = count_matching_records(
        negative_records(articles, rules), aliases, "source_name"
    )
    count_deltas = F.create_map(
        F.lit("matched"), "n_records", F.lit("no_vendor"), -F.col("n_records")
    )
    adjustments = match_counts.select(
        "source_name", F.explode(count_deltas).alias("outcome", "n_records")
    )

    counts = (
        initial_outcomes.unionByName(adjustments)
        .groupBy("source_name", "outcome")
        .agg(F.sum("n_records").alias("n_records"))
    )
    share = F.col("n_records") / F.sum("n_records").over(
        Window.partitionBy("source_name")
    )
    return counts.filter(F.col("n_records") > 0).withColumn("source_share", share)


def title_coverage(
    negative_news: DataFrame, metadata: DataFrame, rules: Rules
) -> DataFrame:
    """Count each outlet's negative URLs with no, only stale, one or multiple metadata records, and with a title."""
    recent_seen_at = F.when(F.col("seen_at") >= F.lit(rules.cutoff), F.col("seen_at"))
    metadata_stats = metadata.groupBy(F.col("url").alias("document_identifier")).agg(
        F.count(recent_seen_at).alias("n_recent"),
        (
            F.max(F.when(F.col("title") != "", recent_seen_at)) == F.max(recent_seen_at)
        ).alias("is_titled"),
    )
    urls = negative_news.select("source_name", "document_identifier").distinct()
    n_recent = F.col("n_recent")
    return (
        urls.join(metadata_stats, "document_identifier", "left")
        .groupBy("source_name")
        .agg(
            F.count("*").alias("n_urls"),
            F.count_if(n_recent.isNull()).alias("n_missing"),
            F.count_if(n_recent == 0).alias("n_stale"),
            F.count_if(n_recent == 1).alias("n_single"),
            F.count_if(n_recent > 1).alias("n_multiple"),
            F.count_if("is_titled").alias("n_titled"),
        )
    )


def variant_yield(negative_news: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count the (vendor row, URL) pairs each name column matches: in total, exclusively, and first in column order."""
    column_bits = {
        column: 1 << position for position, column in enumerate(NAME_COLUMNS)
    }
    matching_bits = (
        F.when(F.lower(column) == F.col("alias"), bit).otherwise(0)
        for column, bit in column_bits.items()
    )
    aliases = watchlist.withColumn(
        "alias", F.explode(build_search_keys(vendor_names()))
    )
    alias_sources = aliases.select(
        "watch_id", "alias", reduce(Column.bitwiseOR, matching_bits).alias("sources")
    )

    sources, bit = F.col("sources"), F.col("mask")
    labels = {mask: {"name_column": column} for column, mask in column_bits.items()}
    url_counts = _count_urls_by_source(
        _mentions_with_sources(negative_news, alias_sources), "watch_id", labels
    )
    return url_counts.groupBy("name_column").agg(
        F.sum("n_urls").alias("n_pairs"),
        F.count_distinct("watch_id").alias("n_rows"),
        F.sum(F.when(sources == bit, F.col("n_urls")).otherwise(0)).alias("n_only"),
        F.sum(F.when(sources % bit == 0, F.col("n_urls")).otherwise(0)).alias(
            "n_first"
        ),
    )


def uplift(
    negative_news: DataFrame,
    vendors: DataFrame,
    corrections: DataFrame,
    extra_aliases: DataFrame,
) -> DataFrame:
    """Compute each curation scenario's hit count and its relative uplift over the watchlist names alone."""

    def select_aliases(df: DataFrame, name_col: str, source_bit: int) -> DataFrame:
        return df.select(
            "vendor_id",
            F.lower(name_col).alias("alias"),
            F.lit(source_bit).alias("bit"),
        )

    base_names = select_aliases(row_aliases(vendors, "vendor_id"), "alias", _LISTED)
    corrected_names = select_aliases(corrections, "corrected_name", _CORRECTED)
    added_names = select_aliases(extra_aliases, "alias_name", _ADDED)
    all_names = skew_join(
        corrected_names.unionByName(added_names), vendor_codes(vendors), "vendor_id"
    ).unionByName(base_names)
    alias_sources = (
        all_names.dropna()
        .groupBy("vendor_id", "alias")
        .agg(F.bit_or("bit").alias("sources"))
    )

    labels = {mask: {"scenario": scenario} for scenario, mask in SCENARIOS.items()}
    totals = _count_hits_by_label(
        _count_urls_by_source(
            _mentions_with_sources(negative_news, alias_sources), "vendor_id", labels
        ),
        "scenario",
    )
    # There is only one row per scenario to collect, and the base scenario always has the fewest hits.
    with_baseline = totals.agg(
        F.collect_list(F.struct("*")).alias("scenarios"), F.min("n_hits").alias("base")
    )
    relative_gain = F.try_divide(F.col("n_hits") - F.col("base"), "base")
    return with_baseline.select("base", F.inline("scenarios")).select(
        *totals.columns, relative_gain.alias("uplift")
    )


def compute_sensitivity(
    articles: DataFrame,
    vendors: DataFrame,
    rules: Rules,
    thresholds: Sequence[float],
    lookbacks: Sequence[int],
) -> DataFrame:
    """Count hits and matched vendors for every combination of tone ``threshold`` and lookback in ``years``."""
    params_by_bit = {
        1 << position: params
        for position, params in enumerate(product(thresholds, lookbacks))
    }
    if len(params_by_bit) > 63:
        raise ValueError("at most 63 combinations can be compared in one pass")
    matching_bits = (
        F.when(
            (F.col("tone") < threshold)
            & (F.col("partition_time") >= rules.years_back(years)),
            bit,
        ).otherwise(0)
        for bit, (threshold, years) in params_by_bit.items()
    )
    candidates = negative_records(
        articles, replace(rules, threshold=max(thresholds), years=max(lookbacks))
    )
    sources = reduce(Column.bitwiseOR, matching_bits).alias("sources")
    mentions = vendor_mentions(candidates, vendors, "document_identifier", sources)
    labels = {
        bit: {"threshold": float(threshold), "years": years}
        for bit, (threshold, years) in params_by_bit.items()
    }
    return _count_hits_by_label(
        _count_urls_by_source(mentions, "vendor_id", labels), "threshold", "years"
    )


def _mentions_with_sources(articles: DataFrame, aliases: DataFrame) -> DataFrame:
    return join_on_alias(explode_entities(articles, "document_identifier"), aliases)


def _count_urls_by_source(
    mentions: DataFrame, key_col: str, labels: dict[int, dict]
) -> DataFrame:
    """Count distinct URLs (``n_urls``) by ``key_col`` and the combined ``sources`` bitmask of their mentions.

    ``labels`` maps bitmasks to label column values. Each count is emitted for every ``mask`` that overlaps
    its sources, so articles are matched only once for all masks. A zero-count row is added for each mask
    so that it always appears in the output.
    """
    urls = mentions.groupBy(key_col, "document_identifier").agg(
        F.bit_or("sources").alias("sources")
    )
    counts = urls.groupBy(key_col, "sources").agg(F.count("*").alias("n_urls"))

    def build_label_struct(mask: int, label: dict) -> Column:
        values = (F.lit(value).alias(name) for name, value in label.items())
        return F.struct(F.lit(mask).cast("bigint").alias("mask"), *values)

    exploded_labels = F.inline(
        F.array(*(build_label_struct(mask, label) for mask, label in labels.items()))
    )
    labeled_counts = counts.select("*", exploded_labels).filter(
        F.col("sources").bitwiseAND(F.col("mask")) != 0
    )
    zero_counts = mentions.sparkSession.range(1).select(
        F.lit(0).alias("n_urls"), exploded_labels
    )
    return labeled_counts.unionByName(zero_counts, allowMissingColumns=True)


def _count_hits_by_label(url_counts: DataFrame, *label_cols: str) -> DataFrame:
    return url_counts.groupBy(*label_cols).agg(
        F.sum("n_urls").alias("n_hits"),
        F.count_distinct("vendor_id").alias("n_vendors"),
    )
