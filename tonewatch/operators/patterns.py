"""Match wildcard aliases against a record's full entity list.

In a pattern, '%' matches any text, '_' matches one character, and ';' matches the delimiter between entries.
Testing every pattern against every record would require a cross join. However, each literal segment of a
pattern must occur within a single entry of any matching list. The rarest segment is therefore used as a
blocking key (the anchor): an equi-join finds candidate lists, and only those are tested against the full pattern.
Patterns with no selective anchor, such as '_____', are replicated to every hash bucket of lists and filtered in the join.
Each distinct pattern is processed once, and only matching pairs are materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.articles import entity_list_key, concat_entities
from tonewatch.functions.text import escape, grams
from tonewatch.operators.aliases import row_aliases
from tonewatch.operators.matching import join_records
from tonewatch.operators.skew import fan_out_join, skew_join
from tonewatch.session import get_parallelism
from tonewatch.sources.scratch import materialize

# Literal segments are truncated to the largest of these widths that fits, which limits the lookups per entry.
ANCHOR_WIDTHS = (1, 2, 3, 4, 6, 8, 12, 16, 24)
# Anchors found in more than this fraction of all entries are not selective enough to justify a shuffle.
COMMON_SHARE = 0.01


def match_patterns(articles: DataFrame, vendors: DataFrame) -> DataFrame:
    """Join vendor rows to the records their alias patterns match, returning one row per pair with the columns of both.

    ``pattern_only`` is true if none of the vendor row's literal aliases matches the record.
    """
    aliases = row_aliases(vendors)
    is_pattern = F.col("alias").rlike("[%_;]")
    literals, patterns = (
        aliases.filter(predicate).select("alias").distinct()
        for predicate in (~is_pattern, is_pattern)
    )
    entity_lists = materialize(
        articles.select(
            entity_list_key().alias("list_id"), concat_entities().alias("text")
        ).distinct()
    )
    entries = entity_lists.select(
        "list_id", F.explode(F.split("text", ";")).alias("entry")
    )

    alias_matches = skew_join(
        entries.withColumnRenamed("entry", "alias"), literals, "alias", "left_semi"
    )
    candidate_anchors = materialize(_anchor_candidates(patterns))
    if not candidate_anchors.isEmpty():
        alias_matches = alias_matches.unionByName(
            _join_patterns(entity_lists, entries, candidate_anchors)
        )
    by_vendor = fan_out_join(alias_matches, aliases, "alias").groupBy(
        "watch_id", "list_id"
    )
    matches = materialize(by_vendor.agg(F.bool_and(is_pattern).alias("pattern_only")))
    return skew_join(join_records(matches, articles), vendors, "watch_id")


def _join_patterns(
    entity_lists: DataFrame, entries: DataFrame, candidate_anchors: DataFrame
) -> DataFrame:
    """Return matching (``list_id``, ``alias``) pairs. The full pattern match is evaluated as a join condition."""
    anchor_index = _index_entries_by_anchor(entries, candidate_anchors)
    frequencies = anchor_index.groupBy("anchor").agg(F.sum("share").alias("share"))
    rarest = F.min(F.struct("share", "anchor")).alias("rarest")
    scored_anchors = skew_join(candidate_anchors, frequencies, "anchor", "left").fillna(
        0, "share"
    )
    best_anchors = materialize(
        scored_anchors.groupBy("alias").agg(rarest).select("alias", "rarest.*")
    )
    common = best_anchors.filter(F.col("share") > COMMON_SHARE)
    rare = best_anchors.filter(F.col("share") <= COMMON_SHARE)

    candidate_entries = skew_join(anchor_index, rare.drop("share"), "anchor").select(
        "entry", "alias"
    )
    candidate_pairs = (
        skew_join(entries, candidate_entries, "entry")
        .select("list_id", "alias")
        .distinct()
    )
    is_match = _matches_like_pattern(F.col("alias"), _wrap_in_delimiters("text"))
    rare_matches = (
        skew_join(candidate_pairs, entity_lists, "list_id")
        .filter(is_match)
        .select("list_id", "alias")
    )
    if common.isEmpty():
        return rare_matches

    n_buckets = get_parallelism(entity_lists.sparkSession)
    bucketed = entity_lists.withColumn(
        "block", F.pmod(F.hash("list_id"), F.lit(n_buckets))
    )
    replicated = common.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    common_matches = skew_join(bucketed, replicated, "block").filter(
        F.contains(_wrap_in_delimiters("text"), "anchor") & is_match
    )
    return rare_matches.union(common_matches.select("list_id", "alias"))


def _wrap_in_delimiters(text: Column | str) -> Column:
    return F.concat(F.lit(";"), text, F.lit(";"))


def _matches_like_pattern(pattern: Column, text: Column) -> Column:
    """Match a LIKE pattern using atomic groups: each '%'-separated part matches its first occurrence without backtracking."""
    parts = F.replace(escape(_wrap_in_delimiters(pattern)), F.lit("_"), F.lit("."))
    regex = F.concat(
        F.lit(r"(?s)\A(?>.*?"),
        F.replace(parts, F.lit("%"), F.lit(")(?>.*?")),
        F.lit(")"),
    )
    return F.regexp_like(text, regex)


def _index_entries_by_anchor(
    entries: DataFrame, candidate_anchors: DataFrame
) -> DataFrame:
    """Build an inverted index from ``anchor`` to each distinct ``entry`` containing it, with its ``share`` of all entries."""
    # Safe to collect: at most three sides times the number of widths.
    anchor_specs = (
        candidate_anchors.select("side", F.length("anchor")).distinct().collect()
    )
    counts = entries.groupBy("entry").count()
    share = F.col("count") / counts.agg(F.sum("count")).scalar()
    vocabulary = counts.withColumns(
        {"share": share, "framed": _wrap_in_delimiters("entry")}
    )
    entry_anchors = vocabulary.select(
        "entry",
        "share",
        F.explode(_extract_anchors("framed", anchor_specs)).alias("anchor"),
    )
    return materialize(
        skew_join(
            entry_anchors,
            candidate_anchors.select("anchor").distinct(),
            "anchor",
            "left_semi",
        )
    )


def _anchor_candidates(patterns: DataFrame) -> DataFrame:
    """Return one ``anchor`` per literal segment of each pattern. A ';' fixes a segment to that ``side`` of an entry.

    A segment without a delimiter must be searched for at every position, so it is used only if it is the longest.
    """
    delimited_pattern = _wrap_in_delimiters(
        F.replace("alias", F.lit(";"), F.lit(";%;"))
    )
    tokenized = patterns.withColumn(
        "runs", F.regexp_extract_all(delimited_pattern, F.lit("[^%_]+"), 0)
    )
    segment = F.col("run")
    is_longest = F.forall("runs", lambda other: F.length(other) <= F.length(segment))
    width = F.array_max(
        F.filter(F.lit(list(ANCHOR_WIDTHS)), lambda width: width <= F.length(segment))
    )
    side = (
        F.when(segment.startswith(";"), "start")
        .when(segment.endswith(";"), "end")
        .when(is_longest, "inside")
    )
    anchor = F.when(side == "end", F.right(segment, width)).otherwise(
        F.left(segment, width)
    )
    segments = tokenized.withColumn("run", F.explode("runs"))
    return segments.select("alias", side.alias("side"), anchor.alias("anchor")).dropna()


def _extract_anchors(delimited_col: str, anchor_specs: list[tuple[str, int]]) -> Column:
    """Extract an entry's prefixes, suffixes and n-grams for the given (side, width) pairs."""
    prefixes = [
        F.substring(delimited_col, 1, width)
        for side, width in anchor_specs
        if side == "start"
    ]
    suffixes = [
        F.right(delimited_col, F.lit(width))
        for side, width in anchor_specs
        if side == "end"
    ]
    ngrams = [
        F.array_distinct(grams(delimited_col, width))
        for side, width in anchor_specs
        if side == "inside"
    ]
    return F.concat(F.array(*prefixes, *suffixes).cast("array<string>"), *ngrams)
