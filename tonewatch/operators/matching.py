"""Match vendors to the article records that mention them.

An alias must equal a whole entry of an entity list, so both sides are exploded and equi-joined.
This avoids searching every article for every name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.aliases import build_search_keys
from tonewatch.functions.articles import extract_entities, entity_list_key, published_at
from tonewatch.operators.aliases import row_aliases, vendor_aliases
from tonewatch.operators.articles import explode_entities
from tonewatch.operators.skew import fan_out_join, fits_broadcast, skew_join


def match_mentions(articles: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return one row per vendor row and matching record, with the columns of both, however many aliases match.

    Duplicate records are preserved. The vendor list's size is estimated first: if it is small enough to
    broadcast, it is matched during the article scan; otherwise shuffle joins are used.
    """
    # Each row is broadcast once, and each of its aliases carries half of its names on average.
    row_bytes = (
        (3 + F.size("vendor_names")) / 2 * F.octet_length(F.to_json(F.struct("*")))
    )
    if fits_broadcast(vendors, row_bytes):
        matches = _match_in_scan(articles, vendors)
    else:
        mentions = explode_entities(articles, entity_list_key().alias("list_id"))
        pairs = (
            join_on_alias(mentions, row_aliases(vendors))
            .select("list_id", "watch_id")
            .distinct()
        )
        matches = join_records(skew_join(pairs, vendors, "watch_id"), articles)
    return matches.select(*vendors.columns, *articles.columns)


def _match_in_scan(articles: DataFrame, vendors: DataFrame) -> DataFrame:
    """Match by broadcast join, keeping each vendor row's first matching alias to deduplicate without a groupBy."""
    keys = vendors.select("watch_id", build_search_keys().alias("keys"))
    aliases = keys.select("*", F.posexplode_outer("keys").alias("position", "entity"))
    lookup = aliases.select(
        "watch_id", "entity", F.slice("keys", 1, F.col("position")).alias("earlier")
    )
    mentions = articles.withColumn("entities", extract_entities()).withColumn(
        "entity", F.explode_outer("entities")
    )
    first_matches = mentions.join(F.broadcast(lookup), "entity").filter(
        ~F.arrays_overlap("earlier", "entities")
    )
    return first_matches.join(F.broadcast(vendors), "watch_id")


def join_records(matched_lists: DataFrame, articles: DataFrame) -> DataFrame:
    """Join rows on ``list_id`` to every record with that entity list.

    Matching on this compact join key first shuffles each record once rather than once per entity.
    """
    return skew_join(
        articles.withColumn("list_id", entity_list_key()), matched_lists, "list_id"
    ).drop("list_id")


def join_on_alias(mentions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Join mentions to aliases where ``entity`` equals ``alias``."""
    return fan_out_join(
        mentions, aliases.withColumnRenamed("alias", "entity"), "entity"
    )


def vendor_mentions(
    articles: DataFrame, vendors: DataFrame, *keep_cols: Column | str
) -> DataFrame:
    """Return one row per record, ``vendor_id`` and ``entity`` that is an alias of that vendor."""
    return join_on_alias(
        explode_entities(articles, *keep_cols), vendor_aliases(vendors)
    )


def vendor_hits(articles: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return one row per ``vendor_id`` and matching URL, with the lowest ``tone`` and latest ``published_at``."""
    return (
        vendor_mentions(
            articles,
            vendors,
            "document_identifier",
            "tone",
            published_at().alias("published_at"),
        )
        .groupBy("vendor_id", "document_identifier")
        .agg(F.min("tone").alias("tone"), F.max("published_at").alias("published_at"))
    )


def count_matching_records(
    articles: DataFrame, aliases: DataFrame, *group_cols: str
) -> DataFrame:
    """Return partial counts (``n_records``) of records that mention an alias, by ``group_cols`` and alias owner.

    The rows of ``aliases`` must be distinct; its columns other than ``alias`` identify the owner. Summing the
    partial counts includes each record once per owner. Records have no ID, but an alias that matches an entity
    list matches every record with that list, so any one alias's count equals the record count.
    """
    keys = [
        *group_cols,
        *(column for column in aliases.columns if column != "alias"),
        "list_id",
    ]
    mentions = join_on_alias(
        explode_entities(articles, *group_cols, entity_list_key().alias("list_id")),
        aliases,
    )
    alias_counts = mentions.groupBy(*keys, "entity").count()
    return (
        alias_counts.groupBy(*keys)
        .agg(F.max("count").alias("n_records"))
        .drop("list_id")
    )
