"""Indexing and statistics for all persons and organizations in the feed, including non-vendors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.articles import extract_entities, entity_list_key
from tonewatch.operators.aliases import row_aliases, vendor_aliases
from tonewatch.operators.articles import explode_entities
from tonewatch.operators.matching import vendor_mentions, join_records
from tonewatch.operators.skew import top_per_group
from tonewatch.sources.scratch import materialize


def build_index_entries(articles: DataFrame) -> DataFrame:
    """Return one row per record and mentioned entity, flagged as a person, an organization or both."""
    entity_lists = articles.select(
        "partition_time",
        "article_date",
        "document_identifier",
        "tone",
        extract_entities("persons").alias("people"),
        extract_entities("organizations").alias("bodies"),
    )
    role_groups = (
        (F.array_except("people", "bodies"), True, False),
        (F.array_except("bodies", "people"), False, True),
        (F.array_intersect("people", "bodies"), True, True),
    )
    roles = F.array(
        *(
            F.struct(
                names.alias("names"),
                F.lit(is_person).alias("as_person"),
                F.lit(is_org).alias("as_organization"),
            )
            for names, is_person, is_org in role_groups
        )
    )
    entries = entity_lists.select("*", F.inline(roles)).withColumn(
        "entity", F.explode("names")
    )
    return entries.drop("people", "bodies", "names")


def cluster_index(entries: DataFrame) -> DataFrame:
    """Cluster and sort the entries by entity so that lookups can skip most row groups.

    Unlike repartitioning, rebalancing splits a skewed entity that is too large for one file.
    """
    return entries.hint("rebalance", "entity").sortWithinPartitions("entity")


def look_up(index: DataFrame, name: str) -> DataFrame:
    """Return the index entries for ``name`` (case-insensitive)."""
    return index.filter(F.col("entity") == F.lower(F.lit(name)))


def index_summary(index: DataFrame) -> DataFrame:
    """Return record, role and URL counts and the first and last load time for each indexed entity."""
    return index.groupBy("entity").agg(
        F.count("*").alias("n_records"),
        F.count_if("as_person").alias("n_as_person"),
        F.count_if("as_organization").alias("n_as_organization"),
        F.count_distinct("document_identifier").alias("n_urls"),
        F.min("partition_time").alias("first_loaded"),
        F.max("partition_time").alias("last_loaded"),
    )


def frequent_entities(
    articles: DataFrame, vendors: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return the entities mentioned in at least ``min_share`` of the records, flagging vendor aliases.

    With partial aggregation each task shuffles only one count per entity, so exact counts are cheap enough.
    """
    counts = (
        explode_entities(articles)
        .groupBy("entity")
        .agg(F.count("*").alias("est_records"))
    )
    frequent = counts.filter(
        F.try_divide("est_records", articles.agg(F.count("*")).scalar()) >= min_share
    )
    watched = (
        row_aliases(vendors)
        .groupBy(F.col("alias").alias("entity"))
        .agg(F.lit(True).alias("is_watched"))
    )
    return frequent.join(watched, "entity", "left").fillna(False, "is_watched")


def associated_persons(
    articles: DataFrame, vendors: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the persons that co-occur with each vendor in the most URLs, excluding the vendor's own aliases."""
    with_persons = articles.filter(F.col("persons") != "")
    mentions = (
        vendor_mentions(with_persons, vendors, entity_list_key().alias("list_id"))
        .drop("entity")
        .distinct()
    )
    counts = (
        join_records(materialize(mentions), with_persons)
        .withColumn("person", F.explode(extract_entities("persons")))
        .groupBy("vendor_id", "person")
        .agg(F.count_distinct("document_identifier").alias("n_articles"))
    )
    aliases = vendor_aliases(vendors).withColumnRenamed("alias", "person")
    candidates = counts.join(aliases, ["vendor_id", "person"], "left_anti")
    return top_per_group(
        candidates, "vendor_id", [F.desc("n_articles"), "person"], limit, "person_rank"
    )
