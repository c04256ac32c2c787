"""Streaming jobs on the article feed. No watermarks are used, so late records are never dropped."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.articles import published_at, classify_sentiment, to_utc_date
from tonewatch.operators.aliases import vendor_aliases
from tonewatch.operators.articles import (
    explode_entities,
    filter_has_url,
    filter_lookback,
    negative_records,
    parse_tone,
)
from tonewatch.operators.matching import count_matching_records
from tonewatch.operators.metadata import sighting
from tonewatch.operators.skew import fits_broadcast
from tonewatch.rules import Rules
from tonewatch.session import get_parallelism
from tonewatch.sources import schemas
from tonewatch.sources.arrivals import list_source_files, filter_by_source_files
from tonewatch.sources.scratch import materialize, staged
from tonewatch.sources.skipping import isin_values
from tonewatch.sources.tables import TableStore
from tonewatch.streaming.base import Stream, upsert_batch

HIT_KEY = ["vendor_id", "document_identifier"]
DAILY_TONE_SCHEMA = (
    "vendor_id string, article_day date, n_records bigint, n_negative bigint, n_positive bigint, "
    "min_tone double, max_tone double"
)
ENRICHED_SCHEMA = "document_identifier string, n_records bigint, min_tone double, seen_at timestamp, title string, lang string"
RISK_SCHEMA = "vendor_id string, n_articles bigint, min_tone double, last_seen timestamp, risk_score double"
RECURRING_HITS_SCHEMA = "vendor_id string, document_identifier string, tone double"

# Number of salt buckets per hot key when the alias table is too large to broadcast.
ALIAS_SALT_BUCKETS = 32
# With this many hot keys per task, no unsalted key exceeds a quarter of a task's share of the sampled records.
HOT_KEYS_PER_TASK = 4
# Hot keys are detected from this many recent files. They affect only partitioning, not the join result.
RECENT_FILE_COUNT = 16

ArrivedFeedReader = Callable[[], DataFrame] | None


def _select_negative_news(feed: DataFrame, rules: Rules) -> DataFrame:
    return negative_records(feed, rules).select(
        *schemas.get_column_names(schemas.NEGATIVE_NEWS)
    )


def negative_news(feed: DataFrame, store: TableStore, rules: Rules = Rules()) -> Stream:
    """Append qualifying records to the negative-news table as they arrive."""
    return Stream.appending(
        _select_negative_news(feed, rules), store, "live_negative_news"
    )


def _is_hot_key(
    read_arrived: ArrivedFeedReader, aliases_df: DataFrame, rules: Rules
) -> Column:
    """Build a predicate for the top ``entity`` values by join cardinality (mentions times vendors) in recent files."""
    if read_arrived is None:
        return F.lit(False)
    arrived_df = read_arrived()
    recent_df = filter_by_source_files(
        arrived_df,
        list_source_files(arrived_df)
        .orderBy(F.desc("modified"), "file")
        .limit(RECENT_FILE_COUNT),
    )
    if recent_df is None:
        return F.lit(False)
    entity_hash = F.xxhash64("entity").alias("name")
    mention_counts_df = (
        explode_entities(negative_records(recent_df, rules))
        .groupBy(entity_hash)
        .count()
    )
    join_counts_df = (
        mention_counts_df.join(aliases_df.select(entity_hash), "name", "left")
        .groupBy("name")
        .agg(F.sum("count").alias("load"))
    )
    hot_keys = join_counts_df.orderBy(F.desc("load"), "name").take(
        HOT_KEYS_PER_TASK * get_parallelism(aliases_df.sparkSession)
    )
    return (
        isin_values("xxhash64(entity)", (row.name for row in hot_keys))
        if hot_keys
        else F.lit(False)
    )


def _match_vendor_mentions(
    feed: DataFrame,
    vendors: DataFrame,
    rules: Rules,
    read_arrived: ArrivedFeedReader,
    *extra_cols: Column
) -> DataFrame:
    """Join the entities in negative records to vendor aliases, using salting because AQE cannot handle skew here.

    An alias table too large to broadcast is shuffled every micro-batch, so only hot keys are salted and replicated.
    """
    aliases_df = materialize(
        vendor_aliases(vendors).withColumnRenamed("alias", "entity")
    )
    entities_df = explode_entities(
        negative_records(feed, rules), "document_identifier", "tone", *extra_cols
    )
    if fits_broadcast(
        aliases_df, F.octet_length("vendor_id") + F.octet_length("entity")
    ):
        return entities_df.join(F.broadcast(aliases_df), "entity")
    n_salt_buckets = F.when(
        _is_hot_key(read_arrived, aliases_df, rules), ALIAS_SALT_BUCKETS
    ).otherwise(1)
    salted_entities_df = entities_df.withColumn(
        "salt", F.pmod(F.hash("document_identifier", "tone"), n_salt_buckets)
    )
    replicated_aliases_df = aliases_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salt_buckets - 1))
    )
    return salted_entities_df.join(
        replicated_aliases_df.hint("merge"), ["entity", "salt"]
    ).drop("salt")


def vendor_alerts(
    feed: DataFrame,
    vendors: DataFrame,
    store: TableStore,
    rules: Rules = Rules(),
    read_arrived: ArrivedFeedReader = None,
) -> Stream:
    """Emit alerts for negative articles that mention a vendor, deduplicated by vendor and URL across all deliveries.

    ``read_arrived`` scans the feed files received so far to find hot keys when the aliases are too large to broadcast.
    """
    mentions_df = _match_vendor_mentions(feed, vendors, rules, read_arrived)
    alerts_df = mentions_df.select(
        *HIT_KEY, F.col("entity").alias("matched_alias"), "tone"
    )
    return Stream.appending(alerts_df.dropDuplicates(HIT_KEY), store, "vendor_alerts")


def daily_tone(
    feed: DataFrame, vendors: DataFrame, store: TableStore, rules: Rules = Rules()
) -> Stream:
    """Maintain mention counts and tone per vendor and publication day. Late records update their publication day.

    Each micro-batch appends only its own partial aggregates, bucketed by publication year.
    """
    agg_funcs = {
        "n_records": F.sum,
        "n_negative": F.sum,
        "n_positive": F.sum,
        "min_tone": F.min,
        "max_tone": F.max,
    }
    agg_exprs = [
        agg_func(column).alias(column) for column, agg_func in agg_funcs.items()
    ]
    keys = ["vendor_id", "article_day"]
    table = store.keyed_table(
        "daily_tone",
        DAILY_TONE_SCHEMA,
        keys,
        combine=agg_exprs,
        bucket=F.year("article_day"),
    )
    aliases_df = materialize(vendor_aliases(vendors))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sentiment = classify_sentiment(F.col("tone"), rules.threshold)
        n_records = F.col("n_records")
        by_vendor_day = count_matching_records(
            batch_df, aliases_df, "article_day", "tone"
        ).groupBy(*table.keys)
        deltas_df = by_vendor_day.agg(
            F.sum(n_records).alias("n_records"),
            F.sum(F.when(sentiment == "negative", n_records).otherwise(0)).alias(
                "n_negative"
            ),
            F.sum(F.when(sentiment == "positive", n_records).otherwise(0)).alias(
                "n_positive"
            ),
            F.min("tone").alias("min_tone"),
            F.max("tone").alias("max_tone"),
        )
        upsert_batch(table, deltas_df, batch_id)

    parsed_df = parse_tone(filter_has_url(feed)).withColumn(
        "article_day", to_utc_date(published_at())
    )
    valid_df = parsed_df.select(
        "article_day", "tone", "persons", "organizations"
    ).dropna(subset=["article_day", "tone"])
    return Stream.batchwise(valid_df, store, "daily_tone", write_batch, table.read)


def enriched_news(
    feed: DataFrame, metadata_feed: DataFrame, store: TableStore, rules: Rules = Rules()
) -> Stream:
    """Maintain one row per negative URL, enriched with its title no matter when the metadata arrives.

    A stream-stream join would have to drop late matches. Instead, both feeds are unioned and aggregated
    by URL, which keeps a single small state row per URL.
    """
    table = store.keyed_table("enriched_news", ENRICHED_SCHEMA, ["document_identifier"])
    negative_df = negative_records(feed, rules).select("document_identifier", "tone")
    metadata_df = filter_lookback(metadata_feed, rules, "seen_at").select(
        F.col("url").alias("document_identifier"), sighting().alias("sighting")
    )
    url_state_df = (
        filter_has_url(negative_df.unionByName(metadata_df, allowMissingColumns=True))
        .groupBy("document_identifier")
        .agg(
            F.count("tone").alias("n_records"),
            F.min("tone").alias("min_tone"),
            F.max("sighting").alias("sighting"),
        )
    )
    enriched_df = (
        url_state_df.filter(F.col("n_records") > 0)
        .select("*", "sighting.*")
        .drop("sighting")
        .fillna("", ["title", "lang"])
    )
    return Stream.batchwise(
        enriched_df, store, "enriched_news", partial(upsert_batch, table), table.read
    )


def aggregate_hit_updates(mentions_df: DataFrame) -> DataFrame:
    """Return the hits updated in each micro-batch, with their running minimum ``tone`` and latest ``last_seen``.

    ``is_new`` flags hits first seen in this batch, and ``is_worse`` flags existing hits whose tone it lowered. If
    exactly one earlier batch contained the hit, ``other_tone`` is that batch's minimum. Batches are identified by
    their start timestamps, which are stable on replay and need not be monotonic. This is a built-in aggregation, so
    each task partially aggregates its records before the shuffle.
    """
    batch_ts = F.unix_millis(F.current_timestamp())
    by_hit = mentions_df.withColumn("batch", batch_ts).groupBy(*HIT_KEY)
    state_df = by_hit.agg(
        F.min(F.struct("tone", "batch")).alias("lowest"),
        F.min(F.struct("batch", "tone")).alias("earliest"),
        F.min(F.struct((-F.col("batch")).alias("age"), "tone")).alias("latest"),
        F.max("published_at").alias("last_seen"),
    )
    is_new = F.col("earliest.batch") == -F.col("latest.age")
    other_tone = F.when(
        F.col("earliest.batch") == batch_ts, F.col("latest.tone")
    ).otherwise(F.col("earliest.tone"))
    return state_df.select(
        *HIT_KEY,
        "lowest.tone",
        "last_seen",
        is_new.alias("is_new"),
        (~is_new & (F.col("lowest.batch") == batch_ts)).alias("is_worse"),
        other_tone.alias("other_tone"),
    )


def _compute_risk_deltas(hits_df: DataFrame, stored_tones_df: DataFrame) -> DataFrame:
    """Compute vendor metric deltas for each ``aggregate_hit_updates`` row, net of any previously counted tone."""
    joined_df = hits_df.join(
        stored_tones_df.withColumnRenamed("tone", "noted_tone"), HIT_KEY, "left"
    )
    previous_tone = F.when(F.col("is_new"), 0.0).when(
        F.col("is_worse"), F.coalesce("noted_tone", "other_tone")
    )
    return joined_df.select(
        "vendor_id",
        F.col("is_new").cast("bigint").alias("n_articles"),
        F.col("tone").alias("min_tone"),
        "last_seen",
        F.coalesce(previous_tone - F.col("tone"), F.lit(0.0)).alias("risk_score"),
    )


def vendor_risk(
    feed: DataFrame,
    vendors: DataFrame,
    store: TableStore,
    rules: Rules = Rules(),
    read_arrived: ArrivedFeedReader = None,
) -> Stream:
    """Incrementally update vendor risk scores. A URL redelivered with a lower tone adds only the difference.

    On a hit's first recurrence, the previously counted tone comes from streaming state. Tones of recurring hits are
    then stored in a table, where each micro-batch looks up only the hits whose tone it lowers. No Python UDFs are used.
    ``read_arrived`` scans the feed files received so far to find hot keys when the aliases are too large to broadcast.
    """
    agg_funcs = {
        "n_articles": F.sum,
        "min_tone": F.min,
        "last_seen": F.max,
        "risk_score": F.sum,
    }
    agg_exprs = [
        agg_func(column).alias(column) for column, agg_func in agg_funcs.items()
    ]
    risk_table = store.keyed_table(
        "live_vendor_risk", RISK_SCHEMA, ["vendor_id"], combine=agg_exprs
    )
    recurring_hits_table = store.keyed_table(
        "returning_hits", RECURRING_HITS_SCHEMA, HIT_KEY
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, store.spark) as hits_df:
            # Commit scores first: if the job stops between the upserts, the replay skips them and writes only the tones.
            deltas_df = _compute_risk_deltas(
                hits_df, recurring_hits_table.look_up(hits_df.filter("is_worse"))
            )
            risk_table.upsert(deltas_df.groupBy("vendor_id").agg(*agg_exprs), batch_id)
            recurring_hits_table.upsert(hits_df.filter(~F.col("is_new")), batch_id)

    def read_risk_scores() -> DataFrame:
        avg_tone = (-F.col("risk_score") / F.col("n_articles")).alias("avg_tone")
        return risk_table.read().select(
            "vendor_id", "n_articles", avg_tone, "min_tone", "last_seen", "risk_score"
        )

    mentions_df = _match_vendor_mentions(
        feed, vendors, rules, read_arrived, published_at().alias("published_at")
    )
    return Stream.batchwise(
        aggregate_hit_updates(mentions_df),
        store,
        "live_vendor_risk",
        write_batch,
        read_risk_scores,
    )
