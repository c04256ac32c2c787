"""Streaming job that screens incoming vendor files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.aliases import build_search_keys, vendor_names
from tonewatch.operators import vendor_files
from tonewatch.operators.mention_index import MentionIndex
from tonewatch.rules import Rules
from tonewatch.sources.scratch import staged
from tonewatch.sources.tables import TableStore
from tonewatch.streaming.base import Stream, add_batch_id

RECORD_KEY = ["file_id", "vendor_no"]
FILE_NEWS_SCHEMA = "file_id bigint, vendor_no bigint, vendor_id string, document_identifier string, tone double"
SCREENED_SCHEMA = "file_id bigint, vendor_no bigint, vendor_id string, name_clean string, n_articles bigint, min_tone double"


def screen_new_vendors(
    files_df: DataFrame,
    read_negative_news: Callable[[], DataFrame],
    translations_df: DataFrame,
    legal_forms: Sequence[str],
    store: TableStore,
    rules: Rules = Rules(),
) -> Stream:
    """Deduplicate incoming vendor files by ``file_id``, prepare them and screen them against stored negative news.

    Rejected input is written to a quarantine table, matches to a news table, and all screened records to a log
    table, which the returned stream's ``read`` loads. Each table tracks its last micro-batch, so replays are idempotent.
    Each batch is matched against the news stored at processing time, using an incrementally updated index.
    """
    quarantine_table, news_table, screened_table = (
        store.table(name, f"{schema}, batch_id bigint")
        for name, schema in (
            ("file_quarantine", vendor_files.QUARANTINE_SCHEMA),
            ("file_news", FILE_NEWS_SCHEMA),
            ("screened_records", SCREENED_SCHEMA),
        )
    )
    index = MentionIndex(store, rules)

    def screen_records(records_df: DataFrame, batch_id: int) -> None:
        aliases_df = records_df.select(
            *RECORD_KEY, "vendor_id", F.explode("aliases").alias("alias")
        )
        news_table.append(
            add_batch_id(index.look_up(aliases_df, read_negative_news()), batch_id),
            batch_id,
        )
        matches_df = news_table.read().filter(F.col("batch_id") == batch_id)
        match_stats_df = matches_df.groupBy(*RECORD_KEY).agg(
            F.count("*").alias("n_articles"), F.min("tone").alias("min_tone")
        )
        screened_table.append(
            add_batch_id(
                records_df.join(match_stats_df, RECORD_KEY, "left").fillna(
                    0, "n_articles"
                ),
                batch_id,
            ),
            batch_id,
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(vendor_files.parse_files(batch_df), store.spark) as parsed_df:
            quarantine_table.append(
                add_batch_id(vendor_files.rejected(parsed_df), batch_id), batch_id
            )
            prepared_df = vendor_files.prepare_records(
                vendor_files.accepted_records(parsed_df), translations_df, legal_forms
            )
            aliases_col = build_search_keys(vendor_names()).alias("aliases")
            with staged(
                prepared_df.select(*RECORD_KEY, "vendor_id", "name_clean", aliases_col)
            ) as records_df:
                screen_records(records_df, batch_id)

    new_files_df = files_df.select("file_id", "csv_text").dropDuplicates(["file_id"])
    return Stream.batchwise(
        new_files_df,
        store,
        "screened_records",
        write_batch,
        lambda: screened_table.read().drop("batch_id"),
    )
