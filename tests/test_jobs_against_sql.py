"""Tests that each job expressible in plain SQL returns the same schema and rows as its reference query."""

import pytest

from tests.support import assert_same_table
from tonewatch.plans import (
    coverage,
    coverage_sql,
    curation,
    curation_sql,
    dashboard,
    dashboard_sql,
    feed,
    feed_sql,
    matching,
    matching_sql,
    network,
    network_sql,
    risk,
    risk_sql,
    screening,
    screening_sql,
    translation,
    translation_sql,
    trends,
    trends_sql,
    watchlist,
    watchlist_sql,
)

SQL_BY_JOB = {
    coverage.negative_news_funnel: coverage_sql.FUNNEL,
    coverage.metadata_coverage: coverage_sql.TITLE_COVERAGE,
    coverage.name_variant_yield: coverage_sql.VARIANT_YIELD,
    coverage.curation_uplift: coverage_sql.CURATION_UPLIFT,
    coverage.tone_threshold_sensitivity: coverage_sql.THRESHOLD_SENSITIVITY,
    curation.ambiguous_aliases: curation_sql.AMBIGUOUS_ALIASES,
    curation.suggest_acronym_aliases: curation_sql.ACRONYM_CANDIDATES,
    dashboard.export_news_report: dashboard_sql.FLAT_REPORT,
    dashboard.dashboard_cube: dashboard_sql.NEWS_CUBE,
    dashboard.vendor_language_coverage: dashboard_sql.LANGUAGE_BREAKDOWN,
    feed.build_negative_news: feed_sql.NEGATIVE_NEWS,
    feed.ingest_article_feed: feed_sql.LANDED_PER_DAY,
    feed.roll_negative_news_window: feed_sql.WINDOW_MOVEMENT,
    feed.build_entity_index: feed_sql.ENTITY_SUMMARY,
    feed.approx_frequent_entities: feed_sql.FREQUENT_ENTITIES,
    feed.merge_article_meta: feed_sql.CURRENT_METADATA,
    matching.match_all_mentions: matching_sql.ALL_MENTIONS,
    matching.match_wildcard_aliases: matching_sql.PATTERN_MATCHES,
    matching.match_misspelt_entities: matching_sql.MISSPELT_ENTITIES,
    matching.match_contained_aliases: matching_sql.CONTAINED_ALIASES,
    network.vendor_alias_groups: network_sql.ALIAS_GROUPS_SQL,
    network.party_risk_scores: network_sql.PARTY_RISK_SQL,
    network.vendor_co_mentions: network_sql.CO_MENTIONS,
    risk.vendor_risk_scores: risk_sql.RISK_SCORES_SQL,
    risk.top_risk_vendors: risk_sql.RISKIEST_VENDORS_SQL,
    risk.vendor_sentiment_mix: risk_sql.SENTIMENT_DISTRIBUTION_SQL,
    risk.vendor_worst_articles: risk_sql.MOST_NEGATIVE_ARTICLES_SQL,
    risk.vendor_story_counts: risk_sql.STORY_COUNTS_SQL,
    risk.outlet_adjusted_tone: risk_sql.OUTLET_RELATIVE_TONE_SQL,
    risk.vendor_associated_persons: risk_sql.ASSOCIATED_PERSONS_SQL,
    screening.screen_vendors: screening_sql.VENDOR_NEWS_SQL,
    screening.screen_vendors_literal: screening_sql.LIKE_SEARCH_NEWS_SQL,
    screening.screen_pending_vendors: screening_sql.PENDING_VENDOR_NEWS_SQL,
    screening.screen_batches_with_restart: screening_sql.NEWS_PER_BATCHED_VENDOR_SQL,
    screening.screening_progress: screening_sql.SCREENING_PROGRESS_SQL,
    screening.next_vendor_batch: screening_sql.NEXT_BATCH_SQL,
    screening.look_up_vendor_batch: screening_sql.NEXT_BATCH_HITS_SQL,
    screening.screen_next_batch: screening_sql.NEXT_BATCH_NEWS_SQL,
    translation.translator_reliability: translation_sql.SERVICE_RELIABILITY_SQL,
    trends.vendor_monthly_trend: trends_sql.MONTHLY_TREND_SQL,
    trends.vendor_news_spikes: trends_sql.WEEKLY_SPIKES_SQL,
    trends.vendor_news_episodes: trends_sql.EPISODES_SQL,
    trends.vendor_risk_movement: trends_sql.RISK_CHANGES_SQL,
    watchlist.build_vendor_aliases: watchlist_sql.PLAIN_AND_ESCAPED_ALIASES_SQL,
    watchlist.add_extra_aliases: watchlist_sql.EXTENDED_ALIASES_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, tables, job):
    assert_same_table(job(spark, tables.folder), tables.query(SQL_BY_JOB[job]))
