"""Job inputs and the derived views shared across jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tonewatch.operators.aliases import add_aliases, build_aliases
from tonewatch.operators.articles import (
    filter_lookback,
    filter_negative_tone,
    negative_records,
    parse_tone,
)
from tonewatch.operators.corrections import (
    find_conflicting_corrections,
    resolve_corrections,
)
from tonewatch.operators.dismissals import Dismissals
from tonewatch.operators.indexed_feeds import IndexedFeeds
from tonewatch.operators.matching import vendor_hits
from tonewatch.operators.metadata import recent_titles
from tonewatch.operators.names import clean_names
from tonewatch.operators.risk import extract_news_hits
from tonewatch.operators.screening import screen
from tonewatch.operators.translation import known_translations
from tonewatch.rules import Rules
from tonewatch.sources.catalog import is_table_path, read_table, read_watchlist
from tonewatch.sources.folders import qualify_path
from tonewatch.sources.inputs import Inputs
from tonewatch.sources.tables import TableStore


@dataclass(frozen=True)
class Stored:
    """Tables written by upstream jobs that override the inputs. Each is a directory path or a catalog table name.

    ``vendor_table`` overrides the watchlist, ``feed_table`` the article feed (e.g. with the daily landed feed), and
    ``meta_table`` the metadata feed. ``negative_table`` supplies prefiltered negative news and ``news_table``
    precomputed screening results. ``extra_aliases`` adds the manually entered aliases to the search.
    """

    vendor_table: str | None = None
    negative_table: str | None = None
    meta_table: str | None = None
    news_table: str | None = None
    feed_table: str | None = None
    extra_aliases: bool = False


@dataclass(frozen=True)
class JobData(Inputs):
    """Shared views, each read from its ``stored`` table if configured and otherwise derived from the inputs."""

    rules: Rules = Rules()
    stored: Stored = Stored()

    @cached_property
    def watchlist(self) -> DataFrame:
        table = self.stored.vendor_table
        return read_watchlist(self.spark, table) if table else super().watchlist

    @property
    def news_articles(self) -> DataFrame:
        """The current article feed. A landed feed also has ``load_day``, which filters use for partition pruning."""
        table = self.stored.feed_table
        return read_table(self.spark, table) if table else super().news_articles

    @cached_property
    def toned_articles(self) -> DataFrame:
        """All article records, with a parsed ``tone`` column."""
        return parse_tone(self.news_articles)

    @cached_property
    def negative_news(self) -> DataFrame:
        """Negative records within the lookback window."""
        return self.read_negative_news()

    def read_negative_news(self) -> DataFrame:
        """Read recent negative records from the current files, bypassing the cached property."""
        if not self.stored.negative_table:
            return negative_records(self.news_articles, self.rules).drop("load_day")
        records = filter_negative_tone(
            read_table(self.spark, self.stored.negative_table), self.rules
        )
        return (
            filter_lookback(records, self.rules)
            if "partition_time" in records.columns
            else records
        )

    @cached_property
    def titles(self) -> DataFrame:
        """The latest title and language of each recently seen URL."""
        return recent_titles(self._sightings(), self.rules)

    def _sightings(self) -> DataFrame:
        table = self.stored.meta_table
        return read_table(self.spark, table) if table else self.article_meta

    def indexed_in(self, store: TableStore) -> IndexedFeeds:
        """Return ``negative_news`` and ``titles`` lookups for small vendor batches, backed by the store's indexes."""
        return IndexedFeeds(store, self.rules, self.negative_news, self._sightings())

    @cached_property
    def vendors(self) -> DataFrame:
        """The vendor rows with their aliases."""
        return self.with_aliases(self.watchlist)

    def with_aliases(self, watchlist: DataFrame) -> DataFrame:
        vendors = build_aliases(watchlist)
        return (
            add_aliases(vendors, self.extra_aliases).drop("n_added")
            if self.stored.extra_aliases
            else vendors
        )

    @cached_property
    def news(self) -> DataFrame:
        """One row per vendor row and recent negative record that mentions it, with title and language.

        News read from a path excludes hits dismissed by the review verdicts in the same output directory.
        """
        table = self.stored.news_table
        if not table:
            return screen(self.vendors, self.negative_news, self.titles)
        news = read_table(self.spark, table)
        if not is_table_path(self.spark, table):
            return news
        return Dismissals(
            TableStore(self.spark, qualify_path(self.spark, table).rpartition("/")[0])
        ).undismissed(news)

    @cached_property
    def hits(self) -> DataFrame:
        """Recent negative mentions, deduplicated by vendor and URL."""
        if self.stored.news_table:
            return extract_news_hits(self.news).drop("title")
        return vendor_hits(self.negative_news, self.vendors)

    @cached_property
    def clean_rows(self) -> DataFrame:
        """The raw vendor rows, with a ``name_clean`` column."""
        return clean_names(self.vendor_rows)

    @cached_property
    def translations(self) -> DataFrame:
        """One valid translation per name, taken from the cache with the latest reply as a fallback."""
        return known_translations(self.translation_cache, self.translator_replies)

    def settled_corrections(self, store: TableStore) -> DataFrame:
        """Save and return one resolved correction per vendor code, reporting rejected conflicts to ``store``."""
        resolved = store.save(
            "settled_corrections", resolve_corrections(self.name_corrections)
        )
        store.report("conflicting_corrections", find_conflicting_corrections(resolved))
        return resolved
