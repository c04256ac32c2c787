"""Indexed lookups on both feeds, so that the cost of screening a few vendors scales with their article count."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tonewatch.operators.aliases import row_aliases
from tonewatch.operators.mention_index import MentionIndex, RecordIndex
from tonewatch.operators.metadata import merge_arrivals, recent_titles, stored_metadata
from tonewatch.rules import Rules
from tonewatch.sources.scratch import materialize
from tonewatch.sources.tables import TableStore


@dataclass(frozen=True)
class IndexedFeeds:
    """The negative news and metadata feeds with three indexes: names to URLs, URLs to records and URLs to titles.

    Both feeds must be read directly from files. The first call builds the indexes in the store, which takes several
    times as long as one screening; later calls index only new files. A lookup with very many keys falls back to a
    full index scan.
    """

    store: TableStore
    rules: Rules
    negative_news: DataFrame
    article_meta: DataFrame

    def about(self, vendors: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the negative records and recent titles for the URLs that mention any of the vendors.

        Screening the vendors against these subsets gives the same result as screening against the full feeds.
        """
        aliases = row_aliases(vendors).select("alias").distinct()
        hits = MentionIndex(self.store, self.rules).look_up(aliases, self.negative_news)
        urls = materialize(hits.select("document_identifier"))
        records = RecordIndex(self.store, self.rules).look_up(urls, self.negative_news)

        merge_arrivals(self.store, self.article_meta)
        metadata = stored_metadata(self.store).look_up(urls.toDF("url"))
        return materialize(records), materialize(recent_titles(metadata, self.rules))
