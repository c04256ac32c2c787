"""Persistent indexes of the negative news, for screening a few names without a full scan of the feed."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.operators.articles import explode_entities
from tonewatch.operators.matching import join_on_alias
from tonewatch.operators.skew import skew_join
from tonewatch.rules import Rules
from tonewatch.sources import schemas
from tonewatch.sources.arrivals import list_source_files, filter_by_source_files
from tonewatch.sources.scratch import materialize
from tonewatch.sources.skipping import prefilter_by_hash, get_small_page_options
from tonewatch.sources.tables import TableStore
from tonewatch.sources.versioned import MAX_DELETED_RATIO, WriteLayout

MENTIONS_SCHEMA = "entity_hash bigint, entity string, document_identifier string, tone double, partition_time timestamp, file bigint"
RECORDS_SCHEMA = f"url_hash bigint, {schemas.NEGATIVE_NEWS}, partition_time timestamp, file bigint, copies bigint"


class NewsIndex(ABC):
    """Base class for indexes of negative records that are kept in sync with their source files.

    Entries are sorted by their first column, a key hash, so a lookup reads only the key's entries and about one page
    around them, regardless of index size. A file is indexed once, when first seen, and its entries are deleted when
    it is removed. An interrupted update is rerun, so entries may be duplicated.
    """

    def __init__(self, store: TableStore, rules: Rules, name: str, schema: str):
        self.rules = rules
        self._hash = schemas.get_column_names(schema)[0]
        self.entries = store.table(
            name,
            schema,
            layout=WriteLayout(self._in_hash_order, get_small_page_options(self._hash)),
        )
        self.indexed_files = store.table(
            f"{name}_files", "file bigint, cutoff timestamp, threshold double"
        )

    @abstractmethod
    def _entries_of(self, records: DataFrame, lineage_cols: list[str]) -> DataFrame:
        """Build index entries from records, keeping the ``lineage_cols`` that track where and when they were loaded."""

    def _in_hash_order(self, entries: DataFrame) -> DataFrame:
        """Range-partition and sort entries by hash. The extra partition columns let a hot key span several files."""
        return entries.repartitionByRange(
            self._hash, "file", "document_identifier"
        ).sortWithinPartitions(self._hash)

    def _candidates(self, keys: DataFrame, negative_news: DataFrame) -> DataFrame:
        """Refresh the index and return a superset of the valid entries for the single-column ``keys``."""
        files = materialize(list_source_files(negative_news))
        self._forget_all_but(files)
        self._take_in(negative_news, files)

        candidates = prefilter_by_hash(
            self.entries.read(),
            keys.select(F.xxhash64(*keys.columns).alias(self._hash)),
        )
        is_recent = F.coalesce(
            F.col("partition_time") >= F.lit(self.rules.cutoff), F.lit(True)
        )
        valid_entries = candidates.filter(
            is_recent & (F.col("tone") < self.rules.threshold)
        )
        return skew_join(valid_entries, files.select("file"), "file", "left_semi")

    def _forget_all_but(self, files: DataFrame) -> None:
        indexed = self.indexed_files.read().select("file")
        removed_files = indexed.join(files, "file", "left_anti")
        if n_removed := removed_files.count():
            self.indexed_files.delete_matching(removed_files)
            self.entries.delete_matching(removed_files)
            if n_removed > MAX_DELETED_RATIO * indexed.count():
                self.entries.purge()

    def _take_in(self, negative_news: DataFrame, files: DataFrame) -> None:
        """Index files that are new or were only indexed under stricter rules."""
        cutoff = F.lit(self.rules.cutoff)
        threshold = F.lit(float(self.rules.threshold))
        covered_files = self.indexed_files.read().filter(
            (F.col("cutoff") <= cutoff) & (F.col("threshold") >= threshold)
        )
        pending_files = files.join(covered_files, "file", "left_anti")
        if records := filter_by_source_files(negative_news, pending_files):
            self.entries.append(
                self._entries_of(
                    records, [*{"partition_time"}.intersection(records.columns), "file"]
                )
            )
            self.indexed_files.append(
                pending_files.withColumns({"cutoff": cutoff, "threshold": threshold})
            )


class MentionIndex(NewsIndex):
    """Index of the mentions in negative records, keyed by entity."""

    def __init__(self, store: TableStore, rules: Rules):
        super().__init__(store, rules, "mention_index", MENTIONS_SCHEMA)

    def look_up(self, aliases: DataFrame, negative_news: DataFrame) -> DataFrame:
        """Return one row per alias owner and matching URL, with the lowest ``tone`` of the matching negative records.

        The columns of ``aliases`` other than the lowercase ``alias`` identify the owner. ``negative_news`` must be
        read directly from files; new files are indexed first.
        """
        mentions = self._candidates(aliases.select("alias"), negative_news)
        matches = join_on_alias(
            mentions.select("entity", "document_identifier", "tone"), aliases
        )
        return matches.groupBy(
            *aliases.drop("alias").columns, "document_identifier"
        ).agg(F.min("tone").alias("tone"))

    def _entries_of(self, records: DataFrame, lineage_cols: list[str]) -> DataFrame:
        mentions = explode_entities(
            records, "document_identifier", "tone", *lineage_cols
        )
        return mentions.withColumn("entity_hash", F.xxhash64("entity"))


class RecordIndex(NewsIndex):
    """Index of full negative records, keyed by URL.

    Identical records within a file are stored as one entry with a ``copies`` count. This distinguishes duplicates in
    the feed from entries that were written twice.
    """

    def __init__(self, store: TableStore, rules: Rules):
        super().__init__(store, rules, "record_index", RECORDS_SCHEMA)

    def look_up(self, urls: DataFrame, negative_news: DataFrame) -> DataFrame:
        """Return the negative records for the given ``document_identifier`` values, preserving source duplicates."""
        lookup_keys = urls.select("document_identifier")
        entries = skew_join(
            self._candidates(lookup_keys, negative_news),
            lookup_keys,
            "document_identifier",
            "left_semi",
        )
        expanded = entries.distinct().withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        )
        return expanded.select(schemas.get_column_names(schemas.NEGATIVE_NEWS))

    def _entries_of(self, records: DataFrame, lineage_cols: list[str]) -> DataFrame:
        record_counts = records.groupBy(
            *schemas.get_column_names(schemas.NEGATIVE_NEWS), *lineage_cols
        ).agg(F.count("*").alias("copies"))
        return record_counts.withColumn("url_hash", F.xxhash64("document_identifier"))
