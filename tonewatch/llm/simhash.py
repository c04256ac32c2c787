"""Near-duplicate detection using connected components of SimHash fingerprints within a Hamming distance."""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tonewatch.llm.frames import skew_aware_left_join
from tonewatch.llm.pigeonhole import TILE_ROWS, plan_search, find_spanning_edges
from tonewatch.llm.survivors import (
    identity_columns,
    filter_survivors,
    select_survivor,
    verdict,
)
from tonewatch.llm.words import utf8
from tonewatch.operators.graph import find_component_roots
from tonewatch.sources.scratch import materialize

SHINGLES_PER_BLOCK = 1 << 15


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BLOCK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


@dataclass(frozen=True)
class SimHashDedup:
    """Deduplicate documents whose fingerprints are within Hamming distance ``max_distance``, using an exact search.

    Shingles are n-grams of ``shingle_words`` ASCII-lowercased words, repeats included. A shorter text is one shingle.
    A text without words has fingerprint zero, which is matched like any other. The smallest id in each connected
    component is kept, with null ids ranked last.

    Only distinct fingerprints are searched, so exact duplicates add no search cost. A search bucket with more than
    ``tile_rows`` fingerprints is split across tasks; this does not affect the result.

    Null text is treated as empty, and long texts are never truncated. Other columns may have any name and are
    never read. Empty input produces empty output.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    tile_rows: int = TILE_ROWS
    id_col: str = "doc_id"
    text_col: str = "text"

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each input row's id, ``fingerprint``, ``component_id``, ``group_size``, ``kept`` and ``text_hash``.

        Rows with the same id and text each count toward the component size and get the same result.
        """
        columns = identity_columns(self.id_col, self.text_col) | {
            "fingerprint": self._fingerprint(utf8(self.text_col))
        }
        hashed_docs = materialize(
            docs.select([value.alias(name) for name, value in columns.items()])
        )
        fingerprint_groups = materialize(
            hashed_docs.groupBy("fingerprint").agg(
                select_survivor("smallest"), F.count("*").alias("n_rows")
            )
        )
        joined = skew_aware_left_join(
            hashed_docs,
            self._shared_components(fingerprint_groups),
            "fingerprint",
            "n_rows",
        )
        return joined.select(
            F.col("id").alias(self.id_col), "fingerprint", *verdict("component_id")
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per connected component, preserving the input columns."""
        return filter_survivors(docs, self.find(docs), self.id_col, self.text_col)

    def _fingerprint(self, text: Column) -> Column:
        shingle_words = self.shingle_words
        seed = self.seed

        @F.arrow_udf("bigint")
        def simhash(texts: pa.Array) -> pa.Array:
            return pa.array(
                [fingerprint(text.as_py(), shingle_words, seed) for text in texts],
                pa.int64(),
            )

        return simhash(text)

    def _shared_components(self, fingerprint_groups: DataFrame) -> DataFrame:
        """Return the ``winner`` and ``group_size`` for each fingerprint whose component has more than one row."""
        fingerprints = fingerprint_groups.select("fingerprint")
        search_plan = plan_search(fingerprints, self.max_distance, self.tile_rows)
        roots = find_component_roots(
            find_spanning_edges(fingerprints, search_plan, self.tile_rows)
        )
        with_roots = materialize(
            fingerprint_groups.join(
                roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
            ).withColumn("root", F.coalesce("root", "fingerprint"))
        )
        components = with_roots.groupBy("root").agg(
            F.min("winner").alias("winner"),
            F.sum("n_rows").alias("group_size"),
            F.count("*").alias("n_members"),
        )
        duplicate_components = materialize(components.filter(F.col("group_size") > 1))
        members = skew_aware_left_join(
            with_roots.drop("winner"), duplicate_components, "root", "n_members"
        ).dropna(subset="group_size")
        return materialize(members.drop("root", "n_members"))
