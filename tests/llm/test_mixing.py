"""Tests for per-source word budgets and document sampling, checked against an exact-arithmetic reference."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm import corpus
from tests.support import collect_dicts, settings, collect_tuples
from tonewatch.llm.jobs import MIXER
from tonewatch.llm.mixing import Mixer, named_weights

NO_COALESCE_CONF = corpus.NO_BROADCAST_CONF | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


def compute_reference_targets(sizes: Counter) -> dict[str | None, Fraction]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining = Fraction(3, 2) * sizes.total() - sum(capped.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(6)
    counts = {
        "": 3,
        "B": 150,
        "a": 20,
        "b": 40,
        "\N{FULLWIDTH TILDE}": 10,
        "𠀀": 60,
        None: 90,
    }
    texts = [
        (corpus.prose(rng, rng.randint(1, 40)), source)
        for source, n in counts.items()
        for _ in range(n)
    ]
    texts += [(text, "B") for text in corpus.EDGE_CASE_TEXTS] + [(None, "silent")]
    return [
        (doc_id, text, None, source, len(text or ""))
        for doc_id, (text, source) in enumerate(texts)
    ]


def test_allocation_matches_source_budgets_regardless_of_partitioning(spark, rows):
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    with corpus.recorded_plans() as plans:
        allocated_df = MIXER.allot(docs)
    assert corpus.has_no_python_udfs_or_cross_joins(
        corpus.get_executed_plan(allocated_df), *plans
    )

    sizes, allocated_words = Counter(), Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(corpus.split_words(text))
    targets = compute_reference_targets(sizes)
    for row in collect_dicts(allocated_df):
        _, text, _, source, _ = rows[row["doc_id"]]
        assert (row["size"], row["source_size"]) == (
            len(corpus.split_words(text)),
            sizes[source],
        )
        assert (
            row["target"] == pytest.approx(float(targets[source]))
            and 0 <= row["taken"] <= 2 * row["size"]
        )
        allocated_words[source] += row["taken"]
    assert allocated_words == {
        source: int(target + Fraction(1, 2)) for source, target in targets.items()
    }
    with settings(spark, NO_COALESCE_CONF):
        assert collect_tuples(
            MIXER.allot(corpus.documents(spark, rows[::-1]).repartition(7))
        ) == collect_tuples(allocated_df)


def test_mix_word_counts_match_allocation(spark, rows):
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    mixed_df = MIXER.mix(docs, length_col="n_chars")
    word_counts = Counter()
    assert mixed_df.dtypes == docs.dtypes
    for row in collect_dicts(mixed_df):
        text = row["text"] or ""
        assert (rows[row["doc_id"]][1] or "").startswith(text) and row[
            "n_chars"
        ] == len(text)
        word_counts[row["doc_id"]] += len(corpus.split_words(text))
    assert word_counts == Counter(
        dict(collect_tuples(MIXER.allot(docs).select("doc_id", "taken")))
    )


def test_mix_samples_duplicate_rows_equally_and_drops_unweighted_sources(spark):
    docs = corpus.documents(
        spark, [(None, "a  b c d", None, "web")] * 2 + [(1, "e f g h", None, "spam")]
    )
    mixed_df = Mixer(named_weights({"web": 1})).mix(docs, epoch_col="epoch")
    assert (
        collect_tuples(mixed_df.select("epoch", "text"))
        == [(0, "a  b c d")] * 2 + [(1, "a  b")] * 2
    )
