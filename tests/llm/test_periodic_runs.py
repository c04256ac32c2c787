"""Lyndon arrays and runs against their definitions. The repetitive texts are made up for the tests."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import collect_dicts, collect_tuples
from tonewatch.llm.lyndon import find_runs, find_lyndon_ends
from tonewatch.llm.periodic_runs import PeriodicRuns, get_most_repeated_run


def find_runs_brute_force(
    words, min_repeats: int = 4, min_length: int = 6
) -> list[tuple[int, int, int]]:
    word_ids, periods = {}, {}
    symbols = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    for period in range(1, len(symbols) // min_repeats + 1):
        breaks = np.r_[
            -1,
            np.flatnonzero(symbols[period:] != symbols[:-period]),
            len(symbols) - period,
        ]
        lengths = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_length, min_repeats * period)):
            periods.setdefault((int(breaks[i]) + 1, int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_repeated_words(
    words: list[str], runs: list[tuple[int, int, int]]
) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def generate_nested_repeats(rng: random.Random, depth: int = 3) -> list[str]:
    if depth == 0:
        return rng.choices("abcÄ", k=rng.randint(1, 2))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[: rng.randint(1, 6 * len(unit))] + rng.choices(
        "abc", k=rng.randrange(2)
    )


def test_find_lyndon_ends_matches_longest_lyndon_words():
    def is_lyndon(word: tuple) -> bool:
        return all(word < word[i:] for i in range(1, len(word)))

    rng = random.Random(1)
    for text in [
        *product("abc", repeat=7),
        *(tuple(generate_nested_repeats(rng)[:50]) for _ in range(150)),
    ]:
        n = len(text)
        groups = [
            [i for i in range(n) if text[i] == symbol]
            for symbol in sorted(set(text), reverse=True)
        ]
        expected_ends = [
            max(end for end in range(start + 1, n + 1) if is_lyndon(text[start:end]))
            for start in range(n)
        ]
        assert find_lyndon_ends(groups, n) == expected_ends


@pytest.mark.parametrize("limits", [(2, 1), (2, 9), (3, 1), (4, 6)])
def test_find_runs_matches_brute_force(limits):
    rng = random.Random(2)
    for text in [
        *product("ab", repeat=12),
        *(generate_nested_repeats(rng) for _ in range(1000)),
    ]:
        assert find_runs(text, *limits) == find_runs_brute_force(text, *limits)


def test_find_runs_handles_very_long_runs_and_periods():
    assert find_runs(["a"] * 200_000 + ["b"], 4, 6) == [(0, 200_000, 1)]
    assert find_runs([*range(50_000)] * 4 + [0, 1, "end"], 4, 6) == [
        (0, 200_002, 50_000)
    ]
    increasing_runs = [
        word for run_length in range(600) for word in ["a"] * run_length + ["b"]
    ]
    assert [run.length for run in find_runs(increasing_runs, 4, 6)] == list(
        range(6, 600)
    )


def test_collapse_keeps_only_first_period_of_each_run(spark):
    rng = random.Random(3)
    texts = [
        "".join(
            word + rng.choice([" ", " ", "\n", "\t "])
            for word in generate_nested_repeats(rng)
        )
        for _ in range(300)
    ]
    for row in collect_dicts(
        PeriodicRuns().collapse(corpus.documents(spark, enumerate(texts)))
    ):
        words = corpus.split_words(texts[row["doc_id"]])
        runs = find_runs_brute_force(words)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert corpus.split_words(row["text"]) == collapse_repeated_words(words, runs)


def test_whitespace_is_preserved_and_ties_resolve_to_first_run(spark):
    docs = corpus.documents(
        spark, [(1, " Title\n\n" + "go on " * 6 + "\nand\t" + "no " * 6)]
    )
    result_df = (
        PeriodicRuns()
        .collapse(docs)
        .select("text", get_most_repeated_run(F.col("runs")))
    )
    assert collect_tuples(result_df) == [
        (" Title\n\ngo on \nand\tno ", {"start": 1, "length": 12, "period": 2})
    ]


def test_edge_case_rows_pass_through_without_shuffle(spark):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [(None, text) for text in corpus.EDGE_CASE_TEXTS] * 2)
    )
    collapsed_df = PeriodicRuns().collapse(
        docs.withColumns({"found": F.lit(1), "runs": F.lit("mine")})
    )
    assert collect_tuples(collapsed_df) == [
        (*row, 1, []) for row in collect_tuples(docs)
    ]
    assert collect_tuples(
        collapsed_df.select(get_most_repeated_run(F.col("runs"))).distinct()
    ) == [(None,)]
    assert (
        "Exchange" not in corpus.get_executed_plan(collapsed_df)
        and collect_tuples(PeriodicRuns().collapse(docs.limit(0))) == []
    )


def test_collapse_deduplicates_consecutive_copies_of_passage(spark):
    passage = corpus.prose(random.Random(5), 20_000)
    docs = corpus.documents(spark, [(1, f"Intro that that\n{passage}\n{passage}\nEnd")])
    collapsed_df = (
        PeriodicRuns(min_repeats=2, min_words=100).collapse(docs).select("text", "runs")
    )
    expected_run = {"start": 3, "length": 40_000, "period": 20_000}
    assert collect_tuples(collapsed_df) == [
        (f"Intro that that\n{passage}\nEnd", [expected_run])
    ]


def test_collapses_runs_in_unspaced_scripts_when_enabled(spark):
    cases = {
        "开始" + "请点击这里，" * 5 + "结束": "开始请点击这里，结束",
        "ok" + "ですね" * 4 + " end": "okですね end",
    }
    cases |= {"ฮ่า" * 9: "ฮ่า", "𠀀" * 6: "𠀀", "go " * 6: "go "}
    texts = [*cases, "价格1000000000元", "ééééééé", *corpus.EDGE_CASE_TEXTS]
    docs = corpus.documents(spark, enumerate(texts)).select("doc_id", "text")
    collapsed_df = PeriodicRuns(unspaced_scripts=True).collapse(docs).drop("runs")
    assert collect_tuples(collapsed_df) == [
        (doc_id, cases.get(text, text)) for doc_id, text in enumerate(texts)
    ]
    assert PeriodicRuns().collapse(docs).filter(F.size("runs") > 0).count() == 1


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="two periods"):
        PeriodicRuns(min_repeats=1)
