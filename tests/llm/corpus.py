"""Small corpora. All of their text is made up for the tests."""

import random
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df
from tonewatch.sources.scratch import ScratchFolder

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "a\xa0b\x1cc\N{LINE SEPARATOR}d e",
    "ÀB İ 𠀀 \0",
    "x" * 300_000,
]

# Names that collide with the operators' intermediate and output columns, plus one that requires quoting.
CONFLICTING_COLUMNS = "id ROW key size digest content count text_hash epoch group score kept offset result rule a.b".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def prose(
    rng: random.Random, n_words: int, syllable_range: tuple[int, int] = (1, 3)
) -> str:
    """Generate sentences of random pseudo-words."""
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(*syllable_range)))
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every intermediate DataFrame materialized within the context."""
    plans, original_hold = [], ScratchFolder.hold
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ScratchFolder,
            "hold",
            lambda folder, df: plans.append(get_executed_plan(df))
            or original_hold(folder, df),
        )
        yield plans


def get_executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def has_no_python_udfs_or_cross_joins(*plans: str) -> bool:
    return not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )
