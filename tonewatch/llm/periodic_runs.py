"""Detect and collapse consecutively repeated word sequences in text."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.frames import wrap_rows, unwrap_rows
from tonewatch.llm.lyndon import Run, find_runs
from tonewatch.llm.words import utf8

# Matches one UTF-8 encoded character from a script that does not separate words with spaces.
_UNSPACED_SCRIPT_CHARACTER = rb"""
    \xe0[\xb8-\xbb].        # Thai and Lao
  | \xe1[\x80\x81\x9e\x9f]. # Burmese and Khmer
  | [\xe3-\xe9]..           # Han, kana and their punctuation
  | \xf0[\xa0-\xb2]..       # rare Han
"""
_WORD = re.compile(rb"\S+")
_WORD_OR_CHARACTER = re.compile(
    rb"%b | (?: (?!%b) \S )++"
    % (_UNSPACED_SCRIPT_CHARACTER, _UNSPACED_SCRIPT_CHARACTER),
    re.VERBOSE,
)


@dataclass(frozen=True)
class PeriodicRuns:
    """Detects and collapses runs: maximal spans of words that repeat with some minimal period.

    A run must have at least ``min_repeats`` periods and ``min_words`` words. Periods may have any length, runs may
    overlap or nest, and words are compared exactly. Use ``min_repeats=2`` with a large ``min_words`` to find passages
    duplicated back to back. With ``unspaced_scripts``, each character of Chinese, Japanese, Thai and similar scripts
    counts as a word, since repetition in such text would otherwise be tokenized as one long word.

    Each text is searched in full in roughly linear time, with no shuffle. Null and empty texts have no runs and are
    left unchanged. Duplicate rows are preserved, and empty input produces empty output. Other columns, including
    null values, pass through unless an output column has the same name.
    """

    min_repeats: int = 4
    min_words: int = 6
    text_col: str = "text"
    unspaced_scripts: bool = False

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run must have at least two periods")

    def collapse(self, docs: DataFrame) -> DataFrame:
        """Remove the words of each run after its first period, along with their preceding whitespace.

        Adds a ``runs`` column with each run's zero-based ``start``, ``length`` and ``period``, measured in words of
        the original text and sorted by start, then period.
        """
        min_repeats = self.min_repeats
        min_words = self.min_words
        word_pattern = _WORD_OR_CHARACTER if self.unspaced_scripts else _WORD
        tokenize = word_pattern.findall if self.unspaced_scripts else bytes.split
        run_type = pa.struct(dict.fromkeys(Run._fields, pa.int64()))

        def collapse_runs(text: bytes) -> tuple[list[Run], bytes | None]:
            runs = find_runs(tokenize(text), min_repeats, min_words)
            return runs, (
                b"".join(_iter_retained_segments(text, word_pattern, runs))
                if runs
                else None
            )

        @F.arrow_udf(
            "runs array<struct<start: bigint, length: bigint, period: bigint>>, shortened binary"
        )
        def collapse_runs_udf(texts: pa.Array) -> pa.Array:
            result_type = pa.struct(
                {"runs": pa.list_(run_type), "shortened": pa.binary()}
            )
            return pa.array(
                [collapse_runs(text.as_py()) for text in texts], result_type
            )

        text = F.coalesce(
            F.col("found.shortened").cast("string"),
            F.col("row")[self.text_col].cast("string"),
        )
        output_cols = {self.text_col: text, "runs": F.col("found.runs")}
        return unwrap_rows(
            wrap_rows(docs, found=collapse_runs_udf(utf8(self.text_col))), output_cols
        )


def _iter_retained_segments(
    text: bytes, word_pattern: re.Pattern, runs: Sequence[Run]
) -> Iterator[bytes]:
    word_ends = [match.end() for match in word_pattern.finditer(text)]
    segment_start = 0
    for drop_start, drop_end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        yield text[segment_start : word_ends[drop_start - 1]]
        segment_start = max(segment_start, word_ends[drop_end - 1])
    yield text[segment_start:]


def get_most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio, or null if there are none. Ties keep the first."""

    def select_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), select_more_repeated)
