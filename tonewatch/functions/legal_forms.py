"""Remove legal forms such as 'ltd' or 's.a. de c.v.' from company names."""

import re
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewatch.functions.text import NONSTANDARD_WHITESPACE, normalize_name

REMOVAL_PASSES = 3

# Dots and spaces in a legal form may be missing or repeated.
_SEPARATOR_PATTERNS = {".": r"\.*", " ": " *"}


def _build_alternation(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(dict.fromkeys(patterns))})"


def _build_spelling_pattern(spelling: str) -> str:
    return "".join(
        _SEPARATOR_PATTERNS.get(character) or re.escape(character)
        for character in spelling
    )


def build_legal_form_pattern(spellings: Sequence[str]) -> str:
    """Build a regex matching one legal form and the space on either side, trying longer spellings first.

    Spellings with different first letters cannot match at the same position, so they are grouped by first
    letter. Each word is then compared with a few alternatives instead of the whole list.
    """
    longest_first = sorted(spellings, key=lambda spelling: -len(spelling))
    branches = []
    for optional_prefix, group in groupby(
        longest_first, lambda spelling: spelling[:1] in ("", *_SEPARATOR_PATTERNS)
    ):
        if optional_prefix:
            branches += map(_build_spelling_pattern, group)
            continue
        suffixes: dict[str, list[str]] = {}
        for spelling in group:
            suffixes.setdefault(spelling[0], []).append(
                _build_spelling_pattern(spelling[1:])
            )
        branches += (
            re.escape(letter) + _build_alternation(patterns)
            for letter, patterns in suffixes.items()
        )
    return rf"(?:^| ){_build_alternation(branches or ['(?!)'])}(?: |\z)"


def without_forms(
    name: Column | str, spellings: Sequence[str], passes: int = REMOVAL_PASSES
) -> Column:
    """Remove legal forms from a name and normalize the result.

    A match consumes the surrounding spaces, so each pass removes only every other form in a consecutive run.
    """
    text = F.regexp_replace(name, NONSTANDARD_WHITESPACE, " ")
    pattern = build_legal_form_pattern(spellings)
    for _ in range(passes):
        text = F.trim(F.regexp_replace(text, pattern, " "))
    return normalize_name(text)
