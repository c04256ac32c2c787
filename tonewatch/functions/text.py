"""Name normalization and character n-gram extraction."""

import sys
import unicodedata
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII separator controls, excluding the plain space. Java's \s misses most of them.
NONSTANDARD_WHITESPACE = r"[\t-\r\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
PUNCTUATION = r"""["'(),*$%+=#;:@]"""

# Any character except ASCII letters and digits and the accented Latin, Cyrillic, Arabic and Han blocks.
SYMBOL = (
    r"[^a-zA-Z0-9\x{00c0}-\x{017f}\x{0400}-\x{04ff}\x{0600}-\x{06ff}\x{4e00}-\x{9fff}]"
)

# Name cleanup rules as (pattern, replacement) pairs. Each rule applies to the output of the previous one.
# The lookbehinds prevent a long run of spaces or hyphens from being rescanned from each of its characters.
CLEANUP_RULES = (
    (f"[{PUNCTUATION}{NONSTANDARD_WHITESPACE}]", " "),
    (r" \. ", " "),  # standalone dot
    (r" (?<!  ) *+- *|- +", " "),  # hyphen next to a space
    (r"^-+ *|(?: (?<!  ) *+-|-(?<!--))-*+\z", " "),  # leading or trailing hyphens
    (rf" {SYMBOL}(?<!   ) *+\z", ""),  # standalone trailing symbol
    (rf"^{SYMBOL} +", ""),  # standalone leading symbol
    (r"([ .])\1+", "$1"),  # repeated spaces or dots
)

# Characters with a special meaning in a regular expression.
METACHARACTERS = r"[.^$|?*+(){}\[\]\\]"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


@cache
def _build_combining_mark_pattern() -> str:
    """Build a regex for characters with a non-zero combining class; \\p{M} would also match Indic vowel signs."""
    marks = [
        code_point
        for code_point in range(sys.maxunicode + 1)
        if unicodedata.combining(chr(code_point))
    ]
    runs = [
        [mark for _, mark in run]
        for _, run in groupby(enumerate(marks), lambda pair: pair[1] - pair[0])
    ]
    ranges = "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs)
    # The lookahead skips the long list of ranges for ASCII characters and letters.
    return rf"(?![\x00-\x7f\p{{L}}])[{ranges}]"


def fold(text: Column) -> Column:
    """Apply NFKD normalization to non-null text and strip combining marks.

    Spark has no Unicode normalization function, so this calls its bundled ICU library to stay in the JVM.
    """
    decomposed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(True)
    )
    return F.regexp_replace(decomposed, _build_combining_mark_pattern(), "")


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and strip punctuation, standalone symbols, extra whitespace and accents. Null becomes ''.

    This is not idempotent: Unicode folding runs last and can reintroduce uppercase letters (the trademark sign
    becomes 'TM').
    """
    text = null_to_empty(name)
    for pattern, replacement in CLEANUP_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    return fold(F.lower(F.trim(text)))


def escape(text: Column) -> Column:
    """Escape each regex metacharacter with a backslash."""
    return F.regexp_replace(text, METACHARACTERS, r"\\$0")


def strip_non_alphanumeric(text: Column | str) -> Column:
    """Remove all characters except letters and decimal digits."""
    return F.regexp_replace(text, r"[^\p{L}\p{Nd}]+", "")


def to_padded_words(text: Column | str) -> Column:
    """Return the lowercased words, separated and padded by single spaces, or one space if there are no words."""
    return F.regexp_replace(
        F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{M}]+", " "
    )


def grams(text: Column | str, width: int) -> Column:
    """Extract all overlapping n-grams of ``width`` code points in a single pass."""
    return F.regexp_extract_all(text, F.lit(rf"(?s)(?=(.{{{width}}}))."), 1)


def fingerprint(text: Column | str) -> Column:
    """Return the 16-byte MD5 digest of the text, for use as a compact shuffle key."""
    return F.unhex(F.md5(text))
