"""Finding credentials in texts: by fixed patterns, and by how new a string is to a compressor.

Names and words are made of parts that occur elsewhere, so Zstandard, primed with the corpus's common identifiers and
the text around them, stores them in few bytes. A key has no such parts, and costs as much as its own characters in a
random order. Such a string is reported where the text before it speaks of a credential.
"""

import random
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.frames import wrap_rows, unwrap_rows
from tonewatch.llm.words import text_or_empty, utf8
from tonewatch.sources.scratch import staged


class Pattern(NamedTuple):
    """The ``group`` of each leftmost, non-overlapping match is a secret if it has ``min_chars`` characters."""

    kind: str
    regex: str
    min_chars: int
    group: int = 0


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}", 20),
    Pattern("hex", "[0-9a-f]{24,}", 24),
)
NOVEL = "novel"

# The words that announce a credential. They count as whole parts of a name, as in stripeKey or DB_PASS.
SECRET_KEYWORDS = (
    "apikey",
    "auth",
    "authorization",
    "bearer",
    "credential",
    "credentials",
    "key",
    "keys",
    "pass",
    "passphrase",
    "passwd",
    "password",
    "pwd",
    "secret",
    "secrets",
    "sig",
    "signature",
    "token",
    "tokens",
)
# The words that are often written together with a cue word, as in secretkey or PGPASSWORD.
SECRET_KEYWORD_PREFIXES = (
    "access",
    "admin",
    "api",
    "app",
    "auth",
    "client",
    "db",
    "license",
    "master",
    "pg",
    "priv",
    "private",
    "refresh",
    "root",
    "secret",
    "session",
    "signing",
    "user",
)

_NAME_PART = "[A-Z]?[a-z]+|[A-Z]+(?![a-z])"
_NAME_PART_OR_SYMBOL = re.compile(rf"{_NAME_PART}|[^\sA-Za-z_./-]+")
_ONE_WORD = re.compile(rf"\W*+(?:{_NAME_PART})\W*+")
# A dot belongs to a string only inside it, equals signs only as padding at its end, and an escape not at all.
_STRING = (
    r"""(?!(?<=\\)[nrt])[\w+/~!#$%^*-]++(?:\.[\w+/~!#$%^*-]++)*+(?:=++(?!["']?\w))?"""
)
_HOST_OR_STRING = re.compile(rf"(?P<host>://[\w.-]++(?!@))|{_STRING}", re.ASCII)
# What may follow a cue word: the rest of its name, and a quoted value with any signs in it or a value on the next line.
_NAME_END = r"""\w{0,24}+["']?+\]?+"""
_QUOTED_VALUE = re.compile(
    rf"""{_NAME_END} *+(?:=>|:=|[:=]) *+(["'])(?P<value>(?!\w++://)[!#-&(-\[\]-~]++)\1"""
)
_NEXT_LINE = re.compile(
    rf"""{_NAME_END}(?: *+[:=>][ (\[|>\\"'-]*+\r?\n[\s"'-]*+|,?\r?\n\s*+["']?[Vv]alue["']? *+[:=] *+["']?)"""
)
# The password in a URL and the body of a private key need no cue word.
_URL_PASSWORD = re.compile(r"://[^\s:/@]*+:([^\s/@]++)@")
_KEY_SEPARATOR = r"""(?:[\s"',]|\\[nr])++"""
_KEY_BODY = re.compile(
    rf"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:{_KEY_SEPARATOR}[A-Z][\w-]*+: (?:(?!-----)[^\n\\])*+)*+"
    rf"((?:{_KEY_SEPARATOR}[A-Za-z0-9+/=]++)++)"
)
_SHUFFLES = 3
# Zstandard stores a very short input as it is, which makes any string look new. Short surroundings are filled up.
_FILLER = " ".join(SECRET_KEYWORDS + SECRET_KEYWORD_PREFIXES).encode()
# An automaton holds only this much of a string, as a very long one would overflow the stack.
_PREFIX_CHARS = 256


def common_identifiers(
    docs: DataFrame, size: int = 16_384, min_docs: int = 3, text_col: str = "text"
) -> list[str]:
    """The ``size`` words and parts of names that the most documents have, in lower case, the most common first.

    All texts are counted, whole, and each task sums its own before the shuffle. Ties go by the alphabet. A part must
    be in ``min_docs`` documents and have 3 to 24 letters. A null text has none.
    """
    name_parts = re.compile(_NAME_PART.encode()).findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch[0]:
                counts.update(set(map(bytes.lower, name_parts(text.as_py()))))
            columns = pa.array(counts, pa.string()), pa.array(
                counts.values(), pa.int64()
            )
            yield pa.record_batch(list(columns), names=["part", "n_docs"])

    counted = docs.select(utf8(text_col)).mapInArrow(
        count, "part string, n_docs bigint"
    )
    totals = (
        counted.filter(F.length("part").between(3, 24))
        .groupBy("part")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    # Taken directly, the best of every partition would all be sent here to be merged.
    with staged(
        totals.filter(F.col("n_docs") >= min_docs)
        .orderBy(F.desc("n_docs"), "part")
        .limit(size)
    ) as common:
        return [
            row.part
            for row in sorted(common.collect(), key=lambda row: (-row.n_docs, row.part))
        ]


def _normalize_identifiers(text: str) -> bytes:
    """The text as lower-case parts between spaces, so that userName, USER_NAME and 'user name' compress alike."""
    return " ".join(["", *_NAME_PART_OR_SYMBOL.findall(text), ""]).lower().encode()


class NoveltyScorer:
    """A compressor that knows some identifiers, the most common of which come first."""

    def __init__(self, identifiers: Sequence[str]):
        # Matches near the end of a dictionary have the shortest offsets.
        content = " ".join(reversed(identifiers)).encode().rjust(8)
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        settings = zstandard.ZstdCompressionParameters.from_level(
            19, source_size=1024, dict_size=len(content), write_content_size=False
        )
        dictionary.precompute_compress(compression_params=settings)
        self._compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=settings
        ).compress

    def measure(self, candidate: str, surroundings: str) -> tuple[int, float]:
        """The bytes that a string adds to its surroundings, and their share of what its shuffled characters add."""
        context = _normalize_identifiers(surroundings)
        draw = random.Random(0)
        known = _FILLER[len(context) :] + context
        shuffled = (
            "".join(draw.sample(candidate, len(candidate))) for _ in range(_SHUFFLES)
        )
        without = len(self._compress(known))
        endings = map(_normalize_identifiers, (candidate, *shuffled))
        added, *controls = (
            len(self._compress(known + ending)) - without for ending in endings
        )
        return added, added / max(fmean(controls), 1)


@dataclass(frozen=True)
class SecretScanner:
    """Reports the matches of ``patterns``, and as ``novel`` the other incompressible strings in a sensitive place.

    That is up to ``cue_reach`` characters after one of the ``cue_words`` on its line, a value that is given to such a
    name on the next line, the password of a URL, or the body of a private key. A quoted value or a URL's password is
    tried whole, whatever signs it holds, and only then in parts.

    A candidate has ``min_chars`` characters, and is measured against ``context_chars`` on each side, less its own
    copies. It is incompressible if it adds ``min_bytes`` bytes, ``min_bits`` bits a character, and ``min_novelty`` of
    what it adds when shuffled. A single word in one case is taken for a word.

    Texts of any length are searched whole, and nothing is shuffled. A null or empty text has no secrets. Repeated
    rows stay repeated, and no rows give no rows. Other columns, null or not, pass through unless a result has their
    name.
    """

    patterns: Sequence[Pattern] = PATTERNS
    cue_words: Sequence[str] = SECRET_KEYWORDS
    cue_reach: int = 40
    context_chars: int = 512
    min_chars: int = 12
    min_bytes: int = 8
    min_bits: float = 3.0
    min_novelty: float = 0.85
    text_col: str = "text"

    def scan(
        self, docs: DataFrame, identifiers: Sequence[str], whole_matches: bool = False
    ) -> DataFrame:
        """Add ``secrets``: each one's ``kind``, ``start`` and exclusive ``end`` in code points, and ``novelty``.

        They are ordered by start, and at a tie as the patterns are; those of different patterns may overlap. The
        novelty is null where a pattern decided. ``identifiers`` is as ``common_identifiers`` gives it. With
        ``whole_matches`` a pattern's span is all that it matched, such as a name with its value, and not its group.
        """
        span = pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int64(),
                "end": pa.int64(),
                "novelty": pa.float64(),
            }
        )

        @F.arrow_udf(
            "array<struct<kind: string, start: bigint, end: bigint, novelty: double>>"
        )
        def secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            meter = NoveltyScorer(identifiers)
            for texts in batches:
                yield pa.array(
                    [self._spans(text.as_py(), meter, whole_matches) for text in texts],
                    pa.list_(span),
                )

        return unwrap_rows(
            wrap_rows(docs, secrets=secrets(text_or_empty(self.text_col))),
            {"secrets": F.col("secrets")},
        )

    def redact(
        self,
        docs: DataFrame,
        identifiers: Sequence[str],
        marker: str = "<secret>",
        with_copies: bool = False,
    ) -> DataFrame:
        """Put the ``marker`` in the place of what ``scan`` finds, and count those places in ``n_redacted``.

        ``with_copies`` also clears an incompressible secret wherever else its text has it, cue word or not. Secrets
        that overlap or touch become one marker. A null text stays null.
        """
        result = pa.struct({"text": pa.string(), "count": pa.int64()})

        def redacted(text: str, meter: NoveltyScorer) -> tuple[str | None, int]:
            kept = list(
                _text_outside_spans(
                    text, self._places_to_clear(text, meter, with_copies)
                )
            )
            return marker.join(kept) if len(kept) > 1 else None, len(kept) - 1

        @F.arrow_udf("text string, count bigint")
        def cleared(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            meter = NoveltyScorer(identifiers)
            for texts in batches:
                yield pa.array(
                    [redacted(text.as_py(), meter) for text in texts], result
                )

        text = F.coalesce("cleared.text", F.col("row")[self.text_col].cast("string"))
        results = {self.text_col: text, "n_redacted": F.col("cleared.count")}
        return unwrap_rows(
            wrap_rows(docs, cleared=cleared(text_or_empty(self.text_col))), results
        )

    def _spans(
        self, text: str, meter: NoveltyScorer, whole_matches: bool = False
    ) -> list[tuple]:
        matches = [
            (pattern.kind, match.span(), match.span(pattern.group))
            for pattern in self.patterns
            for match in re.finditer(pattern.regex, text, re.ASCII)
            if len(match[pattern.group]) >= pattern.min_chars
        ]
        spans = [
            (kind, *(whole if whole_matches else secret), None)
            for kind, whole, secret in matches
        ]
        matched = {secret for *_, secret in matches}
        reported_to = 0
        for start, end in self._candidates(text):
            if (start, end) not in matched and end > reported_to:
                if (novelty := self._novelty(text, start, end, meter)) is not None:
                    spans.append((NOVEL, start, end, novelty))
                    reported_to = end
        return sorted(spans, key=lambda span: span[1])

    def _novelty(
        self, text: str, start: int, end: int, meter: NoveltyScorer
    ) -> float | None:
        """The novelty of an incompressible stretch of the text; None for any other."""
        candidate = text[start:end]
        reach = self.context_chars
        around = f"{text[max(0, start - reach) : start]} {text[end : end + reach]}"
        n_bytes, novelty = meter.measure(
            candidate, _remove_candidate_copies(around, candidate)
        )
        is_costly = n_bytes >= max(self.min_bytes, self.min_bits * len(candidate) / 8)
        return novelty if is_costly and novelty >= self.min_novelty else None

    def _places_to_clear(
        self, text: str, meter: NoveltyScorer, with_copies: bool
    ) -> list[tuple[int, int]]:
        places = {(start, end) for _, start, end, _ in self._spans(text, meter)}
        if with_copies:
            keys = (
                span
                for span in places
                if self._could_be_key(text, *span) and self._novelty(text, *span, meter)
            )
            places |= set(
                _find_occurrences(text, {text[start:end] for start, end in keys})
            )
        return sorted(places)

    def _could_be_key(self, text: str, start: int, end: int) -> bool:
        return end - start >= self.min_chars and not _ONE_WORD.fullmatch(
            text, start, end
        )

    def _candidates(self, text: str) -> list[tuple[int, int]]:
        """The long values and strings that start in a sensitive place, from left to right and the longer first."""
        cues = list(self._cue_ends(text))
        passwords = [url.span(1) for url in _URL_PASSWORD.finditer(text)]
        places = [
            *passwords,
            *(key.span(1) for key in _KEY_BODY.finditer(text)),
            *(
                (cue, cue + len(text[cue : cue + self.cue_reach].partition("\n")[0]))
                for cue in cues
            ),
            *(
                (opening.end(), opening.end())
                for cue in cues
                if (opening := _NEXT_LINE.match(text, cue))
            ),
        ]
        quoted = (
            value.span("value")
            for cue in cues
            if (value := _QUOTED_VALUE.match(text, cue))
        )
        found = sorted(
            {*passwords, *quoted, *_find_string_spans(text, places)},
            key=lambda span: (span[0], -span[1]),
        )
        return [span for span in found if self._could_be_key(text, *span)]

    def _cue_ends(self, text: str) -> Iterator[int]:
        lowered = text.encode().lower().decode()
        for word in filter(lowered.__contains__, self.cue_words):
            for cue in re.finditer(re.escape(word), lowered):
                begins_part = _is_boundary(text, cue.start()) or lowered.endswith(
                    SECRET_KEYWORD_PREFIXES, 0, cue.start()
                )
                if begins_part and _is_boundary(text, cue.end()):
                    yield cue.end()


def _find_string_spans(
    text: str, places: Sequence[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """The strings that start in one of the places, each a first and a last position. A URL's host is none."""
    ahead = sorted(places, reverse=True)
    for string in _HOST_OR_STRING.finditer(text):
        while ahead and ahead[-1][1] < string.start():
            ahead.pop()
        if not ahead:
            return
        if ahead[-1][0] <= string.start() and not string["host"]:
            yield string.span()


def _find_occurrences(text: str, strings: set[str]) -> Iterator[tuple[int, int]]:
    """Every place where the text has one of the strings. One pass finds their starts, and the rest is compared."""
    if not strings:
        return
    starts = ahocorasick.Automaton()
    for string in strings:
        head = string[:_PREFIX_CHARS]
        _, lengths = entry = starts.get(head, (len(head), set()))
        lengths.add(len(string))
        starts.add_word(head, entry)
    starts.make_automaton()
    for last, (n_matched, lengths) in starts.iter(text):
        start = last + 1 - n_matched
        yield from (
            (start, start + length)
            for length in lengths
            if text[start : start + length] in strings
        )


def _text_outside_spans(text: str, spans: Sequence[tuple[int, int]]) -> Iterator[str]:
    """The text before, between and after the stretches that the spans cover. They are ordered by start."""
    covered_to = None
    for start, end in spans:
        if covered_to is None or start > covered_to:
            yield text[covered_to:start]
        covered_to = max(covered_to or 0, end)
    yield text[covered_to:]


def _is_boundary(text: str, at: int) -> bool:
    """Whether one part of a name can end here and another begin."""
    before = text[max(at - 1, 0) : at]
    after = text[at : at + 2]
    if not (before.isalpha() and after[:1].isalpha()):
        return True
    return after[0].isupper() and (before.islower() or after[1:].islower())


def _remove_candidate_copies(around: str, candidate: str) -> str:
    """A key that is written twice is no less of one. The first and last word go too, as they may be cut from a copy."""
    return " ".join(around.replace(candidate, " ").split()[1:-1])
