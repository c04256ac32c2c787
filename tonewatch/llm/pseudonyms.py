"""Format-preserving pseudonymization of PII in text, using native Spark expressions only (no Python UDFs).

Each format parses a valid value into a mixed-radix vector of digits, such as the four octets of an IP address.
A keyed Feistel network permutes the set of such vectors, and the result is written in the value's original format
with its check digits recomputed. As a result, pseudonyms remain valid, equal values get equal pseudonyms in every
document regardless of punctuation or case, distinct values never collide, and the mapping is reversible with the key.

The network follows the FFX design with SHA-256 as its round function. It is not a certified cipher, and equal
values intentionally remain linkable: the result is pseudonymous, not anonymous.
"""

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.frames import wrap_rows, let, unwrap_rows

FEISTEL_STEPS = 10
# Every date format covers over a quarter of all days, so the chance that cycle walking needs more steps is under 1e-16.
CYCLE_WALK_STEPS = 128

# Each character is replaced within its alphabet. Upper and lower case are aligned, so the mapping is case-insensitive.
# These are the code points of ASCII, Latin-1, extended Latin, Greek, Cyrillic, Armenian and Vietnamese letters.
_CASED_RANGES = (
    (0x61, 0x7A),
    (0xE0, 0xFF),
    (0x100, 0x24F),
    (0x3AC, 0x3CE),
    (0x430, 0x45F),
    (0x561, 0x586),
    (0x1EA0, 0x1EF9),
)
_LOWERCASE_ALPHABETS = [
    "".join(
        letter
        for letter in map(chr, range(first, last + 1))
        if letter.upper() != letter == letter.upper().lower()
    )
    for first, last in _CASED_RANGES
]
ALPHABETS = (
    string.digits,
    *(
        alphabet
        for letters in _LOWERCASE_ALPHABETS
        for alphabet in (letters, letters.upper())
    ),
)
# Any other letter, mark or digit is replaced within its Unicode category and its block of this many code points.
UNICODE_BLOCK_SIZE = 128
_UNICODE_CATEGORIES = r"\p{L}", r"\p{M}", r"\p{Nd}"
_SYMBOLS = "".join(_UNICODE_CATEGORIES)

# The 73,049 days from 1900 to 2099, encoded as two mixed-radix digits.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_UP_TO_12 = r"(?:0\d|1[0-2])"
_OVER_12 = r"(?:1[3-9]|[23]\d)"
# Maps each Spark datetime format to a regex for the strings it parses. The regexes are mutually exclusive.
DATE_FORMATS = {
    "yyyy-MM-dd": rf"{_YEAR}-\d\d-\d\d",
    "yyyy/MM/dd": rf"{_YEAR}/\d\d/\d\d",
    "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR}",
    "d.M.yyyy": rf"(?:[1-9]\.[1-9]\d?|[1-3]\d\.[1-9])\.{_YEAR}",
    "dd-MM-yyyy": rf"\d\d-{_UP_TO_12}-{_YEAR}",
    "MM-dd-yyyy": rf"\d\d-{_OVER_12}-{_YEAR}",
    "MM/dd/yyyy": rf"{_UP_TO_12}/\d\d/{_YEAR}",
    "M/d/yyyy": rf"(?:[1-9]/[1-9]\d?|1[0-2]/[1-9])/{_YEAR}",
    "dd/MM/yyyy": rf"{_OVER_12}/\d\d/{_YEAR}",
    "d/M/yyyy": rf"{_OVER_12}/[1-9]/{_YEAR}",
    "d MMMM yyyy": rf"[1-9]\d? {_MONTH} {_YEAR}",
    "d MMM yyyy": rf"[1-9]\d? {_SHORT_MONTH} {_YEAR}",
    "MMMM d, yyyy": rf"{_MONTH} [1-9]\d?, {_YEAR}",
    "MMM d, yyyy": rf"{_SHORT_MONTH} [1-9]\d?, {_YEAR}",
    "dd MMMM yyyy": rf"0\d {_MONTH} {_YEAR}",
    "dd MMM yyyy": rf"0\d {_SHORT_MONTH} {_YEAR}",
    "MMMM dd, yyyy": rf"{_MONTH} 0\d, {_YEAR}",
    "MMM dd, yyyy": rf"{_SHORT_MONTH} 0\d, {_YEAR}",
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# One- and two-digit calling codes are listed explicitly; all others have three digits.
_CALLING_CODE = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)
_TRUNK_PREFIX = r"(?: ?\(\d\))?+"
# Calling codes grouped by maximum national number length.
NATIONAL_LENGTHS = {
    8: "45 47 65 216 356 357 370 371 852 853 965 974",
    9: "27 31 32 33 34 36 40 41 46 48 51 56 61 66 94 212 254 351 353 380 420 421 886 966 971 972",
    10: "1 7 20 30 39 44 52 57 58 60 63 64 81 82 84 90 91 92 98 234 880",
    11: "49 54 55 86",
}
# Country codes grouped by IBAN length (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# A keyed permutation: (digits, radices) -> permuted digits.
PermuteFunction = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class PiiFormat:
    """Detection and replacement rules for one type of PII.

    ``pattern`` must have no capturing groups. ``rewrite`` returns the replacement for a match, or null if it is invalid.
    """

    kind: str
    pattern: str
    rewrite: Callable[[Column, PermuteFunction], Column]


def feistel(digits: Column, radices: Column, key: str, inverse: bool = False) -> Column:
    """Apply a Feistel network to an array of digits. Each round adds a keyed hash of one half to the other half."""
    midpoint = F.floor(F.size(radices) / 2)

    def apply_round(state: Column, round_index: Column) -> Column:
        def is_in_active_half(index: Column) -> Column:
            return (index < midpoint) == (round_index % 2 == 0)

        def shift_digits(round_hash: Column) -> Column:
            def shift_digit(digit: Column, index: Column) -> Column:
                offset = F.pmod(F.xxhash64(round_hash, index), radices[index])
                shifted = F.pmod(
                    digit - offset if inverse else digit + offset, radices[index]
                )
                return F.when(is_in_active_half(index), shifted).otherwise(digit)

            return F.transform(state, shift_digit)

        other_half = F.filter(state, lambda _, index: ~is_in_active_half(index))
        message = F.concat_ws(
            "|",
            F.lit(key),
            *(part.cast("string") for part in (round_index, radices, other_half)),
        )
        return let(F.sha2(message, 256), shift_digits)

    rounds = F.sequence(F.lit(0), F.lit(FEISTEL_STEPS - 1))
    return F.aggregate(
        F.reverse(rounds) if inverse else rounds,
        digits.cast("array<bigint>"),
        apply_round,
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(f"^(?:{pattern})$")


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda prefix, replacement: F.concat_ws("", prefix, replacement),
    )
    return F.array_join(segments, "")


def _get_block_alphabet(symbol: Column) -> Column:
    """Return the characters in the same block and Unicode category as ``symbol``, excluding those in ``ALPHABETS``."""
    block_start = F.ascii(symbol) - F.ascii(symbol) % UNICODE_BLOCK_SIZE
    hex_code_points = F.transform(
        F.sequence(block_start, block_start + UNICODE_BLOCK_SIZE - 1),
        lambda code_point: F.lpad(F.hex(code_point), 8, "0"),
    )
    block = F.decode(F.unhex(F.array_join(hex_code_points, "")), "UTF-32")
    category = F.filter(
        F.lit(list(_UNICODE_CATEGORIES)), lambda pattern: F.regexp_like(symbol, pattern)
    )[0]
    return F.array_join(
        F.regexp_extract_all(F.translate(block, "".join(ALPHABETS), ""), category, 0),
        "",
    )


def _permute_alphanumerics(value: Column, permute: PermuteFunction) -> Column:
    """Permute the letters and digits of any script as one vector, leaving all other characters unchanged."""

    def get_alphabet(symbol: Column) -> Column:
        matching_alphabets = F.filter(
            F.lit(list(ALPHABETS)), lambda alphabet: F.contains(alphabet, symbol)
        )
        return F.coalesce(F.get(matching_alphabets, 0), _get_block_alphabet(symbol))

    def permute_symbols(alphabets: Column) -> Column:
        digits = F.zip_with(
            alphabets,
            symbols,
            lambda alphabet, symbol: F.position(symbol, alphabet) - 1,
        )
        permuted = let(
            F.transform(alphabets, lambda alphabet: F.length(alphabet)),
            lambda radices: permute(digits, radices),
        )
        return F.zip_with(
            alphabets,
            permuted,
            lambda alphabet, digit: F.substr(alphabet, digit + 1, F.lit(1)),
        )

    symbols = _extract_matches(value, f"[{_SYMBOLS}]")
    return _replace_matches(
        value, f"[{_SYMBOLS}]", let(F.transform(symbols, get_alphabet), permute_symbols)
    )


def _rewrite_email(value: Column, permute: PermuteFunction) -> Column:
    tld_pattern = r"\.[^.]+$"
    return F.concat(
        let(
            F.regexp_replace(value, tld_pattern, ""),
            _make_alphanumeric_permuter(permute),
        ),
        F.regexp_extract(value, tld_pattern, 0),
    )


def _rewrite_phone(value: Column, permute: PermuteFunction) -> Column:
    prefix_pattern = _CALLING_CODE + _TRUNK_PREFIX
    return F.concat(
        F.regexp_extract(value, prefix_pattern, 0),
        let(
            F.regexp_replace(value, prefix_pattern, ""),
            _make_alphanumeric_permuter(permute),
        ),
    )


def _make_alphanumeric_permuter(permute: PermuteFunction) -> Callable[[Column], Column]:
    return lambda value: _permute_alphanumerics(value, permute)


def _luhn_remainder(number: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(F.reverse(_extract_matches(number, r"\d")), apply_weight)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


def _rewrite_card(value: Column, permute: PermuteFunction) -> Column:
    """Rewrite a card number, preserving the first digit (the industry identifier), or the first two if it starts with 2.

    In each four-digit block, counted from the right, the last digit is adjusted to preserve the block's contribution
    to the Luhn checksum. In a sequence of four-digit numbers, the same blocks therefore form a valid card before and
    after rewriting, which lets ``depseudonymize`` find it.
    """
    permutable_digit_pattern = r"(?<!^)(?<!^2)\d(?!(?:(?:\D?\d){4})*$)"
    block_pattern = r"\d{1,4}(?=(?:\d{4})*$)"

    def split_blocks(number: Column) -> Column:
        return _extract_matches(F.regexp_replace(number, r"\D", ""), block_pattern)

    def adjust_check_digit(old_block: Column, new_block: Column) -> Column:
        check_digit = F.pmod(
            F.right(new_block, F.lit(1)).cast("int")
            + _luhn_remainder(old_block)
            - _luhn_remainder(new_block),
            F.lit(10),
        )
        return F.concat(
            F.left(new_block, F.length(new_block) - 1), check_digit.cast("string")
        )

    def permute_digits(digits: Column) -> Column:
        return permute(digits, F.array_repeat(F.lit(10), F.size(digits))).cast(
            "array<string>"
        )

    permuted = _replace_matches(
        value,
        permutable_digit_pattern,
        let(_extract_matches(value, permutable_digit_pattern), permute_digits),
    )
    digits = _extract_matches(
        F.array_join(
            F.zip_with(split_blocks(value), split_blocks(permuted), adjust_check_digit),
            "",
        ),
        r"\d",
    )
    return F.when(_luhn_remainder(value) == 0, _replace_matches(value, r"\d", digits))


def _mod_97(code: Column) -> Column:
    """Return an alphanumeric code modulo 97, with the letters A to Z expanded to 10 to 35."""
    values = F.transform(
        _extract_matches(code, r"\w"), lambda symbol: F.conv(symbol, 36, 10).cast("int")
    )
    return F.aggregate(
        values,
        F.lit(0),
        lambda remainder, value: (
            remainder * F.when(value > 9, 100).otherwise(10) + value
        )
        % 97,
    )


def _rewrite_iban(value: Column, permute: PermuteFunction) -> Column:
    country = F.left(value, F.lit(2))
    account = F.substr(value, F.lit(5))

    def build_iban(bban: Column) -> Column:
        check_digits = 98 - _mod_97(F.concat(bban, country, F.lit("00")))
        return F.concat(country, F.format_string("%02d", check_digits), bban)

    return F.when(
        build_iban(account) == value,
        let(let(account, _make_alphanumeric_permuter(permute)), build_iban),
    )


def _rewrite_ip_address(value: Column, permute: PermuteFunction) -> Column:
    return F.array_join(
        permute(F.split(value, r"\."), F.lit([256] * 4)).cast("array<string>"), "."
    )


def _rewrite_ssn(value: Column, permute: PermuteFunction) -> Column:
    """Rewrite an SSN, avoiding all-zero fields and the invalid area numbers 666 and 900 to 999."""

    def format_ssn(digits: Column) -> Column:
        new_area = digits[0] + F.when(digits[0] < 665, 1).otherwise(2)
        return F.format_string("%03d-%02d-%04d", new_area, digits[1] + 1, digits[2] + 1)

    area, group, serial = (F.split(value, "-")[index].cast("int") for index in range(3))
    digits = F.array(area - F.when(area < 666, 1).otherwise(2), group - 1, serial - 1)
    return let(permute(digits, F.lit([898, 99, 9999])), format_ssn)


def _detect_date_format(text: Column) -> Column:
    return F.coalesce(
        *(
            F.when(_is_full_match(text, pattern), date_format)
            for date_format, pattern in DATE_FORMATS.items()
        )
    )


def _rewrite_date(value: Column, permute: PermuteFunction) -> Column:
    """Rewrite a valid date from 1900 to 2099 as a date in the same range and format.

    Some formats are unambiguous only for certain dates: 25/12/1990 is day-first, but 05/12/1990 is parsed as
    month-first. The date is therefore permuted repeatedly until its detected format matches the original (cycle
    walking; Black and Rogaway, 2002). Such a date gets a consistent pseudonym within its format, but across formats
    only if one step was enough.
    """
    epoch, (high_radix, low_radix) = F.lit(_FIRST_DAY), _DAY_RADICES

    def cycle_walk(date_format: Column) -> Column:
        def build_state(digits: Column) -> Column:
            day_offset = (digits[0] * low_radix + digits[1]).cast("int")
            formatted = F.call_function(
                "date_format", F.date_add(epoch, day_offset), date_format
            )
            valid_text = let(
                formatted,
                lambda text: F.when(_detect_date_format(text) == date_format, text),
            )
            return F.struct(day_offset.alias("day"), valid_text.alias("text"))

        def apply_step(state: Column, _: Column) -> Column:
            permuted = permute(
                F.array(F.floor(state["day"] / low_radix), state["day"] % low_radix),
                F.lit([high_radix, low_radix]),
            )
            return F.when(
                state["day"].isNotNull() & state["text"].isNull(),
                let(permuted, build_state),
            ).otherwise(state)

        day_offset = F.datediff(
            F.call_function("try_to_date", value, date_format), epoch
        )
        initial_state = F.struct(
            day_offset.alias("day"), F.lit(None).cast("string").alias("text")
        )
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(CYCLE_WALK_STEPS)), initial_state, apply_step
        )["text"]

    return let(_detect_date_format(value), cycle_walk)


def _build_standalone_pattern(prefix_pattern: str, *patterns: str) -> str:
    """Build a regex that matches any of ``patterns`` unless it is part of a longer word or dotted number.

    A date may still be followed by a time. ``prefix_pattern`` is a lookahead for how the patterns can start, which
    avoids trying each of them at every word.
    """
    return rf"(?={prefix_pattern})(?<![A-Za-z0-9])(?<!\d\.)(?:{'|'.join(patterns)})(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))"


def _build_alternation(codes: str) -> str:
    return f"(?:{'|'.join(codes.split())})"


# An email match starts only at the beginning of a run of local-part characters and never backtracks, so the search is linear.
_LOCAL = f"[{_SYMBOLS}._%+-]"
_LABEL = f"[{_SYMBOLS}-]"
_ENDING = r"\p{L}[\p{L}\p{M}]++"
_EMAIL = rf"(?<!{_LOCAL}){_LOCAL}++@(?:{_LABEL}++\.(?={_LABEL}++\.{_LABEL}|{_ENDING}))++{_ENDING}"
_IBANS = [
    rf"{_build_alternation(countries)}\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
] + [r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"]
_CARDS = (
    r"\d{13,19}",
    r"(?![01]|2[01])\d{4}(?:(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
)
# An international number ends with the digit group that reaches its country's national number length.
_PHONES = [
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
    *(
        rf"\+{_build_alternation(codes)}{_TRUNK_PREFIX}(?:[ ()-]{{0,2}}\d){{{n},13}}?"
        for n, codes in NATIONAL_LENGTHS.items()
    ),
    r"\+[1-9](?:[ ()-]{0,2}\d){7,14}",
]

PII_FORMATS = (
    PiiFormat("email", _EMAIL, _rewrite_email),
    PiiFormat("iban", _build_standalone_pattern(r"[A-Z]{2}\d", *_IBANS), _rewrite_iban),
    PiiFormat("card", _build_standalone_pattern(r"\d", *_CARDS), _rewrite_card),
    PiiFormat(
        "ip",
        _build_standalone_pattern(r"\d", rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        _rewrite_ip_address,
    ),
    PiiFormat(
        "ssn",
        _build_standalone_pattern(
            r"\d", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
        ),
        _rewrite_ssn,
    ),
    PiiFormat("phone", _build_standalone_pattern(r"[\d+(]", *_PHONES), _rewrite_phone),
    PiiFormat(
        "date",
        _build_standalone_pattern(r"[A-Z\d]", *DATE_FORMATS.values()),
        _rewrite_date,
    ),
)


def pseudonymize(
    docs: DataFrame,
    key: str,
    text_col: str = "text",
    formats: Sequence[PiiFormat] = PII_FORMATS,
) -> DataFrame:
    """Replace every valid PII value in ``text_col`` with its pseudonym and count the changes in ``n_pseudonyms``.

    Overlapping candidates are resolved left to right: a valid candidate is replaced if it starts after the previous
    replacement. Candidates with a bad check digit, invalid dates and null texts are left unchanged. Rows are
    processed independently without a shuffle, so duplicate rows are preserved. Keys derived from ``key`` appear in
    the query plan, so plans and event logs must be kept as confidential as the key.

    Texts are scanned in full regardless of length. Other columns pass through, except that an existing
    ``n_pseudonyms`` column is overwritten. Empty input produces empty output.
    """
    return _rewrite_documents(docs, key, text_col, formats, inverse=False)


def depseudonymize(
    docs: DataFrame,
    key: str,
    text_col: str = "text",
    formats: Sequence[PiiFormat] = PII_FORMATS,
) -> DataFrame:
    """Undo ``pseudonymize`` with the same key."""
    return _rewrite_documents(docs, key, text_col, formats, inverse=True)


def _rewrite_documents(
    docs: DataFrame,
    key: str,
    text_col: str,
    formats: Sequence[PiiFormat],
    inverse: bool,
) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")
    text = F.col(text_col).cast("string")
    # A zero-width match lets candidates overlap. No candidate starts inside a word.
    start_pattern = f"(?<![A-Za-z0-9])(?=({'|'.join(pii_format.pattern for pii_format in formats)}))"

    def build_candidate(value: Column, segment: Column) -> Column:
        replacements = []
        for pii_format in formats:
            derived_key = hashlib.sha256(
                f"{pii_format.kind}|{key}".encode()
            ).hexdigest()
            replacement = pii_format.rewrite(
                value, partial(feistel, key=derived_key, inverse=inverse)
            )
            replacements.append(
                F.when(_is_full_match(value, pii_format.pattern), replacement)
            )
        return F.struct(
            value.alias("value"),
            F.coalesce(*replacements).alias("image"),
            segment.alias("piece"),
        )

    def rewrite_text(matches: Column) -> Column:
        # Prepend a space so that there is always a segment before the first candidate.
        segments = F.split(F.concat(F.lit(" "), text), start_pattern)
        candidates = F.zip_with(F.array_prepend(matches, ""), segments, build_candidate)
        return F.when(
            F.size(matches) > 0,
            let(
                candidates,
                lambda bound_candidates: _apply_replacements(bound_candidates, skip=1),
            ),
        )

    # Every PII value contains a digit or "@", and prefiltering on those is far cheaper than running the full pattern.
    result = F.when(
        text.rlike(r"[\d@]"),
        let(F.regexp_extract_all(text, F.lit(start_pattern), 1), rewrite_text),
    )
    rewritten = F.coalesce("result.text", F.col("row")[text_col].cast("string"))
    count = F.coalesce("result.count", F.lit(0)).cast("bigint")
    return unwrap_rows(
        wrap_rows(docs, result=result), {text_col: rewritten, "n_pseudonyms": count}
    )


def _apply_replacements(candidates: Column, skip: int) -> Column:
    """Return the rewritten ``text``, without its first ``skip`` characters, and the ``count`` of changed values.

    Each candidate holds its replacement (``image``) and the text segment up to the next candidate (``piece``).
    Candidates are aggregated in blocks, because appending each to the full accumulated text would take quadratic time.
    """

    def build_state(text: Column, chars_to_skip: Column, count: Column) -> Column:
        return F.struct(
            text.alias("text"), chars_to_skip.alias("covered"), count.alias("count")
        )

    def merge_candidate(acc: Column, candidate: Column) -> Column:
        should_replace = (acc["covered"] == 0) & candidate["image"].isNotNull()
        chars_to_skip = F.when(should_replace, F.length(candidate["value"])).otherwise(
            acc["covered"]
        )
        text = F.concat_ws(
            "",
            acc["text"],
            F.when(should_replace, candidate["image"]),
            F.substr(candidate["piece"], chars_to_skip + 1),
        )
        n_changed = (should_replace & (candidate["image"] != candidate["value"])).cast(
            "int"
        )
        return build_state(
            text,
            F.greatest(chars_to_skip - F.length(candidate["piece"]), F.lit(0)),
            acc["count"] + n_changed,
        )

    def merge_block(acc: Column, block_start: Column) -> Column:
        def append_block(block: Column) -> Column:
            return build_state(
                F.concat(acc["text"], block["text"]), block["covered"], block["count"]
            )

        initial_state = build_state(F.lit(""), acc["covered"], acc["count"])
        return F.aggregate(
            F.slice(candidates, block_start, block_size),
            initial_state,
            merge_candidate,
            append_block,
        )

    block_size = F.ceil(F.sqrt(F.size(candidates))).cast("int")
    block_starts = F.sequence(F.lit(1), F.size(candidates), block_size)
    return F.aggregate(
        block_starts, build_state(F.lit(""), F.lit(skip), F.lit(0)), merge_block
    )
