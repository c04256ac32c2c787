"""Slow, character-by-character reference implementations of name cleaning and CSV parsing, without regex or Spark."""

import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache, cached_property
from itertools import filterfalse

from tests.support import InputTables
from tonewatch.plans.shared_sql import BASE_CTES

SCRIPT_RANGES = [
    (0x30, 0x39),
    (0x41, 0x5A),
    (0x61, 0x7A),
    (0xC0, 0x17F),
    (0x400, 0x4FF),
    (0x600, 0x6FF),
    (0x4E00, 0x9FFF),
]
NAME_COLUMNS = (
    "vendor_name",
    "name_clean",
    "name_noabbr",
    "name_translated",
    "name_translated_noabbr",
)


def fold(text: str) -> str:
    return "".join(
        filterfalse(unicodedata.combining, unicodedata.normalize("NFKD", text))
    )


def _is_symbol(char: str) -> bool:
    return not any(low <= ord(char) <= high for low, high in SCRIPT_RANGES)


def _skip_while(
    text: str, position: int, predicate: Callable[[str], bool] = str.isspace
) -> int:
    while position < len(text) and predicate(text[position]):
        position += 1
    return position


def _replace_matches_with_space(
    text: str, match_end: Callable[[str, int], int | None]
) -> str:
    """Scan left to right, replacing each span matched by ``match_end`` with a space."""
    position, output = 0, []
    while position < len(text):
        end = match_end(text, position)
        output.append(" " if end else text[position])
        position = end or position + 1
    return "".join(output)


def _match_isolated_dot(text: str, at: int) -> int | None:
    return (
        at + 3
        if text[at].isspace()
        and text[at + 1 : at + 2] == "."
        and text[at + 2 : at + 3].isspace()
        else None
    )


def _match_spaced_hyphen(text: str, at: int) -> int | None:
    hyphen = _skip_while(text, at)
    end = _skip_while(text, hyphen + 1)
    return end if text[hyphen : hyphen + 1] == "-" and end - at > 1 else None


def _match_outer_hyphens(text: str, at: int) -> int | None:
    if at == 0 and text[0] == "-":
        return _skip_while(text, _skip_while(text, 0, "-".__eq__))
    return len(text) if set(text[_skip_while(text, at) :]) == {"-"} else None


@cache
def clean(name: str | None) -> str:
    text = "".join(" " if char in "\"'(),*$%+=#;:@" else char for char in name or "")
    for rule in (_match_isolated_dot, _match_spaced_hyphen, _match_outer_hyphens):
        text = _replace_matches_with_space(text, rule)
    for at in range(len(text) - 1):
        if (
            text[at].isspace()
            and _is_symbol(text[at + 1])
            and _skip_while(text, at + 2) == len(text)
        ):
            text = text[:at]
            break
    if text[1:2].isspace() and _is_symbol(text[0]):
        text = text[1:]
    text = " ".join(text.split())
    while ".." in text:
        text = text.replace("..", ".")
    return fold(text.lower())


def _iter_legal_form_ends(text: str, at: int, spelling: str) -> Iterator[int]:
    """Yield the end offset of every match of ``spelling`` starting at ``at``, greediest match first."""
    if not spelling:
        yield at
    elif spelling[0] in ". ":
        for next_position in range(
            _skip_while(text, at, ".".__eq__ if spelling[0] == "." else str.isspace),
            at - 1,
            -1,
        ):
            yield from _iter_legal_form_ends(text, next_position, spelling[1:])
    elif text[at : at + 1] == spelling[0]:
        yield from _iter_legal_form_ends(text, at + 1, spelling[1:])


def strip(name: str, spellings: list[str]) -> str:
    ranked = sorted(enumerate(spellings), key=lambda entry: (-len(entry[1]), entry[0]))

    def match_legal_form(text: str, at: int) -> int | None:
        for start in [0] * (at == 0) + [at + 1] * text[at].isspace():
            for _, spelling in ranked:
                for end in _iter_legal_form_ends(text, start, spelling):
                    if end == len(text) or text[end].isspace():
                        return end + 1
        return None

    for _ in range(3):
        name = _replace_matches_with_space(name, match_legal_form).strip()
    return clean(name)


def parse_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, or return None if the quoting is malformed."""
    records = []
    fields = []
    field = ""
    state = "start"
    position = 0
    while position <= len(text):
        char = text[position : position + 1]
        if state != "quoted" and text.startswith("\r\n", position):
            char, position = "\n", position + 1
        position += 1
        if state == "quoted":
            if not char:
                return None
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == '"':
            if state == "bare":
                return None
            state, field = "quoted", field + '"' * (state == "closed")
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char in ("\n", ""):
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        elif state == "closed":
            return None
        else:
            state, field = "bare", field + char
    return records


def get_aliases(row: dict) -> set[str]:
    return {row[column].lower() for column in NAME_COLUMNS if row[column]}


def get_entities(record: dict) -> set[str]:
    entries = (record["persons"] or "").split(";") + (
        record["organizations"] or ""
    ).split(";")
    return {entry.lower() for entry in entries if entry}


class ReferencePipeline:
    """Compute expected results by applying the reference implementations to a directory of input tables."""

    def __init__(self, tables: InputTables):
        self.tables = tables
        spellings = [
            row["spelling"] for row in tables.rows("FROM legal_forms ORDER BY form_no")
        ]
        self.spellings = spellings
        self.strip = cache(lambda name: strip(name, spellings))

    @cached_property
    def translations(self) -> dict[str, tuple[str, str, str]]:
        """Mapping from name to (English text, language, origin)."""
        lookup = {}
        latest_replies = {
            row["source_text"]: row
            for row in self.tables.rows("FROM translator_replies ORDER BY reply_id")
        }
        for name, reply in latest_replies.items():
            language = {"he": "iw", None: "auto"}.get(
                reply["detected_lang"], reply["detected_lang"]
            )
            if name and language == "en":
                lookup[name] = (name, "en", "english")
            elif name and reply["reply_text"]:
                lookup[name] = (reply["reply_text"].lower(), language, "translator")
        for row in self.tables.rows(
            "FROM translation_cache ORDER BY name_translated DESC, name_lang DESC"
        ):
            lookup[row["name_clean"]] = (
                row["name_translated"],
                row["name_lang"],
                "cache",
            )
        return lookup

    def variants(self, name_clean: str) -> dict:
        translation = self.translations.get(name_clean) if name_clean else None
        translated, language, origin = translation or (name_clean, "error", "error")
        return {
            "name_clean": name_clean,
            "name_noabbr": self.strip(name_clean),
            "name_translated": translated,
            "name_lang": language,
            "name_translated_noabbr": self.strip(translated),
            "origin": origin,
        }

    @cached_property
    def vendor_rows(self) -> list[dict]:
        rows = self.tables.rows("FROM vendor_rows ORDER BY row_no")
        return [row | self.variants(clean(row["vendor_name"])) for row in rows]

    @cached_property
    def corrections(self) -> dict[str, set[str]]:
        names_by_vendor = defaultdict(set)
        for row in self.tables.rows(
            "FROM name_corrections WHERE vendor_id IS NOT NULL"
        ):
            names_by_vendor[row["vendor_id"]] |= {clean(row["corrected_name"])} - {""}
        return names_by_vendor

    def corrected(self, row: dict) -> dict:
        """Apply the name correction for the row's ``vendor_id`` and add the ``status`` and ``changed`` fields."""
        candidates = self.corrections[row["vendor_id"]]
        changed = len(candidates) == 1 and row["name_clean"] not in candidates
        status = {0: "untouched", 1: "corrected"}.get(len(candidates), "conflict")
        return (
            row
            | (self.variants(min(candidates)) if changed else {})
            | {"status": status, "changed": changed}
        )

    @cached_property
    def prepared_rows(self) -> list[dict]:
        valid_rows = (
            row for row in map(self.corrected, self.vendor_rows) if row["name_clean"]
        )
        return [
            row | {"vendor_no": vendor_no}
            for vendor_no, row in enumerate(valid_rows, 1)
        ]

    @cached_property
    def files(self) -> list[dict]:
        """Parsed vendor files, each with its status, header and data records."""
        files = []
        for row in self.tables.rows("vendor_files"):
            lines = parse_csv(
                (row["csv_text"] or "").removeprefix("\N{BYTE ORDER MARK}")
            )
            if not lines:
                status = "broken_quoting" if lines is None else "empty"
            else:
                status = (
                    "ok"
                    if "VendorName" in lines[0] and len(set(lines[0])) == len(lines[0])
                    else "bad_header"
                )
            header, *records = lines if status == "ok" else [[]]
            files.append(
                {
                    "file_id": row["file_id"],
                    "status": status,
                    "header": header,
                    "records": records,
                }
            )
        return files

    def accepted(self, file: dict) -> Iterator[dict]:
        column_mapping = {
            "Vendor": "vendor_id",
            "SID": "sid",
            "VendorName": "vendor_name",
        }
        for record_no, fields in enumerate(file["records"], 1):
            if len(fields) == len(file["header"]):
                values = dict(zip(file["header"], fields))
                other_fields = [
                    f"{name}={value}"
                    for name, value in values.items()
                    if name not in column_mapping
                ]
                record = {
                    "file_id": file["file_id"],
                    "record_no": record_no,
                    "other_fields": other_fields,
                    "values": values,
                }
                yield record | {
                    column: values.get(name) or None
                    for name, column in column_mapping.items()
                }

    @cached_property
    def prepared_records(self) -> list[dict]:
        prepared = []
        for file in self.files:
            valid_records = (
                record for record in self.accepted(file) if clean(record["vendor_name"])
            )
            for vendor_no, record in enumerate(valid_records, 1):
                prepared.append(
                    record
                    | self.variants(clean(record["vendor_name"]))
                    | {"vendor_no": vendor_no}
                )
        return prepared

    @cached_property
    def negative_records(self) -> list[dict]:
        query = f"""{BASE_CTES}
            SELECT document_identifier AS url, persons, organizations, tone, published_at,
                coalesce(known_title, '') AS title
            FROM negative LEFT JOIN titles USING (document_identifier)"""
        return [
            record | {"entities": get_entities(record)}
            for record in self.tables.rows(query)
        ]

    def news_for(self, aliases: set[str]) -> list[dict]:
        return [
            record
            for record in self.negative_records
            if not aliases.isdisjoint(record["entities"])
        ]

    def screened_records(self) -> Iterator[dict]:
        """Yield each prepared file record with its distinct negative article URL count and minimum tone."""
        for record in self.prepared_records:
            articles = self.news_for(get_aliases(record))
            min_tone = min((article["tone"] for article in articles), default=None)
            yield record | {
                "n_articles": len({article["url"] for article in articles}),
                "min_tone": min_tone,
            }
