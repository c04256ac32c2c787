"""Awkward input rows, all made up for the tests: deliberately corrupted text, boundary values, ties and repeats.

They are drawn from small pools with a fixed seed, so that they collide with each other often.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import INPUT_TABLES, create_arrow_table, get_input_schema, utc

BOM = "\N{BYTE ORDER MARK}"
SPACES = [
    " ",
    " ",
    " ",
    "  ",
    "\t",
    "\n",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\N{LINE SEPARATOR}",
    "\N{EM SPACE}",
]
NAME_FRAGMENTS = [
    *SPACES,
    *"\"'(),*$%+=#;:@&/_\\",
    *["-", "-", "--", ".", "..", " . ", " - "],
    *[
        "Acme",
        "acme",
        "Nórd",
        "No\N{COMBINING ACUTE ACCENT}rd",
        "Łódź",
        "Ω",
        "ΟΔΟΣ",
        "İz",
        "й",
        "한",
        "लिमु",
        "𝒜",
        "𠀀",
    ],
    *["™", "№", "ﬁ", "ｗ", "…", "´", "a.c.m.e.", "007", "NA", "null"],
    *[
        " ltk",
        " Ltk.",
        " inq",
        " s.m. de c.r.",
        " sm de cr",
        " & ko",
        " .gmbr",
        " cofradía mercante",
        " x",
        " 合营社",
    ],
]
ENTITIES = [
    *[
        "acme",
        "ACME",
        " acme",
        "acme ",
        "acmé",
        "acme ltk",
        "Acme, Inq.",
        "acme  north",
        "acme north",
        "acme nort",
    ],
    *[
        "acme norht",
        "acme n𠀀rth",
        "xacme north",
        "friends of acme north",
        "acn",
        "amn",
        "north",
        "a.c.m.e. north",
    ],
    *[
        "a_me",
        "100% acme",
        "acme.com",
        "acmexcom",
        "a\\b",
        "(acme)",
        "two\nlines",
        'say "no"',
        "ann lee",
        "bo ek",
        "",
    ],
    *(f"firm {letter * 3}" for letter in "abcdefghijklmnop"),
]
PATTERNS = [
    "acme%",
    "%north",
    "a%e",
    "ac_e",
    "_______",
    "%me_no%",
    "ann lee;acme",
    "ek;%;acme",
    "acme;",
    ";acme",
]
PATTERNS += [
    "two_lines",
    "acme n_rth",
    "a\\%",
    "%%%%%%%%%%%%%%%%%%%%%%q!",
    "ann lee_acme",
    "%irm bb%",
]
TONES = [
    "-1",
    "-1.0000001",
    "1",
    "1.5",
    "-2",
    "-2",
    "-2",
    "-2.5",
    " -3 ",
    "-1.5E0",
    "-.5e1",
    "-4.",
    "+2",
    "-7",
]
BAD_TONES = [
    "",
    "NaN",
    "-Infinity",
    "-1e999",
    "-2d",
    "-0x2p1",
    "--2",
    "- 2",
    "-2\n",
    "-٣",
]
BAD_DATES = [
    None,
    0,
    -1,
    20240506,
    20230229120000,
    20240101240000,
    20240101235960,
    2**63 - 1,
]
EDGE_CASE_DATES = [
    10000101000000,
    15821010120000,
    19691231235959,
    20240229000000,
    99991230000000,
]
BOUNDARY_TIMESTAMPS = [
    utc(2020, 1, 15),
    utc(2020, 7, 1),
    utc(2023, 1, 1),
    utc(2024, 7, 1),
    utc(2025, 1, 15),
    utc(2025, 7, 1),
]
CODES = [None, "", " ", "007", "#1", 'q"', *(f"v{number}" for number in range(30))]
URLS = [
    None,
    "",
    "a,b",
    "HTTP://X/",
    "http://x/",
    *(f"http://x/{number}" for number in range(150)),
]
TITLES = [
    None,
    "",
    " ",
    "|x",
    "Fined | One",
    "FINED\t| Two",
    'A "b", c\\',
    "two\r\nlines",
    "2024",
    "𠀀𠀁 né",
]
LANGUAGES = [None, "", "ENGLISH", "English", "SPANISH"]
CSV_FIELDS = [
    "",
    '""',
    "007",
    "12",
    "-1.5",
    "TRUE",
    "2024-02-29",
    "NA",
    " x ",
    '"a,b"',
    '"a""b"',
    '"a\r\n\nb"',
    "a\rb",
]
CSV_FIELDS += ["Acme", "Acme North Ltk", "***", "a\\", '""""']
CSV_FILES = [
    *[
        None,
        "",
        BOM,
        f"{BOM}\r\n\n",
        " ",
        "VendorName",
        "\n\nVendorName\n\nAcme",
        'VendorName\n""\n',
    ],
    *[
        "vendorname\nx",
        "VendorName,SID,SID\na,b,c",
        "VendorName,,\na,b,c",
        f"{BOM}{BOM}VendorName\nx",
    ],
    *[
        'VendorName\n"open',
        'VendorName\na"b',
        'VendorName\n"a"b',
        'VendorName\n "a"',
        'Name\n"open',
    ],
    "VendorName,sid,Unit Price,a.b`,,file_id\nAcme,1,2.50,0.5,z,-0\n",
    "VendorName,Day,NoDay,Flag,Code,Long,Unused\nAcme,2024-02-29,2023-02-29,tRuE,-01,1234567890123456789,\n",
]

FIRST_ID = 10**12


def generate_edge_case_names(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(NAME_FRAGMENTS, k=rng.randint(0, 7))) for _ in range(count)
    ]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return choice(BOUNDARY_TIMESTAMPS) + timedelta(
            days=choice([-8, -7, -1, 0, 0, 1, 7, 14, 84, 91])
        )

    def random_entities():
        return (
            None
            if rng.random() < 0.15
            else ";".join(rng.choices(ENTITIES, k=rng.randint(0, 3)))
        )

    def random_article():
        valid_date = int(
            (random_timestamp() + timedelta(seconds=choice([-1, 0, 0, 1]))).strftime(
                "%Y%m%d%H%M%S"
            )
        )
        published = (
            valid_date if rng.random() < 0.8 else choice(BAD_DATES + EDGE_CASE_DATES)
        )
        scores = choice(TONES if rng.random() < 0.85 else BAD_TONES) + choice(
            ["", ",", ",-5,2"]
        )
        outlet = choice([None, "", "x.example", "X.example"])
        return (
            random_timestamp(),
            published,
            outlet,
            choice(URLS),
            random_entities(),
            random_entities(),
            choice([scores] * 30 + [None]),
        )

    def random_alias():
        return (
            choice(ENTITIES + PATTERNS) if rng.random() < 0.25 else choice([None, ""])
        )

    def random_csv():
        header = rng.sample(
            ["VendorName", "Vendor", '"SID"', "Note", "Size"], rng.randint(3, 5)
        )
        records = [
            rng.choices(CSV_FIELDS, k=len(header) + choice([0] * 8 + [-1, 1]))
            for _ in range(rng.randint(0, 6))
        ]
        return choice(["", BOM]) + "".join(
            ",".join(row) + choice(["\n", "\r\n", "\n\n"]) for row in [header, *records]
        )

    names = [
        None,
        "Acme" + " inq" * 8,
        "A.C.M.E. NORTHLTK",
        "acme" + " remark" * 150,
        *ENTITIES,
    ]
    names += generate_edge_case_names(rng, 300)
    translations = [
        "Acme North, Ltk.",
        "The Acme cofradía mercante",
        "north\tltk\n",
        " ",
        "",
        None,
    ]
    articles = [random_article() for _ in range(500)]
    # A chain of vendors, each linked only to its neighbours by shared aliases and by pairs of articles.
    chain = [
        (f"chain{i}", None, f"link {i}", f"was {i}", f"was {i + 1}") for i in range(12)
    ]
    rng.shuffle(chain)
    chain_names = ["acme", *(f"link {i}" for i in range(5))]
    articles += [
        (
            utc(2024, 1, 1),
            20240101000000,
            "x.example",
            f"{src}/{copy_index}",
            src,
            dst,
            "-2",
        )
        for src, dst in zip(chain_names, chain_names[1:])
        for copy_index in range(2)
    ]
    watchlist_rows = [
        (
            choice(CODES),
            choice([None, "", "S"]),
            *(random_alias() for _ in range(4)),
            "en",
            random_alias(),
        )
        for _ in range(90)
    ]
    meta = [
        (
            choice(URLS),
            choice([random_timestamp()] * 5 + [None]),
            choice(TITLES),
            choice(LANGUAGES),
        )
        for _ in range(300)
    ]

    def add_ids(rows):
        return [(FIRST_ID + 3 * position, *row) for position, row in enumerate(rows)]

    return {
        "news_articles": articles + articles[:60],
        "article_meta": meta
        + meta[:30]
        + [(url, seen_at, choice(TITLES), lang) for url, seen_at, _, lang in meta[:60]],
        "vendor_files": add_ids(
            ("x.csv", random_timestamp(), text)
            for text in CSV_FILES + [random_csv() for _ in range(30)]
        ),
        "vendor_rows": add_ids(
            (choice(CODES), None, name) for name in names + names[:40]
        )[::-1],
        "watchlist": add_ids([("v0", "S", "Acme"), *watchlist_rows, *chain]),
        "screened_log": [
            (choice([None, FIRST_ID + rng.randrange(300)]),) for _ in range(150)
        ],
        "name_corrections": [
            (choice(CODES), choice([None, "***", *ENTITIES])) for _ in range(30)
        ],
        "extra_aliases": [
            (choice(CODES), choice([None, *ENTITIES])) for _ in range(40)
        ],
        "translation_cache": [
            (choice(ENTITIES), choice(translations[:-1]), choice(["es", "auto"]))
            for _ in range(15)
        ]
        + [("", "nothing", "es")],
        "translator_replies": add_ids(
            (choice(ENTITIES), choice([None, "en", "he", "es"]), choice(translations))
            for _ in range(60)
        ),
        "documents": add_ids(
            [
                (None, "en"),
                ("", "en"),
                ("12 34", "de"),
                ("the", None),
                ("?", "fr"),
                ("𠀀", "en"),
            ]
        ),
    }


def copy_with_edge_case_rows(source: Path, target: Path, seed: int = 0) -> None:
    """Copy a directory of input tables, adding a second Parquet file of edge-case rows to each table."""
    rows_by_table = generate_edge_case_rows(seed)
    for name in INPUT_TABLES:
        table_dir = target / f"{name}.parquet"
        table_dir.mkdir()
        edge_cases = create_arrow_table(
            get_input_schema(name), rows_by_table.get(name, [])
        )
        pq.write_table(
            pq.read_table(source / table_dir.name, columns=edge_cases.column_names),
            table_dir / "sample.parquet",
        )
        pq.write_table(edge_cases, table_dir / "awkward.parquet")
