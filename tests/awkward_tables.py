"""Small input tables sampled from edge-case values: nulls, ties, boundaries, duplicates and hot keys.

All names, addresses and mojibake strings are synthetic test data.
"""

import json
import random
from datetime import date, timedelta

import pyarrow.parquet as pq

from firmlake.sources.tables import SCHEMAS, table_path
from tests.support import make_arrow_table, at, to_mojibake

NAMES = [
    *(
        "青空物流",
        "株式会社青空物流",
        "青空物流株式会社",
        "(株) 青空物流",
        "（株）青空物流",
        " 青空物流 ",
        "青空物流社",
    ),
    *(
        "㈱ＡＢＣテック",
        "abcテック",
        "ABCテツク",
        "Sun Labs",
        "sun labs\t",
        "Sunn Labs",
        "𠮷田ｷｬﾋﾟﾀﾙ",
        "𠮷田キャピタル",
    ),
    *(
        "有限会社森キャピタル",
        "有限会社林キャピタル",
        "ああああ",
        "あああああ",
        "森",
        "",
        " ",
        "株式会社",
        "長" * 501,
    ),
]
CORPORATE_NUMBERS = [f"{n:013}" for n in range(1, 9)]
MALFORMED_CORPORATE_NUMBERS = [
    None,
    None,
    None,
    "",
    " ",
    "不明",
    "0-0000-0000-0001",
    "０" * 12 + "２",
    "0000000000003\n",
    "12",
]
POSTAL_CODES = [
    None,
    "",
    "150-0031",
    "1500031",
    "150-0031\n",
    "150-0031\r\n",
    "〒１５０－００３１",
    "15-00031",
    "150-003",
]
PREFECTURES = ["13", "13", "13", "01", "27", "1", "013", "", None]
INDUSTRIES = ["E11", "F21", "X99", "Z00", "13", "", None]
HEADCOUNTS = [None, -1, 0, 9, 10, 49, 50, 299, 300, 999, 1000, 2**31 - 1]
TEXTS = [
    *(
        None,
        "",
        " ",
        "あ",
        "営業職を募集",
        "　ｼﾘｰｽﾞＡで調達　",
        "Now hiring",
        "12345",
        "한국어",
        "。",
        "𠮷",
        "é×÷あ",
    ),
    *("¤¤¤", "¤¤¤abcdefghijkl", "¤¤¤あ", "¼¼¼", "￥￥￥", "破損" + chr(0xFFFD)),
    *(
        to_mojibake("求人のお知らせ"),
        to_mojibake("求人のお知らせ")[:-1],
        to_mojibake("한국어 안내문"),
        to_mojibake(to_mojibake("お知らせ")),
    ),
]
PAYLOADS = [
    *(
        None,
        "",
        "null",
        "[]",
        '{"round": "seed"',
        '{"round": "seed"} x',
        '{"round": 1, "amount_jpy": "5"}',
    ),
    *(
        '{"round": "a", "amount_jpy": 5.0, "investors": "z"}',
        '{"amount_jpy": -1, "investors": [1, null, ["x"], "1"]}',
    ),
    *(
        '{"round": "b", "amount_jpy": 1000000000000000, "investors": ["𠮷", "ｚ", "z", "z"]}',
        '{"amount_jpy": 0}',
    ),
    '{"amount_jpy": 1000000000000001, "round": ""}',
    '{"role": "営業", "openings": 3, "salary_jpy": {"min": 4, "max": 7}}',
    '{"role": "営業", "openings": "3", "salary_jpy": {"min": 9, "max": 7}}',
    '{"role": 1, "openings": -2, "salary_jpy": "{\\"min\\": 1, \\"max\\": 2}"}',
]
ACTIVITY_TYPES = (
    ["job_posting"] * 4
    + ["news"] * 3
    + ["funding"] * 2
    + ["ir_filing", " NEWS", "a/b=c", "x" * 51, "", None]
)
URLS = [
    None,
    "",
    " HTTPS://WWW.Aozora.example:80/x ",
    "aozora.example",
    "http://www.www.example?q",
    "://",
    "u" * 1001,
]
ACCOUNTS = [None, "", "acc1", "ACC1", "acc2", "acc3", "acc4", "acc5"]
EMAILS = [
    None,
    "",
    " ",
    "a@x.example",
    " Ａ@X.example",
    *(f"{n}@x.example" for n in range(25)),
]
PHONES = [None, "", "なし", "03-1", "０３１", *(f"06-{n}" for n in range(25))]
TIMESTAMPS = [
    at(text)
    for text in (
        *(
            "01-01",
            "03-01T23:59:59.999999",
            "03-02",
            "04-01T23:59:59",
            "04-02",
            "05-01T23:59:59",
            "05-02",
        ),
        *(
            "05-31T23:59:59.999999",
            "06-01",
            "06-15T14:59:59.000001",
            "06-15T15:00",
            "06-23T12:00",
        ),
        *("06-28T23:59:59.999999", "06-29", "06-30T23:59:59.999999", "07-01", "07-20"),
    )
]
UPDATE_TIMES = [
    "2026-06-01T09:00:00+09:00",
    "2026-06-01T00:00:00.5Z",
    "2026-02-30T00:00:00Z",
    "2026",
    5,
]
DELAYS = [
    timedelta(seconds=s)
    for s in (-1, 0, 0.000001, 299.999999, 300, 899, 900, 3600, 86400 * 9)
]
DAYS = [
    date(2024, 1, 1),
    date(2025, 4, 1),
    *(date(y, 6, d) for y in (2025, 2026) for d in (1, 14, 24, 30)),
]


def write_edge_case_tables(tables_dir):
    choice = random.Random(7).choice

    def write_table(name, num_rows, make_row, add_duplicates=False):
        rows = [make_row(index) for index in range(num_rows)]
        duplicates = rows[:1] * (num_rows // 2) + rows[::7] if add_duplicates else []
        rows = duplicates[::2] + rows + duplicates[1::2]
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), table_path(tables_dir, name)
        )

    def sample_company_id():
        return choice(
            [
                "c00",
                choice([None, "nobody", "C00", *(f"c{n:02}" for n in range(25))]),
                f"c{choice(range(25)):02}",
            ]
        )

    def sample_firmographics():
        return (
            choice(PREFECTURES),
            choice([None, "", " 東京都港区　", "東京都港区"]),
            choice(POSTAL_CODES),
            choice(INDUSTRIES),
        )

    def make_company(n):
        identity = (
            f"c{n:02}",
            choice(CORPORATE_NUMBERS[:6] + MALFORMED_CORPORATE_NUMBERS),
            choice(NAMES),
        )
        firmographics = (
            ("13", "東京都港区", "150-0031", "E11", 50)
            if n < 8
            else (*sample_firmographics(), choice(HEADCOUNTS))
        )
        profile = (
            choice([None, 0, 10**9]),
            choice([None, "", "listed"]),
            choice([None, *DAYS]),
            choice(URLS),
        )
        return (
            *identity,
            *firmographics,
            *profile,
            choice(ACCOUNTS),
            choice(ACCOUNTS),
            TIMESTAMPS[0],
            choice(TIMESTAMPS),
        )

    def make_company_record(n):
        identity = (
            n - 5,
            choice(["crawl", "registry"]),
            choice(CORPORATE_NUMBERS + MALFORMED_CORPORATE_NUMBERS),
            choice([None, *NAMES]),
        )
        attributes = choice(
            [
                None,
                [],
                [("z", None), ("region", "stale")],
                [("size_segment", None), ("a", "1")],
            ]
        )
        details = (
            *sample_firmographics(),
            choice(HEADCOUNTS),
            choice(URLS),
            choice(TEXTS),
            attributes,
        )
        return (
            *identity,
            choice([None, "", "東京", "東京都", "京都府"]),
            *details,
            choice([None, *TIMESTAMPS]),
            choice(TIMESTAMPS),
        )

    def make_activity(n):
        activity_date = choice(TIMESTAMPS)
        details = (
            choice(TEXTS),
            choice(URLS),
            choice([None, 0.0, 0.5, 1.0, 1.5, -0.1]),
            choice(PAYLOADS),
        )
        return (
            f"a{n:03}",
            sample_company_id(),
            choice(ACTIVITY_TYPES),
            choice([activity_date] * 9 + [None]),
            *details,
            activity_date + choice(DELAYS),
        )

    def make_registry_line(n):
        fields = {
            "corporate_number": choice(
                [
                    *CORPORATE_NUMBERS,
                    *MALFORMED_CORPORATE_NUMBERS,
                    1234567890123,
                    12,
                    0,
                    1.5,
                    True,
                    [],
                ]
            ),
            "company_name": choice([*NAMES, None, 0, 7, False, {}]),
            "postal_code": choice([*POSTAL_CODES, 1500031, [1]]),
            "employee_count": choice([*HEADCOUNTS, 2**31, "52", 52.0, True]),
            "capital_amount": choice([None, -5, 2**63 - 1, 2**63]),
            "updated_at": choice(UPDATE_TIMES),
        }
        text = json.dumps(fields, ensure_ascii=choice([True, False]))
        return (
            n,
            choice(TIMESTAMPS),
            choice(
                [text] * 8
                + [f" {text}\n", text[:-1], text + "}", f"[{text}]", "", "null"]
            ),
        )

    def make_crm_event(n):
        occurred_at = choice(TIMESTAMPS)
        envelope = (
            n - 20,
            choice([1, 1, 2, 3]),
            choice(["salesforce", "hubspot"] * 4 + ["other"]),
            choice(["lead", "deal"]),
        )
        lead_fields = (
            choice([None, *NAMES]),
            choice(CORPORATE_NUMBERS + MALFORMED_CORPORATE_NUMBERS * 2),
            choice(PREFECTURES),
            choice(URLS),
        )
        deal_fields = choice(
            [None, "", "proposal", "won", " WON　", "lost", "Lost"]
        ), choice([None, 0, 100])
        timestamps = occurred_at, occurred_at + choice(DELAYS)
        return (
            *envelope,
            choice(range(30)),
            *timestamps,
            choice(ACCOUNTS),
            *lead_fields,
            *deal_fields,
            choice([None, occurred_at + choice(DELAYS)]),
        )

    def make_crawl_page(n):
        url = choice(
            [
                "https://aozora.example/",
                "https://aozora.example/",
                "https://b.example/",
                "https://B.example/",
            ]
        )
        return (
            n,
            url,
            choice(TIMESTAMPS[-4:]) + choice(DELAYS),
            None,
            choice([b"", b"a", b"a", b"\xff"]),
        )

    def make_summary(n):
        return (
            f"c{n + 5:02}",
            choice(TEXTS[1:]),
            None,
            "v",
            TIMESTAMPS[0],
            choice([None, *TIMESTAMPS]),
        )

    def make_embedding(n):
        vector_rng = random.Random(n % 30)
        valid_vector = [vector_rng.gauss(0, 1) for _ in range(64)]
        invalid_vectors = [
            None,
            [],
            valid_vector[1:],
            [0.0] * 64,
            *(
                [value, *valid_vector[1:]]
                for value in (None, float("nan"), float("-inf"))
            ),
        ]
        return (
            n,
            invalid_vectors[n] if n < len(invalid_vectors) else valid_vector,
            choice([None, 1, 2]),
        )

    codes = [
        ("01", "prefecture", "北海道", None),
        ("13", "prefecture", "東京都", None),
        ("E11", "industry", "精機", "manufacturing"),
        ("F21", "industry", "通信", "information"),
        ("Z00", "industry", "その他", None),
    ]
    write_table("code_lists", len(codes), codes.__getitem__)
    write_table("companies", 70, make_company)
    write_table("company_records", 200, make_company_record, add_duplicates=True)
    write_table("activities", 500, make_activity, add_duplicates=True)
    write_table(
        "headcounts",
        200,
        lambda n: (sample_company_id() or "c01", choice(DAYS), choice(HEADCOUNTS)),
        add_duplicates=True,
    )
    write_table("crawl_pages", 60, make_crawl_page, add_duplicates=True)
    write_table(
        "crawl_runs",
        20,
        lambda n: (
            n,
            choice(TIMESTAMPS),
            choice([None, "", ",　,", "a, a ,A", "b，c,\tb"]),
        ),
    )
    write_table("registry_lines", 150, make_registry_line)
    write_table("crm_events", 400, make_crm_event, add_duplicates=True)
    write_table(
        "contacts",
        80,
        lambda n: (
            n,
            sample_company_id(),
            None,
            choice(EMAILS),
            choice(PHONES),
            choice(TIMESTAMPS[:6]),
        ),
        add_duplicates=True,
    )
    write_table(
        "opt_outs",
        20,
        lambda n: (n, choice(EMAILS[:12]), choice(PHONES[:12]), choice(TIMESTAMPS[:3])),
    )
    write_table("ai_summaries", 80, make_summary)
    write_table("embeddings", 90, make_embedding)
