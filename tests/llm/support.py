"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq

from firmlake.llm.tables import SCHEMAS
from firmlake.sources.tables import table_path
from tests.support import make_arrow_table, make_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "rank",
    "ids",
    "length",
    "fingerprint",
    "label",
    "serial",
    "row",
    "count",
    "id",
    "kind",
    "spans",
)


def generate_text(seed, num_words=60):
    """Generate deterministic sentences of synthetic words from ``seed``."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo wu".split()
    punctuation = [""] * 8 + [",", "."]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + rng.choice(punctuation)
        for _ in range(num_words)
    )
    return " ".join(words).capitalize()


LONG_TEXT = generate_text("long", 40_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "ÉCOLE İ 東京𠮷\u00a0no-break\x1cgap \x00 ▁ <|endoftext|> <|ENDOFTEXT|>"),
    (6, LONG_TEXT),
    (7, "x" * 9000),
    (8, generate_text(8)),
    (8, generate_text(8)),
    (9, generate_text(8)),
    (None, generate_text("no id")),
]


def documents(spark, rows):
    """Build a DataFrame of (doc_id, text) rows, with extra columns to test for name collisions."""
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return make_df(spark, "doc_id bigint, text string", rows).selectExpr(
        "*", *extra_columns
    )


def sort_by_id(rows):
    """Sort tuples with nulls first, matching the order of ``tests.support.values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_corpus(tables_dir, **rows_by_table):
    """Write all corpus tables, leaving unspecified ones empty, and return the directory path."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            table_path(tables_dir, name),
        )
    return str(tables_dir)
