"""Tests for chat formatting. All records and turns are synthetic."""

import json
import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import (
    col,
    parse_json,
    struct,
    to_variant_object,
    try_parse_json,
)

from firmlake.llm import chat
from firmlake.llm.plans import conversation_digests
from firmlake.llm.plans_sql import CONVERSATION_DIGESTS_SQL
from firmlake.llm.tables import SCHEMAS
from firmlake.sources.tables import table_path
from tests.support import (
    apply_column_function,
    make_arrow_table,
    assert_same_rows,
    make_df,
    get_physical_plan,
    values,
)

TURNS = "conv_id int, turn int, turns array<struct<role: string, text: string>>"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def test_normalizes_all_layouts_to_canonical_turns(spark):
    messages = [{"role": role, "content": text} for role, text in EXCHANGE]
    authored_messages = [
        {"author": {"role": role}, "content": {"text": text}} for role, text in EXCHANGE
    ]
    speaker_messages = [
        {"from": "human", "value": "Q"},
        {"from": "gpt", "value": "A", "weight": 1},
    ]
    turns_with_context = [("user", "Q\n\nC"), EXCHANGE[1]]
    cases = [
        (
            {"messages": messages, "prompt": "ignored", "response": "ignored"},
            "messages",
            EXCHANGE,
        ),
        ({"messages": authored_messages}, "authored_messages", EXCHANGE),
        (
            {"conversations": speaker_messages, "system": "S"},
            "speakers",
            [("system", "S"), *EXCHANGE],
        ),
        (
            {"output": "A", "instruction": "Q", "input": ""},
            "instruction_output",
            EXCHANGE,
        ),
        (
            {"instruction": "Q", "context": "C", "response": "A"},
            "instruction_response",
            turns_with_context,
        ),
        (
            {"prompt": "Q", "completion": "A", "meta": {"id": 1}},
            "prompt_completion",
            EXCHANGE,
        ),
        ({"prompt": "Q", "response": None}, "prompt_response", EXCHANGE[:1]),
        (
            {"question": "Q", "answer": 42},
            "question_answer",
            [EXCHANGE[0], ("assistant", "42")],
        ),
        ({"role": None, "text": None}, "single_turn", [("", "")]),
        ({"meta": {"prompt": "Q", "completion": "A"}}, None, None),
        ([1, 2], None, None),
        (None, None, None),
    ]
    lines = [json.dumps(record) for record, _, _ in cases] + ['{"cut": ', None]
    records = make_df(
        spark,
        "n int, value string, layout int, paths int",
        [(*row, 0, 7) for row in enumerate(lines)],
    )
    actual = values(
        chat.with_turns(records, try_parse_json("value")),
        "n",
        "layout",
        "turns",
        "paths",
        "value",
    )
    expected = [case[1:] for case in cases] + [(None, None)] * 2
    assert [row[1:] for row in actual] == [
        (*result, 7, line) for result, line in zip(expected, lines, strict=True)
    ]


def test_schema_fingerprint_depends_only_on_field_paths(spark):
    def compute_fingerprint(line):
        return chat.schema_fingerprint(chat.extract_field_paths(parse_json(line)))

    lines = [
        '{"a": [{"b": 1}], "c": null}',
        '{"c": "x", "a": [{"b": 2}, {"b": 3}]}',
        '{"a": {"b": 1}, "c": 1}',
    ]
    original, reordered, without_array = apply_column_function(
        spark, compute_fingerprint, lines
    )
    assert original == reordered != without_array


def test_supports_custom_layout(spark):
    sources = chat.FixedRoleSource("user", ("ticket.body",)), chat.FixedRoleSource(
        "assistant", ("reply",)
    )
    records = make_df(
        spark, "ticket struct<body: string>, reply string", [({"body": "Q"}, "A")]
    )
    layouts = [chat.RecordLayout("support", ("ticket.body", "reply"), sources)]
    assert values(
        chat.with_turns(records, to_variant_object(struct("*")), layouts), "turns"
    ) == [EXCHANGE]


def test_renders_chat_template_and_loss_mask(spark):
    records = make_df(
        spark,
        TURNS,
        [(1, 1, [("assistant", "はい ###")]), (1, 0, [("user", "Q")]), (2, 0, None)],
    )
    expected_text = "### user: Q</turn>\n### assistant: はい \\h</turn>\n"
    assert values(chat.format_conversations(records, "turn")) == [
        (1, 0, expected_text, [(34, 43)])
    ]


def test_control_strings_round_trip_in_bounded_parts(spark):
    rng = random.Random(1)
    fragments = [
        "\\",
        "#",
        "###",
        "### assistant: ",
        "</turn>",
        "</turn",
        ">",
        "\n",
        ":",
        " ",
        "b",
        "h",
        "e",
        "c",
        "𠮷",
    ]
    fuzz_strings = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(600)
    ]
    turns = [
        (rng.choice(["assistant", role]), text)
        for role, text in zip(fuzz_strings, fuzz_strings[1:])
    ] + [("user", "x" * 10**6)]
    records = make_df(
        spark, TURNS, [(1, position, [turn]) for position, turn in enumerate(turns)]
    )
    text_col = col("text")
    parts = chat.format_conversations(records, "turn", positions_per_part=50)
    parsed_parts = values(
        parts.select(
            "part",
            chat.parse_turns(text_col),
            chat.extract_loss_span_text(text_col, col("loss_spans")),
        )
    )
    assert [len(part[1]) for part in parsed_parts] == [50] * 12
    assert [turn for part in parsed_parts for turn in part[1]] == turns
    assert "".join(part[2] for part in parsed_parts) == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_digests_match_reference_sql_without_python_udfs(spark, tables):
    edge_case_rows = [
        (None, 0, "user", "a"),
        (-1, None, "assistant", "z"),
        (-1, 5000, None, None),
        (-1, 0, "user", "b"),
    ]
    tied_rows = [(-1, 0, "assistant", "c")] * 2 + [(-1, 0, "assistant", "a")]
    sample_rows = pq.read_table(table_path(tables, "conversations")).to_pylist()
    conversations = make_arrow_table(
        SCHEMAS["conversations"], sample_rows + edge_case_rows + tied_rows
    )
    digests = conversation_digests(spark.createDataFrame(conversations))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(digests))
    expected = (
        duckdb.from_arrow(conversations)
        .query("conversations", CONVERSATION_DIGESTS_SQL)
        .to_arrow_table()
    )
    assert_same_rows(digests.drop("formatted_chars").toArrow(), expected)
    assert conversation_digests(make_df(spark, SCHEMAS["conversations"], [])).isEmpty()
