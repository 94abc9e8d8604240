"""Tests for column functions against fixed examples and Python equivalents. Mojibake samples are synthetic."""

import json
import random
import unicodedata
import uuid
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, col

from firmlake.functions import (
    json_values,
    language,
    names,
    rules,
    segments,
    text,
    times,
)
from firmlake.functions.numbers import exact_sum, round_exact
from firmlake.functions.urls import host_of
from tests.support import apply_column_function, at, to_mojibake

REPLACEMENT_CHAR = chr(0xFFFD)
ASSIGNED_CHARS = [
    chr(code)
    for code in range(0x20000)
    if unicodedata.category(chr(code)) not in ("Cn", "Cs", "Co")
]


def assert_column_results(spark, function, examples, data_type="string"):
    assert (
        dict(zip(examples, apply_column_function(spark, function, examples, data_type)))
        == examples
    )


def test_normalize_nfkc_and_strip_match_python_for_assigned_characters(spark):
    results = apply_column_function(
        spark,
        lambda column: array(text.normalize_nfkc(column), text.strip(column)),
        ASSIGNED_CHARS,
    )
    assert results == [
        [unicodedata.normalize("NFKC", character), character.strip()]
        for character in ASSIGNED_CHARS
    ]


def test_normalized_name_removes_legal_form_at_any_position(spark):
    examples = {
        "株式会社青空": "青空",
        "青空株式会社": "青空",
        "㈱ＡＢＣ": "ABC",
        "(株) 青空": "青空",
        "ﾊﾟﾝ（株）": "パン",
    }
    assert_column_results(
        spark,
        names.normalized_name,
        examples
        | {
            "有限会社青空": "有限会社青空",
            "株式会社": "",
            "(株式会社株)": "",
            None: None,
        },
    )


def test_match_key_removes_one_legal_form_prefix_without_normalizing(spark):
    unchanged = {
        name: name for name in ("青空株式会社", "㈱ＡＢＣ", "\t株式会社青空", None)
    }
    assert_column_results(
        spark,
        names.match_key,
        unchanged
        | {
            " 株式会社青空 ": "青空",
            "(株) 青空": " 青空",
            "（株）(株)青空": "(株)青空",
        },
    )


def test_number_key_requires_exactly_thirteen_digits(spark):
    assert_column_results(
        spark,
        names.number_key,
        {
            "T１-2345-6789-0123": "1234567890123",
            "1" * 12: None,
            "1" * 14: None,
            None: None,
        },
    )


def test_trigrams_use_unicode_code_points(spark):
    assert_column_results(
        spark,
        names.trigrams,
        {"𠮷": ["  𠮷", " 𠮷 "], "aaaa": ["  a", " aa", "aa ", "aaa"], None: None},
    )


def test_joined_integer_concatenates_digits_from_any_script(spark):
    examples = {
        "1,234名": 1234,
        "５２名": 52,
        "約1.2万人": 12,
        "٤𝟚": 42,
        "2147483647": 2147483647,
        "0" * 30 + "7": 7,
    }
    assert_column_results(
        spark,
        text.joined_integer,
        examples | dict.fromkeys(["非公開", "²", "2147483648", "", None]),
    )


def test_stable_uuid_is_valid_and_deterministic(spark):
    first, repeated, other = apply_column_function(
        spark, text.stable_uuid, ["a", "a", "b"]
    )
    assert str(uuid.UUID(first)) == repeated != other


def test_size_segment_boundaries(spark):
    examples = {
        -1: "small",
        49: "small",
        50: "mid",
        299: "mid",
        300: "enterprise",
        None: None,
    }
    assert_column_results(spark, segments.size_segment, examples, "int")


def test_region_requires_full_prefecture_name(spark):
    examples = {
        "東京都": "kanto",
        "和歌山県": "kansai",
        "北海道": "other",
        "東京": "other",
        "": None,
        None: None,
    }
    assert_column_results(spark, segments.region_by_name, examples)


@pytest.mark.parametrize(
    "rule, passing, failing",
    [
        (rules.name_error, ["A", " "], ["", None]),
        (
            rules.number_error,
            [None, "", "1" * 13, "１" * 13, "1" * 13 + "\n"],
            ["1" * 12, "1" * 13 + "\r\n", "INVALID"],
        ),
        (
            rules.postal_error,
            [None, "", "150-0031", "1500031", "1500031\n"],
            ["15-00031", " 150-0031", "150－0031"],
        ),
    ],
)
def test_record_validation_rules(spark, rule, passing, failing):
    assert_column_results(
        spark,
        lambda column: rule(column).isNull(),
        dict.fromkeys(passing, True) | dict.fromkeys(failing, False),
    )


def test_language_errors_are_reported_in_order(spark):
    no_japanese_error = "no Japanese characters found (primary=%s)"
    examples = {
        "株式会社AcmeCorpは企業データを提供します。": [],
        "AcmeCorp provides data": [no_japanese_error % "latin"],
        "12345": [no_japanese_error % "unknown"],
        REPLACEMENT_CHAR * 3
        + " corrupted": [
            "mojibake / encoding corruption suspected",
            no_japanese_error % "latin",
        ],
        "": ["empty content"],
        None: ["empty content"],
    }
    assert_column_results(spark, language.language_errors, examples)


def test_non_japanese_text_can_be_allowed(spark):
    examples = {"AcmeCorp provides data": [], "12345": [], "": ["empty content"]}
    assert_column_results(
        spark,
        lambda column: language.language_errors(column, require_japanese=False),
        examples,
    )


def test_digit_only_text_is_not_displayable(spark):
    examples = {
        "ＡＢＣ": True,
        "中文": True,
        "abc": True,
        "12345": False,
        "。": False,
        "あ" + REPLACEMENT_CHAR: False,
        None: False,
    }
    assert_column_results(spark, language.is_displayable, examples)


def test_is_garbled_applies_count_and_density_thresholds_after_normalization(spark):
    examples = {
        "¤¤¤": True,
        "¤¤": False,
        "¤¤¤" + "a" * 11: True,
        "¤¤¤" + "a" * 12: False,
        "¼¼¼": False,
        None: False,
    }
    assert_column_results(
        spark, language.is_garbled, examples | {"あ" * 50_000 + REPLACEMENT_CHAR: True}
    )


def test_is_garbled_fast_path_has_no_false_negatives(spark):
    def is_mojibake_char(character):
        normalized = unicodedata.normalize("NFKC", character)
        return character == REPLACEMENT_CHAR or any(
            0x80 <= ord(char) <= 0xBF for char in normalized
        )

    assert apply_column_function(
        spark, language.is_garbled, [character * 3 for character in ASSIGNED_CHARS]
    ) == [*map(is_mojibake_char, ASSIGNED_CHARS)]


def test_undo_latin1_requires_complete_valid_byte_sequences(spark):
    assert_column_results(
        spark,
        language.undo_latin1,
        {
            to_mojibake("求人"): "求人",
            to_mojibake("求人")[:-1]: None,
            "求人": None,
            None: None,
        },
    )


@pytest.mark.parametrize("places", [3, 4])
def test_round_exact_matches_python_on_ties(spark, places):
    rng = random.Random(1)
    numbers = [step / 20_000 for step in range(20_001)] + [
        rng.uniform(-999, 999) for _ in range(5000)
    ]
    results = apply_column_function(
        spark, lambda column: round_exact(column, places), numbers, "double"
    )
    assert results == [round(number, places) for number in numbers]


def test_is_json_matches_strict_parser_on_mutated_documents(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_valid_json(document):
        try:
            json.loads(document, parse_constant=reject_constant)
        except ValueError:
            return False
        return True

    rng = random.Random(2)
    seeds = [
        '{"a": [1, -2.5e3, {"b": null}], "a": "x\\n\\"y"}',
        '[true, "あ", {}]',
        '"text"',
        "0",
        "null",
    ]
    fragments = [
        *"{}[],:\"'\\ \t\n0-.e",
        "",
        "",
        "NaN",
        "Infinity",
        "//",
        "] ",
        ',"k":1',
        ",1]",
    ]
    documents = [*seeds, "", " ", "1 2", "1,2", "{} {}", "{}]", "[1,]", "01"]
    for _ in range(5000):
        seed = rng.choice(seeds)
        offset = rng.randrange(len(seed) + 1)
        documents.append(
            seed[:offset]
            + rng.choice(fragments)
            + seed[offset + rng.choice([0, 0, 1, 3, 99]) :]
        )
    assert_column_results(
        spark,
        json_values.is_json,
        {document: is_valid_json(document) for document in documents} | {None: False},
    )


def test_json_members_preserve_types_and_use_last_duplicate_key(spark):
    def extract_members(document):
        parsed = json_values.parse_json_object(document, ["m", "n"])
        return array(
            json_values.get_string_member(parsed, "n"),
            json_values.get_integer_member(parsed, "n"),
        )

    examples = {
        '{"n": 52}': [None, "52"],
        '{"n": "52"}': ["52", None],
        '{"n": 1, "n": "two"}': ["two", None],
        '{"n": 1, "other": {"n": 2, "n": 3}}': [None, "1"],
        '{"m": [{"k": 1, "k": 2}], "n": "52"}': ["52", None],
        f'{{"n": {10**45}}}': [None, str(10**45)],
    }
    null_cases = [
        '{"n": 52.0}',
        '{"n": 5e1}',
        '{"n": 1, "n": null}',
        '{"N": 1}',
        '[{"n": 1}]',
        '{"n": 1} x',
        None,
    ]
    assert_column_results(
        spark, extract_members, examples | dict.fromkeys(null_cases, [None, None])
    )


def test_parse_instant_requires_timezone_and_valid_date(spark):
    equivalent = [
        "2026-06-01T09:00:00+09:00",
        "2026-06-01T00:00:00Z",
        "2026-06-01T09:00+0900",
        "2026-05-31T19:00:00.0-05",
    ]
    equivalent += [
        "20260601T000000Z",
        "20260601T0900+09",
        "2026-06-01T09:00:00,000+09:00",
    ]
    assert_column_results(
        spark,
        times.parse_instant,
        {"20260601T090000,5+0900": at("06-01T00:00:00.5"), "20260230T000000Z": None},
    )
    invalid = [
        "2026-06-01T00:00:00",
        "2026-06-01",
        "2026-02-30T00:00:00Z",
        "2026-06-01T25:00:00Z",
        "令和8年6月",
        None,
    ]
    assert_column_results(
        spark,
        times.parse_instant,
        dict.fromkeys(equivalent, at("06-01")) | dict.fromkeys(invalid),
    )


def test_utc_day_and_hour_ignore_session_timezone(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    end_of_day = at("06-30T23:59:59.999999")
    assert_column_results(
        spark,
        times.utc_day,
        {end_of_day: date(2026, 6, 30), before_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    assert_column_results(
        spark,
        times.utc_hour,
        {end_of_day: "23", before_epoch: "23", at("06-30T06:00"): "06"},
        "timestamp",
    )


def test_host_of_handles_unnormalized_urls(spark):
    examples = {
        "　HTTPS://WWW.A.example:8/x": "a.example",
        "www.www.b?q": "www.b",
        "ftp://c": "ftp",
        "/": "",
    }
    assert_column_results(spark, host_of, examples)


def test_exact_sum_raises_on_overflow(spark):
    amounts_df = spark.range(3).selectExpr(
        "if(id > 0, 5000000000000000000, NULL) AS amount"
    )
    assert amounts_df.limit(2).agg(exact_sum(col("amount"))).first()[0] == 5 * 10**18
    with pytest.raises(Exception, match="overflows"):
        amounts_df.agg(exact_sum(col("amount"))).first()
