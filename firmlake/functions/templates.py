"""Text templates that need no language model. Each renders a struct of company facts as Japanese text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    format_string,
    get,
    lit,
    regexp_replace,
    rint,
    when,
    year,
)

from firmlake.functions.json_values import to_json_object
from firmlake.functions.language import CONTINUATION_BYTE_PATTERN
from firmlake.functions.numbers import clamped_ratio
from firmlake.functions.segments import ENTERPRISE_MIN_EMPLOYEES
from firmlake.functions.text import empty_to_null

TEMPLATE_VERSION = "template-1"

# Lead scoring rubric: each fact's maximum points, and the value at which that maximum is reached.
LEAD_RUBRIC = {
    "job_postings_30d": (40, 5),
    "funding_events_90d": (25, 1),
    "news_mentions_30d": (15, 3),
    "employee_count": (20, ENTERPRISE_MIN_EMPLOYEES),
}
# An unmatched lead gets a few points for each submitted field that could still identify its company.
TRACEABILITY_RUBRIC = {"has_number": 8, "has_website": 8, "has_prefecture": 4}


def summary_template(facts: Column) -> Column:
    """Render a company summary, omitting sentences whose fact is unknown."""
    return _join_sentences(
        concat(coalesce(facts["company_name"], lit("この企業")), lit("の概要です。")),
        _add_prefix_suffix(year(facts["founded_date"]), "設立は", "年です。"),
        _add_prefix_suffix(
            when(facts["employee_count"] > 0, facts["employee_count"]),
            "従業員は",
            "名です。",
        ),
        _add_prefix_suffix(
            facts["activity_count"], "これまでに", "件の動きが確認されています。"
        ),
        _add_prefix_suffix(
            empty_to_null(array_join(facts["headlines"], "」「")),
            "最近の話題は「",
            "」です。",
        ),
    )


def opener_template(facts: Column) -> Column:
    """Render a sales opener: a greeting based on deal history, the latest headline, and a call to action."""
    greeting = (
        when(
            facts["deals_open"] > 0,
            "現在のご提案をご検討いただき、ありがとうございます。",
        )
        .when(facts["deals_won"] > 0, "いつもお取引いただき、ありがとうございます。")
        .when(
            facts["deals_lost"] > 0,
            "以前はご提案の機会をいただき、ありがとうございました。",
        )
        .otherwise("初めてご連絡いたします。")
    )
    return _join_sentences(
        concat_ws(" ", facts["company_name"], lit("ご担当者様、")),
        greeting,
        _add_prefix_suffix(
            get(facts["headlines"], 0), "「", "」のお知らせを拝見しました。"
        ),
        lit("お役に立てる点について、少しお時間をいただけないでしょうか。"),
    )


def lead_rubric(facts: Column) -> Column:
    """Score a lead with the fixed rubric, returning JSON in the same format as a model response."""
    score = sum(
        points * clamped_ratio(facts[fact], cap)
        for fact, (points, cap) in LEAD_RUBRIC.items()
    )
    reason = format_string(
        "直近30日の求人は%d件、ニュースは%d件、直近90日の資金調達は%d件です。",
        facts["job_postings_30d"],
        facts["news_mentions_30d"],
        facts["funding_events_90d"],
    )
    traceability = sum(
        when(facts[fact], points).otherwise(0)
        for fact, points in TRACEABILITY_RUBRIC.items()
    )
    return to_json_object(
        when(facts["matched"], rint(score).cast("int"))
        .otherwise(traceability)
        .alias("score"),
        when(facts["matched"], reason)
        .otherwise("該当する企業がないため、入力内容のみで評価しました。")
        .alias("reason"),
    )


def _add_prefix_suffix(value: Column, prefix: str, suffix: str) -> Column:
    return concat(lit(prefix), value.cast("string"), lit(suffix))


def _join_sentences(*parts: Column) -> Column:
    """Concatenate non-null parts and remove continuation bytes, which combined could exceed the mojibake threshold."""
    return regexp_replace(concat_ws("", *parts), CONTINUATION_BYTE_PATTERN, "")
