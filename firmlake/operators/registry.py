"""Parse and validate raw JSON lines from the government company registry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, size, when

from firmlake.functions import rules
from firmlake.functions.json_values import (
    get_member,
    get_truthy_member,
    get_integer_member,
    parse_json_object,
    get_string_member,
)
from firmlake.functions.times import parse_instant

TEXT_FIELDS = (
    "corporate_number",
    "company_name",
    "address",
    "postal_code",
    "industry_code",
)
INTEGER_FIELDS = {"employee_count": "int", "capital_amount": "bigint"}
FIELDS = (*TEXT_FIELDS, *INTEGER_FIELDS, "updated_at")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into typed columns and add a ``status`` of ``parsed`` or ``malformed``.

    A field of the wrong type becomes null without marking the line malformed. Codes sent as integers are kept.
    """
    record = col("_record")
    fields = {
        "status": when(record.isNull(), "malformed").otherwise("parsed"),
        **{
            name: coalesce(
                get_string_member(record, name), get_integer_member(record, name)
            )
            for name in TEXT_FIELDS
        },
        **{
            name: get_integer_member(record, name).try_cast(data_type)
            for name, data_type in INTEGER_FIELDS.items()
        },
        "updated_at": parse_instant(get_string_member(record, "updated_at")),
    }
    return (
        lines.withColumn("_record", parse_json_object(col("raw_line"), FIELDS))
        .withColumns(fields)
        .drop("_record")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Apply the record validation rules, adding ``errors`` and ``passed`` columns.

    Rules run on the raw JSON, because type conversion would hide invalid values such as the string ``"52"``.
    """
    record = col("_record")
    validated_fields = (
        "company_name",
        "corporate_number",
        "postal_code",
        "employee_count",
    )
    is_valid_headcount = (
        get_integer_member(record, "employee_count")
        .rlike(r"\A(?:[0-9]+|-0)\z")
        .eqNullSafe(True)
    )
    errors = rules.build_error_array(
        rules.name_error(get_truthy_member(record, "company_name")),
        rules.number_error(get_truthy_member(record, "corporate_number")),
        rules.postal_error(get_truthy_member(record, "postal_code")),
        when(
            get_member(record, "employee_count").isNotNull() & ~is_valid_headcount,
            rules.HEADCOUNT_ERROR,
        ),
    )
    return (
        lines.withColumn(
            "_record", parse_json_object(col("raw_line"), validated_fields)
        )
        .withColumn(
            "errors",
            when(record.isNull(), array(lit("malformed line"))).otherwise(errors),
        )
        .withColumn("passed", size("errors") == 0)
        .drop("_record")
    )
