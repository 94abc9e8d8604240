"""Sales segments: company size and region."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from firmlake.functions.text import is_non_empty

# Minimum headcounts for the mid-market and enterprise segments.
MID_MARKET_MIN_EMPLOYEES = 50
ENTERPRISE_MIN_EMPLOYEES = 300

# Prefectures in the two main sales regions, keyed by JIS code.
REGIONS = {
    "kanto": {
        "08": "茨城県",
        "09": "栃木県",
        "10": "群馬県",
        "11": "埼玉県",
        "12": "千葉県",
        "13": "東京都",
        "14": "神奈川県",
    },
    "kansai": {
        "25": "滋賀県",
        "26": "京都府",
        "27": "大阪府",
        "28": "兵庫県",
        "29": "奈良県",
        "30": "和歌山県",
    },
}


def size_segment(employees: Column) -> Column:
    """Bucket a headcount into ``small``, ``mid`` or ``enterprise``; return null if it is unknown."""
    return (
        when(employees >= ENTERPRISE_MIN_EMPLOYEES, "enterprise")
        .when(employees >= MID_MARKET_MIN_EMPLOYEES, "mid")
        .when(employees.isNotNull(), "small")
    )


def region_by_name(prefecture: Column) -> Column:
    """Map a full prefecture name to its region: ``other`` if unmatched, null if the input is null or empty."""
    return _lookup_region(
        prefecture,
        {region: list(prefectures.values()) for region, prefectures in REGIONS.items()},
    )


def get_region_by_code(code: Column) -> Column:
    """Map a two-digit prefecture code to its region: ``other`` if unmatched, null if the input is null or empty."""
    return _lookup_region(
        code, {region: list(prefectures) for region, prefectures in REGIONS.items()}
    )


def _lookup_region(value: Column, values_by_region: dict[str, list[str]]) -> Column:
    region_matches = [
        when(value.isin(values), region) for region, values in values_by_region.items()
    ]
    return coalesce(*region_matches, when(is_non_empty(value), "other"))
