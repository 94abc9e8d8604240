"""Derive company profiles, links, content changes and the crawl frontier from fetched pages."""

from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    octet_length,
    pandas_udf,
    sha2,
    split,
    struct,
    when,
)

from firmlake.functions.markup import HtmlExtractor, Selector, decode_page
from firmlake.functions.text import is_non_empty, joined_integer, strip
from firmlake.functions.times import (
    MICROS_PER_MINUTE,
    truncate_to_period,
    utc_day,
    utc_hour,
)
from firmlake.functions.urls import resolve_link
from firmlake.operators.graph import find_reachable_nodes
from firmlake.operators.ordering import top_per_key, with_lag
from firmlake.operators.skew import repartition_if_small, salted_join
from firmlake.sources.files import checkpoint_dataframe

PROFILE_SOURCE = "corporate_profile"
LINK_SELECTOR = "a.company-link[href]"


class ProfileSelectors(NamedTuple):
    """CSS selectors for the fields of a company profile page."""

    company_name: str = "h1.company-name"
    corporate_number: str = "[data-corporate-number]"
    address: str = ".address"
    employee_count: str = ".employee-count"
    business_description: str = ".business-description"


def extract_profiles(
    pages: DataFrame,
    selectors: ProfileSelectors = ProfileSelectors(),
    shift_jis: str = "shift_jis",
) -> DataFrame:
    """Extract one crawl item per fetch, with each field's first value and provenance, even for malformed pages.

    Duplicate fetches are dropped after parsing, because the items are far smaller to shuffle than the pages.
    See ``decode_page`` for ``shift_jis``.
    """
    parsed_selectors = [Selector.parse(selector) for selector in selectors]

    @pandas_udf("array<string>")
    def extract_first_values(bodies: pd.Series, charsets: pd.Series) -> pd.Series:
        extractor = HtmlExtractor(parsed_selectors)
        return pd.Series(
            [
                extractor.first_values(decode_page(*page, shift_jis))
                for page in zip(bodies, charsets)
            ]
        )

    fields = {name: col("found")[index] for index, name in enumerate(selectors._fields)}
    return (
        repartition_if_small(pages, pages)
        .withColumn("found", extract_first_values("body", "charset"))
        .select(
            "fetch_id",
            lit(PROFILE_SOURCE).alias("source"),
            col("url").alias("crawl_url"),
            col("fetched_at").alias("crawl_timestamp"),
            sha2("body", 256).alias("content_hash"),
            coalesce(strip(fields["company_name"]), lit("")).alias("company_name"),
            fields["corporate_number"].alias("corporate_number"),
            strip(fields["address"]).alias("address"),
            joined_integer(fields["employee_count"]).alias("employee_count"),
            strip(fields["business_description"]).alias("business_description"),
            octet_length("body").alias("raw_html_length"),
            utc_day(col("fetched_at")).alias("dt"),
            utc_hour(col("fetched_at")).alias("hour"),
        )
        .distinct()
    )


def compute_field_fill_rates(items: DataFrame) -> DataFrame:
    """Compute the page count, HTML bytes and field fill rates of crawl items per day and hour.

    A drop in all rates indicates an outage; a drop in one means its selector no longer matches the markup.
    """
    fill_rates = [
        avg(is_non_empty(col(field).cast("string")).cast("int")).alias(f"{field}_share")
        for field in ProfileSelectors._fields
    ]
    html_bytes = F.sum("raw_html_length").alias("html_bytes")
    return items.groupBy("dt", "hour").agg(
        count("*").alias("pages"), html_bytes, *fill_rates
    )


def extract_page_links(pages: DataFrame, selector: str = LINK_SELECTOR) -> DataFrame:
    """Extract web links from each URL's latest fetch as ``from_url``, ``to_url`` and an ``anchors`` count."""
    parsed_selector = Selector.parse(selector)

    @pandas_udf("array<string>")
    def extract_links(
        urls: pd.Series, bodies: pd.Series, charsets: pd.Series
    ) -> pd.Series:
        matches = map(
            HtmlExtractor([parsed_selector]).values, map(decode_page, bodies, charsets)
        )
        resolved = (
            [resolve_link(url, href) for _, href in hrefs]
            for url, hrefs in zip(urls, matches)
        )
        return pd.Series([list(filter(None, targets)) for targets in resolved])

    # Parsing a page costs far more than shuffling it, so drop older fetches before parsing.
    latest_pages = top_per_key(pages, ["url"], [desc("fetched_at"), desc("fetch_id")])
    return (
        repartition_if_small(latest_pages, pages)
        .select(
            col("url").alias("from_url"),
            explode(extract_links("url", "body", "charset")).alias("to_url"),
        )
        .groupBy("from_url", "to_url")
        .agg(count("*").alias("anchors"))
    )


def build_link_graph(pages: DataFrame, selector: str = LINK_SELECTOR) -> DataFrame:
    """Return the links from ``extract_page_links``, flagging whether each target URL has been fetched."""
    links = checkpoint_dataframe(extract_page_links(pages, selector))
    fetched_urls = pages.select(
        col("url").alias("to_url"), lit(True).alias("target_fetched")
    ).distinct()
    flagged_links = salted_join(links, fetched_urls, ["to_url"], ["from_url"]).fillna(
        {"target_fetched": False}
    )
    return flagged_links.select(*links.columns, "target_fetched")


def start_urls(runs: DataFrame) -> DataFrame:
    """Return the distinct URLs in the runs' comma-separated ``start_urls``, with usage counts and first/last use."""
    return (
        runs.withColumn("piece", explode(split("start_urls", ",")))
        .withColumn("url", strip(col("piece")))
        .where(is_non_empty(col("url")))
        .groupBy("url")
        .agg(
            count("*").alias("mentions"),
            count_distinct("run_id").alias("runs"),
            F.min("started_at").alias("first_started_at"),
            F.max("started_at").alias("last_started_at"),
        )
    )


def find_reachable_urls(
    runs: DataFrame, pages: DataFrame, selector: str = LINK_SELECTOR
) -> DataFrame:
    """Return every URL reachable from the start URLs, with its link ``depth`` and a ``fetched`` flag."""
    edges = extract_page_links(pages, selector).withColumnsRenamed(
        {"from_url": "source", "to_url": "target"}
    )
    reachable = find_reachable_nodes(
        start_urls(runs).withColumnRenamed("url", "node"), edges
    )
    fetched_urls = pages.select("url", lit(True).alias("fetched")).distinct()
    return (
        reachable.withColumnRenamed("node", "url")
        .join(fetched_urls, "url", "left")
        .fillna({"fetched": False})
    )


def summarize_page_changes(pages: DataFrame) -> DataFrame:
    """Count content changes between consecutive fetches of each URL and report when it last changed."""
    fetches = pages.select(
        "url", "fetched_at", "fetch_id", sha2("body", 256).alias("digest")
    ).distinct()
    fetches = fetches.withColumn(
        "minute", truncate_to_period(col("fetched_at"), MICROS_PER_MINUTE)
    )
    lagged = with_lag(
        fetches, ["url"], ["fetched_at", "fetch_id"], "minute", "digest", "previous"
    )
    has_changed = col("digest") != col("previous")
    versions = lagged.groupBy("url", "digest").agg(
        count("*").alias("fetches"),
        count_if(has_changed).alias("changes"),
        F.max(struct("fetched_at", "fetch_id")).alias("last_fetch"),
        F.max(when(has_changed, col("fetched_at"))).alias("last_changed_at"),
    )
    return versions.groupBy("url").agg(
        F.sum("fetches").alias("fetches"),
        count("*").alias("versions"),
        F.sum("changes").alias("changes"),
        max_by("digest", "last_fetch").alias("latest_hash"),
        F.max("last_fetch.fetched_at").alias("last_fetched_at"),
        F.max("last_changed_at").alias("last_changed_at"),
    )
