"""Tests for parsing crawled pages. All markup, valid or malformed, is synthetic."""

import hashlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from firmlake.functions.markup import HtmlExtractor, Selector, decode_page
from firmlake.functions.urls import resolve_link
from firmlake.operators.pages import ProfileSelectors, extract_profiles
from firmlake.plans import ingestion
from firmlake.sources.tables import CRAWL_PAGES
from tests.brute_force import ParsedPage, compute_crawl_depths, read_rows
from tests.support import at, make_df, values


def select_values(page, selector):
    return [
        value for _, value in HtmlExtractor([Selector.parse(selector)]).values(page)
    ]


@pytest.mark.parametrize(
    "page, expected",
    [
        ('<p class="y x"> A <b>B</b> C</p>', [" A "]),
        ("<P CLASS=x><span>logo</span>A</P>", ["A"]),
        ("<p class='x'><img src=a></img><br/>A", ["A"]),
        ('<p class="x"><!-- note -->A<!-- note -->B</p>', ["A"]),
        ('<p class="x">A &amp; B&nbsp;&#x41;&ampC 1 < 2</p>', ["A & B\xa0A&C 1 < 2"]),
        ('<p title="a>b" class="x" class="y">A</p>', ["A"]),
        ('<p class="x"></p>no<p class="x">B</p>', ["B"]),
        ('<div class="x"><p class="x">inner</p>outer</div>', ["inner", "outer"]),
        ('<div class="x"><div>no</div><ul><li>no<li>no</ul>A</div>', ["A"]),
        ('<dl><dd class="x"><dt>no</dt>no</dl>', []),
        ('<div><p class="x"></div>no', []),
        ('<div class="x"></span>東京都港区</div>', ["東京都港区"]),
        ('<h1 class="x"><b>no</b></b>青空</h1>', ["青空"]),
        ('<p class="x"><script>if (a < b) "</p>"</script>A</p>', ["A"]),
        (
            '<!-- <p class="x">no</p> --><script>"<p class=x>no</p>"</SCRIPT ><p class="xx">no</p>',
            [],
        ),
        (
            '<a title="<p class=x>no">no</a><p class="X">no</p><!-- <p class="x">never closed',
            [],
        ),
        ('<p class="x">cut he', ["cut he"]),
        ('<p class="x">A</p', ["A"]),
        ('<p class="x">A</ p>B', ["A"]),
        ('<p class="x', []),
        ("", []),
    ],
)
def test_extracts_first_direct_text_node_of_each_selected_element(page, expected):
    assert select_values(page, ".x") == expected


@given(
    st.lists(
        st.sampled_from(
            [
                "<div>",
                "<b>",
                "<div class=x>",
                "<span class=x>",
                "</div>",
                "</b>",
                "</span>",
                "#",
            ]
        )
    )
)
def test_unmatched_end_tag_handling_matches_stdlib_parser(fragments):
    page = "".join(
        str(index) if fragment == "#" else fragment
        for index, fragment in enumerate(fragments)
    )
    assert next(iter(select_values(page, ".x")), None) == ParsedPage(
        {"url": "", "body": page.encode(), "charset": None}
    ).text("x")


def test_attributes_are_decoded_but_not_stripped():
    page = '<a class=x href=" ?a=1&amp;b=2&copy=3 "><a class=x><b class=x href=no><A CLASS=x HREF=/u/><a class=x href>'
    assert select_values(page, "a.x[href]") == [" ?a=1&b=2&copy=3 ", "/u/", ""]


def test_unsupported_selectors_are_rejected():
    with pytest.raises(ValueError, match="selector"):
        Selector.parse("div > p")


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/\"'=&#;!- ",
                "<p class=x>",
                "</p>",
                "<!--",
                "<script>",
                "&#" + "9" * 5000,
            ]
        )
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    select_values("".join(fragments), ".x")
    select_values("".join(fragments), "[class]")


@pytest.mark.parametrize(
    "unit",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<div class=x>",
        "<div class=x></b>",
        "&a",
    ],
)
def test_long_malformed_pages_parse_in_linear_time(unit):
    select_values("<p class=x>" + unit * 100_000, ".x")


def test_invalid_bytes_decode_to_replacement_characters():
    assert decode_page("青空".encode("shift_jis"), "shift_jis") == "青空"
    assert decode_page("青空".encode()[:-1], None) == "青" + chr(0xFFFD)
    assert (
        decode_page("㈱髙①".encode("cp932"), "shift_jis", shift_jis="cp932") == "㈱髙①"
    )


# Examples from RFC 3986 section 5.4, plus links that do not resolve to a web page.
@pytest.mark.parametrize(
    "href, expected",
    {
        "g": "http://a/b/c/g",
        "./g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "g;x=1/../y": "http://a/b/c/y",
        "..g": "http://a/b/c/..g",
        "g?y/../x#s": "http://a/b/c/g?y/../x",
        " x//y? \n": "http://a/b/c/x//y?",
        "https://H/./p": "https://H/p",
        "mailto:a@b": None,
        "HTTP://a/": None,
        "http://[broken": None,
    }.items(),
)
def test_resolve_link_follows_rfc_3986(href, expected):
    assert resolve_link("http://a/b/c/d;p?q", href) == expected


def test_extract_profiles_accepts_custom_selectors(spark):
    pages_df = make_df(
        spark,
        CRAWL_PAGES,
        [(1, "u", at("06-30"), None, b"<title> A </title><i data-id=7>")],
    )
    profiles_df = extract_profiles(
        pages_df, ProfileSelectors(company_name="title", corporate_number="i[data-id]")
    )
    assert values(profiles_df, "company_name", "corporate_number", "address") == [
        ("A", "7", None)
    ]


def test_ingested_profiles_match_stdlib_parser(spark, tables):
    expected = {
        fetch["fetch_id"]: {
            "fetch_id": fetch["fetch_id"],
            "source": "corporate_profile",
            "crawl_url": fetch["url"],
            "crawl_timestamp": fetch["fetched_at"],
            "content_hash": hashlib.sha256(fetch["body"]).hexdigest(),
            **ParsedPage(fetch).profile(),
            "raw_html_length": len(fetch["body"]),
            "dt": fetch["fetched_at"].date(),
            "hour": f"{fetch['fetched_at']:%H}",
        }
        for fetch in read_rows(tables, "crawl_pages")
    }
    actual = (
        ingestion.crawl_corporate_sites(spark, tables)
        .toArrow()
        .sort_by("fetch_id")
        .to_pylist()
    )
    assert actual == [expected[fetch_id] for fetch_id in sorted(expected)]


def test_crawl_yield_matches_reference_aggregation(spark, tables):
    pages_by_hour = defaultdict(list)
    for fetch in read_rows(tables, "crawl_pages", key="fetch_id"):
        populated = [
            value not in (None, "") for value in ParsedPage(fetch).profile().values()
        ]
        pages_by_hour[fetch["fetched_at"].date(), f"{fetch['fetched_at']:%H}"].append(
            (len(fetch["body"]), *populated)
        )
    expected = []
    for hour, pages in sorted(pages_by_hour.items()):
        total_bytes, *populated = map(sum, zip(*pages))
        expected.append(
            (
                *hour,
                len(pages),
                total_bytes,
                *(count / len(pages) for count in populated),
            )
        )
    assert values(ingestion.crawl_yield(spark, tables)) == expected


def test_link_edges_and_frontier_match_reference_traversal(spark, tables):
    fetches = sorted(
        read_rows(tables, "crawl_pages"),
        key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]),
    )
    latest_by_url = {fetch["url"]: fetch for fetch in fetches}
    link_counts = Counter(
        (url, target)
        for url, fetch in latest_by_url.items()
        for target in ParsedPage(fetch).links()
    )
    edges = sorted(
        (*edge, count, edge[1] in latest_by_url) for edge, count in link_counts.items()
    )
    assert values(ingestion.link_edges(spark, tables)) == edges

    start_urls_csv = ",".join(
        run["start_urls"] or "" for run in read_rows(tables, "crawl_runs")
    )
    depth_by_url = compute_crawl_depths(
        filter(None, map(str.strip, start_urls_csv.split(","))), link_counts
    )
    frontier = sorted(
        (url, depth, url in latest_by_url) for url, depth in depth_by_url.items()
    )
    assert values(ingestion.link_frontier(spark, tables)) == frontier
