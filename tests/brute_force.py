"""Brute-force Python reference implementations of logic that cannot be expressed in SQL."""

import re
import unicodedata
from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin

import pyarrow.parquet as pq

from firmlake.sources.tables import table_path


def read_rows(tables_dir, table_name, key=None):
    rows = pq.read_table(table_path(tables_dir, table_name)).to_pylist()
    return list({row[key]: row for row in rows}.values()) if key else rows


def normalized_name(name):
    return (
        name
        and unicodedata.normalize("NFKC", name)
        .replace("株式会社", "")
        .replace("(株)", "")
        .strip()
    )


def similarity(left, right):
    left_trigrams, right_trigrams = (
        {f"  {name} "[start : start + 3] for start in range(len(name) + 1)}
        for name in (left, right)
    )
    return len(left_trigrams & right_trigrams) / len(left_trigrams | right_trigrams)


def compute_crawl_depths(seed_urls, edges):
    depths, frontier = {}, set(seed_urls)
    while frontier:
        depths |= dict.fromkeys(frontier, max(depths.values(), default=-1) + 1)
        frontier = {
            target for source, target in edges if source in frontier
        } - depths.keys()
    return depths


class ParsedPage(HTMLParser):
    """A crawled page parsed with the standard library's HTML parser."""

    def __init__(self, page):
        super().__init__()
        self.url = page["url"]
        self.elements = []
        self.texts = []
        self.open = []
        self.feed(
            page["body"].decode(
                "shift_jis" if page["charset"] == "shift_jis" else "utf-8", "replace"
            )
        )
        self.close()

    def handle_starttag(self, tag, attrs):
        element = {
            "tag": tag,
            "classes": dict(attrs).get("class", "").split(),
            **dict(attrs),
        }
        self.elements.append(element)
        if tag != "br":
            self.open.append(element)

    def handle_endtag(self, tag):
        while (
            any(element["tag"] == tag for element in self.open)
            and self.open.pop()["tag"] != tag
        ):
            pass

    def handle_data(self, data):
        self.texts += [(element, data) for element in self.open[-1:]]

    def text(self, css_class, tag=None):
        matches = (
            text
            for parent, text in self.texts
            if css_class in parent["classes"] and tag in (None, parent["tag"])
        )
        return next(map(str.strip, matches), None)

    def profile(self):
        corporate_numbers = (
            element["data-corporate-number"]
            for element in self.elements
            if "data-corporate-number" in element
        )
        headcount = re.sub(r"\D", "", self.text("employee-count") or "")
        return {
            "company_name": self.text("company-name", "h1") or "",
            "corporate_number": next(corporate_numbers, None),
            "address": self.text("address"),
            "employee_count": (
                int(headcount) if headcount and int(headcount) < 2**31 else None
            ),
            "business_description": self.text("business-description"),
        }

    def links(self):
        anchors = [
            element
            for element in self.elements
            if element["tag"] == "a" and "company-link" in element["classes"]
        ]
        urls = [
            urldefrag(urljoin(self.url, anchor["href"].strip())).url
            for anchor in anchors
        ]
        return [url for url in urls if url.startswith(("http://", "https://"))]
