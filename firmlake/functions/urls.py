"""URL handling for the crawler."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract

from firmlake.functions.text import strip

# Scheme, authority, path and query, each with its delimiter (RFC 3986, appendix B).
_URL_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?")


def host_of(url: Column) -> Column:
    """Extract the lowercase host from a user-entered URL. The scheme is optional and ``www.`` is removed."""
    return regexp_extract(lower(strip(url)), r"\A(?:https?://)?(?:www\.)?([^/?#:]*)", 1)


def resolve_link(base_url: str, href: str) -> str | None:
    """Resolve a link to an absolute HTTP(S) URL without its fragment; return None for any other target.

    This strictly follows RFC 3986 section 5.2, because URLs are compared exactly and ``urljoin``
    also drops empty segments and queries.
    """
    scheme, authority, path, query = _URL_PATTERN.match(href.strip(" \t\n\f\r")).groups(
        ""
    )
    if not scheme:
        scheme, base_authority, base_path, base_query = _URL_PATTERN.match(
            base_url
        ).groups("")
        if not authority and not path:
            return _build_web_url(
                scheme, base_authority, base_path + (query or base_query)
            )
        if not authority and not path.startswith("/"):
            path = f"{base_path.rpartition('/')[0]}/{path}"
        authority = authority or base_authority
    return _build_web_url(scheme, authority, _remove_dot_segments(path) + query)


def _build_web_url(scheme: str, authority: str, path_and_query: str) -> str | None:
    is_valid = (
        scheme in ("http:", "https:")
        and authority
        and ("[" in authority) == ("]" in authority)
    )
    return scheme + authority + path_and_query if is_valid else None


def _remove_dot_segments(path: str) -> str:
    if "/." not in path:
        return path
    segments = path.split("/")[1:]
    resolved_segments: list[str] = []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment != ".":
            resolved_segments.append(segment)
    if segments[-1] in (".", ".."):
        resolved_segments.append("")
    return "/" + "/".join(resolved_segments)
