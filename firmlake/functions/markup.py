"""Extract values from a fetched HTML page; ``operators.pages`` applies this to Arrow batches.

Real pages are not well-formed XML and may be Shift JIS, so Spark's built-in functions cannot parse them. This
parser makes one linear pass over the tags without building a DOM tree, and accepts arbitrary bytes.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from html.entities import html5
from itertools import repeat
from typing import NamedTuple

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE
_MARKUP_TEMPLATE = r"""<(?:
      (?P<closing>%s)
      (?P<tag> (?P<plain>(?<=<)(?:script|style|textarea|title))(?![^\s/>]) | [a-z][^\s/>]*+ )
      (?P<attributes> (?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+ )  # quoted values may hold ">"
      (?P<complete>>?)                                                    # empty if the page is cut here
      (?(plain) (?P<text>.*?)(?=</(?P=plain)[\s/>]|\Z) )                  # these elements hold no tags
    | !-- (?: -?> | .*?(?:--!?>|\Z) )                                     # a comment
    | (?: [!?] | /(?=[^a-z]) ) [^>]*+>?                                   # a declaration, or junk
)"""
_ANY_MARKUP = re.compile(_MARKUP_TEMPLATE % "/?" + r"|\Z", _FLAGS | re.VERBOSE)
_OPENING_MARKUP = re.compile(_MARKUP_TEMPLATE % "", _FLAGS | re.VERBOSE)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _FLAGS
)
_CLASS = re.compile(r"\S+", _FLAGS)
_ENTITY = re.compile(r"&(#\d{1,20}(?!\d);?|#x[\da-f]+;?|[a-z\d]+[;=]?)", _FLAGS)
_SELECTOR = re.compile(r"([\w-]+)?(?:\.([\w-]+))?(?:\[([\w-]+)\])?")

# HTML elements that cannot have content.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# HTML elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "p": "address dd div dl dt footer form h1 h2 h3 h4 h5 h6 hr li ol p section table td th tr ul".split(),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
}


class Selector(NamedTuple):
    """A ``tag.class[attribute]`` selector; each part is optional. Selects the attribute if given, else direct text."""

    tag: str
    css_class: str
    attribute: str

    @classmethod
    def parse(cls, text: str) -> "Selector":
        """Parse a selector string into its parts."""
        match = _SELECTOR.fullmatch(text)
        if not text or not match:
            raise ValueError(
                f"expected a selector of the form tag.class[attribute], got {text!r}"
            )
        tag, css_class, attribute = match.groups("")
        return cls(tag.lower(), css_class, attribute.lower())


def decode_page(body: bytes, charset: str | None, shift_jis: str = "shift_jis") -> str:
    """Decode a page using its declared charset, defaulting to UTF-8. Invalid bytes become U+FFFD.

    ``shift_jis`` is the codec for pages that declare it; ``cp932`` also decodes vendor characters such as ㈱ and ①.
    """
    return body.decode(shift_jis if charset == "shift_jis" else "utf-8", "replace")


class HtmlExtractor:
    """Applies selectors to many pages. Tags repeat within a site, so match results are cached."""

    def __init__(self, selectors: Sequence[Selector]):
        self._selectors = selectors
        self._telltale = re.compile(
            "|".join(s.css_class or s.attribute or s.tag for s in selectors).lower()
        )
        self._matches = lru_cache(maxsize=4096)(self._match)

    def first_values(self, page: str) -> list[str | None]:
        """Return the first value matched by each selector, or None if it has no match."""
        values_by_index: dict[int, str] = {}
        for index, value in self.values(page):
            values_by_index.setdefault(index, value)
            if len(values_by_index) == len(self._selectors):
                break
        return [values_by_index.get(index) for index in range(len(self._selectors))]

    def values(self, page: str) -> Iterator[tuple[int, str]]:
        """Yield (selector index, value) for each selected attribute or first direct text node, in document order.

        Nesting is tracked only from a selected element to its text; elsewhere only start tags are scanned.
        """
        # Open elements, each with the indices of the selectors still waiting for its text.
        stack: list[tuple[str, Sequence[int]]] = []
        position, ancestors = 0, None
        while position < len(page) and (
            match := (_ANY_MARKUP if stack else _OPENING_MARKUP).search(page, position)
        ):
            if stack and match.start() > position:
                tag, text_selectors = stack.pop()
                yield from zip(
                    text_selectors,
                    repeat(_unescape_text(page[position : match.start()])),
                )
                if stack:
                    stack.append((tag, ()))
            position = match.end()
            closing, tag, _, attributes, complete, plain_text = match.groups()
            if not complete:
                continue
            tag, text_selectors, attribute_matches = self._matches(tag, attributes)
            if stack and closing and stack[-1][0] != tag:
                ancestors = ancestors or _OpenElementStack(page)
                if not ancestors.include(tag, match.start()):
                    continue
            if stack:
                _close_elements(stack, tag, bool(closing))
            if closing:
                continue
            yield from attribute_matches
            if plain_text and text_selectors:
                yield from zip(text_selectors, repeat(_unescape_text(plain_text)))
                text_selectors = ()
            if (text_selectors or stack) and tag not in _VOID_ELEMENTS:
                stack.append((tag, text_selectors))

    def _match(
        self, tag: str, attributes: str
    ) -> tuple[str, Sequence[int], Sequence[tuple[int, str]]]:
        """Return a start tag's name, the indices of matching text selectors, and the selected attribute values."""
        tag = tag.lower()
        text_selectors = []
        attribute_matches = []
        if self._telltale.search(tag + attributes.lower()):
            # For duplicate attributes, keep the first value.
            values = {
                name.lower(): a or b or c
                for name, a, b, c in reversed(_ATTRIBUTE.findall(attributes))
            }
            classes = ["", *_CLASS.findall(values.get("class", ""))]
            for index, (selector_tag, css_class, attribute) in enumerate(
                self._selectors
            ):
                if css_class in classes and selector_tag in ("", tag):
                    if not attribute:
                        text_selectors.append(index)
                    elif attribute in values:
                        attribute_matches.append(
                            (
                                index,
                                _ENTITY.sub(
                                    _decode_attribute_entity, values[attribute]
                                ),
                            )
                        )
        return tag, text_selectors, attribute_matches


class _OpenElementStack:
    """Tracks all open elements of a page. Built lazily, since it is only needed to detect unmatched end tags."""

    def __init__(self, page: str):
        self._tags = (
            match for match in _ANY_MARKUP.finditer(page) if match["complete"]
        )
        self._open: list[tuple[str, Sequence[int]]] = []
        self._counts: Counter[str] = Counter()

    def include(self, tag: str, position: int) -> bool:
        """Return true if the end tag at this position closes an open element. Positions must increase across calls."""
        for match in self._tags:
            name = match["tag"].lower()
            is_open = self._counts[tag] > 0
            if not match["closing"] or self._counts[name]:
                self._counts.subtract(
                    _close_elements(self._open, name, bool(match["closing"]))
                )
            if not match["closing"] and name not in _VOID_ELEMENTS:
                self._open.append((name, ()))
                self._counts[name] += 1
            if match.start() >= position:
                return is_open
        return False


def _close_elements(
    stack: list[tuple[str, Sequence[int]]], tag: str, is_end_tag: bool
) -> list[str]:
    """Pop and return the tags closed by ``tag``. An end tag not on the stack is an ancestor's and closes them all."""
    closed: list[str] = []
    while stack and (
        closed[-1:] != [tag]
        if is_end_tag
        else tag in _IMPLICITLY_CLOSED_BY.get(stack[-1][0], ())
    ):
        closed.append(stack.pop()[0])
    return closed


def _unescape_text(text: str) -> str:
    return (
        _ENTITY.sub(lambda entity: html.unescape(entity[0]), text)
        if "&" in text
        else text
    )


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode only complete entities in attribute values, so that ``?a=1&copy=2`` is preserved in a link."""
    return (
        html.unescape(entity[0])
        if entity[1].startswith("#") or entity[1] in html5
        else entity[0]
    )
