"""Training windows for the PII tagger, built from labelled spans and their context.

Labelled values are augmented with obfuscated and localised formats, so the tagger learns what the regex patterns miss.
Some are replaced with hard negatives, so it learns that not every number is PII.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np

from firmlake.llm.pii_patterns import PII_KINDS, Span
from firmlake.llm.tagger import encode_symbols

WINDOW = 72
PLAIN, NUMERIC = "plain", "numeric"
_BATCH_WINDOWS = 48
_POOL_WINDOWS = 8192

# Template placeholders: # is a digit, ? is an optional digit, and ~ is a short sequence of letters.
_PII_TEMPLATES = {
    "email": ("~@~.com", "~.~@~.org", "~#?@~.~.~", "~_~@~-~.net"),
    "ip": ("#??.#??.#??.#??",),
    "card": (
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "##?-####-####",
        "+#? ### ### ####",
        "+## ##? #######?",
        "## ## ## ## ##",
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "#???",
    "#?.#?",
    "#?.#?.#?",
    "v#.#?",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##:##",
    "####-##-## ##:##",
    "#??,###,###",
    "$#??.##",
    "#?%",
    "(####)",
    "####-####",
    "#?? #?? #??",
    "~#~##~#",
    "@~",
    "~.~",
    "www.~.com",
    "~ at ~",
    "#######???",
)
# An unlabelled number this long may differ from a card number only in its checksum, so it is a poor negative example.
_AMBIGUOUS_NUMBER = re.compile(r"(?:[0-9][ .-]?){12}")
_AT_SIGNS = ("@", " [at] ", "[at]", " (at) ", "(at)", " @ ")
_DOTS = (".", ".", "[.]", " [dot] ", "(dot)")


class Snippet(NamedTuple):
    """A labelled value and its unlabelled context. ``PLAIN`` and ``NUMERIC`` snippets are negative examples."""

    kind: str
    before: str
    value: str
    after: str


def extract_snippets(text: str, spans: Sequence[Span]) -> Iterator[Snippet]:
    """Yield a snippet for each non-overlapping span that fits in a window.

    A text without spans yields negative examples: one at a hash-based offset and one at its first digit, if any.
    """
    spans = sorted(spans, key=lambda span: span.start)
    if text and not spans:
        hashed_pos = zlib.crc32(text[:WINDOW].encode()) % len(text)
        first_digit = re.search("[0-9]", text)
        for kind, pos in [(PLAIN, hashed_pos)] + (
            [(NUMERIC, first_digit.start())] if first_digit else []
        ):
            yield Snippet(
                kind,
                text[max(pos - WINDOW, 0) : pos],
                text[pos],
                text[pos + 1 : pos + WINDOW],
            )
    prev_ends = [0, *(span.end for span in spans)]
    next_starts = [*(span.start for span in spans[1:]), len(text)]
    for (kind, start, end), prev_end, next_start in zip(spans, prev_ends, next_starts):
        if prev_end <= start and end <= next_start and end - start <= WINDOW:
            before = text[max(start - WINDOW, prev_end) : start]
            after = text[end : min(end + WINDOW, next_start)]
            yield Snippet(kind, before, text[start:end], after)


def generate_training_batches(
    snippets: Sequence[Snippet], seed: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of symbols and tags indefinitely, shaped (step, batch), with snippet kinds sampled uniformly."""
    rng, by_kind = Random(seed), {}
    for snippet in sorted(snippets):
        if snippet.kind in PII_KINDS:
            before = _AMBIGUOUS_NUMBER.split(snippet.before[::-1])[0][::-1]
            after = _AMBIGUOUS_NUMBER.split(snippet.after)[0]
            by_kind.setdefault(snippet.kind, []).append(
                snippet._replace(before=before, after=after)
            )
        elif not _AMBIGUOUS_NUMBER.search("".join(snippet[1:])):
            by_kind.setdefault(snippet.kind, []).append(snippet)
    groups = list(by_kind.values())
    windows = [
        _encode_window(_augment_snippet(rng.choice(rng.choice(groups)), rng), rng)
        for _ in range(_POOL_WINDOWS)
    ]
    symbols, tags = (np.stack(arrays, axis=1) for arrays in zip(*windows, strict=True))
    while True:
        batch_indices = rng.sample(range(_POOL_WINDOWS), _BATCH_WINDOWS)
        yield symbols[:, batch_indices], tags[:, batch_indices]


def _augment_snippet(snippet: Snippet, rng: Random) -> Snippet:
    if snippet.kind not in PII_KINDS:
        return snippet
    if rng.random() < 0.25:
        return snippet._replace(
            kind=NUMERIC,
            value=_fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng),
        )
    value = (
        _fill_template(rng.choice(_PII_TEMPLATES[snippet.kind]), rng)
        if rng.random() < 0.6
        else snippet.value
    )
    if snippet.kind in ("email", "ip") and rng.random() < 0.5:
        local_part, at_sign, host = value.rpartition("@")
        value = (
            local_part
            + (at_sign and rng.choice(_AT_SIGNS))
            + host.replace(".", rng.choice(_DOTS))
        )
    punctuation = rng.choice(("", "", "", ".", ",", ")"))
    return snippet._replace(value=value[:WINDOW], after=punctuation + snippet.after)


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "~":
            return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8)))
        return "" if match[0] == "?" and rng.random() < 0.4 else str(rng.randrange(10))

    return re.sub("[#?~]", fill_placeholder, template)


def _encode_window(snippet: Snippet, rng: Random) -> tuple[np.ndarray, np.ndarray]:
    """Return symbols and tags for a newline-padded window with the snippet's value at a random offset."""
    start = rng.randint(0, WINDOW - len(snippet.value))
    text = (
        snippet.before.rjust(WINDOW, "\n")[WINDOW - start :]
        + snippet.value
        + snippet.after.ljust(WINDOW, "\n")
    )
    tags = np.zeros(WINDOW, np.int8)
    if snippet.kind in PII_KINDS:
        tags[start : start + len(snippet.value)] = PII_KINDS.index(snippet.kind) + 1
    return encode_symbols(text[:WINDOW]), tags
