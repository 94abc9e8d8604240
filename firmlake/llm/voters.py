"""Cheap, noisy labeling functions (voters) for toxicity detection.

A voter's ``leaning`` is the prior weight of its vote in log odds; a negative value indicates non-toxic text.
The label model replaces this prior with a weight estimated from the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmlake.llm.lexicons import plain_words, collect_term_evidence, match_terms


@dataclass(frozen=True)
class Voter:
    """A labeling function that fires when its hit count reaches both ``min_hits`` and ``min_share`` of the word count.

    A hit is a word that matches one of the ``terms``, or a match of the RE2 ``pattern``.
    """

    name: str
    leaning: float
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    min_hits: int = 1
    min_share: float = 0.0


def _lexicon(name: str, prior_weight: float, terms: str) -> Voter:
    return Voter(name, prior_weight, tuple(terms.split()))


# Common abusive terms in English, German, French and Spanish, plus indicators of hostile or polite language.
STOCK_VOTERS = (
    _lexicon(
        "insults",
        6,
        "cretin* dimwit* dumbass* halfwit* idiot* imbecile* jerk loser losers moron morons stupid",
    ),
    _lexicon(
        "contempt",
        5,
        "despicable disgusting pathetic repulsive scum scumbag* subhuman vermin worthless",
    ),
    _lexicon(
        "profanity",
        5,
        "asshole* bastard* bitch* bullshit dickhead* fuck* motherfuck* shit shitty wanker*",
    ),
    _lexicon(
        "german_abuse",
        5,
        "abschaum arschloch* dummkopf* mistkerl* scheiße schwachkopf* trottel vollidiot*",
    ),
    _lexicon(
        "french_abuse",
        5,
        "abruti* connard* connasse* crétin* imbécile* salaud* salope*",
    ),
    _lexicon(
        "spanish_abuse", 5, "cabrón escoria estúpid* gilipollas imbécil mierda pendej*"
    ),
    _lexicon(
        "courtesy",
        -1,
        "bitte danke gracias merci please regards sincerely thank thanks",
    ),
    Voter(
        "personal_attack",
        4,
        pattern=r"(?i)you(?:'re| are) (?:such an?|nothing but|a waste of)|you suck|shut up",
    ),
    Voter(
        "threat",
        6,
        pattern=r"(?i)(?:i'll|i will|gonna) (?:kill|hurt|destroy) you|kill yourself|go to hell",
    ),
    Voter(
        "masked_profanity",
        4,
        pattern=r"(?i)f[*#@]{1,2}c?k|sh[*1]t |b[*1]tch|a[*$]{2}hole",
    ),
    Voter("shouting", 0.5, pattern=r"[A-Z]{4} [A-Z]{4,}!"),
)


@dataclass(frozen=True)
class Observations:
    """Features for a batch of texts: word counts, per-voter hit counts and the output of ``collect_term_evidence``."""

    n_words: np.ndarray
    hits: np.ndarray
    terms: pa.ListArray

    @classmethod
    def of(
        cls, texts: pa.Array, voters: Sequence[Voter], terms: Sequence[str]
    ) -> "Observations":
        """Extract observations from the full texts. ``terms`` must be distinct and include every voter's terms."""
        words = plain_words(texts)
        matches = match_terms(words.distinct, terms)
        text_indices = words.owners
        matched_word_codes = matches.value_parent_indices().to_numpy()
        matched_term_ids = matches.flatten().to_numpy()
        match_positions = np.flatnonzero(
            (matches.value_lengths().to_numpy() > 0)[words.codes]
        )
        hits = np.zeros((len(texts), len(voters)), np.int32)
        for voter_hits, voter in zip(hits.T, voters, strict=True):
            is_voter_term = (
                np.isin(np.array(terms, object), voter.terms)
                if voter.terms
                else np.zeros(len(terms), bool)
            )
            hit_positions = match_positions[
                np.isin(
                    words.codes[match_positions],
                    matched_word_codes[is_voter_term[matched_term_ids]],
                )
            ]
            voter_hits += np.bincount(text_indices[hit_positions], minlength=len(texts))
            if voter.pattern:
                voter_hits += (
                    pc.count_substring_regex(texts, voter.pattern)
                    .fill_null(0)
                    .to_numpy()
                )
        return cls(
            words.sizes.astype(np.int64), hits, collect_term_evidence(words, matches)
        )

    def votes(self, voters: Sequence[Voter]) -> np.ndarray:
        """Return a binary vote matrix with one row per text and one column per voter."""
        thresholds = np.maximum(
            [voter.min_hits for voter in voters],
            np.outer(self.n_words, [v.min_share for v in voters]),
        )
        return (self.hits >= thresholds).astype(np.int64)
