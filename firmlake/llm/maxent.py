"""A hashed maximum-entropy model for next-symbol prediction, with a class-factored softmax (Goodman, ICASSP 2001).

With w classes of w symbols each, P(symbol) = P(class) * P(symbol | class), so a prediction costs two softmaxes of
width w rather than one of w squared. Each context feature hashes to one row of w weights per softmax.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Context lags for each feature: a bigram, a skip bigram and a trigram.
FEATURES = ((1,), (2,), (1, 2))
# Trigrams are too sparse for the within-class softmax, so it uses only the first two features.
_MEMBER_FEATURES = 2
_BATCH_SYMBOLS = 1024
_HASH_BATCH_SIZE = 8 * _BATCH_SYMBOLS
_LEARNING_RATE = 0.4
_WARM_UP_UPDATES = 50


@dataclass(frozen=True)
class MaxEnt:
    """Maximum-entropy model that adds learned ``weights`` to the unigram logits in ``prior``.

    The first row of ``prior`` is for the class softmax, followed by one row for each within-class softmax.
    """

    prior: np.ndarray
    weights: np.ndarray

    @classmethod
    def unigram(cls, masses: np.ndarray, rows_per_feature: int) -> "MaxEnt":
        """Create an untrained model with probabilities proportional to ``masses``.

        ``masses`` is a square matrix of positive values with one row per class.
        """
        if len(masses) % 2:
            raise ValueError(f"the number of classes must be even, got {len(masses)}")
        node_masses = np.vstack([masses.sum(axis=1), masses])
        prior = np.log(node_masses / node_masses.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        return cls(
            prior, np.zeros((len(FEATURES) * rows_per_feature, len(masses)), np.float32)
        )

    def log10_probabilities(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each symbol given its context. ``positions`` start at 0 in each text."""
        log_probs = np.zeros(len(symbols))
        for batch, nodes, rows, targets in self._decisions(symbols, positions):
            exp_logits, totals = self._odds(nodes, rows)
            log_probs[batch] += np.log10(
                exp_logits[np.arange(len(targets)), targets] / totals
            )
        return log_probs

    def learn(
        self, symbols: np.ndarray, positions: np.ndarray, usage_counts: np.ndarray
    ) -> None:
        """Run one pass of mini-batch gradient ascent, updating the weights and ``usage_counts`` (float64) in place.

        Each weight row's step size decays with the square root of its usage count. It is also capped so that a row
        used many times in a batch moves by at most its mean gradient.
        """
        # Scatter-add has a per-element cost, so update each pair of adjacent weights as one complex number.
        weight_pairs = self.weights.view(np.complex64).ravel()
        pairs_per_row = self.weights.shape[1] // 2
        pair_offsets = np.tile(np.arange(pairs_per_row), _BATCH_SYMBOLS)
        for _, nodes, rows, targets in self._decisions(symbols, positions):
            gradient, totals = self._odds(nodes, rows)
            gradient[np.arange(len(targets)), targets] -= totals
            prev_uses = usage_counts[rows]
            np.add.at(usage_counts.view(np.float64), rows.ravel(), 1.0)
            uses = usage_counts[rows]
            step_sizes = (
                np.minimum(
                    _LEARNING_RATE / np.sqrt(uses + _WARM_UP_UPDATES),
                    1 / (uses - prev_uses),
                )
                / -totals
            )
            for starts, step_size in zip(
                rows * pairs_per_row, step_sizes.astype(np.float32), strict=True
            ):
                delta = (
                    np.einsum("sw,s->sw", gradient, step_size)
                    .view(np.complex64)
                    .ravel()
                )
                np.add.at(
                    weight_pairs,
                    starts.repeat(pairs_per_row) + pair_offsets[: len(delta)],
                    delta,
                )

    def _decisions(self, symbols: np.ndarray, positions: np.ndarray) -> Iterator[tuple]:
        """Yield (symbol indices, softmax nodes, weight rows, targets) for both softmax factors of each mini-batch."""
        for start in range(0, len(symbols), _HASH_BATCH_SIZE):
            indices = np.arange(start, min(start + _HASH_BATCH_SIZE, len(symbols)))
            classes, members = np.divmod(symbols[indices], self.weights.shape[1])
            contexts = np.stack(
                [
                    self._context(symbols, indices, positions[indices], lags)
                    for lags in FEATURES
                ]
            )
            factors = (np.zeros_like(classes), contexts, classes), (
                classes + 1,
                contexts[:_MEMBER_FEATURES],
                members,
            )
            hashed_factors = [
                (nodes, self._rows(features, nodes), targets)
                for nodes, features, targets in factors
            ]
            for offset in range(0, len(indices), _BATCH_SYMBOLS):
                batch = slice(offset, offset + _BATCH_SYMBOLS)
                for nodes, rows, targets in hashed_factors:
                    yield indices[batch], nodes[batch], rows[:, batch], targets[batch]

    def _context(
        self,
        symbols: np.ndarray,
        indices: np.ndarray,
        positions: np.ndarray,
        lags: tuple,
    ) -> np.ndarray:
        """Encode the symbols at the given lags as one integer, using a padding symbol before the start of a text."""
        pad_symbol = self.weights.shape[1] ** 2
        context = np.zeros(len(indices), np.int64)
        for lag in lags:
            context *= pad_symbol + 1
            context += np.where(
                positions < lag, pad_symbol, symbols.take(indices - lag, mode="clip")
            )
        return context

    def _rows(self, contexts: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Hash each (context, softmax node) pair to a row in the feature's weight table.

        Uses floor division because it is much faster than modulo in NumPy.
        """
        rows_per_feature = len(self.weights) // len(FEATURES)
        keys = contexts * len(self.prior) + nodes
        return (
            keys
            + (np.arange(len(keys))[:, None] - keys // rows_per_feature)
            * rows_per_feature
        )

    def _odds(
        self, nodes: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        logits = self.prior.take(nodes, axis=0)
        for feature_rows in rows:
            logits += self.weights.take(feature_rows, axis=0)
        exp_logits = np.exp(np.clip(logits, -60, 60, out=logits), out=logits)
        return exp_logits, exp_logits @ np.ones(exp_logits.shape[1], np.float32)
