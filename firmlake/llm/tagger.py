"""A character-level bidirectional LSTM with CRF transitions (Lample et al., NAACL 2016), implemented in NumPy.

Tag 0 is the "outside" tag. Arrays use a batch-last layout, so every time step operates on long contiguous rows.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from firmlake.llm.batches import sizes_to_offsets, concat_ranges

VOCAB_SIZE = 128
# Texts are scored in overlapping windows: a core, plus a margin on each side to warm up each direction's LSTM state.
CORE, MARGIN = 256, 32
_WINDOWS_PER_BATCH = 768
_BLANK = ord("\n")


def encode_symbols(text: str) -> np.ndarray:
    """Encode each code point as an ASCII symbol, normalizing case, digits and full-width forms.

    All other non-ASCII code points map to a single out-of-vocabulary symbol.
    """
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = np.minimum(code_points, VOCAB_SIZE - 1).astype(np.uint8)
    full_width_indices = np.flatnonzero(code_points - np.uint32(0xFF01) < 94)
    symbols[full_width_indices] = code_points[full_width_indices] - 0xFEE0
    return np.frombuffer(
        symbols.tobytes().lower().translate(bytes.maketrans(b"123456789", b"0" * 9)),
        np.uint8,
    )


@dataclass(frozen=True)
class Tagger:
    """A BiLSTM-CRF sequence tagger and its parameters.

    ``gates[direction]`` projects the concatenated embedding, previous hidden state and constant 1 to the input,
    forget and output gates and the candidate cell state. ``readout[direction]`` projects a hidden state to emission
    scores, to which ``bias`` is added. ``transitions[a, b]`` is the score of a transition from tag a to tag b.
    """

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, num_tags: int, hidden_size: int, embed_dim: int = 8, seed: int = 0
    ) -> "Tagger":
        """Create a randomly initialized tagger that predicts "outside" for every character."""
        rng = np.random.default_rng(seed)
        gates = rng.normal(0, 0.15, (2, 4 * hidden_size, embed_dim + hidden_size + 1))
        gates[:, hidden_size : 2 * hidden_size, -1] = 0.5
        embedding = rng.normal(0, 1, (embed_dim, VOCAB_SIZE))
        readout = rng.uniform(-0.5, 0.5, (2, num_tags, hidden_size)) / hidden_size
        parameters = (
            embedding,
            gates,
            readout,
            2.0 * (np.arange(num_tags) == 0)[:, None],
            np.zeros((num_tags, num_tags)),
        )
        return cls(*(param.astype(np.float32) for param in parameters))

    @staticmethod
    def room_for(length: int) -> int:
        """Return ``length`` plus a trailing margin, rounded up to a multiple of ``CORE``."""
        return -(-(length + MARGIN) // CORE) * CORE

    @property
    def parameters(self) -> tuple[np.ndarray, ...]:
        return self.embedding, self.gates, self.readout, self.bias, self.transitions

    def tag(self, symbols: np.ndarray) -> np.ndarray:
        """Predict a tag for each symbol in a sequence of any length.

        Window scores are concatenated and decoded together, so a span may cross any number of window boundaries.
        Viterbi decoding runs only on candidate regions, extended by one known "outside" symbol on each side.
        """
        scores = self.scores(symbols)
        is_candidate = _may_contain_span(scores, self.transitions)
        padded = np.pad(is_candidate, 1)
        decode_mask = padded[:-2] | is_candidate | padded[2:]
        starts, ends = (
            np.flatnonzero(np.diff(decode_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        positions = concat_ranges(starts, ends - starts)
        tags = np.zeros(len(symbols), np.int8)
        emissions = scores[:, positions].T
        emissions[~is_candidate[positions], 1:] = -np.inf
        tags[positions] = viterbi(emissions, ends - starts, self.transitions)
        return tags

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Return emission scores of shape (tag, position), relative to the "outside" tag."""
        padded = np.pad(
            symbols,
            (MARGIN, MARGIN + CORE - len(symbols) % CORE),
            constant_values=_BLANK,
        )
        windows = sliding_window_view(padded, CORE + 2 * MARGIN)[::CORE]
        scores = np.zeros((len(self.bias), len(windows), CORE), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            batch_symbols = np.ascontiguousarray(windows[batch].T)
            batch_scores = self._read(0, batch_symbols[:-MARGIN])
            batch_scores += self._read(1, batch_symbols[: MARGIN - 1 : -1])[::-1]
            batch_scores += self.bias[1:] - self.bias[0]
            scores[1:, batch] = batch_scores.transpose(1, 2, 0)
        return scores.reshape(len(scores), -1)[:, : len(symbols)]

    def _read(self, direction: int, batch_symbols: np.ndarray) -> np.ndarray:
        """Run one LSTM direction and return its scores for the steps after the margin. All buffers are preallocated."""
        embed_dim = len(self.embedding)
        hidden_size = self.readout.shape[2]
        batch_size = batch_symbols.shape[1]
        inputs = np.ones((embed_dim + hidden_size + 1, batch_size), np.float32)
        cell = np.zeros((hidden_size, batch_size), np.float32)
        hidden = inputs[embed_dim:-1]
        gates = np.empty((4 * hidden_size, batch_size), np.float32)
        hidden[:] = 0
        readout = self.readout[direction, 1:] - self.readout[direction, 0]
        scores = np.empty(
            (len(batch_symbols) - MARGIN, len(readout), batch_size), np.float32
        )
        for step, symbols in enumerate(batch_symbols, -MARGIN):
            self.embedding.take(symbols, axis=1, out=inputs[:embed_dim], mode="wrap")
            _lstm_step(
                np.matmul(self.gates[direction], inputs, out=gates).reshape(
                    4, hidden_size, batch_size
                ),
                cell,
                hidden,
            )
            if step >= 0:
                np.matmul(readout, hidden, out=scores[step])
        return scores

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray, state: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Compute the negative log-likelihood and its gradients for ``symbols`` and ``tags`` of shape (step, batch).

        ``state`` holds the initial cell and hidden states of both directions and is overwritten with the final ones.
        """
        (seq_len, batch_size), embed_dim, hidden_size = (
            symbols.shape,
            len(self.embedding),
            self.readout.shape[2],
        )
        bidir_symbols = np.stack([symbols, symbols[::-1]], axis=1)
        inputs = np.ones(
            (seq_len + 1, 2, embed_dim + hidden_size + 1, batch_size), self.gates.dtype
        )
        inputs[:-1, :, :embed_dim] = self.embedding[:, bidir_symbols].transpose(
            1, 2, 0, 3
        )
        hidden = inputs[:, :, embed_dim:-1]
        cells = np.empty((seq_len + 1, 2, hidden_size, batch_size), self.gates.dtype)
        gates = np.empty((seq_len, 2, 4, hidden_size, batch_size), self.gates.dtype)
        cells[0], hidden[0] = state
        for step in range(seq_len):
            np.matmul(
                self.gates, inputs[step], out=gates[step].reshape(2, -1, batch_size)
            )
            cells[step + 1] = cells[step]
            _lstm_step(gates[step].swapaxes(0, 1), cells[step + 1], hidden[step + 1])
        state[:] = cells[-1], hidden[-1]
        direction_scores = self.readout @ hidden[1:]
        scores = direction_scores[:, 0] + direction_scores[::-1, 1] + self.bias
        loss, grad_scores, grad_transitions = _crf_gradients(
            scores, tags, self.transitions
        )

        grad_direction_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1)
        grad_hidden = self.readout.swapaxes(1, 2) @ grad_direction_scores
        input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
        cell_tanh = np.tanh(cells[1:])
        grad_gates = (
            2
            * gates
            * (1 - gates)
            * np.stack([candidate, cells[:-1], cell_tanh, input_gate], axis=2)
        )
        grad_gates[:, :, 3] = input_gate * (1 - candidate**2)
        dhidden_dcell = output_gate * (1 - cell_tanh**2)
        grad_cell = np.zeros_like(cells[0])
        grad_inputs = np.zeros_like(inputs)
        for step in reversed(range(seq_len)):
            grad_hidden_total = (
                grad_hidden[step] + grad_inputs[step + 1, :, embed_dim:-1]
            )
            grad_cell += grad_hidden_total * dhidden_dcell[step]
            grad_gates[step] *= np.stack(
                [grad_cell, grad_cell, grad_hidden_total, grad_cell], axis=1
            )
            np.matmul(
                self.gates.swapaxes(1, 2),
                grad_gates[step].reshape(2, -1, batch_size),
                out=grad_inputs[step],
            )
            grad_cell *= forget_gate[step]
        grad_embedding = [
            np.bincount(
                bidir_symbols.ravel(), grad_inputs[:-1, :, dim].ravel(), VOCAB_SIZE
            )
            for dim in range(embed_dim)
        ]
        return loss, [
            np.array(grad_embedding),
            (
                grad_gates.reshape(seq_len, 2, -1, batch_size)
                @ inputs[:-1].swapaxes(2, 3)
            ).sum(axis=0),
            (grad_direction_scores @ hidden[1:].swapaxes(2, 3)).sum(axis=0),
            grad_scores.sum(axis=(0, 2))[:, None],
            grad_transitions,
        ]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        num_steps: int,
        learning_rate: float = 0.03,
    ) -> None:
        """Train in place with Adam on ``num_steps`` equally shaped batches of symbols and tags.

        LSTM state carries over between batches, so the network learns to handle arbitrary preceding context.
        """
        momenta, variances = (
            [np.zeros_like(param) for param in self.parameters] for _ in range(2)
        )
        state = None
        for step, (symbols, tags) in zip(range(num_steps), batches):
            if state is None:
                state = np.zeros(
                    (2, 2, self.readout.shape[2], symbols.shape[1]), np.float32
                )
            state[..., step % 4 :: 4] = 0
            _, gradients = self.gradients(symbols, tags, state)
            grad_scale = max(
                np.sqrt(sum(np.sum(gradient**2) for gradient in gradients)),
                symbols.shape[1],
            )
            for param, gradient, momentum, variance in zip(
                self.parameters, gradients, momenta, variances
            ):
                momentum += 0.1 * (gradient / grad_scale - momentum)
                variance += 0.01 * ((gradient / grad_scale) ** 2 - variance)
                param -= (
                    learning_rate
                    * min(1, 2 - 2 * step / num_steps)
                    * momentum
                    / (np.sqrt(variance) + 1e-6)
                )


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tags for concatenated sequences of the given lengths, with one row of scores per position."""
    order = np.argsort(-lengths)
    starts = sizes_to_offsets(lengths)[order]
    lengths = lengths[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    path_scores = scores.astype(float)
    for step, num_active in enumerate(active_counts[1:], 1):
        positions = starts[:num_active] + step
        path_scores[positions] += (
            path_scores[positions - 1][:, :, None] + transitions
        ).max(axis=1)
    tags = path_scores.argmax(axis=1)
    for step in range(len(active_counts) - 1, 0, -1):
        positions = starts[: active_counts[step]] + step
        tags[positions - 1] = (
            path_scores[positions - 1] + transitions.T[tags[positions]]
        ).argmax(axis=1)
    return tags


def _may_contain_span(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask that is false wherever the best path is guaranteed to be "outside".

    No span covering such a position can recover its entry and exit cost, even with the best tag at every step.
    """
    rel_transitions = transitions - transitions[0, 0]
    best_continuation = rel_transitions[1:].max(axis=0)
    boundary_cost = -min((rel_transitions[0] - best_continuation)[1:].max(), 0) - min(
        rel_transitions[1:, 0].max(), 0
    )
    transition_bound = np.maximum(rel_transitions[0], best_continuation) + np.maximum(
        rel_transitions[:, 0], 0
    )
    gains = reduce(
        np.maximum,
        (scores[tag] + transition_bound[tag] for tag in range(1, len(scores))),
    )
    # A span at either end of the sequence needs one fewer transition.
    gains[:1] += boundary_cost + np.ptp(rel_transitions)
    gains[-1:] += boundary_cost
    prefix_sums = np.cumulative_sum(gains, dtype=float, include_initial=True)
    return (
        np.fmax.accumulate(prefix_sums[:0:-1])[::-1]
        - np.fmin.accumulate(prefix_sums[:-1])
        >= boundary_cost
    )


def _lstm_step(gates: np.ndarray, cell: np.ndarray, hidden: np.ndarray) -> None:
    """Run one LSTM step in place. The gate activation is (1 + tanh(x)) / 2, which equals sigmoid(2x)."""
    np.tanh(gates, out=gates)
    gates[:3] += 1
    gates[:3] *= 0.5
    input_gate, forget_gate, output_gate, candidate = gates
    cell *= forget_gate
    cell += np.multiply(input_gate, candidate, out=hidden)
    np.tanh(cell, out=hidden)
    hidden *= output_gate


def _crf_gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its emission and transition gradients with the forward-backward algorithm.

    Each gradient is the expected count minus the observed count.
    """
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    normalizers = np.empty_like(exp_scores[:, :1])
    for step in range(len(exp_scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        normalizers[step] = forward[step].sum(axis=0)
        forward[step] /= normalizers[step]
    exp_scores /= normalizers
    for step in range(len(exp_scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])
    one_hot_tags = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        exp_scores.dtype
    )
    observed = (one_hot_tags[:-1] @ one_hot_tags[1:].swapaxes(1, 2)).sum(axis=0)
    expected = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(normalizers).sum()
        - (scores * one_hot_tags).sum()
        - (transitions * observed).sum()
    )
    return float(loss), forward * backward - one_hot_tags, expected - observed
