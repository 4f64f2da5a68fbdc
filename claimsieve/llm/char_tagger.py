"""A character-level BiLSTM-CRF tagger (Lample et al., 2016), implemented in NumPy.

Tags follow the BIO scheme: tag 0 is outside any span, and each kind has a begin and an inside tag.
The network runs on every character of a corpus, so it is small and uses piecewise-linear gates and
softsign instead of sigmoid and tanh. Array axes are ordered as (step, direction, unit, sequence).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from claimsieve.llm.batches import lengths_to_offsets, find_true_runs
from claimsieve.llm.contact_rules import Span
from claimsieve.llm.fitting import Adam

_EMBEDDING, _HIDDEN = 6, 10
# Clip gates below 1 so the cell state stays bounded on sequences longer than those in training.
_MAX_GATE = 0.95
_WINDOWS_AT_ONCE = 1536

# ASCII is lowercased. Digits, space/control characters and non-ASCII each collapse to one symbol.
_SYMBOLS = np.arange(129, dtype=np.uint8)
_SYMBOLS[ord("0") : ord("9") + 1] = ord("0")
_SYMBOLS[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
_SYMBOLS[: ord(" ")] = ord(" ")


def text_to_symbols(text: str) -> np.ndarray:
    """Map each code point to an input symbol."""
    return _SYMBOLS.take(np.frombuffer(text.encode("utf-32-le"), np.int32), mode="clip")


class CharTagger:
    """Detects spans of the given ``kinds``. Weights are random until ``fit`` is called."""

    def __init__(self, kinds: Sequence[str], seed: int = 0):
        self.kinds = tuple(kinds)
        n_tags = 1 + 2 * len(kinds)
        rng = np.random.default_rng(seed)

        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.embedding = init_weights(0.5, _EMBEDDING, len(_SYMBOLS))
        # Rows: input, forget and output gates, candidate. Columns: embedding, bias, hidden state.
        self.gates = init_weights(0.15, 2, 4 * _HIDDEN, _EMBEDDING + 1 + _HIDDEN)
        self.gates[:, :, _EMBEDDING] = np.repeat([0.5, 0.75, 0.6, 0], _HIDDEN)
        self.output = init_weights(0.3, 2, n_tags, 1 + _HIDDEN)
        self.transitions = init_weights(0, n_tags, n_tags)

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.gates, self.output, self.transitions]

    def fit(self, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int) -> None:
        """Train with Adam on ``steps`` batches of symbols and tags, each shaped (step, sequence)."""
        optimizer = Adam(self.weights)
        for step, (symbols, tags) in zip(range(steps), batches):
            _, gradients = self.loss_and_gradients(symbols, tags)
            norm = max(1.0, sum(float((grad**2).sum()) for grad in gradients) ** 0.5)
            optimizer.step(
                [grad / norm for grad in gradients], 0.02 * min(1, 3 - 3 * step / steps)
            )

    def tag_scores(self, symbols: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Return emission scores shaped (step, tag, sequence).

        If ``trace`` is given, each step's activations are appended to it for backpropagation.
        """
        (n_steps, n_sequences), dtype = symbols.shape, self.gates.dtype
        state = np.zeros((2, _EMBEDDING + 1 + _HIDDEN, n_sequences), dtype)
        state[:, _EMBEDDING] = 1
        cell, cell_activation, cell_update = np.zeros(
            (3, 2, _HIDDEN, n_sequences), dtype
        )
        preactivations = np.zeros((2, 4, _HIDDEN, n_sequences), dtype)
        gates = preactivations[:, :3]
        candidate = preactivations[:, 3]
        scores = np.zeros((n_steps, len(self.transitions), n_sequences), dtype)
        # Update all buffers in place to keep the working set in the CPU cache.
        for step in range(n_steps):
            for direction, position in enumerate((step, ~step)):
                self.embedding.take(
                    symbols[position], 1, out=state[direction, :_EMBEDDING], mode="wrap"
                )
            snapshot = [state.copy(), cell.copy()] if trace is not None else []
            np.matmul(self.gates, state, out=preactivations.reshape(2, 4 * _HIDDEN, -1))
            gates.clip(0, _MAX_GATE, out=gates)
            _softsign(candidate, out=cell_update)
            if trace is not None:
                snapshot += [gates.copy(), cell_update.copy()]
            cell_update *= gates[:, 0]
            cell *= gates[:, 1]
            cell += cell_update
            np.multiply(
                gates[:, 2],
                _softsign(cell, out=cell_activation),
                out=state[:, -_HIDDEN:],
            )
            forward_scores, backward_scores = self.output @ state[:, _EMBEDDING:]
            scores[step] += forward_scores
            scores[~step] += backward_scores
            if trace is not None:
                trace.append(
                    [*snapshot, cell_activation.copy(), state[:, _EMBEDDING:].copy()]
                )
        return scores

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list]:
        """Return the loss summed over sequences, and its gradient for each array in ``weights``.

        The loss is the CRF negative log-likelihood plus a per-character cross-entropy term. The
        latter keeps the network confident on plain text, which lets decoding skip it.
        """
        trace = []
        scores = self.tag_scores(symbols, trace)
        one_hot_tags = np.eye(len(self.transitions), dtype=scores.dtype)[tags].swapaxes(
            1, 2
        )
        probs = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
        probs /= probs.sum(axis=1, keepdims=True)
        log_partition, marginals, d_transitions = _forward_backward(
            probs, np.exp(self.transitions)
        )
        path = np.pad(tags, ((1, 1), (0, 0)))
        np.subtract.at(d_transitions, (path[:-1], path[1:]), 1)
        target_log_prob = np.log((probs * one_hot_tags).sum(axis=1)).sum()
        loss = (
            log_partition
            - self.transitions[path[:-1], path[1:]].sum()
            - 2 * target_log_prob
        )
        d_scores = (marginals + probs - 2 * one_hot_tags).astype(scores.dtype)
        return loss, [*self._backpropagate(symbols, trace, d_scores), d_transitions]

    def find(
        self, texts: Sequence[str], window: int = 512, margin: int = 32
    ) -> list[list[Span]]:
        """Return the spans detected in each text.

        The network scores sliding windows that overlap by ``2 * margin``, and each character takes
        its scores from the window where it lies outside the margins. Decoding finds a single best
        path through the whole text, so spans that cross a window boundary stay intact.

        Scores are cached for only two batches of windows at a time. Other batches keep one value
        per character, and are rescored where that value indicates a possible span.
        """
        stride = window - 2 * margin
        lengths = np.array([len(text) for text in texts])
        text_offsets = lengths_to_offsets(lengths // stride + 1) * stride
        windows = np.concatenate(
            [_split_into_windows(text, window, margin) for text in texts]
        )
        batches = np.array_split(windows, -(-len(windows) // _WINDOWS_AT_ONCE))
        batch_offsets = lengths_to_offsets(list(map(len, batches))) * stride

        @lru_cache(maxsize=2)
        def score_batch(batch_idx: int) -> np.ndarray:
            return self.tag_scores(batches[batch_idx].T.copy())[
                margin : margin + stride
            ]

        def iter_scores(start: int, end: int) -> Iterator[np.ndarray]:
            for batch_idx in np.flatnonzero(
                (batch_offsets[1:] > start) & (batch_offsets[:-1] < end)
            ).tolist():
                positions = np.arange(
                    max(start, batch_offsets[batch_idx]),
                    min(end, batch_offsets[batch_idx + 1]),
                )
                window_idx, step = np.divmod(
                    positions - batch_offsets[batch_idx], stride
                )
                yield score_batch(batch_idx)[step, :, window_idx]

        candidate_mask = self._doubtful(
            [self._best_gains(score_batch(i)) for i in range(len(batches))]
        )
        for offset, length, end in zip(text_offsets, lengths, text_offsets[1:]):
            candidate_mask[offset + length : end] = False

        spans_per_text = [[] for _ in texts]
        for start, end in find_true_runs(candidate_mask).tolist():
            text_idx = np.searchsorted(text_offsets, start, "right") - 1
            path = viterbi_decode(
                np.concatenate(list(iter_scores(start, end))), self.transitions
            )
            spans_per_text[text_idx] += self.spans_of(
                path, start - int(text_offsets[text_idx])
            )
        return spans_per_text

    def spans_of(self, path: Sequence[int], offset: int = 0) -> list[Span]:
        """Convert a sequence of BIO tags to spans."""
        spans = []
        for position, tag in enumerate(path, offset):
            if tag:
                kind = self.kinds[(tag - 1) // 2]
                continues_span = (
                    tag % 2 == 0 and spans and spans[-1][::2] == (kind, position)
                )
                spans.append(
                    Span(
                        kind,
                        spans.pop().start if continues_span else position,
                        position + 1,
                    )
                )
        return spans

    def _best_gains(self, scores: np.ndarray) -> np.ndarray:
        """Return an upper bound on each character's score gain from being inside a span."""
        relative_transitions = self.transitions - self.transitions[0, 0]
        best_scores = np.full_like(scores[:, 0], -np.inf)
        for tag, entry_score in enumerate(relative_transitions.max(axis=0)[1:], 1):
            np.maximum(best_scores, scores[:, tag] + entry_score, out=best_scores)
        return (best_scores - scores[:, 0]).T.ravel()

    def _doubtful(self, gains: Sequence[np.ndarray]) -> np.ndarray:
        """Return a mask of candidate span characters. The best path tags all others as outside.

        Relative to staying outside, a span gains at most the sum of its characters' upper bounds.
        If no interval containing a character has a positive sum, that character must be outside,
        so the segments between such characters can be decoded independently.
        """
        local_prefix_sums = (
            np.append(0, batch_gains).cumsum() for batch_gains in gains
        )
        totals, minima, maxima = np.array(
            [(sums[-1], sums.min(), sums.max()) for sums in local_prefix_sums]
        ).T
        base_sums, masks = totals.cumsum() - totals, []
        exit_gain = self.transitions[1:, 0].max() - self.transitions[0, 0]
        for i, batch_gains in enumerate(gains):
            # Earlier and later batches contribute only their minimum and maximum prefix sums.
            earlier_min = min((base_sums + minima)[:i], default=0)
            later_maxima = (base_sums + maxima)[i + 1 :]
            sums = base_sums[i] + np.append(0, batch_gains).cumsum()
            prefix_min = np.minimum.accumulate(sums.clip(max=earlier_min))
            suffix_max = np.maximum.accumulate(
                sums.clip(min=max(later_maxima, default=-np.inf))[::-1]
            )[::-1]
            masks.append(suffix_max[1:] - prefix_min[:-1] + exit_gain > 0)
        return np.concatenate(masks)

    def _backpropagate(
        self, symbols: np.ndarray, trace: list, d_scores: np.ndarray
    ) -> list:
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_outputs = self.output[:, :, 1:].swapaxes(1, 2) @ d_scores
        states, cells, gates, candidates, cell_activations, outputs = map(
            np.array, zip(*trace)
        )
        # Derivative of the cell (or the output, for the output gate) w.r.t. each pre-activation.
        local_grads = np.concatenate(
            [candidates, cells, cell_activations, gates[:, :, 0]], axis=2
        )
        local_grads = local_grads.reshape(len(trace), 2, 4, _HIDDEN, -1)
        local_grads[:, :, :3] *= (gates > 0) & (gates < _MAX_GATE)
        local_grads[:, :, 3] *= (1 - np.abs(candidates)) ** 2
        cell_local_grads = gates[:, :, 2] * (1 - np.abs(cell_activations)) ** 2

        d_preactivations = np.empty_like(local_grads)
        d_states = np.empty_like(states)
        d_cell = d_output = 0
        for step in reversed(range(len(trace))):
            d_output = d_output + d_outputs[step]
            d_cell = d_cell + d_output * cell_local_grads[step]
            d_preactivations[step] = local_grads[step] * d_cell[:, None]
            d_preactivations[step, :, 2] = local_grads[step, :, 2] * d_output
            d_states[step] = self.gates.swapaxes(1, 2) @ d_preactivations[step].reshape(
                2, 4 * _HIDDEN, -1
            )
            d_cell = d_cell * gates[step, :, 1]
            d_output = d_states[step, :, -_HIDDEN:]

        d_embedded = d_states[:, 0, :_EMBEDDING] + d_states[::-1, 1, :_EMBEDDING]
        grads_by_dim = d_embedded.swapaxes(0, 1).reshape(_EMBEDDING, -1)
        return [
            np.array(
                [
                    np.bincount(symbols.ravel(), grads, len(_SYMBOLS))
                    for grads in grads_by_dim
                ]
            ),
            (
                d_preactivations.reshape(len(trace), 2, 4 * _HIDDEN, -1)
                @ states.swapaxes(2, 3)
            ).sum(axis=0),
            (d_scores @ outputs.swapaxes(2, 3)).sum(axis=0),
        ]


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Return the best tag path for (step, tag) scores, assuming an outside tag on either side."""
    best_scores = transitions[0] + scores[0].astype(np.float64)
    backpointers = np.zeros_like(scores[1:], np.min_scalar_type(len(transitions)))
    for emissions, step_backpointers in zip(scores[1:], backpointers):
        candidate_scores = best_scores[:, None] + transitions
        step_backpointers[:] = candidate_scores.argmax(axis=0)
        best_scores = candidate_scores.max(axis=0) + emissions
    path = [int((best_scores + transitions[:, 0]).argmax())]
    for step_backpointers in reversed(backpointers):
        path.append(int(step_backpointers[path[-1]]))
    return path[::-1]


def _softsign(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    np.abs(values, out=out)
    out += 1
    return np.divide(values, out, out=out)


def _split_into_windows(text: str, window: int, margin: int) -> np.ndarray:
    """Return sliding windows whose non-margin parts cover the text and at least one trailing space."""
    stride = window - 2 * margin
    padded = " " * margin + text + " " * (stride - len(text) % stride + margin)
    return sliding_window_view(text_to_symbols(padded), window)[::stride]


def _forward_backward(
    probs: np.ndarray, transition_weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, the tag marginals and the expected transition counts."""
    boundary_probs = np.zeros_like(probs[:1])
    boundary_probs[:, 0] = 1
    probs = np.concatenate([boundary_probs, probs, boundary_probs])
    transition_weights = transition_weights.astype(np.float64)
    forward = probs.copy()
    backward = np.ones_like(probs)
    scales = np.ones_like(probs[:, :1])
    for step in range(1, len(probs)):
        forward[step] *= transition_weights.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    weighted_backward = probs / scales
    for step in range(len(probs) - 1, 0, -1):
        weighted_backward[step] *= backward[step]
        backward[step - 1] = transition_weights @ weighted_backward[step]
    expected_counts = transition_weights * (
        forward[:-1] @ weighted_backward[1:].swapaxes(1, 2)
    ).sum(axis=0)
    return np.log(scales).sum(), (forward * backward)[1:-1], expected_counts
