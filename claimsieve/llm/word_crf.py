"""A linear-chain conditional random field (CRF) that tags each word as clean or toxic.

With two tags, a path's score is the sum of its toxic words' feature weights, plus a *coupling* (the
toxic-to-toxic transition weight) for each adjacent toxic pair; all other transition weights can be
absorbed into these. Forward and backward messages are then scalars: the odds of toxic versus clean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimsieve.llm.batches import from_byte_buffer, to_byte_buffer, find_true_runs
from claimsieve.llm.fitting import Adam

# Every word has the empty prefix, so its weight acts as the bias.
BIAS_FEATURE = ""
_PREFIX_LENGTHS = (0, 3, 4, 5, 6, 7)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_MAX_LOG_ODDS = 30.0
_CHAIN_BATCH_SIZE = 2048


class TokenizedTexts:
    """Texts tokenized into case-insensitive words: runs of letters, combining marks and digits."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            texts.cast(pa.string()), r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        self.data, self._offsets = to_byte_buffer(
            pc.binary_join_element_wise(normalized, "", " ")
        )
        self.bounds = find_true_runs(_IS_WORD_BYTE.take(self.data))
        self.firsts = np.searchsorted(self.bounds[:, 0], self._offsets)
        self.text_no = np.repeat(np.arange(len(texts)), np.diff(self.firsts))
        encoded = self.stretches(slice(None), slice(None)).dictionary_encode()
        self.spelling_no = encoded.indices.to_numpy()
        self.spellings = pc.utf8_lower(encoded.dictionary)

    def stretches(
        self, first_words: np.ndarray | slice, last_words: np.ndarray | slice
    ) -> pa.Array:
        """Return the text of each inclusive word range. Ranges must be sorted and must not overlap."""
        bounds = np.column_stack(
            [self.bounds[first_words, 0], self.bounds[last_words, 1]]
        )
        segments_with_gaps = from_byte_buffer(
            self.data, np.append(bounds, len(self.data))
        )
        return segments_with_gaps.take(2 * np.arange(len(bounds))).cast(pa.string())

    def features(self) -> list[pa.Array]:
        """Return one vocabulary-aligned array per feature template: prefixes, then word plus ``$``."""
        terminated = pc.binary_join_element_wise(self.spellings, "$", "")
        return [
            *(pc.utf8_slice_codeunits(terminated, 0, n) for n in _PREFIX_LENGTHS),
            terminated,
        ]

    def numbered_features(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct features and their ids, indexed by template and vocabulary entry."""
        template_features = self.features()
        encoded = pa.concat_arrays(template_features).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().reshape(
            len(template_features), -1
        )

    def weigh(self, features: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Score each word by summing the ``weights`` of its matching ``features``."""
        template_features = self.features()
        feature_ids = (
            pc.index_in(pa.concat_arrays(template_features), features)
            .fill_null(-1)
            .to_numpy()
        )
        return (
            np.append(weights, 0)[feature_ids]
            .reshape(len(template_features), -1)
            .sum(axis=0)[self.spelling_no]
        )

    def char_bounds(self) -> np.ndarray:
        """Return each word's start and end as code point offsets within its text."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        bounds = self.bounds - np.searchsorted(continuation_offsets, self.bounds)
        offsets = self._offsets - np.searchsorted(continuation_offsets, self._offsets)
        return bounds - offsets[self.text_no, None]

    def spans(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each run of true ``mask`` values within a text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:] & (np.diff(self.text_no) == 0)
        return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
            mask & ~continues_run[1:]
        )


@dataclass(frozen=True)
class WordCrf:
    """Word ``features``, their ``weights`` and the toxic-to-toxic transition weight, ``coupling``."""

    features: pa.Array
    weights: np.ndarray
    coupling: float

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's marginal probability of being toxic, given its entire text."""
        scores = words.weigh(self.features, self.weights)
        return forward_backward(scores, self.coupling, words.firsts)[0]


def forward_backward(
    scores: np.ndarray, coupling: float, chain_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability that each word is toxic, and that both it and the next word are.

    The chains are concatenated, with boundaries at ``chain_offsets``.
    """
    odds = np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transition_factor = np.exp(coupling)
    forward = _forward_messages(odds, transition_factor, chain_offsets)
    backward = _forward_messages(
        odds[::-1], transition_factor, len(odds) - chain_offsets[::-1]
    )[::-1]
    marginal_odds = odds * forward * backward
    left = (odds * forward)[:-1]
    right = (odds * backward)[1:]
    pair_marginals = np.zeros(len(odds) + 1)
    pair_marginals[1:-1] = (
        left
        * right
        * transition_factor
        / (1 + left + right + left * right * transition_factor)
    )
    pair_marginals[chain_offsets] = 0
    return marginal_odds / (1 + marginal_odds), pair_marginals[1:]


def fit_crf(
    words: TokenizedTexts,
    is_toxic: np.ndarray,
    l2_penalty: float = 0.1,
    n_steps: int = 120,
) -> WordCrf:
    """Fit a CRF to the per-word ``is_toxic`` tags by L2-regularized maximum likelihood.

    Features that never occur in a toxic word are dropped. If there are no toxic words, the model
    tags every word as clean.
    """
    if not is_toxic.any():
        return WordCrf(pa.array([BIAS_FEATURE]), np.array([-_MAX_LOG_ODDS]), 0.0)
    features, feature_ids = words.numbered_features()
    active_ids = np.unique(feature_ids[:, words.spelling_no[is_toxic]])
    id_mapping = np.full(len(features), len(active_ids))
    id_mapping[active_ids] = np.arange(len(active_ids))
    feature_ids, bias_id = id_mapping[feature_ids], id_mapping[feature_ids[0, 0]]
    observed_counts = np.bincount(words.spelling_no, is_toxic)
    observed_pairs = is_toxic.sum() - len(words.spans(is_toxic)[0])

    weights = np.zeros(len(active_ids))
    coupling = np.zeros(1)
    weights[bias_id] = np.log(is_toxic.mean())
    optimizer = Adam([weights, coupling])
    for step in range(n_steps):
        scores = np.append(weights, 0)[feature_ids].sum(axis=0)
        expected_counts, expected_pairs = _expected_counts(words, scores, coupling[0])
        residuals = np.tile(expected_counts - observed_counts, len(feature_ids))
        gradient = (
            np.bincount(feature_ids.ravel(), residuals)[: len(active_ids)]
            + l2_penalty * weights
        )
        gradient[bias_id] -= l2_penalty * weights[bias_id]
        optimizer.step(
            [gradient, expected_pairs - observed_pairs + coupling],
            0.5 * (1 - step / n_steps),
        )
    return WordCrf(features.take(active_ids), weights, float(coupling[0]))


def _expected_counts(
    words: TokenizedTexts, scores: np.ndarray, coupling: float
) -> tuple[np.ndarray, float]:
    """Return the expected toxic count per vocabulary entry, and the expected adjacent toxic pairs."""
    expected_counts = np.zeros(len(scores))
    expected_pairs = 0.0
    for start in range(0, len(words.firsts) - 1, _CHAIN_BATCH_SIZE):
        chain_offsets = words.firsts[start : start + _CHAIN_BATCH_SIZE + 1]
        vocab_ids = words.spelling_no[chain_offsets[0] : chain_offsets[-1]]
        marginals, pair_marginals = forward_backward(
            scores[vocab_ids], coupling, chain_offsets - chain_offsets[0]
        )
        expected_counts += np.bincount(vocab_ids, marginals, len(scores))
        expected_pairs += pair_marginals.sum()
    return expected_counts, expected_pairs


def _forward_messages(
    odds: np.ndarray, transition_factor: float, chain_offsets: np.ndarray
) -> np.ndarray:
    """Return each word's forward message: the factor by which preceding words scale its odds.

    All words send their messages in parallel, and resend whenever their incoming message changes.
    This converges to exactly the result of a sequential pass. A word's influence decays quickly, so
    only a few iterations are needed regardless of chain length.
    """
    messages = np.ones(len(odds))
    has_next = np.ones(len(odds), bool)
    has_next[chain_offsets[chain_offsets > 0] - 1] = False
    senders = np.flatnonzero(has_next)
    while len(senders):
        belief = odds[senders] * messages[senders]
        receivers = senders + 1
        new_messages = (1 + transition_factor * belief) / (1 + belief)
        senders = receivers[(new_messages != messages[receivers]) & has_next[receivers]]
        messages[receivers] = new_messages
    return messages
