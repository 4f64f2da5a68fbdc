"""Byte-pair encoding (BPE) as a single-pass transducer that performs no merges at run time.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens (Berglund and van der Merwe, 2023). A nondeterministic
transducer can therefore track candidate token boundaries and prune those that violate this rule.
It is determinized by subset construction with delayed output (Mohri, 1997): a state is the set of
active candidates, and a token is emitted as soon as all of them agree on it. For merges that were
learned sequentially, the delay is bounded by the vocabulary, regardless of input length.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

# Terminates an input piece; merges never cross it. This byte never occurs in valid UTF-8.
END_OF_PIECE = 0xFF

# A state holds the pending (not yet emitted) bytes, a token size per offset, and a flag. Candidates
# with a boundary at the same offset share all earlier tokens, so each offset only stores the size
# of the token ending there, or 0 if no active candidate has one. The flag indicates whether the
# piece may still match a vocabulary token that is unreachable by merging.
State = tuple[bytes, tuple[int, ...], bool]
START_STATE: State = (b"", (0,), True)

# (merge rank, first part, last part) before each merge of a token's bytes, and after the last one.
MergeHistory = list[tuple[float, bytes, bytes]]


class MergeRules:
    """A vocabulary's ``ranks``, compiled into a transducer's transition function, ``step``.

    The adjacent pair that forms the lowest-rank token merges first, with ties going to the leftmost
    pair. A piece that is itself a token is encoded as that token, even if unreachable by merging.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        histories = {token: self._history(token) for token in ranks}
        self._histories = {
            token: history for token, history in histories.items() if history
        }
        self._beginnings = {
            token[:n] for token in self._histories for n in range(len(token))
        }
        self._whole_only = {
            token[: n + 1]
            for token in ranks
            if not histories[token]
            for n in range(len(token))
        }

    def step(self, state: State, byte: int) -> tuple[bytes, State]:
        """Consume a byte and return the finalized ids (little-endian uint32) and the next state."""
        pending, token_sizes, may_match_whole_piece = state
        if byte == END_OF_PIECE:
            if may_match_whole_piece and pending in self._ranks:
                return self._id(pending), START_STATE
            return self._ids(pending, token_sizes, len(pending)), START_STATE

        pending += bytes([byte])
        token_sizes = (
            *token_sizes,
            len(pending) - self._last_start(pending, token_sizes),
        )
        may_match_whole_piece = may_match_whole_piece and pending in self._whole_only
        candidates = {
            pos for pos in range(len(token_sizes)) if pending[pos:] in self._beginnings
        }
        if may_match_whole_piece:
            candidates.add(0)
        # Backtrack the candidates token by token until they converge on a common boundary.
        active_sizes = [0] * len(token_sizes)
        while len(candidates) > 1:
            candidates.remove(pos := max(candidates))
            candidates.add(pos - token_sizes[pos])
            active_sizes[pos] = token_sizes[pos]
        [emit_end] = candidates
        next_state = (
            pending[emit_end:],
            tuple(active_sizes[emit_end:]),
            may_match_whole_piece,
        )
        return self._ids(pending, token_sizes, emit_end), next_state

    def _last_start(self, pending: bytes, token_sizes: Sequence[int]) -> int:
        """Return the last token's offset if the piece ends here. Exactly one candidate is valid."""
        for pos, size in enumerate(token_sizes):
            if size and (token := pending[pos:]) in self._histories:
                if self._stay_apart(pending[pos - size : pos], token):
                    return pos
        return 0

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Replay both tokens' merges and return True if no cross-boundary merge takes priority."""
        left_history = iter(self._histories[left])
        right_history = iter(self._histories[right])
        (left_rank, _, tail), (right_rank, head, _) = next(left_history), next(
            right_history
        )
        while True:
            boundary_rank = self._ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, head, _ = next(right_history)
            elif left_rank < math.inf:
                left_rank, _, tail = next(left_history)
            else:
                return True

    def _history(self, token: bytes) -> MergeHistory | None:
        """Return the merges that build the token from its bytes, or None if it is unreachable."""
        parts = [token[n : n + 1] for n in range(len(token))]
        history = []
        while len(parts) > 1:
            pair_ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            rank = min(pair_ranks)
            if rank == math.inf:
                return None
            history.append((rank, parts[0], parts[-1]))
            index = pair_ranks.index(rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*history, (math.inf, token, token)]

    def _ids(self, pending: bytes, token_sizes: Sequence[int], end: int) -> bytes:
        packed = b""
        while end:
            packed = self._id(pending[end - token_sizes[end] : end]) + packed
            end -= token_sizes[end]
        return packed

    def _id(self, token: bytes) -> bytes:
        return self._ranks[token].to_bytes(4, "little")
