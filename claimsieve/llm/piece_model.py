"""SentencePiece segmentation in a single Viterbi pass, driven by an Aho-Corasick automaton."""

from __future__ import annotations

import math
import struct
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from claimsieve.llm.batches import (
    CachedUnitEncoder,
    to_python_list,
    lengths_to_offsets,
    to_byte_buffer,
)

# Constants and protobuf field numbers of the SentencePiece model format.
_BLANK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10.0
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_PIECES = 1
_TRAINER = 2
_TEXT = 1
_SCORE = 2
_TYPE = 3

_PAIR_SLOTS, _UNIT_BYTES = 2**20, 20 * 2**20


class PieceAutomaton:
    """Finds all pieces that end at each position, in one pass (Aho and Corasick, 1975)."""

    def __init__(self, pieces: Iterable[str]):
        self._next: list[dict[str, int]] = [{}]
        self._piece = [""]
        for piece in pieces:
            state = 0
            for char in piece:
                state = self._next[state].setdefault(char, len(self._next))
                if state == len(self._next):
                    self._next.append({})
                    self._piece.append("")
            self._piece[state] = piece

        # A failure link points to the longest proper suffix that is a trie state; an output link
        # points to the longest one that is a complete piece.
        self._failure, self._output = [0] * len(self._next), [0] * len(self._next)
        queue = list(self._next[0].values())
        for state in queue:
            for char, child in self._next[state].items():
                suffix = self._failure[child] = self._step(self._failure[state], char)
                self._output[child] = (
                    suffix if self._piece[suffix] else self._output[suffix]
                )
                queue.append(child)

    def _step(self, state: int, char: str) -> int:
        while state and char not in self._next[state]:
            state = self._failure[state]
        return self._next[state].get(char, 0)

    def matches(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield ``(end, piece)`` by end position, from longest match to the single character."""
        state = 0
        pieces = self._piece
        output_links = self._output
        for end, char in enumerate(text, 1):
            state = self._step(state, char)
            match = state if pieces[state] else output_links[state]
            while len(pieces[match]) > 1:
                yield end, pieces[match]
                match = output_links[match]
            yield end, char


class PieceModel:
    """Encodes and decodes text using the contents of a unigram or BPE ``.model`` file.

    For a unigram model, the best path maximizes the sum of log probabilities. BPE scores are merge
    ranks, so their sum is meaningless. Instead, a transition has zero cost if running BPE on the
    characters of two adjacent pieces reproduces exactly those pieces, and is disallowed otherwise.
    This leaves exactly one path, which matches the standard BPE output (van Antwerpen and Neubeck,
    "So many tokens, so little time", 2024).
    """

    def __init__(self, content: bytes):
        model_type, pieces = parse_model(content)
        self._normalizer = SentencePieceProcessor(model_proto=content)
        self._prefix = " " if self._normalizer.normalize("a").startswith(_BLANK) else ""
        self._ids = {
            text: piece_id
            for piece_id, (text, _, piece_type) in enumerate(pieces)
            if piece_type == _NORMAL
        }
        self._byte_ids = {
            int(text[1:-1], 16): piece_id
            for piece_id, (text, _, piece_type) in enumerate(pieces)
            if piece_type == _BYTE
        }
        self._unknown_id = self._normalizer.unk_id()
        self._surfaces = pa.array(
            [_piece_to_bytes(text, piece_type) for text, _, piece_type in pieces]
        )

        scores = {text: pieces[piece_id][1] for text, piece_id in self._ids.items()}
        if model_type == _BPE:
            self._scores, self._unknown_score = {}, 0.0
            self._may_follow = _PairCache(scores).may_follow
        else:
            self._scores = scores
            self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
            self._may_follow = lambda left, right: True
        self._automaton = PieceAutomaton(self._ids)
        self._memory = CachedUnitEncoder(_UNIT_BYTES)

        # A byte pair that occurs in no piece is a safe split point: every path has a boundary there.
        self._meets = np.ones((256, 256), bool)
        self._meets[:, 0x80:0xC0] = False
        for left, right in {
            pair for text in self._ids for pair in pairwise(text.encode())
        }:
            self._meets[left, right] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        normalized = pa.array(
            map(self._normalizer.normalize, to_python_list(texts)), pa.large_string()
        )
        data, offsets = to_byte_buffer(normalized)
        split_mask = np.ones(len(data), bool)
        split_mask[1:] = self._meets.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        encoded = self._memory.encode(data, offsets, split_mask, self._encode_units)
        return encoded if self._byte_ids else self._fuse_unknowns(encoded)

    def decode(self, encoded: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Null or out-of-range ids map to the unknown piece."""
        ids = encoded.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id
        )
        data, piece_offsets = to_byte_buffer(self._surfaces.take(valid_ids))
        text_offsets = piece_offsets[
            lengths_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
        ]
        return [
            data[start:end]
            .tobytes()
            .decode(errors="replace")
            .removeprefix(self._prefix)
            for start, end in pairwise(text_offsets)
        ]

    def segment(self, text: str) -> list[str]:
        """Return the Viterbi segmentation of normalized text. Ties go to the longer last piece."""
        best_scores = [0.0] + [-math.inf] * len(text)
        last_pieces = [""] * (len(text) + 1)
        for end, piece in self._automaton.matches(text):
            start = end - len(piece)
            score = best_scores[start] + self._scores.get(piece, self._unknown_score)
            if score > best_scores[end] and self._may_follow(last_pieces[start], piece):
                best_scores[end], last_pieces[end] = score, piece
        path, end = [], len(text)
        while end:
            path.append(last_pieces[end])
            end -= len(last_pieces[end])
        return path[::-1]

    def _encode_units(self, units: pa.Array) -> list[list[int]]:
        return list(map(self._encode_unit, to_python_list(units)))

    def _encode_unit(self, unit: str) -> list[int]:
        ids = []
        for piece in self.segment(unit):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += [
                    self._byte_ids.get(byte, self._unknown_id)
                    for byte in piece.encode()
                ]
        return ids

    def _fuse_unknowns(self, encoded: pa.ListArray) -> pa.ListArray:
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        keep_mask = (ids != self._unknown_id) | (np.roll(ids, 1) != self._unknown_id)
        keep_mask[offsets[offsets < len(ids)]] = True
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(keep_mask)[offsets], pa.int32()), ids[keep_mask]
        )


def parse_model(content: bytes) -> tuple[int, list[tuple[str, float, int]]]:
    """Parse a serialized model into its type and its ``(text, score, type)`` pieces in id order."""
    trainer_spec, pieces = {}, []
    for field_number, message in _fields(content):
        if field_number == _TRAINER:
            trainer_spec.update(_fields(message))
        elif field_number == _PIECES:
            piece = dict(_fields(message))
            [score] = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
            pieces.append((piece[_TEXT].decode(), score, piece.get(_TYPE, _NORMAL)))
    model_type = trainer_spec.get(_TYPE, _UNIGRAM)
    piece_types = {piece_type for _, _, piece_type in pieces}
    if model_type not in (_UNIGRAM, _BPE) or piece_types - {
        _UNKNOWN,
        _CONTROL,
        _BYTE,
    } != {_NORMAL}:
        raise ValueError(
            "Only unigram and BPE models without user-defined or unused pieces work"
        )
    return model_type, pieces


class _PairCache:
    """Caches ``_is_valid_bpe_pair`` in eight bytes per pair: its hash, bit-inverted if invalid."""

    def __init__(self, ranks: dict[str, float]):
        self._ranks = ranks
        self._slots = array("q", bytes(8 * _PAIR_SLOTS))

    def may_follow(self, *pair: str) -> bool:
        key = hash(pair)
        slot = key % _PAIR_SLOTS
        if self._slots[slot] not in (key, ~key):
            self._slots[slot] = key if _is_valid_bpe_pair(self._ranks, *pair) else ~key
        return self._slots[slot] == key


def _is_valid_bpe_pair(ranks: dict[str, float], left: str, right: str) -> bool:
    """Check that BPE (best merge first, leftmost on ties) splits ``left + right`` into the pair."""

    def rank_pairs(symbols: list[str]) -> list[float]:
        return [
            ranks.get(a + b, -math.inf) if a and b else -math.inf
            for a, b in pairwise(symbols)
        ]

    symbols = ["", *left, *right, ""]
    merge_ranks = rank_pairs(symbols)
    while (best_rank := max(merge_ranks)) > -math.inf:
        index = merge_ranks.index(best_rank)
        symbols[index] += symbols.pop(index + 1)
        merge_ranks[index - 1 : index + 2] = rank_pairs(symbols[index - 1 : index + 2])
    return symbols[1:-1] == ([left, right] if left else [right])


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the ``(field number, value)`` pairs of a serialized protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in (1, 5):
            value = 8 if wire_type == 1 else 4
        else:
            value, position = _read_varint(message, position)
        if wire_type:
            value, position = message[position : position + value], position + value
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte, position = message[position], position + 1
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            return value, position


def _piece_to_bytes(text: str, piece_type: int) -> bytes:
    if piece_type == _BYTE:
        return bytes([int(text[1:-1], 16)])
    special_surfaces = {_UNKNOWN: _UNKNOWN_SURFACE, _CONTROL: ""}
    return special_surfaces.get(piece_type, text.replace(_BLANK, " ")).encode()
