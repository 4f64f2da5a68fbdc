"""Byte-level BPE encoding and decoding of text columns, using two lazily built transducers."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm import utf8_machine
from claimsieve.llm.batches import (
    WorkerCachedObject,
    CachedUnitEncoder,
    to_python_list,
    lengths_to_offsets,
    to_byte_buffer,
    with_computed_columns,
)
from claimsieve.llm.documents import sanitized_text
from claimsieve.llm.merge_transducer import END_OF_PIECE, START_STATE, MergeRules
from claimsieve.llm.transducer import LazyTransducer

# The GPT-2 pre-tokenization pattern: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PACKED_ID_DTYPE = np.dtype("<u4")
_END_MARK = bytes([END_OF_PIECE]).decode(errors="surrogateescape")
# Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])
_CHUNK_BYTES = 2**21
_UNKNOWN_ID = -1


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file, in which each line holds a base64-encoded token and its rank."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    ranks.pop(b"", None)
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if len({rank for rank in ranks.values() if 0 <= rank < 2**31}) < len(ranks):
        raise ValueError(
            "Ranks must differ from each other, and lie between 0 and 2**31"
        )
    return ranks


class BytePairCodec:
    """Encodes and decodes within a task, caching transducer transitions and encoded words."""

    def __init__(self, content: bytes, pattern: str = SPLIT_PATTERN):
        self._ranks = read_ranks(content)
        self._pattern = regex.compile(pattern)
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._decoder = LazyTransducer(self._decode_step)
        self._words = CachedUnitEncoder()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, applying merges to each pattern match separately."""
        if self._pattern.pattern != SPLIT_PATTERN:
            return self._transduce(texts)
        data, offsets = to_byte_buffer(texts)
        return self._words.encode(
            data, offsets, _find_word_starts(data), self._transduce
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token IDs to text."""
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = np.split(
            id_lists.flatten().fill_null(_UNKNOWN_ID).to_numpy(), offsets[1:-1]
        )
        return ["".join(self.decode_stream([memoryview(row_ids)])) for row_ids in ids]

    def decode_stream(self, id_chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Decode incrementally, yielding the characters completed by each chunk of token IDs.

        A character may span several tokens. If the stream ends mid-character, U+FFFD is emitted.
        """
        pending_bytes = b""
        for ids in id_chunks:
            complete_bytes, pending_bytes = self._decoder.run(pending_bytes, ids)
            yield complete_bytes.decode()
        if pending_bytes:
            yield utf8_machine.REPLACEMENT_BYTES.decode()

    @cached_property
    def _encoder(self) -> LazyTransducer:
        return LazyTransducer(MergeRules(self._ranks).step)

    def _transduce(self, words: pa.Array) -> pa.ListArray:
        packed_ids, run_encoder = [], self._encoder.run
        for word in to_python_list(words):
            pieces = (
                _END_MARK.join(map(itemgetter(0), self._pattern.finditer(word)))
                + _END_MARK
            )
            packed_ids.append(
                run_encoder(START_STATE, pieces.encode(errors="surrogateescape"))[0]
            )
        offsets = (
            lengths_to_offsets(list(map(len, packed_ids))) // _PACKED_ID_DTYPE.itemsize
        )
        ids = np.frombuffer(b"".join(packed_ids), _PACKED_ID_DTYPE)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    def _decode_step(self, pending_bytes: bytes, token_id: int) -> tuple[bytes, bytes]:
        return utf8_machine.advance(
            pending_bytes, self._tokens.get(token_id, utf8_machine.REPLACEMENT_BYTES)
        )


class BytePairTokenizer:
    """Tokenizes DataFrames using a ``.tiktoken`` ranks file, which is only needed on the driver.

    Special tokens are not supported and are encoded as ordinary text. All methods process whole
    texts row by row, in linear time and memory and without a shuffle, so null or duplicate IDs and
    empty tables need no special handling. Output columns replace existing columns of the same name.

    The default ``pattern`` always splits at a space that follows a visible character, so the words
    between these boundaries are cached and only go through the transducer on first use. A custom
    pattern may match or look across spaces, so it is run over each whole text, which is slower.
    """

    def __init__(
        self, spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN
    ):
        content = Path(ranks_file).read_bytes()
        build_codec = partial(BytePairCodec, pattern=pattern)
        build_codec(content)
        self._codec = WorkerCachedObject(spark, content, build_codec)

    def encode(self, docs: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
        """Tokenize ``text`` into ``ids`` and ``n_tokens``, and remove the columns in ``drop``.

        Null or empty text produces no tokens.
        """
        cached_codec = self._codec

        def encode_batch(texts: pa.Array) -> list:
            ids = cached_codec.get().encode(texts)
            return [ids, ids.value_lengths()]

        added_schema = "ids array<int>, n_tokens bigint"
        return with_computed_columns(
            docs, sanitized_text(), added_schema, encode_batch, drop, _CHUNK_BYTES
        )

    def decode(self, encoded_docs: DataFrame) -> DataFrame:
        """Replace the ``ids`` column with the decoded ``text``.

        A null list decodes to an empty string. Null IDs, out-of-vocabulary IDs and invalid UTF-8
        sequences decode to U+FFFD.
        """
        cached_codec = self._codec
        ids = F.col("ids").cast("array<bigint>")
        return with_computed_columns(
            encoded_docs,
            ids,
            "text string",
            lambda id_lists: [cached_codec.get().decode(id_lists)],
            ["ids"],
        )

    def round_trip(self, docs: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
        """Encode and decode in one pass, to verify that tokenization of a corpus is lossless.

        Adds ``packed_ids`` (little-endian unsigned 32-bit integers, as trainers store them),
        ``n_tokens`` and the ``decoded`` text, and removes the columns in ``drop``.
        """
        cached_codec = self._codec

        def round_trip_batch(texts: pa.Array) -> list:
            ids = cached_codec.get().encode(texts)
            ids_per_row = np.split(
                ids.values.to_numpy().astype(_PACKED_ID_DTYPE), ids.offsets.to_numpy()
            )[1:-1]
            return [
                list(map(bytes, ids_per_row)),
                ids.value_lengths(),
                cached_codec.get().decode(ids),
            ]

        added_schema = "packed_ids binary, n_tokens bigint, decoded string"
        return with_computed_columns(
            docs, sanitized_text(), added_schema, round_trip_batch, drop, _CHUNK_BYTES
        )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that are guaranteed to follow a non-whitespace character."""
    mask = data == ord(" ")
    space_indices = np.flatnonzero(mask)
    prev_byte, second_prev_byte = (
        data.take(space_indices - lag, mode="clip") for lag in (1, 2)
    )
    mask[space_indices] = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~_IS_MULTIBYTE_SPACE_BYTE[second_prev_byte]
    )
    return mask
