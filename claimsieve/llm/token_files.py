"""Store token ids as Arrow IPC files of fixed-length sequences that a trainer can memory-map.

Token ids are concatenated in ``doc_id`` order and split into sequences. Each row of a file is one
sequence:

* ``input_ids``: a fixed-size list of unsigned integers, 16 bits wide if the vocabulary allows;
* ``attention_mask``: a fixed-size list that is false for the padding at the end of a file;
* ``doc_ids`` and ``doc_lengths``: the documents that start in this sequence.

The files are uncompressed Arrow streams with a footer. All batches in a file except the last have
the same number of rows, which allows zero-copy random access to any sequence.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from claimsieve.llm.batches import (
    WorkerCachedObject,
    CachedUnitEncoder,
    to_python_list,
    iter_chunks,
    from_byte_buffer,
    map_texts,
    lengths_to_offsets,
    to_byte_buffer,
)
from claimsieve.llm.documents import doc_id, doc_key, sanitized_text
from claimsieve.operators.arrays import Batches
from claimsieve.operators.ordering import running_total
from claimsieve.operators.staging import stage
from claimsieve.options import require_number
from claimsieve.sources import store

_MANIFEST_SCHEMA = (
    "part int, file string, n_docs bigint, n_tokens bigint, n_sequences bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_UNITS_PER_CALL = 64


@dataclass(frozen=True)
class TokenFileLayout:
    """Sequence and batch sizes, plus the end-of-document and padding token ids."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    sequences_per_batch: int = 256


def write_token_files(
    docs: DataFrame, tokenizer_path: str, path: str, layout: TokenFileLayout
) -> DataFrame:
    """Encode all texts with a ``tokenizers`` file, publish them at ``path``, and return the manifest.

    A null or empty text encodes to just the end id, and a long text spans as many sequences as it
    needs. Null ids sort first; duplicate ids and duplicate rows are all written. Other columns are
    ignored, and empty input produces no files.

    Each task streams one range of ids to a uniquely named file. Only files listed in the manifest
    are read, so failed or retried tasks are harmless. ``path`` must be on a file system accessible
    to both Spark and PyArrow.
    """
    for name, value in vars(layout).items():
        require_number(name, value, whole=True, positive=name.startswith("sequence"))
    spark = docs.sparkSession
    encoder = WorkerCachedObject(spark, Path(tokenizer_path).read_bytes(), TextEncoder)
    # Break ties by input partition id so that a heavily duplicated row does not cause skew.
    rows = docs.select(
        doc_id(), sanitized_text(), doc_key(), F.spark_partition_id().alias("origin")
    )
    ordered = rows.repartitionByRange("doc_key", "origin").sortWithinPartitions(
        "doc_key"
    )
    with store.new_version(spark, path) as folder:
        qualified_path = store.qualify_path(spark, folder)
        write_partition = partial(
            _write_file, folder=qualified_path, encoder=encoder, layout=layout
        )
        files = stage(
            map_texts(
                ordered.select("doc_id", "text"), write_partition, _MANIFEST_SCHEMA
            )
        )
        manifest = running_total(files, F.col("n_tokens"), ["part"], [], "start")
        manifest.withColumn("start", F.expr("start - n_tokens")).write.parquet(
            f"{folder}/manifest"
        )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest manifest: each file's path, counts and token offset in ``part`` order."""
    folder = store.get_latest_version_path(spark, path)
    if folder is None:
        raise FileNotFoundError(f"No token files have been published under {path}")
    manifest = store.scan(
        spark, f"{_MANIFEST_SCHEMA}, start bigint", [f"{folder}/manifest"]
    )
    return manifest.withColumn("file", F.concat(F.lit(f"{folder}/"), "file"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, excluding padding. ``ids`` includes the end id
    and is packed as little-endian unsigned 32-bit integers.
    """
    files = stage(read_manifest(spark, path).select("part", "file", "start"))
    partitioned = files.frame.repartitionByRange(max(files.rows, 1), "part")
    return partitioned.mapInArrow(_read_documents, _DOCUMENT_SCHEMA)


class SequenceFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped."""

    def __init__(self, location: str):
        filesystem, path = _resolve_filesystem(location)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        source = pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        self._reader = pa.ipc.open_file(source)
        self._per_batch = self._reader.get_batch(0).num_rows

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return (
            last_index * self._per_batch + self._reader.get_batch(last_index).num_rows
        )

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        batch_index, row_index = divmod(range(len(self))[number], self._per_batch)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def batches(self) -> Batches:
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


class TextEncoder:
    """Word-by-word encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``.

    The byte-level pre-tokenizer always splits before the last whitespace character preceding a
    word, and between a letter and punctuation. Other tokenizer types receive each text unsplit.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self._memory = CachedUnitEncoder()
        config = json.loads(tokenizer_json)
        self._before, self._between = _find_safe_split_points(config)
        self._n_bytes = (
            _bytes_per_id(config, self.n_ids) if self._before.any() else None
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(texts)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        split_mask = np.zeros(len(data), bool)
        split_mask[:-1] = self._before.take(byte_pairs)
        # The byte after a text's last byte belongs to the next text, so it must not trigger a split.
        split_mask[offsets[offsets > 0] - 1] = False
        split_mask[1:] |= self._between.take(byte_pairs)
        return self._memory.encode(data, offsets, split_mask, self._encode_units)

    def _encode_units(self, units: pa.Array) -> pa.ListArray:
        """Encode units, concatenating any that starts at a safe split point with the previous one.

        This avoids most of the per-call overhead. The ids are then split back by byte length.
        """
        if self._n_bytes is None:
            return self._encode_each(units)
        data, offsets = to_byte_buffer(units)
        multibyte_units = np.flatnonzero(np.diff(offsets) > 1)
        first_pairs = (
            data[offsets[multibyte_units]].astype(np.uint16) << 8
            | data[offsets[multibyte_units] + 1]
        )
        merged_units = multibyte_units[
            self._before.take(first_pairs) & (multibyte_units % _UNITS_PER_CALL > 0)
        ]
        ids = self._encode_each(
            from_byte_buffer(data, np.delete(offsets, merged_units))
        ).values
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._n_bytes.take(ids)), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return pa.array(
            [encode(text).ids for text in to_python_list(texts)], pa.list_(pa.int32())
        )


def _bytes_per_id(config: dict, vocab_size: int) -> np.ndarray | None:
    """Return each token id's length in bytes, or None unless the model is lossless byte-level BPE."""
    model = config["model"]
    if (
        "merges" not in model
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
    ):
        return None
    n_bytes = np.zeros(vocab_size, np.int64)
    n_bytes[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    for token in config["added_tokens"]:
        n_bytes[token["id"]] = len(token["content"].encode())
    return n_bytes


def _find_safe_split_points(config: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return lookup tables of whether it is safe to split before a byte pair, and between its bytes."""
    split_before, split_between = np.zeros((2, 256, 256), bool)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    whitespace, punctuation = b" \t\n\r", b".,;:!?"
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_unsafe_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"].encode()) & set(whitespace + punctuation)
        for token in added_tokens
    )
    if is_byte_level and not config["normalizer"] and not has_unsafe_tokens:
        # Lead bytes of non-ASCII whitespace and of added tokens (extracted before pre-tokenization).
        unsafe_bytes = {
            0xC2,
            0xE1,
            0xE2,
            0xE3,
            *(token["content"].encode()[0] for token in added_tokens),
        }
        split_before[
            np.ix_(list(whitespace), sorted(set(range(0x21, 0x100)) - unsafe_bytes))
        ] = True
        split_between[
            np.ix_(
                [byte for byte in range(128) if chr(byte).isalpha()], list(punctuation)
            )
        ] = True
    return split_before.ravel(), split_between.ravel()


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path or URI to a PyArrow file system and path."""
    scheme, colon, rest = location.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


class _SequencePacker:
    """Packs the token ids of consecutive documents into batches of fixed-length sequences."""

    def __init__(self, layout: TokenFileLayout, vocab_size: int):
        self._layout = layout
        dtype = (
            np.uint16
            if max(vocab_size - 1, layout.end_id, layout.pad_id) < 2**16
            else np.uint32
        )
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(dtype), layout.sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), layout.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_lengths": pa.list_(pa.int64()),
            }
        )
        self.n_docs = self.n_tokens = 0
        # Buffered data not yet emitted; start offsets are relative to the first buffered token.
        self._ids = np.zeros(0, dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.zeros(0, np.int64)

    def add(self, doc_ids: pa.Array, encoded: pa.ListArray) -> Batches:
        """Append documents to the buffer and yield any full batches."""
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], self._layout.end_id)
        starts = len(self._ids) + offsets[:-1] + np.arange(len(doc_ids))
        self._ids = np.concatenate([self._ids, ids.astype(self._ids.dtype)])
        self._starts = np.concatenate([self._starts, starts])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self.n_docs, self.n_tokens = self.n_docs + len(doc_ids), self.n_tokens + len(
            ids
        )
        tokens_per_batch = (
            self._layout.sequence_length * self._layout.sequences_per_batch
        )
        while len(self._ids) >= tokens_per_batch:
            yield self._take(tokens_per_batch)

    def finish(self) -> Batches:
        """Flush the buffer, padding the last sequence to full length."""
        if len(self._ids):
            yield self._take(len(self._ids))

    def _take(self, n_tokens: int) -> pa.RecordBatch:
        seq_len = self._layout.sequence_length
        ids = np.pad(
            self._ids[:n_tokens],
            (0, -n_tokens % seq_len),
            constant_values=self._layout.pad_id,
        )
        doc_offsets = np.searchsorted(
            self._starts, np.arange(0, len(ids) + 1, seq_len)
        ).astype(np.int32)
        n_docs = doc_offsets[-1]
        lengths = np.diff(self._starts, append=len(self._ids))
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), seq_len),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(ids)) < n_tokens), seq_len
            ),
            pa.ListArray.from_arrays(doc_offsets, self._doc_ids[:n_docs]),
            pa.ListArray.from_arrays(doc_offsets, lengths[:n_docs]),
        ]
        self._ids, self._doc_ids = self._ids[n_tokens:], self._doc_ids[n_docs:]
        self._starts = self._starts[n_docs:] - n_tokens
        return pa.record_batch(columns, self.schema)


def _write_file(
    batches: Batches,
    folder: str,
    encoder: WorkerCachedObject[TextEncoder],
    layout: TokenFileLayout,
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encode = encoder.get()
    partition_id = TaskContext.get().partitionId()
    packer = _SequencePacker(layout, encode.n_ids)
    filename = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.arrow"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    with (
        filesystem.open_output_stream(f"{path}/{filename}") as sink,
        pa.ipc.new_file(sink, packer.schema) as writer,
    ):
        for chunk in iter_chunks(chain([first_batch], batches)):
            for batch in packer.add(chunk["doc_id"], encode(chunk["text"])):
                writer.write_batch(batch)
        for batch in packer.finish():
            writer.write_batch(batch)
    yield pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "file": [filename],
            "n_docs": [packer.n_docs],
            "n_tokens": [packer.n_tokens],
            "n_sequences": [-(-packer.n_tokens // layout.sequence_length)],
        }
    )


def _read_documents(batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        yield from _iter_file_documents(SequenceFile(entry["file"]), entry["start"])


def _iter_file_documents(file: SequenceFile, start: int) -> Batches:
    """For each batch in the file, yield the documents that end in it."""
    doc_ids = pa.array([], pa.int64())
    lengths = np.zeros(0, np.int64)
    ids = np.zeros(0, "<u4")
    for batch in file.batches():
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        lengths = np.concatenate([lengths, batch["doc_lengths"].flatten()])
        ids = np.concatenate([ids, batch["input_ids"].flatten()], dtype="<u4")
        offsets = lengths_to_offsets(lengths)
        offsets = offsets[offsets <= len(ids)]
        n_docs, n_tokens = len(offsets) - 1, offsets[-1]
        buffers = [
            None,
            pa.array(4 * offsets, pa.int32()).buffers()[1],
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[:n_docs],
                "start": start + offsets[:-1],
                "n_tokens": lengths[:n_docs],
                "ids": pa.Array.from_buffers(pa.binary(), n_docs, buffers),
            }
        )
        doc_ids = doc_ids[n_docs:]
        lengths = lengths[n_docs:]
        ids = ids[n_tokens:]
        start += n_tokens
