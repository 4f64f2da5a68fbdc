"""Helpers for tasks that process Arrow batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimsieve.operators.arrays import Batches
from claimsieve.operators.joins import quoted

T = TypeVar("T")
UnitEncoder = Callable[[pa.Array], pa.ListArray | list[list[int]]]

_CHUNK_BYTES = 2 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on text rows, capping the session's Arrow batch size if it is unset.

    A task holds about six copies of a batch off-heap. At Spark's default batch size, that exceeds
    the typical executor memory overhead.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, 2 * _CHUNK_BYTES)
    return df.mapInArrow(function, schema)


def iter_chunks(
    batches: Batches, column: str = "text", size: int = _CHUNK_BYTES
) -> Batches:
    """Yield slices with about ``size`` bytes or elements of ``column``, never splitting a row.

    This bounds task memory, since intermediate arrays are many times larger than the input text.
    """
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        row_offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
        for start, end in iter_runs(row_offsets // size):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow's pool would otherwise retain all its memory.
        pa.default_memory_pool().release_unused()


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` indices of each run of equal values."""
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return (
        zip([0, *boundaries], [*boundaries, len(values)]) if len(values) else iter(())
    )


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one ``(start, end)`` row for each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets (see ``lengths_to_offsets``)."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and their ``offsets``, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    drop: Sequence[str] = (),
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of ``source``.

    Existing columns with the same names are replaced, columns in ``drop`` are removed, and all
    others pass through.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_names = df.drop(*added_schema.names, *drop).columns
    added_types = to_arrow_schema(added_schema).types
    passthrough_cols = [
        F.col(quoted(name)).alias(f"_{i}") for i, name in enumerate(passthrough_names)
    ]
    output_schema = StructType([*df.select(*passthrough_cols).schema, *added_schema])

    def process_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "_source", chunk_bytes):
            added_arrays = map(pa.array, compute(chunk["_source"]), added_types)
            yield pa.record_batch(
                [*chunk.columns[:-1], *added_arrays], names=output_schema.names
            )

    result_df = map_texts(
        df.select(*passthrough_cols, source.alias("_source")),
        process_batches,
        output_schema,
    )
    return result_df.toDF(*passthrough_names, *added_schema.names)


class WorkerCachedObject(Generic[T]):
    """An object built once per Python worker from a small broadcast file and cached across tasks."""

    def __init__(
        self, spark: SparkSession, content: bytes, factory: Callable[[bytes], T]
    ):
        self._state = spark.sparkContext.broadcast({"content": content})
        self._build = factory

    def get(self) -> T:
        state = self._state.value
        if "built" not in state:
            state["built"] = self._build(state["content"])
        return state["built"]


class CachedUnitEncoder:
    """Tokenizes texts unit by unit and caches each unit's IDs. No token may span two units.

    Most units are previously seen words, so the tokenizer only runs on the few cache misses. The
    cache is stored in Arrow arrays, at a quarter of the size of a dict. When it is full, the units
    with the fewest uses per byte are evicted.
    """

    def __init__(self, max_bytes: int = 40 * 2**20):
        self._max_bytes = max_bytes
        self._units = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.float32)

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        unit_start_mask: np.ndarray,
        encode_units: UnitEncoder,
    ) -> pa.ListArray:
        """Return the token IDs of each text, given ``data`` and ``offsets`` from ``to_byte_buffer``.

        ``unit_start_mask`` is true for each byte that starts a unit.
        """
        boundary_mask = np.append(unit_start_mask, True)
        boundary_mask[offsets] = True
        unit_offsets = np.flatnonzero(boundary_mask)
        units = from_byte_buffer(data, unit_offsets).dictionary_encode()
        slots = self._slots(units.dictionary.cast(pa.string()), encode_units)
        ids = self._ids.take(slots).take(units.indices)
        if self._units.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        token_offsets = ids.offsets.take(np.searchsorted(unit_offsets, offsets))
        return pa.ListArray.from_arrays(token_offsets, ids.values)

    def _slots(self, units: pa.Array, encode_units: UnitEncoder) -> np.ndarray:
        """Return the cache index of each distinct unit, encoding and inserting cache misses."""
        input_indices = pc.index_in(self._units, units).fill_null(-1).to_numpy()
        slots = np.full(len(units), -1)
        hit_slots = np.flatnonzero(input_indices >= 0)
        slots[input_indices[hit_slots]] = hit_slots
        new_units = units.filter(slots < 0)
        slots[slots < 0] = len(self._units) + np.arange(len(new_units))
        new_ids = pa.array(encode_units(new_units), self._ids.type)
        self._units = pa.concat_arrays([self._units, new_units])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        self._uses = np.pad(self._uses, (0, len(new_units)))
        self._uses[slots] += 1
        return slots

    def _forget(self) -> None:
        unit_bytes = pc.binary_length(self._units).to_numpy()
        entry_bytes = unit_bytes + 4 * (self._ids.value_lengths().to_numpy() + 2)
        order = np.argsort(-self._uses / entry_bytes)
        retained_slots = np.sort(
            order[entry_bytes[order].cumsum() <= 0.85 * self._max_bytes]
        )
        self._units, self._ids = self._units.take(retained_slots), self._ids.take(
            retained_slots
        )
        self._uses = self._uses[retained_slots]
