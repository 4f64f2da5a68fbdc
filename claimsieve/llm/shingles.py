"""Word shingle sets, and a lossless prefix filter that prunes sets with no possible match.

Each shingle is a 64-bit hash of its words, and each set is keyed by a 128-bit hash of its shingles.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.batches import (
    to_python_list,
    iter_chunks,
    map_texts,
    lengths_to_offsets,
    with_computed_columns,
)
from claimsieve.llm.documents import sanitized_text
from claimsieve.operators.arrays import Batches

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BUCKET_SCHEMA = "bucket bigint, fingerprints array<int>, owners array<bigint>"
_MULTIPLE_OWNERS = 0
_BUCKET_SHINGLES, _MIN_BUCKETS = 2**20, 64


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles. A non-blank text under ``width`` words has one."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    n_words = pc.list_value_length(words).fill_null(0).to_numpy()
    starts = lengths_to_offsets(n_words)[:-1]
    encoded = words.flatten().dictionary_encode()
    vocabulary = to_python_list(encoded.dictionary.cast(pa.large_binary()))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices
    ]

    # Each step extends every shingle by one word, except for texts that have run out of words.
    shingles = hashes.copy()
    for step in range(1, min(width, len(hashes))):
        finished_starts = starts[(n_words > 0) & (n_words <= step)]
        finished_shingles = shingles[finished_starts]
        partials = shingles[:-step]
        shingles[:-step] = (
            partials ^ partials >> np.uint64(29)
        ) * _HASH_MULTIPLIER + hashes[step:]
        shingles[finished_starts] = finished_shingles
    counts = np.where(n_words, np.maximum(n_words - width + 1, 1), 0)
    signed = shingles.view(np.int64)
    sorted_shingles = (
        np.sort(signed[start : start + count]) for start, count in zip(starts, counts)
    )
    return [values[_mark_run_starts(values)] for values in sorted_shingles]


def with_set_keys(docs: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with ``n_shingles`` and ``set_key``, which is the same for equal sets."""

    def compute(texts: pa.Array) -> list:
        sets = compute_shingle_sets(texts, width)
        return [list(map(_compute_set_key, sets)), list(map(len, sets))]

    added_schema = "set_key struct<tag: bigint, rest: bigint>, n_shingles bigint"
    return with_computed_columns(
        docs, sanitized_text(), added_schema, compute, drop=["text"]
    )


def with_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with its set of ``shingles``."""

    def compute(texts: pa.Array) -> list:
        return [compute_shingle_sets(texts, width)]

    return with_computed_columns(
        docs, sanitized_text(), "shingles array<bigint>", compute, drop=["text"]
    )


def filter_candidate_sets(
    sets: DataFrame, docs: DataFrame, width: int, threshold_percent: int
) -> DataFrame:
    """Keep the distinct ``sets`` of ``docs`` that share enough shingles to reach the threshold.

    A set with similarity t to another shares at least t + f - 1 of its size within its *prefix*,
    the fraction f of its shingles with the lowest hashes. Only prefixes are therefore shuffled, as
    32-bit fingerprints in buckets of about a million. Fingerprint collisions can only cause false
    positives, and a frequent shingle is emitted just once per chunk of text. The added column
    ``shared_share`` increases with how much of the prefix occurs in other sets.
    """
    head_percent = min(100, max(2 * (100 - threshold_percent), 10))
    [n_shingles] = sets.agg(F.expr("coalesce(sum(n_shingles), 0)")).first()
    n_buckets = max(_MIN_BUCKETS, n_shingles * head_percent // 100 // _BUCKET_SHINGLES)
    bucketize = partial(
        _bucket_prefixes, width=width, head_percent=head_percent, n_buckets=n_buckets
    )
    unshared_counts = (
        map_texts(docs.select(sanitized_text()), bucketize, _BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_count_unshared_shingles, "tag bigint, n_private bigint")
        .groupBy("tag")
        .agg(F.expr("sum(n_private) AS n_private"))
    )
    n_shared = f"(n_shingles * {head_percent} + 99) DIV 100 - coalesce(n_private, 0)"
    return (
        sets.withColumn("tag", F.col("set_key.tag"))
        .join(unshared_counts, "tag", "left")
        .withColumn("shared_share", F.expr(f"try_divide({n_shared}, n_shingles)"))
        .where("n_shingles > 0")
        .where(
            f"100 * ({n_shared}) >= {threshold_percent + head_percent - 100} * n_shingles"
        )
        .drop("tag", "n_private")
    )


def _compute_set_key(shingles: np.ndarray) -> tuple[int, int]:
    return tuple(
        np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64).tolist()
    )


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def _find_unique_owners(
    values: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each one's owner, or ``_MULTIPLE_OWNERS`` if shared."""
    order = np.argsort(values)
    values, owners = values[order], owners[order]
    run_starts = np.flatnonzero(_mark_run_starts(values))
    min_owner = np.minimum.reduceat(owners, run_starts)
    max_owner = np.maximum.reduceat(owners, run_starts)
    return values[run_starts], np.where(
        min_owner == max_owner, min_owner, _MULTIPLE_OWNERS
    )


def _bucket_prefixes(
    batches: Batches, width: int, head_percent: int, n_buckets: int
) -> Batches:
    for chunk in iter_chunks(batches):
        sets = compute_shingle_sets(chunk["text"], width)
        prefixes = [
            shingle_set[: -(-len(shingle_set) * head_percent // 100)]
            for shingle_set in sets
        ]
        owners = np.repeat(
            [_compute_set_key(shingle_set)[0] for shingle_set in sets],
            list(map(len, prefixes)),
        )
        shingles = np.concatenate(prefixes)
        # The upper 32 bits of a hash select the bucket, and the lower 32 are the fingerprint.
        keys = ((shingles >> 32) % n_buckets) << 32 | shingles & 0xFFFFFFFF
        keys, owners = _find_unique_owners(keys, owners)
        bucket_starts = np.flatnonzero(_mark_run_starts(keys >> 32))
        offsets = pa.array(np.append(bucket_starts, len(keys)), pa.int32())
        yield pa.record_batch(
            {
                "bucket": keys[bucket_starts] >> 32,
                "fingerprints": pa.ListArray.from_arrays(
                    offsets, keys.astype(np.int32)
                ),
                "owners": pa.ListArray.from_arrays(offsets, owners),
            }
        )


def _count_unshared_shingles(bucket: pa.Table) -> pa.Table:
    columns = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("fingerprints", "owners")
    )
    _, owners = _find_unique_owners(*columns)
    tags, counts = np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True)
    return pa.table({"tag": tags, "n_private": counts})
