"""Fact-to-lookup joins that handle any lookup size and any key skew."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.operators.staging import Staged, stage, stage_as_table
from claimsieve.session import max_broadcast_bytes, shuffle_partitions

_SALTS_PER_TASK = 4
_SAMPLE_FRACTION = 0.01

# The Bloom filter is a table of indexed blocks; a key sets one bit in each word of its block.
# At the maximum number of keys per block, the false positive rate is about one in six.
_BLOCK_WORDS = 4
_BLOCK_BYTES = 8 * (1 + _BLOCK_WORDS)
_MIN_KEYS_PER_BLOCK = 8
_MAX_KEYS_PER_BLOCK = 64


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | Staged,
    on: str | Sequence[str],
    how: str = "inner",
    frequency: str | DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``facts`` to a ``lookup`` that has few rows per key.

    Broadcasts the lookup if its measured size allows, and otherwise falls back to ``salted_join``.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The join keys must have the same
    types on both sides.
    """
    lookup = stage(lookup)
    if lookup.fits_broadcast:
        return facts.join(F.broadcast(lookup.frame), _as_list(on), how)
    return salted_join(facts, lookup, on, how, frequency)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame | Staged,
    on: str | Sequence[str],
    how: str = "inner",
    frequency: str | DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its row count.

    Row counts are estimated by sampling ``facts``, which costs an extra scan. To avoid it, pass as
    ``frequency`` either the name of a lookup column that holds the counts, or a table with a
    similar key distribution that is cheaper to sample.
    """
    keys, lookup = _as_list(on), stage(lookup)
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    if isinstance(frequency, str):
        key_counts = lookup.frame.selectExpr(key_hash, frequency)
    else:
        sample_source = facts if frequency is None else frequency
        key_counts = (
            sample_source.sample(_SAMPLE_FRACTION, seed=0)
            .groupBy(F.expr(key_hash))
            .count()
        )
    n_salts = _salts_per_key(key_counts.toDF("key_hash", "n"), key_hash)
    salt = (
        F.when(n_salts > 1, F.pmod(_row_hash(facts), n_salts)).otherwise(0).cast("int")
    )
    # Reference _n_salts again after the explode: Spark 4.1 loses track of nested fields when a
    # column is pruned at the explode itself.
    salted_lookup = (
        lookup.frame.withColumn("_n_salts", n_salts)
        .withColumn("_salt", F.expr("explode(sequence(1, _n_salts))"))
        .withColumn("_salt", F.expr("_salt % _n_salts"))
        .drop("_n_salts")
    )
    return (
        facts.withColumn("_salt", salt)
        .join(salted_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def bloom_anti_join(
    facts: DataFrame, lookup: Staged, on: str | Sequence[str]
) -> DataFrame:
    """Anti-join ``facts`` to ``lookup``, optimized for the case where most rows have no match.

    If the keys are too large to broadcast, only the possible matches from ``split_by_bloom_filter``
    are shuffled for the exact join. That shuffle runs once, however often the result is read.
    """
    if not lookup.fits_broadcast:
        lookup = stage(align_key_types(facts, lookup.frame, on))
    if lookup.fits_broadcast or not can_use_bloom_filter(lookup):
        return lookup_join(facts, lookup, on, "left_anti")
    candidates, non_matches = split_by_bloom_filter(facts, lookup)
    false_positives = stage_as_table(salted_join(candidates, lookup, on, "left_anti"))
    return false_positives.frame.unionByName(non_matches)


def align_key_types(
    facts: DataFrame, other: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Select the join keys of ``other``, cast to the types in ``facts`` so their hashes match."""
    keys = _as_list(on)
    cast_keys = (
        F.col(quoted(key)).try_cast(facts.schema[key].dataType) for key in keys
    )
    return other.select(*cast_keys).toDF(*keys)


def can_use_bloom_filter(keys: Staged) -> bool:
    """Return whether a broadcastable Bloom filter on ``keys`` would reject most other keys."""
    return keys.rows < _bloom_block_count(keys) * _MAX_KEYS_PER_BLOCK


def split_by_bloom_filter(
    facts: DataFrame, keys: Staged
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` into possible matches and definite non-matches, without shuffling them.

    Uses a broadcast Bloom filter, so rows with equal keys end up in the same output. ``keys`` must
    come from ``align_key_types`` and satisfy ``can_use_bloom_filter``.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, keys.frame.columns))})"
    # Each word uses six hash bits to select one of its 64 bits; the remaining bits select the block.
    *word_hashes, block_hash = (
        f"shiftright({key_hash}, {6 * i})" for i in range(_BLOCK_WORDS + 1)
    )
    masks = {
        f"_word{i}": f"shiftleft(1L, int({word_hash} & 63))"
        for i, word_hash in enumerate(word_hashes)
    }
    block = F.expr(f"pmod({block_hash}, {_bloom_block_count(keys)}) AS _block")
    words = (F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    bloom_filter = keys.frame.groupBy(block).agg(*words)
    probed = lookup_join(facts.select("*", block), bloom_filter, "_block", "left")
    may_match = F.expr(
        " AND ".join(f"nvl({word} & {mask}, 0) <> 0" for word, mask in masks.items())
    )
    return probed.where(may_match).drop("_block", *masks), probed.where(
        ~may_match
    ).drop("_block", *masks)


def with_group_value(
    staged: Staged, per_group: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add each group's single aggregate value from ``per_group`` to its rows; ``by`` may be empty."""
    if by:
        return lookup_join(staged.frame, staged.derive(per_group), by)
    return staged.frame.withColumn(per_group.columns[0], per_group.scalar())


def quoted(name: str) -> str:
    """Quote a column name so that any dots or backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _bloom_block_count(keys: Staged) -> int:
    max_blocks = max_broadcast_bytes(keys.frame.sparkSession) // _BLOCK_BYTES
    return min(1 + keys.rows // _MIN_KEYS_PER_BLOCK, max_blocks)


def _salts_per_key(key_counts: DataFrame, key_hash: str) -> Column:
    """Return the salt count per key, sized so no bucket exceeds a quarter of an average task's rows."""
    n_buckets = _SALTS_PER_TASK * shuffle_partitions(key_counts.sparkSession)
    hot_keys = key_counts.where("n > 0").orderBy(F.desc("n")).take(n_buckets)
    total = sum(row.n for row in hot_keys)
    keys_by_salt_count = defaultdict(list)
    for row in hot_keys:
        n_salts = 2 ** max(0, math.ceil(math.log2(row.n * n_buckets / total)))
        keys_by_salt_count[n_salts].append(f"{row.key_hash}L")
    cases = [
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in keys_by_salt_count.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1")


def _row_hash(df: DataFrame) -> Column:
    """Hash each row's content and partition ID. The hash is stable across task retries."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(F.spark_partition_id(), *map(quoted, hashable_cols))
