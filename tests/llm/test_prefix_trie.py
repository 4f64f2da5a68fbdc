"""Tests for the conversation prefix trie. All chat turns in this file are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimsieve.llm.double_array import EMPTY_SLOT, DoubleArray
from claimsieve.llm.prefix_trie import build_prefix_trie
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import (
    assert_rows,
    assert_scalable,
    frame,
    get_physical_plan,
    recorded_plans,
    collect_rows,
)

TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"
KEY_STRATEGY = st.lists(st.integers(0, 6) | st.integers(0, 90), max_size=6)


def digest(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force_trie(rows, empty_conv_ids=()):
    turns_by_conv = defaultdict(tuple, dict.fromkeys(empty_conv_ids, ()))
    normalized_rows = [
        (conv_id, turn is not None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, _, _, role, text in sorted(
        row for row in normalized_rows if row[0] is not None
    ):
        turns_by_conv[conv_id] += ((role, text),)
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in turns_by_conv.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    n_children = {
        prefix: sum(node[:-1] == prefix for node in ids_by_prefix if node)
        for prefix in ids_by_prefix
    }
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        yield (
            min(conv_ids),
            len(prefix),
            min(ids_by_prefix[prefix[:-1]]) if prefix else None,
            len(conv_ids),
            n_children[prefix],
            sum(not n_children[node] for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
                for node in subtree
                if node
            ),
            digest(conv_id for conv_id in conv_ids if turns_by_conv[conv_id] == prefix),
        )


def make_branching_conversations(seed, count):
    rng = random.Random(seed)
    return [
        (
            conv_id,
            turn,
            "user",
            rng.choices(["hello", "why 🙂", "", "no"], [12, 3, 1, 1])[0],
        )
        for conv_id in rng.sample(range(-50, 2000), count)
        for turn in range(rng.randrange(1, 8))
    ]


@given(st.lists(KEY_STRATEGY, max_size=40), KEY_STRATEGY)
def test_double_array_has_exactly_one_state_per_prefix(keys, lookup_key):
    trie, states = DoubleArray.pack(keys), {}
    for key in keys:
        for depth, state in zip(range(len(key)), trie.walk(key), strict=True):
            assert states.setdefault(tuple(key[: depth + 1]), state) == state
    assert (
        len(states)
        == len(set(states.values()))
        == sum(slot != EMPTY_SLOT for slot in trie.check)
    )
    prefix_states = [
        states.get(tuple(lookup_key[: depth + 1])) for depth in range(len(lookup_key))
    ]
    assert list(trie.walk(lookup_key)) == list(filter(None, prefix_states))


def test_double_array_stays_dense_with_mostly_unique_turns():
    turn_ids = iter(random.Random(0).sample(range(30_000), 30_000))
    shared_prefixes = [[next(turn_ids) for _ in range(3)] for _ in range(50)]
    keys = [
        shared_prefixes[i % 50][: i % 4] + [next(turn_ids) for _ in range(4)]
        for i in range(7000)
    ]
    check = DoubleArray.pack(keys).check
    assert check.count(EMPTY_SLOT) < 0.6 * len(check)


def test_matches_hand_computed_example(spark):
    texts = {7: ["hi", "yes"], 3: ["hi", "no"], 10: ["hi"], 9: ["hi"], 5: ["bye"]}
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in texts
        for turn, text in enumerate(texts[conv_id])
    ]
    expected = [
        (3, 0, None, 5, 2, 3, 6, digest([])),
        (3, 1, 3, 4, 2, 2, 6, digest([9, 10])),
        (5, 1, 3, 1, 0, 1, 0, digest([5])),
        (3, 2, 3, 1, 0, 1, 0, digest([3])),
        (7, 2, 3, 1, 0, 1, 0, digest([7])),
    ]
    assert_rows(build_prefix_trie(frame(spark, rows, TURNS_SCHEMA)), expected)


@pytest.mark.parametrize("shard_turns", [3, 7, 30, 2**16])
def test_matches_brute_force_for_any_shard_and_band_size(spark, shard_turns):
    rows = make_branching_conversations(shard_turns, 200)
    empty_conv_ids = [-99, 5000, 10**18]
    conversations_df = frame(
        spark, zip([*empty_conv_ids, None, 5000, rows[0][0]]), "conv_id bigint"
    )
    nodes_df = build_prefix_trie(
        frame(spark, rows, TURNS_SCHEMA), conversations_df, shard_turns=shard_turns
    )
    assert_rows(nodes_df, brute_force_trie(rows, empty_conv_ids))


def test_handles_nulls_ties_duplicates_and_extra_columns(spark, either_size):
    rng = random.Random(5)
    column_values = (
        [None, *range(12)],
        [None, 0, 0, 1],
        [None, "", "a", "b"],
        EDGE_CASE_TEXTS,
    )
    rows = [tuple(map(rng.choice, column_values)) for _ in range(60)]
    rows += [*rows[:9], (20, 0, "a", "bc"), (21, 0, "ab", "c")]
    rows += [(22, 4, None, ""), (23, 1, "", None)]
    with recorded_plans() as plans:
        nodes_df = build_prefix_trie(
            with_conflicting_columns(frame(spark, rows, TURNS_SCHEMA))
        )
    assert_rows(nodes_df, brute_force_trie(rows))
    assert_scalable("".join([*plans, get_physical_plan(nodes_df)]))


def test_handles_many_duplicates_and_one_very_long_conversation(spark):
    duplicates_df = spark.range(40_000).selectExpr(
        "id DIV 2 + 1 AS conv_id", "id % 2 AS turn"
    )
    long_conv_df = spark.range(25_000).selectExpr("0L AS conv_id", "id AS turn")
    turns_df = duplicates_df.union(long_conv_df).selectExpr(
        "*", "'user' AS role", "'two words' AS text"
    )
    nodes_df = build_prefix_trie(
        turns_df, tokens=F.size(F.split("text", " ")), shard_turns=10_000
    ).cache()
    expected = [
        (0, 0, None, 20_001, 1, 1, 80_000, digest([])),
        (0, 2, 0, 20_001, 1, 1, 40_000, digest(range(1, 20_001))),
        (0, 10_000, 0, 1, 1, 1, 0, digest([])),
        (0, 25_000, 0, 1, 0, 1, 0, digest([0])),
    ]
    assert_rows(nodes_df.where("depth IN (0, 2, 10000, 25000)"), expected)
    assert sorted(collect_rows(nodes_df, "depth")) == list(zip(range(25_001)))


def test_empty_input_produces_no_root_node(spark):
    assert build_prefix_trie(frame(spark, [], TURNS_SCHEMA)).count() == 0
