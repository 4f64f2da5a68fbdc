import json
import math
from collections import Counter
from dataclasses import replace

import pytest
from xxhash import xxh64_intdigest

from claimsieve.llm.sharding import (
    Shard,
    assign_shards,
    assign_slots,
    build_uniform_tree,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_rows, get_physical_plan, collect_rows

N = 40_000


def get_shard_assignments(spark, shards):
    return dict(
        collect_rows(
            assign_shards(spark.range(N).toDF("doc_id"), shards), "doc_id", "shard"
        )
    )


def count_shard_moves(spark, old_shards, new_shards):
    old = get_shard_assignments(spark, old_shards)
    new = get_shard_assignments(spark, new_shards)
    return Counter(
        (old[doc_id], new[doc_id]) for doc_id in old if old[doc_id] != new[doc_id]
    )


def test_shard_assignment_matches_python_reference(spark):
    tree = [
        replace(shard, weight=1 + shard.shard % 3) for shard in build_uniform_tree(11)
    ]
    weights = {
        (shard.region, shard.rack, str(shard.shard)): shard.weight for shard in tree
    }

    def compute_rendezvous_score(doc_id, path):
        seed = xxh64_intdigest(json.dumps(path).encode(), 42)
        uniform_hash = (
            (xxh64_intdigest(doc_id.to_bytes(8, "little"), seed) >> 12) + 0.5
        ) / 2**52
        return -math.log(uniform_hash) / sum(
            weights[leaf] for leaf in weights if leaf[: len(path)] == path
        )

    def select_shard(doc_id, path=()):
        children = {
            leaf[: len(path) + 1] for leaf in weights if leaf[: len(path)] == path
        }
        best_child = min(
            children, key=lambda child: compute_rendezvous_score(doc_id, child)
        )
        return (
            int(best_child[-1])
            if best_child in weights
            else select_shard(doc_id, best_child)
        )

    assigned_df = assign_shards(spark.range(2000).toDF("doc_id"), tree)
    assert_rows(
        assigned_df,
        [(doc_id, select_shard(doc_id)) for doc_id in range(2000)],
        ["doc_id", "shard"],
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = [1, 3, 0, 2, 0.5, 1.5]
    shards = [
        replace(shard, weight=weights[shard.shard]) for shard in build_uniform_tree(6)
    ]
    counts = Counter(get_shard_assignments(spark, shards).values())
    assert [counts[shard_id] for shard_id in range(6)] == pytest.approx(
        [N * w / 8 for w in weights], rel=0.06
    )


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    moves = count_shard_moves(spark, build_uniform_tree(8), build_uniform_tree(9))
    assert {target for _, target in moves} == {8}
    assert moves.total() == pytest.approx(N / 9, rel=0.06)


def test_reweighting_within_rack_does_not_affect_other_racks(spark):
    first, second, *others = tree = build_uniform_tree(8)
    reweighted_tree = [replace(first, weight=1.5), replace(second, weight=0.5), *others]
    assert set(count_shard_moves(spark, tree, reweighted_tree)) == {(1, 0)}


def test_rows_move_only_to_subtrees_with_increased_weight(spark):
    first, *others = tree = build_uniform_tree(12)
    for source, target in count_shard_moves(
        spark, tree, [replace(first, weight=3), *others]
    ):
        assert any(source >= subtree_size > target for subtree_size in (1, 2, 4))


def test_assignment_ignores_shard_order_and_avoids_shuffle(spark):
    assert not count_shard_moves(
        spark, build_uniform_tree(8), build_uniform_tree(8)[::-1]
    )
    assert "Exchange" not in get_physical_plan(
        assign_shards(spark.range(9).toDF("doc_id"), build_uniform_tree(8))
    )


def test_slots_are_contiguous_with_null_and_duplicate_ids(spark, either_size):
    rows = [
        *EDGE_CASE_TEXTS,
        *[(None, "x")] * 30,
        *[(3, "y")] * 30,
        *[(doc_id, "z") for doc_id in range(99)],
    ]
    assigned_df = assign_slots(
        assign_shards(
            with_conflicting_columns(documents(spark, rows)), build_uniform_tree(4)
        )
    )
    actual = sorted(collect_rows(assigned_df, "shard", "slot", "doc_id", "row"))
    assert len(actual) == len(rows)
    for shard_id in range(4):
        _, slots, doc_ids, extra_values = zip(
            *(row for row in actual if row[0] == shard_id)
        )
        assert list(slots) == list(range(len(slots)))
        assert list(doc_ids) == sorted(
            doc_ids, key=lambda doc_id: -1 if doc_id is None else doc_id
        )
        assert set(extra_values) == {"extra"}


def test_written_shards_contain_every_document(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    columns = ("doc_id", "text", "region", "rack", "shard")
    written_df = spark.read.parquet(
        write_shards(docs_df, build_uniform_tree(4), str(tmp_path))
    )
    assert_rows(
        written_df,
        collect_rows(assign_shards(docs_df, build_uniform_tree(4)), *columns),
        columns,
    )


def test_handles_empty_input(spark):
    assert (
        assign_slots(assign_shards(documents(spark, []), build_uniform_tree(8))).count()
        == 0
    )


@pytest.mark.parametrize(
    "shards",
    [[], [Shard("a", "b", 0, 0)], [Shard("a", "b", 0, -1)], [Shard("a", "b", 0)] * 2],
)
def test_rejects_invalid_shard_trees(spark, shards):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), shards)
