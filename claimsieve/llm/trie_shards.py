"""Task-level functions that pack and traverse shards of the conversation trie.

A *path* is a sequence of 128-bit hashes (``marks``), each stored as two integers. The first is the
*anchor*, which identifies the node the path starts from; the others each encode a turn and its depth.
A node's key (``name``) is the XOR of all hashes from the root to that node (Zobrist, 1970), so it is
the same in every shard.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, pairwise, takewhile

import numpy as np
import pyarrow as pa

from claimsieve.llm.batches import iter_chunks, lengths_to_offsets
from claimsieve.llm.double_array import DoubleArray
from claimsieve.operators.arrays import Batches, to_list_array

# Per path: its conversation, whether that ends with the path, and totals for the subtree below it.
MEMBER_COLUMNS = {
    "conv_id": "bigint",
    "is_last": "boolean",
    "children_below": "bigint",
    "leaves_below": "bigint",
    "saved_below": "bigint",
}
SHARD_SCHEMA = f"""base array<int>, check array<int>, marks array<bigint>, tokens array<bigint>,
    turn_ids array<int>, starts array<int>, first_path array<bigint>, last_path array<bigint>,
    {", ".join(f"{name} array<{dtype}>" for name, dtype in MEMBER_COLUMNS.items())}"""
PARTIAL_NODE_SCHEMA = """name array<bigint>, parent array<bigint>, conv_id bigint, depth bigint,
    parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint,
    first_end bigint, ends string"""


def pack_shards(batches: Batches, shard_turns: int) -> Batches:
    """Split sorted rows of ``path`` and ``tokens`` into shards, and yield one row per shard.

    Each shard assigns dense ids to its distinct hashes; ``marks`` and ``tokens`` are indexed by them.
    """
    for chunk in iter_chunks(batches, "path", 2 * shard_turns):
        paths = chunk["path"]
        hashes, first_indices, turn_ids = np.unique(
            _to_hash_pairs(paths.flatten()),
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        turn_ids = turn_ids.ravel()
        offsets = lengths_to_offsets(paths.value_lengths().to_numpy() // 2)
        trie = DoubleArray.pack(_keys(turn_ids, offsets))
        shard = {
            "base": pa.array(trie.base, pa.int32()),
            "check": pa.array(trie.check, pa.int32()),
            "marks": pa.array(hashes.ravel()),
            "tokens": chunk["tokens"].flatten().take(first_indices),
            "turn_ids": pa.array(turn_ids, pa.int32()),
            "starts": pa.array(offsets, pa.int32()),
            "first_path": paths[0].values,
            "last_path": paths[-1].values,
            **{name: chunk[name] for name in MEMBER_COLUMNS},
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in shard.items()
            }
        )


def traverse_shards(batches: Batches) -> Batches:
    """Yield each shard's nodes, given its neighbours' boundary paths in ``previous`` and ``next``.

    A node confined to one shard has final counts and an empty ``name``. A shared node has its key in
    ``name`` and this shard's partial counts, which sum to the totals across shards.
    Likewise, ``parent`` is empty if ``parent_conv_id`` is final.
    """
    for batch in batches:
        for row_index in range(len(batch)):
            yield _Shard(
                {name: batch[name][row_index].values for name in batch.schema.names}
            ).nodes()


class _Shard:
    """A packed shard and the trie states its paths visit, concatenated in path order."""

    def __init__(self, columns: dict[str, pa.Array]):
        self._held = {
            name: values.to_numpy(zero_copy_only=False)
            for name, values in columns.items()
        }
        self._trie = DoubleArray(
            self._held["base"].tolist(), self._held["check"].tolist()
        )
        self._marks, self._starts = (
            _to_hash_pairs(columns["marks"]),
            self._held["starts"],
        )
        path_states = map(self._trie.walk, _keys(self._held["turn_ids"], self._starts))
        self._states = np.fromiter(
            chain.from_iterable(path_states), np.int64, self._starts[-1]
        )
        self._path_no = np.repeat(
            np.arange(len(self._starts) - 1), np.diff(self._starts)
        )
        self._ends = self._states[self._starts[1:] - 1]

    def nodes(self) -> pa.RecordBatch:
        columns = self._held
        states = self._states
        parents = self._held["check"]
        depths = (
            self._per_state(np.arange(len(states)) - self._starts[self._path_no]) - 1
        )
        nodes = np.argsort(-depths, kind="stable")[: np.count_nonzero(depths >= 0)]
        n_convs = self._summed(states, 1)
        min_conv_ids = np.full(len(parents), np.iinfo(np.int64).max)
        np.minimum.at(min_conv_ids, states, columns["conv_id"][self._path_no])

        # The first shard to contain a node counts it as a child and excludes one copy from the saved
        # tokens. The last decides whether it is a leaf, since longer paths sort after shorter ones.
        is_first = ~self._on_path(columns["previous"])
        is_last = ~self._on_path(columns["next"])
        has_continuation = self._summed(self._ends, ~columns["is_last"]) > 0
        is_leaf = is_last & ~has_continuation & (self._summed(parents[nodes], 1) == 0)
        saved_tokens = (n_convs - is_first) * self._per_state(
            columns["tokens"][columns["turn_ids"]]
        )
        n_children = self._summed(parents[nodes], is_first[nodes]) + self._below(
            "children"
        )
        is_shared = ~is_first | ~is_last | has_continuation | (depths < 0)
        node_keys = self._names()

        def get_keys_if_shared(node_ids: np.ndarray) -> pa.Array:
            return to_list_array(
                node_keys[node_ids], is_shared[node_ids, None].repeat(2, axis=1)
            )

        ending_conv_ids = self._ending_conversations(nodes)
        return pa.record_batch(
            {
                "name": get_keys_if_shared(nodes),
                "parent": get_keys_if_shared(parents[nodes]),
                "conv_id": min_conv_ids[nodes],
                "depth": depths[nodes],
                "parent_conv_id": min_conv_ids[parents[nodes]],
                "n_convs": n_convs[nodes],
                "n_children": n_children[nodes],
                "n_leaves": self._over_subtrees(is_leaf + self._below("leaves"), nodes),
                "saved_tokens": self._over_subtrees(
                    saved_tokens + self._below("saved"), nodes
                ),
                "first_end": pa.array(
                    [ids[0] if ids else None for ids in ending_conv_ids], pa.int64()
                ),
                "ends": pa.array([",".join(map(str, ids)) for ids in ending_conv_ids]),
            }
        )

    def _per_state(self, visit_values: np.ndarray) -> np.ndarray:
        values = np.zeros((len(self._trie.check), *visit_values.shape[1:]), np.int64)
        values[self._states] = visit_values
        return values

    def _summed(self, states: np.ndarray, values: np.ndarray | int) -> np.ndarray:
        sums = np.zeros(len(self._trie.check), np.int64)
        np.add.at(sums, states, values)
        return sums

    def _below(self, metric: str) -> np.ndarray:
        return self._summed(self._ends, self._held[f"{metric}_below"])

    def _over_subtrees(
        self, node_values: np.ndarray, bottom_up_order: np.ndarray
    ) -> np.ndarray:
        totals = node_values.tolist()
        parents = self._trie.check
        for state in bottom_up_order.tolist():
            totals[parents[state]] += totals[state]
        return np.array(totals)[bottom_up_order]

    def _on_path(self, path: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the states visited by a path from another shard."""
        id_by_hash = {
            turn_hash: turn_id
            for turn_id, turn_hash in enumerate(map(tuple, self._marks.tolist()))
        }
        known_prefix = takewhile(
            id_by_hash.__contains__, map(tuple, path.reshape(-1, 2).tolist())
        )
        return (
            self._summed(
                np.fromiter(
                    self._trie.walk(map(id_by_hash.get, known_prefix)), np.int64
                ),
                1,
            )
            > 0
        )

    def _names(self) -> np.ndarray:
        hashes = self._marks[self._held["turn_ids"]]
        prefix_xor = np.bitwise_xor.accumulate(hashes)
        return self._per_state(
            prefix_xor ^ (prefix_xor ^ hashes)[self._starts[self._path_no]]
        )

    def _ending_conversations(self, nodes: np.ndarray) -> list[list[int]]:
        """Return the conversation ids ending at each node, ascending since equal paths sort by id."""
        conv_ids_by_state = defaultdict(list)
        is_last = self._held["is_last"]
        for state, conv_id in zip(
            self._ends[is_last], self._held["conv_id"][is_last].tolist()
        ):
            conv_ids_by_state[state].append(conv_id)
        return [conv_ids_by_state.get(state, []) for state in nodes.tolist()]


def _to_hash_pairs(hash_halves: pa.Array) -> np.ndarray:
    return hash_halves.to_numpy().reshape(-1, 2)


def _keys(turn_ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    ids = turn_ids.tolist()
    return [ids[start:end] for start, end in pairwise(offsets.tolist())]
