"""Double-array trie (Aoe, 1989)."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

ROOT_STATE = 0
EMPTY_SLOT = -1


@dataclass(frozen=True)
class DoubleArray:
    """Trie with a transition to ``target = base[state] + symbol`` if ``check[target] == state``."""

    base: Sequence[int]
    check: Sequence[int]

    @classmethod
    def pack(cls, keys: Sequence[Sequence[int]]) -> DoubleArray:
        """Build a trie from keys of small integers. Keys may repeat or be prefixes of others."""
        allocator = _SlotAllocator()
        bases = {}
        parents = {}
        queue = deque([(ROOT_STATE, 0, keys)])
        while queue:
            state, depth, subtree_keys = queue.popleft()
            branches = defaultdict(list)
            for key in subtree_keys:
                if len(key) > depth:
                    branches[key[depth]].append(key)
            if branches:
                bases[state] = allocator.claim(sorted(branches))
            for symbol, child_keys in branches.items():
                parents[bases[state] + symbol] = state
                queue.append((bases[state] + symbol, depth + 1, child_keys))
        states = range(max(parents, default=ROOT_STATE) + 1)
        return cls(
            [bases.get(s, 0) for s in states],
            [parents.get(s, EMPTY_SLOT) for s in states],
        )

    def walk(self, key: Iterable[int]) -> Iterator[int]:
        """Yield the state after each symbol of ``key``, up to the first missing transition."""
        state = ROOT_STATE
        base = self.base
        check = self.check
        for symbol in key:
            target = base[state] + symbol
            if not 0 <= target < len(check) or check[target] != state:
                return
            yield (state := target)


class _SlotAllocator:
    """Allocates slots in the ``base`` and ``check`` arrays.

    A single child gets the first free slot. Searches for multiple children resume where the last
    one ended (next-fit), so together they scan the arrays only once.
    """

    def __init__(self):
        self._taken = bytearray([1])
        self._cursors = {False: 0, True: 0}

    def claim(self, symbols: Sequence[int]) -> int:
        """Reserve a slot for each symbol (sorted ascending) and return their common base."""
        occupied = self._taken
        is_branching = len(symbols) > 1
        offsets, slot = [symbol - symbols[0] for symbol in symbols], self._cursors[
            is_branching
        ]
        while any(
            slot + offset < len(occupied) and occupied[slot + offset]
            for offset in offsets
        ):
            slot += 1
        occupied.extend(bytes(max(0, slot + offsets[-1] + 1 - len(occupied))))
        for offset in offsets:
            occupied[slot + offset] = 1
        self._cursors[is_branching] = slot + 1
        return slot - symbols[0]
