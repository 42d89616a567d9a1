"""A double-array trie over integer symbols, with construction and traversal vectorised one level at a time.

State ``s`` transitions on digit ``d`` to ``t = base[s] + d`` if ``check[t] == s`` (Aoe, "An efficient digital
search algorithm by using a double-array structure", 1989). Symbols are split into hexadecimal digits, so each state
has at most 16 transitions and the arrays stay dense regardless of alphabet size.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from crankwatch.llm.batches import sizes_to_offsets, find_run_starts

_DIGIT_BITS = 4
_DIGITS = 1 << _DIGIT_BITS

# The dead state and all leaves have base 0. The slots reachable from that base are never assigned to a state.
DEAD_STATE = 0
ROOT_STATE = _DIGITS


class DoubleArrayTrie(NamedTuple):
    base: np.ndarray
    check: np.ndarray
    symbol_bits: int

    @classmethod
    def build(cls, symbols: np.ndarray, offsets: np.ndarray) -> tuple[Self, np.ndarray]:
        """Build a trie from the keys ``symbols[offsets[i]:offsets[i + 1]]`` and return it with each key's final state.

        At each level, branching states are allocated contiguously. States with a single transition fit in any slot,
        so they fill the remaining gaps.
        """
        symbol_bits = int(symbols.max(initial=1)).bit_length()
        states = np.full(len(offsets) - 1, ROOT_STATE, np.int64)
        size = ROOT_STATE + 1
        free_slots = np.zeros(0, np.int64)
        levels = []
        for depth in range(np.diff(offsets).max(initial=0)):
            active_keys = np.flatnonzero(np.diff(offsets) > depth)
            for digits in _split_into_digits(
                symbols[offsets[active_keys] + depth], symbol_bits
            ):
                transitions, inverse_indices = np.unique(
                    states[active_keys] * _DIGITS + digits, return_inverse=True
                )
                sources, labels = np.divmod(transitions, _DIGITS)
                slots, size, free_slots = _allocate_slots(
                    sources, labels, size, free_slots
                )
                levels.append((sources, labels, slots))
                states[active_keys] = slots[inverse_indices]

        base = np.zeros(size + _DIGITS, np.int32)
        check = np.full(size + _DIGITS, -1, np.int32)
        for sources, labels, slots in levels:
            base[sources], check[slots] = slots - labels, sources
        return cls(base, check, symbol_bits), states

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each next state, or ``DEAD_STATE`` if there is none. Symbols must not exceed the largest key symbol."""
        for digits in _split_into_digits(symbols, self.symbol_bits):
            slots = self.base.take(states) + digits
            states = slots * (self.check.take(slots) == states)
        return states


def _split_into_digits(symbols: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    return (
        (symbols >> shift) & (_DIGITS - 1)
        for shift in reversed(range(0, bits, _DIGIT_BITS))
    )


def _allocate_slots(
    sources: np.ndarray, labels: np.ndarray, size: int, free_slots: np.ndarray
) -> tuple[np.ndarray, int, np.ndarray]:
    """Allocate slots for transitions sorted by source and label. Return the slots, new array size and free slots."""
    starts = find_run_starts(sources)
    fan_outs = np.diff(starts, append=len(sources))
    widths = np.where(
        fan_outs > 1, labels[starts + fan_outs - 1] - labels[starts] + 1, 0
    )
    offsets = size + sizes_to_offsets(widths)
    slots = np.repeat(offsets[:-1] - labels[starts], fan_outs) + labels

    is_single = np.repeat(fan_outs == 1, fan_outs)
    is_free = np.ones(offsets[-1] - size, bool)
    is_free[slots[~is_single] - size] = False
    n_singles = np.count_nonzero(is_single)
    new_size = offsets[-1] + max(
        0, n_singles - len(free_slots) - np.count_nonzero(is_free)
    )
    free_slots = np.concatenate(
        [free_slots, size + np.flatnonzero(is_free), np.arange(offsets[-1], new_size)]
    )
    slots[is_single] = free_slots[:n_singles]
    return slots, int(new_size), free_slots[n_singles:]
