"""A generalised suffix automaton: the smallest automaton that accepts every substring of a set of sequences."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

from crankwatch.llm.batches import sizes_to_offsets

ROOT = 0


class SuffixAutomaton(NamedTuple):
    """A suffix automaton in flat arrays, with at most two states per input token. Tokens are non-negative integers.

    A state represents the substrings with the same end positions. ``longest`` is the length of the longest one, and
    ``link`` is the suffix link: the state of the longest suffix with more end positions. The transitions of state
    ``s`` are the ``labels`` and ``targets`` in ``first_move[s]:first_move[s + 1]``, sorted by label.
    """

    longest: np.ndarray
    link: np.ndarray
    first_move: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def build(cls, sequences: Iterable[Sequence[int]]) -> Self:
        builder = _AutomatonBuilder()
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = builder.extend(state, token)
        labels = [
            label for transitions in builder.moves for label in sorted(transitions)
        ]
        targets = [
            transitions[label]
            for transitions in builder.moves
            for label in sorted(transitions)
        ]
        offsets = sizes_to_offsets([len(transitions) for transitions in builder.moves])
        return cls(
            *map(
                compact,
                (builder.longest, [ROOT, *builder.link[1:]], offsets, labels, targets),
            )
        )

    def stream(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest substring that ends at each token and occurs in any sequence."""
        max_lengths, suffix_links, offsets, labels, targets = map(memoryview, self)
        state = length = 0
        for token in tokens:
            while True:
                transition = bisect_left(
                    labels, token, offsets[state], offsets[state + 1]
                )
                if transition < offsets[state + 1] and labels[transition] == token:
                    state, length = targets[transition], length + 1
                    break
                if state == ROOT:
                    break
                state = suffix_links[state]
                length = max_lengths[state]
            yield state, length

    def suffix_states(self, size: int) -> np.ndarray:
        """Map each state with substrings of at least ``size`` tokens to the state of their last ``size`` tokens."""
        states = np.where(
            self.longest[self.link] >= size, self.link, np.arange(len(self.link))
        )
        while (states != states[states]).any():
            states = states[states]
        return compact(states)


def compact(numbers: Sequence[int]) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    numbers = np.asarray(numbers, np.int64)
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


class _AutomatonBuilder:
    """Online construction of the automaton, which needs a dictionary of transitions for every state."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]

    def extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state(self.longest[last] + 1, {}, ROOT)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_successor(last, token)
        return new_state

    def _add_state(
        self, max_length: int, transitions: dict[int, int], suffix_link: int
    ) -> int:
        self.longest.append(max_length)
        self.moves.append(transitions)
        self.link.append(suffix_link)
        return len(self.link) - 1

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning one if needed."""
        successor = self.moves[state][token]
        if self.longest[successor] == self.longest[state] + 1:
            return successor
        clone = self._add_state(
            self.longest[state] + 1, dict(self.moves[successor]), self.link[successor]
        )
        self.link[successor] = clone
        while state >= 0 and self.moves[state].get(token) == successor:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone
