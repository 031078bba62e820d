"""Generalised suffix automaton for matching any substring of a set of sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton built one sequence at a time with the online algorithm of Blumer et al. (1985).

    Each state represents the substrings that share the same set of end positions. These are the
    suffixes of its longest substring (``length[state]`` symbols) that are longer than the
    substrings of its suffix link, ``link[state]``.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def follow(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol."""
        transitions = self.moves
        link = self.link
        length = self.length
        state, match_length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in transitions[state]:
                state = link[state]
                match_length = length[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                match_length = match_length + 1
            yield state, match_length

    def shortest_first(self) -> list[int]:
        """Return the non-root states sorted by length, so each comes after its suffix link."""
        return sorted(range(1, len(self.length)), key=self.length.__getitem__)

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.moves[last]:
            return self._exact_successor(last, symbol)
        new_state = self._add_state({}, ROOT, self.length[last] + 1)
        state = last
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the successor on ``symbol`` of length ``length[state] + 1``, cloning if needed."""
        target = self.moves[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1
