"""A generalised suffix automaton that tracks the first sequence to contain each substring.

Uses the online construction from Blumer et al., "The Smallest Automaton Recognizing the
Subwords of a Text", 1985. A state represents substrings with the same end positions, so they
share an `owner`: the id of the first sequence that contains them.
"""

from __future__ import annotations

from collections.abc import Iterable

ROOT = 0


class SuffixAutomaton:
    """Recognises every substring of the added sequences, using at most two states per symbol."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.owner = [0]

    def add(self, sequence: Iterable[int], owner_id: int) -> None:
        """Add a sequence. Sequences must be added in ascending `owner_id` order."""
        transitions = self.moves
        link = self.link
        length = self.length
        last = ROOT
        for symbol in sequence:
            if symbol in transitions[last]:
                last = self._solid_target(last, symbol)
                continue
            new_state, state = len(transitions), last
            transitions.append({})
            link.append(ROOT)
            length.append(length[last] + 1)
            self.owner.append(owner_id)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = new_state
                state = link[state]
            if state >= 0:
                link[new_state] = self._solid_target(state, symbol)
            last = new_state

    def matching_statistics(self, sequence: Iterable[int], before_id: int) -> list[int]:
        """Return the longest match length ending at each symbol, among owners below `before_id`."""
        transitions = self.moves
        link = self.link
        length = self.length
        owner = self.owner
        state, match_length, statistics = ROOT, 0, []
        for symbol in sequence:
            while True:
                target = transitions[state].get(symbol)
                if target is not None and owner[target] < before_id:
                    state, match_length = target, match_length + 1
                    break
                if state == ROOT:
                    break
                state = link[state]
                match_length = length[state]
            statistics.append(match_length)
        return statistics

    def _solid_target(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is `state`'s plus `symbol`, cloning if needed."""
        transitions = self.moves
        link = self.link
        length = self.length
        target = transitions[state][symbol]
        if length[target] == length[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        link.append(link[target])
        length.append(length[state] + 1)
        self.owner.append(self.owner[target])
        link[target] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = link[state]
        return clone
