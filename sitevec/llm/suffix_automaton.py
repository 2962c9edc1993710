"""A generalised suffix automaton over multiple word sequences (Blumer et al., JACM 1987)."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Each state represents the substrings that share a set of end positions, stored in ``ends``.

    A position is a ``(sequence index, end offset in words)`` pair. For each state, ``wholes`` lists
    the complete sequences that are suffixes of its longest substring, in the same format.
    """

    def __init__(self, sequences: Sequence[Sequence[bytes]]) -> None:
        self.moves: list[dict[bytes, int]] = [{}]
        self.links: list[int | None] = [None]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT
            for word in sequence:
                state = self._extend(state, word)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for seq_index, sequence in enumerate(sequences):
            for end, state, _ in self.matching_statistics(sequence):
                while state != ROOT:
                    self.ends[state].append((seq_index, end))
                    state = self.links[state]
        self.wholes: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state in sorted(range(1, len(self.moves)), key=self.longest.__getitem__):
            length = self.longest[state]
            full_matches = [
                (i, end)
                for i, end in self.ends[state]
                if end == len(sequences[i]) == length
            ]
            self.wholes[state] = self.wholes[self.links[state]] + full_matches

    def matching_statistics(
        self, words: Iterable[bytes]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``end, state, length`` of the longest match ending at each in-vocabulary word."""
        transitions = self.moves
        vocabulary = self.moves[ROOT]
        state = length = 0
        for end, word in enumerate(words, 1):
            if word in vocabulary:
                while word not in transitions[state]:
                    state = self.links[state]
                    length = self.longest[state]
                state = transitions[state][word]
                length = length + 1
                yield end, state, length
            else:
                state = length = 0

    def _extend(self, state: int | None, word: bytes) -> int:
        if word in self.moves[state]:
            return self._exact_target(state, word)
        new_state = self._add_state({}, ROOT, self.longest[state] + 1)
        while state is not None and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state is not None:
            self.links[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int | None, word: bytes) -> int:
        """Return the transition's target state, cloning it if it also holds longer substrings."""
        target = self.moves[state][word]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while state is not None and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
