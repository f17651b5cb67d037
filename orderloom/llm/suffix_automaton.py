"""Generalised suffix automaton for substring matching against multiple sequences."""

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Suffix automaton built online in linear time, with at most two states per symbol (Blumer et al., 1985).

    A state represents substrings with the same end positions, all suffixes of the longest, whose size is `length`.
    Its suffix `link` points to the state of the next shorter suffix. State 0 represents the empty substring.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def stream(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each symbol."""
        state = match_length = 0
        for symbol in symbols:
            while state and symbol not in self.moves[state]:
                state = self.link[state]
                match_length = self.length[state]
            state = self.moves[state].get(symbol, 0)
            match_length = match_length + 1 if state else 0
            yield state, match_length

    def window_states(self, sequence: Iterable[int], width: int) -> Iterator[int]:
        """Yield the state of each sliding window of `width` symbols. `sequence` must be one of the indexed sequences."""
        state = 0
        for num_read, symbol in enumerate(sequence, 1):
            state = self.moves[state][symbol]
            while self.length[self.link[state]] >= width:
                state = self.link[state]
            if num_read >= width:
                yield state

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.moves[state]:
            return self._one_longer(state, symbol)
        new_state = self._add(self.length[state] + 1, 0, {})
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._one_longer(state, symbol)
        return new_state

    def _one_longer(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of `state` plus `symbol`, cloning the target if needed."""
        target = self.moves[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.moves) - 1
