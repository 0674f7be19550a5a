"""A sorted vocabulary as a minimal acyclic transducer that gives each term its ordinal."""

from __future__ import annotations

from collections.abc import Iterable

_END = -1  # marks a state in which a term ends


class Transducer:
    """Reads the bytes of a term and gives its place among the sorted terms, counted from 0.

    Terms that end alike share their last states, so memory follows the number
    of different beginnings and endings rather than of terms. Each arc carries
    the number of terms that come before those behind it; their sum along a
    term's path is its ordinal.
    """

    def __init__(self, terms: Iterable[bytes]):
        """``terms`` come in ascending order, each once."""
        self._known: dict[tuple, tuple[dict, int]] = {}
        # States on the path of the last term that may still get arcs: (ends a term, arcs so far).
        path: list[list] = [[False, []]]
        last = b""
        for term in terms:
            shared = 0
            for a, b in zip(term, last):
                if a != b:
                    break
                shared += 1
            self._close(path, last, shared)
            path += [[False, []] for _ in range(len(term) - shared)]
            path[-1][0] = True
            last = term
        self._close(path, last, 0)
        self._start, self.size = self._state(*path[0])
        del self._known

    def _close(self, path: list[list], term: bytes, keep: int) -> None:
        """Finish the states beyond ``keep`` and hang each on the one before it."""
        while len(path) > keep + 1:
            state = self._state(*path.pop())
            path[-1][1].append((term[len(path) - 1], *state))

    def _state(self, ends: bool, arcs: list[tuple[int, dict, int]]) -> tuple[dict, int]:
        """The one state with these arcs, and the number of terms behind it."""
        key = (ends, *((byte, id(target)) for byte, target, _ in arcs))
        if key not in self._known:
            state: dict = {_END: None} if ends else {}
            before = int(ends)
            for byte, target, behind in arcs:
                state[byte] = target, before
                before += behind
            self._known[key] = state, before
        return self._known[key]

    def ordinals(self, terms: Iterable[bytes]) -> list[int]:
        """The ordinal of each term, or -1 for one that is not in the vocabulary."""
        found = []
        for term in terms:
            state, ordinal = self._start, 0
            for byte in term:
                arc = state.get(byte)
                if arc is None:
                    ordinal = -1
                    break
                state, before = arc
                ordinal += before
            else:
                if _END not in state:
                    ordinal = -1
            found.append(ordinal)
        return found
