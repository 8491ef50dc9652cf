"""A memory-mapped lexicon: a minimal acyclic automaton that maps words to token ids.

Words that end alike share states. Every arc knows how many words precede it at its state,
so the path of a word adds up to the word's number in sorted order, and that number finds
its ids. Lookups read the packed tables in place.
"""

from __future__ import annotations

import mmap
import tempfile
from array import array

#: Longer words are left out of a lexicon.
LONGEST_WORD = 64


def compile_lexicon(ids_of: dict[bytes, bytes]) -> bytes:
    """Pack words with their ids (each word's ids as 4-byte integers in one string)."""
    words = sorted(w for w in ids_of if len(w) <= LONGEST_WORD)
    packed_states: dict[tuple, int] = {}
    labels, targets, skips = bytearray(), array("q"), array("i")

    def state(low: int, high: int, depth: int) -> int:
        """The state reached by the first ``depth`` bytes of words low to high: its first arc, their number and whether a word ends."""
        final = low < high and len(words[low]) == depth
        start, arcs = low, []
        low += final
        while low < high:
            label, end = words[low][depth], low + 1
            while end < high and words[end][depth] == label:
                end += 1
            arcs.append((label, state(low, end, depth + 1), low - start))
            low = end
        key = final, tuple(arcs)
        if key not in packed_states:
            packed_states[key] = len(labels) << 10 | len(arcs) << 1 | final
            for label, target, skip in arcs:
                labels.append(label)
                targets.append(target)
                skips.append(skip)
        return packed_states[key]

    root = array("q", [state(0, len(words), 0)])
    ends = array("i", [0])
    for word in words:
        ends.append(ends[-1] + len(ids_of[word]))
    parts = [root.tobytes(), targets.tobytes(), skips.tobytes(), ends.tobytes(), b"".join(ids_of[w] for w in words), bytes(labels)]
    return array("q", map(len, parts)).tobytes() + b"".join(parts)


class Lexicon:
    """Lookups in a packed lexicon, mapped from an unnamed file of the process that uses it."""

    def __init__(self, packed: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(packed)
            file.flush()
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        view = memoryview(self._map)
        at, parts = 48, []
        for size in view[:48].cast("q"):
            parts.append(view[at : at + size])
            at += size
        self._root, self._targets, self._skips, self._ends = (p.cast(k) for p, k in zip(parts, "qqii", strict=False))
        self._ids, self._labels = parts[4], at - len(parts[5])

    def get(self, word: bytes) -> bytes | None:
        """The packed ids of a word, or None if the lexicon lacks it."""
        state, number = self._root[0], 0
        find, labels, targets, skips = self._map.find, self._labels, self._targets, self._skips
        for k in range(len(word)):
            first = labels + (state >> 10)
            arc = find(word[k : k + 1], first, first + (state >> 1 & 511))
            if arc < 0:
                return None
            number += skips[arc - labels]
            state = targets[arc - labels]
        return bytes(self._ids[self._ends[number] : self._ends[number + 1]]) if state & 1 else None
