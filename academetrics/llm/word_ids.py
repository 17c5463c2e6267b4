"""Token ids of whole texts from remembered ids of their words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np

# Distinct words whose ids are remembered before the memory starts anew.
REMEMBERED = 1_000_000


class WordIds(dict):
    """Encodes each different word once and puts the ids of texts together with array operations.

    ``encode_words`` gives the ids of a list of words; ``ending`` is appended
    to every text.
    """

    def __init__(self, encode_words: Callable[[list], Sequence[Sequence[int]]], ending: Sequence[int] = (), remember: int = REMEMBERED) -> None:
        super().__init__()
        self.encode_words, self.ending, self.remember = encode_words, list(ending), remember
        self._start_anew()

    def _start_anew(self) -> None:
        self.clear()
        self.waiting: list = []
        self.flat = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.lengths = np.zeros(1 << 16, np.int64)
        # entry 0 ends a text
        self.known, self.filled = 1, len(self.ending)
        self.flat[: self.filled], self.lengths[0] = self.ending, self.filled

    def __missing__(self, word) -> int:
        self[word] = entry = len(self) + 1
        self.waiting.append(word)
        return entry

    def _learn(self) -> None:
        found = self.encode_words(self.waiting)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        total, known = self.filled + int(lengths.sum()), self.known + len(found)
        while total > len(self.flat):
            self.flat = np.concatenate([self.flat, np.empty_like(self.flat)])
        while known > len(self.starts):
            self.starts = np.concatenate([self.starts, np.empty_like(self.starts)])
            self.lengths = np.concatenate([self.lengths, np.empty_like(self.lengths)])
        self.flat[self.filled : total] = np.fromiter((i for ids in found for i in ids), np.uint32, total - self.filled)
        self.lengths[self.known : known] = lengths
        self.starts[self.known : known] = self.filled + np.cumsum(lengths) - lengths
        self.known, self.filled, self.waiting = known, total, []

    def encode(self, texts: Iterable[Iterable]) -> list[np.ndarray]:
        """The ids of each text, given as its words."""
        if len(self) > self.remember:
            self._start_anew()
        entries: list[int] = []
        ends = []
        for words in texts:
            entries.extend(map(self.__getitem__, words))
            entries.append(0)
            ends.append(len(entries))
        if not ends:
            return []
        if self.waiting:
            self._learn()
        which = np.array(entries, np.int64)
        lengths = self.lengths[which]
        upto = np.cumsum(lengths)
        ids = self.flat[np.repeat(self.starts[which] - upto + lengths, lengths) + np.arange(upto[-1])]
        return np.split(ids, upto[np.array(ends[:-1], np.int64) - 1])
