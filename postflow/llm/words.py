"""Words of whole texts as 64-bit hashes, and lookups of such hashes in a fixed set."""

from __future__ import annotations

import numpy as np

from postflow.llm import text as T
from postflow.llm.hashing import BYTE_CODES, RunHashes


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, where each text's words begin); A-Z count as lower case."""
    data = T.LOWER[data]
    starts, ends, first = T.runs(data, offsets, T.LETTERS_DIGITS)
    return RunHashes(BYTE_CODES[data]).of(starts, ends).view(np.int64), first


class Vocabulary:
    """Membership of word hashes in a sorted set, most misses settled by one bit."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.unique(terms)
        self._hit = np.zeros(1 << 20, bool)
        self._hit[self.terms & 0xFFFFF] = True

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions in ``terms`` of members, their places in the vocabulary)."""
        at = np.flatnonzero(self._hit[terms & 0xFFFFF])
        place = np.searchsorted(self.terms, terms[at])
        place[place == len(self.terms)] = 0
        same = self.terms[place] == terms[at] if len(self.terms) else np.zeros(0, bool)
        return at[same], place[same]
