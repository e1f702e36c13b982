"""Cache tokenization results per word, for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable

import numpy as np

from tablehaul.llm.support.arrays import KeyGroups, lengths_to_bounds, expand_ranges
from tablehaul.llm.support.texts import Spans


class TokenCache:
    """Fixed-size cache of the tokens of recently seen words (about 110 MB when full).

    ``tokenize`` returns a flat array of the given words' tokens and the token count per word. The cache is
    direct-mapped by word hash. Most words in a large corpus are rare, so eviction uses a second-chance policy: a reused
    word survives one eviction, whether from a slot collision or from compaction of the full token pool.
    """

    def __init__(
        self,
        tokenize: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        slots: int = 1 << 22,
        tokens: int = 12 << 20,
    ):
        self._tokenize = tokenize
        self._slots = np.zeros(
            slots, [("hash", np.uint64), ("start", np.int32), ("count", np.int32)]
        )
        self._reused = np.zeros(slots, bool)
        self._pool = np.zeros(tokens, np.int32)
        self._used = 0

    def encode(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the tokens of all words, and each text's offsets into it."""
        unique_words = KeyGroups(words.hashes())
        slots = (unique_words.keys % np.uint64(len(self._slots))).view(np.int64)
        entries = self._slots[slots]
        is_hit = entries["hash"] == unique_words.keys
        misses = np.flatnonzero(~is_hit)
        self._reused[slots[is_hit]] = True
        admitted = misses[~self._reused[slots[misses]]]
        self._reused[slots[misses]] = False
        tokens, counts = self._tokenize(words.strings(unique_words.rows[misses]))
        entries["hash"] = unique_words.keys
        entries["start"][misses] = self._used + lengths_to_bounds(counts)[:-1]
        entries["count"][misses] = counts

        if self._used + len(tokens) <= len(self._pool):
            pool = self._pool
            pool[self._used : self._used + len(tokens)] = tokens
            self._slots[slots[admitted]] = entries[admitted]
            self._used += len(tokens)
        else:
            pool = np.concatenate([self._pool[: self._used], tokens], dtype=np.int32)
            self._forget_rare_words()

        counts = entries["count"][unique_words.of_row]
        return (
            pool[expand_ranges(entries["start"][unique_words.of_row], counts)],
            lengths_to_bounds(counts)[words.bounds],
        )

    def _forget_rare_words(self) -> None:
        """Compact the pool, retaining only the reused words that fit in a third of it, fewest tokens first."""
        slots = np.flatnonzero(self._reused)
        slots = slots[np.argsort(self._slots["count"][slots])]
        slots = slots[np.cumsum(self._slots["count"][slots]) <= len(self._pool) // 3]
        entries = self._slots[slots]
        tokens = self._pool[expand_ranges(entries["start"], entries["count"])]
        entries["start"] = lengths_to_bounds(entries["count"])[:-1]
        self._slots[:], self._reused[:] = 0, False
        self._slots[slots], self._pool[: len(tokens)], self._used = (
            entries,
            tokens,
            len(tokens),
        )
