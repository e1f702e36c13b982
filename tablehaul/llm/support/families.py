"""A cheap locality-sensitive key that a text shares with its exact duplicates and most of its near-duplicates."""

import numpy as np
import pyarrow as pa

from tablehaul.llm.support import ngrams
from tablehaul.llm.support.arrays import hash64
from tablehaul.llm.support.texts import split_words

_SHINGLE_WORDS = 5


def compute_family_keys(texts: pa.Array) -> np.ndarray:
    """Compute one MinHash of each text's shingles. The collision probability equals the Jaccard similarity."""
    words = split_words(texts)
    return family_keys_from_word_hashes(words.hashes(), words.bounds)


def family_keys_from_word_hashes(
    word_hashes: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Compute the same keys as ``compute_family_keys`` from precomputed word hashes."""
    word_hashes, bounds = ngrams.append_end_tokens(word_hashes, bounds)
    shingles = ngrams.hash_ngrams(ngrams.windows(word_hashes, bounds, _SHINGLE_WORDS))
    return hash64(np.minimum.reduceat(shingles, bounds[:-1])).view(np.int64)
