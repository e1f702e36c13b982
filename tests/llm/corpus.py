"""Synthetic test documents and pure-Python reference implementations of logic used by several operators."""

import random
import re
import string

_SYLLABLES = [
    consonant + vowel
    for consonant in "bdklmnrstv"
    for vowel in ("a", "e", "i", "o", "ü")
]
WORDS = [
    "the",
    "of",
    "and",
    "to",
    *_SYLLABLES,
    *(first + second for first in _SYLLABLES for second in _SYLLABLES),
]
_WEIGHTS = [1 / rank for rank in range(1, len(WORDS) + 1)]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use themselves, for testing name collisions.
CLASHING_COLUMNS = "score kept row id node shard size count trusted toxic host path candidates key_slice place".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate random text with Zipf-distributed word frequencies and up to three sentences per line."""
    rng = random.Random(seed)
    sampled_words = rng.choices(WORDS, _WEIGHTS, k=words)
    sentences = [
        " ".join(sampled_words[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "word",
    "Two\x0bWORDS",
    "ÉTÉ été İ ß \u00a0no-break\u2003space \x1c\x00 😀𪚥 e\u0301 ▁mark",
    " leading and trailing  ",
    "x" * 5000,
    "again " * 300,
    prose(0, 30_000),
]

# The edge-case texts, followed by a duplicated row and a row with a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, -3),
    (1 << 40, prose(1)),
    (1 << 40, prose(1)),
    (None, prose(2)),
]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE) if lower else text or "",
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
