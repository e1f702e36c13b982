"""Fast path that passes plain words directly to a tokenizer's model.

For an uncached word, the ``tokenizers`` library spends most of its time on normalisation and pre-tokenization with
offset tracking. Under CLIP's rules, both can be skipped for a plain word (Latin-1 letters followed by trailing
punctuation) because the result is known in advance.
"""

import json
import re

_CLIP_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLIP_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _CLIP_SPLIT_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

_PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,:;!?]*)")

# A byte-level vocabulary maps each byte to its Latin-1 character. The unprintable bytes here are remapped from U+0122.
_PRINTABLE_BYTES = [
    *range(0x80),
    *range(0x122, 0x143),
    *range(0xA1, 0xAD),
    0x143,
    *range(0xAE, 0x100),
]


def supports_plain_words(tokenizer_json: str) -> bool:
    """Return whether ``plain_pieces`` is valid: CLIP's rules apply and no added token can match a plain word."""
    config = json.loads(tokenizer_json)
    added_tokens = config.get("added_tokens", ())
    has_conflict = any(
        token["normalized"] or _PLAIN_WORD_PATTERN.fullmatch(token["content"])
        for token in added_tokens
    )
    return not has_conflict and all(
        config.get(name) == expected
        for name, expected in _CLIP_TOKENIZER_CONFIG.items()
    )


def plain_pieces(word: str) -> tuple[str, str] | None:
    """Pre-tokenize a plain word into letters and punctuation, either of which may be empty. Return None otherwise."""
    match = _PLAIN_WORD_PATTERN.fullmatch(word)
    if not match:
        return None
    letters = match[1].lower()
    return (
        letters
        if letters.isascii()
        else letters.encode().decode("latin-1").translate(_PRINTABLE_BYTES)
    ), match[2]
