"""Apply a SentencePiece model's text normalisation while tracking the source offset of every output byte."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tablehaul.llm.support.arrays import lengths_to_bounds, flat_bytes, expand_ranges

SPACE = ord(" ")
SPACE_MARK = "▁"


class CharacterMap:
    """A precompiled character map: the trie size in bytes, a double-array trie, and NUL-terminated replacements.

    The model's user-defined ``symbols`` take precedence over the map's keys and are left unchanged.
    """

    def __init__(self, compiled_map: bytes, symbols: Collection[bytes] = ()):
        symbol_pattern = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self._symbol_ahead = (
            re.compile(b"(?=(%b))" % symbol_pattern) if symbols else None
        )
        trie_size = int.from_bytes(compiled_map[:4], "little")
        units = np.frombuffer(compiled_map[4 : 4 + trie_size], "<u4").astype(np.int64)
        # Unpack the bit fields of each trie unit.
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._ends_key = units & 0x100 != 0
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self.replacements = np.frombuffer(compiled_map[4 + trie_size :], np.uint8)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def rewrite(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Segment texts left to right by longest matching key, falling back to single characters.

        Returns each segment's start, and the start and length of its replacement in the concatenation of ``data`` and
        ``replacements``.
        """
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        ends = np.append(starts, len(data))[1:]
        if not len(self._labels):
            return starts, starts, ends - starts
        text_ends = bounds[np.searchsorted(bounds, starts, "right")]
        key_ends, values = self._longest_keys(data, starts, text_ends)
        if self._symbol_ahead:
            symbol_starts, symbol_ends = self._longest_symbols(data.tobytes(), bounds)
            symbol_indices = np.searchsorted(starts, symbol_starts)
            key_ends[symbol_indices], values[symbol_indices] = symbol_ends, -1

        is_segment_start = np.ones(len(starts), bool)
        match_end = 0
        for char_index in np.flatnonzero(key_ends > ends):
            if starts[char_index] >= match_end:
                match_end = key_ends[char_index]
                is_segment_start[
                    char_index + 1 : np.searchsorted(starts, match_end)
                ] = False
        replacement_starts = starts.copy()
        lengths = np.maximum(ends, key_ends) - starts
        mapped = np.flatnonzero(values >= 0)
        replacement_starts[mapped] = len(data) + values[mapped]
        lengths[mapped] = (
            self._terminators[np.searchsorted(self._terminators, values[mapped])]
            - values[mapped]
        )
        return (
            starts[is_segment_start],
            replacement_starts[is_segment_start],
            lengths[is_segment_start],
        )

    def _longest_symbols(self, data: bytes, bounds: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of the longest symbol at each position, including overlapping matches."""
        spans = [
            match.span(1)
            for text_span in pairwise(bounds)
            for match in self._symbol_ahead.finditer(data, *text_span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _longest_keys(
        self, data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie from all starts at once, returning each longest key's end offset and value (-1 if none)."""
        key_ends = starts.copy()
        values = np.full(len(starts), -1)
        active = np.arange(len(starts))
        positions = starts
        nodes = np.full(len(starts), self._offsets[0])
        while len(active):
            units = nodes ^ data[positions]
            matched = self._labels[units] == data[positions]
            active = active[matched]
            positions = positions[matched] + 1
            units = units[matched]
            nodes = units ^ self._offsets[units]
            is_terminal = self._ends_key[units]
            key_ends[active[is_terminal]], values[active[is_terminal]] = (
                positions[is_terminal],
                self._values[nodes[is_terminal]],
            )
            in_bounds = positions < text_ends[active]
            active = active[in_bounds]
            positions = positions[in_bounds]
            nodes = nodes[in_bounds]
        return key_ends, values


@dataclass(frozen=True)
class Normalised:
    """A batch of normalised texts, with space marks stored as plain spaces.

    ``origins`` holds the source offset of each byte, and ``ends`` the source offset at which each normalised text
    ends. Both are byte offsets from the start of the batch.
    """

    data: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    ends: np.ndarray

    def without(self, positions: np.ndarray) -> "Normalised":
        """Return a copy without the bytes at ``positions``, which must be in ascending order."""
        bounds = self.bounds - np.searchsorted(positions, self.bounds)
        return Normalised(
            np.delete(self.data, positions),
            bounds,
            np.delete(self.origins, positions),
            self.ends,
        )

    def first_bytes(self) -> np.ndarray:
        return self.bounds[:-1][np.diff(self.bounds) > 0]


@dataclass(frozen=True)
class TextNormaliser:
    characters: CharacterMap
    adds_first_space: bool
    drops_extra_spaces: bool

    def apply(self, texts: pa.Array) -> Normalised:
        data, bounds = flat_bytes(texts)
        starts, replacement_starts, lengths = self.characters.rewrite(data, bounds)
        rewritten = np.concatenate([data, self.characters.replacements])[
            expand_ranges(replacement_starts, lengths)
        ]
        new_starts = lengths_to_bounds(lengths)
        new_bounds = new_starts[np.searchsorted(starts, bounds)]
        result = Normalised(
            rewritten, new_bounds, np.repeat(starts, lengths), bounds[1:]
        )
        is_non_empty = np.diff(bounds) > 0
        text_starts = bounds[:-1]
        if self.drops_extra_spaces:
            result = _strip_trailing_spaces(
                _replace_space_marks(_collapse_spaces(result))
            )
            is_space = (lengths == 1) & (
                np.append(rewritten, np.uint8(0))[new_starts[:-1]] == SPACE
            )
            non_space_starts = np.append(starts[~is_space], len(data))
            is_non_empty = np.diff(result.bounds) > 0
            text_starts = non_space_starts[
                np.searchsorted(non_space_starts, text_starts)
            ]
        else:
            result = _replace_space_marks(result)
        return (
            _add_prefix_space(result, is_non_empty, text_starts)
            if self.adds_first_space
            else result
        )


def _collapse_spaces(texts: Normalised) -> Normalised:
    """Remove leading spaces, and spaces that continue a run started by an earlier replacement."""
    spaces = np.flatnonzero(texts.data == SPACE)
    is_text_start = np.isin(spaces, texts.first_bytes())
    is_run_start = is_text_start | (np.diff(spaces, prepend=-2) > 1)
    run_starts = np.maximum.accumulate(
        np.where(is_run_start, np.arange(len(spaces)), 0)
    )
    return texts.without(
        spaces[
            is_text_start[run_starts]
            | (texts.origins[spaces] != texts.origins[spaces[run_starts]])
        ]
    )


def _replace_space_marks(texts: Normalised) -> Normalised:
    """Replace literal space marks with spaces, since the model treats them identically."""
    first, second, third = SPACE_MARK.encode()
    marks = np.flatnonzero(texts.data == first)
    marks = marks[(texts.data[marks + 1] == second) & (texts.data[marks + 2] == third)]
    if not len(marks):
        return texts
    result = texts.without((marks[:, None] + [1, 2]).ravel())
    result.data[marks - 2 * np.arange(len(marks))] = SPACE
    return result


def _strip_trailing_spaces(texts: Normalised) -> Normalised:
    non_spaces = np.append(-1, np.flatnonzero(texts.data != SPACE))
    trim_starts = np.maximum(
        non_spaces[np.searchsorted(non_spaces, texts.bounds[1:]) - 1] + 1,
        texts.bounds[:-1],
    )
    counts = texts.bounds[1:] - trim_starts
    ends = texts.ends.copy()
    ends[counts > 0] = texts.origins[trim_starts[counts > 0]]
    return Normalised(texts.data, texts.bounds, texts.origins, ends).without(
        expand_ranges(trim_starts, counts)
    )


def _add_prefix_space(
    texts: Normalised, needs_prefix: np.ndarray, source_starts: np.ndarray
) -> Normalised:
    positions = texts.bounds[:-1][needs_prefix]
    data = np.insert(texts.data, positions, SPACE)
    origins = np.insert(texts.origins, positions, source_starts[needs_prefix])
    return Normalised(
        data, texts.bounds + lengths_to_bounds(needs_prefix), origins, texts.ends
    )
