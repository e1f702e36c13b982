"""Helpers for text columns and for splitting texts into words represented as byte spans."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    translate,
    xxhash64,
)

from tablehaul.llm.support.arrays import (
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    flat_bytes,
    hash64,
)

# Spans up to this length use vectorised hashing. Longer ones are hashed individually.
_SHORT_SPAN_BYTES = 48


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sample_by_id(labels: DataFrame, sample_size: int) -> DataFrame:
    """Deterministically sample at most ``sample_size`` rows by the hash of ``doc_id``, which must be unique."""
    return (
        labels.filter(col("doc_id").isNotNull())
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a batch of texts. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        chunks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = hash64(
            chunks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)],
            hash64(lengths),
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_SPAN_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = hash64(
                chunks[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)],
                hashes[pending],
            )
            pending = pending[remaining > 8]
        for span in pending:
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[span] : self.ends[span]]
            )
        return hashes

    def strings(self, indices: np.ndarray) -> list[str]:
        data = self.data.tobytes()
        starts = self.starts[indices].tolist()
        ends = self.ends[indices].tolist()
        return [data[start:end].decode() for start, end in zip(starts, ends)]


def split_words(texts: pa.Array, byte_map: bytes | None = None) -> Spans:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D), after translating by ``byte_map`` if given."""
    data, text_bounds = flat_bytes(texts)
    if byte_map:
        data = np.frombuffer(data.tobytes().translate(byte_map), np.uint8)
    data = np.insert(data, text_bounds, ord(" "))
    in_word = (data != ord(" ")) & ((data < 0x09) | (data > 0x0D))
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    return Spans(
        data,
        starts,
        ends,
        np.searchsorted(starts, text_bounds + np.arange(len(text_bounds))),
    )


def split_lower_case_words(texts: pa.Array) -> Spans:
    """Split texts into words, lowercasing ASCII letters only."""
    return split_words(texts, bytes(range(256)).lower())
