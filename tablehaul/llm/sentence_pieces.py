"""Encode and decode texts with a SentencePiece model, tracking the source byte offsets of every piece."""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tablehaul.llm.piece_normaliser import (
    SPACE,
    SPACE_MARK,
    CharacterMap,
    Normalised,
    TextNormaliser,
)
from tablehaul.llm.support.arrays import (
    lengths_to_bounds,
    flat_bytes,
    to_list_array,
    numbers,
)
from tablehaul.llm.support.tasks import map_batches, get_worker_cached
from tablehaul.llm.support.texts import Spans, doc_id, sanitised_text
from tablehaul.llm.support.token_cache import TokenCache

# Field numbers and enum values in the SentencePiece model protobuf.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE, _BPE, _SPACE_AS_SUFFIX = 3, 2, 24
_CHARACTER_MAP = 2
_ADDS_FIRST_SPACE = 3
_DROPS_EXTRA_SPACES = 4
_ESCAPES_SPACES = 5

# Serialised normaliser spec that has no character map and neither adds nor removes spaces.
_NO_NORMALISATION = b"\x1a\x04\x18\x00\x20\x00"

# Alignment uses about 50 bytes of memory per byte of text.
_BATCH_BYTES = 1 << 20


def encode_pieces(
    documents: DataFrame, model_path: str, decode: bool = False
) -> DataFrame:
    """Encode each row's full ``text`` to the same ``ids`` as the ``sentencepiece`` library, without BOS or EOS ids.

    Returns ``doc_id``, ``ids``, ``starts`` and ``ends``: piece ``i`` covers the UTF-8 bytes of the original text from
    ``starts[i]`` up to ``ends[i]``. When one source character produces several pieces, the last piece gets its bytes
    and the others get an empty span. Null text is treated as empty and has no pieces. Rows are encoded independently,
    including rows with null or duplicate ids. Other columns are ignored. There is no shuffle, and the model file only
    needs to exist on the driver.

    If ``decode`` is set, the ``decoded`` text is added in the same pass, which uses half as many Python workers as a
    separate call to ``decode_pieces``.
    """
    model = Path(model_path).read_bytes()
    _validate_model(model)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def encode_texts(batch):
        *columns, bounds = get_worker_cached(
            lambda: PieceEncoder(broadcast_model.value)
        ).encode(batch["text"])
        list_arrays = [
            to_list_array(column.astype(np.int32), bounds) for column in columns
        ]
        return [
            batch["doc_id"],
            *list_arrays,
            *(
                [_decode_ids(broadcast_model.value, columns[0], bounds)]
                if decode
                else []
            ),
        ]

    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>" + (
        ", decoded string" if decode else ""
    )
    return map_batches(
        documents.select(doc_id(), sanitised_text()), encode_texts, schema, _BATCH_BYTES
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column. Null arrays are treated as empty and null ids are skipped."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )
    encoded = encoded.drop("decoded")

    def decode_ids(batch):
        lengths = numbers(batch["ids"].value_lengths().fill_null(0))
        ids = batch["ids"].flatten()
        bounds = lengths_to_bounds(numbers(ids.is_valid()))[lengths_to_bounds(lengths)]
        return [
            *batch.columns,
            _decode_ids(broadcast_model.value, numbers(ids.drop_null()), bounds),
        ]

    return map_batches(
        encoded, decode_ids, encoded.withColumn("decoded", lit("")).schema.toDDL()
    )


class PieceEncoder:
    """Normalise text with alignment, tokenize it with ``sentencepiece``, and map the pieces back to source offsets."""

    def __init__(self, model: bytes):
        normaliser_spec = _settings(model, _NORMALISER)
        compiled_map = normaliser_spec.get(_CHARACTER_MAP, b"")
        self._normaliser = TextNormaliser(
            CharacterMap(
                compiled_map, _get_user_defined_symbols(model) if compiled_map else ()
            ),
            bool(normaliser_spec.get(_ADDS_FIRST_SPACE, True)),
            bool(normaliser_spec.get(_DROPS_EXTRA_SPACES, True)),
        )
        stripped_model = (
            b"".join(
                raw
                for field_number, _, raw in _iter_proto_fields(model)
                if field_number in (_PIECE, _TRAINER)
            )
            + _NO_NORMALISATION
        )
        self._splitter = processor = SentencePieceProcessor(model_proto=stripped_model)
        pieces = [
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            for piece_id in range(processor.vocab_size())
        ]
        is_byte = [processor.is_byte(piece_id) for piece_id in range(len(pieces))]
        self._piece_bytes = np.where(
            is_byte, 1, [len(piece.encode()) for piece in pieces]
        )
        # If no piece has a space after a non-space, BPE merges cannot cross words, so each word can be encoded separately.
        is_bpe = _settings(model, _TRAINER).get(_MODEL_TYPE) == _BPE
        self._by_word = is_bpe and not any(
            re.search("[^ ] ", piece) for piece in pieces
        )
        self._cache = TokenCache(self._split)

    def encode(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened piece ids, their start and end offsets in the source texts, and the per-text bounds."""
        normalised = self._normaliser.apply(texts)
        codes, bounds = self._cache.encode(self._words(normalised))
        ids = np.where(codes < 0, self._splitter.unk_id(), codes)
        starts = normalised.origins[
            lengths_to_bounds(np.where(codes < 0, -codes, self._piece_bytes[ids]))[:-1]
        ]
        counts = np.diff(bounds)
        ends = np.roll(starts, -1)
        ends[bounds[1:][counts > 0] - 1] = normalised.ends[counts > 0]
        text_starts = np.repeat(flat_bytes(texts)[1][:-1], counts)
        return ids, starts - text_starts, ends - text_starts, bounds

    def _words(self, texts: Normalised) -> Spans:
        is_word_start = np.zeros(len(texts.data), bool)
        if self._by_word:
            is_word_start[1:] = (texts.data[1:] == SPACE) & (texts.data[:-1] != SPACE)
        is_word_start[texts.first_bytes()] = True
        starts = np.flatnonzero(is_word_start)
        return Spans(
            texts.data,
            starts,
            np.append(starts, len(is_word_start))[1:],
            np.searchsorted(starts, texts.bounds),
        )

    def _split(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened piece ids and per-word counts. An unknown piece is encoded as its negated byte length."""
        unk_id = self._splitter.unk_id()
        codes = self._splitter.encode(words, num_threads=1) if words else []
        for word, ids in zip(words, codes):
            if unk_id in ids:
                surfaces = self._splitter.encode_as_pieces(word)
                ids[:] = [
                    -len(surface.encode()) if code == unk_id else code
                    for code, surface in zip(ids, surfaces)
                ]
        return np.fromiter(chain.from_iterable(codes), np.int32), np.fromiter(
            map(len, codes), np.int64
        )


@lru_cache(maxsize=1)
def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _decode_ids(model: bytes, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    return [
        _load_processor(model).decode(ids[start:end].tolist())
        for start, end in pairwise(bounds)
    ]


def _validate_model(model: bytes) -> None:
    processor = _load_processor(model)
    normaliser_spec = _settings(model, _NORMALISER)
    escapes_spaces = (
        normaliser_spec.get(_ESCAPES_SPACES, True)
        and processor.piece_to_id(SPACE_MARK) != processor.unk_id()
    )
    if not escapes_spaces or _settings(model, _TRAINER).get(_SPACE_AS_SUFFIX):
        raise ValueError(
            "only models that mark spaces at the start of a piece are supported"
        )


def _get_user_defined_symbols(model: bytes) -> list[bytes]:
    pieces = (
        _values(piece)
        for field_number, piece, _ in _iter_proto_fields(model)
        if field_number == _PIECE
    )
    return [
        piece[_PIECE_TEXT]
        for piece in pieces
        if piece.get(_PIECE_TYPE) == _USER_DEFINED
    ]


def _settings(model: bytes, spec_field: int) -> dict:
    return _values(
        b"".join(
            value
            for field_number, value, _ in _iter_proto_fields(model)
            if field_number == spec_field
        )
    )


def _values(message: bytes) -> dict:
    return {
        field_number: value for field_number, value, _ in _iter_proto_fields(message)
    }


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Yield the field number, value and raw bytes of each field in a protobuf message."""
    position = 0
    while position < len(message):
        start = position
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            length, position = (
                _read_varint(message, position)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, position)
            )
            value = message[position : position + length]
            position = position + length
        yield tag >> 3, value, message[start:position]


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
