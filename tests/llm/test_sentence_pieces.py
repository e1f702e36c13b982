from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tablehaul.llm import jobs
from tablehaul.llm.sentence_pieces import PieceEncoder, decode_pieces, encode_pieces
from tests.expected import to_multiset, get_query_plan
from tests.llm.corpus import EDGE_CASE_ROWS

MODEL_PATH = jobs.get_tokenizer_path(jobs.SENTENCEPIECE_MODEL)

# Fields appended to a serialized model protobuf override the existing values.
DROP_EXTRA_SPACES = b"\x1a\x02\x20\x01"
NO_FIRST_SPACE = b"\x1a\x02\x18\x00"
SPACE_AS_SUFFIX = b"\x12\x03\xc0\x01\x01"

# Characters that the character maps delete, expand, compose or replace with spaces.
EDGE_CASE_TEXT_STRATEGY = st.text(
    "ae AÉ▁\t\n\x00\x01\u0301\u0323\u00a0\u00a8\u200b\u3000ﬁ㍿ｶﾞ\u1100\u1161\u11a8ﷺ😀𪚥",
    max_size=14,
)

# User-defined symbols that a character map would change, that overlap, or that are a prefix of another symbol.
USER_DEFINED_SYMBOLS = ["<SEP>", "<SEP>É", "P>ﬁ", "ＡＢ", "\t\t", "㍿"]
SERIALIZED_SYMBOLS = b"".join(
    b"\x0a%c\x0a%c%b\x18\x04" % (len(symbol) + 4, len(symbol), symbol)
    for symbol in map(str.encode, USER_DEFINED_SYMBOLS)
)
SYMBOL_TEXT_STRATEGY = st.lists(
    st.sampled_from([*USER_DEFINED_SYMBOLS, *"<SEP>ÉﬁＡＢ \t\u0301"])
    | EDGE_CASE_TEXT_STRATEGY,
    max_size=8,
).map("".join)


@cache
def variant(character_map, overrides):
    """Return a SentencePieceProcessor and a PieceEncoder using the given precompiled character map and overrides."""
    model = Path(MODEL_PATH).read_bytes()
    if character_map:
        normaliser = SentencePieceNormalizer(
            rule_name=character_map, add_dummy_prefix=True, escape_whitespaces=True
        )
        model += normaliser.serialized_model_proto()
    return SentencePieceProcessor(model_proto=model + overrides), PieceEncoder(
        model + overrides
    )


@pytest.mark.parametrize(
    "overrides", [b"", DROP_EXTRA_SPACES, DROP_EXTRA_SPACES + NO_FIRST_SPACE]
)
@pytest.mark.parametrize("character_map", [None, "nmt_nfkc_cf"])
@settings(deadline=None, max_examples=150)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=5))
def test_ids_and_spans_match_sentencepiece(character_map, overrides, texts):
    assert_matches_sentencepiece(*variant(character_map, overrides), texts)


@pytest.mark.parametrize("overrides", [b"", DROP_EXTRA_SPACES])
@pytest.mark.parametrize("character_map", [None, "nmt_nfkc_cf"])
@settings(deadline=None, max_examples=150)
@given(texts=st.lists(SYMBOL_TEXT_STRATEGY, min_size=1, max_size=5))
def test_user_defined_symbols_bypass_character_map(character_map, overrides, texts):
    reference, encoder = variant(character_map, overrides + SERIALIZED_SYMBOLS)
    assert "<SEP>" in reference.encode_as_pieces("A<SEP>B")
    assert_matches_sentencepiece(reference, encoder, texts)


def assert_matches_sentencepiece(reference, encoder, texts):
    *columns, offsets = encoder.encode(pa.array(texts))
    for text, ids, starts, ends in zip(
        texts, *(np.split(column, offsets[1:-1]) for column in columns), strict=True
    ):
        expected = reference.encode_as_offset_mapping(text)
        assert ids.tolist() == expected["ids"]
        spans = [
            (len(text[:start].encode()), len(text[:end].encode()))
            for start, end in expected["offsets"]
        ]
        assert list(zip(starts, ends)) == spans


def test_spans_refer_to_original_text_before_normalisation():
    text = "  ＴＨＥ   ﬁnal cafe\u0301 "
    reference, encoder = variant("nmt_nfkc_cf", DROP_EXTRA_SPACES)
    ids, starts, ends, _ = encoder.encode(pa.array([text]))
    assert reference.decode(ids.tolist()) == "the final café"
    assert [text.encode()[start:end].decode() for start, end in zip(starts, ends)] == [
        "ＴＨＥ",
        "   ﬁnal",
        " cafe\u0301",
    ]


def test_edge_case_rows_round_trip(documents):
    reference = SentencePieceProcessor(model_file=MODEL_PATH)
    actual = decode_pieces(
        encode_pieces(documents(EDGE_CASE_ROWS), MODEL_PATH), MODEL_PATH
    ).collect()
    encoded = [
        (doc_id, reference.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = to_multiset(
        (doc_id, tuple(ids), reference.decode(ids)) for doc_id, ids in encoded
    )
    assert (
        to_multiset((row.doc_id, tuple(row.ids), row.decoded) for row in actual)
        == expected
    )
    for row in actual:
        source = (dict(EDGE_CASE_ROWS)[row.doc_id] or "").encode()
        assert (
            b"".join(source[start:end] for start, end in zip(row.starts, row.ends))
            == source
        )


def test_handles_null_ids_and_empty_input_and_rejects_unsupported_models(
    table, documents, tmp_path
):
    encoded_df = table(
        [(1, None, "old"), (2, [264, None, 287], "old"), (3, [], None)],
        "n long, ids array<int>, decoded string",
    )
    assert dict(
        decode_pieces(encoded_df, MODEL_PATH).select("n", "decoded").collect()
    ) == {1: "", 2: "a b", 3: ""}
    assert decode_pieces(encode_pieces(documents([]), MODEL_PATH), MODEL_PATH).isEmpty()
    (tmp_path / "suffix.model").write_bytes(
        Path(MODEL_PATH).read_bytes() + SPACE_AS_SUFFIX
    )
    with pytest.raises(ValueError, match="start of a piece"):
        encode_pieces(documents([]), str(tmp_path / "suffix.model"))


def test_job_digests_match_sentencepiece_without_shuffle(spark, sample_tables):
    reference = SentencePieceProcessor(model_file=MODEL_PATH)
    digests_df = jobs.piece_digests(spark, sample_tables)
    expected = []
    for doc_id, text in (
        jobs.read(spark, sample_tables, "documents").select("doc_id", "text").collect()
    ):
        ids = reference.encode(text)
        hashes = (
            sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), reference.decode(ids))
        )
        expected.append((doc_id, len(ids), *hashes, len(text.encode())))
    assert "Exchange" not in get_query_plan(digests_df)
    assert to_multiset(digests_df) == to_multiset(expected)
