import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, pmod, xxhash64
from tokenizers import Tokenizer

from tablehaul.llm import jobs, packing
from tablehaul.llm.packing import TIERS, _Encoder, pack_documents
from tablehaul.llm.packing_plan import PackingPlan, WindowGroup, pack_best_fit
from tests.expected import to_multiset, counted_work, get_data_dir
from tests.llm.corpus import EDGE_CASE_ROWS, prose


def get_sequence_lengths(pieces):
    """Return each sequence's length from (sequence, offset, length) pieces, asserting that they are contiguous."""
    lengths = Counter()
    for sequence, offset, length in sorted(pieces):
        assert offset == lengths[sequence] and length > 0
        lengths[sequence] += length
    return lengths


def test_best_fit_fills_long_windows_with_unsplit_items_from_shorter_tiers():
    histogram = np.bincount([11, 11, 9, 5, 5, 4, 3, 2, 2], minlength=16)
    assert set(pack_best_fit(histogram, [4, 8, 16])) == {
        WindowGroup(16, 2, ((11, 1), (5, 1)), 16),
        WindowGroup(16, 1, ((9, 1), (4, 1), (3, 1)), 16),
        WindowGroup(4, 1, ((2, 2),), 4),
    }


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 63), st.integers(1, 40)),
    st.integers(0, 3),
    st.sampled_from([[64], [4, 16, 64]]),
)
def test_plan_places_every_token_once_and_pads_at_most_one_sequence(
    counts, num_full_sequences, tiers
):
    lengths, ranks = (
        np.array([(n, rank) for n in counts for rank in range(counts[n])], np.int64)
        .reshape(-1, 2)
        .T
    )
    plan = PackingPlan(
        np.bincount(lengths, minlength=64), num_full_sequences, tiers, 128
    )
    items, starts, piece_lengths, sequences, offsets = plan.place(lengths, ranks)
    assert get_sequence_lengths(zip(items, starts, piece_lengths)) == dict(
        enumerate(lengths)
    )
    sequence_lengths = get_sequence_lengths(
        [
            *zip(sequences, offsets, piece_lengths),
            *((sequence, 0, 64) for sequence in range(num_full_sequences)),
        ]
    )
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    sizes, steps = plan.tiers_and_steps(np.arange(len(sequence_lengths)))
    padding = [size - sequence_lengths[sequence] for sequence, size in enumerate(sizes)]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1
    assert len(set(steps)) == len(set(zip(steps, sizes)))
    assert np.count_nonzero(np.bincount(steps, sizes) != 128) <= len(tiers)


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packed_token_ids_match_tokenizer(documents, name):
    rows = [
        *EDGE_CASE_ROWS,
        (50, "It's <|endoftext|>ΟΔΟΣ 12'll \u0301x"),
        *((seed, prose(seed, seed)) for seed in range(60, 99)),
    ]
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(name))
    pieces = pack_documents(
        documents(rows), jobs.get_tokenizer_path(name), 2, (32, 128, 512), 1024
    ).collect()
    actual = [
        (piece.doc_id, piece.start + position, token)
        for piece in pieces
        for position, token in enumerate(np.frombuffer(piece.token_ids, "<u4").tolist())
    ]
    expected = [
        (doc_id, position, token)
        for doc_id, text in rows
        for position, token in enumerate(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        )
    ]
    assert Counter(actual) == Counter(expected)
    assert (
        max(
            get_sequence_lengths(
                (piece.sequence_id, piece.offset, piece.length) for piece in pieces
            ).values()
        )
        == 512
    )


def test_fast_path_skips_normaliser_and_matches_tokenizer(monkeypatch):
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER))
    encoder = _Encoder(tokenizer.to_str())
    normalised_words = []
    slow_path = encoder._words
    monkeypatch.setattr(
        encoder,
        "_words",
        lambda words: normalised_words.extend(words) or slow_path(words),
    )
    encoder.encode(pa.array(["Plain words, ÜBER señor?! ... it's 42"]))
    assert normalised_words == ["it's", "42"]
    texts = [
        f"{char} a{char} {char}B. É{char}ß!? ,{char}" for char in map(chr, range(0x400))
    ]
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_added_token_is_matched_inside_plain_words():
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER))
    tokenizer.add_special_tokens(["qzq."])
    ids, _ = _Encoder(tokenizer.to_str()).encode(pa.array(["aqzq. word"]))
    assert ids.tolist() == tokenizer.encode("aqzq. word", add_special_tokens=False).ids


def test_packing_is_independent_of_partitioning_and_handles_empty_input(documents):
    path = jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER)
    tied_lengths_df = documents([(n, "the " * (n % 3)) for n in range(200)])
    assert to_multiset(
        pack_documents(tied_lengths_df, path, 2, (8, 16))
    ) == to_multiset(pack_documents(tied_lengths_df.repartition(7), path, 2, (8, 16)))
    assert pack_documents(documents([]), path, 2).isEmpty()


def test_token_ids_are_not_shuffled_and_catalog_is_unchanged(spark, frame):
    docs_df = frame(
        [(seed, prose(seed, 2000)) for seed in range(40)], "doc_id long, text string"
    )
    tables_before = to_multiset(spark.sql("SHOW TABLES"))
    with counted_work(spark) as metrics:
        pieces = pack_documents(
            docs_df, jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER), 2
        ).collect()
    assert min(piece.doc_tokens for piece in pieces) > 2000
    assert 0 < metrics["bytes_shuffled"] < 40 * 500
    assert to_multiset(spark.sql("SHOW TABLES")) == tables_before


@pytest.mark.parametrize("block_rows", [4, 1 << 16])
def test_rows_are_placed_by_rank_including_null_and_duplicate_ids(
    documents, monkeypatch, block_rows
):
    monkeypatch.setattr(packing, "_BLOCK_ROWS", block_rows, raising=False)
    edge_cases = [
        (None, None),
        (None, None),
        (None, "the"),
        (7, ""),
        (7, "the"),
        (7, "the"),
    ]
    docs_df = documents([*edge_cases, *((n, "the " * (n % 3)) for n in range(90))])
    tiers = [8, 16]
    hashed_df = docs_df.select(
        "text", pmod(xxhash64("doc_id"), lit(512)).alias("slice"), "doc_id"
    )
    rows = [
        (len((text or "").split()) + 1, doc_id)
        for text, _, doc_id in hashed_df.orderBy("slice", "doc_id").collect()
    ]
    rows.sort(key=lambda row: row[0])
    lengths = np.array([length for length, _ in rows])
    ranks = np.arange(len(rows)) - np.searchsorted(lengths, lengths)
    placements = PackingPlan(np.bincount(lengths, minlength=16), 0, tiers, 64).place(
        lengths, ranks
    )
    pieces_df = pack_documents(
        docs_df, jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER), 2, tiers, 64
    )
    actual_df = pieces_df.select("doc_id", "start", "length", "sequence_id", "offset")
    assert to_multiset(actual_df) == to_multiset(
        (rows[item][1], *placement) for item, *placement in zip(*placements)
    )


def test_job_fills_sequences_and_splits_few_documents(spark):
    data_dir = get_data_dir("sf0.01")
    pieces = jobs.packed_pieces(spark, data_dir).collect()
    pieces_by_doc = defaultdict(list)
    sequence_lengths = get_sequence_lengths(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert sum(length not in TIERS for length in sequence_lengths.values()) <= 1
    for piece in pieces:
        pieces_by_doc[piece.doc_id].append(piece)
    assert sum(
        len(doc_pieces) > -(-doc_pieces[0].doc_tokens // 4096)
        for doc_pieces in pieces_by_doc.values()
    ) < 0.05 * len(pieces_by_doc)
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER))
    for doc_id, text in (
        jobs.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        assert sum(piece.length for piece in pieces_by_doc[doc_id]) == len(ids)
        for piece in pieces_by_doc[doc_id]:
            assert (piece.doc_tokens, piece.ids_crc32) == (
                len(ids),
                zlib.crc32(ids[piece.start :][: piece.length]),
            )
