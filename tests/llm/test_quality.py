import math
import os
import random
import string
import tracemalloc
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tablehaul.llm import jobs
from tablehaul.llm.fold_counts import ShardLayout, WordClasses, to_records
from tablehaul.llm.kneser_ney import (
    assign_folds,
    compute_held_out_perplexities,
    compute_modified_discounts,
    train_kneser_ney,
)
from tablehaul.llm.quality import classify_quality
from tablehaul.llm.support import packed
from tablehaul.llm.support.families import compute_family_keys
from tablehaul.llm.support.ngrams import BEGIN, END
from tablehaul.llm.support.tasks import map_batches
from tablehaul.llm.support.texts import sanitised_text
from tablehaul.storage import generate_unique_name
from tests.expected import get_data_dir
from tests.llm.corpus import EDGE_CASE_ROWS, prose, words_of


class ReferenceTrigramModel:
    """Dictionary-based reference implementation of an interpolated trigram model over `num_symbols` symbols."""

    def __init__(self, ngrams, num_symbols):
        self.symbols = num_symbols
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngrams)
        for length in (3, 2, 1):
            frequencies = Counter(counts.values())
            self.discounts[length] = compute_modified_discounts(
                [frequencies[count] for count in range(5)]
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                word_counts.total(),
                sum(
                    self.discounts[len(context) + 1][min(count, 3)]
                    for count in word_counts.values()
                ),
            )
            for context, word_counts in self.followers.items()
        }

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word) if context else 1 / self.symbols
        )
        if context not in self.sums:
            return lower_order_prob
        count, (total, total_discount) = (
            self.followers[context][word],
            self.sums[context],
        )
        return (
            count
            - self.discounts[len(context) + 1][min(count, 3)]
            + total_discount * lower_order_prob
        ) / total


class ReferenceKneserNeyModel(ReferenceTrigramModel):
    """Trigram model over vocabulary codes, plus a byte-level model for rare and consecutively repeated words."""

    def __init__(self, texts, vocabulary):
        self.vocabulary = vocabulary
        self.spread = Counter(
            word for text in set(texts) for word in set(words_of(text))
        )
        super().__init__(
            (ngram for text in set(texts) for ngram in self.grams(text)),
            vocabulary.size - END,
        )
        self.bytes = ReferenceTrigramModel(
            (
                ngram
                for text in set(texts)
                for word_ngrams in self.spell(text)
                for ngram in word_ngrams
            ),
            256,
        )

    def grams(self, text):
        codes = [
            BEGIN,
            BEGIN,
            *self.vocabulary.encode(pa.array([text or ""]))[0].tolist(),
        ]
        return list(zip(codes, codes[1:], codes[2:]))

    def spell(self, text):
        pairs = pairwise([None, *words_of(text)])
        padded = [
            f"  {word} ".encode()
            for previous, word in pairs
            if self.spread[word] < 3 or word == previous
        ]
        return [list(zip(word, word[1:], word[2:])) for word in padded]

    def perplexity(self, text):
        word_log_probs = [
            math.log(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        ]
        num_rare_choices = 1 + sum(
            doc_frequency < 3 for doc_frequency in self.spread.values()
        )
        byte_log_probs = [
            math.log(self.bytes.probability(ngram[:-1], ngram[-1]) / num_rare_choices)
            / len(word_ngrams)
            for word_ngrams in self.spell(text)
            for ngram in word_ngrams
        ]
        return math.exp(-sum(word_log_probs + byte_log_probs) / len(word_log_probs))


def test_discounts_are_derived_from_counts_of_counts():
    assert compute_modified_discounts([0, 600, 200, 100, 60]).tolist() == pytest.approx(
        [0, 0.6, 1.1, 1.56]
    )
    assert compute_modified_discounts([0, 9, 0, 0, 0]).tolist() == [0, 0.5, 1, 1.5]


def test_perplexities_match_reference_model(documents, small_shards):
    trusted_texts = [prose(seed) for seed in range(1, 60)] + [prose(1)]
    model = train_kneser_ney(documents(list(enumerate(trusted_texts))))
    reference = ReferenceKneserNeyModel(trusted_texts, model.vocabulary.value)
    for context in [(BEGIN, BEGIN), reference.grams(prose(1))[5][:2], (END, END)]:
        words = range(END, reference.vocabulary.size)
        assert sum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1)
    actual = model.perplexities(
        documents(EDGE_CASE_ROWS).select("doc_id", sanitised_text())
    ).collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    expected = {doc_id: reference.perplexity(text) for doc_id, text in EDGE_CASE_ROWS}
    assert {row.doc_id: row.perplexity for row in actual} == pytest.approx(expected)


def test_threshold_is_computed_per_language(table, frame):
    rows = [(seed, prose(seed), "en") for seed in range(100)]
    rows += [(seed, prose(seed).upper(), None) for seed in range(100, 140)]
    trusted_df = frame([(seed,) for seed in range(60)], "doc_id long")
    result_df = classify_quality(
        table(rows, "doc_id long, text string, lang string"),
        trusted_df,
        quantile=0.75,
        tolerance=1,
    )
    actual = result_df.collect()
    expected_counts = {"en": 75, None: 30}
    expected_thresholds = {
        lang: sorted(row.perplexity for row in actual if row.lang == lang)[
            expected_counts[lang] - 1
        ]
        for lang in expected_counts
    }
    assert {row.lang: row.threshold for row in actual} == pytest.approx(
        expected_thresholds, rel=0.003
    )
    assert Counter(row.lang for row in actual if row.kept) == pytest.approx(
        expected_counts, abs=1
    )


def test_rejects_low_quality_text_when_all_clean_documents_are_trusted(
    documents, frame
):
    # The low-quality texts are synthetic.
    texts = [prose(seed) for seed in range(60)] + [
        prose(seed).replace(" ", "### ") for seed in range(60, 70)
    ]
    result_df = classify_quality(
        documents(list(enumerate(texts))),
        frame([(n,) for n in range(60)], "doc_id long"),
    )
    assert [row.kept for row in sorted(result_df.collect())] == [True] * 60 + [
        False
    ] * 10


def test_trusted_texts_are_scored_out_of_fold_and_others_by_full_model(documents):
    texts = [prose(seed) for seed in range(50)]
    corpus_df = documents(list(enumerate(texts))).select("doc_id", "text")
    trusted_df = corpus_df.filter("doc_id < 40")
    actual = dict(
        compute_held_out_perplexities(corpus_df, trusted_df)
        .select("doc_id", "perplexity")
        .collect()
    )
    folds = assign_folds(compute_family_keys(pa.array(texts[:40])))
    in_fold = corpus_df.doc_id.isin(
        [doc_id for doc_id, fold in enumerate(folds) if fold == folds[0]]
    )
    for train_df, score_filter in (
        (trusted_df.filter(~in_fold), in_fold),
        (trusted_df, "doc_id >= 40"),
    ):
        expected = (
            train_kneser_ney(train_df)
            .perplexities(corpus_df.filter(score_filter))
            .collect()
        )
        assert [actual[row.doc_id] for row in expected] == pytest.approx(
            [row.perplexity for row in expected]
        )


def test_trains_on_all_trusted_documents(documents):
    corpus_df = documents([(seed, prose(seed, 4)) for seed in range(10_500)])
    actual = dict(
        classify_quality(corpus_df, corpus_df).select("doc_id", "perplexity").collect()
    )
    expected_df = compute_held_out_perplexities(
        corpus_df.select("doc_id", "text"), corpus_df
    ).select("doc_id", "perplexity")
    assert actual == dict(expected_df.collect())


@pytest.mark.parametrize("order", [2, 3, 4])
def test_splitting_frequent_word_counts_preserves_perplexities(
    documents, monkeypatch, order
):
    corpus_df = documents(
        [(seed, prose(seed, 40).replace(" ", " the ")) for seed in range(70)]
    ).select("doc_id", "text")
    trusted_df = corpus_df.filter("doc_id < 50")
    expected = sorted(
        compute_held_out_perplexities(corpus_df, trusted_df, order).collect()
    )
    monkeypatch.setattr(packed, "RECORDS_PER_SHARD", 500)
    assert (
        sorted(compute_held_out_perplexities(corpus_df, trusted_df, order).collect())
        == expected
    )


def test_unknown_words_are_scored_by_spelling_even_in_low_resource_language(
    table, frame
):
    # The second language, the random letters and the mojibake are synthetic.
    rng = random.Random(0)
    letter_mapping = str.maketrans("bdklmnrstv", "cfghjpqwxz")

    def generate_noise(letters):
        return " ".join(
            "".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(200)
        )

    clean = [(prose(seed), "en") for seed in range(100)]
    clean += [(prose(seed).translate(letter_mapping), "xx") for seed in range(100, 140)]
    low_quality = [
        (generate_noise(letters), lang)
        for letters in (string.ascii_lowercase, "ÃÂ©¤¶â€™ž")
        for lang in ("en", "xx")
    ]
    corpus_df = table(
        [(n, *row) for n, row in enumerate(clean + low_quality)],
        "doc_id long, text string, lang string",
    )
    result_df = classify_quality(
        corpus_df, frame([(n,) for n in [*range(60), *range(100, 105)]], "doc_id long")
    )
    assert [row.kept for row in sorted(result_df.collect())] == [True] * len(clean) + [
        False
    ] * len(low_quality)


def test_vocabulary_includes_all_words_meeting_min_document_frequency(documents):
    words = " ".join(f"w{i}" for i in range(31_000))
    model = train_kneser_ney(
        documents([(doc_id, f"{words} {doc_id}") for doc_id in range(3)])
    )
    assert len(model.vocabulary.value.hashes) == 31_000


def test_many_duplicates_do_not_shift_threshold(documents, frame):
    # The low-quality texts are synthetic.
    clean, low_quality = [prose(seed) for seed in range(100)], [
        prose(7).replace(" ", "### ")
    ] * 150
    trusted_near_duplicates = [f"{prose(0)} {prose(seed, 2)}" for seed in range(150)]
    trusted_df = frame([(seed,) for seed in range(60)], "doc_id long")
    for duplicates, expected_kept in (
        (low_quality, False),
        (trusted_near_duplicates, True),
    ):
        actual = sorted(
            classify_quality(
                documents(list(enumerate(clean + duplicates))), trusted_df
            ).collect()
        )
        assert [row.kept for row in actual] == [True] * 100 + [expected_kept] * 150


def test_handles_edge_cases_and_empty_input_without_trusted_text(documents, frame):
    unmatched_ids_df = frame([(None,), (12345,)], "doc_id long")
    actual = classify_quality(documents(EDGE_CASE_ROWS), unmatched_ids_df).collect()
    expected = Counter(
        (doc_id, bool(words_of(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.kept) for row in actual) == expected
    assert classify_quality(documents([]), unmatched_ids_df).isEmpty()


def test_predictions_agree_with_held_out_labels(spark):
    corpus_df, labels_df = (
        jobs.read(spark, get_data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    result_df = classify_quality(
        corpus_df, labels_df.filter("quality = 1 AND doc_id % 3 > 0")
    )
    held_out_df = result_df.join(
        labels_df.filter("quality = 0 OR doc_id % 3 = 0"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_classify_quality_leaves_no_more_python_workers_than_cores(
    spark, documents, monkeypatch
):
    def get_worker_pid(batch):
        return [[os.getpid()]]

    # Spark keeps one worker pool per environment, so a unique value gives this test an empty pool.
    monkeypatch.setitem(
        spark.sparkContext.environment, "WORKER_POOL", generate_unique_name()
    )
    docs_df = documents([(doc_id, prose(doc_id)) for doc_id in range(200)])
    num_cores = spark.sparkContext.defaultParallelism
    assert classify_quality(docs_df, docs_df).count() == 200
    worker_pids = map_batches(
        spark.range(8 * num_cores, numPartitions=8 * num_cores),
        get_worker_pid,
        "pid long",
    ).collect()
    assert len(set(worker_pids)) <= num_cores


def test_loading_bigrams_of_frequent_word_has_bounded_peak_memory():
    base, num_models, num_slices = 100_000, 5, 10
    layout = ShardLayout(
        3,
        WordClasses(np.zeros(base, np.uint8), np.zeros(base, np.uint8)),
        np.array([num_slices]),
    )
    packed_counts = [
        packed.pack_records(
            to_records({-model: (keys, keys + model) for model in range(num_models)})
        )
        for keys in np.split(7 * base + np.arange(base), num_slices)
    ]
    tracemalloc.start()
    try:
        bigrams, counts = layout.levels(
            pa.concat_arrays(packed_counts), num_models, split=True
        )[2]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(np.sort(bigrams), 7 * base + np.arange(base))
    assert np.array_equal(counts, bigrams + np.arange(num_models)[:, None])
    assert peak_bytes < 3 * (bigrams.nbytes + counts.nbytes)
