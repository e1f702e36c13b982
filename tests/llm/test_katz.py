import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablehaul.llm import jobs
from tablehaul.llm.katz import (
    MAX_DISCOUNTED_COUNT,
    RESERVED_MASS,
    COUNT_SCALE,
    KatzModel,
    compute_good_turing_discounts,
    train_katz,
)
from tests.expected import to_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, WORDS, prose, words_of

BEGIN = "\tbegin"
END = "\tend"
UNKNOWN = "\tunknown"


class ReferenceKatzModel:
    """Reference Katz backoff model in probability space. Each backoff weight is summed over the vocabulary."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for *context, word in self.grams(text):
                for start in range(order):
                    self.followers[tuple(context[start:])][word] += 1
        frequencies_by_length = defaultdict(Counter)
        for context, counts in self.followers.items():
            frequencies_by_length[len(context)].update(counts.values())
        self.masses = {
            length: compute_good_turing_discounts(frequencies) / COUNT_SCALE
            for length, frequencies in frequencies_by_length.items()
        }
        self.totals = {
            context: counts.total() + RESERVED_MASS / COUNT_SCALE
            for context, counts in self.followers.items()
        }
        self.weight = cache(self.weight)

    def grams(self, text):
        tokens = [BEGIN] * (self.order - 1) + words_of(text, lower=True) + [END]
        return [
            tokens[start : start + self.order]
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, context, word):
        if context not in self.totals:
            return self.probability(context[1:], word)
        if count := self.followers[context][word]:
            return (
                count
                if count > MAX_DISCOUNTED_COUNT
                else self.masses[len(context)][count]
            ) / self.totals[context]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def weight(self, context):
        leftover_mass = 1 - math.fsum(
            self.probability(context, word) for word in self.followers[context]
        )
        return leftover_mass / (
            1
            - math.fsum(
                self.probability(context[1:], word)
                for word in self.followers[context]
                if context
            )
        )

    def score(self, text):
        return sum(
            math.log10(self.probability(tuple(context), word))
            for *context, word in self.grams(text)
        )


def test_good_turing_total_discount_equals_singleton_mass():
    frequencies = [0, 1000, 300, 140, 80, 50, 35]
    discounted_counts = compute_good_turing_discounts(frequencies) / COUNT_SCALE
    assert discounted_counts[1] == pytest.approx((0.6 - 0.21) / 0.79, abs=1e-3)
    assert sum(
        frequencies[count] * (count - discounted_counts[count]) for count in range(6)
    ) == pytest.approx(1000, abs=0.5)
    assert (
        compute_good_turing_discounts([0, 5, 0, 0, 0, 0, 0]) / COUNT_SCALE
    ).tolist() == [0, 1, 2, 3, 4, 5]


@pytest.mark.parametrize(("order", "max_frequent"), [(2, 10_000), (3, 25), (4, 25)])
def test_scores_match_reference_model(documents, small_shards, order, max_frequent):
    train_texts = [prose(seed) for seed in range(1, 60)] + [
        prose(1),
        None,
        "",
        "again " * 50,
    ]
    train_texts += [
        " ".join(f"{word} and of the" for word in WORDS[:500]),
        *["to the"] * 450,
    ]
    rows = [*EDGE_CASE_ROWS, (7, prose(3)), (8, "the of " * 3000)]
    model = train_katz(documents(list(enumerate(train_texts))), order, max_frequent)
    actual = sorted(
        model.score(documents(rows)).collect(), key=lambda row: str(row.doc_id)
    )

    reference = ReferenceKatzModel(train_texts, order)
    counts = reference.followers[()]
    assert (model.tokens, model.vocabulary) == (counts.total(), len(counts))
    for context in [
        (BEGIN,) * (order - 1),
        ("again",) * (order - 1),
        ("of", "the", "the")[1 - order :],
        (UNKNOWN,),
    ]:
        assert sum(
            reference.probability(context, word) for word in [*counts, UNKNOWN]
        ) == pytest.approx(1)
    for row, (doc_id, text) in zip(
        actual, sorted(rows, key=lambda row: str(row[0])), strict=True
    ):
        token_counts = [counts[ngram[-1]] for ngram in reference.grams(text)]
        add_one_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert row[:3] == (doc_id, len(token_counts), sum(map(bool, token_counts)))
        assert row[3:] == pytest.approx(
            (reference.score(text), add_one_score), rel=1e-8
        )


def test_frequent_trigram_suffix_does_not_skew_shards(documents, small_shards):
    model = train_katz(
        documents([(1, " ".join(f"word{i} of the" for i in range(8000)))])
    )
    shard_sizes = [
        size
        for (size,) in model.counts.select(
            F.length(col("records")[0]["widths"])
        ).collect()
    ]
    assert len(shard_sizes) == 9 and max(shard_sizes) < 1.2 * min(shard_sizes)


def test_loaded_model_reads_saved_files_and_gives_same_scores(
    spark, documents, small_shards, tmp_path
):
    model = train_katz(
        documents(list(enumerate([*map(prose, range(1, 40)), *["to the"] * 450]))),
        max_frequent=25,
    )
    model.save(str(tmp_path))
    loaded_model = KatzModel.load(spark, str(tmp_path))
    unseen_df = documents([(1, f"to the {prose(99)}"), (2, None)])
    assert len(loaded_model.layout.value.phrases)
    assert all(
        str(tmp_path) in path
        for df in (loaded_model.counts, loaded_model.weights)
        for path in df.inputFiles()
    )
    assert to_multiset(loaded_model.score(unseen_df)) == to_multiset(
        model.score(unseen_df)
    )


def test_handles_empty_input(spark, documents, tmp_path):
    train_katz(documents([])).save(str(tmp_path))
    model = KatzModel.load(spark, str(tmp_path))
    assert model.score(documents([(1, "two words")])).collect() == [(1, 3, 0, 0.0, 0.0)]
    assert model.score(documents([])).isEmpty()


def test_job_beats_add_one_unigram_baseline_on_held_out_documents(spark, sample_tables):
    rows = jobs.language_model_scores(spark, sample_tables).collect()
    train_rows = [row for row in rows if not row.held_out]
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert all(row.n_known == row.n_tokens for row in train_rows)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
