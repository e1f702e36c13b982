"""An interpolated, modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

    P(w | h) = (count(h w) - discount) / total(h) + discounted_mass(h) / total(h) * P(w | h')

The highest order uses raw counts, and lower orders use continuation counts (distinct preceding words). Each order has
three discounts, for counts of 1, 2 and 3 or more. Unigrams are interpolated with the uniform distribution.

Words keep their case and punctuation. An out-of-vocabulary (OOV) word is encoded as its shape, the set of character
classes it contains. A word that repeats the previous one is encoded as its position in the run, since a low-order model
cannot otherwise distinguish a short repetition from an unbounded one. Neither class identifies the word, so both incur
an additional cost from the ``SpellingModel``.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from tablehaul.llm.fold_counts import (
    ALL_MODELS_MASK,
    NUM_FOLDS,
    ShardLayout,
    WordClasses,
    to_records,
    aggregate_shard_counts,
    attach_pairs,
)
from tablehaul.llm.support import ngrams
from tablehaul.llm.support.arrays import (
    KeyGroups,
    lengths_to_bounds,
    numbers,
    owners,
    expand_ranges,
    find_run_bounds,
    whole,
)
from tablehaul.llm.support.families import (
    family_keys_from_word_hashes,
    compute_family_keys,
)
from tablehaul.llm.support.model_files import load_model, save_model
from tablehaul.llm.support.packed import (
    DEALT,
    PLANES,
    RECORDS,
    partition_by_shard,
    pack_planes,
    pack_records,
    required_shard_count,
    unpack_planes,
    unpack_records,
)
from tablehaul.llm.support.skew import salted_left_join
from tablehaul.llm.support.tasks import (
    iter_bounded_batches,
    map_batches,
    get_worker_cached,
)
from tablehaul.llm.support.texts import Spans, split_words, sanitised_text
from tablehaul.llm.support.workspace import Workspace, materialise_durable

# Character classes that define a word's shape. Other symbols share one extra class; non-ASCII counts as lower case.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,:;",
    "!?",
    "\"'()-/",
)
_CHARACTER_CLASS_INDEX = {
    ord(character): index
    for index, members in enumerate(_CHARACTER_CLASSES)
    for character in members
}
_SHAPE_BITS = np.array(
    [
        1 << _CHARACTER_CLASS_INDEX.get(byte, len(_CHARACTER_CLASSES))
        for byte in range(128)
    ]
    + [1] * 128,
    np.uint8,
)
_SHAPE_BITS[list(string.whitespace.encode())] = 0

MAX_RUN_LENGTH = 7
_FIRST_SHAPE_CODE = ngrams.END + MAX_RUN_LENGTH + 1
_FIRST_WORD_CODE = _FIRST_SHAPE_CODE + 128

# Lookup requests pack a text's row ID and fold into one value: row * _ROW_STRIDE + fold.
_ROW_STRIDE = 1 + NUM_FOLDS

# Bytes of text that a task encodes per batch.
_ENCODE_BATCH_BYTES = 2 << 20

# Shards' worth of tokens per round when joining a corpus with the counts, up to ``ngrams.NUM_TABLE_PARTITIONS`` rounds.
_SHARDS_PER_ROUND = 8

# A task computes probabilities for about 50,000 tokens per batch.
_INTERPOLATION_BATCH_BYTES = 1 << 19

# Discounts for counts of 0, 1, 2 and 3 or more, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


@dataclass(frozen=True)
class Vocabulary:
    """Word hashes in descending document frequency, with each word's fallback class for models where it is OOV."""

    hashes: np.ndarray
    words: WordClasses

    @property
    def size(self) -> int:
        return _FIRST_WORD_CODE + len(self.hashes)

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.hashes)

    def encode(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, Spans, np.ndarray]:
        """Return token codes (including end tokens), per-text bounds, OOV words and their per-model OOV bitmasks."""
        words = split_words(texts)
        return self.encode_words(words, words.hashes())

    def encode_words(
        self, words: Spans, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, Spans, np.ndarray]:
        codes = _FIRST_WORD_CODE + self._ranks.get_indexer(hashes.view(np.int64))
        oov_indices = np.flatnonzero(codes < _FIRST_WORD_CODE)
        codes[oov_indices] = _FIRST_SHAPE_CODE + _compute_word_shapes(
            words, oov_indices
        )
        repeat_indices = np.setdiff1d(
            np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, words.bounds
        )
        run_lengths = np.diff(
            find_run_bounds(repeat_indices - np.arange(len(repeat_indices)))
        )
        codes[repeat_indices] = ngrams.END + np.minimum(
            expand_ranges(np.ones_like(run_lengths), run_lengths), MAX_RUN_LENGTH
        )
        oov_masks = self.words.lacking[codes]
        return (
            *ngrams.append_end_tokens(codes, words.bounds),
            _filter_spans(words, oov_masks),
            oov_masks[oov_masks > 0],
        )


def _compute_word_shapes(words: Spans, indices: np.ndarray) -> np.ndarray:
    starts = words.starts[indices]
    lengths = words.ends[indices] - words.starts[indices]
    class_bits = _SHAPE_BITS.take(words.data.take(expand_ranges(starts, lengths)))
    return np.bitwise_or.reduceat(class_bits, lengths_to_bounds(lengths)[:-1]).astype(
        np.int64
    )


def _filter_spans(words: Spans, mask: np.ndarray) -> Spans:
    indices = np.flatnonzero(mask)
    return Spans(
        words.data,
        words.starts[indices],
        words.ends[indices],
        np.searchsorted(indices, words.bounds),
    )


def compute_modified_discounts(frequencies: Sequence[int]) -> np.ndarray:
    """Return discounts for counts of 0, 1, 2 and 3+. ``frequencies[r]`` is the number of n-grams with count ``r``."""
    if not all(frequencies[1:5]):
        return np.array(_FALLBACK_DISCOUNTS)
    scale = frequencies[1] / (frequencies[1] + 2 * frequencies[2])
    discounts = [
        count - (count + 1) * scale * frequencies[count + 1] / frequencies[count]
        for count in (1, 2, 3)
    ]
    return np.array([0.0, *discounts] if min(discounts) > 0 else _FALLBACK_DISCOUNTS)


class _NgramLevel:
    """A shard's n-grams of one order, with their context totals. Counts and discounts have one row per model."""

    def __init__(
        self, grams: np.ndarray, counts: np.ndarray, discounts: np.ndarray, base: int
    ):
        contexts = KeyGroups(grams // base)
        self._base = base
        self._grams = pd.Index(grams)
        self._contexts = pd.Index(contexts.keys)
        # Index 0 of each row is reserved for unseen n-grams and contexts.
        self._counts = np.pad(counts, ((0, 0), (1, 0)))
        self._discounts = discounts
        context_indices = contexts.of_row + 1
        self._freed, self._totals = np.empty((2, len(counts), len(contexts.keys) + 1))
        for model, model_counts in enumerate(counts):
            self._freed[model] = np.bincount(
                context_indices, discounts[model].take(np.minimum(model_counts, 3)), 1
            )
            self._totals[model] = np.bincount(context_indices, model_counts, 1)

    def find(self, grams: np.ndarray) -> np.ndarray:
        """Return the indices of ``grams`` and of their contexts, or 0 where unseen."""
        return (
            np.array(
                [
                    self._grams.get_indexer(grams),
                    self._contexts.get_indexer(grams // self._base),
                ]
            )
            + 1
        )

    def interpolate(
        self,
        indices: np.ndarray,
        lower_order_probs: np.ndarray,
        model_ids: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return interpolated n-gram probabilities. Unseen contexts back off to ``lower_order_probs`` unchanged."""
        counts = self._counts.take(indices[0] + model_ids * self._counts.shape[1])
        contexts = indices[1] + model_ids * self._totals.shape[1]
        discounted = counts - self._discounts.take(
            np.minimum(counts, 3) + model_ids * 4
        )
        totals = self._totals.take(contexts)
        return (
            discounted
            + (self._freed.take(contexts) + (totals == 0)) * lower_order_probs
        ) / np.maximum(totals, 1)


def _extract_byte_trigrams(words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return one trigram per byte and per word end, with per-word bounds. Words are padded with spaces."""
    lengths = words.ends - words.starts + 1
    space = ord(" ")
    last = words.data[expand_ranges(words.starts, lengths)].astype(np.int64)
    bounds = lengths_to_bounds(lengths)
    last[bounds[1:] - 1] = space
    middle = np.roll(last, 1)
    return (
        np.where(middle == space, space, np.roll(middle, 1)) << 16 | middle << 8 | last,
        bounds,
    )


@dataclass(frozen=True)
class SpellingModel:
    """Models a word's cost within its class, from the byte trigram ``counts`` of class-encoded words in trusted texts.

    The cost has two terms. The first is a uniform choice among the ``rare_words`` (trusted OOV words) plus one unseen
    word. The second is the mean cost per byte, which separates noise from words of a language with few trusted texts.
    Summing the byte costs instead would let one URL or a few long words dominate a short text.
    """

    rare_words: int
    grams: np.ndarray
    counts: np.ndarray

    @cached_property
    def _levels(self) -> dict[int, _NgramLevel]:
        levels = {}
        grams = self.grams
        counts = self.counts
        for length in (3, 2, 1):
            discounts = compute_modified_discounts(
                np.bincount(np.minimum(counts, 5), minlength=6)
            )
            levels[length] = _NgramLevel(grams, counts[None], discounts[None], 256)
            suffixes = KeyGroups(grams % 256 ** (length - 1))
            grams, counts = suffixes.keys, suffixes.sizes()
        return levels

    def costs(self, trigrams: np.ndarray) -> np.ndarray:
        """Return, for each byte trigram, the cost of a word consisting of only that trigram."""
        probabilities = 1 / 256
        for length in (1, 2, 3):
            level = self._levels[length]
            probabilities = level.interpolate(
                level.find(trigrams % 256**length), probabilities
            )
        return ngrams.cost(probabilities) + ngrams.cost(1 / (self.rare_words + 1))


@dataclass(frozen=True)
class UnigramStats:
    """Per-model continuation counts (distinct words preceding each code) and number of output ``symbols``."""

    counts: np.ndarray
    symbols: np.ndarray

    @cached_property
    def _totals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        discounts = np.array(
            [
                compute_modified_discounts(np.bincount(np.minimum(row, 5), minlength=6))
                for row in self.counts
            ]
        )
        discounted_mass = np.array(
            [
                row[np.minimum(counts, 3)].sum()
                for row, counts in zip(discounts, self.counts)
            ]
        )
        totals = self.counts.sum(axis=1, dtype=float)
        return (
            discounts,
            (discounted_mass + (totals == 0)) / self.symbols,
            np.maximum(totals, 1),
        )

    def probabilities(
        self, codes: np.ndarray, model_ids: np.ndarray | int = 0
    ) -> np.ndarray:
        (discounts, uniform_mass, totals), counts = self._totals, self.counts.take(
            codes + model_ids * self.counts.shape[1]
        )
        return (
            counts
            - discounts.take(np.minimum(counts, 3) + model_ids * 4)
            + uniform_mass[model_ids]
        ) / totals[model_ids]


@dataclass(frozen=True)
class KneserNeyModel:
    """Sharded counts for bigrams and higher orders, plus broadcast state bounded by the vocabulary size.

    ``single_words``, ``spellings`` and each order's ``discounts`` have one entry per model that shares the counts.
    """

    vocabulary: Broadcast
    layout: Broadcast
    single_words: Broadcast
    spellings: Broadcast
    discounts: dict[int, np.ndarray]
    counts: DataFrame
    pairs: DataFrame

    @property
    def order(self) -> int:
        return self.layout.value.order

    def save(self, path: str) -> None:
        """Write the model to a new directory, from which any later session can ``load`` it."""
        spelling = self.spellings.value[0]
        values = {
            "order": self.order,
            "pieces": self.layout.value.pieces,
            "words": self.vocabulary.value.hashes,
            "lacking": self.vocabulary.value.words.lacking,
            "classes": self.vocabulary.value.words.classes,
            "word_counts": self.single_words.value.counts,
            "rare_words": spelling.rare_words,
            "byte_grams": spelling.grams,
            "byte_counts": spelling.counts,
            "discounts": [
                self.discounts[length] for length in range(2, self.order + 1)
            ],
        }
        save_model(
            self.counts.sparkSession,
            path,
            "kneser-ney",
            values,
            counts=self.counts,
            pairs=self.pairs,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KneserNeyModel":
        saved = load_model(spark, path, "kneser-ney")
        broadcast = spark.sparkContext.broadcast
        if "pieces" not in saved:
            raise ValueError(
                f"the model in {path} has an earlier layout of counts and must be trained again"
            )
        word_classes = WordClasses(saved["lacking"], saved["classes"])
        return cls(
            broadcast(Vocabulary(saved["words"], word_classes)),
            broadcast(ShardLayout(saved["order"], word_classes, saved["pieces"])),
            broadcast(
                UnigramStats(
                    saved["word_counts"], _count_output_symbols(word_classes, 1)
                )
            ),
            broadcast(
                [
                    SpellingModel(
                        saved["rare_words"], saved["byte_grams"], saved["byte_counts"]
                    )
                ]
            ),
            dict(enumerate(saved["discounts"], 2)),
            saved["counts"],
            saved["pairs"],
        )

    def perplexities(self, documents: DataFrame) -> DataFrame:
        """Replace the non-null ``text`` column with ``n_tokens`` (words plus one end token) and ``perplexity``."""
        return _compute_perplexities(self, documents)


def train_kneser_ney(
    trusted: DataFrame, order: int = 3, max_words: int | None = None, min_texts: int = 3
) -> KneserNeyModel:
    """Train a model on the distinct texts of the ``trusted`` documents. Empty input yields a uniform model.

    The vocabulary holds words that occur in at least ``min_texts`` texts; all others are scored by the spelling model.
    It is capped at the top ``max_words`` by document frequency. The default is the largest vocabulary for which an
    n-gram fits in 63 bits: about two million words at order 3.
    """
    with Workspace(trusted.sparkSession, "kneser-ney") as workspace:
        return _train_models(
            workspace.keep(_with_family_keys(trusted)), 1, order, max_words, min_texts
        )


def compute_held_out_perplexities(
    documents: DataFrame,
    trusted: DataFrame,
    order: int = 3,
    max_words: int | None = None,
    min_texts: int = 3,
) -> DataFrame:
    """Like ``train_kneser_ney(trusted).perplexities(documents)``, but ``documents`` may include the trusted texts.

    A model greatly overestimates the likelihood of its training data. To avoid this leakage, a text in the same family
    as a trusted one is scored by a model trained without that family's fold. All others are scored by the full model.
    """
    with Workspace(trusted.sparkSession, "kneser-ney") as workspace:
        training_df = workspace.keep(_with_family_keys(trusted))
        models = _train_models(training_df, 1 + NUM_FOLDS, order, max_words, min_texts)
        trusted_families = workspace.keep(training_df.select("family").distinct())
        workspace.drop(training_df)
        return _compute_perplexities(models, documents, trusted_families)


def assign_folds(families: np.ndarray) -> np.ndarray:
    return 1 + families % NUM_FOLDS


def _with_family_keys(trusted: DataFrame) -> DataFrame:
    def add_family_keys(batch):
        return [
            batch["text"],
            compute_family_keys(batch["text"]),
            np.diff(split_words(batch["text"]).bounds) + 1,
        ]

    texts = trusted.select(sanitised_text()).distinct()
    return map_batches(
        texts,
        add_family_keys,
        "text string, family long, n_tokens long",
        _ENCODE_BATCH_BYTES,
    )


def _compute_perplexities(
    model: KneserNeyModel,
    documents: DataFrame,
    trusted_families: DataFrame | None = None,
) -> DataFrame:
    """Score each text with model 0, or with its fold's held-out model if its family is in ``trusted_families``.

    Both scores are computed and one is selected at the end, so the join on family does not shuffle any token data.
    """
    vocabulary = model.vocabulary
    layout = model.layout
    discounts = model.discounts
    unigrams = model.single_words
    spellings = model.spellings
    order = model.order
    num_models = len(spellings.value)
    passthrough_cols = documents.drop("text").dtypes

    # A model trained on no words must score all words equally, so it gets no spelling cost.
    has_training_words = (
        unigrams.value.symbols + [spelling.rare_words for spelling in spellings.value]
        > _FIRST_WORD_CODE - ngrams.END
    )

    def encode_texts(batch):
        words = split_words(batch["text"])
        hashes = words.hashes()
        families = (
            family_keys_from_word_hashes(hashes, words.bounds)
            if num_models > 1
            else np.zeros(len(batch), np.int64)
        )
        folds = assign_folds(families) % num_models
        codes, bounds, words, oov_masks = vocabulary.value.encode_words(words, hashes)
        trigrams, word_bounds = _extract_byte_trigrams(words)
        grams, spelling_costs = KeyGroups(trigrams), []
        costs = (
            np.array([spelling.costs(grams.keys) for spelling in spellings.value])
            * has_training_words[:, None]
        )
        for model_ids in (
            np.zeros(len(oov_masks), np.int64),
            np.repeat(folds, np.diff(words.bounds)),
        ):
            byte_costs = costs.take(
                grams.of_row
                + np.repeat(model_ids * len(grams.keys), np.diff(word_bounds))
            )
            mean_costs = np.add.reduceat(byte_costs, word_bounds[:-1]) // np.diff(
                word_bounds
            )
            spelling_costs.append(
                np.diff(
                    lengths_to_bounds(mean_costs * (oov_masks >> model_ids & 1))[
                        words.bounds
                    ]
                )
            )
        scoring_info = pa.StructArray.from_arrays(
            [families, folds, *spelling_costs],
            ["family", "fold", "spelled", "fold_spelled"],
        )
        return [
            *(batch[name] for name, _ in passthrough_cols),
            np.diff(bounds),
            scoring_info,
            pack_planes(codes, bounds),
        ]

    def build_ngram_requests(batch, round_index=0, num_rounds=1):
        codes, bounds = unpack_planes(batch["codes"])
        prev_codes = np.roll(codes, 1)
        prev_codes[bounds[:-1]] = ngrams.BEGIN
        in_round = get_worker_cached(
            lambda: layout.value.homes % ngrams.NUM_TABLE_PARTITIONS % num_rounds
            == round_index
        )
        positions = np.flatnonzero(in_round.take(prev_codes))
        words = [
            codes.take(positions).astype(np.int64),
            prev_codes.take(positions).astype(np.int64),
        ]
        for lag in range(1, order - 1):
            words.append(
                np.where(
                    words[-1] == ngrams.BEGIN,
                    words[-1],
                    prev_codes.take(positions - lag, mode="clip"),
                )
            )
        return layout.value.shards(words), [
            np.repeat(numbers(batch["row"]), np.diff(positions.searchsorted(bounds))),
            *words,
        ]

    def score_shard(requests, shard_counts):
        base = layout.value.base
        word_classes = layout.value.words
        is_split = (
            layout.value.pieces_at(
                (requests if len(requests) else shard_counts)["shard"][0].as_py()
            )
            > 1
        )
        counts_by_order = layout.value.levels(
            shard_counts["records"], num_models, is_split
        )
        levels = [
            _NgramLevel(*counts_by_order.pop(length), discounts[length], base)
            for length in range(2, order + 1)
        ]
        costs = [pa.array([], requests["records"].type)]
        for records in iter_bounded_batches(
            whole(requests["records"]), _INTERPOLATION_BATCH_BYTES
        ):
            rows, *words = unpack_records(records, 1 + order)
            run_bounds = find_run_bounds(rows)
            rows = rows[run_bounds[:-1]]
            folds = np.repeat(rows % _ROW_STRIDE, np.diff(run_bounds))
            remapped = np.flatnonzero(word_classes.narrowed_by(words) >> folds & 1)
            fold_words = [
                word_classes.narrow(word[remapped], 1 << folds[remapped])
                for word in words
            ]
            fold_targets = words[0].copy()
            fold_targets[remapped] = fold_words[0]
            full_probs, fold_probs = unigrams.value.probabilities(
                words[0]
            ), unigrams.value.probabilities(fold_targets, folds)
            for length, level in enumerate(levels, 2):
                indices = level.find(layout.value.grams(words[:length]))
                full_probs = level.interpolate(indices, full_probs)
                indices[:, remapped] = level.find(
                    layout.value.grams(fold_words[:length])
                )
                fold_probs = level.interpolate(indices, fold_probs, folds)
            sums = [
                np.add.reduceat(ngrams.cost(probabilities), run_bounds[:-1])
                for probabilities in (full_probs, fold_probs)
            ]
            costs.append(pack_records([rows // _ROW_STRIDE, *sums]).cast(costs[0].type))
        return [pa.concat_arrays(costs)]

    with Workspace(documents.sparkSession, "perplexity") as workspace:
        scoring_field = "scored_by struct<family: long, fold: long, spelled: long, fold_spelled: long>"
        schema = ", ".join(
            [
                *map(" ".join, passthrough_cols),
                "n_tokens long",
                scoring_field,
                f"codes {PLANES}",
            ]
        )
        encoded = map_batches(documents, encode_texts, schema, _ENCODE_BATCH_BYTES)
        corpus = workspace.keep(
            encoded.withColumn("row", monotonically_increasing_id())
        )
        num_tokens = corpus.agg(F.sum("n_tokens")).first()[0] or 0
        costs = ngrams.join_shards(
            workspace,
            corpus.select(
                (col("row") * _ROW_STRIDE + col("scored_by.fold")).alias("row"), "codes"
            ),
            build_ngram_requests,
            attach_pairs(model.counts, model.pairs, layout.value),
            score_shard,
            f"records {RECORDS}",
            min(
                ngrams.NUM_TABLE_PARTITIONS,
                required_shard_count(num_tokens // _SHARDS_PER_ROUND),
            ),
            requests_in_turn=build_ngram_requests,
            condense=lambda partial_costs: ngrams.sum_by_row(
                partial_costs, ["cost", "fold_cost"], num_tokens
            ),
        )
        scoring_df, held_out = corpus.select("row", "scored_by.*"), lit(False)
        if trusted_families is not None:
            scoring_df = salted_left_join(
                scoring_df,
                trusted_families.withColumn("held_out", lit(True)),
                "family",
                "row",
            )
            held_out = col("held_out")
        cost = (
            when(held_out, expr("fold_cost + fold_spelled"))
            .otherwise(expr("cost + spelled"))
            .alias("cost")
        )
        totals = scoring_df.join(
            costs.groupBy("row").agg(*_build_sum_columns(["cost", "fold_cost"])), "row"
        ).select("row", cost)
        perplexity = F.pow(
            10.0, col("cost") / ngrams.LOG10_COST_SCALE / col("n_tokens")
        )
        scored = corpus.join(totals, "row").withColumn("perplexity", perplexity)
        return materialise_durable(
            scored.drop("row", "scored_by", "codes", "cost"), "perplexities"
        )


def _train_models(
    texts: DataFrame, num_models: int, order: int, max_words: int | None, min_texts: int
) -> KneserNeyModel:
    """Train ``num_models`` models together. Each text's n-grams are counted once, under its fold."""
    if max_words is None and order >= 2:
        max_words = max(0, int(2 ** (63 / order)) - 1 - _FIRST_WORD_CODE)
    if order < 2 or (_FIRST_WORD_CODE + max_words) ** order >= 1 << 63:
        raise ValueError(
            "the order must be at least 2, and (max_words + 138) ** order below 2 ** 63"
        )
    broadcast = texts.sparkSession.sparkContext.broadcast
    num_tokens = texts.agg(F.sum("n_tokens")).first()[0] or 0
    local_vocabulary, rare_word_counts = _build_vocabulary(
        texts, num_models, max_words, min_texts
    )
    vocabulary = broadcast(local_vocabulary)
    layout = broadcast(_plan_layout(texts, vocabulary, order, num_tokens))

    def partition_ngrams(batch):
        codes, bounds, *_ = vocabulary.value.encode(batch["text"])
        grams = layout.value.grams(ngrams.windows(codes, bounds, order))
        folds = np.repeat(assign_folds(numbers(batch["family"])), np.diff(bounds))
        records = to_records(
            {
                fold: np.unique(grams[folds == fold], return_counts=True)
                for fold in range(1, NUM_FOLDS + 1)
            }
        )
        return partition_by_shard(
            layout.value.shards(layout.value.digits(records[0])), records
        )

    counts, pairs = aggregate_shard_counts(
        map_batches(texts, partition_ngrams, DEALT, _ENCODE_BATCH_BYTES),
        layout,
        num_models,
    )
    unigrams, discounts = _compute_model_stats(
        counts.unionByName(pairs), layout, num_models, num_tokens
    )
    spellings = _train_spelling_models(texts, vocabulary, rare_word_counts)
    return KneserNeyModel(
        vocabulary,
        layout,
        broadcast(unigrams),
        broadcast(spellings),
        discounts,
        counts,
        pairs,
    )


def _build_vocabulary(
    texts: DataFrame, num_models: int, max_words: int, min_texts: int
) -> tuple[Vocabulary, list[int]]:
    """Return the vocabulary and, for each model, the number of distinct OOV words in its training texts."""
    freq_cols = [f"texts_{model}" for model in range(num_models)]

    def count_doc_frequencies(batch):
        words = split_words(batch["text"])
        distinct = KeyGroups(words.hashes().view(np.int64))
        word_text_keys = np.sort(distinct.of_row * len(batch) + owners(words.bounds))
        word_ids, text_ids = np.divmod(
            word_text_keys[find_run_bounds(word_text_keys)[:-1]], len(batch)
        )
        folds = assign_folds(numbers(batch["family"]))[text_ids]
        doc_freqs = [
            np.bincount(word_ids[folds != model], minlength=len(distinct.keys))
            for model in range(num_models)
        ]
        return [distinct.keys, _compute_word_shapes(words, distinct.rows), *doc_freqs]

    with Workspace(texts.sparkSession, "vocabulary") as workspace:
        schema = ", ".join(f"{name} long" for name in ("word", "shape", *freq_cols))
        partial_counts = map_batches(
            texts, count_doc_frequencies, schema, 2 * _ENCODE_BATCH_BYTES
        )
        words = workspace.keep(
            partial_counts.groupBy("word").agg(
                F.min("shape").alias("shape"), *_build_sum_columns(freq_cols)
            )
        )
        is_frequent = col(freq_cols[0]) >= min_texts
        num_frequent, *num_seen = words.agg(
            count_if(is_frequent), *(count_if(col(name) > 0) for name in freq_cols)
        ).first()
        oov_mask = sum(
            (col(name) < max(min_texts, 1)).cast("int") * (1 << model)
            for model, name in enumerate(freq_cols)
        )
        top_words = words.where(is_frequent).select(
            "word", freq_cols[0], col("shape").cast("byte"), oov_mask.cast("byte")
        )
        if num_frequent > max_words:
            top_words = top_words.orderBy(desc(freq_cols[0]), "word").limit(max_words)
        ranked = top_words.toArrow().sort_by(
            [(freq_cols[0], "descending"), ("word", "ascending")]
        )
    hashes, _, shapes, oov_masks = map(numbers, ranked.columns)
    oov_masks = np.concatenate(
        [np.full(_FIRST_WORD_CODE, ALL_MODELS_MASK), oov_masks]
    ).astype(np.uint8)
    classes = np.concatenate(
        [np.arange(_FIRST_WORD_CODE), _FIRST_SHAPE_CODE + shapes.astype(np.int64)]
    ).astype(np.uint8)
    vocabulary = Vocabulary(hashes, WordClasses(oov_masks, classes))
    num_known = (
        _count_output_symbols(vocabulary.words, num_models)
        + ngrams.END
        - _FIRST_WORD_CODE
    )
    return vocabulary, (num_seen - num_known).tolist()


def _count_output_symbols(word_classes: WordClasses, num_models: int) -> np.ndarray:
    """Count the codes each model can predict: the end token, the word classes and its in-vocabulary words."""
    num_known = [
        np.count_nonzero(word_classes.lacking & 1 << model == 0)
        for model in range(num_models)
    ]
    return _FIRST_WORD_CODE - ngrams.END + np.array(num_known)


def _build_sum_columns(names: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _plan_layout(
    texts: DataFrame, vocabulary: Broadcast, order: int, num_tokens: int
) -> ShardLayout:
    """Size shards to at most half a task's capacity, since scoring replicates them to as many tasks as it needs."""
    num_buckets = ngrams.NUM_TABLE_PARTITIONS * required_shard_count(
        3 * num_tokens // ngrams.NUM_TABLE_PARTITIONS
    )

    def count_bucket_tokens(batch):
        buckets = KeyGroups(
            vocabulary.value.words.narrow(vocabulary.value.encode(batch["text"])[0])
            % num_buckets
        )
        return [buckets.keys, buckets.sizes()]

    loads = map_batches(
        texts, count_bucket_tokens, "home long, load long", _ENCODE_BATCH_BYTES
    )
    shards_per_bucket = np.ones(num_buckets, np.int64)
    for bucket, load in loads.groupBy("home").agg(F.sum("load")).collect():
        shards_per_bucket[bucket] = required_shard_count(2 * load)
    return ShardLayout(order, vocabulary.value.words, shards_per_bucket)


def _compute_model_stats(
    shard_counts: DataFrame, layout: Broadcast, num_models: int, num_tokens: int
) -> tuple[UnigramStats, dict[int, np.ndarray]]:
    """Compute each model's unigram statistics and its discounts for the higher orders."""
    base = layout.value.base
    order = layout.value.order

    # Each model's row holds a continuation count per word, then a histogram of n-gram counts (capped at 5) per order.
    width = base + 6 * (order + 1)

    def accumulate_shard_stats(shard, stats):
        levels = layout.value.levels(
            shard["records"], num_models, shard["pieces"][0].as_py() > 1
        )
        last_words = levels[2][0] % base
        for model, model_stats in enumerate(stats):
            np.add.at(model_stats, last_words[levels[2][1][model] > 0], 1)
            for length, (_, counts) in levels.items():
                model_stats[base:].reshape(-1, 6)[length] += np.bincount(
                    np.minimum(counts[model], 5), minlength=6
                )

    def compute_partial_stats(batch):
        stats = np.zeros((num_models, width), np.int64)
        for shard in iter_bounded_batches(batch, 0):
            accumulate_shard_stats(shard, stats)
        rows = np.flatnonzero(stats)
        return [rows, stats.take(rows)]

    def pack_stats(batch):
        return [pack_records([numbers(batch["row"]), numbers(batch["count"])])]

    totals = ngrams.sum_by_row(
        shard_counts, ["count"], num_tokens, subtotals=compute_partial_stats
    )
    stats = np.zeros((num_models, width), np.int64)
    with Workspace(shard_counts.sparkSession, "tallies") as workspace:
        for records in (
            map_batches(workspace.keep(totals), pack_stats, f"records {RECORDS}")
            .toArrow()["records"]
            .chunks
        ):
            stats.put(*unpack_records(records, 2))
    unigrams = UnigramStats(
        stats[:, :base].astype(np.uint32),
        _count_output_symbols(layout.value.words, num_models),
    )
    frequencies = stats[:, base:].reshape(num_models, order + 1, 6)
    return unigrams, {
        n: np.array(
            [compute_modified_discounts(model_freqs[n]) for model_freqs in frequencies]
        )
        for n in range(2, order + 1)
    }


def _train_spelling_models(
    texts: DataFrame, vocabulary: Broadcast, rare_word_counts: Sequence[int]
) -> list[SpellingModel]:
    def count_byte_trigrams(batch):
        *_, words, oov_masks = vocabulary.value.encode(batch["text"])
        training_masks = (
            oov_masks
            & ~(1 << assign_folds(numbers(batch["family"])))[owners(words.bounds)]
        )
        trigrams, bounds = _extract_byte_trigrams(words)
        grams, training_masks = KeyGroups(trigrams), np.repeat(
            training_masks, np.diff(bounds)
        )
        return [
            grams.keys,
            *(
                grams.sum(training_masks >> model & 1)
                for model in range(len(rare_word_counts))
            ),
        ]

    count_cols = [f"count_{model}" for model in range(len(rare_word_counts))]
    partial_counts = map_batches(
        texts,
        count_byte_trigrams,
        ", ".join(f"{name} long" for name in ("gram", *count_cols)),
        _ENCODE_BATCH_BYTES,
    )
    grams, *counts = map(
        numbers,
        partial_counts.groupBy("gram")
        .agg(*_build_sum_columns(count_cols))
        .toArrow()
        .sort_by("gram")
        .columns,
    )
    return [
        SpellingModel(num_rare, grams[model_counts > 0], model_counts[model_counts > 0])
        for num_rare, model_counts in zip(rare_word_counts, counts)
    ]
