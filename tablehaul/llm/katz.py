"""Score texts with a Katz backoff n-gram model.

In terms of counts, where ``h'`` is the context ``h`` without its oldest word::

    katz(h w) = discounted count of h w      if h w was seen
              = weight(h) * katz(h' w)       otherwise
    weight(h) = (mass discounted in h) / (total(h') - sum of katz(h' w) over the words w seen after h)
    P(w | h)  = katz(h w) / total(longest seen suffix of h)

The model uses Good-Turing discounting and assigns the mass discounted from unigrams to the unknown word. A total is the
context's count plus a small reserved mass, so a context whose counts are all too large to discount can still back off.
Masses are fixed-point integers in units of ``1 / COUNT_SCALE``, so every distribution sums to exactly one. No n-grams
are pruned.

Each n-gram is sharded by its shortest infrequent suffix, and the counts of frequent words and phrases are broadcast.
Every suffix count of an n-gram is therefore available within its shard, while n-grams that share a frequent suffix are
spread across all shards to avoid skew. Words and n-grams are identified by 64-bit hashes.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, desc, inline, least, lit, posexplode

from tablehaul.llm.support import ngrams, packed
from tablehaul.llm.support.arrays import (
    KeyGroups,
    hash_to_bucket,
    hash64,
    numbers,
    take_or_default,
)
from tablehaul.llm.support.model_files import load_model, save_model
from tablehaul.llm.support.ngrams import (
    END,
    NOTHING,
    cost,
    hash_ngrams,
    iter_suffix_hashes,
    sum_by_ngram,
)
from tablehaul.llm.support.packed import (
    DEALT,
    RECORDS,
    sort_by_first_field,
    partition_by_shard,
    pack_records,
    required_shard_count,
    unpack_records,
)
from tablehaul.llm.support.tasks import map_batches, map_groups
from tablehaul.llm.support.texts import doc_id, split_lower_case_words, sanitised_text
from tablehaul.llm.support.workspace import Workspace, materialise_durable

COUNT_SCALE = 4096
RESERVED_MASS = COUNT_SCALE // 16

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# Counts at or above this value share one histogram bucket, since the discounts do not depend on them.
_LARGE_COUNT = MAX_DISCOUNTED_COUNT + 2

# Minimum number of occurrences for a word or phrase to be considered frequent.
_RECURRING = 4


def compute_good_turing_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Return the discounted mass of each small count, given that ``counts_of_counts[r]`` n-grams occur ``r`` times.

    A count is left unchanged if the estimate is not a valid discount, which can happen on small corpora.
    """
    masses = np.arange(MAX_DISCOUNTED_COUNT + 1) * COUNT_SCALE
    cutoff_correction = (
        (MAX_DISCOUNTED_COUNT + 1)
        * counts_of_counts[MAX_DISCOUNTED_COUNT + 1]
        / max(counts_of_counts[1], 1)
    )
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        if (
            counts_of_counts[count]
            and counts_of_counts[count + 1]
            and cutoff_correction < 1
        ):
            adjusted_count = (
                (count + 1) * counts_of_counts[count + 1] / counts_of_counts[count]
            )
            discount_ratio = (adjusted_count / count - cutoff_correction) / (
                1 - cutoff_correction
            )
            if 0 < discount_ratio < 1:
                masses[count] = np.ceil(discount_ratio * count * COUNT_SCALE)
    return masses


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise each text into negative word hashes followed by an end token, and return the tokens and text offsets."""
    words = split_lower_case_words(texts)
    return ngrams.append_end_tokens(
        words.hashes().view(np.int64) | np.iinfo(np.int64).min, words.bounds
    )


@dataclass(frozen=True)
class _ShardLayout:
    """Maps words to codes and n-grams to shards. Frequent words get small integer codes; rare words keep their hash.

    ``words`` holds the counts of frequent words, indexed by hash. ``phrases`` is indexed by n-gram hash and holds each
    frequent phrase's ``count`` and its ``home``, the single shard that owns it.
    """

    order: int
    shards: int
    texts: int
    words: pd.Series
    phrases: pd.DataFrame

    @cached_property
    def _counts_by_code(self) -> np.ndarray:
        return np.concatenate([[0, self.texts, self.texts], self.words.to_numpy()])

    def phrase_ranks(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's row in ``phrases``, or -1. Prefiltering on the low bits avoids most index lookups."""
        prefilter = np.zeros(1 << 16, bool)
        ranks = np.full(len(keys), -1, np.int32)
        prefilter[self.phrases.index.to_numpy().astype(np.uint16)] = True
        candidates = np.flatnonzero(prefilter.take(keys.view(np.int64) & 0xFFFF))
        ranks[candidates] = self.phrases.index.get_indexer(keys[candidates])
        return ranks

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        ranks = self.words.index.get_indexer(hashes)
        return np.where(ranks >= 0, ranks + (END + 1), hashes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = _hash_tokens(texts)
        return self.codes(hashes), offsets

    def shard(self, words: Sequence[np.ndarray]) -> np.ndarray:
        keys = hash64(words[0])
        if len(words) > 1:
            keys = np.where(words[0] >= 0, hash64(words[1], keys), keys)
        for word in words[2:]:
            frequent_indices = np.flatnonzero(self.phrase_ranks(keys) >= 0)
            keys[frequent_indices] = hash64(
                word[frequent_indices], keys[frequent_indices]
            )
        return hash_to_bucket(keys, self.shards)

    def corpus_counts(
        self, words: Sequence[np.ndarray], local_counts: np.ndarray
    ) -> np.ndarray:
        """Return corpus-wide suffix counts, using broadcast counts if frequent and shard-local counts otherwise."""
        if len(words) == 1:
            return np.where(
                words[0] >= 0,
                self._counts_by_code[np.maximum(words[0], 0)],
                local_counts,
            )
        ranks = self.phrase_ranks(hash_ngrams(words))
        return np.where(
            ranks >= 0,
            take_or_default(self.phrases["count"].to_numpy(), ranks, 0),
            local_counts,
        )

    def at_home(
        self, words: Sequence[np.ndarray], shard_ids: np.ndarray
    ) -> np.ndarray | slice:
        """Return an indexer for the n-grams owned by these shards, so that frequent phrases are counted only once."""
        if len(words) == self.order:
            return slice(None)
        return take_or_default(
            np.isin(self.phrases["home"], shard_ids),
            self.phrase_ranks(hash_ngrams(words)),
            True,
        )


@dataclass(frozen=True)
class _Discounts:
    """Discounted masses of small counts for each n-gram length, and the mass assigned to the unknown word."""

    masses: Sequence[np.ndarray]
    unknown: int

    def mass(self, length: int, counts: np.ndarray) -> np.ndarray:
        discounted_masses = self.masses[length - 1][
            np.minimum(counts, MAX_DISCOUNTED_COUNT)
        ]
        return np.where(
            counts > MAX_DISCOUNTED_COUNT, counts * COUNT_SCALE, discounted_masses
        )


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored as sharded tables of n-gram ``counts`` and backoff ``weights``.

    ``tokens`` is the total number of training tokens and ``vocabulary`` is the number of distinct ones.
    """

    counts: DataFrame
    weights: DataFrame
    tokens: int
    vocabulary: int
    layout: Broadcast
    discounts: _Discounts

    def save(self, path: str) -> None:
        """Write the model to a new directory so that any later session can ``load`` it."""
        layout = self.layout.value
        params = {
            "order": layout.order,
            "shards": layout.shards,
            "texts": layout.texts,
            "tokens": self.tokens,
            "vocabulary": self.vocabulary,
            "words": layout.words.index,
            "word_counts": layout.words,
            "phrases": layout.phrases.index,
            "phrase_counts": layout.phrases["count"],
            "phrase_homes": layout.phrases["home"],
            "masses": self.discounts.masses,
            "unknown": self.discounts.unknown,
        }
        save_model(
            self.counts.sparkSession,
            path,
            "katz",
            params,
            counts=self.counts,
            weights=self.weights,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        saved = load_model(spark, path, "katz")
        words = pd.Series(saved["word_counts"], saved["words"])
        phrases = pd.DataFrame(
            {"count": saved["phrase_counts"], "home": saved["phrase_homes"]},
            saved["phrases"],
        )
        layout = spark.sparkContext.broadcast(
            _ShardLayout(
                saved["order"], saved["shards"], saved["texts"], words, phrases
            )
        )
        discounts = _Discounts(list(saved["masses"]), saved["unknown"])
        return cls(
            saved["counts"],
            saved["weights"],
            saved["tokens"],
            saved["vocabulary"],
            layout,
            discounts,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the full ``text`` of every row.

        Returns ``doc_id``, ``n_tokens`` (words plus one end token), ``n_known`` (tokens seen in training), ``score``
        (log10 probability) and ``unigram_score`` (a baseline log10 probability under an add-one smoothed unigram
        model). Null text is treated as empty and has only the end token. Rows are scored independently, even if their
        ids are null or duplicated, and identical texts get identical scores. Other columns are ignored.
        """
        layout_bc = self.layout
        discounts = self.discounts
        num_tokens = self.tokens
        vocab_size = self.vocabulary
        order = layout_bc.value.order

        def build_ngram_requests(batch):
            row_ids, *words = ngrams.extract_corpus_ngrams(batch, order)
            return layout_bc.value.shard(words), [row_ids, *words]

        def score_ngrams(requests, shard_table):
            row_ids, *words = unpack_records(requests["records"], 1 + order)
            counts = _lookup_suffix_counts(layout_bc.value, shard_table, words)
            masses, backoffs = _compute_longest_match_masses(
                discounts, counts, words, np.arange(len(row_ids)), order
            )
            totals = _get_next_context_totals(
                counts, words[0], num_tokens, layout_bc.value.texts
            )
            metrics = [
                cost(masses / totals),
                cost((counts[0] + 1) / (num_tokens + vocab_size + 1)),
                np.sign(counts[0]),
            ]
            backoff_indices, *contexts = map(np.concatenate, zip(*backoffs))
            return [
                pack_records(sum_by_ngram([row_ids], metrics)),
                pack_records([row_ids[backoff_indices], *contexts]),
            ]

        def build_context_requests(batch):
            row_ids, *contexts = sort_by_first_field(
                unpack_records(batch["backoffs"], order)
            )
            return layout_bc.value.shard(contexts), [row_ids, *contexts]

        def sum_backoff_costs(requests, shard_table):
            row_ids, *contexts = unpack_records(requests["records"], order)
            *stored_contexts, costs = unpack_records(shard_table["records"], order)
            match_indices = pd.Index(hash_ngrams(stored_contexts)).get_indexer(
                hash_ngrams(contexts)
            )
            row_ids, costs = sum_by_ngram(
                [row_ids], [take_or_default(costs, match_indices, 0)]
            )
            return [
                pack_records(
                    [row_ids, costs, np.zeros_like(row_ids), np.zeros_like(row_ids)]
                )
            ]

        with Workspace(documents.sparkSession, "katz") as workspace:
            texts_df = documents.select(doc_id(), sanitised_text())
            corpus_df = ngrams.encode_corpus(
                workspace, texts_df, lambda batch: layout_bc.value.encode(batch)
            )
            doc_lengths_df = workspace.keep(corpus_df.drop("codes"))
            codes_df = corpus_df.select("row", "codes")
            schema = f"records {RECORDS}, backoffs {RECORDS}"
            matched_df = ngrams.join_shards(
                workspace,
                codes_df,
                build_ngram_requests,
                self.counts,
                score_ngrams,
                schema,
                max_turns=4,
            )
            workspace.drop(corpus_df)
            backoff_costs_df = ngrams.join_shards(
                workspace,
                matched_df.select("backoffs"),
                build_context_requests,
                self.weights,
                sum_backoff_costs,
                f"records {RECORDS}",
            )
            num_scored_tokens = doc_lengths_df.agg(F.sum("n_tokens")).first()[0] or 0
            partial_sums_df = matched_df.select("records").union(backoff_costs_df)
            totals_df = ngrams.sum_by_row(
                partial_sums_df, ["cost", "unigram_cost", "n_known"], num_scored_tokens
            )
            scores_df = doc_lengths_df.join(totals_df, "row").select(
                "doc_id",
                "n_tokens",
                "n_known",
                (-col("cost") / ngrams.LOG10_COST_SCALE).alias("score"),
                (-col("unigram_cost") / ngrams.LOG10_COST_SCALE).alias("unigram_score"),
            )
            return materialise_durable(scores_df, "katz-scores")


def train_katz(
    documents: DataFrame, order: int = 3, max_frequent: int = 1 << 19
) -> KatzModel:
    """Train a Katz backoff model on all n-grams in the ``text`` column of ``documents``, lowercasing ASCII letters.

    Null text is treated as empty, and rows are not deduplicated. If the input has no rows, every token is the unknown
    word and has probability 1. At most ``max_frequent`` words and ``max_frequent`` phrases are broadcast; this limit
    does not affect the model's probabilities.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    broadcast = documents.sparkSession.sparkContext.broadcast
    texts_df = documents.select(sanitised_text())
    layout, unigram_counts_of_counts, num_tokens = _plan_layout(
        texts_df, order, max_frequent
    )
    counts_df = _count_ngrams(texts_df, broadcast(layout))

    by_phrase = counts_df.select(
        "shard", inline(arrays_zip("phrases", "occurrences"))
    ).groupBy("phrases")
    ranks, occurrences, owner_shards = map(
        numbers, by_phrase.agg(F.sum("occurrences"), F.min("shard")).toArrow().columns
    )
    phrases = pd.DataFrame(
        {"count": occurrences, "home": owner_shards}, layout.phrases.index[ranks]
    )
    layout_bc = broadcast(replace(layout, phrases=phrases))

    counts_of_counts = np.zeros((order, _LARGE_COUNT + 1), np.int64)
    counts_of_counts[0] = unigram_counts_of_counts
    for position, total in (
        counts_df.select(posexplode("frequencies")).groupBy("pos").sum("col").collect()
    ):
        counts_of_counts[1:].flat[position] = total
    masses = [compute_good_turing_discounts(row) for row in counts_of_counts]
    leftover_mass = (
        np.arange(MAX_DISCOUNTED_COUNT + 1) * COUNT_SCALE - masses[0]
    ) @ unigram_counts_of_counts[: MAX_DISCOUNTED_COUNT + 1]
    discounts = _Discounts(masses, int(leftover_mass) + RESERVED_MASS)
    weights_df = _compute_backoff_weights(counts_df, layout_bc, discounts, num_tokens)
    return KatzModel(
        counts_df,
        weights_df,
        num_tokens,
        int(unigram_counts_of_counts.sum()),
        layout_bc,
        discounts,
    )


def _compute_counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return a histogram of ``counts`` whose last bucket holds all values of ``_LARGE_COUNT`` or more."""
    return np.bincount(np.minimum(counts, _LARGE_COUNT), minlength=_LARGE_COUNT + 1)


def _plan_layout(
    texts_df: DataFrame, order: int, max_frequent: int
) -> tuple[_ShardLayout, np.ndarray, int]:
    """Return the shard layout (without phrase counts), the unigram counts of counts and the total number of tokens.

    A phrase frequent enough to skew a shard repeats within batches, so only such phrases are aggregated as candidates.
    """
    word_cols = [f"word{position}" for position in range(order - 1)]
    num_shards = 4 * texts_df.rdd.getNumPartitions()

    def partition_suffix_counts(batch):
        words, parts = ngrams.windows(*_hash_tokens(batch["text"]), order - 1), []
        for length in range(1, order):
            suffix_groups = KeyGroups(hash_ngrams(words[:length]))
            counts = suffix_groups.sizes()
            is_candidate = counts >= (1 if length == 1 else _RECURRING)
            parts.append(
                [
                    *_pad_context(
                        [
                            word[suffix_groups.rows[is_candidate]]
                            for word in words[:length]
                        ],
                        order - 1,
                    ),
                    counts[is_candidate],
                ]
            )
            recurring_indices = np.flatnonzero(
                (counts >= _RECURRING)[suffix_groups.of_row]
            )
            words = [word[recurring_indices] for word in words]
        fields = [np.concatenate(field) for field in zip(*parts)]
        return partition_by_shard(
            hash_to_bucket(hash_ngrams(fields[:-1]), num_shards), fields
        )

    def aggregate_suffix_counts(shard_table):
        *words, counts = unpack_records(shard_table["records"], order)
        *words, counts = sum_by_ngram(words, [counts])
        # For rare words, only the number of distinct words with each count (``kinds``) is needed.
        keep_identity = (counts >= _RECURRING) | (words[0] == END)
        lengths = sum(word != NOTHING for word in words)
        return sum_by_ngram(
            [
                lengths,
                *(np.where(keep_identity, word, NOTHING) for word in words),
                counts,
            ],
            [np.ones_like(counts)],
        )

    def collect_most_frequent(df: DataFrame) -> pa.Table:
        return (
            df.orderBy(desc("count"), "length", *word_cols)
            .limit(max_frequent)
            .toArrow()
        )

    with Workspace(texts_df.sparkSession, "katz-words") as workspace:
        schema = ", ".join(
            f"{name} long" for name in ("length", *word_cols, "count", "kinds")
        )
        suffixes_df = workspace.keep(
            map_groups(
                map_batches(texts_df, partition_suffix_counts, DEALT),
                "shard",
                aggregate_suffix_counts,
                schema,
            )
        )
        unigrams_df = suffixes_df.where("length = 1")
        frequent_words = collect_most_frequent(
            unigrams_df.where(~col("word0").isin(NOTHING, END))
        )
        frequent_phrases = collect_most_frequent(
            suffixes_df.where(
                f"length > 1 AND count > {packed.RECORDS_PER_SHARD // 8 + _LARGE_COUNT}"
            )
        )
        by_count = unigrams_df.groupBy(
            least("count", lit(_LARGE_COUNT)), col("word0") == END
        )
        count_buckets = by_count.agg(
            F.sum("kinds"), F.sum(col("kinds") * col("count"))
        ).collect()

    counts_of_counts = np.zeros(_LARGE_COUNT + 1, np.int64)
    num_tokens = 0
    num_texts = 0
    for count, is_end_token, num_distinct, occurrences in count_buckets:
        counts_of_counts[count] += num_distinct
        num_tokens = num_tokens + occurrences
        num_texts = num_texts + occurrences * is_end_token
    word_counts = pd.Series(
        numbers(frequent_words["count"]), numbers(frequent_words["word0"])
    )
    layout = _ShardLayout(
        order, required_shard_count(num_tokens), num_texts, word_counts, pd.DataFrame()
    )
    keys_by_length = iter_suffix_hashes(
        [layout.codes(numbers(frequent_phrases[name])) for name in word_cols]
    )
    keys = np.choose(numbers(frequent_phrases["length"]) - 1, list(keys_by_length))
    return (
        replace(layout, phrases=pd.DataFrame(index=keys)),
        counts_of_counts,
        num_tokens,
    )


def _count_ngrams(texts_df: DataFrame, layout_bc: Broadcast) -> DataFrame:
    """Count the highest-order n-grams in each shard.

    Each shard's row also holds the counts of counts for bigrams and longer n-grams (``frequencies``) and the
    shard-local ``occurrences`` of frequent ``phrases``.
    """
    order = layout_bc.value.order

    def partition_ngram_counts(batch):
        words = ngrams.windows(*layout_bc.value.encode(batch["text"]), order)
        fields = sum_by_ngram(words, [np.ones_like(words[0])])
        return partition_by_shard(layout_bc.value.shard(fields[:order]), fields)

    def aggregate_ngram_counts(shard_table):
        *words, counts = unpack_records(shard_table["records"], order + 1)
        *words, counts = sum_by_ngram(words, [counts])
        counts_of_counts = []
        phrase_ranks = []
        occurrences = []
        for suffix_groups in map(KeyGroups, list(iter_suffix_hashes(words[:-1]))[1:]):
            totals = suffix_groups.sum(counts)
            ranks = layout_bc.value.phrase_ranks(suffix_groups.keys)
            counts_of_counts.extend(_compute_counts_of_counts(totals[ranks < 0]))
            phrase_ranks.extend(ranks[ranks >= 0])
            occurrences.extend(totals[ranks >= 0])
        counts_of_counts.extend(_compute_counts_of_counts(counts))
        return [
            shard_table["shard"][:1],
            pack_records([*words, counts]),
            [counts_of_counts],
            [phrase_ranks],
            [occurrences],
        ]

    schema = f"{DEALT}, frequencies array<long>, phrases array<long>, occurrences array<long>"
    shards_df = map_groups(
        map_batches(texts_df, partition_ngram_counts, DEALT),
        "shard",
        aggregate_ngram_counts,
        schema,
    )
    return ngrams.store_shards(shards_df, "katz-counts")


def _compute_backoff_weights(
    counts_df: DataFrame, layout_bc: Broadcast, discounts: _Discounts, num_tokens: int
) -> DataFrame:
    """Compute the backoff weights for contexts of every length and store them by shard as costs."""
    order = layout_bc.value.order

    def partition_context_sums(batch):
        *words, counts = unpack_records(batch["records"], order + 1)
        parts = []
        for length in range(order, 1, -1):
            suffix_groups = KeyGroups(hash_ngrams(words[: length - 1]))
            lower_order_words = [word[suffix_groups.rows] for word in words[:-1]]
            lower_order_counts = layout_bc.value.corpus_counts(
                lower_order_words, suffix_groups.sum(counts)
            )
            leftover_mass = counts * COUNT_SCALE - discounts.mass(length, counts)
            lower_order_mass = discounts.mass(length - 1, lower_order_counts)[
                suffix_groups.of_row
            ]
            owned = layout_bc.value.at_home(words, numbers(batch["shard"]))
            contexts = _pad_context([word[owned] for word in words[1:]], order - 1)
            parts.append(
                sum_by_ngram(
                    contexts,
                    [counts[owned], leftover_mass[owned], lower_order_mass[owned]],
                )
            )
            words, counts = lower_order_words, lower_order_counts
        fields = [np.concatenate(field) for field in zip(*parts)]
        return partition_by_shard(layout_bc.value.shard(fields[: order - 1]), fields)

    def compute_context_weights(shard_table):
        fields = unpack_records(shard_table["records"], order + 2)
        *contexts, totals, leftover_mass, lower_order_mass = sum_by_ngram(
            fields[: order - 1], fields[order - 1 :]
        )
        lengths = sum(word != NOTHING for word in contexts)
        lower_order_contexts = [
            np.where(position < lengths - 1, word, NOTHING)
            for position, word in enumerate(contexts)
        ]
        lower_order_totals = take_or_default(
            totals,
            pd.Index(hash_ngrams(contexts)).get_indexer(
                hash_ngrams(lower_order_contexts)
            ),
            num_tokens,
        )
        for length in range(2, order):
            lower_order_totals = np.where(
                lengths == length,
                layout_bc.value.corpus_counts(
                    contexts[: length - 1], lower_order_totals
                ),
                lower_order_totals,
            )
        weights = (leftover_mass + RESERVED_MASS) / (
            lower_order_totals * COUNT_SCALE + RESERVED_MASS - lower_order_mass
        )
        return [shard_table["shard"][:1], pack_records([*contexts, cost(weights)])]

    context_sums_df = map_batches(
        counts_df.select("shard", "records"), partition_context_sums, DEALT
    )
    return ngrams.store_shards(
        map_groups(context_sums_df, "shard", compute_context_weights, DEALT),
        "katz-weights",
    )


def _pad_context(context: Sequence[np.ndarray], length: int) -> list[np.ndarray]:
    return [*context, *[np.full_like(context[0], NOTHING)] * (length - len(context))]


def _lookup_suffix_counts(
    layout: _ShardLayout, shard_table: pa.Table, words: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return the training counts of each n-gram's suffixes, from shortest to longest."""
    *stored_words, stored_counts = unpack_records(
        shard_table["records"], layout.order + 1
    )
    is_rare = stored_words[0] < 0
    rare_word_groups = KeyGroups(stored_words[0][stored_words[0] < 0])
    counts = [np.zeros_like(words[0])]
    rare_indices = np.flatnonzero(words[0] < 0)
    counts[0][rare_indices] = take_or_default(
        rare_word_groups.sum(stored_counts[is_rare]),
        rare_word_groups.find(words[0][rare_indices]),
        0,
    )
    _, *intermediate_key_pairs, (stored_keys, query_keys) = zip(
        iter_suffix_hashes(stored_words), iter_suffix_hashes(words)
    )
    for key_pair in intermediate_key_pairs:
        suffix_groups = KeyGroups(np.concatenate(key_pair))
        counts.append(
            suffix_groups.sum(np.pad(stored_counts, (0, len(query_keys))))[
                suffix_groups.of_row[len(stored_counts) :]
            ]
        )
    lower_order_counts = [
        layout.corpus_counts(words[:length], local_counts)
        for length, local_counts in enumerate(counts, 1)
    ]
    return [
        *lower_order_counts,
        take_or_default(
            stored_counts, pd.Index(stored_keys).get_indexer(query_keys), 0
        ),
    ]


def _compute_longest_match_masses(
    discounts: _Discounts,
    counts: Sequence[np.ndarray],
    words: Sequence[np.ndarray],
    indices: np.ndarray,
    length: int,
) -> tuple[np.ndarray, list]:
    """Apply Katz backoff recursively to the tokens at ``indices``.

    Returns the mass of each token's longest seen n-gram and the contexts whose backoff weights must be applied.
    """
    if not length:
        return np.full(len(indices), discounts.unknown), []
    masses = discounts.mass(length, counts[length - 1][indices])
    is_unseen = masses == 0
    masses[is_unseen], backoffs = _compute_longest_match_masses(
        discounts, counts, words, indices[is_unseen], length - 1
    )
    if length > 1:
        backoffs.append(
            [
                indices[is_unseen],
                *_pad_context(
                    [word[indices[is_unseen]] for word in words[1:length]],
                    len(words) - 1,
                ),
            ]
        )
    return masses, backoffs


def _get_next_context_totals(
    counts: Sequence[np.ndarray], codes: np.ndarray, num_tokens: int, num_texts: int
) -> np.ndarray:
    """For each token, return the total of the next token's longest seen context.

    An end token wraps around to the first token of its text. The next token's context ends in the current token, so its
    count is available without another lookup. A text's score is a sum of logs, so dividing each token by the next
    token's total instead of its own does not change the result.
    """
    totals = np.full(len(codes), num_tokens)
    for suffix_counts in counts[:-1]:
        totals = np.where(suffix_counts > 0, suffix_counts, totals)
    return np.where(codes == END, num_texts, totals) * COUNT_SCALE + RESERVED_MASS
