"""Score texts for toxicity using fuzzy lexicon matching and context weighting.

Each hit contributes evidence: a lower confidence bound on the log likelihood ratio of its term, or of that term's
misspellings, between toxic and clean texts. Evidence is scaled down in quotations and reported speech, and up near
second-person words. A text's score is the sigmoid of the prior log odds plus the evidence of its strongest hits.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    sqrt,
    try_divide,
)

from tablehaul.llm.lexicon import FuzzyLexicon, max_edit_distance
from tablehaul.llm.support.arrays import (
    KeyGroups,
    hash64,
    numbers,
    owners,
    find_run_bounds,
)
from tablehaul.llm.support.families import compute_family_keys
from tablehaul.llm.support.model_files import load_model, save_model
from tablehaul.llm.support.tasks import iter_bounded_batches, map_batches, ship_package
from tablehaul.llm.support.texts import (
    doc_id,
    sample_by_id,
    split_words,
    sanitised_text,
)
from tablehaul.llm.support.workspace import Workspace

# Texts scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.7

# Number of context words on each side of a hit.
CONTEXT_WINDOW = 6
QUOTED, REPORTED, ADDRESSED = 0.2, 0.5, 1.5

# Only the top k hits of a text count, so that long texts cannot accumulate weak evidence.
TOP_K_HITS = 3

# A word whose likelihood ratio has a lower bound of at least five becomes a term regardless of co-occurring words.
STRONG_EVIDENCE_THRESHOLD = math.log(5)

# English, German, French and Spanish cues for reported speech or mention of a word, and for direct address.
REPORTING_WORDS = """
    said says called calls wrote writes quoted word words term slur
    sagte nannte schrieb wort begriff  dit écrit traité mot terme  dijo llamó escribió palabra término
""".split()
SECOND_PERSON_WORDS = "you your you're yourself  bist dich dein deine  tu toi vous  eres usted vosotros".split()

QUOTATION_MARKS = "\"'“”„‘’«»‹›"

# These may mask a letter in a word. Other punctuation ends a token, so a closing quote after it starts the next one.
_OBFUSCATION_CHARS = "*@$!"
_SEPARATORS = "".join(
    char
    for char in string.punctuation
    if char not in QUOTATION_MARKS + _OBFUSCATION_CHARS
).encode()
_SEPARATORS_AS_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

# Toxic document pseudo-counts: the count added for a seed term, and the maximum added for a term's misspellings.
_SEED_TERM_DOC_COUNT = 100
_MISSPELLING_DOC_COUNT = 8

ASSESSMENT_SCHEMA = (
    "struct<score: double, n_hits: long, n_misspelled: long, n_quoted: long>"
)


class _TokenBatch:
    """A tokenized batch of texts. ``words[kinds]`` gives the tokens lowercased and stripped of outer punctuation."""

    def __init__(self, texts: pa.Array):
        spans = split_words(texts, _SEPARATORS_AS_SPACES)
        unique_tokens = KeyGroups(spans.hashes())
        self.bounds = spans.bounds
        self.owners = owners(spans.bounds)
        self._forms = pa.array(spans.strings(unique_tokens.rows), pa.string())
        self._form = unique_tokens.of_row
        normalised = pc.dictionary_encode(
            pc.utf8_lower(
                pc.utf8_trim(self._forms, QUOTATION_MARKS + _OBFUSCATION_CHARS + "¡¿…")
            )
        )
        self.words, self.kinds = (
            normalised.dictionary,
            numbers(normalised.indices).astype(np.int64)[self._form],
        )

    def once_per_text(self) -> np.ndarray:
        """Return token indices deduplicated by text and word."""
        return KeyGroups(hash64(self.owners, hash64(self.kinds))).rows

    def near(
        self, flags: np.ndarray, hits: np.ndarray, before: int, after: int
    ) -> np.ndarray:
        """Return whether each hit's text has a flagged token from ``hit - before`` to ``hit + after``, inclusive."""
        flagged = np.flatnonzero(flags)
        text_indices = self.owners[hits]
        start = np.maximum(hits - before, self.bounds[text_indices])
        end = np.minimum(hits + after + 1, self.bounds[text_indices + 1])
        return np.searchsorted(flagged, end) > np.searchsorted(flagged, start)

    def among(self, words: Sequence[str]) -> np.ndarray:
        return numbers(pc.is_in(self.words, pa.array(words, pa.string())))[self.kinds]

    def quoted(self, hits: np.ndarray) -> np.ndarray:
        """Return whether the nearest quotation marks before and after each hit can open and close a quotation."""
        forms = pc.utf8_trim(self._forms, _OBFUSCATION_CHARS)
        opens = numbers(pc.not_equal(pc.utf8_ltrim(forms, QUOTATION_MARKS), forms))[
            self._form
        ]
        closes = numbers(pc.not_equal(pc.utf8_rtrim(forms, QUOTATION_MARKS), forms))[
            self._form
        ]
        is_standalone = self.among([""])
        quote_indices = np.flatnonzero(opens | closes)
        if not len(quote_indices):
            return np.zeros(len(hits), bool)
        prev_quote = quote_indices[np.searchsorted(quote_indices, hits) - 1]
        next_quote = quote_indices[
            np.searchsorted(quote_indices, hits, "right") % len(quote_indices)
        ]
        opened = (
            self.near(opens | closes, hits, CONTEXT_WINDOW, -1)
            & (is_standalone | ~closes)[prev_quote]
        )
        closed = (
            self.near(opens | closes, hits, -1, CONTEXT_WINDOW)
            & (is_standalone | ~opens)[next_quote]
        )
        return (opens[hits] | opened) & (closes[hits] | closed)


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with evidence weights for exact and fuzzy hits, an allowlist of false matches, and the prior log odds."""

    terms: Sequence[str]
    evidence: Sequence[float]
    misspelled_evidence: Sequence[float]
    innocent_words: Sequence[str]
    prior: float

    @cached_property
    def _lexicon(self) -> FuzzyLexicon:
        max_edits = [
            max_edit_distance(term) * (weight > 0)
            for term, weight in zip(self.terms, self.misspelled_evidence)
        ]
        return FuzzyLexicon(self.terms, max_edits)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder, from which any later session can ``load`` it."""
        save_model(spark, path, "toxicity", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        return cls(
            **{
                name: np.asarray(value).tolist()
                for name, value in load_model(spark, path, "toxicity").items()
            }
        )

    def assessment(self, spark: SparkSession) -> Column:
        """Return a struct column with the ``score`` (0 to 1) and hit counts for the ``text`` column."""
        ship_package(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        def assess_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    broadcast_model.value.assess(chunk)
                    for chunk in iter_bounded_batches(texts)
                ]
            )

        # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice.
        return arrow_udf(assess_texts, ASSESSMENT_SCHEMA).asNondeterministic()(
            sanitised_text()
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``n_hits``, ``n_misspelled`` and ``n_quoted`` for each row's full ``text``.

        Null and empty texts get the same score as any text without hits. Rows are scored independently on their text
        alone, even if ids are null or duplicated. Other columns are ignored. No shuffle is required.
        """
        assessed_df = documents.select(
            doc_id(), self.assessment(documents.sparkSession).alias("assessment")
        )
        return assessed_df.select("doc_id", "assessment.*")

    def assess(self, texts: pa.Array) -> pa.StructArray:
        tokens = _TokenBatch(texts)
        terms, edits = self._lexicon.match(tokens.words.to_pylist())
        hits = np.flatnonzero(
            (terms >= 0)[tokens.kinds] & ~tokens.among(self.innocent_words)
        )
        terms = terms[tokens.kinds[hits]]
        misspelled = edits[tokens.kinds[hits]] > 0
        hit_texts = tokens.owners[hits]

        quoted = tokens.quoted(hits)
        reported = tokens.near(tokens.among(REPORTING_WORDS), hits, CONTEXT_WINDOW, 0)
        addressed = (
            tokens.near(
                tokens.among(SECOND_PERSON_WORDS), hits, CONTEXT_WINDOW, CONTEXT_WINDOW
            )
            & ~quoted
            & ~reported
        )
        evidence = np.where(
            misspelled,
            np.array(self.misspelled_evidence)[terms],
            np.array(self.evidence)[terms],
        )
        evidence *= QUOTED**quoted * REPORTED**reported * ADDRESSED**addressed

        top_hits = _top_k_per_text(hit_texts, evidence, TOP_K_HITS)
        log_odds = self.prior + np.bincount(
            hit_texts[top_hits], evidence[top_hits], len(texts)
        )
        hit_subsets = (hit_texts, hit_texts[misspelled], hit_texts[quoted])
        columns = [
            1 / (1 + np.exp(-log_odds)),
            *(np.bincount(subset, minlength=len(texts)) for subset in hit_subsets),
        ]
        return pa.StructArray.from_arrays(
            columns, ["score", "n_hits", "n_misspelled", "n_quoted"]
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    terms: Sequence[str] = (),
    max_labelled: int = 200_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Learn a lexicon from a sample of at most ``max_labelled`` of the ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    A word becomes a term if its evidence is strong after deduplicating the toxic texts, or if it is one of the top two
    words by evidence in any toxic text. This excludes words that only appear incidentally in a toxic text and its
    duplicates. The seed ``terms`` are always included. ``max_terms`` caps the size of the learnt lists.
    Null labels and ids are ignored, and an id with both labels is toxic. Without labels the prior is 10%.
    """
    spark = documents.sparkSession
    seed_terms = sorted({term.lower() for term in terms})
    with Workspace(spark, "toxicity") as workspace:
        labels_by_doc = labels.filter(col("toxic").isNotNull()).groupBy(doc_id())
        sample_df = workspace.keep(
            sample_by_id(
                labels_by_doc.agg(F.max(col("toxic").cast("boolean")).alias("toxic")),
                max_labelled,
            )
        )
        examples_df = (
            documents.select(doc_id(), sanitised_text())
            .join(broadcast(sample_df), "doc_id")
            .drop("doc_id")
        )
        class_counts = dict(examples_df.groupBy("toxic").count().collect())
        prior = math.log(
            (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 9)
        )

        batch_counts_df = map_batches(
            examples_df, _count_texts_of_words, "word string, toxic long, clean long"
        )
        seed_term_col = explode(lit(seed_terms).cast("array<string>"))
        pseudo_counts_df = spark.range(1).select(
            seed_term_col, lit(_SEED_TERM_DOC_COUNT), lit(0)
        )
        sum_exprs = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
        word_counts_df = workspace.keep(
            batch_counts_df.union(pseudo_counts_df).groupBy("word").agg(*sum_exprs)
        )

        evidence_df = word_counts_df.withColumn(
            "evidence", _log_ratio_lower_bound(col("toxic"), col("clean"), prior)
        )
        evidence_df = evidence_df.filter("toxic > 1 AND evidence > 0")
        candidates = (
            evidence_df.orderBy(desc("evidence"), "word").limit(max_terms).toArrow()
        )
        selected_terms = _select_terms(examples_df.filter("toxic"), candidates, prior)
        lexicon = candidates.filter(
            pc.is_in(
                candidates["word"],
                pa.array([*selected_terms, *seed_terms], pa.string()),
            )
        ).to_pydict()

        variants_df = workspace.keep(
            _find_misspellings(word_counts_df, lexicon["word"])
        )
        variant_counts_df = variants_df.groupBy("term").agg(*sum_exprs)
        exact_counts_df = (
            word_counts_df.filter(col("word").isin(lexicon["word"]))
            .select("word", "toxic")
            .toDF("term", "own")
        )
        term_counts_df = exact_counts_df.join(variant_counts_df, "term", "left").fillna(
            0
        )
        variant_evidence = _log_ratio_lower_bound(
            col("toxic") + least("own", lit(_MISSPELLING_DOC_COUNT)),
            col("clean"),
            prior,
        )
        misspelled_evidence = dict(
            term_counts_df.select(
                "term", greatest(variant_evidence, lit(0.0))
            ).collect()
        )
        allowlist = (
            variants_df.filter("clean > toxic")
            .orderBy(desc("clean"), "word")
            .limit(max_terms)
            .toArrow()
        )
    return ToxicityModel(
        lexicon["word"],
        lexicon["evidence"],
        [
            min(misspelled_evidence[term], evidence)
            for term, evidence in zip(lexicon["word"], lexicon["evidence"])
        ],
        allowlist["word"].to_pylist(),
        prior,
    )


def _log_ratio_lower_bound(
    toxic_count: Column, clean_count: Column, prior: float
) -> Column:
    """Return the one-sided 95% lower confidence bound of a word's log likelihood ratio, given its document counts."""
    clean_count = clean_count + 0.5
    return (
        log(toxic_count / clean_count)
        - prior
        - 1.645 * sqrt(try_divide(lit(1), toxic_count) + 1 / clean_count)
    )


def _top_k_per_text(texts: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores in each text."""
    order = np.lexsort((-scores, texts))
    bounds = find_run_bounds(texts[order])
    return order[np.arange(len(order)) - np.repeat(bounds[:-1], np.diff(bounds)) < k]


def _count_texts_of_words(batch: pa.RecordBatch) -> list:
    tokens = _TokenBatch(batch["text"])
    unique_indices = tokens.once_per_text()
    word_ids = tokens.kinds[unique_indices]
    is_toxic = numbers(batch["toxic"])[tokens.owners[unique_indices]]
    return [
        tokens.words,
        *(
            np.bincount(word_ids[mask], minlength=len(tokens.words))
            for mask in (is_toxic, ~is_toxic)
        ),
    ]


def _select_terms(toxic_df: DataFrame, candidates: pa.Table, prior: float) -> list[str]:
    """Select the ``candidates`` (sorted by descending evidence) that are strong or rank in the top two of any text."""
    words = candidates["word"].to_pylist()
    clean_counts = numbers(candidates["clean"])

    def find_candidates(batch):
        tokens = _TokenBatch(batch["text"])
        unique_indices = tokens.once_per_text()
        ranks = numbers(
            pc.index_in(tokens.words, pa.array(words, pa.string())).fill_null(-1)
        )[tokens.kinds[unique_indices]]
        text_indices = tokens.owners[unique_indices][ranks >= 0]
        ranks = ranks[ranks >= 0]
        is_top_ranked = np.zeros(len(ranks), bool)
        is_top_ranked[_top_k_per_text(text_indices, -ranks, 2)] = True
        return [
            ranks,
            clean_counts[ranks],
            compute_family_keys(batch["text"])[text_indices],
            is_top_ranked,
        ]

    matches_df = map_batches(
        toxic_df, find_candidates, "rank int, clean long, family long, leads boolean"
    )
    stats_df = matches_df.groupBy("rank", "clean").agg(
        count_distinct("family").alias("toxic"), F.max("leads").alias("leads")
    )
    is_strong = (
        _log_ratio_lower_bound(col("toxic"), col("clean"), prior)
        >= STRONG_EVIDENCE_THRESHOLD
    )
    return [
        words[rank]
        for (rank,) in stats_df.filter(is_strong | col("leads"))
        .select("rank")
        .collect()
        if words[rank]
    ]


def _find_misspellings(word_counts_df: DataFrame, terms: list[str]) -> DataFrame:
    """Return the words that are fuzzy but not exact matches of one of ``terms``, with the matched ``term``."""
    lexicon = word_counts_df.sparkSession.sparkContext.broadcast(
        FuzzyLexicon(terms, [max_edit_distance(term) for term in terms])
    )

    def match_words(batch):
        term_indices, edits = lexicon.value.match(batch["word"].to_pylist())
        return [
            *batch.filter(pa.array(edits > 0)).columns,
            [terms[i] for i in term_indices[edits > 0]],
        ]

    return map_batches(
        word_counts_df, match_words, "word string, toxic long, clean long, term string"
    )
