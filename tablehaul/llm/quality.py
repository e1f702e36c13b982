"""Reject documents with unusually high perplexity for their language, using a model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    log2,
    struct,
)

from tablehaul.llm.kneser_ney import KneserNeyModel, compute_held_out_perplexities
from tablehaul.llm.support.skew import salted_left_join
from tablehaul.llm.support.texts import doc_id, sanitised_text
from tablehaul.llm.support.workspace import Workspace, materialise_durable

# Quantiles are computed from a log-scale histogram of all documents, with this many bins per doubling of perplexity.
BINS_PER_DOUBLING = 256

# By default, reject documents whose perplexity exceeds six times the median for their language.
QUANTILE, TOLERANCE = 0.5, 6.0

# Maximum number of trusted ids to broadcast. Above this, the join shuffles the texts.
_MAX_BROADCAST_IDS = 1_500_000


def classify_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    *,
    order: int = 3,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Classify each row by the perplexity of its full ``text`` under a Kneser-Ney model.

    The model is trained on the full text of every document whose ``doc_id`` is in ``trusted_ids``, without sampling.
    Trusted documents, their exact duplicates and most of their near-duplicates are held out from the model that scores
    them. The threshold for each ``lang`` is ``tolerance`` times the ``quantile`` of the perplexities of all its
    documents that contain words, trusted or not. The defaults only reject outliers, so a clean corpus is left intact.
    A tolerance of 1 keeps a fixed fraction instead: a quantile of 0.7 then keeps the best 70% of each language.
    Identical texts count once in the quantile, so that duplicates cannot skew the threshold.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``kept`` for every input row,
    including rows with null or duplicate ids. Null texts and texts without words are rejected. A null language is
    treated as a separate language. Documents with words are kept if they are at or below the threshold, if their
    language has no threshold, or if there is no trusted text. Other columns are ignored.
    """
    _validate_quantile(quantile)
    with Workspace(documents.sparkSession, "quality") as workspace:
        ids = workspace.keep(trusted_ids.select(doc_id()).distinct())
        texts = _texts(documents)
        trusted_texts = texts.join(
            broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids,
            "doc_id",
            "left_semi",
        )
        return _apply_thresholds(
            compute_held_out_perplexities(texts, trusted_texts, order),
            quantile,
            tolerance,
        )


def judge_quality(
    documents: DataFrame,
    model: KneserNeyModel,
    *,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Like ``classify_quality``, but with a pretrained ``model``. Thresholds are computed from ``documents``."""
    _validate_quantile(quantile)
    return _apply_thresholds(model.perplexities(_texts(documents)), quantile, tolerance)


def _validate_quantile(quantile: float) -> None:
    if not 0 < quantile <= 1:
        raise ValueError("the quantile must be above 0 and at most 1")


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(doc_id(), col("lang").cast("string"), sanitised_text())


def _apply_thresholds(
    perplexities: DataFrame, quantile: float, tolerance: float
) -> DataFrame:
    scored = perplexities.withColumn("language", struct("lang"))
    has_words = col("n_tokens") > 1
    quantiles = materialise_durable(
        _compute_language_quantiles(scored.filter(has_words), quantile),
        "perplexity-quantiles",
    )
    with_thresholds = salted_left_join(
        scored, quantiles, "language", "doc_id"
    ).withColumn("threshold", col("quantile") * tolerance)
    is_kept = has_words & coalesce(col("perplexity") <= col("threshold"), lit(True))
    return with_thresholds.select(
        "doc_id", "lang", "n_tokens", "perplexity", "threshold", is_kept.alias("kept")
    )


def _compute_language_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Return the upper edge of the histogram bin containing the quantile for each language."""
    deduplicated = scored.select("language", "n_tokens", "perplexity").distinct()
    bins_by_language = deduplicated.withColumn(
        "bin", ceil(log2("perplexity") * BINS_PER_DOUBLING)
    ).groupBy("language")
    quantile_bin = expr(
        f"percentile_disc({float(quantile)}) WITHIN GROUP (ORDER BY bin)"
    )
    return bins_by_language.agg(
        F.pow(2.0, quantile_bin / BINS_PER_DOUBLING).alias("quantile")
    )
