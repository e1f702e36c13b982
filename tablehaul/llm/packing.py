"""Tokenize documents and pack them into training sequences of several context sizes."""

from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from tablehaul.llm.packing_plan import PackingPlan
from tablehaul.llm.plain_words import supports_plain_words, plain_pieces
from tablehaul.llm.support.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flat_bytes,
    numbers,
    owners,
    expand_ranges,
)
from tablehaul.llm.support.skew import with_running_sums
from tablehaul.llm.support.tasks import map_batches, get_worker_cached
from tablehaul.llm.support.texts import doc_id, split_words, sanitised_text
from tablehaul.llm.support.token_cache import TokenCache
from tablehaul.llm.support.workspace import materialise_durable

TIERS = (512, 1024, 2048, 4096)

_WORDS_PER_CALL = 256

# Keep batches small to leave worker memory for the token cache.
_BATCH_BYTES = 2 << 20

# Maximum number of consecutive documents from one task in a block, which limits a block's ranks to a few megabytes.
# Must be a power of two so that every task's first row number is aligned to a block boundary.
_BLOCK_ROWS = 1 << 16

# A tokenizer ignores whitespace if it produces the same ids for this text as for its individual words.
_SPACING_PROBE = " It's  a test,\tof 12 spaced\r\nwords.\n\n( Ünï\x0bcode\x0c) "


class _Encoder:
    """Wrap a ``tokenizers`` tokenizer to return arrays, caching tokens per word if it ignores whitespace."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        ignores_whitespace = np.array_equal(
            self._words(_SPACING_PROBE.split())[0], self._texts([_SPACING_PROBE])[0]
        )
        tokenize = (
            self._mostly_plain_words
            if supports_plain_words(tokenizer_json)
            else self._words
        )
        self._cache = TokenCache(tokenize) if ignores_whitespace else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._cache.encode(split_words(texts))
            if self._cache
            else self._texts(texts.to_pylist())
        )

    def _texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_bounds(
            [len(text_ids) for text_ids in ids]
        )

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts[start : start + len(chunk)] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(chunk)
            )
        return np.array(ids, np.int32), counts

    def _mostly_plain_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokenize_piece = self._tokenizer.model.tokenize
        ids = []
        bounds = [0]
        fallback_indices = []
        for index, pieces in enumerate(map(plain_pieces, words)):
            if pieces:
                ids += [
                    token.id
                    for piece in pieces
                    if piece
                    for token in tokenize_piece(piece)
                ]
            else:
                fallback_indices.append(index)
            bounds.append(len(ids))
        starts = np.array(bounds)[:-1]
        counts = np.diff(bounds)
        fallback_ids, counts[fallback_indices] = self._words(
            [words[index] for index in fallback_indices]
        )
        starts[fallback_indices] = (
            len(ids) + lengths_to_bounds(counts[fallback_indices])[:-1]
        )
        return (
            np.concatenate([np.array(ids, np.int32), fallback_ids])[
                expand_ranges(starts, counts)
            ],
            counts,
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = 1 << 18,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the ids into sequences with the context sizes in ``tiers``.

    Each document is first split into as many full windows of the longest tier as possible. The remainder is assigned
    to the shortest tier that fits it. Each tier uses best-fit bin packing, and its gaps are filled with unsplit
    documents from shorter tiers. Documents from the shortest tiers are split only to fill the remaining gaps, so at
    most one sequence needs padding. Each step holds ``step_tokens`` tokens from one tier, in sequences of similar
    attention cost; shuffle the steps for training. ``tokenizer_path`` is a ``tokenizers`` JSON file, which only needs
    to exist on the driver.

    Returns one row per piece: ``doc_id``, ``start`` (token offset within the document), ``length``, ``token_ids``
    (little-endian uint32), ``doc_tokens``, ``sequence_id``, ``offset`` (contiguous from 0), ``tier`` and ``step``.
    Null text is treated as empty and produces only the end id. Every row is packed, including rows with null or
    duplicate ids. Ties in length are broken by a hash of the id. Other columns are ignored.

    Only lengths and ranks are shuffled. The token ids stay in a bucketed scratch table, which is briefly registered
    in the session's current database.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or step_tokens < tiers[-1]:
        raise ValueError("tiers must be positive, and a step must hold the longest")
    spark = documents.sparkSession
    window_size = tiers[-1]
    num_buckets = _get_bucket_count(spark)
    tokens, storage_dtype = _tokenize(documents, tokenizer_path, end_id, num_buckets)
    tokens = tokens.withColumns(
        {
            "rest": col("doc_tokens") % window_size,
            "wholes": expr(f"doc_tokens div {window_size}"),
        }
    )

    histogram, full_windows_by_remainder = np.zeros((2, window_size), np.int64)
    for remainder, count, full_windows in (
        tokens.groupBy("rest").agg(F.count("*"), F.sum("wholes")).collect()
    ):
        histogram[remainder], full_windows_by_remainder[remainder] = (
            count * (remainder > 0),
            full_windows,
        )
    full_window_bounds = lengths_to_bounds(full_windows_by_remainder)
    plan = spark.sparkContext.broadcast(
        PackingPlan(histogram, full_window_bounds[-1], tiers, step_tokens)
    )

    def split_into_pieces(batch):
        remainders = numbers(batch["rest"])
        full_windows = numbers(batch["wholes"])
        rows = owners(lengths_to_bounds(full_windows))
        window_indices = expand_ranges(np.zeros_like(full_windows), full_windows)
        sequence_ids = (
            full_window_bounds[remainders] + numbers(batch["earlier_wholes"])
        )[rows] + window_indices
        full_pieces = (
            rows,
            window_indices * window_size,
            np.full_like(rows, window_size),
            sequence_ids,
            np.zeros_like(rows),
        )

        rows = np.flatnonzero(remainders)
        items, starts, *placement = plan.value.place(
            remainders[rows], numbers(batch["rank"])[rows]
        )
        remainder_pieces = (
            rows[items],
            full_windows[rows[items]] * window_size + starts,
            *placement,
        )

        rows, starts, lengths, sequence_ids, offsets = map(
            np.concatenate, zip(full_pieces, remainder_pieces)
        )
        doc_tokens = numbers(batch["doc_tokens"])
        ids = flat_bytes(batch["ids"])[0].view(storage_dtype)[
            expand_ranges(lengths_to_bounds(doc_tokens)[rows] + starts, lengths)
        ]
        token_ids = to_binary_array(ids.astype("<u4"), lengths_to_bounds(lengths))
        columns = [
            batch["doc_id"].take(rows),
            starts,
            lengths,
            token_ids,
            doc_tokens[rows],
            sequence_ids,
            offsets,
        ]
        return [*columns, *plan.value.tiers_and_steps(sequence_ids)]

    schema = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    return map_batches(
        _with_ranks(tokens, num_buckets),
        split_into_pieces,
        f"{schema}, tier int, step long",
        _BATCH_BYTES,
    )


def _get_bucket_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        shuffle_partitions,
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def _with_ranks(tokens: DataFrame, num_buckets: int) -> DataFrame:
    """Add each row's ``rank`` within its ``rest`` group, and ``earlier_wholes``, the sum of the preceding ``wholes``.

    Spark only uses bucketing when the join key is exactly the bucket column, so ranks are joined back as one array
    per block.
    """
    weights = {"rank": lit(1), "earlier_wholes": col("wholes")}
    ranked = with_running_sums(tokens.drop("ids"), ["rest"], ["doc_id", "row"], weights)
    ranks_by_row = sort_array(collect_list(struct("row", *weights))).alias("ranks")
    blocks = ranked.repartition(num_buckets, "block").groupBy("block").agg(ranks_by_row)
    row_ranks = col("ranks")[(col("row") % _BLOCK_ROWS).cast("int")]
    # A shuffle hash join streams the token ids, whereas a sort-merge join would buffer them for sorting.
    joined = tokens.join(blocks.hint("shuffle_hash"), "block")
    return joined.withColumns({name: row_ranks[name] for name in weights}).drop(
        "ranks", "block", "row"
    )


def _tokenize(
    documents: DataFrame, tokenizer_path: str, end_id: int, num_buckets: int
) -> tuple[DataFrame, np.dtype]:
    """Materialise each row's ``ids`` in the smallest dtype that fits the vocabulary, and return the table and dtype.

    The table is bucketed by ``block``. Within a block, ``row`` is consecutive, starting at a multiple of the block size.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    storage_dtype = np.min_scalar_type(
        max(end_id, *Tokenizer.from_str(tokenizer_json.value).get_vocab().values())
    )

    def tokenize_texts(batch):
        ids, bounds = get_worker_cached(lambda: _Encoder(tokenizer_json.value)).encode(
            batch["text"]
        )
        ids = np.insert(ids.astype(storage_dtype), bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        return [batch["doc_id"], np.diff(bounds), to_binary_array(ids, bounds)]

    texts = documents.select(doc_id(), sanitised_text())
    tokens = map_batches(
        texts, tokenize_texts, "doc_id long, doc_tokens long, ids binary", _BATCH_BYTES
    )
    tokens = tokens.withColumn("row", monotonically_increasing_id())
    tokens = tokens.withColumn("block", expr(f"row div {_BLOCK_ROWS}"))
    return (
        materialise_durable(tokens, "token-ids", bucket_by=(num_buckets, "block")),
        storage_dtype,
    )
