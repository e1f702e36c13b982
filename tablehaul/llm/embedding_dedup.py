"""Find near-duplicate embeddings using an inverted file index with product quantisation (IVF-PQ)."""

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tablehaul.llm.quantiser import CODEBOOK_SIZE, ProductQuantiser, fit_quantiser
from tablehaul.llm.support.arrays import (
    to_binary_array,
    flat_bytes,
    to_list_array,
    numbers,
    whole,
)
from tablehaul.llm.support.components import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    summarise_links,
)
from tablehaul.llm.support.skew import with_key_aggregates
from tablehaul.llm.support.tasks import map_batches, map_cogroups
from tablehaul.llm.support.workspace import Workspace, materialise_durable

# Approximate tile size: how many members of an inverted list a task compares with how many query vectors.
TILE_MEMBERS = 1024
TILE_QUERIES = 2048

_SAMPLES_PER_LIST = 32

# Tolerance for rounding error, since distances are estimated in float32.
_SLACK = 1e-3


def deduplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.98,
    max_sample: int = 1 << 18,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``threshold``, keeping one per connected component.

    The quantiser is fitted on at most ``max_sample`` vectors. The number of inverted lists is about the square root of
    the distinct vector count, capped at one per 32 samples. Every vector is indexed and probes enough lists to reach
    ``recall`` for pairs exactly at the threshold; recall is higher for closer pairs. No pairs are missed within probed
    lists, because the search radius is widened by each code's quantisation error. Every link is verified in float64.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest ID in its component) and ``kept``.
    Identical vectors are searched once and are always linked. Vectors that are null, empty or zero, or contain null or
    non-finite values, are never linked, nor are vectors of different lengths. Rows with a null ID are dropped, and
    duplicate IDs are reduced to their greatest valid vector. Other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall <= 1):
        raise ValueError(
            "the threshold must lie between 0 and 1, and the recall above 0 and at most at 1"
        )
    with Workspace(embeddings.sparkSession, "embeddings") as workspace:
        vector = col("embedding")
        is_finite = forall(
            vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
        )
        valid_vector = when(
            is_finite & exists(vector, lambda value: value != 0), vector
        )
        grouped_by_id = embeddings.filter(col("vec_id").isNotNull()).groupBy(
            col("vec_id").cast("long").alias("id")
        )
        id_if_invalid = when(vector.isNull(), col("id"))
        content_hash = struct(
            *(
                xxhash64(lit(seed), vector, id_if_invalid).alias(f"hash{seed}")
                for seed in (1, 2)
            )
        )
        vectors_df = workspace.keep(
            grouped_by_id.agg(F.max(valid_vector).alias("embedding")).withColumn(
                "content", content_hash
            )
        )
        members_df = workspace.keep(
            with_key_aggregates(
                vectors_df, "content", "id", node=(F.min, "id"), copies=(F.sum, lit(1))
            )
        )

        representatives_df = members_df.filter(
            "id = node AND embedding IS NOT NULL"
        ).select("id", "copies", "embedding")
        links_df = workspace.keep(
            _find_similar_pairs(
                workspace, representatives_df, threshold, recall, max_sample
            )
        )
        components_df = assign_components(
            workspace, members_df.select("id", "node", "copies"), links_df
        )
        is_kept = col("id") == col("component_id")
        output_cols = [
            col("id").alias("vec_id"),
            "n_links",
            "component_id",
            is_kept.alias("kept"),
        ]
        return materialise_durable(components_df.select(*output_cols), "near-vectors")


def _find_similar_pairs(
    workspace: Workspace,
    vectors_df: DataFrame,
    threshold: float,
    recall: float,
    max_sample: int,
) -> DataFrame:
    """Return the links between distinct vectors as ``LINK_SUMMARY_SCHEMA`` rows."""
    num_vectors, dimensions = vectors_df.agg(
        count("*"), F.max(size("embedding"))
    ).first()
    if not num_vectors:
        return vectors_df.selectExpr("id AS node", "id AS reaches", "copies AS n_links")
    num_lists = max(
        1,
        min(math.isqrt(num_vectors), min(num_vectors, max_sample) // _SAMPLES_PER_LIST),
    )
    sample_size = min(max_sample, _SAMPLES_PER_LIST * max(num_lists, CODEBOOK_SIZE))
    # Pre-filter to reduce the number of rows that the limit collects into a single partition.
    sample_key = xxhash64("id") / 2.0**64 + 0.5
    sample = (
        vectors_df.filter(
            sample_key <= 2 * sample_size / num_vectors + 64 / num_vectors
        )
        .orderBy(sample_key, "id")
        .limit(sample_size)
        .toArrow()
    )
    quantiser = fit_quantiser(
        _l2_normalize(_to_scaled_matrix(sample["embedding"], dimensions)),
        num_lists,
        threshold,
        recall,
    )
    broadcast_quantiser = vectors_df.sparkSession.sparkContext.broadcast(quantiser)
    index_df = workspace.keep(
        _build_index(vectors_df, broadcast_quantiser).withColumn(
            "home", col("probes")[0]
        )
    )

    queries_df = index_df.select(
        "id", "copies", "embedding", "home", explode("probes").alias("list")
    )
    tile_counts_df = queries_df.groupBy("list").agg(
        ceil(count_if(col("home") == col("list")) / TILE_MEMBERS).alias("rows"),
        ceil(count("*") / TILE_QUERIES).alias("columns"),
    )
    # Safe to broadcast: there is one row per inverted list, and the sample size bounds the number of lists.
    tile_counts_df = broadcast(workspace.keep(tile_counts_df.filter("rows > 0")))
    members_df = index_df.withColumn("list", col("home")).join(tile_counts_df, "list")
    members_df = members_df.withColumn("row", _assign_salt("rows")).withColumn(
        "column", _explode_salts("columns")
    )
    queries_df = (
        queries_df.join(tile_counts_df, "list")
        .withColumn("row", _explode_salts("rows"))
        .withColumn("column", _assign_salt("columns"))
    )

    def search_tile(members, queries):
        return _find_tile_links(broadcast_quantiser.value, members, queries, threshold)

    return map_cogroups(
        members_df,
        queries_df,
        ["list", "row", "column"],
        search_tile,
        LINK_SUMMARY_SCHEMA,
    )


def _assign_salt(num_salts_col: str) -> Column:
    return pmod(xxhash64("id"), num_salts_col)


def _explode_salts(num_salts_col: str) -> Column:
    return explode(sequence(lit(0), col(num_salts_col) - 1))


def _build_index(vectors_df: DataFrame, quantiser: Broadcast) -> DataFrame:
    """Add each vector's lists to probe (``probes``), PQ ``codes`` and quantisation ``error``."""
    num_lists, dimensions = quantiser.value.centres.shape

    def encode_vectors(batch):
        probes, codes, errors = quantiser.value.encode(
            _l2_normalize(_to_scaled_matrix(batch["embedding"], dimensions))
        )
        row_offsets = np.arange(len(batch) + 1)
        probes = to_list_array(
            probes.astype(np.int32).ravel(), row_offsets * probes.shape[1]
        )
        return [
            *batch.columns,
            probes,
            to_binary_array(codes.ravel(), row_offsets * codes.shape[1]),
            errors,
        ]

    schema = (
        f"{vectors_df.schema.toDDL()}, probes array<int>, codes binary, error float"
    )
    # Limit the batch size so that its vector-to-centroid distance matrix stays within about 16 MB.
    return map_batches(
        vectors_df,
        encode_vectors,
        schema,
        (16 << 20) * dimensions // max(num_lists, 2 * dimensions),
    )


def _to_scaled_matrix(
    column: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix, scaling each row by a power of two so squares cannot overflow."""
    column = whole(column)
    matrix = np.zeros((len(column), dimensions))
    matrix[np.arange(dimensions) < numbers(column.value_lengths())[:, None]] = numbers(
        column.flatten()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _find_tile_links(
    quantiser: ProductQuantiser, members: pa.Table, queries: pa.Table, threshold: float
) -> list[np.ndarray]:
    """Estimate a tile's pairwise distances from PQ codes, then verify candidate pairs by exact cosine similarity."""
    if not len(members) or not len(queries):
        return [np.zeros(0, np.int64)] * 3
    dimensions = quantiser.centres.shape[1]
    codes = flat_bytes(members["codes"])[0].reshape(len(members), -1)
    query_matrix = _to_scaled_matrix(queries["embedding"], dimensions)
    approx_sq_distances = quantiser.squared_distances(
        members["list"][0].as_py(), codes, _l2_normalize(query_matrix)
    )
    search_radius = math.sqrt(2 - 2 * threshold) + numbers(members["error"])
    is_candidate = approx_sq_distances <= (search_radius**2 + _SLACK)[:, None]

    member_indices = np.flatnonzero(is_candidate.any(axis=1))
    query_indices = np.flatnonzero(is_candidate.any(axis=0))
    members, queries, is_linked = (
        members.take(member_indices),
        queries.take(query_indices),
        is_candidate[np.ix_(member_indices, query_indices)],
    )
    left = _to_scaled_matrix(members["embedding"], dimensions)
    right = query_matrix[query_indices]
    is_linked &= (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
        >= threshold
    )
    is_linked &= np.equal.outer(
        *(
            numbers(whole(table["embedding"]).value_lengths())
            for table in (members, queries)
        )
    )

    # Deduplicate pairs found in both directions by keeping the one whose query has the smaller ID.
    member_ids = numbers(members["id"])
    query_ids = numbers(queries["id"])
    is_mutual = np.zeros_like(is_linked)
    for probed_lists in (
        numbers(whole(members["probes"]).flatten())
        .reshape(len(members), quantiser.probes)
        .T
    ):
        is_mutual |= np.equal.outer(probed_lists, numbers(queries["home"]))
    is_linked &= ~is_mutual | np.greater.outer(member_ids, query_ids)
    return summarise_links(
        is_linked,
        member_ids,
        numbers(members["copies"]),
        query_ids,
        numbers(queries["copies"]),
    )
