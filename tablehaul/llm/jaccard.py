"""Exact Jaccard similarity join on word shingle sets, using a grouped prefix join (Bouros et al., 2012).

Identical sets are deduplicated. Sets with the same size and prefix form a group, which is filtered as a unit. Groups
that are likely to be similar share a block of bounded size, and Spark joins the blocks on their prefix shingles. Each
task takes two blocks, filters their group pairs, expands the surviving pairs to members and verifies them. It emits one
row per linked document, never one per pair.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    length,
    lit,
    pmod,
    sha2,
    size,
    struct,
    when,
    xxhash64,
)

from tablehaul.llm.shingles import build_ordered_shingle_sets, required_overlap
from tablehaul.llm.support.arrays import flat_bytes, numbers, expand_ranges
from tablehaul.llm.support.components import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    connected_components,
    summarise_links,
)
from tablehaul.llm.support.skew import salted_left_join, with_key_aggregates
from tablehaul.llm.support.tasks import map_batches
from tablehaul.llm.support.workspace import Workspace, materialise_durable

# Target block size. A block holds about BLOCK_SETS sets, or fewer if the sets are large.
BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 17

# Blocks that share a prefix shingle are paired exhaustively up to this count. Above it, the shingle is a hot key.
CROWDED_BLOCKS = 32

_SHINGLES_PER_PRODUCT = 4096


def jaccard_join(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are delimited by spaces and U+0009 to U+000D, and A to Z are lowercased. A text shorter than ``width`` words
    is a single shingle. A null text or one with no words has an empty set and is never linked. Returns ``n_shingles``
    and ``component_id``, the smallest id in the connected component, for each ``doc_id``. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns are ignored.

    When many blocks share a prefix shingle, as in a large cluster of near duplicates, each is first compared with one
    hub block, and then only with the blocks it is not yet connected to. The components are still exact. With
    ``count_links``, every candidate is verified instead and the result includes the linked document count, ``n_links``.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    with Workspace(documents.sparkSession, "jaccard") as workspace:
        shingle_sets = workspace.keep(
            build_ordered_shingle_sets(documents, width, exact_threshold)
        )
        can_link = size("prefix") > 0
        all_shared = length("shared") == 8 * col("size")
        dedup_key = when(can_link & all_shared, sha2("shared", 256)).otherwise(
            col("id").cast("string")
        )
        group_key = when(can_link, xxhash64("size", "prefix"))
        keyed = workspace.keep(
            shingle_sets.select(
                "id",
                "size",
                "anchor",
                group_key.alias("group"),
                dedup_key.alias("content"),
            )
        )
        members = with_key_aggregates(
            keyed, "content", "id", node=(F.min, "id"), copies=(F.sum, lit(1))
        )
        members = workspace.keep(members.drop("content"))
        unique_sets = members.where("id = node AND `group` IS NOT NULL").select(
            "id", "size", "copies", "group", "anchor"
        )
        unique_sets = unique_sets.withColumn("component", col("id"))

        blocks = _build_blocks(workspace, unique_sets, shingle_sets)
        postings = workspace.keep(_build_postings(blocks))
        postings = workspace.keep(
            with_key_aggregates(
                postings,
                "shingle",
                "block",
                blocks=(F.sum, lit(1)),
                hub=(F.max, "rank"),
            )
        )
        is_hot = lit(False) if count_links else col("blocks") > CROWDED_BLOCKS
        hub_pairs = (
            postings.where(is_hot).where("rank < hub").select("block", "hub.block")
        )
        pairs = _find_candidate_pairs(postings.where(~is_hot), exact_threshold).union(
            hub_pairs
        )
        links = workspace.keep(_verify_candidates(blocks, pairs, exact_threshold))
        if not postings.where(is_hot).isEmpty():
            links = links.union(
                _find_remaining_links(
                    workspace,
                    unique_sets,
                    shingle_sets,
                    blocks,
                    postings.where(is_hot),
                    links,
                    exact_threshold,
                )
            )

        components = assign_components(
            workspace, members.select("id", "size", "node", "copies"), links
        )
        columns = [
            col("id").alias("doc_id"),
            col("size").alias("n_shingles"),
            "component_id",
        ]
        return materialise_durable(
            components.select(*columns, *(["n_links"] if count_links else [])),
            "similar-documents",
        )


def _build_blocks(
    workspace: Workspace, unique_sets: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Return one row per ``block`` with its ``members``, ``groups`` and, if all members share one, its ``component``.

    A group is split only if it exceeds the block size. Groups with the same anchor are hashed across as many blocks as
    their total weight requires.
    """
    weight = greatest("size", lit(BLOCK_SHINGLES // BLOCK_SETS))

    def hash_bucket(weight_col: str, *keys: Column | str) -> Column:
        return pmod(xxhash64(*keys), ceil(col(weight_col) / BLOCK_SHINGLES))

    grouped = workspace.keep(
        with_key_aggregates(
            unique_sets,
            "group",
            "id",
            home=(F.min, "anchor"),
            group_weight=(F.sum, weight),
        )
    )
    weighted = with_key_aggregates(grouped, "home", "id", home_weight=(F.sum, weight))
    block_id = xxhash64(
        "home", hash_bucket("home_weight", "group", hash_bucket("group_weight", "id"))
    )
    linkable_sets = shingle_sets.where(size("prefix") > 0).select(
        "id", "shared", "prefix"
    )
    block_members = weighted.withColumn("block", block_id).join(linkable_sets, "id")
    return workspace.keep(
        block_members.groupBy("block").agg(
            collect_list(struct("id", "copies", "group", "size", "shared")).alias(
                "members"
            ),
            collect_set(struct("size", "prefix")).alias("groups"),
            count("*").alias("sets"),
            when(F.min("component") == F.max("component"), F.min("component")).alias(
                "component"
            ),
        )
    )


def _build_postings(blocks: DataFrame) -> DataFrame:
    """Return one row per prefix ``shingle`` and block, with the ``smallest`` and ``largest`` matching set size.

    ``rank`` orders blocks by their number of sets.
    """
    groups = blocks.select(
        "block", struct("sets", "block").alias("rank"), "component", inline("groups")
    )
    shingles = groups.withColumn("shingle", explode("prefix")).groupBy(
        "shingle", "block", "rank", "component"
    )
    return shingles.agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))


def _find_candidate_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the block pairs that share a prefix shingle and whose groups pass the size filter."""

    def meets_size_ratio(size_col: str, other_size_col: str) -> Column:
        return (
            col(size_col) * threshold.denominator
            >= col(other_size_col) * threshold.numerator
        )

    left = postings.where("blocks > 1").select("shingle", "rank", "smallest", "largest")
    pairs = left.join(
        left.toDF("shingle", "other", "other_smallest", "other_largest"), "shingle"
    )
    size_filter = meets_size_ratio("largest", "other_smallest") & meets_size_ratio(
        "other_largest", "smallest"
    )
    return (
        pairs.where("rank < other")
        .where(size_filter)
        .select("rank.block", "other.block")
    )


def _find_remaining_links(
    workspace: Workspace,
    unique_sets: DataFrame,
    shingle_sets: DataFrame,
    blocks: DataFrame,
    hot_postings: DataFrame,
    links: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Find links through hot shingles between documents that the existing ``links`` leave in different components.

    The affected documents are regrouped into new blocks, with dedicated blocks for each large component.
    """
    affected_ids = blocks.join(hot_postings.select("block").distinct(), "block").select(
        explode("members.id").alias("id")
    )
    components = connected_components(workspace, links).toDF("id", "component")
    labelled = (
        unique_sets.drop("component")
        .join(affected_ids, "id")
        .join(components, "id", "left")
    )
    labelled = workspace.keep(
        labelled.withColumn("component", coalesce("component", "id"))
    )
    labelled = with_key_aggregates(
        labelled, "component", "id", component_sets=(F.sum, lit(1))
    )
    large_component = when(col("component_sets") > BLOCK_SETS // 4, col("component"))
    rekeyed = labelled.withColumns(
        {
            "anchor": coalesce(large_component, "anchor"),
            "group": xxhash64("group", large_component),
        }
    )
    blocks = _build_blocks(workspace, workspace.keep(rekeyed), shingle_sets)

    # Blocks of one component share a cluster key, and each mixed block gets its own. Pair only across clusters.
    cluster_key = struct(
        col("component").isNull().alias("mixed"),
        coalesce("component", "block").alias("name"),
    )
    postings = _build_postings(blocks).join(
        hot_postings.select("shingle").distinct(), "shingle"
    )
    postings = workspace.keep(
        postings.select("shingle", "block", cluster_key.alias("party"))
    )
    clusters = postings.select("shingle", col("party").alias("rival")).distinct()
    block_cluster_pairs = workspace.keep(
        salted_left_join(postings, clusters, "shingle", "block").where("party < rival")
    )
    join_key = struct("shingle", "rival").alias("seat")
    other_blocks = postings.toDF("shingle", "other", "rival").select(join_key, "other")
    pairs = salted_left_join(
        block_cluster_pairs.select("block", join_key), other_blocks, "seat", "block"
    )
    return workspace.keep(
        _verify_candidates(blocks, pairs.select("block", "other"), threshold)
    )


def _verify_candidates(
    blocks: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``LINK_SUMMARY_SCHEMA`` rows for links across the block ``pairs`` and within each multi-component block.

    A hub block is always second in its pairs. The rows are already wide when it is joined, so adaptive query execution
    splits the skewed partitions.
    """
    block_pairs = (
        pairs.toDF("block", "other")
        .distinct()
        .join(blocks.select("block", "members"), "block")
    )
    block_pairs = block_pairs.join(
        blocks.select("block", "members").toDF("other", "others"), "other"
    )
    self_pairs = blocks.where(col("component").isNull()).select(
        "block", "block", "members", "members"
    )
    block_pairs = block_pairs.select("block", "other", "members", "others").union(
        self_pairs
    )

    def verify_blocks(batch):
        left = _BlockMembers(batch["members"])
        right = _BlockMembers(batch["others"])
        summaries = [
            _compare_blocks(
                left,
                left.of_block(row),
                right,
                right.of_block(row),
                threshold,
                same_block,
            )
            for row, same_block in enumerate(
                numbers(batch["block"]) == numbers(batch["other"])
            )
        ]
        return [np.concatenate(column) for column in zip(*summaries)]

    return map_batches(block_pairs, verify_blocks, LINK_SUMMARY_SCHEMA)


class _BlockMembers:
    """The members of an Arrow column of blocks, flattened into NumPy arrays."""

    def __init__(self, blocks: pa.ListArray):
        offsets = numbers(blocks.offsets)
        self._block_bounds = offsets - offsets[0]
        *columns, shared = blocks.flatten().flatten()
        self.ids, self.copies, self.groups, self.sizes = map(numbers, columns)
        data, bounds = flat_bytes(shared)
        self._shingles = data.view("<i8")
        self._starts = bounds[:-1] // 8
        self.shared_sizes = np.diff(bounds) // 8

    def of_block(self, row: int) -> np.ndarray:
        return np.arange(self._block_bounds[row], self._block_bounds[row + 1])

    def shingles(
        self, members: np.ndarray, prefix_threshold: Fraction | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the members' shared shingles and per-member counts. With ``prefix_threshold``, only the prefixes."""
        counts = self.shared_sizes[members]
        if prefix_threshold:
            counts = (
                counts - required_overlap(self.sizes[members], prefix_threshold) + 1
            )
        return self._shingles[expand_ranges(self._starts[members], counts)], counts


def _compare_blocks(
    left: _BlockMembers,
    rows: np.ndarray,
    right: _BlockMembers,
    columns: np.ndarray,
    threshold: Fraction,
    same_block: bool,
) -> list[np.ndarray]:
    """Filter the group pairs of two blocks, expand the surviving pairs to members, and verify them."""

    def meets_threshold(
        overlaps: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        unions = np.add.outer(left.sizes[rows], right.sizes[columns]) - overlaps
        return overlaps * threshold.denominator >= unions * threshold.numerator

    _, left_reps, row_groups = np.unique(
        left.groups[rows], return_index=True, return_inverse=True
    )
    _, right_reps, column_groups = np.unique(
        right.groups[columns], return_index=True, return_inverse=True
    )
    left_reps = rows[left_reps]
    right_reps = columns[right_reps]
    group_mask = meets_threshold(
        np.minimum.outer(left.shared_sizes[left_reps], right.shared_sizes[right_reps]),
        left_reps,
        right_reps,
    )
    if group_mask.any():
        group_mask &= (
            _compute_intersection_sizes(
                *left.shingles(left_reps, threshold),
                *right.shingles(right_reps, threshold),
            )
            > 0
        )

    candidates = group_mask[np.ix_(row_groups, column_groups)]
    if same_block:
        candidates &= np.less.outer(left.ids[rows], right.ids[columns])
    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    rows, columns, linked = (
        rows[row_mask],
        columns[column_mask],
        candidates[np.ix_(row_mask, column_mask)],
    )
    if linked.size:
        linked &= meets_threshold(
            _compute_intersection_sizes(*left.shingles(rows), *right.shingles(columns)),
            rows,
            columns,
        )
    return summarise_links(
        linked,
        left.ids[rows],
        left.copies[rows],
        right.ids[columns],
        right.copies[columns],
    )


def _compute_intersection_sizes(
    left: np.ndarray,
    left_counts: np.ndarray,
    right: np.ndarray,
    right_counts: np.ndarray,
) -> np.ndarray:
    """Compute the pairwise intersection sizes of two lists of sets by multiplying their incidence matrices."""
    codes, uniques = pd.factorize(np.concatenate([left, right]))
    counts = np.concatenate([left_counts, right_counts])
    set_indices = np.repeat(np.arange(len(counts)), counts)
    overlaps = np.zeros((len(left_counts), len(right_counts)), np.int64)
    for start in range(0, len(uniques), _SHINGLES_PER_PRODUCT):
        incidence = np.zeros(
            (len(counts), min(_SHINGLES_PER_PRODUCT, len(uniques) - start)), np.float32
        )
        in_chunk = (codes >= start) & (codes < start + _SHINGLES_PER_PRODUCT)
        incidence[set_indices[in_chunk], codes[in_chunk] - start] = 1
        overlaps += (
            incidence[: len(left_counts)] @ incidence[len(left_counts) :].T
        ).astype(np.int64)
    return overlaps
