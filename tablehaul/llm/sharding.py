"""Assign linked documents to the same shard while keeping shard row counts balanced.

Implements balanced label propagation (Ugander and Backstrom, 2013) using only DataFrame functions.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, cycle, islice, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    inline,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tablehaul.llm.support.skew import with_running_sums, with_key_aggregates
from tablehaul.llm.support.workspace import Workspace, materialise_durable

# Links per salt bucket. A document's shard assignment is replicated to each bucket, which spreads the links of a
# high-degree node across tasks.
LINKS_PER_SLICE = 128

_MAY_MOVE = ("moves_in_even_sweeps", "moves_in_odd_sweeps")
_FILLING_BLOCKS = 4096


def link_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, other_id)`` links from each duplicate to the smallest id with the same non-null ``text``."""
    valid_docs = documents.filter(col("doc_id").isNotNull() & col("text").isNotNull())
    digests = materialise_durable(
        valid_docs.select("doc_id", unhex(sha2("text", 256)).alias("digest")),
        "text-digests",
    )
    linked = with_key_aggregates(
        digests, "digest", "doc_id", other_id=(F.min, "doc_id")
    )
    return linked.filter("doc_id <> other_id").select("doc_id", "other_id")


def shard_documents(
    documents: DataFrame, links: DataFrame, shards: int, max_sweeps: int = 12
) -> DataFrame:
    """Assign each ``doc_id`` a ``shard`` and a contiguous ``slot``, cutting few ``links`` (``doc_id``, ``other_id``).

    Shard row counts differ by at most one, so a connected component larger than a shard is split. Linked documents
    are first assigned round-robin. In each sweep, they propose a move to the shard with most of their neighbours, and
    the highest-gain moves are applied as far as that shard's free capacity and outgoing moves allow. Iteration stops
    after two consecutive sweeps fail to reduce the cut size, and the best assignment is kept. Unlinked documents then
    fill the remaining capacity.

    Rows with a null id are dropped and ids are deduplicated. Links are undirected and deduplicated; self-links and
    links to null or unknown ids are ignored. Ties are broken by id and by hashes of the id, so the result is
    deterministic. Other columns are ignored.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    with Workspace(documents.sparkSession, "sharding") as workspace:
        edges = workspace.keep(_build_edges(links))
        node_ids = (
            documents.select(col("doc_id").cast("long").alias("node"))
            .dropna()
            .distinct()
        )
        degrees = edges.groupBy(col("neighbour").alias("node")).agg(
            F.max("degree").alias("degree")
        )
        nodes = workspace.keep(node_ids.join(degrees, "node", "left"))
        base_size, remainder = divmod(nodes.count(), shards)
        capacities = [base_size + (shard < remainder) for shard in range(shards)]

        initial_df = _with_row_numbers(nodes.dropna()).select(
            "node", "degree", (col("number") % shards).alias("shard")
        )
        best = _propagate_labels(workspace, initial_df, edges, capacities, max_sweeps)
        slots = _with_row_numbers(best.nodes, "shard").select("node", "shard", "number")
        slots = slots.union(
            _assign_unlinked_nodes(
                nodes.filter("degree IS NULL"), capacities, best.room(capacities)
            )
        )
        columns = [
            col("node").alias("doc_id"),
            col("shard").cast("int"),
            col("number").alias("slot"),
        ]
        return materialise_durable(slots.select(*columns), "shards")


def _with_row_numbers(
    nodes: DataFrame, *partition_cols: str, first_by: tuple[str, ...] = ()
) -> DataFrame:
    return with_running_sums(
        nodes, partition_cols, ["node"], {"number": lit(1)}, first_by
    )


def _slice_count(degree: str) -> Column:
    return ceil(col(degree) / LINKS_PER_SLICE)


def _create_literal_df(
    session_df: DataFrame, column_names: Sequence[str], rows: Iterable[Sequence[int]]
) -> DataFrame:
    """Create a small DataFrame of integer shard metadata, embedded in the query plan as a literal."""
    exploded_rows = explode(
        from_json(lit(json.dumps(list(rows))), "array<array<long>>")
    )
    rows_df = session_df.sparkSession.range(1).select(exploded_rows.alias("row"))
    return rows_df.select(
        *(col("row")[index].alias(name) for index, name in enumerate(column_names))
    )


def _build_edges(links: DataFrame) -> DataFrame:
    """Return both directions of each link, with the neighbour's ``degree`` and a ``slice`` salt for its links."""
    endpoints = [col("doc_id").cast("long"), col("other_id").cast("long")]
    directions = [
        struct(src.alias("node"), dst.alias("neighbour"))
        for src, dst in (endpoints, endpoints[::-1])
    ]
    symmetric_edges = (
        links.filter(endpoints[0] != endpoints[1])
        .select(inline(array(*directions)))
        .distinct()
    )
    edges = with_key_aggregates(
        symmetric_edges, "neighbour", "node", degree=(F.sum, lit(1))
    )
    return edges.withColumn("slice", pmod(xxhash64("node"), _slice_count("degree")))


class _ShardAssignment:
    """Linked ``nodes`` with their shards and proposed moves, plus collected totals (a few rows per shard pair)."""

    def __init__(self, workspace: Workspace, assigned_df: DataFrame, edges: DataFrame):
        self.nodes = workspace.keep(_propose_moves(assigned_df, edges))
        by_move = self.nodes.groupBy("shard", "target", *_MAY_MOVE)
        self._totals = by_move.agg(
            F.count("*").alias("nodes"), F.sum("cut").alias("cut")
        ).collect()
        self.cut = sum(total.cut for total in self._totals)

    def room(self, capacities: Sequence[int]) -> dict[int, int]:
        free_capacity = dict(enumerate(capacities))
        for total in self._totals:
            free_capacity[total.shard] -= total.nodes
        return free_capacity

    def wanted(self, may_move_col: str) -> dict[tuple[int, int], int]:
        requested_moves = Counter()
        for total in self._totals:
            if total[may_move_col]:
                requested_moves[total.shard, total.target] += total.nodes
        return requested_moves


def _propagate_labels(
    workspace: Workspace,
    initial_df: DataFrame,
    edges: DataFrame,
    capacities: Sequence[int],
    max_sweeps: int,
) -> _ShardAssignment:
    """Run label propagation and return the assignment with the smallest cut size across all sweeps."""
    best = current = _ShardAssignment(workspace, initial_df, edges)
    stalled_sweeps = 0
    for may_move_col in islice(cycle(_MAY_MOVE), max_sweeps):
        if quotas := compute_move_quotas(
            current.wanted(may_move_col), current.room(capacities)
        ):
            moves_df = current.nodes.drop("target").join(
                _select_moves_within_quota(current.nodes.filter(may_move_col), quotas),
                "node",
                "left",
            )
            assigned_df = moves_df.select(
                "node", "degree", coalesce("target", "shard").alias("shard")
            )
            current = _ShardAssignment(workspace, assigned_df, edges)
        best, stalled_sweeps = (
            (current, 0) if current.cut < best.cut else (best, stalled_sweeps + 1)
        )
        if stalled_sweeps == 2:
            break
    return best


def _propose_moves(assigned_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each node's ``cut`` link count, its neighbours' most common shard (``target``) and the move's ``gain``.

    Two neighbours that target each other's shard would oscillate if they moved at the same time. A node that follows
    a single neighbour, or only its own leaf nodes, therefore moves only in alternate sweeps: even sweeps if it
    follows a higher-degree node.
    """
    salts = explode(sequence(lit(0), _slice_count("degree") - 1))
    neighbour_shards = assigned_df.select(
        col("node").alias("neighbour"),
        salts.alias("slice"),
        col("shard").alias("target"),
    )
    votes = edges.join(neighbour_shards, ["neighbour", "slice"]).groupBy(
        "node", "target"
    )
    top_neighbour = F.max(struct("degree", col("neighbour").alias("node")))
    votes = votes.agg(F.count("*").alias("votes"), top_neighbour.alias("leader"))
    node_stats = assigned_df.join(votes, "node", "left").groupBy(
        "node", "degree", "shard"
    )
    node_stats = node_stats.agg(
        F.max(struct("votes", "leader", "target")).alias("best"),
        F.sum(when(col("target") == col("shard"), col("votes")).otherwise(0)).alias(
            "at_home"
        ),
        F.sum(when(col("target") != col("shard"), col("votes")).otherwise(0)).alias(
            "cut"
        ),
    )
    gain = col("best.votes") - col("at_home")
    follows_higher_degree = col("best.leader") > struct("degree", "node")
    follows_group = (col("best.votes") > 1) & (col("best.leader.degree") > 1)
    may_move_cols = (
        ((gain > 0) & (follows_group | is_scheduled)).alias(name)
        for name, is_scheduled in zip(
            _MAY_MOVE, (follows_higher_degree, ~follows_higher_degree)
        )
    )
    return node_stats.select(
        "node",
        "degree",
        "shard",
        "cut",
        "best.target",
        gain.alias("gain"),
        *may_move_cols,
    )


def compute_move_quotas(
    requested_moves: Mapping[tuple[int, int], int], free_capacity: Mapping[int, int]
) -> dict[tuple[int, int], int]:
    """Return how many ``requested_moves`` to allow per shard pair without exceeding any shard's ``free_capacity``.

    Moves that form cycles are granted first, since they leave shard sizes unchanged. Once no cycles remain, moves are
    granted into free capacity, which releases the same amount in their source shards.
    """
    pending, free_capacity, quotas = (
        defaultdict(dict),
        Counter(free_capacity),
        Counter(),
    )
    for (shard, target), count in sorted(
        requested_moves.items(), key=lambda flow: (-flow[1], flow[0])
    ):
        pending[shard][target] = count

    def grant_moves(shard: int, target: int, count: int) -> None:
        quotas[shard, target] += count
        free_capacity.update({shard: count, target: -count})
        pending[shard][target] -= count
        if not pending[shard][target]:
            del pending[shard][target]

    for cycle_edges in _iter_cycles(pending):
        count = min(pending[shard][target] for shard, target in cycle_edges)
        for shard, target in cycle_edges:
            grant_moves(shard, target, count)
    while feasible_moves := [
        (shard, target)
        for shard in sorted(pending)
        for target in pending[shard]
        if free_capacity[target]
    ]:
        for shard, target in feasible_moves:
            grant_moves(
                shard, target, min(pending[shard][target], free_capacity[target])
            )
    return +quotas


def _iter_cycles(adjacency: defaultdict[int, dict]) -> Iterator[list[tuple[int, int]]]:
    """Yield cycles of a directed graph as edge lists. The caller must remove an edge of each before advancing."""
    dead_ends = set()
    for start in sorted(adjacency):
        path = [start]
        while path:
            next_node = next(
                (target for target in adjacency[path[-1]] if target not in dead_ends),
                None,
            )
            if next_node is None:
                dead_ends.add(path.pop())
            elif next_node in path:
                yield list(pairwise([*path[path.index(next_node) :], next_node]))
                del path[path.index(next_node) + 1 :]
            else:
                path.append(next_node)


def _select_moves_within_quota(
    candidates: DataFrame, quotas: Mapping[tuple[int, int], int]
) -> DataFrame:
    """Return the ``node`` and ``target`` of the highest-gain moves, up to the quota for each shard pair."""
    quotas_df = _create_literal_df(
        candidates,
        ["shard", "target", "quota"],
        ((*move, quota) for move, quota in quotas.items()),
    )
    ranked_df = _with_row_numbers(
        candidates.withColumn("loss", -col("gain")),
        "shard",
        "target",
        first_by=("loss",),
    )
    return (
        ranked_df.join(quotas_df, ["shard", "target"])
        .filter("number < quota")
        .select("node", "target")
    )


def _assign_unlinked_nodes(
    unlinked_df: DataFrame, capacities: Sequence[int], free_capacity: Mapping[int, int]
) -> DataFrame:
    """Assign unlinked nodes to the free slots of each shard in order, returning their node, shard and slot.

    The range join is binned on blocks of consecutive row numbers, each of which overlaps only a few shards.
    """
    range_ends = accumulate(free_capacity.values())
    free_ranges = _create_literal_df(
        unlinked_df,
        ["shard", "room", "end", "capacity"],
        zip(free_capacity, free_capacity.values(), range_ends, capacities),
    )
    block_size = max(1, sum(free_capacity.values()) // _FILLING_BLOCKS)
    blocks = sequence(
        expr(f"(`end` - room) div {block_size}"), expr(f"(`end` - 1) div {block_size}")
    )
    numbered_df = _with_row_numbers(unlinked_df).withColumn(
        "block", expr(f"number div {block_size}")
    )
    joined_df = numbered_df.join(
        free_ranges.filter("room > 0").withColumn("block", explode(blocks)), "block"
    )
    return joined_df.filter("`end` - number BETWEEN 1 AND room").selectExpr(
        "node", "shard", "capacity - `end` + number"
    )
