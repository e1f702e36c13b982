import random
from collections import Counter

from tablehaul.llm import jobs, sharding
from tablehaul.llm.sharding import (
    link_exact_duplicates,
    compute_move_quotas,
    shard_documents,
)
from tablehaul.llm.support import workspace
from tests.expected import to_multiset, get_query_plan
from tests.llm.corpus import EDGE_CASE_ROWS

LINK_SCHEMA = "doc_id long, other_id long"


def get_validated_shards(rows, num_shards):
    """Return each document's shard, after asserting that shards are balanced and slots are contiguous."""
    counts = Counter({shard: 0 for shard in range(num_shards)})
    counts.update(row.shard for row in rows)
    assert (
        len(counts) == num_shards and max(counts.values()) - min(counts.values()) <= 1
    )
    assert to_multiset((row.shard, row.slot) for row in rows) == to_multiset(
        (shard, n) for shard in counts for n in range(counts[shard])
    )
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row.shard for row in rows}


def test_swaps_colocate_communities_when_shards_are_full(table, frame):
    rng = random.Random(0)
    links = [
        (node, node % 4 + 4 * rng.randrange(60))
        for node in range(240)
        for _ in range(8)
    ]
    links += [(rng.randrange(240), rng.randrange(240)) for _ in range(40)]
    sharded_df = shard_documents(
        table([(node,) for node in range(240)], "doc_id long"),
        frame(links, LINK_SCHEMA),
        4,
        max_sweeps=8,
    )
    shards = get_validated_shards(sharded_df.collect(), 4)
    # For comparison, random assignment would cut 75% of the links.
    assert sum(shards[src] != shards[dst] for src, dst in links) < 0.3 * len(links)


def test_oversized_group_fills_a_shard_and_small_groups_are_not_split(
    documents, monkeypatch
):
    monkeypatch.setattr(sharding, "LINKS_PER_SLICE", 8)
    texts = (
        ["hot"] * 100
        + [f"pair {i // 2}" for i in range(40)]
        + [f"alone {i}" for i in range(161)]
    )
    corpus_df = documents(list(enumerate(texts)))
    shards = get_validated_shards(
        shard_documents(corpus_df, link_exact_duplicates(corpus_df), 6).collect(), 6
    )
    assert max(Counter(shards[doc_id] for doc_id in range(100)).values()) >= 40
    assert all(shards[doc_id] == shards[doc_id + 1] for doc_id in range(100, 140, 2))


def test_handles_edge_case_rows_invalid_links_and_empty_input(documents, frame):
    links_df = frame([(0, 1), (1, 0), (0, 1), (2, 2), (3, None), (4, 999)], LINK_SCHEMA)
    shards = get_validated_shards(
        shard_documents(documents(EDGE_CASE_ROWS), links_df, 3).collect(), 3
    )
    assert shards.keys() == {doc_id for doc_id, _ in EDGE_CASE_ROWS} - {None}
    assert shards[0] == shards[1]
    assert (
        len(
            get_validated_shards(
                shard_documents(documents(EDGE_CASE_ROWS[:2]), links_df, 24).collect(),
                24,
            )
        )
        == 2
    )
    assert shard_documents(
        documents([]), link_exact_duplicates(documents([])), 24
    ).isEmpty()


def test_job_colocates_exact_duplicates_without_python_udfs(
    spark, sample_tables, monkeypatch
):
    plans, original_save = [], workspace.save
    monkeypatch.setattr(
        workspace,
        "save",
        lambda df, *args: plans.append(get_query_plan(df)) or original_save(df, *args),
    )
    rows = jobs.document_shards(spark, sample_tables).collect()
    assert plans and not any(
        operator in plan
        for plan in plans
        for operator in ("Python", "Arrow", "RDD", "Cartesian", "NestedLoop")
    )
    texts = dict(
        jobs.read(spark, sample_tables, "documents").select("doc_id", "text").collect()
    )
    shards = get_validated_shards(rows, 24)
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode()) + 8 for doc_id, text in texts.items()
    }
    assert len({(text, shards[doc_id]) for doc_id, text in texts.items()}) == len(
        set(texts.values())
    )


def test_move_quotas_use_cycles_and_spare_capacity():
    requested_moves = {(0, 1): 5, (1, 2): 4, (2, 0): 3, (3, 2): 9, (2, 4): 7}
    assert compute_move_quotas(requested_moves, {}) == {(0, 1): 3, (1, 2): 3, (2, 0): 3}
    assert compute_move_quotas({(3, 2): 9, (2, 4): 7}, {2: 1, 4: 2}) == {
        (3, 2): 3,
        (2, 4): 2,
    }
    assert (
        compute_move_quotas(requested_moves, dict.fromkeys(range(5), 20))
        == requested_moves
    )
