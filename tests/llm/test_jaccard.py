import random
from collections import Counter
from itertools import combinations

import pytest

from tablehaul.llm import jaccard, jobs, jobs_sql, shingles
from tablehaul.llm.jaccard import jaccard_join
from tests.expected import assert_matches_sql, to_multiset, get_data_dir
from tests.llm.corpus import EDGE_CASE_ROWS, find_connected_components, prose, words_of


def brute_force_clusters(rows, width, threshold_percent):
    shingle_sets = {}
    for doc_id, text in sorted(rows, key=lambda row: row[1] or ""):
        words = words_of(text, lower=True)
        shingle_sets[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    shingle_sets.pop(None, None)
    links = []
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            links.append((left, right))
    components = find_connected_components(shingle_sets, links)
    link_counts = Counter(doc_id for link in links for doc_id in link)
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], link_counts[doc_id])
        for doc_id in shingle_sets
    ]


def generate_near_duplicates(seed, count, num_words=90):
    """Generate variants of a text with up to two word edits at a time, so that many pairs are near the threshold."""
    rng = random.Random(seed)
    versions = [prose(seed, num_words).split()]
    while len(versions) < count:
        version = list(rng.choice(versions[:8]))
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(version))
            version[index : index + 1] = rng.choice(
                [[], ["other"], [version[index].upper(), f"new{len(versions)}"]]
            )
        versions.append(version)
    return [" ".join(version) for version in versions]


def corpus():
    texts = [
        text
        for seed in range(10, 30)
        for text in generate_near_duplicates(seed, seed % 7 + 1, 8 * seed)
    ]
    texts += generate_near_duplicates(5, 150) + [
        f"{prose(6, 60)} {prose(seed, seed % 12)}" for seed in range(40)
    ]
    texts += [
        "two words",
        "TWO  words",
        "two words more",
        "",
        prose(0, 30_000) + " and one more",
    ]
    return [
        *zip(random.Random(0).sample(range(100, 10_000), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (50, "one"),
        (50, "two words"),
    ]


@pytest.fixture
def small_blocks(monkeypatch, small_shards):
    """Lower the limits so the large near-duplicate cluster spans many blocks and its shingles become hot keys."""
    for name, value in {
        "BLOCK_SETS": 8,
        "BLOCK_SHINGLES": 1024,
        "CROWDED_BLOCKS": 2,
    }.items():
        monkeypatch.setattr(jaccard, name, value)
    monkeypatch.setattr(shingles, "HOT_OCCURRENCES", 30)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (1, 100)])
def test_links_match_brute_force(documents, small_blocks, width, percent):
    actual_df = jaccard_join(
        documents(corpus()), width, percent / 100, count_links=True
    )
    assert to_multiset(actual_df) == to_multiset(
        brute_force_clusters(corpus(), width, percent)
    )


def test_skipping_connected_blocks_preserves_components(documents, small_blocks):
    assert to_multiset(jaccard_join(documents(corpus()))) == to_multiset(
        row[:3] for row in brute_force_clusters(corpus(), 5, 80)
    )


def test_threshold_is_inclusive_and_empty_input_is_supported(documents):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g h"),
        (4, None),
        (5, None),
    ]
    assert sorted(jaccard_join(documents(rows), 1, 0.9).collect()) == [
        (1, 10, 1),
        (2, 9, 1),
        (3, 8, 3),
        (4, 0, 4),
        (5, 0, 5),
    ]
    assert jaccard_join(documents([])).isEmpty()


def test_job_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        jobs.similar_documents(spark, data_dir), jobs_sql.SIMILAR_DOCUMENTS, data_dir
    )
