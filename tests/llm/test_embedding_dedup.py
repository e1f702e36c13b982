import math

import numpy as np

from tablehaul.llm import embedding_dedup, jobs
from tablehaul.llm.embedding_dedup import deduplicate_embeddings
from tablehaul.llm.quantiser import fit_quantiser
from tests.llm.corpus import find_connected_components

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def compute_actual_and_expected(table, vectors):
    """Return the sorted deduplication output and the exact adjacency matrix for cosine similarity >= 0.9."""
    vectors = vectors.astype(np.float32)
    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    rows = deduplicate_embeddings(
        table(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    ).collect()
    return sorted(rows), (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_distance_estimates_are_within_quantisation_error():
    vectors = normalize_vectors(
        np.random.default_rng(0).standard_normal((2000, 30))
    ).astype(np.float32)
    quantiser = fit_quantiser(vectors, 40, 0.9, 0.98)
    list_ids, codes, errors = quantiser.encode(vectors)
    member_mask = list_ids[:, 0] == 3
    estimates = np.sqrt(quantiser.squared_distances(3, codes[member_mask], vectors))
    distances = np.linalg.norm(vectors[member_mask, None] - vectors, axis=2)
    assert (np.abs(estimates - distances) <= errors[member_mask, None] + 1e-4).all()
    assert errors.mean() < 0.35 and quantiser.probes < 15


def test_pairs_near_threshold_have_high_recall_and_no_false_positives(table):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.standard_normal((2000, 64)))
    near_duplicates = rotate_vectors(
        originals[:1000], rng.uniform(0.89, 0.92, 1000), rng
    ) * rng.uniform(0.1, 9, (1000, 1))
    rows, adjacency = compute_actual_and_expected(
        table, np.vstack([originals, near_duplicates])
    )
    link_counts = np.array([row.n_links for row in rows])
    assert (
        link_counts <= adjacency.sum(axis=1)
    ).all() and link_counts.sum() >= 0.95 * adjacency.sum()
    assert all(row.kept or adjacency[row.vec_id, row.component_id] for row in rows)


def test_skewed_cluster_has_exact_link_counts_across_tiles(table, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_MEMBERS", 40)
    monkeypatch.setattr(embedding_dedup, "TILE_QUERIES", 70)
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.standard_normal((600, 64)))
    cluster = rotate_vectors(base_vectors[[0] * 200], rng.uniform(0.98, 1, 200), rng)
    rows, adjacency = compute_actual_and_expected(
        table, rng.permutation(np.vstack([base_vectors, cluster, cluster[[0] * 100]]))
    )
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()
    assert {row.vec_id: row.component_id for row in rows} == find_connected_components(
        range(900), np.argwhere(adjacency).tolist()
    )


def test_invalid_vectors_have_no_links(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, None),
        (22, [1.0]),
        (None, [1.0]),
    ]
    rows += [(23, [-1.0, 0.0]), (23, [-1.0, 0.0])]
    actual = sorted(
        deduplicate_embeddings(
            table(rows, "vec_id long, embedding array<double>")
        ).collect()
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23]]
    assert actual == sorted([*singletons, (20, 1, 20, True), (21, 1, 20, False)])
    assert deduplicate_embeddings(table([], VECTOR_SCHEMA)).isEmpty()


def test_job_returns_one_row_per_vector(spark, sample_tables):
    ids = [
        row.vec_id for row in jobs.read(spark, sample_tables, "embeddings").collect()
    ]
    assert sorted(
        row.vec_id
        for row in jobs.near_duplicate_embeddings(spark, sample_tables).collect()
    ) == sorted(ids)
