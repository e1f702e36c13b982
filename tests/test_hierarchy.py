import random

import pytest

from tablehaul.operators.hierarchy import find_roots
from tests.expected import to_multiset


def walk_to_root(parents, start):
    node, visited = start, set()
    while parents[node] in parents:
        if node in visited:
            return start, "cycle", None, None
        visited.add(node)
        node = parents[node]
    return start, "rooted" if parents[node] is None else "broken", node, len(visited)


def build_edge_case_hierarchy():
    rng = random.Random(11)
    chain = {0: None} | {node: node - 1 for node in range(1, 300)}
    broken_chain = {node: node + 1 for node in range(300, 370)}
    cycle = {400 + offset: 400 + (offset + 1) % 16 for offset in range(16)}
    return (
        chain
        | broken_chain
        | cycle
        | {500: 500}
        | {node: rng.randrange(700) for node in range(501, 700)}
    )


@pytest.mark.parametrize(
    "parents", [build_edge_case_hierarchy(), {1: 2, 2: 1}, {1: None, 2: 9}, {}]
)
def test_find_roots_matches_naive_traversal(frame, tmp_path, parents):
    roots_df = find_roots(
        frame(parents.items(), "id int, parent int"), "id", "parent", str(tmp_path)
    )
    assert to_multiset(roots_df) == to_multiset(
        walk_to_root(parents, node) for node in parents
    )
    assert len(list(tmp_path.iterdir())) <= 7
