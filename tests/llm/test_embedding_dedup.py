import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfcast.llm import linking
from shelfcast.llm.embedding_dedup import cluster_embeddings, choose_lsh_params
from tests.llm.corpora import find_connected_components

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def _collect_groups(spark, rows, **options):
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).withColumns(
        dict.fromkeys(["id", "space", "kept"], lit("x"))
    )
    return sorted(cluster_embeddings(df, 0.93, **options).collect())


def _make_vector_with_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def test_link_counts_and_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 32)
    monkeypatch.setattr(linking, "PART_CELLS", 2)
    rng = np.random.default_rng(0)
    vectors = list(rng.standard_normal((200, 24)))
    centre, chain_vector = vectors[:2]
    vectors += [centre] * 40 + [
        3 * _make_vector_with_cosine(rng, centre, rng.uniform(0.9, 1))
        for _ in range(300)
    ]
    vectors += [
        chain_vector := _make_vector_with_cosine(rng, chain_vector, 0.96)
        for _ in range(30)
    ]
    labels = np.where(np.arange(len(vectors)) % 9 == 4, 1, 0)
    ids = rng.permutation(len(vectors)).tolist()

    unit_vectors = np.array([vector / np.linalg.norm(vector) for vector in vectors])
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels), 1
    )
    edges = [(ids[i], ids[j]) for i, j in np.argwhere(adjacency)]
    roots = find_connected_components(ids, edges)
    degrees = Counter(node for edge in edges for node in edge)
    rows = list(
        zip(ids, (vector.tolist() for vector in vectors), labels.tolist(), strict=True)
    )
    actual = _collect_groups(spark, rows, within="label", recall=1 - 1e-9)
    assert actual == [
        (vec_id, degrees[vec_id], roots[vec_id], roots[vec_id] == vec_id)
        for vec_id in sorted(ids)
    ]


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    rng, rows = np.random.default_rng(1), []
    for pair in range(1000):
        vector = rng.standard_normal(64)
        neighbour = _make_vector_with_cosine(
            rng, vector, 0.93 + (1e-9 if pair < 500 else -1e-9)
        )
        rows += [
            (2 * pair, vector.tolist(), None),
            (2 * pair + 1, neighbour.tolist(), None),
        ]
    link_counts = [row.n_links for row in _collect_groups(spark, rows)]
    assert np.mean(link_counts[:1000]) >= 0.98
    assert not any(link_counts[1000:])


def test_invalid_vectors_and_null_labels_have_no_links(spark):
    invalid_vectors = [
        None,
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [],
    ] * 2
    singleton_rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)
    ]
    singleton_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 1),
        (23, [1.0, 2.0, 0.0], 0),
    ]
    cluster_rows = [(30, [1.0, 2.0], 0), (30, [1.0, 2.0], 0), (30, None, 0)]
    cluster_rows += [(31, [1e200, 2e200], 0), (32, [1e-200, 2e-200], 0)]
    actual = _collect_groups(
        spark, [*singleton_rows, *cluster_rows, (None, [1.0, 2.0], 0)], within="label"
    )
    assert actual == [(row[0], 0, row[0], True) for row in singleton_rows] + [
        (vec_id, 2, 30, vec_id == 30) for vec_id in (30, 31, 32)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert _collect_groups(spark, []) == []


@pytest.mark.parametrize("rows", [0, 10**3, 10**6, 10**9])
def test_lsh_params_meet_target_recall_at_any_row_count(rows):
    num_tables, num_bits = choose_lsh_params(rows, 0.93, 0.995)
    assert 1 - (1 - (1 - math.acos(0.93) / math.pi) ** num_bits) ** num_tables >= 0.995
    assert 2**num_bits >= rows
