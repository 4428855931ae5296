import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from shelfcast.llm.block_search import (
    build_index,
    build_blocks,
    quantize_embeddings,
    load_shard,
    search,
    search_shard,
)
from tests.llm.corpora import get_physical_plan

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def _brute_force_top_k(
    vectors: dict[int, list[int]],
    query_ids: list[int],
    k: int,
    exclude_self: bool = True,
) -> list[tuple]:
    hits = []
    for query_id in sorted(query_ids):
        candidate_ids = [
            vec_id for vec_id in vectors if vec_id != query_id or not exclude_self
        ]
        scores = {
            vec_id: sum(
                a * b for a, b in zip(vectors[query_id], vectors[vec_id], strict=False)
            )
            for vec_id in candidate_ids
        }
        top_k = sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
        hits += [(query_id, rank, *hit) for rank, hit in enumerate(top_k, 1)]
    return hits


def _make_vectors(spark, rows, scale=1):
    colliding_columns = dict.fromkeys(["weights", "shard", "_rank"], lit("x"))
    return quantize_embeddings(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).withColumns(colliding_columns),
        scale,
    )


@pytest.mark.parametrize("skip_own", [True, False])
def test_search_matches_brute_force_across_shards_and_batches_with_ties(
    spark, skip_own
):
    rng = np.random.default_rng(0)
    vectors = {
        vec_id: rng.integers(-2, 3, rng.integers(4, 7)).tolist()
        for vec_id in range(-300, 900, 2)
    }
    vectors |= {vec_id: [2, 2, -2, 2, 2] for vec_id in range(1001, 1301)}
    df = _make_vectors(
        spark,
        [(vec_id, list(map(float, vector))) for vec_id, vector in vectors.items()],
    )
    index = build_index(df, block_rows=4, shard_rows=100)
    hits = search(index, df.filter("vec_id % 20 = 0"), 7, skip_own, batch_rows=16)
    assert sorted(hits.collect()) == _brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 7, skip_own
    )
    assert "Join" not in get_physical_plan(
        hits
    ) and "Cartesian" not in get_physical_plan(hits)


def test_prunes_blocks_from_unrelated_topics():
    rng = np.random.default_rng(1)
    matrix = np.zeros((4096, 64), np.int64)
    for topic in range(16):
        matrix[256 * topic : 256 * (topic + 1), 4 * topic : 4 * (topic + 1)] = (
            rng.integers(1, 100, (256, 4))
        )
    table = pa.table(
        {
            "shard": np.zeros(4096, np.int64),
            "vec_id": np.arange(4096),
            "weights": matrix.tolist(),
        }
    )
    ids, scores, num_scored_blocks = search_shard(
        load_shard(build_blocks(table, 16)), matrix[1000], 5, skip_id=1000
    )
    expected = _brute_force_top_k(dict(enumerate(matrix.tolist())), [1000], 5)
    assert list(zip(ids, scores, strict=True)) == [hit[2:] for hit in expected]
    assert num_scored_blocks <= 256 / 16


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [0.5, -0.0001]),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (1, [2.0, 0.0]),
        (2, []),
        (None, [9.0, 9.0]),
    ]
    rows += [(3, None), (4, [1.0, None]), (5, [math.nan, 1.0]), (6, [-math.inf, 1.0])]
    df = _make_vectors(spark, rows, scale=1024)
    expected = _brute_force_top_k({0: [512, -1], 1: [1024, 1024], 2: []}, [0, 1, 2], 10)
    assert sorted(search(build_index(df), df, 10).collect()) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_hits_without_candidates(spark, rows):
    df = _make_vectors(spark, rows)
    assert search(build_index(df), df, 3).collect() == []


def test_raises_on_int64_score_overflow(spark):
    df = _make_vectors(spark, [(0, [4e9]), (1, [4e9])])
    with pytest.raises(PythonException, match="64 bits"):
        search(build_index(df), df, 1).collect()
