from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfcast.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    make_documents,
    edge_case_documents,
    get_physical_plan,
)

MIXTURE = {"hot": 2000, "b": 701, None: 300, "rare": 29}


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents(
        spark,
        [
            (doc_id, "text", source)
            for doc_id, source in enumerate(Counter(MIXTURE).elements())
        ],
    )


def _group_by_shard(rows, num_shards):
    grouped = [
        sorted((row for row in rows if row.shard == shard), key=lambda row: row.slot)
        for shard in range(num_shards)
    ]
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in grouped
    )
    assert sum(map(len, grouped)) == len(rows)
    assert max(map(len, grouped)) - min(map(len, grouped)) <= 1
    return grouped


def test_every_shard_and_its_first_half_match_source_distribution(docs):
    rows = assign_shards(docs, 7).collect()
    assert sorted(row.doc_id for row in rows) == list(range(sum(MIXTURE.values())))
    for shard in _group_by_shard(rows, 7):
        for prefix in (shard, shard[: len(shard) // 2]):
            counts = Counter(row.source for row in prefix)
            assert all(
                abs(counts[source] - size * len(prefix) / len(rows)) <= 2
                for source, size in MIXTURE.items()
            )


def test_order_depends_on_seed_not_partitioning(docs):
    runs = [(docs, 0), (docs.repartition(5), 0), (docs, 1)]
    baseline, repartitioned, reseeded = (
        set(assign_shards(df, 4, seed).collect()) for df, seed in runs
    )
    assert baseline == repartitioned != reseeded


def test_single_row_sources_are_distributed_across_shards(spark):
    rows = [
        (doc_id, "", f"own{doc_id}" if doc_id < 200 else "large")
        for doc_id in range(2000)
    ]
    singleton_counts = (
        assign_shards(make_documents(spark, rows), 4)
        .where("source != 'large'")
        .groupBy("shard")
        .count()
    )
    assert [25 < count < 75 for _, count in singleton_counts.collect()] == [True] * 4


@pytest.mark.parametrize("doc_id", [None, 0])
def test_rows_with_duplicate_ids_are_stratified_deterministically(spark, doc_id):
    docs = make_documents(
        spark, [(doc_id, f"text {i}", "a" if i % 3 else "b") for i in range(600)]
    )
    rows = assign_shards(docs, 4).collect()
    assert all(
        abs(sum(row.source == "b" for row in shard) - 50) <= 1
        for shard in _group_by_shard(rows, 4)
    )
    assert set(assign_shards(docs.repartition(5), 4).collect()) == set(rows)


def test_supports_custom_stratum_and_identity_columns(spark):
    sequences = spark.range(90).selectExpr("id AS sequence_id", "id % 3 AS language")
    rows = assign_shards(
        sequences, 3, stratum="language", identity=["sequence_id"]
    ).collect()
    assert [
        Counter(row.language for row in shard) for shard in _group_by_shard(rows, 3)
    ] == [{0: 10, 1: 10, 2: 10}] * 3


@pytest.mark.parametrize("shards", [1, 3, 24])
def test_every_edge_case_row_is_assigned_a_slot(spark, shards):
    rows = assign_shards(make_documents(spark, edge_case_documents()), shards).collect()
    assert Counter(
        row[:3] for shard in _group_by_shard(rows, shards) for row in shard
    ) == Counter(edge_case_documents())
    assert_extra_columns_unchanged(rows)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), 3).collect() == []


def test_files_are_written_in_slot_order_without_python_udfs(docs, tmp_path):
    sharded_df = assign_shards(docs.select("doc_id", "text", "source"), 3)
    assert not any(
        operator in get_physical_plan(sharded_df)
        for operator in ("Python", "Pandas", "Arrow")
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_id, shard in enumerate(_group_by_shard(sharded_df.collect(), 3)):
        files = sorted((tmp_path / "shards" / f"shard={shard_id}").glob("part-*"))
        written_ids = [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert written_ids == [row.doc_id for row in shard]
