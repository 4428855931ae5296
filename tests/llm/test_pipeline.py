from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from shelfcast.llm.frames import materialize_shared
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    make_documents,
    edge_case_documents,
    split_words,
)


def test_each_stage_processes_previous_stage_output(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_shared(stage(spark, stage_dfs[-1], small_data)))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, mixed, packed = (df.collect() for df in stage_dfs)
    assert set(raw) > set(filtered) > set(deduplicated) > set(mixed)

    retained_ids = {row.doc_id for row in filtered}
    labels = pq.read_table(f"{small_data}/labels.parquet").to_pylist()
    assert sum(
        (label["doc_id"] in retained_ids) == label["quality"] for label in labels
    ) > 0.97 * len(labels)
    assert len({row.text for row in deduplicated}) == len(deduplicated)

    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert abs(words_after - words_before) < 0.002 * words_before
    copies = Counter(row.doc_id for row in mixed)
    assert max(copies.values()) in (2, 3)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == copies
    assert sorted(corpus_pipeline.run(spark, small_data).collect()) == sorted(packed)


def test_every_stage_handles_edge_case_rows(spark, tiny_data):
    docs = make_documents(spark, edge_case_documents()).selectExpr(
        "*", "'own' AS size", "'own' AS score", "'own' AS copies"
    )
    *filter_outputs, packed = (
        stage(spark, docs, tiny_data).collect() for _, stage in corpus_pipeline.STAGES
    )
    for rows in filter_outputs:
        assert set(rows) <= set(docs.collect())
        assert_extra_columns_unchanged(rows)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row[0] for row in edge_case_documents()
    )


def test_empty_input_returns_no_rows(spark, tiny_data, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{tiny_data}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
