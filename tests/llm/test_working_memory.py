"""Tests for peak memory usage of the near-duplicate join."""

import tracemalloc
from fractions import Fraction
from functools import partial

import pyarrow as pa
import pytest

from shelfcast.llm import jaccard
from tests.llm.corpora import make_documents


@pytest.mark.parametrize(
    "kernel",
    [
        partial(jaccard._fingerprints, 5),
        partial(jaccard._build_shingle_payloads, 5),
        partial(jaccard._partition_signatures, 5, Fraction(1), 8),
    ],
)
def test_shingling_peak_memory_is_under_three_times_batch_size(kernel):
    # Synthetic test data.
    texts = [
        " ".join(f"w{(row + word) % 997}" for word in range(800)) for row in range(1000)
    ]
    batch = pa.record_batch({"id": range(len(texts)), "text": texts})
    list(kernel([batch[:1]]))
    tracemalloc.start()
    try:
        assert sum(map(len, kernel([batch])))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 3 * batch.nbytes


def test_clustering_uses_small_arrow_batches_and_restores_config(spark, monkeypatch):
    original_fingerprints = jaccard._fingerprints
    batch_count = spark.sparkContext.accumulator(0)
    original_conf = spark.conf.getAll

    def fingerprints_spy(width, batches):
        for batch in batches:
            batch_count.add(1)
            yield from original_fingerprints(width, [batch])

    monkeypatch.setattr(jaccard, "_fingerprints", fingerprints_spy)
    docs = make_documents(
        spark, [(doc_id, f"w{doc_id % 256}", "a") for doc_id in range(512)]
    ).coalesce(1)
    clusters = jaccard.cluster_by_jaccard(docs).select("doc_id", "component_id")
    assert dict(clusters.collect()) == {doc_id: doc_id % 256 for doc_id in range(512)}
    assert batch_count.value == 4
    assert spark.conf.getAll == original_conf


def test_small_batches_are_combined_before_shuffle():
    batches = [
        pa.record_batch({"id": [doc_id], "text": [f"w{doc_id}"]})
        for doc_id in range(50)
    ]
    assert (
        sum(map(len, jaccard._partition_signatures(5, Fraction(4, 5), 2, batches))) == 2
    )
