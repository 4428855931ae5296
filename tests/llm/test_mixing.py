import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import length

from shelfcast.llm.knapsack import fit_budget
from shelfcast.llm.mixing import plan_source_mix, build_mixed_corpus
from shelfcast.llm.queries import assign_cyclic_weights
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    make_documents,
    edge_case_documents,
    get_physical_plan,
    split_words,
)

WEIGHTS_SCHEMA = "source string, weight double"
HISTOGRAMS = st.dictionaries(
    st.integers(1, 60), st.integers(1, 5), min_size=1, max_size=4
)


@given(HISTOGRAMS, st.floats(0, 1), st.integers(0, 9))
def test_knapsack_matches_brute_force_optimum(histogram, budget_share, seed):
    lengths = np.array(list(histogram))
    counts = np.array(list(histogram.values()))
    budget = int(budget_share * (lengths @ counts))
    selected = fit_budget(lengths, counts, budget, np.random.default_rng(seed))
    min_error = min(
        abs(lengths @ choice - budget)
        for choice in product(*(range(count + 1) for count in counts))
    )
    assert abs(lengths @ selected - budget) == min_error
    assert ((selected >= 0) & (selected <= counts)).all()


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_000)
    counts = 10**9 // lengths**2 + 1
    budget = int(lengths @ counts) // 3
    selected = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ selected == budget
    assert (selected <= counts).all()
    for bucket in (slice(0, 100), slice(15_000, None)):
        assert selected[bucket].sum() / counts[bucket].sum() == pytest.approx(
            1 / 3, abs=0.03
        )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    sources = (
        ["hot"] * 600
        + ["mid"] * 150
        + ["tiny"] * 5
        + [None] * 100
        + ["unweighted"] * 20
    )
    return [
        (doc_id, "word " * rng.randint(1, 80), source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(
        [("hot", 1.0), ("mid", 2.0), ("tiny", 3.0), (None, 1.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )


def test_sources_meet_targets_and_excess_budget_is_redistributed(
    spark, corpus, weights
):
    rows = plan_source_mix(make_documents(spark, corpus), weights).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    copies = defaultdict(set)
    for row in rows:
        sizes[row.source] += len(split_words(row.text))
        sampled_sizes[row.source] += row.size * row.copies
        copies[row.source].add(row.copies)
    remaining = sizes.total() - 3 * sizes["tiny"]
    targets = {
        "hot": remaining / 4,
        "mid": remaining / 2,
        "tiny": 3 * sizes["tiny"],
        None: remaining / 4,
        "unweighted": 0,
    }
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in rows} == sizes
    assert dict(sampled_sizes) == pytest.approx(targets, abs=0.5)
    assert copies == {
        "hot": {0, 1},
        "mid": {2, 3},
        "tiny": {3},
        None: {2, 3},
        "unweighted": {0},
    }


def test_sampling_depends_on_seed_not_partitioning(spark, corpus, weights):
    docs = make_documents(spark, corpus)
    runs = [(docs, 0), (docs.repartition(5), 0), (docs, 1)]
    baseline, repartitioned, reseeded = (
        dict(
            plan_source_mix(df, weights, seed=seed).select("doc_id", "copies").collect()
        )
        for df, seed in runs
    )
    assert baseline == repartitioned != reseeded


def test_each_edge_case_row_counts_as_a_document(spark):
    docs = make_documents(spark, edge_case_documents())
    rows = plan_source_mix(docs, assign_cyclic_weights(docs)).collect()
    assert Counter(row[:3] for row in rows) == Counter(edge_case_documents())
    assert all(
        row.size == len(split_words(row.text)) and 0 <= row.copies <= 3 * bool(row.size)
        for row in rows
    )
    mixed_rows = build_mixed_corpus(docs, assign_cyclic_weights(docs)).collect()
    assert Counter(row[:3] for row in mixed_rows) == Counter(
        row[:3] for row in rows for _ in range(row.copies)
    )
    assert_extra_columns_unchanged(mixed_rows)


def test_samples_subset_of_duplicate_rows_with_custom_size(spark):
    docs = make_documents(spark, [(1, "same", "a")] * 10)
    mix_plan = plan_source_mix(
        docs,
        spark.createDataFrame([("a", 1.0)], WEIGHTS_SCHEMA),
        budget_share=0.3,
        size=length("text"),
    )
    assert (
        sorted(mix_plan.select("size", "copies").collect())
        == [(4, 0)] * 7 + [(4, 1)] * 3
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = make_documents(
        spark, [(1, "", source) for source in [None, "😀", "￮", "b", "B", "", "1"]]
    )
    assert dict(assign_cyclic_weights(docs).collect()) == {
        "": 1,
        "1": 2,
        "B": 3,
        "b": 1,
        "￮": 2,
        "😀": 3,
        None: 1,
    }


def test_empty_input_returns_empty_mix(spark):
    docs = make_documents(spark, [])
    assert plan_source_mix(docs, assign_cyclic_weights(docs)).collect() == []


def test_texts_are_shuffled_once(spark, corpus):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = make_documents(session, corpus)
    plan_above_scan = get_physical_plan(
        build_mixed_corpus(docs, assign_cyclic_weights(docs))
    ).split("ExistingRDD")[0]
    assert plan_above_scan.count("Exchange") == 1
