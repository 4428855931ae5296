import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelfcast.llm import hmm
from shelfcast.llm.language_model import (
    score_documents,
    words_to_symbols,
    train_language_model,
)
from shelfcast.llm.token_corpus import END_TOKEN, tokenize_corpus
from tests.llm.corpora import (
    make_documents,
    edge_case_documents,
    generate_text,
    split_words,
)

SEQUENCES = [[0, 2, 1], [3], [1, 1, 0, 3, 2], [2, 0, 0]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array([len(sequence) for sequence in SEQUENCES])


def _make_small_hmm() -> hmm.Hmm:
    rng = np.random.default_rng(0)
    return hmm.Hmm(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    )


def _path_probabilities(model: hmm.Hmm, sequence: list[int]) -> dict[tuple, float]:
    return {
        path: model.initial[path[0]]
        * model.transitions[path[:-1], path[1:]].prod()
        * model.emissions[path, sequence].prod()
        for path in product(range(3), repeat=len(sequence))
    }


def test_forward_algorithm_matches_sum_over_all_paths():
    model = _make_small_hmm()
    expected = [
        math.log10(sum(_path_probabilities(model, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert hmm.log10_likelihoods(model, SYMBOLS, LENGTHS) == pytest.approx(expected)


def test_expected_counts_weight_paths_by_posterior_probability():
    model = _make_small_hmm()
    initial, transitions, emissions = map(np.zeros_like, model)
    for sequence in SEQUENCES:
        probabilities = _path_probabilities(model, sequence)
        for path, probability in probabilities.items():
            posterior = probability / sum(probabilities.values())
            initial[path[0]] += posterior
            np.add.at(emissions, (path, sequence), posterior)
            for transition in pairwise(path):
                transitions[transition] += posterior
    expected = np.concatenate([initial, transitions.ravel(), emissions.ravel()])
    assert hmm.expected_counts(model, SYMBOLS, LENGTHS) == pytest.approx(expected)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [
        generate_text(
            rng, rng.randint(20, 150), 300, prefix=rng.choice(["la", "Le", "lu"])
        )
        for _ in range(400)
    ]
    return [
        *((doc_id, text, "a") for doc_id, text in enumerate(texts)),
        *edge_case_documents(),
    ]


def _is_training_doc(doc_id: int | None) -> bool:
    return doc_id is not None and doc_id % 4 != 0


@pytest.fixture(scope="module")
def fitted(spark, rows):
    corpus = tokenize_corpus(make_documents(spark, rows), col("doc_id") % 4 != 0)
    model = train_language_model(corpus, common_words=200, span=64)
    return model, score_documents(corpus, model).collect()


def test_counts_and_scores_match_reference_implementation(rows, fitted):
    model, scored = fitted
    counts = Counter(
        token
        for doc_id, text, _ in rows
        if _is_training_doc(doc_id)
        for token in [*split_words(text), END_TOKEN]
    )
    assert dict(model.vocabulary.collect()) == counts
    expected = []
    for doc_id, text, _ in rows:
        tokens, state_probs, score = (
            [*split_words(text), END_TOKEN],
            model.states.initial,
            0.0,
        )
        for token, symbol in zip(
            tokens,
            words_to_symbols(pa.array(tokens), model.alphabet.common_words),
            strict=True,
        ):
            joint = (
                state_probs
                * model.states.emissions[:, symbol]
                * (counts[token] + 1)
                / model.alphabet.masses[symbol]
            )
            score = score + math.log10(joint.sum())
            state_probs = joint / joint.sum() @ model.states.transitions
        unigram_score = sum(math.log10(counts[token] + 1) for token in tokens)
        unigram_score -= len(tokens) * math.log10(counts.total() + len(counts) + 1)
        expected.append(
            (
                doc_id,
                _is_training_doc(doc_id),
                len(tokens),
                sum(token in counts for token in tokens),
                unigram_score,
                score,
            )
        )
    sorted_tables = (
        sorted(table, key=lambda row: (str(row[0]), row[2]))
        for table in (scored, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables, strict=True):
        assert actual_row[:4] == expected_row[:4]
        assert actual_row[4:] == pytest.approx(expected_row[4:], rel=1e-9)


def test_state_emissions_sum_to_one_over_known_and_unknown_words(fitted):
    model, _ = fitted
    vocabulary = model.vocabulary.toArrow()
    symbols = words_to_symbols(
        vocabulary["word"].combine_chunks(), model.alphabet.common_words
    )
    prob_per_count = model.states.emissions / model.alphabet.masses
    unknown_mass = prob_per_count[:, : -len(model.alphabet.common_words)].sum(axis=1)
    assert prob_per_count[:, symbols] @ (
        vocabulary["count"].to_numpy() + 1
    ) + unknown_mass == pytest.approx(1)


def test_hmm_outperforms_unigram_baseline_on_held_out_texts_in_three_languages(fitted):
    held_out = [row for row in fitted[1] if not row.trains and row.doc_id in range(400)]
    gain = sum(row.score - row.base_score for row in held_out) / sum(
        row.n_tokens for row in held_out
    )
    assert gain > 0.6 * math.log10(3)


def test_training_is_independent_of_partitioning(spark, rows, fitted):
    corpus = tokenize_corpus(
        make_documents(spark, rows).repartition(7), col("doc_id") % 4 != 0
    )
    retrained = train_language_model(corpus, common_words=200, span=64)
    assert all(
        np.allclose(*arrays)
        for arrays in zip(retrained.states, fitted[0].states, strict=True)
    )


def test_model_trained_on_empty_corpus_can_score_documents(spark):
    empty_corpus = tokenize_corpus(make_documents(spark, []))
    model = train_language_model(empty_corpus, passes=1)
    assert score_documents(empty_corpus, model).collect() == []
    (row,) = score_documents(
        tokenize_corpus(make_documents(spark, [(1, "two words", "a")])), model
    ).collect()
    assert row[2:] == pytest.approx((3, 0, 0.0, -3 * math.log10(256)))
