"""A hidden Markov language model over the full vocabulary of a corpus.

Each state emits a *symbol* (a word class), which in turn emits a word. The most frequent words get their own
symbols. All other words are grouped by last byte and split their symbol's probability by add-one smoothed
corpus counts; an out-of-vocabulary word counts as one extra word of its symbol. This keeps the HMM parameters
at a fixed size, while the word counts grow with the corpus and stay distributed.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from shelfcast.llm.arrays import segment_ids, segment_positions, segment_sums
from shelfcast.llm.frames import map_batches, sum_over_tasks
from shelfcast.llm.hmm import (
    Hmm,
    expected_counts,
    log10_likelihoods,
    init_random_hmm,
    reestimate,
)
from shelfcast.llm.token_corpus import (
    count_vocabulary,
    read_chunk,
    with_vocabulary_counts,
)
from shelfcast.llm.words import utf8_bytes

_NUM_SUFFIX_SYMBOLS = 256
_SCORE_SCHEMA = "doc_id long, trains boolean, n_tokens long, n_known long, base_score double, score double"


class Alphabet(NamedTuple):
    """The words that have their own symbols, and each symbol's total add-one smoothed word count."""

    common_words: pa.StringArray
    masses: np.ndarray


class LanguageModel(NamedTuple):
    """A trained model: materialized ``word`` counts, total and distinct token counts, the alphabet and the HMM."""

    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    alphabet: Alphabet
    states: Hmm


def words_to_symbols(words: pa.StringArray, common_words: pa.StringArray) -> np.ndarray:
    """Map each word to its symbol id: its last byte or, for a common word, a dedicated id above the byte range."""
    word_bytes, offsets = utf8_bytes(words)
    last_bytes = np.append(0, word_bytes)[
        np.where(np.diff(offsets) > 0, offsets[1:], 0)
    ]
    common_indices = pc.index_in(words, common_words).fill_null(-1).to_numpy()
    return np.where(
        common_indices < 0, last_bytes, _NUM_SUFFIX_SYMBOLS + common_indices
    )


def _add_symbol_counts(
    common_words: pa.StringArray, batch: pa.RecordBatch, symbol_counts: np.ndarray
) -> None:
    symbols = words_to_symbols(batch["word"].cast(pa.string()), common_words)
    symbol_counts += np.bincount(
        symbols, batch["count"].to_numpy() + 1, len(symbol_counts)
    )


def _build_alphabet(vocabulary_df: DataFrame, common_words: int) -> Alphabet:
    most_frequent = (
        vocabulary_df.orderBy(desc("count"), "word").limit(common_words).toArrow()
    )
    words = most_frequent["word"].cast(pa.string()).combine_chunks()
    symbol_counts = sum_over_tasks(
        vocabulary_df,
        _NUM_SUFFIX_SYMBOLS + len(words),
        partial(_add_symbol_counts, words),
    )
    symbol_counts[:_NUM_SUFFIX_SYMBOLS] += 1
    return Alphabet(words, symbol_counts)


def _add_expected_counts(
    hmm: Hmm, alphabet: Alphabet, span: int, batch: pa.RecordBatch, counts: np.ndarray
) -> None:
    for row in range(len(batch)):
        chunk = read_chunk(batch, row)
        if chunk.trains.any():
            codes = chunk.codes[np.repeat(chunk.trains, chunk.lengths)]
            lengths = chunk.lengths[chunk.trains]
            num_spans = -(-lengths // span)
            span_lengths = np.minimum(
                np.repeat(lengths, num_spans) - span * segment_positions(num_spans),
                span,
            )
            counts += expected_counts(
                hmm,
                words_to_symbols(chunk.words, alphabet.common_words)[codes],
                span_lengths,
            )


def train_language_model(
    corpus: DataFrame,
    num_states: int = 8,
    passes: int = 6,
    common_words: int = 4096,
    span: int = 512,
    seed: int = 0,
) -> LanguageModel:
    """Train a language model on all tokens of the training documents from ``tokenize_corpus``.

    Runs ``passes`` Baum-Welch iterations, each summing expected counts across all partitions. Long documents
    are split into consecutive sequences of ``span`` tokens, so the recursions use larger batches and fewer
    time steps. With no training documents, all tokens are equally likely.
    """
    vocabulary_df = count_vocabulary(corpus)
    total_tokens, distinct_tokens = vocabulary_df.agg(
        F.sum("count"), count("*")
    ).first()
    alphabet = _build_alphabet(vocabulary_df, common_words)
    hmm, chunks_df = init_random_hmm(num_states, alphabet.masses, seed), corpus.drop(
        "training_counts"
    )
    for _ in range(passes):
        num_params = sum(params.size for params in hmm)
        counts = sum_over_tasks(
            chunks_df, num_params, partial(_add_expected_counts, hmm, alphabet, span)
        )
        hmm = reestimate(counts, num_states, alphabet.masses)
    return LanguageModel(
        vocabulary_df, total_tokens or 0, distinct_tokens, alphabet, hmm
    )


def _score_batches(
    hmm: Hmm, alphabet: Alphabet, smoothed_total: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            chunk = read_chunk(batch, row)
            counts = batch["counts"][row].values.to_numpy()
            symbols = words_to_symbols(chunk.words, alphabet.common_words)[chunk.codes]
            doc_indices = segment_ids(chunk.lengths)
            word_log_weights = np.bincount(
                doc_indices, np.log10(counts + 1)[chunk.codes]
            )
            symbol_log_weights = np.bincount(
                doc_indices, np.log10(alphabet.masses)[symbols]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk.doc_ids,
                    "trains": chunk.trains,
                    "n_tokens": chunk.lengths,
                    "n_known": segment_sums(
                        np.sign(counts)[chunk.codes], chunk.lengths
                    ),
                    "base_score": word_log_weights
                    - chunk.lengths * np.log10(smoothed_total),
                    "score": log10_likelihoods(hmm, symbols, chunk.lengths)
                    + word_log_weights
                    - symbol_log_weights,
                }
            )


def score_documents(corpus: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` and two scores per document of any tokenized corpus.

    ``score`` is the exact log10 likelihood of the full text, computed with the scaled forward algorithm.
    ``base_score`` is the log10 likelihood under an add-one smoothed unigram model. A null or empty text is
    scored as just its end token. Each row is a separate document, even if its id is null or duplicated.
    """
    score_kernel = partial(
        _score_batches,
        model.states,
        model.alphabet,
        model.tokens + model.distinct_tokens + 1,
    )
    return map_batches(
        with_vocabulary_counts(corpus, model.vocabulary), score_kernel, _SCORE_SCHEMA
    )
