"""A document quality classifier built on pooled random-indexing word vectors and a small calibrated network."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from shelfcast.functions.columns import alias_columns
from shelfcast.llm.arrays import (
    flatten_list_array,
    iter_text_chunks,
    text_slices,
    to_list_array,
)
from shelfcast.llm.frames import map_batches, materialize_shared
from shelfcast.llm.network import Network, fit_network
from shelfcast.llm.random_indexing import (
    NUM_FEATURES,
    WordVectors,
    learn_word_vectors,
    extract_pooled_features,
)
from shelfcast.llm.skew import deterministic_uniform
from shelfcast.operators.ranking import deduplicate_by_key
from shelfcast.scratch import scratch_scope

MAX_TRAINING_ROWS = 30_000
# Below 0.5 to favour recall: dropping a good document is worse than keeping a borderline one.
MIN_SCORE = 0.3


class QualityModel(NamedTuple):
    """The word vectors and network used for scoring. The model is fixed-size and picklable."""

    vectors: WordVectors
    network: Network


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, vectors: WordVectors, max_rows: int, seed: int
) -> pa.Table:
    """Return ``label`` and ``features`` for a seeded sample of labelled documents, sorted by the random ``draw``."""
    valid_labels = labels.select(
        "doc_id", col("quality").cast("double").alias("label")
    ).filter("label IN (0, 1)")
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    candidates = doc_labels.join(docs.select("doc_id"), "doc_id", "semi").withColumn(
        "draw", deterministic_uniform(seed, "doc_id")
    )
    sample = broadcast(
        materialize_shared(candidates.orderBy("draw", "doc_id").limit(max_rows))
    )
    texts = docs.select("doc_id", col("text").alias("text")).join(sample, "doc_id")
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors._asdict())

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            features = extract_pooled_features(
                WordVectors(**broadcast_vectors.value), chunk["text"]
            )
            feature_array = to_list_array(
                features.astype(np.float32).ravel(), np.full(len(chunk), NUM_FEATURES)
            )
            yield chunk.drop_columns("text").append_column("features", feature_array)

    texts = texts.select(
        "draw", "label", *alias_columns(text_hash=xxhash64("text")), "text"
    )
    features_df = map_batches(
        texts,
        extract_features,
        "draw double, label double, text_hash long, features array<float>",
    )
    examples = (
        deduplicate_by_key(features_df, ["draw"], ["text_hash"])
        .toArrow()
        .sort_by("draw")
    )
    broadcast_vectors.destroy()
    return examples


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> QualityModel:
    """Learn word vectors from all documents and train the network on at most ``max_training_rows`` labelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Other values, ids with conflicting labels and ids
    with no matching document are ignored, and duplicate ids count once. Features come from the text only.
    If either class is missing, every document scores the smoothed positive rate (0.5 if there are no labels).
    """
    vectors = learn_word_vectors(docs, seed)
    with scratch_scope(docs.sparkSession):
        examples = _sample_training_examples(
            docs, labels, vectors, max_training_rows, seed
        )
    features = flatten_list_array(examples["features"])[0].reshape(-1, NUM_FEATURES)
    return QualityModel(
        vectors, fit_network(features, examples["label"].to_numpy(), seed)
    )


def _quality_score_column(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(
        model.vectors._asdict()
    )
    network = model.network

    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        vectors = WordVectors(**broadcast_vectors.value)
        scores = [
            network.probabilities(extract_pooled_features(vectors, texts[rows]))
            for rows in text_slices(texts)
        ]
        return pa.array(np.concatenate([[], *scores]))

    return predict_quality("text")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a row's full text is of good quality. Does not require a shuffle.

    Rows are scored independently, and all texts with no words get the same score.
    """
    return docs.withColumn("score", _quality_score_column(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return docs.filter(_quality_score_column(docs, model) >= min_score)
