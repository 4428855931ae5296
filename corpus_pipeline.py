"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes all rows
of ``docs``. All stages except the last preserve the input columns. Null texts are treated as empty
strings, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import queries
from shelfcast.llm.frames import materialize_shared
from shelfcast.llm.jaccard import drop_near_duplicates
from shelfcast.llm.mixing import build_mixed_corpus
from shelfcast.llm.packing import pack_pieces
from shelfcast.llm.quality import filter_by_quality, train_quality_model


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in ``sf_dir`` and drop the documents it rejects."""
    return filter_by_quality(
        docs, train_quality_model(docs, queries.read_training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.8."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, up to three epochs, so its share of words matches its weight."""
    return build_mixed_corpus(
        docs, queries.assign_cyclic_weights(docs), budget_share=1.0, max_epochs=3
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, including repeats, with its sequence position and token ``ids``."""
    packed = pack_pieces(queries.build_token_pieces(docs), queries.SEQUENCE_TOKENS)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("near_duplicates", deduplicate),
    ("source_mix", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_shared(stage(spark, docs, sf_dir))
    return docs
