"""Predefined queries that run each corpus operator over a full table in a data directory.

Each query takes ``(spark, data_dir)``. The tables are ``documents`` (doc_id, text, source),
``labels`` (doc_id, quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
The ``.sql`` files here are DuckDB reference queries that tests use to check a result, or its deterministic columns.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    length,
    lit,
    size,
    substr,
    when,
)

from shelfcast.functions.columns import alias_columns
from shelfcast.llm import block_search, licenses, packing, quality, warc
from shelfcast.llm.embedding_dedup import cluster_embeddings
from shelfcast.llm.jaccard import cluster_by_jaccard
from shelfcast.llm.language_model import score_documents, train_language_model
from shelfcast.llm.mixing import plan_source_mix
from shelfcast.llm.sharding import assign_shards
from shelfcast.llm.token_corpus import tokenize_corpus
from shelfcast.operators.ranking import build_ordinal_encodings
from shelfcast.scratch import create_scratch_dir
from shelfcast.sources.inputs import input_path

# The license report counts exact matches of these phrases.
COUNTED_PHRASES = ("mit license", "apache license", "general public license")
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
SHARDS = 24
# Storage overhead per document, in addition to its text.
ID_BYTES = 8


def load_sql(name: str) -> str:
    """Load a ``.sql`` file from this package as a single statement, with ``folded_texts`` defined as a CTE."""
    cte, body = (
        Path(__file__).with_name(f"{file}.sql").read_text("utf-8")
        for file in ("folded_texts", name)
    )
    return f"WITH folded_texts AS (\n{cte})\nSELECT * FROM (\n{body})\n"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _is_quality_holdout() -> Column:
    return _fold_id(5) == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the fixed 20% holdout used to evaluate the classifier."""
    return read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    # Prefix a digit so that null becomes a string that sorts after all other values.
    sort_key = coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))
    encodings = build_ordinal_encodings(
        docs.select(sort_key.alias("source")), ["source"]
    )["source"]
    source = when(col("value") != "1", substr("value", lit(2)))
    return encodings.select(*alias_columns(source=source, weight=col("code") % 3 + 1))


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces and add ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = packing.tokenize_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_ID)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix weighted by ``assign_cyclic_weights``."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_source_mix(
        docs, assign_cyclic_weights(docs), budget_share=1.0, max_epochs=3
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        expr("size * copies AS taken"),
        "copies",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions, and the count and span of its exact ``COUNTED_PHRASES`` matches."""
    scanned = licenses.scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    exact_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(*COUNTED_PHRASES),
    )
    report_cols = alias_columns(
        n_base=size(exact_matches).cast("long"),
        first_word=array_min(exact_matches["word"]),
        last_word=array_max(exact_matches["word"]),
        base_labels=array_join(licenses.distinct_labels(exact_matches), ","),
        labels=array_join("labels", ","),
    )
    return scanned.select("doc_id", "n_words", *report_cols, "score")


def warc_revisits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and return the records."""
    path = f"{output_dir or create_scratch_dir(spark)}/archives"
    warc.write_archives(
        warc.pages_to_captures(read_table(spark, data_dir, "pages")), path, min_bytes=0
    )
    records = warc.resolve_revisits(warc.read_archives(spark, path, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for each vector whose id is divisible by 100."""
    vectors = block_search.quantize_embeddings(
        read_table(spark, data_dir, "embeddings"), scale=1024
    )
    return block_search.search(
        block_search.build_index(vectors), vectors.filter("vec_id % 100 = 0"), k=10
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their four-word shingle sets, with a threshold of 0.85."""
    return cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, using a classifier trained without the ``held_out`` labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, quality.train_quality_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= quality.MIN_SCORE).cast("int")
    return scored.select(
        "doc_id",
        *alias_columns(
            held_out=_is_quality_holdout(), score=col("score"), predicted=predicted
        ),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and cluster within its label, with a cosine similarity threshold of 0.93."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained without the ``held_out`` fold (one of seven)."""
    corpus = tokenize_corpus(
        read_table(spark, data_dir, "documents"), trains=_fold_id(7) != 2
    )
    model = train_language_model(corpus)
    held_out, train_tokens = alias_columns(
        held_out=~col("trains"), train_tokens=lit(model.tokens).cast("long")
    )
    scores = score_documents(corpus, model)
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    pieces = build_token_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum.

    Shards are balanced by row count. The number of shards is fixed, so ``grown_shard`` is always null.
    """
    sharded = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest_cols = alias_columns(
        size=length(text_bytes).cast("long") + ID_BYTES,
        text_crc32=crc32(text_bytes),
        law=lit("rows"),
    )
    return sharded.select(
        "doc_id",
        *manifest_cols,
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
