"""Queries that run the corpus operators with production parameters on Parquet tables.

The dataset directory contains `documents` (doc_id, text, source, ...), `benchmark` (item_id, text)
and `labels` (doc_id, quality, toxic). Queries return digests in place of large operator outputs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    log2,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.frames import text_bytes
from tillhouse.llm.lattice import Pieces
from tillhouse.llm.lm_scoring import score_documents
from tillhouse.llm.packing import split_into_pieces, pack_pieces
from tillhouse.llm.passage_dedup import remove_repeated_passages
from tillhouse.llm.quality_classifier import fit_quality_model, score_quality
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.sharding import assign_shards, document_size
from tillhouse.llm.simhash import simhash_groups
from tillhouse.llm.spans import covered_length
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tillhouse.operators.spreading import spread
from tillhouse.sources.datasets import get_table_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SHARDS = 8


def read_corpus_table(spark: SparkSession, dataset: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(dataset, table_name))


def documents(spark: SparkSession, dataset: str) -> DataFrame:
    return spread(read_corpus_table(spark, dataset, "documents"))


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def decontamination(spark: SparkSession, dataset: str) -> DataFrame:
    """Report each document's benchmark overlap: its size, matching items and location."""
    benchmark = read_corpus_table(spark, dataset, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents(spark, dataset), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_classifier(spark: SparkSession, dataset: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = documents(spark, dataset)
    held_out = _in_fold(0, of=5)
    n_bytes = length(text_bytes())
    size_bucket = floor(log2(n_bytes + 1))
    is_ascii = n_bytes == length("text")
    metadata = [size_bucket, is_ascii]
    model = fit_quality_model(
        docs, _read_labels(spark, dataset, "quality", held_out), metadata
    )
    return _select_predictions(
        score_quality(docs, model, metadata), "quality_score", held_out, 0.3
    )


def simhash_dedup(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return simhash_groups(documents(spark, dataset)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def passage_dedup(spark: SparkSession, dataset: str) -> DataFrame:
    """Remove passages of 50 or more words that have a near duplicate in an earlier document."""
    return remove_repeated_passages(documents(spark, dataset)).select(
        "doc_id", *_removal_stats_columns(), "removed_spans", "source_ids", "kept_text"
    )


def lm_scoring(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute document log probabilities, holding out a seventh of the documents from training."""
    held_out = _in_fold(2, of=7)
    vocabulary = Pieces.load(get_tokenizer_path(PIECE_VOCABULARY))
    scored_df = score_documents(
        documents(spark, dataset), vocabulary, training=~held_out
    )
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), *scored_df.columns[1:]
    )


def sharding(spark: SparkSession, dataset: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, contiguous by id."""
    digests_df = read_corpus_table(spark, dataset, "documents").select(
        "doc_id",
        document_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    # Adding a shard moves every equal-size boundary, so no assignment is guaranteed for that case.
    grown_shard = lit(None).cast("int")
    return assign_shards(digests_df, SHARDS, col("size")).withColumn(
        "grown_shard", grown_shard
    )


def best_fit_packing(spark: SparkSession, dataset: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position."""
    docs = documents(spark, dataset)
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    pieces_df = split_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_rules(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's statistics and whether it and its host pass the quality rules."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    reason_cols = ["rules_failed", "host", "host_failure_rate", "host_failed"]
    flagged_df = apply_quality_rules(documents(spark, dataset))
    return flagged_df.select("doc_id", *stat_cols, "base_failed", "kept", *reason_cols)


def toxicity(spark: SparkSession, dataset: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = documents(spark, dataset)
    held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(docs, _read_labels(spark, dataset, "toxic", held_out))
    return _select_predictions(
        score_toxicity(docs, model), "toxicity_score", held_out, 0.7
    )


def suffix_dedup(spark: SparkSession, dataset: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and return a digest of the rest."""
    kept_sha256 = sha2(coalesce("kept_bytes", lit(b"")), 256).alias("kept_sha256")
    deduplicated_df = remove_repeated_bytes(documents(spark, dataset))
    return deduplicated_df.select("doc_id", *_removal_stats_columns(), kept_sha256)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, given `of` folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _read_labels(
    spark: SparkSession, dataset: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_corpus_table(spark, dataset, "labels").filter(~held_out)
    return labels.select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    scored_df: DataFrame, score_col: str, held_out: Column, threshold: float
) -> DataFrame:
    predictions_df = scored_df.select(
        "doc_id", held_out, score_col, (col(score_col) >= threshold).cast("int")
    )
    return predictions_df.toDF("doc_id", "held_out", "score", "predicted")


def _removal_stats_columns() -> list[Column]:
    return [
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        covered_length(col("removed_spans")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
    ]
