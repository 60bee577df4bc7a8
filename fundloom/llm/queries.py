"""Corpus jobs that read the `documents`, `labels` and `pages` Parquet tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundloom.llm.corpus import in_fold, read_table, resolve_tokenizer_path
from fundloom.llm.exact_dedup import find_exact_duplicates
from fundloom.llm.html_extraction import extract_main_text, fit_block_classifier
from fundloom.llm.language_id import fit_language_model, identify_languages
from fundloom.llm.packing import list_pieces, pack_sequences
from fundloom.llm.ppm import score_documents
from fundloom.llm.quality import assess_quality
from fundloom.llm.sentence_pieces import encode_texts
from fundloom.llm.simhash import find_near_duplicates
from fundloom.llm.token_counts import count_document_tokens
from fundloom.llm.toxicity import ToxicityModel, score_toxicity
from fundloom.llm.toxicity_training import fit_toxicity

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1
CONTEXT_LIMIT = 4096

# Predicates for the documents that are held out of each model's training set for evaluation.
LIKELIHOOD_HELD_OUT = in_fold(1, 5)
TOXICITY_HELD_OUT = in_fold(0, 5)
LANGUAGE_HELD_OUT = in_fold(2, 4)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a byte-level PPM model of the corpus and a word-unigram baseline."""
    return score_documents(
        read_table(spark, data_dir, "documents"), LIKELIHOOD_HELD_OUT
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of every document piece."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return list_pieces(
        pack_sequences(
            read_table(spark, data_dir, "documents"), tokenizer_path, END_OF_DOCUMENT_ID
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labelled documents."""
    scores_df = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scores_df.selectExpr(
        "doc_id",
        f"{TOXICITY_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "n_hits",
        "n_misspelled",
        "n_quoted",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups_df.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_classifier(pages))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_model(docs.where(f"NOT {LANGUAGE_HELD_OUT}"))
    )
    return predictions_df.selectExpr(
        "doc_id", f"{LANGUAGE_HELD_OUT} AS held_out", "lang_pred", "score", "ambiguous"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context limit."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    counts_df = count_document_tokens(
        read_table(spark, data_dir, "documents"), model_path
    )
    return counts_df.selectExpr("*", f"n_tokens > {CONTEXT_LIMIT} AS over_limit")


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, and whether they round-trip to the original text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded_df = encode_texts(
        read_table(spark, data_dir, "documents"), model_path, verify=True
    )
    return encoded_df.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "round_trip"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, and whether it passes the quality filter."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, with the largest id in each group as the one to keep."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the `labels` table, excluding the held-out fold."""
    train_labels_df = read_table(spark, data_dir, "labels").where(
        f"NOT {TOXICITY_HELD_OUT}"
    )
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)
