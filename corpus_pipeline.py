"""Pipeline from raw documents to packed training sequences: filter, deduplicate, pack.

Every stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All stages except
the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundloom.llm.corpus import read_table, resolve_tokenizer_path
from fundloom.llm.exact_dedup import drop_exact_duplicates
from fundloom.llm.packing import list_pieces, pack_sequences
from fundloom.llm.quality import drop_low_quality
from fundloom.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER, toxicity_model
from fundloom.llm.simhash import drop_near_duplicates
from fundloom.llm.toxicity import drop_toxic
from fundloom.session import materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or atypical for their language."""
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop likely toxic documents. The model trains on the labelled documents in `data_dir`, including dropped ones."""
    return drop_toxic(docs, toxicity_model(spark, data_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of similar SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document segment."""
    return list_pieces(
        pack_sequences(
            docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
        )
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results in shared storage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize_as_parquet(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
