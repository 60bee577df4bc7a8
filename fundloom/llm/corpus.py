"""Shared Spark-side helpers: table loading, text expressions, folds, sampling and tokenizer paths."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.sql import literal
from fundloom.sources.storage import join_path, escape_glob

TEXT = "make_valid_utf8(coalesce(string(text), ''))"
WORD = r"[^\x20\x09-\x0D]+"

_SAMPLE_BUCKETS = 1 << 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from a corpus directory."""
    return spark.read.parquet(escape_glob(join_path(data_dir, f"{name}.parquet")))


def extract_words(text: str) -> str:
    """Split `text` on ASCII whitespace into an array of non-empty words."""
    return f"regexp_extract_all({text}, {literal(WORD)}, 0)"


def in_fold(fold: int, num_folds: int) -> str:
    """Check whether a row is in `fold`, based on the CRC32 of `doc_id`. Rows with a null id are in no fold."""
    return f"(crc32(string(doc_id)) % {num_folds} <=> {fold})"


def in_sample(key: str, fraction: str | float) -> str:
    """Check whether a row is in a deterministic sample of about `fraction` of all rows, based on the hash of `key`."""
    return f"pmod(xxhash64({key}), {_SAMPLE_BUCKETS}) < {fraction} * {_SAMPLE_BUCKETS}"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve a vocabulary file in `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`. Only the driver needs the file."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR."
        )
    return Path(tokenizer_dir) / name
