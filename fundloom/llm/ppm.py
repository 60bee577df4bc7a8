"""Language-model scoring with prediction by partial matching (Cleary and Witten 1984; escape method D, Howard 1993).

A text is encoded byte by byte: each word with A-Z lowercased and a trailing space, then an end-of-text marker. Each
byte is predicted from the longest context in which it was observed. Every longer context adds an escape cost, and
the bytes observed in it are excluded from the shorter contexts.

An n-gram is a byte plus its context, packed into one integer with the predicted byte in the lowest bits. Masking
off the highest byte therefore moves from a node of the context trie to its parent.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundloom.llm.batches import (
    Tokens,
    to_normalized_word_bytes,
    split_words,
    lookup_sorted,
)
from fundloom.llm.corpus import TEXT
from fundloom.llm.vocabulary import (
    BROADCAST_BYTES,
    TokenValues,
    count_tokens,
    sum_token_values,
)
from fundloom.session import materialize_as_parquet

MAX_ORDER = 5
GRAMS_PER_SHARD = 200_000

# This byte never occurs in valid UTF-8. It marks the end of a text and pads the context before its start.
_BOUNDARY_BYTE = 0xFF
_SLICE_BYTES = 2 << 20

Level = tuple[np.ndarray, np.ndarray]


def score_documents(
    docs: DataFrame,
    held_out: str = "false",
    order: int = 4,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Score every document with a model trained on the rows where the SQL predicate `held_out` is not true.

    Returns `doc_id`, `held_out`, the log10 probability `score`, `bits_per_byte`, and a word-unigram baseline with
    add-half smoothing: `n_tokens` (words plus the end marker), `n_known` (tokens seen in training), `train_tokens`
    and `base_score`. An empty text is scored on its end marker only. With no training rows, every byte costs 8 bits.

    All counts are exact and nothing is pruned; `broadcast_bytes` affects only the query plan.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    texts_df = docs.selectExpr(
        "doc_id", f"{TEXT} AS text", f"({held_out}) IS NOT TRUE AS train"
    )
    extract_ngrams = partial(_extract_ngrams, order)
    ngrams_df = materialize_as_parquet(
        count_tokens(texts_df, extract_ngrams, "long", _SLICE_BYTES)
    )
    words_df = materialize_as_parquet(
        count_tokens(texts_df, _split_lowercase_words, "string")
    )

    n_train_docs = texts_df.where("train").count()
    word_stats = words_df.selectExpr(
        "coalesce(sum(train_count), 0) AS tokens", "count_if(train_count > 0) AS types"
    ).first()
    train_tokens = word_stats.tokens + n_train_docs
    train_types = word_stats.types + (n_train_docs > 0)

    code_lengths_df = materialize_as_parquet(
        compute_code_lengths(ngrams_df, order)
    ).selectExpr("*", "1 AS n_bytes")
    words_df = words_df.selectExpr(
        "*",
        "1 AS n_words",
        "sign(train_count) AS known",
        "log10(train_count + 0.5D) AS mass",
    )
    totals_df = sum_token_values(
        texts_df,
        TokenValues(extract_ngrams, code_lengths_df, ["bits", "n_bytes"]),
        TokenValues(_split_lowercase_words, words_df, ["n_words", "known", "mass"]),
        broadcast_bytes=broadcast_bytes,
        slice_bytes=_SLICE_BYTES,
    )
    return totals_df.selectExpr(
        "doc_id",
        "NOT train AS held_out",
        "bigint(n_words) + 1 AS n_tokens",
        f"bigint(known) + {int(n_train_docs > 0)} AS n_known",
        f"bigint({train_tokens}) AS train_tokens",
        f"mass + log10({n_train_docs + 0.5}) - (n_words + 1) * log10({train_tokens + 0.5 * (train_types + 1)}) AS base_score",
        "-bits * log10(2) AS score",
        "bits / n_bytes AS bits_per_byte",
    )


def compute_code_lengths(ngrams_df: DataFrame, order: int) -> DataFrame:
    """Compute the code length in `bits` of each n-gram in a table produced by `count_tokens`.

    The trie is split two levels above its leaves and hash-partitioned by subtree. A subtree holds at most 256 ** 3
    n-grams regardless of corpus size. The shared upper level, at most 256 ** (order - 2) counts, is sent to every task.
    """
    split_depth = max(order - 2, 0)
    roots_df = (
        ngrams_df.where("train_count > 0")
        .selectExpr(f"token & {_byte_mask(split_depth + 1)} AS gram")
        .distinct()
    )
    shared_counts = (
        roots_df.selectExpr(f"gram & {_byte_mask(split_depth)} AS gram")
        .groupBy("gram")
        .count()
        .toArrow()
        .sort_by("gram")
    )
    shared_level = (shared_counts["gram"].to_numpy(), shared_counts["count"].to_numpy())

    def score_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("token")
        tokens = shard["token"].to_numpy()
        counts = shard["train_count"].to_numpy()
        levels = [(tokens[counts > 0], counts[counts > 0])]
        for length in range(order, 0, -1):
            # Update exclusion: a shorter context counts a byte once per longer context that escaped on it.
            parents = levels[-1][0] & _byte_mask(length)
            levels.append(
                shared_level
                if length == split_depth
                else np.unique(parents, return_counts=True)
            )
        return shard.select(["token", "frequency"]).append_column(
            "bits", pa.array(_bits(tokens, levels))
        )

    n_shards = max(math.ceil(ngrams_df.count() / GRAMS_PER_SHARD), 1)
    sharded_df = ngrams_df.selectExpr(
        "*",
        f"pmod(xxhash64(shiftright(token, 8) & {_byte_mask(split_depth)}), {n_shards}) AS shard",
    )
    return sharded_df.groupBy("shard").applyInArrow(
        score_shard, "token long, frequency long, bits double"
    )


def _bits(ngrams: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Compute code lengths by backing off through `levels`, which holds sorted n-grams and counts, longest first."""
    bits = np.zeros(len(ngrams))
    pending = np.ones(len(ngrams), bool)
    n_excluded_symbols = np.zeros(len(ngrams))
    longer_ngrams = ngrams[:0]
    for length, (level_ngrams, level_counts) in zip(range(len(levels), 0, -1), levels):
        context = (ngrams >> 8) & _byte_mask(length - 1)
        longer_context = (ngrams >> 8) & _byte_mask(length)
        excluded_count = _sum_by_context(
            longer_ngrams,
            lookup_sorted(
                level_ngrams, level_counts, longer_ngrams & _byte_mask(length)
            ),
            longer_context,
        )
        total = _sum_by_context(level_ngrams, level_counts, context) - excluded_count
        n_symbols = _sum_by_context(level_ngrams, np.ones(len(level_ngrams)), context)
        count = lookup_sorted(level_ngrams, level_counts, ngrams & _byte_mask(length))

        active = pending & (total > 0)
        adjusted_count = np.where(
            count > 0, count - 0.5, (n_symbols - n_excluded_symbols) / 2
        )
        bits[active] -= np.log2(adjusted_count[active] / total[active])
        pending &= count == 0
        longer_ngrams = level_ngrams
        n_excluded_symbols = n_symbols
    bits[pending] += np.log2(256 - n_excluded_symbols[pending])
    return bits


def _sum_by_context(
    ngrams: np.ndarray, values: np.ndarray, query_contexts: np.ndarray
) -> np.ndarray:
    contexts, inverse = np.unique(ngrams >> 8, return_inverse=True)
    return lookup_sorted(contexts, np.bincount(inverse, values), query_contexts)


def _byte_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _split_lowercase_words(texts: pa.Array) -> Tokens:
    return split_words(pc.ascii_lower(texts))


def _extract_ngrams(order: int, texts: pa.Array) -> Tokens:
    data, word_offsets, word_bounds = to_normalized_word_bytes(texts)
    offsets = word_offsets[word_bounds]
    data = np.insert(data, offsets[1:], _BOUNDARY_BYTE)
    bounds = offsets + np.arange(len(offsets))
    padded = np.concatenate([np.full(7, _BOUNDARY_BYTE, np.uint8), data])
    ngrams = np.ndarray(len(data), ">i8", padded, strides=(1,)) & _byte_mask(order + 1)
    for position in range(order):
        indices_to_pad = bounds[:-1][np.diff(bounds) > position] + position
        ngrams[indices_to_pad] |= _byte_mask(order + 1) ^ _byte_mask(position + 1)
    return Tokens.of(pa.array(ngrams), bounds)
