"""Training a toxicity model on labelled documents: its lexicon, fuzzy-match allowlist and score weights."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.sql import exprs
from fundloom.llm.batches import lengths_to_offsets, slice_batches
from fundloom.llm.corpus import TEXT, in_sample, extract_words
from fundloom.llm.lexicon import MAX_TERM_LENGTH, STEM_WILDCARD, Lexicon
from fundloom.llm.logistic import fit_logistic
from fundloom.llm.toxicity import (
    SCORE_FEATURES,
    SCORE_PRIOR,
    Term,
    ToxicityModel,
    abuse_evidence,
    tokenize_and_normalize,
)
from fundloom.operators.joins import broadcast_if_small, join_skewed
from fundloom.operators.rows import block_filter_pushdown
from fundloom.session import materialize_as_parquet

# A term must be at least this many times as frequent in toxic documents as in clean ones.
MIN_RATE_RATIO = 20
STEM_LENGTHS = range(3, 9)
# Prior fraction of a term's toxic occurrences that are misspelled, applied even if the training data has none.
MISSPELLED_SHARE = 0.5

_DEDUP_SIGNATURES = 6
_WORD_COUNT_AGGS = (
    "sum(toxic) AS toxic",
    "sum(clean) AS clean",
    "min(first) AS first",
    "max(last) AS last",
)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[Term] = (),
    max_terms: int = 20_000,
    max_examples: int = 500_000,
) -> ToxicityModel:
    """Fit a model on the documents that have a row in `labels` (`doc_id`, and `toxic` as 0 or 1).

    The lexicon is `known_terms` plus the words and stems that are significantly more frequent in toxic documents.
    `max_terms` caps the model size, keeping the most significant terms and the most frequent allowlist words. Null
    labels are ignored, and conflicting labels resolve to toxic. With no labels, only `known_terms` are used.

    If more than `max_examples` ids are labelled, a deterministic sample of about that size is used. The sampled
    labels can then be broadcast, so that training does not shuffle the corpus.
    """
    doc_labels_df = materialize_as_parquet(
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(*exprs("max(int(toxic)) > 0 AS label"))
    )
    sample_df = doc_labels_df.where(
        in_sample("doc_id", f"{max_examples} / {max(doc_labels_df.count(), 1)}")
    )
    labelled_df = docs.selectExpr("doc_id", f"{TEXT} AS text").join(
        broadcast_if_small(sample_df), "doc_id"
    )
    examples_df = _deduplicate_examples(labelled_df)

    partial_counts_df = examples_df.mapInArrow(
        _count_words, "word string, toxic long, clean long, first long, last long"
    )
    word_counts_df = materialize_as_parquet(
        partial_counts_df.groupBy("word").agg(*exprs(*_WORD_COUNT_AGGS))
    )
    toxic_total, clean_total = (
        max(total or 0, 1)
        for total in word_counts_df.selectExpr("sum(toxic)", "sum(clean)").first()
    )
    learned_terms = _prune_redundant_stems(
        _select_significant_terms(word_counts_df, toxic_total, clean_total, max_terms),
        clean_total / toxic_total,
    )
    for term in known_terms:
        learned_terms.pop(term.spelling, None)

    fuzzy_matches_df = materialize_as_parquet(
        _find_misspellings(
            word_counts_df, [*learned_terms, *(term.spelling for term in known_terms)]
        )
    )
    is_benign = (
        f"clean > 1 AND toxic * {clean_total / toxic_total}D < {MIN_RATE_RATIO} * clean"
    )
    allowlist_df = (
        fuzzy_matches_df.where(is_benign)
        .orderBy(F.desc("clean"), "word")
        .limit(max_terms)
    )
    misspelled_rows = (
        fuzzy_matches_df.join(allowlist_df, "word", "left_anti")
        .groupBy("term")
        .sum("toxic", "clean")
        .collect()
    )
    misspelled_counts = defaultdict(
        lambda: (0, 0), {term_id: counts for term_id, *counts in misspelled_rows}
    )
    terms = []
    for term_id, (spelling, (toxic_count, clean_count)) in enumerate(
        learned_terms.items()
    ):
        weight = _compute_term_weight(
            toxic_count, clean_count, clean_total / toxic_total
        )
        misspelled_weight = _compute_term_weight(
            misspelled_counts[term_id][0] + MISSPELLED_SHARE * toxic_count,
            misspelled_counts[term_id][1],
            clean_total / toxic_total,
        )
        terms.append(Term(spelling, weight, min(weight, misspelled_weight)))
    model = ToxicityModel(
        [*terms, *known_terms], [row.word for row in allowlist_df.collect()]
    )

    evidence_df = block_filter_pushdown(
        examples_df.select(
            "label", abuse_evidence(F.col("text"), model).alias("evidence")
        ),
        "evidence",
    )
    features_df = evidence_df.selectExpr(
        "label", *(f"{feature} AS {name}" for name, feature in SCORE_FEATURES.items())
    )
    return replace(model, weights=fit_logistic(features_df, SCORE_PRIOR))


def min_hashes(hashes: Column, n_permutations: int) -> Column:
    """Compute the MinHash values of a non-null array: the minimum `hash ^ xxhash64(n)` for each n < `n_permutations`.

    An empty array gives an empty result.
    """

    def min_hash_batch(arrays: pa.Array, masks: pa.Array) -> pa.Array:
        values = arrays.flatten().to_numpy()
        lengths = arrays.value_lengths().to_numpy()
        starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
        minima = np.column_stack(
            [np.minimum.reduceat(values ^ mask, starts) for mask in masks[0].as_py()]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets((lengths > 0) * n_permutations).astype(np.int32),
            minima.ravel(),
        )

    return F.arrow_udf(min_hash_batch, "array<long>")(
        hashes, F.array(*(F.xxhash64(F.lit(n)) for n in range(n_permutations)))
    )


def _deduplicate_examples(labelled_df: DataFrame) -> DataFrame:
    """Drop near-duplicate examples, so that the rare words of a heavily duplicated toxic text do not become terms.

    Each signature is an LSH band of two MinHash values over the text's word trigrams. Near-duplicates share some
    signatures even after light editing, while unrelated texts almost never do.
    """
    df = block_filter_pushdown(
        labelled_df.selectExpr("*", f"{extract_words('text')} AS words"), "words"
    )
    trigrams_expr = "transform(words, (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2))) AS triples"
    df = block_filter_pushdown(
        df.selectExpr("doc_id", "text", "label", trigrams_expr), "triples"
    )
    df = df.withColumn("minima", min_hashes(F.col("triples"), 2 * _DEDUP_SIGNATURES))
    min_hash_exprs = [f"get(minima, {n})" for n in range(2 * _DEDUP_SIGNATURES)]
    signatures_sql = ", ".join(
        f"xxhash64(label, {a}, {b})"
        for a, b in zip(min_hash_exprs[::2], min_hash_exprs[1::2])
    )
    df = df.selectExpr(
        "* EXCEPT (triples, minima)", f"array({signatures_sql}) AS signatures"
    )
    df = materialize_as_parquet(
        df.selectExpr("*", "monotonically_increasing_id() AS row")
    )

    signatures_df = df.selectExpr("doc_id", "row", "explode(signatures) AS signature")
    canonical_df = signatures_df.groupBy("signature").agg(
        *exprs("min(struct(doc_id, row)).row AS original")
    )
    duplicates_df = materialize_as_parquet(
        join_skewed(signatures_df, canonical_df, ["signature"])
        .where("row != original")
        .select("row")
        .distinct()
    )
    return df.join(broadcast_if_small(duplicates_df), "row", "left_anti").select(
        "row", "text", "label"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document frequencies, and the first and last toxic row ids containing it."""
    for batch in slice_batches(batches):
        words = tokenize_and_normalize(batch["text"])[1].counted()[0]
        doc_indices, vocab_size = words.owners(), len(words.distinct)
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)[doc_indices]
        toxic_codes, toxic_row_ids = (
            words.codes[is_toxic],
            batch["row"].to_numpy()[doc_indices[is_toxic]],
        )
        first_row = np.full(vocab_size, np.iinfo(np.int64).max)
        last_row = np.full(vocab_size, -1)
        np.minimum.at(first_row, toxic_codes, toxic_row_ids)
        np.maximum.at(last_row, toxic_codes, toxic_row_ids)
        counts = [
            np.bincount(codes, minlength=vocab_size)
            for codes in (toxic_codes, words.codes[~is_toxic])
        ]
        yield pa.record_batch(
            [words.distinct, *counts, first_row, last_row],
            ["word", "toxic", "clean", "first", "last"],
        )


def _select_significant_terms(
    word_counts_df: DataFrame, toxic_total: int, clean_total: int, max_terms: int
) -> dict[str, tuple[int, int]]:
    """Return the toxic and clean counts of the words and stems that pass a likelihood-ratio test.

    A term must occur in more than one toxic example. The threshold grows with the amount of toxic text, to
    correct for multiple comparisons.
    """
    stem_lengths_expr = f"filter(sequence({STEM_LENGTHS[0]}, {STEM_LENGTHS[-1]}), n -> n <= length(word))"
    candidates_expr = f"array_append(transform({stem_lengths_expr}, n -> left(word, n) || '{STEM_WILDCARD}'), word)"
    valid_words_df = word_counts_df.where(
        f"length(word) BETWEEN 1 AND {MAX_TERM_LENGTH} AND NOT contains(word, '{STEM_WILDCARD}')"
    )
    terms_df = (
        valid_words_df.selectExpr("*", f"explode({candidates_expr}) AS term")
        .groupBy("term")
        .agg(*exprs(*_WORD_COUNT_AGGS))
    )
    log_likelihood_ratio = " + ".join(
        f"if({name} > 0, {name} * ln({name} / (toxic + clean) / {total / (toxic_total + clean_total)}D), 0)"
        for name, total in (("toxic", toxic_total), ("clean", clean_total))
    )
    significant_df = terms_df.where(
        f"first < last AND toxic * {clean_total / toxic_total}D >= {MIN_RATE_RATIO} * (clean + 0.5D)"
    )
    significant_df = significant_df.selectExpr(
        "*", f"{log_likelihood_ratio} AS surprise"
    ).where(f"surprise >= {math.log(toxic_total)}")
    top_terms_df = significant_df.orderBy(F.desc("surprise"), "term").limit(max_terms)
    return {row.term: (row.toxic, row.clean) for row in top_terms_df.collect()}


def _prune_redundant_stems(
    term_counts: dict[str, tuple[int, int]], class_ratio: float
) -> dict[str, tuple[int, int]]:
    """Subtract the occurrences covered by more specific terms from each stem, and drop stems left with zero weight."""
    retained = {}
    covered_counts = defaultdict(lambda: np.zeros(2, int))
    for term in sorted(
        term_counts, key=lambda term: (term.endswith(STEM_WILDCARD), -len(term), term)
    ):
        toxic_count, clean_count = (term_counts[term] - covered_counts[term]).tolist()
        if _compute_term_weight(toxic_count, clean_count, class_ratio):
            retained[term] = (toxic_count, clean_count)
            for length in range(1, len(term.removesuffix(STEM_WILDCARD)) + 1):
                covered_counts[term[:length] + STEM_WILDCARD] += retained[term]
    return retained


def _find_misspellings(word_counts_df: DataFrame, spellings: list[str]) -> DataFrame:
    """Return the training words within a small, non-zero edit distance of a term, with its index as `term`."""
    lexicon = Lexicon(spellings)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_ids, edit_distances = lexicon.match(batch["word"])
            yield batch.append_column("term", pa.array(term_ids)).filter(
                (term_ids >= 0) & (edit_distances > 0)
            )

    return word_counts_df.select("word", "toxic", "clean").mapInArrow(
        match_batches, "word string, toxic long, clean long, term long"
    )


def _compute_term_weight(
    toxic_count: float, clean_count: float, class_ratio: float
) -> float:
    """Return a weight that is 0 below `MIN_RATE_RATIO`, 0.5 at it, and approaches 1 as the rate ratio grows.

    `class_ratio` is the ratio of clean text to toxic text.
    """
    rate_ratio = toxic_count * class_ratio / (clean_count + 0.5)
    return (
        rate_ratio / (rate_ratio + MIN_RATE_RATIO)
        if rate_ratio >= MIN_RATE_RATIO
        else 0.0
    )
