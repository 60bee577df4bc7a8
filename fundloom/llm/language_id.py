"""Language identification with error-correcting output codes (Dietterich and Bakiri 1995).

Each language has a codeword, and each bit has a binary naive Bayes classifier over hashed character n-grams. A
text is assigned the language whose codeword has the lowest loss against the classifier margins, with each bit
weighted by its accuracy for that language (loss-weighted decoding, Escalera et al. 2010).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs, literals
from fundloom.llm.batches import (
    SLICE_BYTES,
    to_code_points,
    segment_sums,
    slice_batches,
    split_words,
)
from fundloom.llm.corpus import TEXT, in_sample
from fundloom.session import materialize_as_parquet

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_BITS = 31
MAX_NGRAM_LENGTH = 4

_UNANIMOUS_MARGIN = 6
_FEATURE_BITS = 18
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier based on error-correcting output codes.

    `code` (entries +1 or -1) and `reliability` have one row per language, and `weights` has one row per feature.
    All three have one column per bit.
    """

    languages: Sequence[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each classifier's margin for each text, and a mask of the texts that contain a letter.

        The margin is a weighted mean of bounded per-word scores, with repeated words weighted logarithmically. A
        mixed-language text therefore has small margins on the bits that separate its languages, whatever its length.
        """
        words, counts = split_words(texts).counted()
        word_scores = np.zeros((self.weights.shape[1], len(words.distinct)), np.float32)
        letter_counts = np.zeros(len(words.distinct))
        for start in range(0, len(words.distinct), _WORD_BATCH_SIZE):
            chunk = slice(start, start + _WORD_BATCH_SIZE)
            features, offsets, letter_counts[chunk] = _extract_ngram_features(
                words.distinct[chunk]
            )
            log_odds = (
                segment_sums(
                    sum(self.weights.take(ngrams, axis=0) for ngrams in features),
                    offsets,
                )
                / MAX_NGRAM_LENGTH
            )
            word_scores[:, chunk] = np.tanh(log_odds / 2).T
        word_weights = (1 + np.log(counts)) * (letter_counts > 0)[words.codes]
        score_sums = np.column_stack(
            [
                segment_sums(word_weights * bit_scores[words.codes], words.bounds)
                for bit_scores in word_scores
            ]
        )
        weight_sums = segment_sums(word_weights, words.bounds)
        return (
            _UNANIMOUS_MARGIN * score_sums / (weight_sums[:, None] + 1),
            weight_sums > 0,
        )

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Return each language's probability, from the weighted logistic loss of the margins against its codeword."""
        loss = sum(
            np.logaddexp(0, -bit * margins) @ (self.reliability * (self.code == bit)).T
            for bit in (1, -1)
        )
        # Two codewords differ in about half their bits, so twice the difference in mean loss gives the log odds.
        odds = np.exp(2 * (loss.min(axis=1, keepdims=True) - loss))
        return odds / odds.sum(axis=1, keepdims=True)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Return each document's `doc_id`, `lang_pred`, its probability as `score`, and an `ambiguous` flag.

    A prediction is ambiguous if the top two probabilities differ by less than `min_score_gap`. Ties are broken by
    language name. If a text has no letters or the model has no languages, the result is `und` with score 0, flagged
    as ambiguous.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([UNDETERMINED, *model.languages])
        for batch in slice_batches(batches, 2 * SLICE_BYTES):
            probs = np.zeros((len(batch), len(labels) + 1))
            if model.languages:
                margins, has_letter = model.margins(batch["text"])
                probs[:, 1:-1] = model.chances(margins) * has_letter[:, None]
            second_prob, top_prob = np.sort(probs)[:, -2:].T
            columns = [
                batch["doc_id"],
                labels.take(probs.argmax(axis=1)),
                top_prob,
                top_prob - second_prob < min_score_gap,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "lang_pred", "score", "ambiguous"]
            )

    text_df = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")
    return text_df.mapInArrow(
        predict_batches,
        "doc_id long, lang_pred string, score double, ambiguous boolean",
    )


def fit_language_model(
    docs: DataFrame, docs_per_language: int = 10_000
) -> LanguageModel:
    """Fit a model on the `text` and non-null `lang` of `docs`, with at most `MAX_LANGUAGES` distinct languages.

    A language with more than `docs_per_language` rows is deterministically downsampled to about that many. All
    languages are weighted equally, regardless of row count.
    """
    labelled_df = docs.where("lang IS NOT NULL").selectExpr(
        "doc_id", "string(lang) AS lang", f"{TEXT} AS text"
    )
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    codewords = generate_codewords(len(doc_counts))
    model = LanguageModel(
        list(doc_counts),
        codewords,
        np.zeros((1 << _FEATURE_BITS, codewords.shape[1]), np.float32),
        np.abs(codewords),
    )
    if not doc_counts:
        return model

    indexed_df = labelled_df.selectExpr(
        "*", f"int(array_position(array({literals(doc_counts)}), lang) - 1) AS language"
    )
    fraction_expr = (
        f"{docs_per_language} / get(array({literals(doc_counts.values())}), language)"
    )
    sample_df = materialize_as_parquet(
        indexed_df.where(in_sample("doc_id, text", fraction_expr)).select(
            "language", "text"
        )
    )
    model = replace(model, weights=_fit_bit_classifiers(sample_df, codewords))
    return replace(model, reliability=_estimate_bit_reliability(sample_df, model))


def generate_codewords(n_languages: int) -> np.ndarray:
    """Return an exhaustive code for up to six languages, else the best separated of several random balanced codes."""
    n_splits = 2 ** max(n_languages - 1, 1) - 1
    if n_splits <= MAX_BITS:
        return (
            2 * ((np.arange(1, n_splits + 1) >> np.arange(n_languages)[:, None]) & 1)
            - 1
        )
    balanced_code = np.resize([1, -1], n_languages)[:, None].repeat(MAX_BITS, axis=1)
    candidates = (
        np.random.default_rng(seed).permuted(balanced_code, axis=0)
        for seed in range(64)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _fit_bit_classifiers(sample_df: DataFrame, codewords: np.ndarray) -> np.ndarray:
    """Return, per feature and bit, the log ratio of mean relative frequency in the +1 languages to the -1 languages."""
    counts_df = sample_df.mapInArrow(
        _count_features, "language int, feature long, n double"
    )
    counts_df = materialize_as_parquet(
        counts_df.groupBy("language", "feature").agg(*exprs("sum(n) AS n"))
    )
    totals_by_language = dict(counts_df.groupBy("language").sum("n").collect())
    ngram_totals = np.array(
        [totals_by_language.get(language, 1.0) for language in range(len(codewords))]
    )

    def mean_frequency_sql(language_mask: np.ndarray) -> str:
        factors = ", ".join(
            f"{factor}D"
            for factor in language_mask / max(language_mask.sum(), 1) / ngram_totals
        )
        return (
            f"(sum(n * array({factors})[language]) + {0.5 / np.median(ngram_totals)}D)"
        )

    log_ratios = (
        f"ln({mean_frequency_sql(bits > 0)} / {mean_frequency_sql(bits < 0)}) AS bit_{i}"
        for i, bits in enumerate(codewords.T)
    )
    weights_table = counts_df.groupBy("feature").agg(*exprs(*log_ratios)).toArrow()
    weights = np.zeros((1 << _FEATURE_BITS, codewords.shape[1]), np.float32)
    weights[weights_table["feature"].to_numpy()] = np.column_stack(
        weights_table.columns[1:]
    )
    return weights


def _estimate_bit_reliability(sample_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return each bit's smoothed accuracy on each language's texts, normalised to sum to 1 per language."""

    def count_correct_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(model.code.shape, np.int64)
        for batch in slice_batches(batches):
            languages = batch["language"].to_numpy()
            np.add.at(
                partition_counts,
                languages,
                model.margins(batch["text"])[0] * model.code[languages] > 0,
            )
        yield pa.record_batch(
            [np.arange(partition_counts.size), partition_counts.ravel()], ["cell", "n"]
        )

    correct_counts = np.ones(model.code.shape)
    for flat_index, n in (
        sample_df.mapInArrow(count_correct_bits, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .collect()
    ):
        correct_counts.flat[flat_index] += n
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for language in batch["language"].unique():
            words = split_words(
                batch["text"].filter(pc.equal(batch["language"], language))
            ).counted()[0]
            features, offsets, _ = _extract_ngram_features(words.distinct)
            doc_freqs = np.repeat(np.bincount(words.codes), np.diff(offsets))
            counts = sum(
                np.bincount(ngrams, doc_freqs, 1 << _FEATURE_BITS)
                for ngrams in features
            ).astype(float)
            feature_ids = np.flatnonzero(counts[1:]) + 1
            yield pa.record_batch(
                [
                    pa.repeat(language, len(feature_ids)),
                    feature_ids,
                    counts[feature_ids],
                ],
                ["language", "feature", "n"],
            )


def _extract_ngram_features(
    words: pa.Array,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the hashed n-gram ending at each character (one array per n), word offsets and per-word letter counts.

    Words are lower-cased and non-letters are treated as spaces. An n-gram may start or end with a space. One that
    spans a space or contains only spaces maps to feature 0, which has zero weight.
    """
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(pc.utf8_lower(words), "", " ")
    )
    distinct_points = np.flatnonzero(np.bincount(code_points))
    letter_lookup = np.zeros(distinct_points.max(initial=0) + 1, np.uint32)
    letter_lookup[distinct_points] = [
        point * chr(point).isalpha() for point in distinct_points.tolist()
    ]
    code_points = letter_lookup[code_points]
    is_letter = code_points > 0

    features = []
    hashes = np.zeros_like(code_points)
    is_valid = is_letter
    for lag in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + np.roll(code_points, lag) + 1
        ) * _NGRAM_HASH_MULTIPLIER
        if lag:
            is_valid = (
                is_valid | np.roll(is_letter, 1)
                if lag == 1
                else is_valid & np.roll(is_letter, lag - 1)
            )
        features.append((hashes >> (32 - _FEATURE_BITS)) * is_valid)
    return features, offsets, segment_sums(is_letter.astype(np.int64), offsets)
