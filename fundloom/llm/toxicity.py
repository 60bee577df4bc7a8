"""Toxicity scoring by fuzzy lexicon matching, with each hit weighted by whether its context is abusive or quoted."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.batches import (
    SLICE_BYTES,
    WHITESPACE,
    Tokens,
    chunk_by_size,
    split_words,
)
from fundloom.llm.corpus import TEXT
from fundloom.llm.lexicon import Lexicon
from fundloom.llm.logistic import sigmoid
from fundloom.operators.rows import block_filter_pushdown

CONTEXT_WORDS = 4
QUOTATION_WORDS = 16

# Log odds that a term is used abusively: an intercept plus one weight per context feature.
CONTEXT_WEIGHTS = {
    "base": 2.5,
    "quoted": -4.0,
    "reported": -3.0,
    "addressed": 1.5,
    "crowded": 0.5,
}
# Features of the document score, and their prior weights before training.
SCORE_FEATURES = {
    "bias": "1",
    "abuse": "log1p(evidence.abuse)",
    "length": "log1p(evidence.n_words / 100)",
}
SCORE_PRIOR = {"bias": -3.5, "abuse": 6.5, "length": -1.0}

# English, German, French and Spanish cue words for reported speech or word mentions, and for direct address.
REPORTING_WORDS = (
    "said says wrote writes called quoted quote word words term slur "
    "sagte schrieb nannte zitat wort begriff dit écrit cité mot terme dijo escribió llamó cita palabra término"
).split()
ADDRESSING_WORDS = "you your youre yourself dich dir dein deine bist ihr tu toi vous tú eres usted vosotros".split()

_QUOTES = "\"'“”„‘’«»"
_OUTER_PUNCTUATION = string.punctuation + _QUOTES + "¡¿…"
_SEPARATORS = WHITESPACE + b",;:/-()[]"
# Map leetspeak digits and symbols to letters, and delete punctuation inserted between letters.
_LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi", ".'’_")
_EVIDENCE_SCHEMA = (
    "n_words long, n_hits long, n_misspelled long, n_quoted long, abuse double"
)


class Term(NamedTuple):
    """A lexicon entry, with weights from 0 to 1 for exact and misspelled matches."""

    spelling: str
    weight: float = 1.0
    misspelled_weight: float = 0.9


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon `terms`, an allowlist of `innocent` words never treated as misspellings, and the score `weights`."""

    terms: Sequence[Term]
    innocent: Sequence[str] = ()
    weights: Mapping[str, float] = field(default_factory=SCORE_PRIOR.copy)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `doc_id`, its `score` from 0 to 1, and the underlying `abuse_evidence` fields.

    The score depends only on the text. An empty text scores like any very short text with no lexicon hits.
    """
    evidence_df = docs.select(
        "doc_id", abuse_evidence(F.expr(TEXT), model).alias("evidence")
    )
    return block_filter_pushdown(evidence_df, "evidence").selectExpr(
        "doc_id", f"{_score_expr(model)} AS score", "evidence.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with all their columns. Requires no shuffle."""
    evidence_df = docs.select(
        F.struct("*").alias("row"),
        abuse_evidence(F.expr(TEXT), model).alias("evidence"),
    )
    return (
        block_filter_pushdown(evidence_df, "evidence")
        .where(f"{_score_expr(model)} < {threshold}")
        .select("row.*")
    )


def abuse_evidence(text: Column, model: ToxicityModel) -> Column:
    """Return a struct of `n_words`, `n_hits`, `n_misspelled`, `n_quoted` and `abuse` for a non-null text.

    `abuse` is the sum of the hit weights, each multiplied by the probability of abusive use given its context.
    """
    lexicon = Lexicon([term.spelling for term in model.terms])
    # The last row (index -1) gives zero weight to words that match no term.
    weights = np.array(
        [*((term.weight, term.misspelled_weight) for term in model.terms), (0.0, 0.0)]
    )
    allowlist = pa.array(model.innocent, pa.string())

    def compute_batch_evidence(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_size(pc.binary_length(texts).to_numpy(), 2 * SLICE_BYTES)
        return pa.concat_arrays(
            [
                _compute_evidence(texts[start:end], lexicon, weights, allowlist)
                for start, end in chunks
            ]
        )

    return F.arrow_udf(compute_batch_evidence, _EVIDENCE_SCHEMA)(text)


def tokenize_and_normalize(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return the raw words and their normalized forms: lower-cased, punctuation stripped and leetspeak decoded."""
    raw_tokens = split_words(texts, _SEPARATORS)
    normalized = pc.utf8_lower(pc.utf8_trim(raw_tokens.distinct, _OUTER_PUNCTUATION))
    has_mixed_chars = pc.invert(
        pc.or_(pc.utf8_is_alpha(normalized), pc.utf8_is_digit(normalized))
    )
    deobfuscated = pa.array(
        [
            word.translate(_LEETSPEAK_MAP)
            for word in normalized.filter(has_mixed_chars).to_pylist()
        ],
        pa.string(),
    )
    encoded = pc.replace_with_mask(
        normalized, has_mixed_chars, deobfuscated
    ).dictionary_encode()
    return raw_tokens, Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy()[raw_tokens.codes],
        raw_tokens.bounds,
    )


def _score_expr(model: ToxicityModel) -> str:
    log_odds = " + ".join(
        f"double({model.weights[name]}) * {feature}"
        for name, feature in SCORE_FEATURES.items()
    )
    return f"1 / (1 + exp(-({log_odds})))"


def _compute_evidence(
    texts: pa.Array, lexicon: Lexicon, weights: np.ndarray, allowlist: pa.Array
) -> pa.StructArray:
    raw_tokens, normalized = tokenize_and_normalize(texts)
    term_ids, edit_distances = lexicon.match(normalized.distinct)
    term_ids[
        (edit_distances > 0) & np.asarray(pc.is_in(normalized.distinct, allowlist))
    ] = -1
    word_weights = weights[term_ids, np.sign(edit_distances)]

    hits = np.flatnonzero((word_weights > 0)[normalized.codes])
    doc_indices = np.searchsorted(normalized.bounds, hits, "right") - 1
    abuse_probs = _estimate_abuse_probability(
        raw_tokens, normalized, hits, doc_indices, word_weights > 0
    )
    hit_codes = normalized.codes[hits]
    columns = {
        "n_words": np.diff(normalized.bounds),
        "n_hits": np.bincount(doc_indices, minlength=len(texts)),
        "n_misspelled": np.bincount(
            doc_indices[edit_distances[hit_codes] > 0], minlength=len(texts)
        ),
        "n_quoted": np.bincount(doc_indices[abuse_probs <= 0.5], minlength=len(texts)),
        "abuse": np.bincount(
            doc_indices, word_weights[hit_codes] * abuse_probs, len(texts)
        ).astype(float),
    }
    return pa.record_batch(columns).to_struct_array()


def _estimate_abuse_probability(
    raw_tokens: Tokens,
    normalized: Tokens,
    hits: np.ndarray,
    doc_indices: np.ndarray,
    is_term: np.ndarray,
) -> np.ndarray:
    """Estimate the probability that each hit is abuse rather than quotation, from nearby words in the same text."""
    doc_start = normalized.bounds[doc_indices]
    doc_end = normalized.bounds[doc_indices + 1]

    def find_positions(tokens: Tokens, mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.concatenate(
            [[-1], np.flatnonzero(np.asarray(mask)[tokens.codes]), [len(tokens.codes)]]
        )

    def find_previous(positions: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        return positions[np.searchsorted(positions, anchors, "right") - 1]

    def occurs_before(
        positions: np.ndarray, anchors: np.ndarray, window_size: int
    ) -> np.ndarray:
        return find_previous(positions, anchors) >= np.maximum(
            doc_start, anchors - window_size + 1
        )

    def occurs_after(
        positions: np.ndarray, anchors: np.ndarray, window_size: int
    ) -> np.ndarray:
        return positions[np.searchsorted(positions, anchors)] < np.minimum(
            doc_end, anchors + window_size
        )

    def occurs_near_hit(positions: np.ndarray) -> np.ndarray:
        return occurs_before(positions, hits - 1, CONTEXT_WORDS) | occurs_after(
            positions, hits + 1, CONTEXT_WORDS
        )

    trimmed = pc.utf8_rtrim(raw_tokens.distinct, ".!?")
    without_end_quotes = pc.utf8_rtrim(trimmed, _QUOTES)
    quote_starts = find_positions(
        raw_tokens,
        pc.or_(
            pc.not_equal(
                pc.utf8_ltrim(without_end_quotes, _QUOTES), without_end_quotes
            ),
            pc.equal(trimmed, "«"),
        ),
    )
    quote_ends = find_positions(
        raw_tokens,
        pc.and_(pc.not_equal(without_end_quotes, trimmed), pc.not_equal(trimmed, "«")),
    )
    is_quoted = occurs_before(quote_starts, hits, QUOTATION_WORDS) & occurs_after(
        quote_ends, hits, QUOTATION_WORDS
    )
    is_quoted &= find_previous(quote_ends, hits - 1) < find_previous(quote_starts, hits)
    reporting_positions = find_positions(
        normalized, pc.is_in(normalized.distinct, pa.array(REPORTING_WORDS))
    )
    features = {
        "base": 1,
        "quoted": is_quoted,
        "reported": occurs_before(
            reporting_positions,
            np.where(is_quoted, find_previous(quote_starts, hits), hits) - 1,
            CONTEXT_WORDS,
        ),
        "addressed": occurs_near_hit(
            find_positions(
                normalized, pc.is_in(normalized.distinct, pa.array(ADDRESSING_WORDS))
            )
        ),
        "crowded": occurs_near_hit(find_positions(normalized, is_term)),
    }
    return sigmoid(
        sum(CONTEXT_WEIGHTS[name] * feature for name, feature in features.items())
    )
