"""Quality filtering based on divergence from per-language reference distributions, in pure Spark SQL.

Two histograms per document are compared with the reference by Jensen-Shannon distance (base 2, so from 0 to 1):
one of character classes, and one of the language's most frequent words with an extra bin for all other words.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs, literal
from fundloom.llm.corpus import TEXT, WORD
from fundloom.operators.joins import broadcast_if_small
from fundloom.operators.rows import block_filter_pushdown
from fundloom.session import materialize_as_parquet

_WINDOW_DOUBLINGS = 3
REPEAT_WINDOW = 2**_WINDOW_DOUBLINGS
_START_MASK = f"{2**31 - 1}L"
MAX_BROADCAST_BYTES = 8 << 20

_BANDS_PER_DOUBLING = 64
# Weights are integers so that their sums do not depend on row order.
_FULL_WEIGHT = 1 << 16

# The histogram has three more classes: whitespace, plain (lowercase or caseless) letters and everything else.
_CHAR_CLASSES = {
    "n_capitals": r"\p{Lu}\p{Lt}",
    "n_digits": r"\p{N}",
    "n_symbols": "#*$%&|<>",
    "n_exclamations": "!?",
}
_N_CLASSES = len(_CHAR_CLASSES) + 3
_PLAIN_CHARS = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}\x20\x09-\x0D]+"
# Java regex matches enumerated characters with one table lookup, which is faster than testing a range and a list.
_COMMON_PLAIN_CHARS = f"[{ascii_lowercase} ]+"
# Replace ASCII whitespace with spaces. Splitting on a space is far cheaper than extracting words with a regex.
_SPACE_NORMALIZED_TEXT = r"regexp_replace(text, r'[\x09-\x0D]', ' ')"
_RARE_WHITESPACE = r"[\x09\x0B-\x0D]"
_LETTERS_ONLY = r"^[\p{L}\p{M}]+\z"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A text fails the base rules if it has fewer than `min_words` words or more than `max_repeat_percent` of them are
    in repeated passages. The character and word distance checks require at least `min_chars` characters and
    `min_histogram_words` words respectively, and their thresholds are widened by the sampling noise expected at the
    text's length. The first `free_digits` digits count as letters, so a date or phone number does not cause a short
    text to be rejected.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_chars: int = 100
    max_char_distance: float = 0.14
    free_digits: int = 64
    min_histogram_words: int = 50
    max_word_distance: float = 0.28
    common_words: int = 24
    min_reference_docs: int = 10


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Compute quality metrics and a pass/fail result for every document. `docs` must also have a `lang` column.

    Returns `doc_id`, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier
    one), `n_repeat_words` (words in a repeated 8-word window), `base_failed`, `kept`, `char_distance` and
    `word_distance`. An empty text has zero counts and null distances, and fails. `references` defaults to
    `build_language_references(docs, rules)`. A document whose language is null or has no reference is compared only
    with the corpus-wide character class distribution.
    """
    return _apply_quality_rules(
        docs.select("doc_id", "text", "lang"), rules, references
    ).select("row.doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all their original columns."""
    assessed_df = _apply_quality_rules(docs, rules, references).select(
        "row", "verdict.kept"
    )
    return block_filter_pushdown(assessed_df, "kept").where("kept").select("row.*")


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute `char_shares`, `common_words` and `word_shares` per `lang`. The row with a null `lang` is corpus-wide.

    All texts contribute, weighted by `_with_weights`. Character shares are medians across documents, so low-quality
    outliers do not skew the reference. Shares are rounded first to bound the exact median's aggregation state.
    """
    texts_df = _with_weights(docs.selectExpr("string(lang) AS lang", f"{TEXT} AS text"))
    char_counts_df = _with_char_counts(texts_df, rules).where(
        f"n_chars >= {max(rules.min_chars, 1)}"
    )
    shares = (
        f"int(1000 * char_counts[{i}] / n_chars + 0.5)" for i in range(_N_CLASSES)
    )
    medians = ", ".join(f"percentile({share}, 0.5, doc_weight)" for share in shares)
    char_medians_df = (
        char_counts_df.selectExpr(
            "char_counts",
            "n_chars",
            "doc_weight",
            "explode(array_distinct(array(lang, NULL))) AS lang",
        )
        .groupBy("lang")
        .agg(*exprs(f"array({medians}) AS medians", "count(*) AS n_docs"))
        .where(f"n_docs >= {rules.min_reference_docs} OR lang IS NULL")
    )

    words_df = texts_df.where("lang IS NOT NULL").selectExpr(
        "*", f"explode_outer(split({_SPACE_NORMALIZED_TEXT}, ' ')) AS word"
    )
    word_counts_df = (
        words_df.where("word != ''")
        .groupBy("lang", "word")
        .agg(*exprs("sum(word_weight) AS n"))
    )
    word_counts_df = materialize_as_parquet(word_counts_df.where("n > 0"))
    ranked_df = word_counts_df.where(f"word RLIKE {literal(_LETTERS_ONLY)}").selectExpr(
        "*", "row_number() OVER (PARTITION BY lang ORDER BY n DESC, word) AS place"
    )
    top_words = ranked_df.where(f"place <= {rules.common_words}").groupBy("lang")
    top_words = top_words.agg(
        *exprs(
            "sort_array(collect_list(struct(place, word, n))) AS top",
            "sum(n) AS covered",
        )
    )
    top_words = top_words.join(
        word_counts_df.groupBy("lang").agg(*exprs("sum(n) AS total")), "lang"
    )
    return materialize_as_parquet(
        char_medians_df.join(top_words, "lang", "left").selectExpr(
            "lang",
            "transform(medians, n -> try_divide(n, aggregate(medians, 0D, (a, b) -> a + b))) AS char_shares",
            "top.word AS common_words",
            "transform(array_append(top.n, total - covered), n -> n / total) AS word_shares",
        )
    )


def jensen_shannon_distance(counts: str, total: str, shares: str) -> str:
    """Build SQL for the distance between a `counts` histogram and a `shares` distribution; null if either is missing."""
    divergence_term = "if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0)"
    terms = f"zip_with(transform({counts}, n -> n / {total}), {shares}, (p, q) -> {divergence_term})"
    return (
        f"if({total} > 0, sqrt(abs(aggregate({terms}, 0D, (a, b) -> a + b)) / 2), NULL)"
    )


def _with_weights(texts_df: DataFrame) -> DataFrame:
    """Add `doc_weight` and `word_weight` so that duplicates or one huge text cannot dominate a language's reference.

    Exact and near duplicates have similar lengths, so they fall into a few narrow length buckets. Each bucket's
    effective document count and document length are capped at the median across its language's buckets. There are
    fewer than 2,000 buckets per language.
    """
    bucket_key = (
        f"xxhash64(lang, int({_BANDS_PER_DOUBLING} * log2(octet_length(text) + 1L)))"
    )
    bucketed_df = texts_df.selectExpr("*", f"{bucket_key} AS band")
    bucket_stats_df = bucketed_df.groupBy("lang", "band").agg(
        *exprs("count(*) AS n_docs", "max(octet_length(text) + 1L) AS length")
    )
    count_factor, length_factor = (
        f"least(median({column}) OVER (PARTITION BY lang) / {column}, 1)"
        for column in ("n_docs", "length")
    )
    weights_df = bucket_stats_df.selectExpr(
        "band",
        f"bigint({_FULL_WEIGHT} * {count_factor}) AS doc_weight",
        f"bigint({_FULL_WEIGHT} * {count_factor} * {length_factor}) AS word_weight",
    )
    return bucketed_df.join(
        broadcast_if_small(materialize_as_parquet(weights_df)), "band", "left"
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, references: DataFrame | None
) -> DataFrame:
    """Return each input `row` and its `verdict`. Text is shuffled only if the references are too large to broadcast."""
    references = (
        build_language_references(docs, rules) if references is None else references
    )
    size_bytes, global_shares_json = references.selectExpr(
        "sum(octet_length(to_json(struct(*))))",
        "to_json(max(char_shares) FILTER (WHERE lang IS NULL))",
    ).first()
    if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        references = references.hint("broadcast")
    char_shares = f"coalesce(char_shares, from_json(string({literal(global_shares_json)}), 'array<double>'))"

    df = docs.selectExpr("struct(*) AS row", "string(lang) AS lang", f"{TEXT} AS text")
    df = _with_repeats(_with_words(_with_char_counts(_with_dup_lines(df), rules)))
    df = _with_word_counts(df.join(references, "lang", "left"))
    df = _with_non_inlined_columns(
        df,
        base_failed=f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words",
        char_distance=jensen_shannon_distance("char_counts", "n_chars", char_shares),
        word_distance=jensen_shannon_distance("word_counts", "n_words", "word_shares"),
    )
    is_char_outlier = _exceeds_divergence_limit(
        "char_distance", rules.max_char_distance, "n_chars", rules.min_chars, _N_CLASSES
    )
    is_word_outlier = _exceeds_divergence_limit(
        "word_distance",
        rules.max_word_distance,
        "n_words",
        rules.min_histogram_words,
        rules.common_words + 1,
    )
    return df.selectExpr(
        "row",
        f"""struct(
            n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
            NOT (base_failed OR {is_char_outlier} OR {is_word_outlier}) AS kept, char_distance, word_distance
        ) AS verdict""",
    )


def _exceeds_divergence_limit(
    distance: str, limit: float, length: str, min_length: int, n_bins: int
) -> str:
    """Build the outlier predicate, allowing twice the expected divergence of n samples, about (n_bins - 1) / (8 n ln 2)."""
    sampling_tolerance = f"{n_bins - 1} / (4 * ln(2) * greatest({length}, 1))"
    return f"({length} >= {min_length} AND pow({distance}, 2) > pow({limit}, 2) + {sampling_tolerance}) IS TRUE"


def _with_char_counts(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the character histogram. Plain letters and spaces are stripped first, leaving few characters to classify."""
    df = _with_non_inlined_columns(
        df,
        n_chars="bigint(length(text))",
        unusual=f"regexp_replace(text, {literal(_COMMON_PLAIN_CHARS)}, '')",
    )
    df = _with_non_inlined_columns(
        df, marks=f"regexp_replace(unusual, {literal(_PLAIN_CHARS)}, '')"
    )
    df = _with_non_inlined_columns(
        df, signs="replace(replace(marks, '.', ''), ',', '')"
    )
    n_spaces = "octet_length(text) - octet_length(replace(text, ' ', ''))"
    n_other_whitespace = _count_matching_chars(r"\x09-\x0D", "unusual")
    class_counts = {
        name: _count_matching_chars(char_class, "signs")
        for name, char_class in _CHAR_CLASSES.items()
    }
    df = _with_non_inlined_columns(
        df,
        **class_counts,
        word_chars=f"n_chars - ({n_spaces}) - {n_other_whitespace}",
        n_marked="length(marks)",
        has_rare_breaks=f"unusual RLIKE {literal(_RARE_WHITESPACE)}",
    )
    n_exempt_digits = f"least(n_digits, {rules.free_digits})"
    histogram = f"""array(
        word_chars - n_marked + {n_exempt_digits}, n_chars - word_chars, n_capitals, n_digits - {n_exempt_digits}, n_symbols,
        n_exclamations, n_marked - {" - ".join(class_counts)}
    )"""
    return df.selectExpr(
        "* EXCEPT (unusual, marks, signs)", f"{histogram} AS char_counts"
    )


def _with_words(df: DataFrame) -> DataFrame:
    """Add the whitespace-normalized text (`spaced`), its `words` and `n_words`."""
    df = _with_non_inlined_columns(
        df,
        spaced=f"if(has_rare_breaks, {_SPACE_NORMALIZED_TEXT}, replace(text, '\\n', ' '))",
    )
    df = _with_non_inlined_columns(df, words="array_remove(split(spaced, ' '), '')")
    return df.selectExpr("*", "bigint(size(words)) AS n_words")


def _with_dup_lines(df: DataFrame) -> DataFrame:
    """Add the duplicate line count. No rule depends on it, so Spark prunes the column unless it is selected."""
    df = df.selectExpr(
        "*", f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD)}) AS lines"
    )
    return df.selectExpr(
        "* EXCEPT (lines)",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
    )


def _with_word_counts(df: DataFrame) -> DataFrame:
    """Add the word histogram. Each common word is counted by a replace-and-compare-length on the joined matches."""
    pattern = r"r' (\Q' || array_join(common_words, r'\E|\Q') || r'\E)(?= )'"
    matches = f"regexp_extract_all(' ' || spaced || ' ', {pattern}, 1)"
    df = _with_non_inlined_columns(
        df, line=f"' ' || array_join({matches}, '  ') || ' '"
    )
    n_occurrences = "octet_length(line) - octet_length(replace(line, ' ' || word || ' ', word || ' '))"
    df = _with_non_inlined_columns(
        df, counts=f"transform(common_words, word -> {n_occurrences})"
    )
    return df.selectExpr(
        "*",
        "array_append(counts, aggregate(counts, size(words), (a, b) -> a - b)) AS word_counts",
    )


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add the number of words in repeated windows. Only windows with a duplicate hash are compared as text."""
    start = f"int(key & {_START_MASK})"
    passage = f"array_join(slice(words, {start} + 1, {REPEAT_WINDOW}), ' ')"
    window = (
        f"struct(key & ~{_START_MASK} AS hash, {passage} AS passage, {start} AS start)"
    )
    df = _with_non_inlined_columns(
        _with_repeat_candidates(df),
        windows=f"sort_array(transform(suspects, key -> {window}))",
    )
    is_duplicate = "w.passage = get(windows, i - 1).passage OR w.passage = get(windows, i + 1).passage"
    df = _with_non_inlined_columns(
        df,
        starts=f"sort_array(transform(filter(windows, (w, i) -> {is_duplicate}), w -> w.start))",
    )
    span_lengths = f"transform(starts, (start, i) -> least(get(starts, i + 1) - start, {REPEAT_WINDOW}))"
    return _with_non_inlined_columns(
        df, n_repeat_words=f"aggregate({span_lengths}, 0L, (a, b) -> a + b)"
    )


def _with_repeat_candidates(df: DataFrame) -> DataFrame:
    """Add candidate repeated windows, each packed into a long: hash in the high bits, start index in the low bits."""
    df = _with_non_inlined_columns(
        df, hashes="transform(words, word -> xxhash64(word))"
    )
    # Each step combines the hashes of two adjacent windows into the hash of a window twice as wide.
    for width in (2**step for step in range(_WINDOW_DOUBLINGS)):
        n_windows = f"greatest(size(hashes) - {width}, 0)"
        df = _with_non_inlined_columns(
            df,
            front=f"slice(hashes, 1, {n_windows})",
            back=f"slice(hashes, {width + 1}, {n_windows})",
        )
        combined_hashes = f"zip_with(front, back, (a, b) -> a ^ shiftleft(b, {width}))"
        df = _with_non_inlined_columns(df.drop("hashes"), wider=combined_hashes).drop(
            "front", "back"
        )
        # If a window repeats, so do all its sub-windows. At four words or more, this check rules out most texts early.
        may_repeat = (
            f"size(wider) - size(array_distinct(wider)) > {REPEAT_WINDOW - 2 * width}"
        )
        df = _with_non_inlined_columns(
            df, hashes=f"if({may_repeat}, wider, array())" if width > 1 else "wider"
        ).drop("wider")
    # Make the keys non-nullable so that Spark sorts them as primitive longs.
    df = _with_non_inlined_columns(
        df,
        keys=f"sort_array(transform(hashes, (hash, i) -> coalesce(hash, 0L) & ~{_START_MASK} | i))",
    )
    has_duplicate_hash = " OR ".join(
        f"((key ^ get(keys, i + {offset})) & ~{_START_MASK}) = 0" for offset in (-1, 1)
    )
    return _with_non_inlined_columns(
        df, suspects=f"filter(keys, (key, i) -> {has_duplicate_hash})"
    )


def _count_matching_chars(char_class: str, column: str) -> str:
    return (
        f"bigint(length(regexp_replace({column}, {literal(f'[^{char_class}]+')}, '')))"
    )


def _with_non_inlined_columns(df: DataFrame, **columns: str) -> DataFrame:
    """Add columns that Spark cannot inline into later lambdas, where they would be recomputed for every element."""
    return block_filter_pushdown(
        df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in columns.items())),
        *columns,
    )
