"""Fuzzy-match delivered master records to funds by name when their code is missing or unknown.

Each name is tokenized, and its token set is hashed into blocking keys that its close variants share. The master
is aggregated to one row per key, so matching is an equi-join with no pairwise name comparison.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs, literal, literals, map_lookup
from fundloom.functions.text import as_code, as_written
from fundloom.operators.joins import join_skewed
from fundloom.operators.rows import block_filter_pushdown
from fundloom.plans.cleaning.master import CODE_ROLE
from fundloom.plans.deliveries.files import filter_csv_files, field, parse_files
from fundloom.session import materialize
from fundloom.sources.roles import SCHEME_NAME, role_position_expr

# Scheme name abbreviations, stop words, and words that distinguish the plans of a scheme.
ABBREVIATIONS = {
    "dir": "direct",
    "reg": "regular",
    "g": "growth",
    "gr": "growth",
    "sr": "series",
    "ser": "series",
    "div": "dividend",
    "reinvestment": "reinvest",
}
STOP_WORDS = ("and", "fund", "option", "plan", "scheme", "the")
PLAN_WORDS = (
    "direct",
    "regular",
    "growth",
    "dividend",
    "idcw",
    "payout",
    "reinvest",
    "bonus",
)

# Match kinds in priority order, best first. Numbers and plan words must always match exactly.
MATCH_KINDS = ("same_words", "misspelt_word", "extra_word", "missing_word")

# Fuzzy matching on shorter words, or on names with fewer remaining words, is prone to false positives.
_MIN_MISSPELT_LENGTH = 5
_MIN_REMAINING_WORDS = 3


def match_delivered_names(files_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Apply `match_names` to delivered master records that have a name but no code found in the fund master."""
    records_df = extract_delivered_funds(files_df).where("delivered_name IS NOT NULL")
    master_codes_df = master_df.selectExpr("amfi_code AS delivered_code").distinct()
    unknown_code_df = materialize(
        join_skewed(records_df, master_codes_df, ["delivered_code"], "left_anti")
    )
    matches_df = match_names(
        unknown_code_df.select("delivered_name").distinct(), master_df
    )
    return join_skewed(
        unknown_code_df, matches_df, ["delivered_name"], "left"
    ).selectExpr(
        *records_df.columns,
        "amfi_code",
        "matched_name",
        "coalesce(match_kind, 'unmatched') AS match_kind",
        "coalesce(ambiguous, false) AS ambiguous",
    )


def extract_delivered_funds(files_df: DataFrame) -> DataFrame:
    """Extract the fund code and name from every record of the readable delivered master files."""
    master_files_df = parse_files(
        filter_csv_files(files_df).where("kind = 'master'")
    ).selectExpr(
        "delivery_id",
        "file_id",
        "records",
        f"{role_position_expr('header', CODE_ROLE)} AS code_place",
        f"{role_position_expr('header', SCHEME_NAME)} AS name_place",
    )
    return master_files_df.selectExpr(
        "*", "posexplode(records) AS (record_index, fields)"
    ).selectExpr(
        "delivery_id",
        "file_id",
        "bigint(record_index + 1) AS record_no",
        f"{as_code(field('code_place'))} AS delivered_code",
        f"{as_written(field('name_place'))} AS delivered_name",
    )


def match_names(names_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Return the `amfi_code`, `matched_name` and `match_kind` for each `delivered_name` that matches a fund.

    All historical names of a fund are candidates. If several funds tie, the match is flagged `ambiguous` and
    the one listed last in the master is returned, which resolves a retired code to its successor.
    """
    candidates_df = master_df.where(
        "amfi_code IS NOT NULL AND scheme_name IS NOT NULL"
    ).select("line_no", "amfi_code", "scheme_name")
    key_index_df = (
        _generate_blocking_keys(
            candidates_df,
            "scheme_name",
            whole=("same_words", "extra_word"),
            shortened="missing_word",
        )
        .groupBy("kind", "key")
        .agg(
            *exprs(
                "max(line_no) AS line_no",
                "min(xxhash64(amfi_code)) AS low",
                "max(xxhash64(amfi_code)) AS high",
            )
        )
    )
    # Force sort-merge joins. Spark estimates sizes from the compressed files and ignores that each name explodes
    # into dozens of keys, so it would otherwise broadcast them.
    best_matches_df = (
        _generate_blocking_keys(
            names_df,
            "delivered_name",
            whole=("same_words", "missing_word"),
            shortened="extra_word",
        )
        .join(key_index_df.hint("merge"), ["kind", "key"])
        .groupBy("delivered_name", "kind")
        .agg(*exprs("max(line_no) AS line_no", "min(low) != max(high) AS ambiguous"))
        .groupBy("delivered_name")
        .agg(
            *exprs(
                "min(kind) AS kind",
                "min_by(line_no, kind) AS line_no",
                "min_by(ambiguous, kind) AS ambiguous",
            )
        )
    )
    return best_matches_df.join(candidates_df.hint("merge"), "line_no").selectExpr(
        "delivered_name",
        "amfi_code",
        "scheme_name AS matched_name",
        f"array({literals(MATCH_KINDS)})[kind] AS match_kind",
        "ambiguous",
    )


def name_tokens_expr(name_col: str) -> str:
    """Return SQL that tokenizes a name.

    Lowercases it, strips accents and punctuation, expands abbreviations and removes stop words.
    """
    accented_chars = "".join(
        char
        for char in map(chr, range(0xE0, 0x180))
        if unicodedata.decomposition(char)[:2] == "00"
    )
    base_chars = "".join(
        unicodedata.normalize("NFD", char)[0] for char in accented_chars
    )
    strip_pattern = literal(r"['’\p{InCombiningDiacriticalMarks}]")
    normalized_expr = f"regexp_replace(translate(lower({name_col}), '{accented_chars}', '{base_chars}'), {strip_pattern}, '')"
    token_pattern = literal(
        r"\p{N}+|(?:large|mid|small|flexi|multi)(?=cap\b)|[\p{L}\p{M}]+"
    )
    tokens_expr = f"transform(regexp_extract_all({normalized_expr}, {token_pattern}, 0), word -> coalesce({map_lookup(ABBREVIATIONS, 'word')}, word))"
    return f"filter({tokens_expr}, word -> word NOT IN ({literals(STOP_WORDS)}))"


def _generate_blocking_keys(
    df: DataFrame, name_col: str, whole: tuple[str, ...], shortened: str
) -> DataFrame:
    """Explode each row into (`kind`, `key`) pairs for the full name and its one-word and one-letter deletions.

    `whole` lists the match kinds for the full name; `shortened` is the match kind for one-word deletions.

    A name's digest is the XOR of its word hashes, so removing a word is O(1) regardless of name length.
    Numbers are hashed together and in order, so that `Series 1 Tranche 2` differs from `Series 2 Tranche 1`.
    """

    def key_struct_expr(kind: str, key: str) -> str:
        return f"struct({MATCH_KINDS.index(kind)} AS kind, {key} AS key)"

    is_number = f"word RLIKE {literal(r'^\p{N}')}"
    tokenized_df = block_filter_pushdown(
        df.selectExpr("*", f"{name_tokens_expr(name_col)} AS words"), "words"
    ).where("size(words) > 0")
    hashed_df = tokenized_df.selectExpr(
        *df.columns,
        f"filter(words, word -> {is_number}) AS numbers",
        f"array_distinct(filter(words, word -> NOT {is_number})) AS words",
    ).selectExpr(
        *df.columns,
        "aggregate(words, xxhash64(numbers), (digest, word) -> digest ^ xxhash64(word)) AS digest",
        f"array_except(words, array({literals(PLAN_WORDS)})) AS loose",
    )
    digest_without_word = "digest ^ xxhash64(word)"
    word_deletion_keys = f"transform(filter(loose, word -> size(loose) > {_MIN_REMAINING_WORDS}), word -> {key_struct_expr(shortened, digest_without_word)})"
    misspelling_key = key_struct_expr(
        "misspelt_word", f"xxhash64({digest_without_word}, overlay(word, '', place, 1))"
    )
    letter_deletion_keys = f"""flatten(transform(filter(loose, word -> length(word) >= {_MIN_MISSPELT_LENGTH}),
                                        word -> transform(sequence(1, length(word) + 1), place -> {misspelling_key})))"""
    all_keys = f"concat(array({', '.join(key_struct_expr(kind, 'digest') for kind in whole)}), {word_deletion_keys}, {letter_deletion_keys})"
    return hashed_df.selectExpr(*df.columns, f"inline({all_keys})")
