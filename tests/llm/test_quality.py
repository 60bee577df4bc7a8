import math
import random

import pytest

from fundloom.llm.corpus import read_table
from fundloom.llm.quality import (
    assess_quality,
    drop_low_quality,
    jensen_shannon_distance,
    build_language_references,
)
from fundloom.llm.queries import quality_verdicts
from tests.helpers import assert_rows_equal, get_explain_output, collect_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    write_corpus_folder,
    prose,
    stated,
    read_table_rows,
)


def test_edge_case_metrics_match_reference_sql(spark, odd_corpus):
    quality_df = quality_verdicts(spark, odd_corpus)
    rows = collect_rows(quality_df)
    assert_rows_equal([row[:7] for row in rows], stated(odd_corpus, "text_measures"))
    assert all(row[7] is False for row in rows if row[6]) and all(
        row[7] is not None for row in rows
    )
    assert {dtype for _, dtype in quality_df.dtypes[:6]} == {"bigint"}
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "hashpartitioning")
    )


def test_filter_decisions_agree_with_quality_labels(spark, sample_corpus):
    rows = quality_verdicts(spark, sample_corpus).collect()
    assert_rows_equal([row[:7] for row in rows], stated(sample_corpus, "text_measures"))
    quality_labels = dict(read_table_rows(sample_corpus, "labels", "doc_id", "quality"))
    base_passed_rows = [row for row in rows if not row.base_failed]
    kept_by_label = {
        label: [
            row.kept
            for row in base_passed_rows
            if quality_labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    }
    assert sum(kept_by_label[1]) >= 0.99 * len(kept_by_label[1]) and sum(
        kept_by_label[0]
    ) <= 0.1 * len(kept_by_label[0])


def test_jensen_shannon_distance(spark):
    cases = [("2, 2", ".5, .5"), ("4, 0", "0, 1"), ("4, 0", ".5, .5")]
    row = (
        spark.range(1)
        .selectExpr(
            *(
                jensen_shannon_distance(f"array({a})", "4", f"array({b})")
                for a, b in cases
            )
        )
        .first()
    )
    assert list(row) == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_histogram_checks_detect_each_type_of_low_quality_text(spark, tmp_path):
    rng, clean = random.Random(0), prose(500, 300)
    gibberish = " ".join("".join(rng.choices("qwxzjv", k=5)) for _ in range(300))
    cases = [
        (clean, "aa", True),
        # The phone number is fictitious.
        (prose(501, 25) + " Call +1 555 010 0199 on 2024-01-31.", "aa", True),
        (prose(502, 300, "cc"), None, True),
        (prose(503, 300, "bb"), "never seen", True),
        (gibberish[:200], "aa", True),
        (gibberish, "aa", False),
        (clean.upper(), None, False),
        (clean.replace(" ", " | "), "aa", False),
    ]
    documents = [(n, text, lang) for n, (text, lang, _) in enumerate(cases)]
    documents += [(100 + n, prose(n, 200), "aa") for n in range(30)]
    docs = read_table(spark, write_corpus_folder(tmp_path, documents), "documents")
    references = build_language_references(docs)
    docs = docs.where("doc_id < 100")
    assert_rows_equal(
        assess_quality(docs, references=references).select("doc_id", "kept"),
        enumerate(c[2] for c in cases),
    )
    expected = [
        (*row, *CLASHING_COLUMNS) for row, case in zip(documents, cases) if case[2]
    ]
    assert_rows_equal(drop_low_quality(docs, references=references), expected)


def test_duplicates_and_long_documents_do_not_dominate_reference_distribution(
    spark, tmp_path
):
    # The spam text is synthetic.
    rng = random.Random(0)
    spam_words = (
        "cheap bonus offer winner click free money deal today price order sale".split()
    )
    spam = " ".join(rng.choices(spam_words, k=200))
    clean = [
        (prose(n, 200, lang), lang) for n in range(30) for lang in ("aa", "bb", "cc")
    ]
    low_quality = [(spam.upper(), "aa")] * 100 + [
        (f"{n} {spam} {n}", "bb") for n in range(100)
    ]
    low_quality += [(" ".join(rng.choices(spam_words, k=30_000)), "cc")]
    corpus_dir = write_corpus_folder(
        tmp_path, [(n, *row) for n, row in enumerate(clean + low_quality)]
    )
    assert_rows_equal(
        quality_verdicts(spark, corpus_dir).where("kept").select("doc_id"),
        [(n,) for n in range(len(clean))],
    )


def test_repetition_metrics_match_reference_sql_for_small_vocabularies(spark, tmp_path):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc"[: 1 + n % 3], k=n % 120)) for n in range(400)]
    texts += [
        " ".join([*"abcdefghi"[:ngram_size], "x", *"abcdefghi"[:ngram_size]])
        for ngram_size in (7, 8, 9)
    ]
    corpus_dir = write_corpus_folder(
        tmp_path, [(n, text, None) for n, text in enumerate(texts)]
    )
    assert_rows_equal(
        [row[:7] for row in collect_rows(quality_verdicts(spark, corpus_dir))],
        stated(corpus_dir, "text_measures"),
    )


def test_word_distance_matches_reference_implementation(spark, tmp_path):
    rng = random.Random(0)
    common_words = ["a", "aa", "für", "a.a"]
    reference_freqs = [0.1, 0.2, 0.3, 0.15, 0.25]
    fragments = [*common_words, "A", "aba", *" \t\n\v\f\r", " ", " ", "   "]
    texts = ["a" + "".join(rng.choices(fragments, k=n)) for n in range(150)]
    docs = read_table(
        spark,
        write_corpus_folder(
            tmp_path, [(n, text, "aa") for n, text in enumerate(texts)]
        ),
        "documents",
    )
    references = spark.createDataFrame(
        [("aa", None, common_words, reference_freqs)],
        "lang string, char_shares array<double>, common_words array<string>, word_shares array<double>",
    )

    def compute_expected_distance(words):
        counts = [words.count(word) for word in common_words]
        doc_freqs = [
            count / len(words) for count in [*counts, len(words) - sum(counts)]
        ]
        return math.sqrt(
            sum(
                p * math.log2(2 * p / sum(pair))
                for pair in zip(doc_freqs, reference_freqs)
                for p in pair
                if p
            )
            / 2
        )

    actual_df = assess_quality(docs, references=references).select(
        "doc_id", "word_distance"
    )
    assert_rows_equal(
        actual_df,
        [(n, compute_expected_distance(text.split())) for n, text in enumerate(texts)],
    )


def test_drop_low_quality_matches_assess_quality_and_skips_line_metrics(
    spark, odd_corpus
):
    docs = read_table(spark, odd_corpus, "documents")
    references = build_language_references(docs)
    filtered_df = drop_low_quality(docs, references=references).select("doc_id")
    assert_rows_equal(
        filtered_df,
        collect_rows(
            assess_quality(docs, references=references).where("kept").select("doc_id")
        ),
    )
    assert "lines#" not in get_explain_output(filtered_df)
