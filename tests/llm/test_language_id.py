import numpy as np
import pytest

from fundloom.llm.corpus import read_table
from fundloom.llm.language_id import (
    LanguageModel,
    generate_codewords,
    fit_language_model,
    identify_languages,
)
from fundloom.llm.queries import document_languages
from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, prose, read_table_rows


@pytest.mark.parametrize(
    "n_languages, distance", [(2, 1), (4, 4), (6, 16), (7, 13), (100, 6), (1000, 2)]
)
def test_codewords_meet_minimum_hamming_distance(n_languages, distance):
    codewords = generate_codewords(n_languages)
    hamming_distances = (codewords.shape[1] - codewords @ codewords.T) // 2
    assert hamming_distances[np.triu_indices(n_languages, 1)].min() >= distance


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = generate_codewords(4)
    model = LanguageModel("abcd", codewords, None, np.full(codewords.shape, 1 / 7))
    single_error_margins = 5.0 * codewords[2] * (1 - 2 * np.eye(7))
    assert (model.chances(single_error_margins).argmax(axis=1) == 2).all()

    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:3]
    margins = 5.0 * codewords[[0]]
    margins[0, flipped_bits] *= -1
    assert model.chances(margins).argmax() == 1
    model.reliability[0] = np.where(np.isin(range(7), flipped_bits), 0, 1 / 4)
    assert model.chances(margins).argmax() == 0


def test_held_out_accuracy(spark, sample_corpus):
    true_langs = dict(read_table_rows(sample_corpus, "documents", "doc_id", "lang"))
    rows = document_languages(spark, sample_corpus).where("held_out").collect()
    assert (
        sum(row.lang_pred == true_langs[row.doc_id] for row in rows)
        >= 0.97 * len(rows)
        > 200
    )


def test_handles_edge_case_documents(spark, odd_corpus):
    rows = document_languages(spark, odd_corpus).collect()
    expected = [
        (doc_id, any(map(str.isalpha, text or "")))
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal([(row.doc_id, row.lang_pred != "und") for row in rows], expected)
    assert all(
        0 <= row.score <= 1 and row.lang_pred in ("aa", "bb", "cc", "und")
        for row in rows
    )


def test_fits_on_small_sample_and_flags_unknown_or_mixed_languages_as_ambiguous(
    spark, odd_corpus
):
    train_df = read_table(spark, odd_corpus, "documents").where(
        "doc_id BETWEEN 100 AND 199"
    )
    texts = [
        prose(7, 12, "aa"),
        prose(7, 12, "bb").upper(),
        prose(7, 12, "cc"),
        "καλημέρα κόσμε",
    ]
    texts += [prose(7, 500, "aa") + " " + prose(7, 500, "cc")]
    test_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    predictions_df = identify_languages(
        test_df, fit_language_model(train_df, docs_per_language=6)
    )
    assert_rows_equal(
        predictions_df.selectExpr("doc_id", "if(ambiguous, '?', lang_pred)"),
        enumerate(["aa", "bb", "cc", "?", "?"]),
    )
    single_lang_predictions_df = identify_languages(
        test_df, fit_language_model(train_df.where("lang = 'bb'"))
    )
    assert_rows_equal(
        single_lang_predictions_df.select("lang_pred", "score"), [("bb", 1.0)] * 5
    )
