"""Tests for toxicity scoring and training. The insults and their misspellings are synthetic."""

import random

import pyarrow as pa

from fundloom.llm.corpus import read_table
from fundloom.llm.lexicon import Lexicon, max_edit_distance
from fundloom.llm.queries import toxicity_scores
from fundloom.llm.toxicity import Term, ToxicityModel, drop_toxic, score_toxicity
from fundloom.llm.toxicity_training import fit_toxicity, min_hashes
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    write_corpus_folder,
    prose,
    read_table_rows,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def reference_match(word, terms):
    candidates = []
    for index, term in enumerate(terms):
        if term.endswith("*"):
            candidates += [(0, len(term) - 1, False, term, index)] * word.startswith(
                term[:-1]
            )
        elif (edits := edit_distance(word, term)) <= max_edit_distance(len(term)):
            candidates.append((-edits, len(term), True, term, index))
    return (max(candidates)[-1], -max(candidates)[0]) if candidates else None


def predict_toxicity(spark, model, texts):
    docs_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(1)
    return {
        texts[row.doc_id]: row.score >= 0.5
        for row in score_toxicity(docs_df, model).collect()
    }


def test_lexicon_automata_match_edit_distance_reference():
    rng = random.Random(0)

    def random_word(min_length, max_length):
        return "".join(rng.choices("abé", k=rng.randint(min_length, max_length)))

    terms = sorted(
        {random_word(2, 11) for _ in range(40)}
        | {random_word(5, 6) + "*" for _ in range(4)}
        | {"ab" * 20, "bbb*"}
    )
    words = [random_word(0, 12) for _ in range(1500)] + [
        "ab" * 21,
        "ab" * 31,
        "ab" * 40,
        "b" * 200,
        "zzzz",
        *terms,
    ]
    matches = [
        (term, edits) if term >= 0 else None
        for term, edits in zip(*Lexicon(terms).match(pa.array(words)))
    ]
    assert matches == [reference_match(word, terms) for word in words]
    assert {match[1] for match in matches if match} == {0, 1, 2}


def test_flags_misspellings_and_ignores_quotations(spark):
    model = ToxicityModel(
        [Term("dolt"), Term("nincompoop"), Term("numbskull*")], innocent=["bolt"]
    )
    expected = {
        "You are a dolt.": True,
        "What a D0LT!!": True,
        "such a nincumpop, honestly": True,
        "go away,doolt": True,
        "These numbskulls again": True,
        'He opened a "quote': False,
        'dolt" is not closed by the text before': True,
        '"Hello," I say, and then: a dolt is what you are, "friend".': True,
        "Tighten the bolt.": False,
        'The witness said "he is a dolt and a nincompoop", and left.': False,
        "The word dolt dates from long ago.": False,
        "Il a dit « quel dolt » hier.": False,
        "": False,
    }
    assert predict_toxicity(spark, model, list(expected)) == expected


def test_fit_learns_toxic_terms_and_ignores_words_from_near_duplicates(spark, tmp_path):
    rng = random.Random(0)
    insults = ["grobble", "snurfer", "plonkish"]
    clean = [prose(n, 60) + " gobble" * (n % 5 == 0) for n in range(200)]
    toxic = [
        " ".join([prose(n, 30), *rng.sample(insults, 2), prose(n + 100, 30)])
        for n in range(200, 230)
    ]
    near_duplicates = [
        f"{prose(900, 80)} zebra quartz grobble snurfer {prose(n, 1)}"
        for n in range(40)
    ]
    documents = [
        (n, text, None) for n, text in enumerate(clean + toxic + near_duplicates)
    ]
    corpus_dir = write_corpus_folder(
        tmp_path, documents, [(n, int(n >= len(clean))) for n, _, _ in documents]
    )
    model = fit_toxicity(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "labels"),
        [Term("dolt")],
    )
    assert {term.spelling for term in model.terms} == {*insults, "dolt"}
    expected = {"ka grobbel snurfr ti plonkiss": True, "dolt": True}
    expected |= {"gobble gobble gobble": False, "zebra quartz": False}
    assert predict_toxicity(spark, model, list(expected)) == expected


def test_fit_learns_frequent_terms_from_sampled_labels(spark, tmp_path):
    texts = [prose(n, 60) + " grobble" * (n % 3 == 0) for n in range(1200)]
    documents = [(n, text, None) for n, text in enumerate(texts)]
    labels = [(n, int(n % 3 == 0)) for n in range(1200)]
    corpus_dir = write_corpus_folder(tmp_path, documents, labels)
    tables = [read_table(spark, corpus_dir, name) for name in ("documents", "labels")]
    assert [
        term.spelling for term in fit_toxicity(*tables, max_examples=200).terms
    ] == ["grobble"]
    assert fit_toxicity(*tables, max_examples=0).terms == []


def test_held_out_accuracy(spark, data_root):
    corpus_dir = data_root / "sf0.1"
    labels = read_table_rows(corpus_dir, "labels", "doc_id", "toxic", "quality")
    predicted = dict(
        toxicity_scores(spark, str(corpus_dir))
        .where("held_out")
        .select("doc_id", "predicted")
        .collect()
    )
    # A corrupted document can keep its toxic label after losing the toxic terms, so measure recall on intact ones only.
    toxic_preds = [
        predicted[doc_id]
        for doc_id, toxic, intact in labels
        if doc_id in predicted and toxic and intact
    ]
    non_toxic_preds = [
        predicted[doc_id]
        for doc_id, toxic, _ in labels
        if doc_id in predicted and not toxic
    ]
    assert sum(toxic_preds) >= 0.98 * len(toxic_preds) > 50 and sum(
        non_toxic_preds
    ) <= 0.005 * len(non_toxic_preds)


def test_handles_edge_case_documents(spark, odd_corpus):
    rows = toxicity_scores(spark, odd_corpus).collect()
    assert_rows_equal(
        [(row.doc_id,) for row in rows], [row[:1] for row in EDGE_CASE_DOCUMENTS]
    )
    assert all(
        0 < row.score < 0.5 and row.predicted == 0 and row.held_out is not None
        for row in rows
    )
    filtered_df = drop_toxic(
        read_table(spark, odd_corpus, "documents"), ToxicityModel([Term("one")])
    )
    assert_rows_equal(
        filtered_df,
        [
            (*row, *CLASHING_COLUMNS)
            for row in EDGE_CASE_DOCUMENTS
            if (row[1] or "")[:3].lower() != "one"
        ],
    )


def test_min_hashes_match_spark_sql_reference(spark):
    hashes_sql = "transform(array_repeat(id, if(id < 20, 0, int(id % 7))), (n, i) -> xxhash64(n, i)) AS hashes"
    df = spark.range(0, 60, 1, 3).selectExpr(hashes_sql)
    reference_sql = "array_compact(transform(sequence(0, 11), n -> array_min(transform(hashes, hash -> hash ^ xxhash64(n)))))"
    pairs = (
        df.withColumn("minima", min_hashes(df["hashes"], 12))
        .selectExpr("minima", reference_sql)
        .collect()
    )
    assert all(actual == expected for actual, expected in pairs)
    assert {len(actual) for actual, _ in pairs} == {0, 12}
