import random

import pytest

import corpus_pipeline
from fundloom.llm import queries
from tests.llm.corpora import write_corpus_folder, prose

JOBS = [
    queries.document_likelihoods,
    queries.packed_pieces,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.page_main_texts,
    queries.document_languages,
    queries.document_token_counts,
    queries.encoded_documents,
    queries.quality_verdicts,
    queries.exact_duplicate_groups,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus_folder(tmp_path)).collect() == []


def test_pipeline_drops_toxic_low_quality_and_duplicate_documents(spark, tmp_path):
    # The toxic words are made up for this test.
    rng = random.Random(0)
    toxic_words = ["grobble", "snurfer", "plonkish"]
    clean = [(n, prose(n, 120), "aa") for n in range(100)]
    toxic = [
        (n, " ".join([prose(n, 60), *rng.sample(toxic_words, 3)]), "aa")
        for n in range(100, 120)
    ]
    low_quality = [
        (200, None, None),
        (201, "too short", "aa"),
        (202, prose(202, 99).upper(), "aa"),
        (None, "", "aa"),
    ]
    exact_duplicates = [(300, prose(300, 90), "aa"), *[(301, prose(300, 90), None)] * 2]
    near_duplicates = [
        (400, prose(400, 3000), "aa"),
        (401, prose(400, 2999), "aa"),
        (None, prose(500, 90), "aa"),
    ]
    labels = [(n, int(n >= 100)) for n in range(120)]
    pieces_df = corpus_pipeline.run(
        spark,
        write_corpus_folder(
            tmp_path,
            clean + toxic + low_quality + exact_duplicates + near_duplicates,
            labels,
        ),
    )
    packed_doc_ids = [piece.doc_id for piece in pieces_df.where("start = 0").collect()]
    assert sorted(packed_doc_ids, key=str) == sorted(
        [*range(100), 301, 400, None], key=str
    )
