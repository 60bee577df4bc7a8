import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from fundloom.llm.corpus import read_table
from fundloom.llm.ppm import score_documents
from fundloom.llm.queries import LIKELIHOOD_HELD_OUT, document_likelihoods
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, tokenize_lowercase, prose, stated


class ReferencePpm:
    """Textbook PPM implementation with one counter per context, updated and queried one byte at a time."""

    def __init__(self, order, texts):
        self.order = order
        self.counts = defaultdict(Counter)
        for text in texts:
            for context, byte in self.events(text):
                for start in range(order + 1):
                    self.counts[context[start:]][byte] += 1
                    if self.counts[context[start:]][byte] > 1:
                        break

    def events(self, text):
        data = (
            b"\xff" * self.order
            + b"".join(word + b" " for word in tokenize_lowercase(text))
            + b"\xff"
        )
        return [
            (data[n - self.order : n], data[n]) for n in range(self.order, len(data))
        ]

    def probability(self, context, byte):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            symbol_counts = {
                symbol: n
                for symbol, n in self.counts[context[start:]].items()
                if symbol not in excluded
            }
            if byte in symbol_counts:
                return (
                    escape_prob
                    * (symbol_counts[byte] - 0.5)
                    / sum(symbol_counts.values())
                )
            if symbol_counts:
                escape_prob *= len(symbol_counts) / 2 / sum(symbol_counts.values())
            excluded |= set(symbol_counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(
            n * math.log10(self.probability(*event))
            for event, n in Counter(self.events(text)).items()
        )


def expected_scores(order):
    train_texts = [
        text
        for n, text, _ in EDGE_CASE_DOCUMENTS
        if n is None or zlib.crc32(str(n).encode()) % 5 != 1
    ]
    model = ReferencePpm(order, train_texts)
    return [(doc_id, model.score(text)) for doc_id, text, _ in EDGE_CASE_DOCUMENTS]


def test_reference_model_probabilities_sum_to_one():
    model = ReferencePpm(2, ["abracadabra abba", "cab"])
    for context in (b"ab", b"ra", b"zb", b"zz"):
        assert sum(
            model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


def test_scores_match_reference_model_and_unigram_baseline_matches_sql(
    spark, odd_corpus
):
    rows = collect_rows(document_likelihoods(spark, odd_corpus))
    assert_rows_equal(
        [row[:6] for row in rows], stated(odd_corpus, "unigram_likelihoods")
    )
    assert_rows_equal([(row[0], row[6]) for row in rows], expected_scores(4))


@pytest.mark.parametrize("order, broadcast_bytes", [(1, 0), (5, 2000)])
def test_scores_are_independent_of_sharding_and_broadcast_threshold(
    spark, odd_corpus, monkeypatch, order, broadcast_bytes
):
    monkeypatch.setattr("fundloom.llm.ppm.GRAMS_PER_SHARD", 500)
    docs = read_table(spark, odd_corpus, "documents")
    rows = collect_rows(
        score_documents(docs, LIKELIHOOD_HELD_OUT, order, broadcast_bytes)
    )
    assert_rows_equal(
        [row[:6] for row in rows], stated(odd_corpus, "unigram_likelihoods")
    )
    assert_rows_equal([(row[0], row[6]) for row in rows], expected_scores(order))


def test_held_out_text_has_higher_likelihood_than_shuffled_text(spark):
    held_out_text = prose(99, 200)
    texts = [
        held_out_text,
        "".join(random.Random(0).sample(held_out_text, len(held_out_text))),
        prose(1, 3000),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bits_per_byte = dict(
        score_documents(docs, "doc_id < 2").select("doc_id", "bits_per_byte").collect()
    )
    assert 2 * bits_per_byte[0] < bits_per_byte[1]
