import random
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fundloom.llm.corpus import read_table
from fundloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from fundloom.llm.hamming import find_hamming_edges
from fundloom.llm.queries import exact_duplicate_groups, near_duplicate_groups
from fundloom.llm.simhash import drop_near_duplicates
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    tokenize_lowercase,
    stated,
    read_table_rows,
)


def reference_simhash(text):
    words = tokenize_lowercase(text)
    shingles = [
        b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("corpus", ["odd_corpus", "sample_corpus"])
def test_exact_duplicate_groups_match_reference_sql(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    assert_rows_equal(
        exact_duplicate_groups(spark, corpus_dir),
        stated(corpus_dir, "exact_duplicate_groups"),
    )


def test_exact_dedup_across_partitions_and_batches(spark, many_tasks, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    common_prefix = "the same long opening of more than the splitter's bytes "
    texts = [
        "Hot" if n % 2 else "HOT" if n % 3 else f"{common_prefix}{n % 50}"
        for n in range(600)
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lowercased = [text.lower() for text in texts]
    expected = [
        (n, lowercased.index(text), lowercased.count(text), lowercased.index(text) == n)
        for n, text in enumerate(lowercased)
    ]
    assert_rows_equal(
        find_exact_duplicates(docs, normalise=F.lower).drop("text_sha256"), expected
    )
    assert_rows_equal(
        drop_exact_duplicates(docs, "largest"),
        {text: (n, text) for n, text in enumerate(texts)}.values(),
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark, odd_corpus):
    docs = read_table(spark, odd_corpus, "documents")
    deduped_df = drop_exact_duplicates(docs)
    rows_by_id_desc = sorted(
        EDGE_CASE_DOCUMENTS, key=lambda row: (row[0] is None, row[0] or 0), reverse=True
    )
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduped_df,
        {row[1] or "": (*row, *CLASHING_COLUMNS) for row in rows_by_id_desc}.values(),
    )


@pytest.mark.parametrize("corpus", ["odd_corpus", "sample_corpus"])
def test_near_duplicate_groups_match_brute_force(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    docs = [
        (n, reference_simhash(text))
        for n, text in read_table_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    fingerprints = {value for _, value in docs}
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    assert any(len(members) > 1 for members in components.values())
    min_doc_ids = {
        members: min(
            (n for n, x in docs if x in members and n is not None), default=None
        )
        for members in components.values()
    }
    assert_rows_equal(
        near_duplicate_groups(spark, corpus_dir),
        [(n, f"{value:016x}", min_doc_ids[components[value]]) for n, value in docs],
    )
    if corpus == "odd_corpus":
        deduped_df = drop_near_duplicates(read_table(spark, corpus_dir, "documents"))
        assert_rows_equal(
            deduped_df.drop("text", "lang"),
            [(doc_id, *CLASHING_COLUMNS) for doc_id in min_doc_ids.values()],
        )


@pytest.mark.parametrize(
    "distance, tile_size", [(4, 40), (0, 1000), (1, 1000), (2, 1000), (7, 1000)]
)
def test_hamming_edge_components_match_brute_force(spark, distance, tile_size):
    rng = random.Random(distance)

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    centres = [rng.getrandbits(64) for _ in range(300)]
    neighbours = [
        flip_bits(centre, distance + n % 2) for n, centre in enumerate(centres)
    ]
    dense_cluster = [
        flip_bits(centres[0], rng.randint(0, 5), range(50, 64)) for _ in range(300)
    ]
    shared_segment = [
        flip_bits(rng.getrandbits(43) << 21, rng.randint(0, 1), range(3))
        for _ in range(200)
    ]
    values = (
        centres
        + neighbours
        + dense_cluster
        + shared_segment
        + [flip_bits(value, distance, range(21, 64)) for value in shared_segment]
    )
    fingerprints = sorted({value - (value >> 63 << 64) for value in values})
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = collect_rows(find_hamming_edges(df, distance, tile_size))
    expected = find_pairs_within_distance(fingerprints, distance)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )
    assert len(edges) <= 8 * len(fingerprints)


def test_hamming_edges_for_all_bit_flip_distributions_across_segments(spark):
    rng = random.Random(0)
    segments = [range(0, 21), range(21, 42), range(42, 63)]
    pair_distances = {}
    for flips_per_segment in [*product(range(5), repeat=3)] * 8:
        value = rng.getrandbits(63)
        flip_mask = sum(
            1 << bit
            for bits, n_bits in zip(segments, flips_per_segment)
            for bit in rng.sample(bits, n_bits)
        )
        pair_distances[frozenset([value, value ^ flip_mask])] = sum(flips_per_segment)
    df = spark.createDataFrame(
        [(value,) for pair in pair_distances for value in pair], "fingerprint long"
    )
    edges = set(map(frozenset, collect_rows(find_hamming_edges(df, 4))))
    assert edges == {
        pair for pair, distance in pair_distances.items() if 0 < distance <= 4
    }
