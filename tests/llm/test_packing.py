import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fundloom.llm.byte_bpe import ByteBpe
from fundloom.llm.corpus import read_table, resolve_tokenizer_path
from fundloom.llm.packing import Piece, merge_windows, pack_online, pack_sequences
from fundloom.llm.queries import PACKING_TOKENIZER, packed_pieces
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, read_table_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def documents(*sizes):
    return (
        Piece(doc_id, size, 0, np.zeros(size, "<u4"))
        for doc_id, size in enumerate(sizes)
    )


def get_window_layout(windows):
    return [
        [(piece.doc_id, len(piece.ids)) for piece in window.pieces]
        for window in windows
    ]


def test_byte_bpe_matches_reference_tokenizer_on_all_tokens_and_common_characters(
    ids_of,
):
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    rng = random.Random(0)
    tokens = Tokenizer.from_file(str(path)).decode_batch(
        [[token_id] for token_id in range(50_257)], False
    )
    texts = tokens + ["".join(rng.choices(tokens[:3000], k=5)) for _ in range(10_000)]
    texts += [f"a{c}1{c} {c}{c}'s.{c}  {c}" for c in map(chr, range(0x900))]
    assert ByteBpe(path.read_bytes()).encode(pa.array(texts)).to_pylist() == [
        ids_of(text)[:-1] for text in texts
    ]


def test_packs_by_best_fit_and_emits_fullest_window_first():
    windows = pack_online(
        documents(6, 7, 2, 5, 4, 23), length=10, open_windows=2, max_padding=1
    )
    assert get_window_layout(windows) == [
        [(1, 7), (2, 2)],
        [(0, 6), (4, 4)],
        [(5, 10)],
        [(5, 10)],
        [(3, 5), (5, 3)],
    ]


def test_splits_document_to_fill_window_instead_of_padding():
    windows = pack_online(documents(6, 7), length=10, open_windows=1, max_padding=1)
    assert get_window_layout(windows) == [[(0, 6), (1, 4)], [(1, 3)]]


def test_leftover_windows_are_bounded_and_merge_into_fewest_windows():
    sizes = [random.Random(n).randint(1, 99) for n in range(300)]
    leftover_windows = [
        window
        for start in range(0, 300, 30)
        for window in pack_online(documents(*sizes[start : start + 30]), 100, 5, 3)
        if window.leftover
    ]
    total_tokens = sum(100 - window.room for window in leftover_windows)
    assert len(leftover_windows) <= 50
    window_sizes = [
        sum(size for _, size in pieces)
        for pieces in get_window_layout(merge_windows(leftover_windows, 100))
    ]
    assert (sum(window_sizes), len(window_sizes)) == (
        total_tokens,
        -(-total_tokens // 100),
    ) and max(window_sizes) <= 100


def test_packs_every_token_of_edge_case_documents_exactly_once(
    spark, odd_corpus, ids_of, monkeypatch
):
    monkeypatch.setattr("fundloom.llm.packing.PARTITIONS_PER_MERGE", 2)
    docs = read_table(spark, odd_corpus, "documents")
    sequences = pack_sequences(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), 1, length=256, open_windows=4
    ).collect()
    packed_tokens = Counter()
    for _, pieces, data in sequences:
        ids = np.frombuffer(data, "<u4").tolist()
        assert 0 < len(ids) == sum(piece.length for piece in pieces) <= 256
        packed_tokens.update(
            (p.doc_id, p.doc_tokens, p.start + n, ids[p.offset + n])
            for p in pieces
            for n in range(p.length)
        )
    encoded = [(doc_id, ids_of(text)) for doc_id, text, _ in EDGE_CASE_DOCUMENTS]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded
        for entry in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_pieces_cover_documents_and_sequences_contiguously_with_low_padding(
    spark, sample_corpus, ids_of
):
    ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in read_table_rows(
            sample_corpus, "documents", "doc_id", "text"
        )
    }
    pieces = packed_pieces(spark, sample_corpus).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                ids_by_doc[piece.doc_id][piece.start : doc_offsets[piece.doc_id]], "<u4"
            )
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.995 * 2048 * len(sequence_lengths)


def test_rejects_non_byte_level_tokenizer(spark, odd_corpus):
    with pytest.raises(ValueError, match="byte-level"):
        pack_sequences(
            read_table(spark, odd_corpus, "documents"),
            resolve_tokenizer_path("word_bpe_49k.json"),
            1,
        )
