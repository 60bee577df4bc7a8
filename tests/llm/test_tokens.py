import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fundloom.llm.corpus import read_table, resolve_tokenizer_path
from fundloom.llm.queries import PIECE_MODEL, document_token_counts, encoded_documents
from fundloom.llm.sentence_pieces import PieceCodec, decode_ids
from fundloom.llm.token_counts import count_document_tokens
from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, read_table_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(PIECE_MODEL)))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(resolve_tokenizer_path(PIECE_MODEL).read_bytes())


def test_token_counts_match_sentencepiece(spark, odd_corpus, library):
    expected_counts = [
        (n, len((text or "").encode()), len(library.encode(text or "")))
        for n, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(
        document_token_counts(spark, odd_corpus),
        [(*row, row[2] > 4096) for row in expected_counts],
    )


@pytest.mark.parametrize(
    "name, broadcast_bytes", [("byte_bpe_50k.json", 0), ("word_bpe_49k.json", 500)]
)
def test_token_counts_match_hugging_face_tokenizers_on_shuffle_path(
    spark, odd_corpus, name, broadcast_bytes
):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    counts_df = count_document_tokens(
        read_table(spark, odd_corpus, "documents"),
        resolve_tokenizer_path(name),
        broadcast_bytes,
    )
    expected = [
        (n, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for n, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens"), expected)


def test_token_ids_match_sentencepiece_and_round_trip(spark, odd_corpus, library):
    encoded_df = encoded_documents(spark, odd_corpus)
    texts = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_DOCUMENTS]
    assert_rows_equal(
        encoded_df,
        [
            (n, library.encode(t), len(library.encode(t)), "▁" not in t)
            for n, t in texts
        ],
    )
    assert_rows_equal(
        decode_ids(encoded_df, resolve_tokenizer_path(PIECE_MODEL)),
        [(n, t.replace("▁", " ")) for n, t in texts],
    )


def test_decodes_edge_case_token_ids(spark, library):
    the_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, the_id, None, the_id, 2],
        [the_id, lead_byte_id],
        [the_id, -1, 10**6],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    decoded_df = decode_ids(encoded_df, resolve_tokenizer_path(PIECE_MODEL))
    assert_rows_equal(
        decoded_df,
        enumerate(["", "", "the the", "the�", library.decode([the_id, 0, 0])]),
    )


def test_encode_matches_sentencepiece_on_all_pieces_and_random_concatenations(
    codec, library, sample_corpus
):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(library.get_piece_size())
    ]
    texts = pieces + [
        "".join(rng.choices(pieces[:size], k=4))
        for size in (1500, len(pieces))
        for _ in range(8000)
    ]
    texts += ["".join(rng.choices(pieces, k=300)).replace(" ", "") for _ in range(20)]
    texts += [text for (text,) in read_table_rows(sample_corpus, "documents", "text")]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" \n=-.ae▁é"), max_size=5))
def test_arbitrary_text_matches_sentencepiece_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


def test_unigram_model_selects_highest_scoring_segmentation():
    # Build a synthetic model in the protobuf wire format used by SentencePiece model files.
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type=1):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(1)
    words = {
        "▁" * rng.randint(0, 1) + "".join(rng.choices("abc", k=rng.randint(2, 4)))
        for _ in range(60)
    }
    scores = {word: -rng.uniform(1, 9) for word in sorted(words | set("▁abc"))}
    model = (
        encode_piece("<unk>", 0, 2)
        + b"".join(encode_piece(*entry) for entry in scores.items())
        + encode_field(3, encode_field(1, b"identity"))
    )
    library = SentencePieceProcessor(model_proto=model)
    codec = PieceCodec(model)
    texts = [
        "".join(rng.choices("aabbcc  z", k=rng.randint(0, 30))) for _ in range(500)
    ]
    encoded = codec.encode(pa.array(texts))
    for ids, text, expected in zip(
        encoded.to_pylist(), codec.decode(encoded).to_pylist(), library.encode(texts)
    ):
        # Segmentations with the same pieces in a different order have equal scores, so ignore order.
        assert sorted(ids) == sorted(expected)
        assert text.decode() == library.decode(expected)
