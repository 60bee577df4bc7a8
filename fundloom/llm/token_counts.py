"""Per-document token counts, computed by tokenizing each distinct pre-token in the corpus once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fundloom.llm.batches import split_pretokens
from fundloom.llm.corpus import TEXT
from fundloom.llm.vocabulary import (
    BROADCAST_BYTES,
    TokenValues,
    count_tokens,
    sum_token_values,
)
from fundloom.session import materialize_as_parquet

# Tokenizers treat the start of a text specially. A text's first pre-token is therefore marked, and all others
# are tokenized with a placeholder prefix whose token count is then subtracted.
_START_MARK = "\x01"
_PLACEHOLDER_CHAR = "a"


def count_document_tokens(
    docs: DataFrame, tokenizer_path: str | Path, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes` and `n_tokens`, excluding BOS and EOS. An empty text counts as 0.

    `tokenizer_path` is a SentencePiece `.model` or a `tokenizers` `.json` file whose tokens do not span words.
    Tokens are counted once per distinct pre-token, joined to each document's pre-token frequencies and summed.
    Whole documents are never encoded.
    """
    suffix = Path(tokenizer_path).suffix
    model_bytes = Path(tokenizer_path).read_bytes()

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_counter = _make_token_counter(suffix, model_bytes)
        placeholder_count = token_counter(_PLACEHOLDER_CHAR)
        for batch in batches:
            counts = [
                (
                    token_counter(token[1:])
                    if token[0] == _START_MARK
                    else token_counter(_PLACEHOLDER_CHAR + token) - placeholder_count
                )
                for token in batch["token"].to_pylist()
            ]
            yield batch.append_column("n_tokens", pa.array(counts, pa.int64()))

    texts_df = docs.selectExpr("doc_id", f"{TEXT} AS text").selectExpr(
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        f"chr({ord(_START_MARK)}) || text AS text",
    )
    pretokens_df = count_tokens(
        texts_df.selectExpr("text", "false AS train"), split_pretokens, "string"
    )
    piece_counts_df = pretokens_df.drop("train_count").mapInArrow(
        count_pieces, "token string, frequency long, n_tokens long"
    )
    token_values = TokenValues(
        split_pretokens, materialize_as_parquet(piece_counts_df), ["n_tokens"]
    )
    totals_df = sum_token_values(
        texts_df, token_values, broadcast_bytes=broadcast_bytes
    )
    return totals_df.selectExpr("doc_id", "n_bytes", "bigint(n_tokens) AS n_tokens")


def _make_token_counter(suffix: str, model_bytes: bytes) -> Callable[[str], int]:
    if suffix == ".model":
        processor = SentencePieceProcessor(model_proto=model_bytes)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_buffer(model_bytes)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
