"""Batched byte-level BPE encoding that produces the same token ids as the `tokenizers` library."""

from __future__ import annotations

import json
import re
from functools import cached_property
from itertools import batched

import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from fundloom.llm.batches import split_pretokens

# The byte-level pre-tokenization regex, and the bytes that map to themselves in vocabulary files.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_PLAIN_WORD = "[\x00-߿]{,256}"
_WORD_BATCH_SIZE = 512


class ByteBpe:
    """Byte-level BPE tokenizer loaded from a `.json` model. Encodes each distinct pre-token once per batch.

    `tiktoken` applies the same merges several times faster, so it is the fast path. Pre-tokens that are very long or
    contain an added token or characters that may differ between Unicode versions fall back to `tokenizers`.
    """

    def __init__(self, model: bytes):
        self.model = model
        config = json.loads(model)
        pre_tokenizer = config["pre_tokenizer"] or {}
        vocabulary = config["model"]["vocab"]
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(
                "This needs a byte-level tokenizer that leaves the text as it is."
            )
        merged_tokens = [
            "".join(pair).replace(" ", "") for pair in config["model"]["merges"]
        ]
        if merged_tokens != sorted(merged_tokens, key=vocabulary.get):
            raise ValueError(
                "This needs a byte-level tokenizer whose ids follow the order of its merges."
            )

        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(non_printable)
        }
        self.ranks = {
            bytes(map(char_to_byte.get, token)): vocabulary[token]
            for token in [*char_to_byte, *merged_tokens]
        }
        no_added_token = "".join(
            f"(?!.*{re.escape(token['content'])})" for token in config["added_tokens"]
        )
        self.plain = re.compile(no_added_token + _PLAIN_WORD, re.DOTALL)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids, without adding special tokens, truncating or padding."""
        pretokens = split_pretokens(texts)
        chunks = batched(
            pretokens.distinct.to_numpy(zero_copy_only=False), _WORD_BATCH_SIZE
        )
        encoded = pa.chunked_array(
            map(self._encode_words, chunks), pa.list_(pa.int32())
        )
        return pretokens.expanded(encoded.combine_chunks())

    def _encode_words(self, words: tuple[str, ...]) -> list[list[int]]:
        is_plain = self.plain.fullmatch
        encode_fast = self._fast.encode_ordinary
        return [
            (
                encode_fast(w)
                if is_plain(w)
                else self._general.encode(w, add_special_tokens=False).ids
            )
            for w in words
        ]

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
