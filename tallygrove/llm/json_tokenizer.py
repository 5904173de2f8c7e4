"""Encode text with a tokenizer saved in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from tallygrove.llm.batches import batch_udf
from tallygrove.llm.columns import encode_utf8
from tallygrove.llm.word_cache import WordCache

# Matches a word of Latin letters, which the pre-tokenizer never splits.
SINGLE_PIECE_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to consecutive characters from U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def tokenize(
    documents: DataFrame, tokenizer_path: str, text: str = "text"
) -> DataFrame:
    """Add or replace ``token_ids`` by tokenizing the text without padding or truncation. Null is treated as empty.

    No special tokens are added, and special token strings in the input are encoded as ordinary text.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )

    def tokenize_texts(texts: pa.Array) -> pa.Array:
        return _encoder(definition.value)(texts)

    tokenize_udf = batch_udf(documents.sparkSession, tokenize_texts, "array<int>")
    return documents.withColumn("token_ids", tokenize_udf(encode_utf8(text)))


@lru_cache(maxsize=1)
def _encoder(definition: bytes) -> Callable[[pa.Array], pa.Array]:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode_texts(texts: pa.Array) -> pa.Array:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        return pa.array(
            (tokenizer.encode(text, add_special_tokens=False).ids for text in decoded),
            pa.list_(pa.int32()),
        )

    return (
        WordCache(_make_word_encoder(tokenizer)).encode
        if _encodes_words_independently(tokenizer)
        else encode_texts
    )


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build a word encoder that calls the pre-tokenizer and model directly.

    This skips offset tracking, which costs twice as much as those two steps.
    """
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize_piece = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        if SINGLE_PIECE_PATTERN.fullmatch(word):
            return [
                token.id
                for token in tokenize_piece(
                    codecs.charmap_decode(word.encode(), "strict", BYTE_TO_UNICODE)[0]
                )
            ]
        return [
            token.id
            for piece, _ in pre_tokenize(word)
            for token in tokenize_piece(piece)
        ]

    return encode_word


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "dropout", None)
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
