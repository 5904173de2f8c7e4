"""Byte-level BPE encoding and decoding using a rank file with one base64-encoded token and its rank per line.

Both operations are map-only. Rows are independent, so duplicate rows and null ids pass through and empty input
produces empty output. Output columns overwrite existing columns of the same name.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.errors import InputError
from tallygrove.llm.batches import batch_udf, flatten_bytes, flatten_lists
from tallygrove.llm.bpe_transducer import BpeTransducer
from tallygrove.llm.columns import encode_utf8
from tallygrove.llm.utf8_stream import Utf8StreamDecoder
from tallygrove.llm.word_cache import SPLIT_PATTERN, WordCache

IDS_PER_CHUNK = 4096

# Letters and numbers added after Unicode 16.0. They are split as symbols to match tiktoken.
NEWER_LETTERS = regex.compile(
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
PRETOKENIZER_PATTERN = regex.compile(SPLIT_PATTERN)


def encode(documents: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` by encoding the full text, without special tokens. Null or empty text produces no tokens."""
    encode_udf = _codec_udf(
        documents.sparkSession, ranks_path, BpeCodec.encode, "array<int>"
    )
    return documents.withColumn("token_ids", encode_udf(encode_utf8(text_col)))


def decode(
    df: DataFrame, ranks_path: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode the ids into ``decoded``. Null lists count as empty. Null or unknown ids and invalid UTF-8 give U+FFFD."""
    decode_udf = _codec_udf(df.sparkSession, ranks_path, BpeCodec.decode, "string")
    return df.withColumn("decoded", decode_udf(F.col(token_ids_col)))


def round_trip(
    documents: DataFrame, ranks_path: str, text_col: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in one UDF, so the ids stay in Python between the two steps."""
    result_type = "struct<token_ids: array<int>, decoded: string>"
    result = _codec_udf(
        documents.sparkSession, ranks_path, BpeCodec.round_trip, result_type
    )(encode_utf8(text_col))
    return documents.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.strip().splitlines())
    }
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise InputError(
            "A byte-level vocabulary must have a token for each of the 256 bytes"
        )
    return ranks


class BpeCodec:
    """Encodes and decodes Arrow arrays with a single BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._unknown = max(ranks.values()) + 1
        token_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (self._unknown + 1)
        for token, rank in ranks.items():
            token_bytes[rank] = token
        self._spelling = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._encoder.encode(texts)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        data, byte_offsets = flatten_bytes(self._spell(ids))
        texts = []
        for start, end in pairwise(offsets.tolist()):
            chunk_offsets = [*byte_offsets[start:end:IDS_PER_CHUNK], byte_offsets[end]]
            texts.append(
                "".join(
                    _decode_utf8_chunks(
                        data[a:b].tobytes() for a, b in pairwise(chunk_offsets)
                    )
                )
            )
        return pa.array(texts, pa.string())

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode chunks of ids incrementally, yielding the text each one completes, then flush any buffered bytes."""
        return _decode_utf8_chunks(
            b"".join(self._spell(pa.array(ids, pa.int64())).to_pylist())
            for ids in chunks
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    @cached_property
    def _encoder(self) -> WordCache:
        transducer = BpeTransducer(self._ranks)

        def encode_word(word: str) -> list[int]:
            ids = []
            for piece in _pretokenize(word):
                ids += transducer.encode(piece.encode())
            return ids

        return WordCache(encode_word)

    def _spell(self, ids: pa.Array) -> pa.Array:
        in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, self._unknown)
        ).fill_null(False)
        return self._spelling.take(
            pc.if_else(in_range, ids, pa.scalar(self._unknown, ids.type))
        )


def _pretokenize(word: str) -> list[str]:
    if word.isascii() or not NEWER_LETTERS.search(word):
        return PRETOKENIZER_PATTERN.findall(word)
    return [
        word[match.start() : match.end()]
        for match in PRETOKENIZER_PATTERN.finditer(NEWER_LETTERS.sub("?", word))
    ]


def _decode_utf8_chunks(chunks: Iterable[bytes]) -> Iterator[str]:
    decoder = Utf8StreamDecoder()
    yield from map(decoder.feed, chunks)
    yield decoder.finish()


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> BpeCodec:
    """Return the codec, cached per Python worker so that its state and word caches are reused across tasks."""
    return BpeCodec(parse_ranks(rank_file))


def _codec_udf(
    spark: SparkSession,
    ranks_path: str,
    method: Callable[[BpeCodec, pa.Array], pa.Array],
    result_type: str,
) -> Callable[[Column], Column]:
    rank_file = spark.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def byte_bpe(values: pa.Array) -> pa.Array:
        return method(_get_codec(rank_file.value), values)

    return batch_udf(spark, byte_bpe, result_type)
