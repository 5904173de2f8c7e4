"""Test the BPE transducer against tiktoken and standard BPE merging, and the streaming UTF-8 decoder against Python's."""

import codecs
import hashlib
import sys
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrove.errors import InputError
from tallygrove.llm import bpe, queries, recipe
from tallygrove.llm.bpe_transducer import BpeTransducer
from tallygrove.llm.utf8_stream import Utf8StreamDecoder
from tallygrove.llm.word_cache import SPLIT_PATTERN, WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

RANKS_PATH = recipe.tokenizer_file(recipe.MULTILINGUAL_RANKS)
RANKS = bpe.parse_ranks(Path(RANKS_PATH).read_bytes())
CODEC = bpe.BpeCodec(RANKS)
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}

hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
edge_case_text_strategy = st.text(" \n\t\r'sdlre1.é漢😀  \u0085—") | st.text()


def make_reference_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


REFERENCE_ENCODING = make_reference_encoding(RANKS)


@hypothesis_settings
@given(st.lists(edge_case_text_strategy, max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(texts):
    token_ids = CODEC.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [
        REFERENCE_ENCODING.encode_ordinary(text) for text in texts
    ]
    assert CODEC.decode(token_ids).to_pylist() == texts


@hypothesis_settings
@given(
    st.lists(
        st.sampled_from(
            [bytes(t) for n in (2, 3, 4, 5) for t in product(b"ab", repeat=n)]
        ),
        unique=True,
    ),
    st.lists(st.text("ab", min_size=1, max_size=40), max_size=10),
    st.sampled_from([3, 1_000]),
)
def test_transducer_matches_standard_bpe_for_arbitrary_ranks(
    tokens, pieces, max_transitions
):
    ranks = SINGLE_BYTES | {token: 256 + rank for rank, token in enumerate(tokens)}
    transducer = BpeTransducer(ranks, max_transitions)
    reference = make_reference_encoding(ranks)
    assert [transducer.encode(piece.encode()) for piece in pieces] == list(
        map(reference.encode_ordinary, pieces)
    )


@pytest.mark.parametrize(
    "piece",
    ["a" * 5_000, "thetheinging" * 400, "漢字" * 900],
    ids=["run", "syllables", "wide"],
)
def test_transducer_emits_tokens_with_bounded_lookahead(piece):
    transducer = BpeTransducer(RANKS)
    state = 0
    token_ids = []
    buffered_bytes = 0
    for byte in piece.encode():
        state, emitted = transducer.step(state, byte)
        token_ids += emitted
        buffered_bytes += 1 - len(REFERENCE_ENCODING.decode_bytes(emitted))
        assert buffered_bytes <= 64
    assert [
        *token_ids,
        *transducer.held_back(state),
    ] == REFERENCE_ENCODING.encode_ordinary(piece)


@pytest.mark.parametrize("kind", [r"\s", r"\p{L}", r"\p{N}"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    expected = bytes(
        make_reference_encoding(SINGLE_BYTES, kind).encode_ordinary(all_chars)
    ).decode()
    assert set(bpe.regex.findall(kind, bpe.NEWER_LETTERS.sub("", all_chars))) == set(
        expected
    )


def test_word_cache_eviction_does_not_change_results():
    cache = WordCache(REFERENCE_ENCODING.encode_ordinary, capacity=40)
    for text in EDGE_CASE_TEXTS[1:] * 2:
        assert cache.encode(pa.array([text])).to_pylist() == [
            REFERENCE_ENCODING.encode_ordinary(text)
        ]


@hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xff"
            )
        ).map(bytes)
    )
)
def test_stream_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    reference = codecs.getincrementaldecoder("utf-8")("replace")
    decoded = ""
    reference_decoded = ""
    for chunk in chunks:
        decoded = decoded + decoder.feed(chunk)
        reference_decoded = reference_decoded + reference.decode(chunk)
        assert decoded.startswith(
            reference_decoded
        ), "no finished character is held back"
    assert decoded + decoder.finish() == b"".join(chunks).decode(errors="replace")


def test_multi_token_character_is_emitted_on_last_byte():
    token_ids = [RANKS[bytes([byte])] for byte in "😀é".encode()]
    assert list(CODEC.decode_stream([token] for token in token_ids[:-1])) == [
        "",
        "",
        "",
        "😀",
        "",
        "�",
    ]


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(InputError):
        bpe.parse_ranks(b"YQ== 0\n")


def test_round_trip_query_hashes_token_ids_and_decoded_text(
    spark, odd_corpus, empty_corpus
):
    def build_expected_row(doc_id, text, *_):
        token_ids = REFERENCE_ENCODING.encode_ordinary(text or "")
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text or "")
        )
        return doc_id, len(token_ids), *digests

    assert_same_rows(
        queries.bpe_round_trip(spark, odd_corpus.data_dir),
        [build_expected_row(*row) for row in make_edge_case_rows()],
    )
    assert queries.bpe_round_trip(spark, empty_corpus).collect() == []


def test_operators_preserve_other_columns_and_handle_invalid_token_ids(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()[:10])
    )
    decoded_df = bpe.decode(bpe.encode(docs_df, RANKS_PATH), RANKS_PATH)
    assert decoded_df.columns == [*docs_df.columns, "decoded"]
    assert (
        decoded_df.filter("decoded = coalesce(text, '') AND `a.b` = 'a.b'").count()
        == 10
    )

    invalid_df = spark.createDataFrame(
        [(None,), ([RANKS[b"a"], None, -1, 10**9, RANKS[b"\xc3"]],)],
        "token_ids array<int>",
    )
    assert_same_rows(
        bpe.decode(invalid_df, RANKS_PATH).select("decoded"), [("",), ("a" + "�" * 4,)]
    )
