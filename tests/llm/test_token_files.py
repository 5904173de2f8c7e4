"""Tests that the Huffman code is optimal and canonical, and that token files round-trip losslessly."""

import struct
import zlib
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallygrove.errors import InputError, ArtifactNotFoundError
from tallygrove.llm import queries, recipe
from tallygrove.llm.huffman import HuffmanCode, compute_code_lengths
from tallygrove.llm.json_tokenizer import tokenize
from tallygrove.llm.token_files import (
    read_huffman_code,
    read_token_files,
    write_token_files,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def encode_with_reference_tokenizer(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(recipe.tokenizer_file(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@hypothesis_settings
@given(
    st.lists(st.integers(1, 10**12) | st.integers(1, 5), min_size=1, max_size=8),
    st.integers(3, 5),
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits)
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    costs = (
        np.dot(c, sorted(counts, reverse=True))
        for c in candidates
        if sum(2.0**-length for length in c) <= 1
    )
    assert (
        lengths.max() <= max_bits
        and (2.0**-lengths).sum() <= 1
        and lengths @ counts == min(costs)
    )


def test_codes_are_canonical():
    # Example from RFC 1951, section 3.2.2.
    code = HuffmanCode(np.array([3, 3, 3, 3, 3, 2, 4, 4], np.uint8), block_size=3)
    (encoded,) = code.encode(pa.array([list(range(8))])).to_pylist()
    assert (
        f"{int.from_bytes(encoded['bits']):032b}"
        == "010 011 100 101 110 00 1110 1111 0000000".replace(" ", "")
    )
    assert encoded["checkpoints"] == [0, 9, 17]


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(0, 29)), max_size=6),
    st.integers(1, 9),
    st.sampled_from([5, 11, 18]),
)
def test_sequences_round_trip_and_blocks_decode_independently(
    sequences, block_size, max_bits
):
    code = HuffmanCode(
        compute_code_lengths(2 ** np.arange(30), max_bits).astype(np.uint8), block_size
    )
    encoded = code.encode(pa.array(sequences, pa.list_(pa.int32())))
    assert code.decode(encoded).to_pylist() == sequences
    for ids, row in zip(sequences, encoded.to_pylist()):
        for n, checkpoint in enumerate(row["checkpoints"]):
            block = ids[n * block_size :][:block_size]
            buffer = np.frombuffer(row["bits"][checkpoint // 8 :], np.uint8)
            assert (
                code.decode_blocks(
                    buffer, np.array([checkpoint % 8]), np.array([len(block)])
                ).tolist()
                == block
            )


def test_max_length_and_single_symbol_codes_round_trip():
    for lengths in compute_code_lengths(2 ** np.arange(30), 24), compute_code_lengths(
        np.array([7]), 24
    ):
        code = HuffmanCode(lengths.astype(np.uint8), 4)
        sequences = [[0, len(lengths) - 1] * 9, [0]]
        assert code.decode(code.encode(pa.array(sequences))).to_pylist() == sequences


def test_files_are_sorted_by_doc_id_and_contain_all_rows(spark, tmp_path):
    rows = [
        (n * 37 % 101 - 50, [n % 7] * (n % 5) + [70_000] * (n % 41 == 0))
        for n in range(101)
    ]
    rows += [
        (None, [5]),
        (0, [9, 9]),
        (0, [9, 9]),
        (2**63 - 1, None),
        (2**63 - 2, [1]),
        (-(2**63), []),
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, token_ids array<int>").selectExpr(
        "*", "1 AS size", "2 AS file"
    )
    write_token_files(df, str(tmp_path), end_id=2, max_bits=4, block_size=2, n_files=4)

    files = [
        pq.read_table(path).to_pylist()
        for path in sorted(tmp_path.glob("sequences/*.parquet"))
    ]
    stored_rows = [row for file in files for row in file]
    assert (
        len(files) == 4 and read_huffman_code(spark, str(tmp_path)).lengths.max() == 4
    )
    assert [row["doc_id"] for row in stored_rows] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
    ]
    assert [row["start"] for row in stored_rows] == [
        0,
        *accumulate(row["n_tokens"] for row in stored_rows[:-1]),
    ]
    assert_same_rows(
        read_token_files(spark, str(tmp_path)).drop("start"),
        [(n, [*(ids or []), 2]) for n, ids in rows],
    )


def test_skewed_doc_id_is_split_across_files(spark, tmp_path):
    doc_id_expr = "CASE id % 3 WHEN 0 THEN 300 WHEN 1 THEN NULL ELSE id END AS doc_id"
    write_token_files(
        spark.range(600).selectExpr(doc_id_expr, "array(int(id)) AS token_ids"),
        str(tmp_path),
        n_files=10,
    )
    files = [
        pq.read_table(path).to_pylist()
        for path in sorted(tmp_path.glob("sequences/*.parquet"))
    ]
    doc_ids, start_offsets = zip(
        *((row["doc_id"], row["start"]) for file in files for row in file)
    )
    assert max(map(len, files)) < 130 and list(start_offsets) == list(range(600))
    assert list(doc_ids) == [*sorted(doc_ids[:400]), *[None] * 200]


def test_invalid_token_ids_raise_and_leave_no_readable_output(spark, tmp_path):
    with pytest.raises(InputError, match="must lie between"):
        write_token_files(
            spark.sql("SELECT 1 AS doc_id, array(3, -1, NULL) AS token_ids"),
            str(tmp_path),
        )
    with pytest.raises(ArtifactNotFoundError):
        read_token_files(spark, str(tmp_path))


def test_tokenizer_with_different_pre_tokenization_receives_unsplit_text(spark):
    rows = make_edge_case_rows()[:12]
    tokenizer_name = "word_bpe_49k.json"
    tokens_df = tokenize(
        with_conflicting_columns(make_documents_df(spark, rows)),
        recipe.tokenizer_file(tokenizer_name),
    )
    assert_same_rows(
        tokens_df.select("doc_id", "token_ids"),
        enumerate(
            encode_with_reference_tokenizer(tokenizer_name, [row[1] for row in rows])
        ),
    )


def test_round_trip_query_matches_reference_tokenizer(spark, odd_corpus, empty_corpus):
    doc_ids, texts, *_ = zip(*make_edge_case_rows())
    sequences = [
        [*ids, 2]
        for ids in encode_with_reference_tokenizer(recipe.TOKENIZER_DEFINITION, texts)
    ]
    expected = [
        (n, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for n, ids in zip(doc_ids, sequences)
    ]
    rows = sorted(
        queries.token_file_round_trip(spark, odd_corpus.data_dir).collect(),
        key=lambda row: row.start,
    )
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows], expected
    )
    assert [row.doc_id for row in rows] == sorted(
        doc_ids, key=lambda n: (n is None, n or 0)
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert queries.token_file_round_trip(spark, empty_corpus).collect() == []
