"""Test Simple-8b encoding and token file write/read round trips."""

import shutil
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from reckonry.llm import queries, simple8b
from reckonry.llm.queries import TOKENIZER
from reckonry.llm.token_files import read_token_files, write_token_files
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    token_ids_to_bytes,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    token_ids,
)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8),
    st.integers(0, 99),
)
def test_simple8b_round_trips_full_array_and_individual_blocks(segments, seed):
    rng = np.random.default_rng(seed)
    ids = np.concatenate(
        [[], *(rng.integers(2**bits, size=size) for bits, size in segments)]
    ).astype("<u4")
    packed = simple8b.pack(ids)
    assert simple8b.unpack(packed).tolist() == ids.tolist()
    for block, start in enumerate(range(0, len(ids), simple8b.BLOCK_IDS)):
        assert (
            simple8b.unpack(packed, block, block + 1).tolist()
            == ids[start : start + simple8b.BLOCK_IDS].tolist()
        )


def test_selectors_pack_as_many_ids_as_fit():
    assert simple8b.pack(np.zeros(360, "<u4")).words.tolist() == [0 << 60, 1 << 60]
    assert simple8b.pack(np.array([1, 2, 3, 30_000], "<u4")).words.tolist() == [
        12 << 60 | 30_000 << 45 | 3 << 30 | 2 << 15 | 1
    ]


def test_outlier_id_is_escaped_without_increasing_bit_width():
    ids = np.full(60, 2, "<u4")
    ids[17] = 2**32 - 1
    packed = simple8b.pack(ids)
    assert (len(packed.words), packed.escapes.tolist()) == (2, [2**32 - 1])
    assert simple8b.unpack(packed).tolist() == ids.tolist()


def test_edge_case_rows_round_trip_in_order_with_contiguous_offsets(
    strained_spark, tmp_path
):
    output_dir = str(tmp_path / "token files")
    write_token_files(
        create_documents_df(strained_spark, make_edge_case_rows()),
        output_dir,
        TOKENIZER,
        end_id=2**32 - 1,
    )
    result_df = read_token_files(strained_spark, output_dir)
    expected = [
        (doc_id, token_ids_to_bytes(token_ids(text, 2**32 - 1)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(result_df.select("doc_id", "ids"), expected)
    rows = result_df.orderBy("start").collect()
    assert [row.doc_id for row in rows] == sorted(
        doc_id for doc_id, _ in make_edge_case_rows() if doc_id is not None
    ) + [None] * 3
    assert [row.start for row in rows] == np.cumsum(
        [0] + [row.n_tokens for row in rows[:-1]]
    ).tolist()


def test_ignores_orphan_files_and_detects_corruption(spark, tmp_path):
    docs_df = create_documents_df(spark, [(1, generate_text(1, 500))])
    write_token_files(docs_df, str(tmp_path), TOKENIZER, end_id=2)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), TOKENIZER, end_id=2)
    (part_file,) = tmp_path.glob("*.s8b")
    shutil.copy(part_file, tmp_path / "part-0000000-of-a-lost-attempt.s8b")
    assert read_token_files(spark, str(tmp_path)).count() == 1
    # Flip one bit to simulate file corruption.
    content = bytearray(part_file.read_bytes())
    content[200] ^= 1
    part_file.write_bytes(content)
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []), str(tmp_path), TOKENIZER, end_id=2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_corpus_round_trip(strained_spark, corpus_dir, corpus_rows):
    expected, start = [], 0
    for doc_id, text in sorted(corpus_rows):
        ids = token_ids(text, 2)
        expected.append((doc_id, start, len(ids), zlib.crc32(token_ids_to_bytes(ids))))
        start += len(ids)
    assert_same_rows(
        queries.token_file_round_trip(strained_spark, corpus_dir), expected
    )
