"""Test chunked encoding, byte-level BPE and token counts against reference tokenizers run on the full text."""

import base64
import hashlib
import os
import re
import tracemalloc
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from reckonry.llm import byte_bpe, queries, tokenizing
from reckonry.llm.queries import RANKS, TOKENIZER
from reckonry.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_by_field,
    count_by_section,
    count_by_span,
)
from reckonry.llm.tokenizing import ChunkEncoder, text_encoder
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    token_ids_to_bytes,
    create_documents_df,
    make_edge_case_rows,
    token_ids,
    tokenizer,
)

EDGE_CASE_CHARACTERS = " \n\t\r\x1c\x85\xa0\u2003\u2028\u3000'stlreA1.é漢😀—"
EDGE_CASE_TEXT = st.text(
    st.sampled_from(EDGE_CASE_CHARACTERS) | st.characters(codec="utf-8")
)


@cache
def vocabulary_text(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def load_tiktoken_encoding(
    ranks_text: str, pattern: str = byte_bpe.SPLIT_PATTERN
) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, ranks_text.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=4))
def test_chunked_encoding_matches_full_text_ids_and_offsets(texts):
    encoder = text_encoder(vocabulary_text(TOKENIZER))
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
        map(token_ids, texts)
    )
    spans = list(zip(*encoder.spans(pa.array(texts[:1])), strict=True))
    assert spans == tokenizer().encode(texts[0], add_special_tokens=False).offsets


def test_chunk_cache_has_low_memory_overhead():
    def encode_as_length(chunks):
        batch_sizes.append(len(chunks))
        return [[len(chunk)] for chunk in chunks]

    batch_sizes = []
    words = pa.array([f"word{i}" for i in range(50_000)])
    encoder = ChunkEncoder(encode_as_length, cuts=False)
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.encode(words)
    python_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert python_bytes + pa.total_allocated_bytes() - initial_arrow_bytes < 60 * len(
        words
    )
    assert encoder.encode(words).values.tolist() == list(
        map(len, words.to_pylist())
    ) and sum(batch_sizes) == len(words)


def test_chunk_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        tokenizing, "hash_strings", lambda chunks: np.zeros(len(chunks), np.uint64)
    )
    encoder = ChunkEncoder(
        lambda chunks: [list(chunk.encode()) for chunk in chunks], cuts=True
    )
    for text in "one two three", "", f"three two one {'long' * 20}", "one":
        assert encoder.encode(pa.array([text])).values.tolist() == list(text.encode())


@pytest.mark.parametrize(
    ("ranks", "pattern"),
    [
        (RANKS, byte_bpe.SPLIT_PATTERN),
        ("byte_bpe_multi_50k.tiktoken", byte_bpe.SPLIT_PATTERN),
        (RANKS, r"\S+ ?|\s"),
    ],
)
def test_byte_bpe_matches_tiktoken_and_round_trips(spark, ranks, pattern):
    reference_encoding = load_tiktoken_encoding(vocabulary_text(ranks), pattern)
    expected = [
        (doc_id, reference_encoding.encode_ordinary(text or ""))
        for doc_id, text in make_edge_case_rows()
    ]
    encoded_df = byte_bpe.encode(
        create_documents_df(spark, make_edge_case_rows()), ranks, pattern
    )
    assert_same_rows(
        encoded_df,
        [(doc_id, len(ids), token_ids_to_bytes(ids)) for doc_id, ids in expected],
    )
    assert_same_rows(
        byte_bpe.decode(encoded_df, ranks),
        [(doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()],
    )


def test_token_unreachable_by_merges_is_used_for_exact_pre_token_match(spark, tmp_path):
    tokens = [bytes([byte]) for byte in range(256)] + [b"aa", b"xyz"]
    ranks_text = "".join(
        f"{base64.b64encode(token).decode()} {rank}\n"
        for rank, token in enumerate(tokens)
    )
    (tmp_path / "ranks").write_text(ranks_text)
    rows = list(enumerate(["xyz", "xyzz", "aaa"]))
    expected = [
        (
            doc_id,
            token_ids_to_bytes(
                load_tiktoken_encoding(ranks_text).encode_ordinary(text)
            ),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        byte_bpe.encode(create_documents_df(spark, rows), str(tmp_path / "ranks")).drop(
            "n_tokens"
        ),
        expected,
    )


def test_serialised_model_scores_pieces_by_negative_rank():
    model = SentencePieceProcessor(
        model_proto=byte_bpe.serialise_model(
            byte_bpe.parse_ranks(vocabulary_text(RANKS))
        )
    )
    assert [model.get_score(rank) for rank in (0, 300, 50_255)] == [0, -300, -50_255]
    assert model.normalize("  ﬁ Ａ ") == "  ﬁ Ａ "


def test_rejects_invalid_ranks_and_token_ids(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.parse_ranks("YQ== 0\n")
    with pytest.raises(ValueError, match="without gaps"):
        byte_bpe.parse_ranks("YQ== 1\n")
    with pytest.raises(PythonException, match="not in the vocabulary"):
        byte_bpe.decode(
            spark.createDataFrame(
                [(1, token_ids_to_bytes([60_000]))], "doc_id long, ids binary"
            ),
            RANKS,
        ).collect()
    assert_same_rows(
        byte_bpe.decode(
            spark.createDataFrame([(1, None)], "doc_id long, ids binary"), RANKS
        ),
        [(1, b"")],
    )


def test_sample_corpus_byte_bpe_round_trip(spark, corpus_dir, corpus_rows):
    encoding = load_tiktoken_encoding(vocabulary_text(RANKS))
    digest = lambda data: hashlib.sha256(data).hexdigest()
    expected = [
        (
            doc_id,
            len(ids := encoding.encode_ordinary(text)),
            digest(token_ids_to_bytes(ids)),
            digest(text.encode()),
        )
        for doc_id, text in corpus_rows
    ]
    assert_same_rows(queries.byte_bpe_round_trip(spark, corpus_dir), expected)


def brute_force_token_counts(
    offsets: list[tuple[int, int]], span_start: int, span_end: int, rule: str
) -> tuple:
    overlaps = [
        (min(end, span_end) - max(start, span_start), start, end)
        for start, end in offsets
    ]
    overlaps = [overlap for overlap in overlaps if overlap[0] > 0]
    anchor_by_rule = {"first": 0, "last": -1}
    num_attributed = sum(
        span_start
        <= range(start, end)[anchor_by_rule.get(rule, (end - start - 1) // 2)]
        < span_end
        for _, start, end in overlaps
    )
    num_crossing = sum(size < end - start for size, start, end in overlaps)
    return (
        num_attributed,
        num_crossing,
        float(sum(size / (end - start) for size, start, end in overlaps)),
        len(offsets),
    )


@pytest.mark.parametrize(
    ("rule", "name"),
    [
        *((rule, TOKENIZER) for rule in ATTRIBUTION_RULES),
        ("first", "word_bpe_49k.json"),
    ],
)
def test_span_token_counts_follow_attribution_rule(spark, rule, name):
    text = "Understanding 😀 tokenization,\n\n  naïve 漢字 borders."
    spans = [
        (f"{start}-{end}", start, end)
        for start in range(0, len(text), 2)
        for end in range(start, len(text) + 1, 3)
    ]
    schema = "doc_id long, text string, parts array<struct<a: string, b: int, c: int>>"
    docs_df = spark.createDataFrame(
        [(1, text, spans), (2, text, spans)], schema
    ).coalesce(1)
    offsets = tokenizer(name).encode(text, add_special_tokens=False).offsets
    expected = [
        (doc_id, span_index, *span, *brute_force_token_counts(offsets, *span[1:], rule))
        for doc_id in (1, 2)
        for span_index, span in enumerate(spans)
    ]
    assert_same_rows(count_by_span(docs_df, col("parts"), name, rule), expected)


def test_missing_and_invalid_spans_are_clamped(spark):
    rows = [
        (1, "two words", None),
        (2, "two words", []),
        (3, "two words", [("a", -5, None), ("b", 7, 2), None]),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, spans array<struct<a: string, b: int, c: int>>"
    )
    counts_df = count_by_span(docs_df, col("spans"), TOKENIZER).select(
        "doc_id", "char_start", "char_end", "n_tokens"
    )
    assert_same_rows(
        counts_df,
        [(1, 0, 9, 2), (2, 0, 9, 2), (3, 0, 9, 2), (3, 7, 7, 0), (3, 0, 9, 2)],
    )


def test_sections_cover_all_text_and_tokens_in_edge_case_rows(spark):
    expected = []
    for doc_id, text in make_edge_case_rows():
        text = text or ""
        token_ends = [
            end for _, end in tokenizer().encode(text, add_special_tokens=False).offsets
        ]
        boundaries = [match.end() for match in re.finditer(r"\n+(?=[^\n])", text)]
        token_index = 0
        for section_start, section_end in pairwise([0, *boundaries, len(text)]):
            first_token_index = token_index
            while (
                token_index < len(token_ends) and token_ends[token_index] <= section_end
            ):
                token_index += 1
            expected.append(
                (
                    doc_id,
                    section_start,
                    section_end,
                    token_index - first_token_index,
                    len(token_ends),
                )
            )
    counts_df = count_by_section(
        create_documents_df(spark, make_edge_case_rows()), TOKENIZER
    )
    assert_same_rows(
        counts_df.select("doc_id", "char_start", "char_end", "n_tokens", "doc_tokens"),
        expected,
    )


def test_token_spanning_two_fields_is_counted_once(spark):
    docs_df = spark.createDataFrame(
        [(1, "hello", "world"), (2, None, "x")],
        "doc_id long, title string, text string",
    )
    for rule, counts in ("last", (1, 1, 0, 1)), ("first", (2, 0, 1, 0)):
        actual = (
            count_by_field(docs_df, ["title", "text"], TOKENIZER, " ", rule)
            .orderBy("doc_id", "section")
            .collect()
        )
        assert [(row.name, row.n_tokens) for row in actual] == list(
            zip(["title", "text"] * 2, counts, strict=True)
        )


def test_sample_corpus_paragraph_counts_sum_to_document_totals(
    spark, corpus_dir, corpus_rows
):
    totals_df = (
        queries.paragraph_token_counts(spark, corpus_dir)
        .groupBy("doc_id")
        .sum("n_tokens", "token_share")
    )
    token_counts = {doc_id: len(token_ids(text)) for doc_id, text in corpus_rows}
    assert_same_rows(
        totals_df,
        [(doc_id, count, float(count)) for doc_id, count in token_counts.items()],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        byte_bpe.encode(
            create_documents_df(spark, []), RANKS, decode_again=True
        ).collect()
        == []
    )
    assert count_by_section(create_documents_df(spark, []), TOKENIZER).collect() == []
