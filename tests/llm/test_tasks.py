"""Test utilities shared by several operators: batching, word shingling and the Bloom prefilter."""

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from reckonry.llm.tasks import iter_rows, rebatch_by_size, bloom_prefilter
from reckonry.llm.words import shingles, text_shingles, word_spans
from tests.llm.corpus import fold, get_shingles, split_words


def test_rebatching_preserves_text_through_arrow_compute():
    texts = [f"Text {i} " * 20_000 for i in range(40)]
    batches = list(rebatch_by_size([pa.record_batch({"text": texts})]))
    lowercased = (
        pc.ascii_lower(batch["text"].cast(pa.large_string())) for batch in batches
    )
    assert len(batches) > 2 and pa.chunked_array(lowercased).to_pylist() == list(
        map(fold, texts)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("aAbéÉ \t\n\x0b\x0c\r\x1c\x85\xa0", max_size=20), min_size=1, max_size=4
    ),
    st.integers(1, 3),
)
def test_shingle_hashes_match_iff_words_match(texts, width):
    hashed = list(shingles(pa.array(texts), width))
    reference = [get_shingles(text, width) for text in texts]
    for text, hashes, ngrams in zip(texts, hashed, reference, strict=True):
        assert [len(set(hashes) & set(other)) for other in hashed] == [
            len(ngrams & other) for other in reference
        ]
        assert [
            fold(text[start:end]) for start, end in word_spans(text)
        ] == split_words(text)
        assert text_shingles(text, width).tolist() == (
            hashes.tolist() if len(split_words(text)) >= width else []
        )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(0, 50_000, 10)
    candidate_ids = {
        row.id for row in bloom_prefilter(spark.range(50_000), keys_df).collect()
    }
    assert set(range(0, 50_000, 10)) <= candidate_ids and len(candidate_ids) < 5100


def test_nested_strings_count_towards_batch_size():
    blocks = [
        [{"number": i, "text": "word " * 100_000}, {"number": None, "text": None}]
        for i in range(20)
    ]
    batches = list(rebatch_by_size([pa.record_batch({"block": [*blocks, [], None]})]))
    assert len(batches) > 2 and [block for (block,) in iter_rows(batches)] == [
        *blocks,
        [],
        None,
    ]
