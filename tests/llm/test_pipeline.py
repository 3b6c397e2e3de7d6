"""Test the corpus pipeline end to end. The toxic terms and the credential are synthetic test data."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

import corpus_pipeline
from reckonry.llm.packing import assemble_sequences
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import (
    Rows,
    token_ids_to_bytes,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    token_ids,
)

CLEAN_DOCS = [(doc_id, generate_text(doc_id, 120)) for doc_id in range(100, 500)]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 60)} grumbleton snarfwit")
    for doc_id in range(500, 560)
]
COPY = (90, CLEAN_DOCS[0][1].replace("k", "K"))
NEAR_COPY = (600, CLEAN_DOCS[1][1] + " and more")
LEAKED_SECRET_DOC = (601, f"{generate_text(601, 40)} password=5d1c9e7b30fa84c26e")


def write_tables(spark, data_dir, rows: Rows) -> list[str]:
    null_string = lit(None).cast("string")
    text_length = length("text").cast("long")
    docs_df = create_documents_df(spark, rows).withColumns(
        {"lang": null_string, "source": null_string, "n_chars": text_length}
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels = [(doc_id, int(doc_id >= 500)) for doc_id in range(100, 560, 2)] + [
        (None, 1),
        (101, None),
    ]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return docs_df.dtypes


def test_each_stage_writes_expected_output_and_is_skipped_on_rerun(
    spark, tmp_path, monkeypatch
):
    rows = [
        *make_edge_case_rows(),
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        COPY,
        NEAR_COPY,
        LEAKED_SECRET_DOC,
    ]
    input_dtypes = write_tables(spark, tmp_path, rows)
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    non_toxic = [row for row in rows if row not in TOXIC_DOCS]
    exact_deduped = set(non_toxic) - {
        COPY,
        (1, None),
        (None, None),
        (4, "one"),
        (None, "one"),
    }
    fuzzy_deduped = exact_deduped - {NEAR_COPY}
    masked = fuzzy_deduped - {LEAKED_SECRET_DOC} | {
        (601, LEAKED_SECRET_DOC[1][:-18] + "<SECRET>")
    }
    for (stage_name, _), expected in zip(
        corpus_pipeline.STAGES,
        (non_toxic, exact_deduped, fuzzy_deduped, masked),
        strict=False,
    ):
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage_name))
        assert stage_df.dtypes == input_dtypes
        assert_same_rows(stage_df.select("doc_id", "text"), expected)
        assert stage_df.filter("n_chars != length(text)").isEmpty()
    assert to_tuples(packed_df.agg(F.sum("length"))) == [
        (sum(len(token_ids(text, 0)) for _, text in masked),)
    ]
    encoded = [(doc_id, token_ids(text, 0)) for doc_id, text in masked]
    expected_pieces = [
        (doc_id, token_ids_to_bytes(ids[:end][-2048:]))
        for doc_id, ids in encoded
        for end in range(len(ids), 0, -2048)
    ]
    assert_same_rows(packed_df.select("doc_id", "ids"), expected_pieces)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[piece.sequence_id].startswith(piece.ids, 4 * piece.offset)
        for piece in packed_df.collect()
    )

    failing_stages = [
        (stage_name, lambda *_: pytest.fail("a finished stage ran again"))
        for stage_name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")), packed_df
    )


def test_stage_limits_arrow_batch_size(spark, tmp_path):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    docs_df = session.range(0, 200, 1, 1).selectExpr(
        "id AS doc_id", "concat(id, repeat(' word', 10000)) AS text"
    )
    corpus_pipeline.remove_exact_copies(session, docs_df, str(tmp_path))
    assert (
        max(
            row.size
            for row in docs_df.mapInArrow(get_batch_sizes, "size long").collect()
        )
        < 2 << 20
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
