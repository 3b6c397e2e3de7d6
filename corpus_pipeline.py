"""Turn raw documents into packed token ids for training: filter, deduplicate, redact and pack.

Each stage consumes the previous stage's output, and all but the last preserve the input schema. Null text is treated
as empty and stays null, long texts are not truncated, nulls in other columns and extra columns pass through, and
empty input produces empty output.

The stages share executors, so those that run Python leave the session configured with a small Arrow batch size.

Run it with ``spark-submit corpus_pipeline.py <folder of tables> <new output folder>``.
"""

import sys
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from reckonry.llm.exact_dedup import drop_exact_duplicates
from reckonry.llm.jaccard_join import drop_near_duplicates
from reckonry.llm.queries import (
    build_packing_plan,
    read_documents,
    train_toxicity_model,
)
from reckonry.llm.secret_examples import starter_findings
from reckonry.llm.secret_scan import redact_secrets, train_forest
from reckonry.llm.tasks import limit_arrow_batch_size
from reckonry.llm.toxicity import drop_toxic
from reckonry.runtime import files
from reckonry.runtime.scratch import scratch_folder
from reckonry.runtime.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the ``labels`` table. Keep all rows if no label is toxic."""
    limit_arrow_batch_size(spark)
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the row with the largest id."""
    limit_arrow_batch_size(spark)
    return drop_exact_duplicates(docs, fold_case=True, keep_largest=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for non-null text. No rows are dropped."""
    redacted = redact_secrets(docs, train_forest(starter_findings(spark)), "source")
    return redacted.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences. Return one row per document piece, with its token ``ids``."""
    limit_arrow_batch_size(spark)
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output as Parquet.

    Output goes to ``out_dir``, where a rerun resumes after the last completed stage, or else to a scratch folder.
    """
    base_dir = out_dir or scratch_folder(spark, "pipeline")
    df = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        table_path = f"{base_dir}/{name}"
        if not files.exists(spark, table_path):
            staging_path = f"{base_dir}/_{name}-{uuid4().hex}"
            stage(spark, df, sf_dir).write.parquet(staging_path)
            files.move(spark, staging_path, table_path)
        df = spark.read.parquet(table_path)
    return df


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus pipeline"), *sys.argv[1:])
