"""Run the corpus operators with production settings on a directory with ``documents`` and ``labels`` tables."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from reckonry.llm import byte_bpe
from reckonry.llm.exact_dedup import find_exact_duplicates
from reckonry.llm.jaccard_join import jaccard_components
from reckonry.llm.packing import tokenize_into_pieces, pack_pieces
from reckonry.llm.passages import find_repeated_passages
from reckonry.llm.secret_scan import scan_secrets, train_forest
from reckonry.llm.token_counts import count_by_section
from reckonry.llm.token_files import read_token_files, write_token_files
from reckonry.llm.toxicity import ToxicityModel, score_toxicity, train_from_labels
from reckonry.runtime.scratch import scratch_folder

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 2048


def load_reference_sql(name: str) -> str:
    """Load the DuckDB SQL that computes the expected result of query ``name`` from the ``documents`` table."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position, token ``ids`` and their checksum.

    Token id 0 marks the end of a document.
    """
    packed = pack_pieces(
        tokenize_into_pieces(docs, TOKENIZER, end_id=0, capacity=SEQUENCE_TOKENS),
        SEQUENCE_TOKENS,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a model on 80% of the labels in ``data_dir``, holding out the rest for evaluation."""
    return train_from_labels(
        docs,
        docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet").filter(
            ~_is_held_out()
        ),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with a Jaccard similarity of at least 0.9 on three-word shingles."""
    components = jaccard_components(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    docs = read_documents(spark, data_dir)
    scores = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as the bin-packing search can find."""
    return build_packing_plan(read_documents(spark, data_dir)).drop("ids")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts that are identical ignoring ASCII case. The row with the largest id is the one to keep."""
    return find_exact_duplicates(
        read_documents(spark, data_dir), fold_case=True, keep_largest=True
    ).drop("text_hash")


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each document's token count by paragraph."""
    return count_by_section(read_documents(spark, data_dir), TOKENIZER).drop("name")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files with end-of-document id 2, then read back offsets, counts and checksums."""
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(read_documents(spark, data_dir), output_dir, TOKENIZER, end_id=2)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, returning SHA-256 digests of the token ids and the decoded bytes."""
    encoded = byte_bpe.encode(read_documents(spark, data_dir), RANKS, decode_again=True)
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of an earlier occurrence."""
    return find_repeated_passages(read_documents(spark, data_dir)).drop("text_hash")
