"""Read and write a tokenized corpus as Simple-8b encoded binary files, sorted by ascending ``doc_id``.

A folder holds one ``.s8b`` file per id range and a Parquet table ``index`` with one row per *segment*. A file is a
sequence of segments, each holding complete documents from a few megabytes of text. All numbers are little-endian:

=================  ==========================================================================================
header             ``S8B1``, then as uint32: CRC-32 of the rest, escape marker, and the counts of documents,
                   blocks, words, escapes and documents with a null id (which are stored last)
document ids       int64 per document
document offsets   int64 per document, plus an end offset: the token offset within the segment
block offsets      two uint32 per block, plus two end offsets: the word offset and the escape offset
words              uint64 each
escapes            uint32 each
=================  ==========================================================================================

Each task attempt writes its own file, and Spark commits the index last. Orphan files left by failed or duplicate
attempts are not referenced by the index, so they are never read.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, xxhash64

from reckonry.llm import simple8b
from reckonry.llm.arrays import TOKEN_ID, RaggedArray
from reckonry.llm.tasks import (
    Columns,
    iter_rows,
    select_documents,
    map_partitions,
    checkpoint,
)
from reckonry.llm.tokenizing import broadcast_vocabulary, text_encoder
from reckonry.runtime import files
from reckonry.runtime.scratch import temporary_folder
from reckonry.runtime.session import get_shuffle_partitions

_MAGIC = b"S8B1"
_SEGMENT_HEADER = struct.Struct("<4sI")
_SIZES_HEADER = struct.Struct("<6I")
_INDEX_SCHEMA = (
    "part int, file string, byte_offset long, n_bytes long, "
    "first_doc_id long, last_doc_id long, start long, n_tokens long"
)


def pack_segment(doc_ids: pa.Array, token_ids: RaggedArray) -> bytes:
    packed = simple8b.pack(token_ids.values)
    num_blocks = len(packed.block_offsets) - 1
    sizes_header = _SIZES_HEADER.pack(
        packed.marker,
        len(token_ids),
        num_blocks,
        len(packed.words),
        len(packed.escapes),
        doc_ids.null_count,
    )
    arrays = (
        doc_ids.fill_null(0).to_numpy(),
        token_ids.offsets,
        packed.block_offsets,
        packed.words,
        packed.escapes,
    )
    body = b"".join([sizes_header, *(array.tobytes() for array in arrays)])
    return _SEGMENT_HEADER.pack(_MAGIC, zlib.crc32(body)) + body


def unpack_segment(segment: bytes) -> tuple[pa.Array, RaggedArray]:
    """Decode a segment into document ids and token ids. Raises ``ValueError`` if it is corrupt or truncated."""
    body = memoryview(segment)[_SEGMENT_HEADER.size :]
    if len(body) < _SIZES_HEADER.size or _SEGMENT_HEADER.unpack_from(segment) != (
        _MAGIC,
        zlib.crc32(body),
    ):
        raise ValueError("a token file is damaged")
    marker, num_docs, num_blocks, words, _, num_null_ids = _SIZES_HEADER.unpack_from(
        body
    )
    boundaries = 8 * np.cumsum([num_docs, num_docs + 1, num_blocks + 1, words])
    doc_ids, offsets, block_offsets, words, escapes = np.split(
        np.frombuffer(body[_SIZES_HEADER.size :], np.uint8), boundaries
    )
    block_offsets = block_offsets.view("<u4").reshape(-1, 2)
    packed = simple8b.PackedIds(
        marker, block_offsets, words.view("<u8"), escapes.view(TOKEN_ID)
    )
    nullable_doc_ids = pa.array(
        doc_ids.view("<i8"), mask=np.arange(num_docs) >= num_docs - num_null_ids
    )
    return nullable_doc_ids, RaggedArray(simple8b.unpack(packed), offsets.view("<i8"))


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids to ``folder``.

    The folder must be on shared storage and either new or empty. A null or empty text encodes to just ``end_id``, and
    texts are never split or truncated. Null ids sort last, rows with duplicate ids are all written in text hash order,
    and other columns are ignored. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    if files.list_entries(spark, folder):
        raise FileExistsError(folder)
    files.make_folder(spark, folder)
    folder, vocabulary = files.qualify_path(spark, folder), broadcast_vocabulary(
        spark, tokenizer
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id, (fs, path) = TaskContext.get().partitionId(), _resolve_filesystem(
            folder
        )
        file_name = f"part-{partition_id:07}-{uuid4().hex}.s8b"
        token_offset = 0
        index_rows = []
        with fs.open_output_stream(f"{path}/{file_name}") as stream:
            for batch in chain([first_batch], batches):
                token_ids = (
                    text_encoder(vocabulary.value)
                    .encode(batch["text"])
                    .ending_with(end_id)
                )
                segment = pack_segment(batch["doc_id"], token_ids)
                id_range = batch["doc_id"][0].as_py(), batch["doc_id"][-1].as_py()
                index_rows.append(
                    (
                        partition_id,
                        file_name,
                        stream.tell(),
                        len(segment),
                        *id_range,
                        token_offset,
                        len(token_ids.values),
                    )
                )
                stream.write(segment)
                token_offset += len(token_ids.values)
        yield list(zip(*index_rows, strict=True))

    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    sorted_df = (
        select_documents(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with temporary_folder(spark, "segments") as temp_folder:
        segments_df = checkpoint(
            map_partitions(sorted_df, write_partition, _INDEX_SCHEMA), temp_folder
        )
        # There is only one row per task, which keeps the unpartitioned window and the broadcast small.
        totals_df = segments_df.groupBy("part").agg(F.sum("n_tokens").alias("own"))
        offsets_df = totals_df.select(
            "part",
            (F.sum("own").over(Window.orderBy("part")) - col("own")).alias("before"),
        )
        index_df = segments_df.join(broadcast(offsets_df), "part").withColumn(
            "start", col("start") + col("before")
        )
        index_df.drop("before").write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and binary ``ids``."""
    folder = files.qualify_path(spark, folder)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, path = _resolve_filesystem(folder)
        for file_name, byte_offset, num_bytes, token_offset in iter_rows(batches):
            with fs.open_input_file(f"{path}/{file_name}") as file:
                doc_ids, token_ids = unpack_segment(
                    file.read_at(num_bytes, byte_offset)
                )
            yield doc_ids, token_offset + token_ids.offsets[
                :-1
            ], token_ids.lengths, token_ids.to_arrow()

    index_df = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .select("file", "byte_offset", "n_bytes", "start")
    )
    repartitioned_df = index_df.repartition(get_shuffle_partitions(spark), "start")
    return map_partitions(
        repartitioned_df,
        read_segments,
        "doc_id long, start long, n_tokens long, ids binary",
    )
