"""Exact deduplication that compares the full bytes of each text using Patricia tries.

Length and content hash are used only for partitioning. Within a partition, each text is inserted into a trie whose
terminal node stores the smallest identifier (the *owner*), so a hash collision can never merge two different texts.
Two cases need additional passes:

- A trie that exceeds its memory limit spills whole subtrees to shared storage, to be repartitioned across more tasks.
- A hot key (a text with very many copies) is first salted into slices. Only each slice's owner and count are merged.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    lit,
    lower,
    octet_length,
    when,
    xxhash64,
)

from reckonry.llm.patricia import Node, PatriciaTrie
from reckonry.llm.tasks import (
    iter_batches,
    iter_rows,
    select_matching_rows,
    select_documents,
    hot_key_salt,
    map_partitions,
    checkpoint,
    checkpoint_with_metrics,
    text_hash,
)
from reckonry.runtime.scratch import temporary_folder
from reckonry.runtime.session import get_shuffle_partitions

_ENTRY_COLUMNS = ("rank", "text_hash", "copies", "slice", "content")
# Spilled entries have a null digest. Resolved entries keep their content only if they own a slice.
_RESULT_SCHEMA = "rank long, text_hash long, copies long, slice int, content binary, owner long, kept boolean, digest binary"
_UNRESOLVED = (None, None, None)


def _emit_resolved_rows(
    key: bytes, node: Node, slice_id: int | None
) -> Iterator[tuple]:
    total_copies = sum(copies for *_, copies in node.entries)
    digest = hashlib.sha256(key).digest()
    owner_index = [rank for rank, *_ in node.entries].index(node.owner)
    for index, (rank, row_hash, _) in enumerate(node.entries):
        content = key if index == owner_index and slice_id is not None else None
        yield rank, row_hash, total_copies, slice_id, content, node.owner, index == owner_index, digest


def _find_owners(
    batches: Iterator[pa.RecordBatch], fold_case: bool, memory_bytes: int
) -> Iterator[tuple]:
    """Yield the resolved and spilled rows of one partition. Each slice gets its own trie, holding only hot keys."""
    tries: dict[int | None, PatriciaTrie] = defaultdict(PatriciaTrie)
    for *entry, slice_id, raw_content in iter_rows(batches):
        trie = tries[slice_id]
        content = raw_content.lower() if fold_case else raw_content
        if not trie.insert(content, *entry):
            yield *entry, slice_id, content, *_UNRESOLVED
        while trie.weight > memory_bytes and (subtree := trie.spill()):
            yield from (
                (*spilled, slice_id, key, *_UNRESOLVED)
                for key, node in subtree
                for spilled in node.entries
            )
    for slice_id, trie in tries.items():
        for key, node in trie.terminals():
            yield from _emit_resolved_rows(key, node, slice_id)


def _with_dedup_key(entries: DataFrame, fold_case: bool) -> DataFrame:
    """Add ``key``, a hash of length and content.

    Spark's ``lower`` is much faster than folding only A-Z. It also folds non-ASCII characters, which is harmless
    because that only sends more texts to the same trie.
    """
    content = lower(col("content").cast("string")) if fold_case else col("content")
    return entries.withColumn("key", xxhash64(octet_length("content"), content))


def _resolve_owners(
    entries: DataFrame, fold_case: bool, memory_bytes: int, checkpoint_dir: str
) -> DataFrame:
    """Resolve each entry's owner and copy count within its slice, repeating until no entries are spilled."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator:
        return iter_batches(_find_owners(batches, fold_case, memory_bytes))

    resolved_dfs, partition_args = [], ()
    for attempt in count():
        partitioned = _with_dedup_key(entries, fold_case).repartition(
            *partition_args, xxhash64("key", "slice", lit(attempt))
        )
        is_spilled = col("digest").isNull()
        result, spill_metrics = checkpoint_with_metrics(
            map_partitions(
                partitioned.select(*_ENTRY_COLUMNS), process_partition, _RESULT_SCHEMA
            ),
            checkpoint_dir,
            size=F.sum(when(is_spilled, octet_length("content"))),
        )
        resolved_dfs.append(result.filter(~is_spilled))
        if spill_metrics.get("size") is None:
            return reduce(DataFrame.unionByName, resolved_dfs)
        entries = result.filter(is_spilled).select(*_ENTRY_COLUMNS)
        partition_args = (
            max(
                get_shuffle_partitions(entries.sparkSession),
                2 * spill_metrics["size"] // memory_bytes,
            ),
        )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    fold_case: bool = False,
    keep_largest: bool = False,
    memory_bytes: int = 128 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash`` for every row.

    ``text_sha256`` is computed after any case folding, while ``text_hash`` is computed from the original text.

    Each duplicate group keeps the row with the smallest id, or the largest if ``keep_largest`` is set. ``fold_case``
    ignores ASCII case. ``memory_bytes`` limits a task's trie, although a single text of any length always fits.

    Null text is treated as empty. Exactly one row per group is kept, even if rows are identical, and a row with a
    null id is kept only if all ids in its group are null. Other columns are ignored. Empty input gives empty output.
    """
    rank_fn = bitwise_not if keep_largest else col
    entries = select_documents(docs, text_hash()).withColumns(
        {
            "rank": rank_fn("doc_id"),
            "copies": lit(1),
            "content": col("text").cast("binary"),
        }
    )
    add_key = partial(_with_dedup_key, fold_case=fold_case)
    entries = add_key(entries).withColumn(
        "slice", hot_key_salt(entries, add_key, "key", "rank")
    )
    with temporary_folder(docs.sparkSession, "tries") as checkpoint_dir:
        resolved = _resolve_owners(entries, fold_case, memory_bytes, checkpoint_dir)
        salted = resolved.filter(col("slice").isNotNull())
        owners = (
            salted.filter("kept")
            .withColumn("slice", lit(None).cast("int"))
            .select(*_ENTRY_COLUMNS)
        )
        merged = _resolve_owners(owners, fold_case, memory_bytes, checkpoint_dir).drop(
            "content", "slice"
        )

        # The broadcast stays small: there is one owner per slice and only a few slices per shuffle partition.
        join_condition = (salted.digest == merged.digest) & salted.owner.eqNullSafe(
            merged["rank"]
        )
        is_kept = (salted.kept & merged.kept).alias("kept")
        joined = salted.join(broadcast(merged), join_condition).select(
            salted["rank"],
            salted.text_hash,
            merged.owner,
            merged.copies,
            is_kept,
            merged.digest,
        )
        result = joined.unionByName(
            resolved.filter(col("slice").isNull()).select(joined.columns)
        ).select(
            rank_fn("rank").alias("doc_id"),
            rank_fn("owner").alias("keep_id"),
            col("copies").alias("group_size"),
            "kept",
            lower(F.hex("digest")).alias("text_sha256"),
            "text_hash",
        )
        return checkpoint(result)


def drop_exact_duplicates(
    docs: DataFrame, *, fold_case: bool = False, keep_largest: bool = False
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return select_matching_rows(
        docs,
        find_exact_duplicates(
            docs, fold_case=fold_case, keep_largest=keep_largest
        ).filter("kept"),
    )
