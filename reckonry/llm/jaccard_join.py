"""Exact Jaccard similarity self-join on word shingles, using rarest-first prefix filtering.

1. Count the shingles of all documents in a fixed-size table of hashed counters, to order them from rare to common.
   Any consistent order gives the correct result; a good one produces fewer candidates.
2. Deduplicate identical shingle sets, so duplicates add no further cost.
3. Group sets into *blocks* of bounded size. Most blocks hold one set, but near-duplicates tend to share a block, so
   they enter the join as one row per shingle and block instead of generating every pair.
4. Join blocks on their prefix shingles, applying the length and positional filters.
5. Process each candidate block pair in one task, so each pair of sets is filtered and verified once. The task
   returns a spanning forest and link counts instead of the pairs, and connected components merges the forests.

Shingles are compared as hashes of more than 56 bits. Sets are tested for equality using 128-bit digests.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnull,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from reckonry.llm.arrays import RaggedArray, lengths_to_offsets
from reckonry.llm.counters import sum_counters
from reckonry.llm.set_pairs import filter_similar_pairs, label_components, prefix_length
from reckonry.llm.tasks import (
    Columns,
    select_matching_rows,
    select_documents,
    flat_map,
    map_batches,
    bloom_prefilter,
    checkpoint,
    text_hash,
)
from reckonry.llm.words import shingles
from reckonry.operators.components import connected_components
from reckonry.operators.joins import lookup_join
from reckonry.runtime.scratch import temporary_folder

_BLOCK_SETS, _BLOCK_SHINGLES = 512, 250_000
# A shingle id is its frequency level followed by this many bits of its hash.
_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 4
# Longer prefixes must share more shingles, which prunes coincidental matches. A set's prefix grows by one shingle
# for every _OVERLAP_PER_EXTRA shingles of required overlap.
_MOST_EXTRA, _OVERLAP_PER_EXTRA = 2, 32


@dataclass(frozen=True)
class _Shingler:
    words: int
    levels: Broadcast

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle ids of each text, rarest first."""
        hashes = shingles(texts, self.words)
        levels = self.levels.value
        shingle_levels = levels[_counter_index(hashes.values, len(levels))].astype(
            np.int64
        )
        shingle_ids = shingle_levels << _HASH_BITS | (
            hashes.values >> 64 - _HASH_BITS
        ).view(np.int64)
        return [
            (sorted_ids := np.sort(row))[np.diff(sorted_ids, prepend=-1) != 0]
            for row in RaggedArray(shingle_ids, hashes.offsets)
        ]


def _counter_index(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return hashes.view(np.int64) & num_counters - 1


def _count_shingles(
    texts: DataFrame, shingle_words: int, num_counters: int
) -> _Shingler:
    """Count all shingles and broadcast a one-byte frequency level per counter: the log of its count above the minimum."""
    counts = sum_counters(
        texts.select("text"),
        lambda batch: (
            _counter_index(shingles(batch["text"], shingle_words).values, num_counters),
            1,
        ),
        num_counters,
    )
    levels = _LEVELS_PER_DOUBLING * np.log2(
        (counts - counts.min()).astype(np.float32) + 1
    )
    return _Shingler(
        shingle_words,
        texts.sparkSession.sparkContext.broadcast(
            np.minimum(levels, 127).astype(np.uint8)
        ),
    )


def _blocking_key(numbers: np.ndarray) -> int:
    """Compute a key that near-duplicates are likely to share, from two min-hashes of shingles with near-median frequency.

    This excludes both rare shingles introduced by edits and common phrases found in every text.
    """
    levels = numbers >> _HASH_BITS
    near_median = (
        numbers[abs(levels - levels[len(levels) // 2]) <= _LEVELS_PER_DOUBLING // 2]
        if len(numbers)
        else numbers
    )
    return int(np.sort(near_median & 2**_HASH_BITS - 1)[:2].sum())


def _build_profiles(
    texts: DataFrame, shingler: _Shingler, threshold: Fraction
) -> DataFrame:
    def profile_batch(batch: pa.RecordBatch) -> Columns:
        sets = shingler.sets(batch["text"])
        prefixes = [
            shingle_set[: prefix_length(len(shingle_set), threshold) + _MOST_EXTRA]
            for shingle_set in sets
        ]
        features = (
            [fn(shingle_set) for shingle_set in sets]
            for fn in (len, xxh3_128_digest, _blocking_key)
        )
        return batch["doc_id"], batch["text_hash"], *features, prefixes

    schema = "doc_id long, text_hash long, size long, digest binary, family long, prefix array<long>"
    return map_batches(texts, profile_batch, schema).withColumn(
        "set_no", monotonically_increasing_id()
    )


def _deduplicate_sets(profiles: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Return one row per distinct set, with its ``block``, its ``first`` document and that document's ``set_no``."""
    first_doc = F.min(
        struct(isnull("doc_id").alias("is_unnamed"), "doc_id", "text_hash", "set_no")
    )
    sets = profiles.groupBy("digest", "size", "family").agg(
        first_doc.alias("first"), count("*").alias("copies")
    )
    sets = checkpoint(sets.select("*", "first.set_no"), checkpoint_dir)
    num_blocks = ceil(
        greatest(count("*") / _BLOCK_SETS, F.sum("size") / _BLOCK_SHINGLES)
    )
    hot_keys = checkpoint(
        sets.groupBy("family").agg(num_blocks.alias("parts")).filter("parts > 1"),
        checkpoint_dir,
    )
    block_id = xxhash64("family", pmod(xxhash64("digest"), "parts"))
    return checkpoint(
        lookup_join(sets, hot_keys, "family", "left").withColumn("block", block_id),
        checkpoint_dir,
    )


def _find_candidate_block_pairs(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return every ``(block, other)`` pair that may contain similar sets, including blocks paired with themselves.

    The length and positional filters both bound the size of a matching set, so each prefix shingle stores that bound
    as ``reach``. A block uses the loosest bounds among its sets, so no matching pair is missed.
    """
    numer, denom = threshold.as_integer_ratio()

    def extra_prefix_length(size_expr: str) -> Column:
        return expr(
            f"least({_MOST_EXTRA}, {size_expr} * {numer} div {denom * _OVERLAP_PER_EXTRA})"
        )

    max_match_size = expr(
        f"least(size * {denom} div {numer}, (size - position + extra) * {numer + denom} div {numer} - size)"
    )
    prefix_index = (
        members.repartition("block")
        .select(
            "block",
            "size",
            extra_prefix_length("size").alias("extra"),
            posexplode("prefix").alias("position", "shingle"),
        )
        .filter(max_match_size * denom >= col("size") * numer)
        .groupBy("shingle", "block")
        .agg(F.min("size").alias("smallest"), F.max(max_match_size).alias("reach"))
    )
    is_candidate = "a.shingle = b.shingle AND a.block < b.block AND a.smallest <= b.reach AND b.smallest <= a.reach"
    cross_block_pairs = (
        prefix_index.alias("a")
        .join(prefix_index.alias("b").hint("merge"), expr(is_candidate))
        .groupBy("a.block", col("b.block").alias("other"))
        .agg(
            (
                count("*") > F.min(extra_prefix_length("least(a.smallest, b.smallest)"))
            ).alias("shares_enough")
        )
        .filter("shares_enough")
    )
    multi_set_blocks = sets.groupBy("block").count().filter("count > 1")
    return cross_block_pairs.select("block", "other").union(
        multi_set_blocks.select("block", "block")
    )


def _populate_blocks(
    texts: DataFrame, members: DataFrame, shingler: _Shingler
) -> DataFrame:
    """Recompute the shingle sets of ``members`` per block, which is cheaper than storing the sets of all documents."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        return *batch.columns[:3], [
            shingle_set.tobytes() for shingle_set in shingler.sets(batch["text"])
        ]

    texts = bloom_prefilter(texts, members.select("doc_id", "text_hash"))
    is_same_row = expr(
        "own.doc_id <=> member.doc_id AND own.text_hash = member.text_hash"
    )
    member_texts = (
        texts.alias("own")
        .join(members.alias("member"), is_same_row)
        .select("block", "set_no", "copies", "text")
    )
    member_sets = map_batches(
        member_texts,
        shingle_batch,
        "block long, set_no long, copies long, shingles binary",
    )
    return member_sets.groupBy("block").agg(
        collect_set(struct("set_no", "copies", "shingles")).alias("sets")
    )


def _verify_block_pair(
    left: list[dict], right: list[dict] | None, threshold: Fraction
) -> Iterator[tuple[int, int, int]]:
    """Return (set id, lowest connected set id, linked document count) for each set matched in this block or block pair."""
    sets = left + (right or [])
    set_ids, copies = (
        np.array([member[name] for member in sets]) for name in ("set_no", "copies")
    )
    arrays = [np.frombuffer(member["shingles"], np.int64) for member in sets]
    if right:
        x, y = np.mgrid[: len(left), len(left) : len(sets)].reshape(2, -1)
    else:
        x, y = np.triu_indices(len(left), 1)
    x, y = filter_similar_pairs(
        RaggedArray(np.concatenate(arrays), lengths_to_offsets(list(map(len, arrays)))),
        x,
        y,
        threshold,
    )
    link_counts = (
        np.bincount(x, copies[y], len(sets)) + np.bincount(y, copies[x], len(sets))
    ).astype(np.int64)
    sorted_ids, rank = np.unique(set_ids, return_inverse=True)
    roots = sorted_ids[label_components(len(sets), rank[x], rank[y])[rank]]
    return zip(
        *(column[link_counts > 0].tolist() for column in (set_ids, roots, link_counts)),
        strict=True,
    )


def _build_spanning_forests(
    pairs: DataFrame, blocks: DataFrame, threshold: Fraction
) -> DataFrame:
    other_blocks = blocks.toDF("other", "other_sets")
    joined = pairs.join(blocks.hint("merge"), "block").join(
        other_blocks.hint("merge"), "other"
    )
    block_pairs = joined.select(
        "sets", when(col("block") != col("other"), col("other_sets")).alias("others")
    )
    return flat_map(
        block_pairs,
        lambda left, right: _verify_block_pair(left, right, threshold),
        "set_no long, root long, links long",
    )


def _label_components(
    profiles: DataFrame, sets: DataFrame, forests: DataFrame, checkpoint_dir: str
) -> DataFrame:
    components = connected_components(
        forests, "set_no", "root", checkpoint_dir
    ).withColumnRenamed("node", "set_no")
    linked = components.join(
        forests.groupBy("set_no").agg(F.sum("links").alias("links")), "set_no"
    )
    linked = checkpoint(
        sets.join(linked, "set_no").select(
            "set_no", "digest", "first", "component", "links"
        ),
        checkpoint_dir,
    )
    representatives = checkpoint(
        linked.groupBy("component").agg(F.min("first").alias("lowest")), checkpoint_dir
    )
    linked = linked.join(representatives, "component").select(
        "digest", "lowest", "links"
    )
    labels = sets.join(linked, "digest", "left").selectExpr(
        "digest",
        "coalesce(lowest, first) AS lowest",
        "copies - 1 + coalesce(links, 0) AS links",
    )
    return profiles.join(checkpoint(labels, checkpoint_dir), "digest").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size = 0, doc_id, lowest.doc_id) AS component_id",
        "if(size = 0, 0, links) AS n_links",
        "size = 0 OR set_no = lowest.set_no AS is_first",
        "text_hash",
    )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    counter_bits: int = 23,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``, ``is_first`` and ``text_hash`` for every row.

    Two rows are linked if the Jaccard similarity of their shingle sets is greater than or equal to ``threshold``.
    ``component_id`` is the smallest id in the connected component, and ``is_first`` marks one of its rows with that
    id. ``counter_bits`` only affects speed; increase it for a large corpus, at four bytes per counter in each task.

    A text shorter than ``shingle_words`` words forms a single shingle. Null or blank text has no shingles or links.
    Long texts are never truncated. Duplicate rows are linked to each other. Rows with a null id are included, but
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored. Empty input gives
    empty output.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    if not 0 < exact_threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie above 0 and at most at 1, and a shingle needs a word"
        )
    texts = select_documents(docs, text_hash())
    shingler = _count_shingles(texts, shingle_words, 2**counter_bits)
    with temporary_folder(docs.sparkSession, "jaccard") as checkpoint_dir:
        profiles = checkpoint(
            _build_profiles(texts, shingler, exact_threshold), checkpoint_dir
        )
        sets = _deduplicate_sets(profiles, checkpoint_dir)
        members = profiles.join(sets.select("set_no", "copies", "block"), "set_no")
        pairs = checkpoint(
            _find_candidate_block_pairs(members, sets, exact_threshold), checkpoint_dir
        )
        candidates = members.join(
            pairs.select(explode(array("block", "other")).alias("block")),
            "block",
            "left_semi",
        )
        blocks = checkpoint(
            _populate_blocks(
                texts, checkpoint(candidates.drop("prefix"), checkpoint_dir), shingler
            ),
            checkpoint_dir,
        )
        forests = checkpoint(
            _build_spanning_forests(pairs, blocks, exact_threshold), checkpoint_dir
        )
        shingler.levels.unpersist()
        return checkpoint(_label_components(profiles, sets, forests, checkpoint_dir))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the row with the smallest id in each component of ``jaccard_components``, with all its columns.

    Rows without words are all kept, except for duplicates with the same id and text.
    """
    components = jaccard_components(docs, shingle_words, threshold)
    return select_matching_rows(docs, components.filter("is_first"))
