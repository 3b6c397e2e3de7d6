"""Substring deduplication: find exact and near-duplicate passages from the same or an earlier document.

1. For each of several hash functions, reduce each text to a few ``compact_windows`` per passage length.
2. Link each window to the first window with the same signature, its *leader*. A passage that occurs in a million
   documents therefore produces a million rows instead of all pairs.
3. For each document, use an interval join to find spans where enough hash functions agree on a source position.
4. Extract that excerpt from the source and verify the passage by the exact Jaccard similarity of its shingles.

A signature's leader may belong to a text that contains only part of a passage. Runs that nearly all hash functions
match elsewhere, but that have no exact match in any source, are therefore joined to each other by digest. The first
occurrence of any repeated run either leads enough signatures for step 3 or is one of these runs, so no exact duplicate
is missed. Similarly, the leader may belong to a variant that is too dissimilar to a passage while a later variant is
similar enough. ``passage_variants`` searches these other occurrences, so a near duplicate is found with high
probability regardless of which text leads its signatures. Duplicates within a text are found by the task that
verifies that text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    substr,
)

from reckonry.llm.arrays import RaggedArray, mix64
from reckonry.llm.buckets import find_shared_key_records
from reckonry.llm.compact_windows import (
    find_aligned_spans,
    compact_windows,
    find_covered_intervals,
    fewest_shared,
    find_internal_repeats,
    rolling_digests,
    runs_to_spans,
    verified_passages,
)
from reckonry.llm.passage_variants import find_variant_passages
from reckonry.llm.tasks import (
    Columns,
    iter_batches,
    iter_rows,
    select_documents,
    flat_map,
    map_partitions,
    bloom_prefilter,
    checkpoint,
    text_hash,
)
from reckonry.llm.words import shingles, word_spans
from reckonry.operators.joins import lookup_join
from reckonry.runtime.scratch import temporary_folder

_MOST_REACH, _MOST_HASHES = 2**12, 2**6
# To keep rows narrow in the largest shuffle, a window's ``place`` is packed into one mixed-radix integer. Its
# dimensions are the centre position, the backward and forward extent of the window's runs, and the hash function index.
_POSITION_DIMS = 2**31, _MOST_REACH, _MOST_REACH, _MOST_HASHES
_PASSAGE_SCHEMA = (
    "doc_id long, char_start long, char_end long, n_words long, "
    "source_doc_id long, source_start long, source_end long, similarity double, text_hash long"
)


@dataclass(frozen=True)
class PassageSearch:
    """Configuration for the duplicate passage search.

    A passage has at least ``min_words`` words. It becomes a candidate when at least ``agreeing`` of the ``hashes``
    hash functions point to its source.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 6
    agreeing: int = 2

    def __post_init__(self) -> None:
        in_bounds = (
            2 <= self.shortest <= _MOST_REACH
            and 1 <= self.agreeing <= self.hashes <= _MOST_HASHES
        )
        if not (in_bounds and 0 < self.threshold <= 1):
            raise ValueError(f"not a possible search: {self}")

    @property
    def shortest(self) -> int:
        """Minimum passage length in shingles, which is also the length of a run."""
        return self.min_words - self.shingle_words + 1

    @property
    def fewest_shared(self) -> int:
        """Minimum number of shingles a run must share with its source."""
        return fewest_shared(self.shortest, self.threshold)

    def characters(self, text: str) -> np.ndarray:
        """Return the start and end character offsets of each shingle as a two-row array."""
        starts, ends = word_spans(text).T
        return np.array(
            (
                starts[: len(ends[self.shingle_words - 1 :])],
                ends[self.shingle_words - 1 :],
            )
        )


def _compute_windows(batch: pa.RecordBatch, search: PassageSearch) -> np.ndarray:
    """Return the signature, document id and packed position of each window as a three-row array."""
    hashes = shingles(batch["text"], search.shingle_words)
    doc_ids = batch["doc_id"].to_numpy()
    windows = []
    for hash_index, multiplier in enumerate(
        mix64(np.arange(1, search.hashes + 1, dtype=np.uint64)) | 1
    ):
        rehashed = RaggedArray(hashes.values * multiplier, hashes.offsets)
        starts, centres, ends = compact_windows(rehashed, search.shortest)
        row = hashes.row_numbers[centres]
        left_extent, right_extent = np.minimum(
            (centres - starts, ends - 1 - centres), search.shortest - 1
        )
        positions = np.ravel_multi_index(
            (centres - hashes.offsets[row], left_extent, right_extent, hash_index),
            _POSITION_DIMS,
        )
        windows.append(
            (rehashed.values[centres].view(np.int64), doc_ids[row], positions)
        )
    return np.concatenate(windows, axis=1)


def _find_leaders(
    windows: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document id and packed position of the first window for each signature."""
    _, doc_ids, positions = windows
    source_ids = np.minimum.reduceat(doc_ids, starts)
    is_source = doc_ids == source_ids.repeat(np.diff(starts, append=len(doc_ids)))
    return source_ids, np.minimum.reduceat(
        np.where(is_source, positions, np.iinfo(np.int64).max), starts
    )


def _find_shared_windows(
    texts: DataFrame, search: PassageSearch, checkpoint_dir: str
) -> DataFrame:
    """Return the windows that share a signature, each with that signature's first window as its ``leader``."""
    column_names = ["signature", "doc_id", "place"], ["source", "source_place"]
    windows = find_shared_key_records(
        texts,
        partial(_compute_windows, search=search),
        _find_leaders,
        column_names,
        2 * search.hashes / search.shortest,
    )
    windows = checkpoint(windows, checkpoint_dir).withColumn(
        "leader", expr("struct(source AS doc_id, source_place AS place)")
    )

    # The number of hot signatures is limited, which bounds the broadcast size.
    hot_leaders = (
        windows.filter("is_hot")
        .groupBy("signature")
        .agg(F.min("leader").alias("overall"))
    )
    return windows.join(broadcast(hot_leaders), "signature", "left").withColumn(
        "leader", coalesce("overall", "leader")
    )


def _find_candidate_spans(
    shared_windows: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return each document's candidate spans and shared spans, in shingle offsets.

    Candidate spans have a source. Shared spans may match any text and have a null source. They are flagged ``known``
    where nearly all hash functions point to a leader elsewhere.
    """

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        doc_ids = batch["doc_id"].to_numpy()
        windows = batch["windows"]
        rows = np.repeat(np.arange(len(batch)), windows.value_lengths().to_numpy())
        positions, source_ids, source_positions = (
            field.to_numpy() for field in windows.flatten().flatten()
        )
        centres, left_extent, right_extent, _ = np.unravel_index(
            positions, _POSITION_DIMS
        )
        shifts = np.unravel_index(source_positions, _POSITION_DIMS)[0] - centres
        spans = np.stack(
            (
                rows,
                centres - left_extent,
                centres + right_extent + 2 - search.shortest,
                source_ids,
                shifts,
            )
        )
        is_cross_doc = source_ids != doc_ids[rows]
        shared_spans = find_covered_intervals(*spans[:3], search.agreeing)
        known_spans = find_covered_intervals(
            *spans[:3, is_cross_doc | (source_positions != positions)],
            search.hashes - search.agreeing + 1,
        )
        for (row, starts, ends), is_known in (
            (shared_spans, False),
            (known_spans, True),
        ):
            null_source = [pa.nulls(len(row))] * 3
            yield doc_ids[
                row
            ], starts, ends + search.shortest - 1, *null_source, np.full(
                len(row), is_known
            )
        row, *candidates = find_aligned_spans(
            spans[:, is_cross_doc], search.shortest, search.agreeing
        )
        yield doc_ids[row], *candidates, np.full(len(row), False)

    window = struct(
        "place",
        col("leader.doc_id").alias("source"),
        col("leader.place").alias("source_place"),
    )
    partitioned = shared_windows.select("doc_id", window.alias("window")).repartition(
        "doc_id"
    )
    windows_by_doc = partitioned.groupBy("doc_id").agg(
        collect_set("window").alias("windows")
    )
    eligible_docs = windows_by_doc.filter(
        size("windows") >= min(search.agreeing, search.hashes - search.agreeing + 1)
    )
    schema = "doc_id long, start long, end long, source long, source_start long, source_end long, known boolean"
    return map_partitions(
        eligible_docs,
        lambda batches: chain.from_iterable(map(process_batch, batches)),
        schema,
    )


def _with_excerpts(
    candidate_spans: DataFrame, texts: DataFrame, search: PassageSearch
) -> DataFrame:
    """Join each candidate to its source excerpt. Each excerpt is extracted once, even if many documents need it."""

    def extract_excerpts(text: str, requests: list[dict]) -> Iterator[tuple]:
        starts, ends = search.characters(text)
        for request_key, start, end in map(dict.values, requests):
            if start < len(starts):
                yield request_key, int(starts[start]), text[
                    starts[start] : ends[:end][-1]
                ]

    candidates = candidate_spans.dropna().withColumn(
        "request", concat_ws(" ", "source", "source_start", "source_end")
    )
    requests = collect_set(struct("request", "source_start", "source_end")).alias(
        "requests"
    )
    source_texts = texts.join(
        candidates.groupBy(col("source").alias("doc_id")).agg(requests), "doc_id"
    )
    excerpts = flat_map(
        source_texts.select("text", "requests"),
        extract_excerpts,
        "request string, excerpt_start long, excerpt string",
    )
    return candidates.join(excerpts.hint("merge"), "request")


def _verify_document(
    doc_id: int,
    text: str,
    candidate_spans: list[dict],
    doc_shingles: np.ndarray,
    excerpt_shingles: list[np.ndarray],
    search: PassageSearch,
) -> tuple[set, list, np.ndarray]:
    """Return a text's verified passages, its unmatched spans, and its ``known`` runs that have no exact match.

    The runs are a four-row array of character starts, character ends, run indices and digests. ``excerpt_shingles``
    holds the shingles of each candidate span's source excerpt.
    """
    starts, ends = search.characters(text)
    is_known, is_shared, has_exact_match = np.zeros(
        (3, max(len(doc_shingles) - search.shortest + 1, 0)), bool
    )
    matches = set()
    for candidate, source_shingles in zip(
        candidate_spans, excerpt_shingles, strict=True
    ):
        start, end, known, source_id, excerpt_start, excerpt = candidate.values()
        if source_id is None:
            (is_known if known else is_shared)[start : end - search.shortest + 1] = True
            continue
        passages, is_verbatim = verified_passages(
            doc_shingles[start:end], source_shingles, search.shortest, search.threshold
        )
        has_exact_match[start : start + len(is_verbatim)] |= is_verbatim
        source_char_starts, source_char_ends = (
            search.characters(excerpt if passages else "") + excerpt_start
        )
        for match_start, match_end, source_start, source_end, similarity in passages:
            span = (
                starts[start + match_start],
                ends[start + match_end - 1],
                match_end - match_start + search.shingle_words - 1,
            )
            matches.add(
                (
                    *span,
                    source_id,
                    source_char_starts[source_start],
                    source_char_ends[source_end - 1],
                    similarity,
                )
            )
    internal_repeats = find_internal_repeats(
        doc_shingles, search.shortest, search.threshold, gap=search.shingle_words - 1
    )
    for (
        match_start,
        match_end,
        source_start,
        source_end,
        similarity,
    ) in internal_repeats:
        span = (
            starts[match_start],
            ends[match_end - 1],
            match_end - match_start + search.shingle_words - 1,
        )
        matches.add(
            (*span, doc_id, starts[source_start], ends[source_end - 1], similarity)
        )
    spans = runs_to_spans(is_shared & ~has_exact_match, search.shortest)
    unmatched_spans = [
        (starts[start], text[starts[start] : ends[end - 1]]) for start, end in spans
    ]
    if not len(runs := (is_known & ~has_exact_match).nonzero()[0]):
        return matches, unmatched_spans, np.empty((4, 0), np.int64)
    digests = rolling_digests(doc_shingles, search.shortest)[runs]
    return (
        matches,
        unmatched_spans,
        np.array((starts[runs], ends[runs + search.shortest - 1], runs, digests)),
    )


def _verify_batch(batch: pa.RecordBatch, search: PassageSearch) -> Iterator[Columns]:
    """Yield a batch's verified passages, unmatched spans and unmatched runs in a single schema."""
    rows, runs = [], []
    batch_shingles = shingles(batch["text"], search.shingle_words)
    excerpt_shingles = iter(
        shingles(
            batch["stretches"].flatten().field("excerpt").fill_null(""),
            search.shingle_words,
        )
    )
    for (doc_id, row_hash, text, candidate_spans), doc_shingles in zip(
        iter_rows([batch]), batch_shingles, strict=True
    ):
        matches, unmatched_spans, unmatched_runs = _verify_document(
            doc_id,
            text,
            candidate_spans,
            doc_shingles,
            [next(excerpt_shingles) for _ in candidate_spans],
            search,
        )
        rows += [(doc_id, *passage, row_hash, None, None, None) for passage in matches]
        rows += [
            (doc_id, start, *[None] * 6, row_hash, None, None, excerpt)
            for start, excerpt in unmatched_spans
        ]
        runs.append(unmatched_runs)
    yield from iter_batches(rows)
    doc_ids, row_hashes = (
        batch.select([0, 1])
        .take(np.repeat(range(len(runs)), [doc_runs.shape[1] for doc_runs in runs]))
        .columns
    )
    starts, ends, run_indices, digests = np.concatenate(runs, axis=1)
    yield doc_ids, starts, ends, *[
        pa.nulls(len(starts))
    ] * 5, row_hashes, run_indices, digests, pa.nulls(len(starts))


def _verify_candidates(
    candidate_spans: DataFrame, texts: DataFrame, search: PassageSearch
) -> DataFrame:
    texts = bloom_prefilter(
        texts,
        candidate_spans.select(explode(array("doc_id", "source")).alias("doc_id")),
    )
    shared_spans = candidate_spans.filter("source IS NULL")
    span_struct = struct("start", "end", "known", "source", "excerpt_start", "excerpt")
    spans_by_doc = (
        _with_excerpts(candidate_spans, texts, search)
        .unionByName(shared_spans, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(collect_set(span_struct).alias("stretches"))
    )
    return map_partitions(
        texts.join(spans_by_doc, "doc_id").select(
            "doc_id", text_hash(), "text", "stretches"
        ),
        lambda batches: (
            columns for batch in batches for columns in _verify_batch(batch, search)
        ),
        f"{_PASSAGE_SCHEMA}, run long, digest long, excerpt string",
    )


def _match_runs(
    runs: DataFrame, search: PassageSearch, checkpoint_dir: str
) -> DataFrame:
    """Match runs by digest, merging consecutive runs whose first occurrences overlap in the same earlier document."""
    first_occurrence = F.min(
        struct("doc_id", "text_hash", "run", "char_start", "char_end")
    ).alias("first")
    source_runs = (
        runs.groupBy("digest")
        .agg(first_occurrence, F.max("doc_id").alias("last_id"))
        .filter("first.doc_id < last_id")
    )
    duplicates = lookup_join(
        runs, checkpoint(source_runs, checkpoint_dir), "digest"
    ).filter("first.doc_id < doc_id")
    pair_keys = (
        "doc_id",
        "text_hash",
        col("first.doc_id").alias("source_doc_id"),
        col("first.text_hash").alias("other"),
    )
    window_spec = Window.partitionBy(*pair_keys).orderBy("run")
    gap, source_gap = (
        col(name) - lag(name).over(window_spec) for name in ("run", "first.run")
    )
    is_new = coalesce(
        (gap > search.shortest) | (F.abs(source_gap) > search.shortest), lit(True)
    )
    passage_runs = duplicates.withColumn("is_new", is_new).withColumn(
        "passage", count_if("is_new").over(window_spec)
    )
    return passage_runs.groupBy(*pair_keys, "passage").agg(
        F.min("char_start").alias("char_start"),
        F.max("char_end").alias("char_end"),
        (F.max("run") - F.min("run") + search.min_words).alias("n_words"),
        F.min("first.char_start").alias("source_start"),
        F.max("first.char_end").alias("source_end"),
        lit(1.0).alias("similarity"),
    )


def find_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return one row per passage that duplicates an earlier occurrence. The first occurrence is not reported.

    Columns: ``doc_id``, ``char_start``, ``char_end``, ``n_words``, ``source_doc_id``, ``source_start``, ``source_end``,
    ``similarity``, ``text_hash`` and ``within_document``. The source is a document with a smaller id or, when
    ``within_document`` is true, a span of the same text that ends before the passage starts. Offsets are in code
    points, zero-based and end-exclusive. Passages may overlap.

    Null, empty and short texts produce no passages, and long texts are never truncated. Rows with the same id are
    treated as one document, so no matches are reported between them. Rows with a null id are skipped because the
    output could not reference them. Other columns are ignored, and empty input returns an empty result.
    """
    texts = select_documents(docs).filter("doc_id IS NOT NULL")
    with temporary_folder(docs.sparkSession, "passages") as checkpoint_dir:
        candidate_spans = checkpoint(
            _find_candidate_spans(
                _find_shared_windows(texts, search, checkpoint_dir), search
            ),
            checkpoint_dir,
        )
        verified = _verify_candidates(candidate_spans, texts, search)
        results = checkpoint(
            verified.withColumn("stretch", monotonically_increasing_id()),
            checkpoint_dir,
        )
        passages = (
            results.filter("similarity IS NOT NULL")
            .drop("run", "digest", "excerpt", "stretch")
            .distinct()
        )
        digest_matches = _match_runs(
            results.filter("run IS NOT NULL"), search, checkpoint_dir
        )
        passages = checkpoint(
            passages.unionByName(digest_matches.select(passages.columns)),
            checkpoint_dir,
        )
        variants = find_variant_passages(
            results.filter("excerpt IS NOT NULL"), passages, search, checkpoint_dir
        )
        return checkpoint(
            passages.union(variants).withColumn(
                "within_document", expr("source_doc_id = doc_id")
            )
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove ``passages`` from the texts they were found in, preserving all rows and columns of ``docs``."""
    join_key = array(col("doc_id").cast("long"), text_hash()).alias("key")
    spans = sort_array(collect_set(struct("char_start", "char_end"))).alias("spans")
    spans_to_remove = passages.groupBy(array("doc_id", "text_hash").alias("key")).agg(
        spans
    )
    text = col("row.text")

    def skip_span(acc: Column, span: Column) -> Column:
        segment = substr(text, acc["end"] + 1, span["char_start"] - acc["end"])
        segments = array_append(acc["kept"], segment)
        return struct(
            segments.alias("kept"), greatest(acc["end"], span["char_end"]).alias("end")
        )

    initial_acc = struct(array(lit("")).alias("kept"), lit(0).cast("long").alias("end"))
    deduplicated_text = aggregate(
        "spans",
        initial_acc,
        skip_span,
        lambda acc: concat(array_join(acc["kept"], ""), substr(text, acc["end"] + 1)),
    )
    joined = docs.select(struct("*").alias("row"), join_key).join(
        spans_to_remove, "key", "left"
    )
    return joined.select(
        col("row").withField("text", coalesce(deduplicated_text, text)).alias("row")
    ).select("row.*")
