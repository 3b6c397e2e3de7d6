"""Find near-duplicate passages whose source is not the first occurrence of their signatures, e.g. edited boilerplate.

*Unmatched* spans share signatures with other texts but have no exact match in any source. They are indexed by all of
their shingles. If most of a run's shingles occur in earlier documents and passages do not cover it yet, it generates
*probes*: rare shingles chosen so that any source that could add coverage contains at least one. The run is then
compared with every distinct context of those probes, in blocks of bounded size. A common line in otherwise unrelated
texts matches too little of any run to generate probes.
"""

from collections.abc import Iterable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reckonry.llm.arrays import lengths_to_offsets, concat_ranges
from reckonry.llm.buckets import find_shared_key_records
from reckonry.llm.compact_windows import (
    rolling_sums,
    similar_run_mask,
    verified_passages,
)
from reckonry.llm.tasks import (
    iter_batches,
    as_list,
    flat_map,
    map_partitions,
    bloom_prefilter,
    checkpoint,
)
from reckonry.llm.words import shingles, text_shingles
from reckonry.operators.joins import lookup_join
from reckonry.runtime.session import get_shuffle_partitions

if TYPE_CHECKING:
    from reckonry.llm.passages import PassageSearch

_BLOCK = 512
_TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]


def _build_postings(
    unmatched_spans: DataFrame, search: "PassageSearch", checkpoint_dir: str
) -> DataFrame:
    """Build one posting per distinct (span, shingle) pair, for shingles that occur in multiple documents.

    ``number`` is the shingle's first position in the span and ``repeats`` its count there. ``holders`` is its count
    across all spans, and ``first_id`` is the earliest document that contains it.
    """

    def extract_postings(batch: pa.RecordBatch) -> np.ndarray:
        hashes = shingles(batch["text"], search.shingle_words)
        order = hashes.values.argsort(kind="stable")
        is_first = np.ones(len(hashes.values), bool)
        values = hashes.values[order].view(np.int64)
        rows = hashes.row_numbers[order]
        is_first[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
        row = rows[is_first]
        repeats = np.diff(np.flatnonzero(is_first), append=len(order))
        doc_ids, span_ids = (
            batch[name].to_numpy()[row] for name in ("doc_id", "stretch")
        )
        return np.stack(
            (
                values[is_first],
                doc_ids,
                span_ids,
                order[is_first] - hashes.offsets[row],
                repeats,
            )
        )

    def aggregate_postings(
        places: np.ndarray, group_starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        doc_id_bounds = (
            ufunc.reduceat(places[1], group_starts)
            for ufunc in (np.minimum, np.maximum)
        )
        return np.add.reduceat(places[4], group_starts), *doc_id_bounds

    fields = ["shingle", "doc_id", "stretch", "number", "repeats"]
    aggregations = {
        "holders": F.sum("repeats"),
        "first_id": F.min("doc_id"),
        "last_id": F.max("doc_id"),
    }
    texts = unmatched_spans.select("doc_id", "stretch", col("excerpt").alias("text"))
    postings = find_shared_key_records(
        texts,
        extract_postings,
        aggregate_postings,
        (fields, list(aggregations)),
        per_word=1,
    )
    postings = checkpoint(
        postings.filter("is_hot OR first_id < last_id"), checkpoint_dir
    )

    # The number of hot shingles is limited, which bounds the broadcast size.
    global_aggs = (agg.alias(f"overall_{name}") for name, agg in aggregations.items())
    hot_stats = checkpoint(
        postings.filter("is_hot").groupBy("shingle").agg(*global_aggs), checkpoint_dir
    )
    merged_stats = (
        coalesce(f"overall_{name}", name).alias(name) for name in aggregations
    )
    return (
        postings.join(broadcast(hot_stats), "shingle", "left")
        .select(*fields, *merged_stats)
        .filter("first_id < last_id")
    )


def _is_outside(starts: np.ndarray, ends: np.ndarray, spans: list[dict]) -> np.ndarray:
    """Return a mask of the shingles that are not fully contained in any span."""
    is_outside = np.ones(len(starts), bool)
    for start, end in map(dict.values, spans):
        is_outside[starts.searchsorted(start) : ends.searchsorted(end, "right")] = False
    return is_outside


def _select_probes(
    holders: np.ndarray, is_uncovered: np.ndarray, search: "PassageSearch"
) -> np.ndarray:
    """Return probe positions: for each run, its rarest or its uncovered shingles, whichever add fewer occurrences.

    ``holders`` is the occurrence count of each shingle, or zero if no earlier document contains it.
    """
    is_probe = np.zeros(len(holders), bool)
    is_candidate = similar_run_mask(holders > 0, search.shortest, search.threshold)
    for start in np.flatnonzero(
        is_candidate & (rolling_sums(is_uncovered, search.shortest) > 0)
    ).tolist():
        uncovered, shared = (
            values[start : start + search.shortest].nonzero()[0] + start
            for values in (is_uncovered, holders)
        )
        rarest = shared[
            holders[shared].argsort(kind="stable")[
                : len(shared) - search.fewest_shared + 1
            ]
        ]
        is_probe[
            min(
                uncovered,
                rarest,
                key=lambda positions: holders[positions[~is_probe[positions]]].sum(),
            )
        ] = True
    return np.flatnonzero(is_probe)


def _extract_contexts(
    excerpt: str, places: np.ndarray, probes: Iterable, search: "PassageSearch"
) -> Iterator[tuple]:
    """Yield (shingle, start, text) for the context within two run lengths of each (shingle, position) probe.

    Overlapping contexts of the same shingle are merged, so repetitive text is not compared once per occurrence.
    """
    radius, merged = 2 * search.shortest, []
    for shingle, position in sorted(map(tuple, probes)):
        if merged and merged[-1][0] == shingle and position - radius < merged[-1][2]:
            merged[-1][2] = position + radius
        else:
            merged.append([shingle, max(position - radius, 0), position + radius])
    for shingle, start, end in merged:
        yield shingle, int(places[0, start]), excerpt[
            places[0, start] : places[1, :end][-1]
        ]


def _build_probe_contexts(
    unmatched_spans: DataFrame,
    postings: DataFrame,
    passages: DataFrame,
    search: "PassageSearch",
) -> DataFrame:
    """Build the queries: each probe with its context and the spans of existing passages that overlap it."""

    def generate_queries(
        doc_id: int,
        row_hash: int,
        offset: int,
        excerpt: str,
        position_counts: list,
        shared_count: int,
        spans: list | None,
    ) -> Iterator[tuple]:
        if any(
            start <= offset and offset + len(excerpt) <= end
            for start, end in map(dict.values, spans or [])
        ):
            return
        char_offsets, (positions, counts) = (
            search.characters(excerpt),
            np.array(position_counts).reshape(-1, 2).T,
        )
        frequencies = np.zeros(char_offsets.shape[1], np.int64)
        frequencies[positions] = counts
        if shared_count > len(positions):
            unique = np.unique_all(text_shingles(excerpt, search.shingle_words))
            frequencies = frequencies[unique.indices[unique.inverse_indices]]
        is_uncovered = (frequencies > 0) & _is_outside(
            *(char_offsets + offset), spans or []
        )
        if not is_uncovered.any() or not (
            probe_positions := _select_probes(
                frequencies, is_uncovered, search
            ).tolist()
        ):
            return
        probes = (
            text_shingles(excerpt, search.shingle_words)
            .view(np.int64)[probe_positions]
            .tolist()
        )
        for probe, start, text in _extract_contexts(
            excerpt, char_offsets, zip(probes, probe_positions, strict=True), search
        ):
            start += offset
            overlapping = [
                span
                for span in spans or []
                if span["char_end"] > start > span["char_start"] - len(text)
            ]
            yield probe, doc_id, row_hash, start, text, overlapping

    # A span's postings are spread across partitions, so partial aggregation before the shuffle would only add a sort.
    grouped_postings = (
        postings.filter("first_id < doc_id").repartition("stretch").groupBy("stretch")
    )
    pairs = flatten(collect_list(array("number", "holders")))
    shared_shingles = grouped_postings.agg(
        pairs.alias("known"), F.sum("repeats").alias("known_places")
    )
    shared_shingles = shared_shingles.filter(
        col("known_places") >= search.fewest_shared
    )
    spans = passages.groupBy(_TEXT_KEY_COLUMNS).agg(
        collect_set(struct("char_start", "char_end")).alias("spans")
    )
    query_spans = unmatched_spans.join(shared_shingles.hint("merge"), "stretch").join(
        spans, _TEXT_KEY_COLUMNS, "left"
    )
    schema = (
        "shingle long, doc_id long, text_hash long, start long, text string, "
        "spans array<struct<char_start: long, char_end: long>>"
    )
    return flat_map(
        query_spans.select(
            *_TEXT_KEY_COLUMNS,
            "char_start",
            "excerpt",
            "known",
            "known_places",
            "spans",
        ),
        generate_queries,
        schema,
    )


def _build_source_contexts(
    unmatched_spans: DataFrame,
    postings: DataFrame,
    probes: DataFrame,
    search: "PassageSearch",
    checkpoint_dir: str,
) -> DataFrame:
    """Return each probe's contexts in documents before its ``last_asker``, deduplicated to the earliest occurrence."""

    def generate_contexts(
        doc_id: int, offset: int, excerpt: str, probe_hashes: list[int]
    ) -> Iterator[tuple]:
        hashes = text_shingles(excerpt, search.shingle_words).view(np.int64).tolist()
        probe_set = set(probe_hashes)
        hits = (
            (shingle, position)
            for position, shingle in enumerate(hashes)
            if shingle in probe_set
        )
        for shingle, start, text in _extract_contexts(
            excerpt, search.characters(excerpt), hits, search
        ):
            yield shingle, doc_id, offset + start, text

    # The join scans its input twice (first to detect hot probes), so prefilter once and checkpoint the result.
    postings = checkpoint(
        bloom_prefilter(
            postings.select("shingle", "doc_id", "stretch"), probes.select("shingle")
        ),
        checkpoint_dir,
    )
    probe_hits = lookup_join(
        postings,
        probes,
        "shingle",
        where=expr("doc_id < last_asker"),
        spread_by="stretch",
    )
    probe_hits = probe_hits.groupBy("stretch").agg(
        collect_list("shingle").alias("wanted")
    )
    source_spans = unmatched_spans.join(probe_hits.hint("merge"), "stretch").select(
        "doc_id", "char_start", "excerpt", "wanted"
    )
    contexts = flat_map(
        source_spans,
        generate_contexts,
        "shingle long, doc_id long, start long, text string",
    )
    earliest = contexts.groupBy("shingle", "text").agg(
        F.min(struct("doc_id", "start")).alias("first")
    )
    return earliest.select("shingle", "first.*", "text")


def _blocks(queries: DataFrame, sources: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Group ``queries`` and ``sources`` into salted blocks with up to roughly ``_BLOCK`` rows per side.

    Each (query, source) pair with the same probe appears in exactly one block.
    """
    combined = queries.select(
        "shingle", struct(*queries.columns[1:]).alias("asker")
    ).unionByName(
        sources.select("shingle", struct(*sources.columns[1:]).alias("source")),
        allowMissingColumns=True,
    )
    block_counts = (
        ceil(count(side) / _BLOCK).alias(f"{side}_blocks")
        for side in ("asker", "source")
    )
    block_counts = checkpoint(
        combined.groupBy("shingle").agg(*block_counts), checkpoint_dir
    )
    salted = lookup_join(
        combined.withColumn("lot", xxhash64("asker", "source")),
        block_counts,
        "shingle",
        spread_by="lot",
    )
    for side in ("asker", "source"):
        num_blocks = col(f"{side}_blocks")
        block_ids = when(isnull(side), sequence(lit(0), num_blocks - 1)).otherwise(
            array(pmod("lot", num_blocks))
        )
        salted = salted.withColumn(f"{side}_block", explode(block_ids))
    # Blocks are small but expensive to process, so AQE must not coalesce their partitions by size.
    block_keys = "shingle", "asker_block", "source_block"
    grouped = salted.repartition(
        get_shuffle_partitions(queries.sparkSession), *block_keys
    ).groupBy(*block_keys)
    return grouped.agg(
        collect_list("asker").alias("askers"), collect_list("source").alias("sources")
    ).drop(*block_keys)


class _InvertedIndex:
    """An index from each shingle to the texts that contain it."""

    def __init__(self, texts: list[np.ndarray]) -> None:
        order = (values := np.concatenate(texts)).argsort()
        values = values[order]
        text_indices = np.repeat(np.arange(len(texts)), list(map(len, texts)))[order]
        is_new = np.append(True, values[1:] != values[:-1])
        pairs = np.sort((is_new.cumsum() - 1) * len(texts) + text_indices)
        shingle_ids, self.numbers = np.divmod(
            pairs[np.append(True, pairs[1:] != pairs[:-1])], len(texts)
        )
        self.values = values[is_new][shingle_ids]
        self.count = len(texts)

    def promising(
        self,
        query_shingles: np.ndarray,
        is_uncovered: np.ndarray,
        search: "PassageSearch",
    ) -> list[int]:
        """Return the indices of the candidate source texts for a query.

        A text qualifies if its similar runs in ``query_shingles`` span the minimum passage length and include an
        uncovered shingle. No other text can produce a passage that adds coverage.
        """
        posting_starts = self.values.searchsorted(query_shingles)
        stride = len(query_shingles) + search.shortest
        lag = search.fewest_shared - 1
        counts = self.values.searchsorted(query_shingles, "right") - posting_starts
        hits = np.sort(
            self.numbers[concat_ranges(posting_starts, counts)] * stride
            + np.arange(len(query_shingles)).repeat(counts)
        )
        last_hits = hits[lag:]
        if not len(
            dense_starts := (
                last_hits - hits[: len(last_hits)] < search.shortest
            ).nonzero()[0]
        ):
            return []
        (text_indices, positions), is_boundary = np.divmod(
            hits[dense_starts], stride
        ), np.ones(len(dense_starts) + 1, bool)
        is_boundary[1:-1] = text_indices[1:] != text_indices[:-1]
        starts = positions[is_boundary[:-1]]
        ends = last_hits[dense_starts[is_boundary[1:]]] % stride + 1
        uncovered_cumsum = lengths_to_offsets(is_uncovered)
        return text_indices[is_boundary[:-1]][
            (ends - starts >= search.shortest)
            & (uncovered_cumsum[ends] > uncovered_cumsum[starts])
        ].tolist()


def _match_block(
    queries: list[tuple], sources: list[tuple], search: "PassageSearch"
) -> Iterator[tuple]:
    """Verify each query in a block against the earlier sources that contain one of its uncovered shingles."""
    sources = sorted(sources, key=lambda source: source[:-1])
    inverted_index = _InvertedIndex([source[-1] for source in sources])
    for doc_id, row_hash, offset, text, spans, query_shingles in queries:
        starts, ends = search.characters(text) + offset
        is_uncovered = _is_outside(starts, ends, spans)
        uncovered = set(query_shingles[is_uncovered].tolist())
        for source_index in inverted_index.promising(
            query_shingles, is_uncovered, search
        ):
            source_id, source_offset, source_text, source_shingles = sources[
                source_index
            ]
            if source_id >= doc_id or not uncovered:
                break
            if uncovered.isdisjoint(source_shingles.tolist()):
                continue
            passages, _ = verified_passages(
                query_shingles, source_shingles, search.shortest, search.threshold
            )
            for (
                match_start,
                match_end,
                source_start,
                source_end,
                similarity,
            ) in passages:
                if is_uncovered[match_start:match_end].any():
                    is_uncovered[match_start:match_end] = False
                    uncovered = set(query_shingles[is_uncovered].tolist())
                    source_char_starts, source_char_ends = (
                        search.characters(source_text) + source_offset
                    )
                    span = (
                        starts[match_start],
                        ends[match_end - 1],
                        match_end - match_start + search.shingle_words - 1,
                    )
                    source_span = (
                        source_char_starts[source_start],
                        source_char_ends[source_end - 1],
                    )
                    yield doc_id, *span, source_id, *source_span, similarity, row_hash


def _match_blocks(
    batches: Iterable[pa.RecordBatch], search: "PassageSearch"
) -> Iterator[tuple]:
    """Run ``_match_block`` on each block. Shingles are hashed per batch and appended as each record's last field."""

    def iter_block_records(column: pa.ListArray) -> Iterator[list[tuple]]:
        hashes = iter(shingles(column.flatten().field("text"), search.shingle_words))
        return (
            [(*record.values(), next(hashes)) for record in block]
            for block in as_list(column)
        )

    for batch in batches:
        for queries, sources in filter(
            all, zip(*map(iter_block_records, batch.columns), strict=True)
        ):
            yield from _match_block(queries, sources, search)


def _drop_contained_passages(passages: list[dict]) -> Iterator[tuple]:
    """Yield the passages of a text that no other passage contains. For equal spans, keep the earliest source."""
    max_end = 0
    for passage in sorted(
        (tuple(row.values()) for row in passages),
        key=lambda row: (row[1], -row[2], row),
    ):
        if passage[2] > max_end:
            max_end = passage[2]
            yield passage


def find_variant_passages(
    unmatched_spans: DataFrame,
    passages: DataFrame,
    search: "PassageSearch",
    checkpoint_dir: str,
) -> DataFrame:
    """Find passages in ``unmatched_spans`` that add coverage to ``passages``, and return them with the same schema.

    Each unmatched span has a unique ``stretch`` id, plus ``doc_id``, ``text_hash``, ``char_start`` and ``excerpt``.
    """
    postings = _build_postings(unmatched_spans, search, checkpoint_dir)
    schema = passages.schema.toNullable().toDDL()
    queries = checkpoint(
        _build_probe_contexts(unmatched_spans, postings, passages, search),
        checkpoint_dir,
    )
    probes = checkpoint(
        queries.groupBy("shingle").agg(F.max("doc_id").alias("last_asker")),
        checkpoint_dir,
    )
    blocks = _blocks(
        queries,
        checkpoint(
            _build_source_contexts(
                unmatched_spans, postings, probes, search, checkpoint_dir
            ),
            checkpoint_dir,
        ),
        checkpoint_dir,
    )
    matches = map_partitions(
        blocks, lambda batches: iter_batches(_match_blocks(batches, search)), schema
    )
    return flat_map(
        matches.groupBy(_TEXT_KEY_COLUMNS)
        .agg(collect_set(struct("*")))
        .drop(*_TEXT_KEY_COLUMNS),
        _drop_contained_passages,
        schema,
    )
