"""Count tokens per document section or field using token character offsets.

Encoding each section separately gives incorrect counts because tokens can span section boundaries. Instead, each
document is encoded once, as a model would see it, and its token spans are interval-joined to its section spans. A
token that lies partly outside a section is *crossing*, and an attribution rule assigns it to:

- ``first``: the section containing its first character;
- ``last``: the section containing its last character, which suits tokens with a leading space;
- ``middle``: the section containing its middle character, or the earlier one if there are two.

If sections cover a text without overlap, their counts sum to the document's token count under every rule.
"""

import re
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    length,
    lit,
    size,
    struct,
    when,
)

from reckonry.llm.arrays import lengths_to_offsets, concat_ranges
from reckonry.llm.tasks import Columns, select_documents, map_batches
from reckonry.llm.tokenizing import broadcast_vocabulary, text_encoder

# Each rule maps a token span ``[start, end)`` to the character offset that determines its section.
ATTRIBUTION_RULES = {
    "first": lambda start, end: start,
    "last": lambda start, end: end - 1,
    "middle": lambda start, end: (start + end - 1) // 2,
}

_SECTIONS_TYPE = pa.list_(
    pa.struct([("name", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_COUNTS_SCHEMA = (
    "doc_id long, section int, name string, char_start long, char_end long, "
    "n_tokens long, n_crossing long, token_share double, doc_tokens long"
)


def _attribute_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: str,
) -> Columns:
    """Join sorted token spans to sections. Only crossing tokens are paired up; contained tokens are just counted."""
    overlap_start = np.searchsorted(token_ends, section_starts, "right")
    overlap_end = np.where(
        section_ends > section_starts,
        np.searchsorted(token_starts, section_ends),
        overlap_start,
    )
    contained_start = np.clip(
        np.searchsorted(token_starts, section_starts), overlap_start, overlap_end
    )
    contained_end = np.clip(
        np.searchsorted(token_ends, section_ends, "right"), contained_start, overlap_end
    )
    num_contained = contained_end - contained_start

    crossing_counts = np.concatenate(
        (contained_start - overlap_start, overlap_end - contained_end)
    )
    token_idx = concat_ranges(
        np.concatenate((overlap_start, contained_end)), crossing_counts
    )
    section_idx = np.repeat(np.tile(np.arange(len(section_starts)), 2), crossing_counts)
    start = token_starts[token_idx]
    end = token_ends[token_idx]
    section_start = section_starts[section_idx]
    section_end = section_ends[section_idx]
    anchor = ATTRIBUTION_RULES[rule](start, end)
    num_assigned = np.bincount(
        section_idx[(section_start <= anchor) & (anchor < section_end)],
        minlength=len(section_starts),
    )
    fractional_counts = np.bincount(
        section_idx,
        (np.minimum(end, section_end) - np.maximum(start, section_start))
        / (end - start),
        len(section_starts),
    )
    return (
        num_contained + num_assigned,
        overlap_end - overlap_start - num_contained,
        num_contained + fractional_counts,
    )


def _count_section_tokens(
    df: DataFrame,
    get_sections: Callable[[pa.RecordBatch], pa.Array],
    tokenizer: str,
    rule: str,
) -> DataFrame:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    vocabulary = broadcast_vocabulary(df.sparkSession, tokenizer)

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        token_starts, token_ends = text_encoder(vocabulary.value).spans(batch["text"])
        doc_lengths = pc.utf8_length(batch["text"]).to_numpy()
        doc_offsets = lengths_to_offsets(doc_lengths)
        sections = get_sections(batch)
        section_counts = pc.list_value_length(sections).to_numpy()
        doc_idx = np.repeat(np.arange(len(batch)), section_counts)
        names, section_starts, section_ends = sections.flatten().flatten()
        section_starts = np.clip(
            section_starts.fill_null(0).to_numpy(), 0, doc_lengths[doc_idx]
        )
        section_ends = np.clip(
            section_ends.fill_null(doc_offsets[-1]).to_numpy(),
            section_starts,
            doc_lengths[doc_idx],
        )
        token_counts = _attribute_tokens(
            token_starts,
            token_ends,
            doc_offsets[doc_idx] + section_starts,
            doc_offsets[doc_idx] + section_ends,
            rule,
        )
        doc_totals = np.diff(np.searchsorted(token_starts, doc_offsets))
        return (
            batch["doc_id"].take(doc_idx),
            concat_ranges(0 * section_counts, section_counts),
            names,
            section_starts,
            section_ends,
            *token_counts,
            doc_totals[doc_idx],
        )

    return map_batches(df, count_batch_tokens, _COUNTS_SCHEMA)


def count_by_span(
    docs: DataFrame, spans: Column, tokenizer: str, rule: str = "last"
) -> DataFrame:
    """Count tokens per section, given ``spans`` as an array of ``(name, start, end)`` in zero-based code points.

    Returns one row per section: ``doc_id``, ``section`` (its array index), ``name``, ``char_start``, ``char_end``,
    ``n_tokens`` (attributed by ``rule``), ``n_crossing``, ``token_share`` (crossing tokens are weighted by the fraction
    of their characters inside the section) and ``doc_tokens``. Sections may overlap or leave gaps, and are clipped to
    the text. A null start or end defaults to that of the text, and a row without sections gets one for its full text.

    Rows are processed independently, with no shuffle. Null and empty texts have no tokens, and texts are never
    truncated. Null and duplicate ids pass through, other columns are ignored, and empty input produces empty output.
    """
    spans_type = "array<struct<name: string, start: long, end: long>>"
    normalized_spans = when(size(spans) > 0, spans.cast(spans_type)).otherwise(
        array(lit(None)).cast(spans_type)
    )
    return _count_section_tokens(
        select_documents(docs, normalized_spans.alias("spans")),
        lambda batch: batch["spans"],
        tokenizer,
        rule,
    )


def count_by_section(
    docs: DataFrame, tokenizer: str, separator: str = r"\n+", rule: str = "last"
) -> DataFrame:
    """Like ``count_by_span``, with unnamed sections ending after each ``separator`` match (paragraphs by default)."""
    pattern = re.compile(separator)

    def split_sections(text: str) -> list[tuple]:
        boundaries = [
            match.end()
            for match in pattern.finditer(text)
            if 0 < match.end() < len(text)
        ]
        return [
            (None, start, end) for start, end in pairwise([0, *boundaries, len(text)])
        ]

    def get_sections(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(map(split_sections, batch["text"].to_pylist()), _SECTIONS_TYPE)

    return _count_section_tokens(select_documents(docs), get_sections, tokenizer, rule)


def count_by_field(
    df: DataFrame,
    fields: Sequence[str],
    tokenizer: str,
    separator: str = "\n",
    rule: str = "last",
) -> DataFrame:
    """Concatenate ``fields``, such as a prompt and its answer, and run ``count_by_span`` with one span per field.

    Each separator belongs to the preceding field, and null fields are treated as empty.
    """
    parts = [coalesce(df[field].cast("string"), lit("")) for field in fields]
    parts = [concat(part, lit(separator)) for part in parts[:-1]] + parts[-1:]
    spans, start = [], lit(0)
    for field, part in zip(fields, parts, strict=True):
        end = start + length(part)
        spans.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    docs = df.select(
        "doc_id", concat(*parts).alias("text"), array(*spans).alias("spans")
    )
    return count_by_span(docs, col("spans"), tokenizer, rule)
