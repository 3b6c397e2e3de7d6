"""Splittable reader for UTF-8 CSV files with headers, parallelized across file splits.

The same grammar applies regardless of file size. Records end at LF or CRLF, which may be mixed, and lines containing
only spaces are skipped. A quote opens a quoted field only as its first character and is literal elsewhere. Within a
quoted field, a doubled quote is an escaped quote and everything else, including line breaks, is preserved.

Whether a line starts inside quotes depends on all preceding lines. However, each line either *resets* the quote state
(ending in the same state however it started), *toggles* it, or preserves it. The state at any line therefore follows
from the last reset and the number of toggles since, so each split can be summarized independently.
"""

import csv
import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    from_json,
    get,
    greatest,
    inline_outer,
    last,
    lit,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from reckonry.errors import InvalidInput
from reckonry.runtime.scratch import materialize

_CLOSED_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_CLOSED_LINE = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
_QUOTED_PART = r'(?s)\A"((?:[^"]++|"")*+)"(.*)'
# Records larger than this are assumed to result from a stray opening quote.
_MAX_RECORD_BYTES = 64 << 20
# monotonically_increasing_id() starts each partition at its partition ID shifted left by this many bits.
_SERIAL_BITS = 33
_SPLIT_SCHEMA = "struct<shift: long, first: long, start: long, end: long, is_entered_inside: boolean, is_tangled: boolean>"

# The comparison short-circuits on the first byte for nearly every line.
_IS_NON_BLANK_SQL = "(value >= '!' OR btrim(value, ' \\r') != '')"
_UNQUOTE_SQL = f"""concat(
    replace(regexp_extract(field, r'{_QUOTED_PART}', 1), '""', '"'), regexp_extract(field, r'{_QUOTED_PART}', 2))"""
_SPLIT_FIELDS_SQL = f"""IF(
    contains(text, '"'),
    transform(
        regexp_extract_all(concat(text, ','), r'({_CLOSED_FIELD}),', 1),
        field -> IF(startswith(field, '"'), {_UNQUOTE_SQL}, IF(field = '', NULL, field))),
    IF(
        contains(concat(',', text, ','), ',,'),
        transform(split(text, ','), field -> IF(field = '', NULL, field)),
        split(text, ',')))"""


@dataclass(frozen=True)
class Records:
    """Parsed CSV records. ``rows`` holds each record's ``text`` and ``fields``; unquoted empty fields are null.

    ``line`` is the record's 1-based starting line, numbered across all files in name order and excluding headers.
    """

    header: list[str]
    rows: DataFrame
    spans_lines: bool


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its split, a ``serial`` that is consecutive within the split, and quote state flags."""
    # Split sizes for small files depend on the core count. Pin it so scans stay consistent if an executor is lost.
    if not spark.conf.get("spark.sql.files.minPartitionNum", None):
        spark.conf.set(
            "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
        )
    return spark.read.text(path, lineSep="\n").selectExpr(
        "value",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        f"""contains(value, '"') AND NOT value RLIKE r'{_CLOSED_LINE}' AS opens""",
        f"""NOT contains(value, '"') OR NOT concat('"', value) RLIKE r'{_CLOSED_LINE}' AS stays_open""",
    )


def _collect_split_summaries(lines_df: DataFrame) -> list[Row]:
    """Collect one small summary row per split, in order. This is no larger than Spark's own scan metadata."""
    splits_df = lines_df.groupBy("file", "block").agg(
        expr("xxhash64(file, block) AS key"),
        expr("min(serial) AS first"),
        expr("count(*) AS lines"),
        expr(f"first(IF({_IS_NON_BLANK_SQL}, serial, NULL), true) AS first_filled"),
        expr(f"first(IF({_IS_NON_BLANK_SQL}, value, NULL), true) AS first_text"),
        expr("max(IF(opens = stays_open, serial * 2 + int(opens), NULL)) AS settled"),
        expr("collect_list(IF(opens AND NOT stays_open, serial, NULL)) AS flips"),
        expr("bool_or(opens) AS opens"),
    )
    toggle_count = expr(
        "size(filter(flips, serial -> settled IS NULL OR serial > settled div 2))"
    )
    return sorted(
        splits_df.withColumns(
            {"flips": toggle_count, "first_text": expr("left(first_text, 65536)")}
        ).collect()
    )


def _compute_split_offsets(summaries: list[Row]) -> Iterator[dict]:
    """Yield each split's offset from serials to line numbers, first data line and initial quote state."""
    lines_before = 0
    for file, splits in groupby(summaries, lambda split: split.file):
        in_quotes = has_header = False
        for split in splits:
            start = split.first
            if not has_header:
                has_header = split.first_filled is not None
                start = (
                    split.first_filled + 1 if has_header else split.first + split.lines
                )
            yield {
                "key": split.key,
                "shift": lines_before + 1 - start,
                "first": split.first,
                "start": start,
                "end": split.first + split.lines,
                "is_entered_inside": in_quotes,
                "is_tangled": in_quotes or split.opens,
            }
            lines_before += split.first + split.lines - start
            in_quotes = bool(
                ((in_quotes if split.settled is None else split.settled) + split.flips)
                % 2
            )
        if in_quotes:
            raise InvalidInput(f"{file} has a quote that is never closed")


def _with_line_numbers(lines_df: DataFrame, splits: list[dict]) -> DataFrame:
    """Add line numbers and drop headers. Each task looks up its few splits in a literal array."""
    task_splits = [
        []
        for _ in range(
            max((split["first"] >> _SERIAL_BITS for split in splits), default=0) + 1
        )
    ]
    for split in splits:
        task_splits[split["first"] >> _SERIAL_BITS].append(
            {"key": split["key"], "value": split}
        )
    split_lookup = from_json(
        lit(json.dumps(task_splits)),
        f"array<array<struct<key: long, value: {_SPLIT_SCHEMA}>>>",
    )
    local_splits = get(split_lookup, spark_partition_id())
    split = get(
        local_splits,
        array_position(local_splits["key"], xxhash64("file", "block")).cast("int") - 1,
    )["value"]
    line_number_sql = "IF(serial >= first AND serial < end, serial + shift, raise_error('the file splits have changed')) AS line"
    with_offsets_df = lines_df.select("*", inline_outer(array(split)))
    return with_offsets_df.selectExpr("*", line_number_sql).filter(
        "line >= coalesce(start + shift, 0)"
    )


def _parse_header(summaries: list[Row], path: str) -> list[str]:
    first_lines = {
        split.file: split.first_text
        for split in reversed(summaries)
        if split.first_text
    }
    headers = {
        tuple(next(csv.reader([line.partition("\r")[0] + "\n"])))
        for line in first_lines.values()
    }
    if len(headers) > 1:
        raise InvalidInput(f"the files of {path} differ in their header")
    if any("\n" in name for header in headers for name in header):
        raise InvalidInput(f"the header of {path} spans lines")
    return list(headers.pop()) if headers else []


def _find_multiline_record_lines(
    numbered_df: DataFrame, scratch: str | None
) -> DataFrame:
    """Return the lines of multiline records, with each record's starting line number in ``record``."""
    running_window = (
        Window.partitionBy("file", "block")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    initial_state = col("is_entered_inside").cast("int")
    last_reset = last(
        expr("IF(opens = stays_open, int(opens) + flips, NULL)"), ignorenulls=True
    )
    previous_state = last("is_inside").over(running_window.rowsBetween(-1, -1))
    multiline_df = materialize(
        numbered_df.filter("is_tangled")
        .withColumn(
            "flips", count_if(expr("opens AND NOT stays_open")).over(running_window)
        )
        .withColumn(
            "is_inside",
            (coalesce(last_reset.over(running_window), initial_state) + col("flips"))
            % 2,
        )
        .withColumn("was_inside", coalesce(previous_state, initial_state))
        .filter("is_inside + was_inside > 0")
        .withColumn(
            "own", F.max(expr("IF(was_inside = 0, line, 0)")).over(running_window)
        )
        .select("file", "block", "line", "value", "own"),
        scratch,
    )
    # A record continued from an earlier split is the last one started there. The broadcast has at most one row per split.
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = multiline_df.groupBy("file", "block").agg(
        F.max(F.max("own")).over(preceding_window).alias("carried")
    )
    joined_df = multiline_df.join(broadcast(carryover_df), ["file", "block"])
    return joined_df.select("line", "value", greatest("own", "carried").alias("record"))


def _merge_multiline_records(
    numbered_df: DataFrame, path: str, scratch: str | None
) -> DataFrame:
    """Return ``line`` and ``value``, with the lines of each multiline record concatenated into one row."""
    multiline_df = _find_multiline_record_lines(numbered_df, scratch)
    sizes_df = multiline_df.groupBy("record").agg(
        F.sum(octet_length("value") + 1).alias("size")
    )
    if oversized := sizes_df.filter(col("size") > _MAX_RECORD_BYTES).first():
        raise InvalidInput(
            f"{path} has a quote on line {oversized.record} that stays open for {oversized.size} bytes"
        )
    record_text = array_join(
        sort_array(collect_list(struct("line", "value")))["value"], "\n"
    )
    single_line_df = numbered_df.select("line", "value").join(
        multiline_df, "line", "left_anti"
    )
    return single_line_df.union(multiline_df.groupBy("record").agg(record_text))


def read_records(spark: SparkSession, path: str, scratch: str | None = None) -> Records:
    """Read records from a CSV file or a directory of CSV files with the same header.

    The input is scanned once eagerly and again when the rows are evaluated. Only splits containing multiline records
    are shuffled, and only those records are materialized under ``scratch``.
    """
    lines_df = _read_lines(spark, path)
    summaries = _collect_split_summaries(lines_df)
    header = _parse_header(summaries, path)
    splits = list(_compute_split_offsets(summaries))
    numbered_df = _with_line_numbers(lines_df, splits)
    has_multiline = any(split["is_tangled"] for split in splits)
    records_df = (
        _merge_multiline_records(numbered_df, path, scratch)
        if has_multiline
        else numbered_df
    ).filter(_IS_NON_BLANK_SQL)
    text_df = records_df.selectExpr(
        "line",
        "IF(endswith(value, '\\r'), left(value, length(value) - 1), value) AS text",
    )
    # Use a generator expression so the optimizer does not repeat the split for each column.
    return Records(
        header,
        text_df.selectExpr(
            "line", "text", f"explode(array({_SPLIT_FIELDS_SQL})) AS fields"
        ),
        has_multiline,
    )
