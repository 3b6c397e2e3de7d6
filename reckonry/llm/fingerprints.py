"""Document fingerprints as invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011), in pure Spark SQL.

Each distinct paragraph has a 64-bit digest, which is inserted into one cell in each of three tables. A cell stores a
count, the XOR of its digests and the XOR of their checksums. Subtracting one version's sketch from another's cancels
their shared digests. A *pure* cell, which has a single digest left, is detected by its checksum, and removing that
digest from its other cells exposes more pure cells. This *peeling* recovers the differing paragraphs, regardless of
text length.

A fingerprint is a fixed-size sketch that can decode about a dozen differences. If there are more, text comparison
retries with larger sketches. All operations are row-local, so no shuffle is needed.

A paragraph is a non-blank line with surrounding whitespace trimmed. Order and duplicates are ignored.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    forall,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reckonry.runtime.session import configured

FINGERPRINT_WIDTH = 8

_NUM_TABLES = 3
_SKETCH_TYPE = "array<struct<count: int, digests: long, checks: int>>"
_LOW_32_MASK = 2**32 - 1
_PEELING_STEPS, _RETRIES = 48, 12
# Peeling needs 1.23 cells per difference asymptotically. The first retry adds headroom for small diffs and underestimates.
_CELLS_PER_DIFFERENCE = 2.2
# Spark resolves nested lambdas one at a time, and hits the default iteration limit before the innermost ones here.
_ANALYZER_CONF = {"spark.sql.analyzer.maxIterations": "1000"}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def split_paragraphs(text: Column) -> Column:
    """Split a text into paragraphs. A paragraph's digest is its ``xxhash64``."""
    lines = transform(
        split(coalesce(text, lit("")), "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    return array_remove(lines, "")


def _hash_paragraphs(text: Column) -> Column:
    return array_distinct(
        transform(split_paragraphs(text), lambda paragraph: xxhash64(paragraph))
    )


def _make_cell(count: Column, digests: Column, checksums: Column) -> Column:
    return struct(
        count.alias("count"), digests.alias("digests"), checksums.alias("checks")
    )


def _subtract_cell(cell: Column, other: Column) -> Column:
    return _make_cell(
        cell["count"] - other["count"],
        cell["digests"].bitwiseXOR(other["digests"]),
        cell["checks"].bitwiseXOR(other["checks"]),
    )


def _remove_items(sketch: Column, items: Column, width: Column) -> Column:
    """Subtract each of ``items`` (single-digest cells) from the three cells it hashes to.

    Each assignment of an item to a cell is encoded as ``cell << 32 | item``, with item 0 as a sentinel marking the
    start of each cell. Sorting groups the items by cell, so the cost grows with cells plus items, not their product.
    """

    def encode_entries(table_index: int) -> Column:
        def encode_entry(item: Column, i: Column) -> Column:
            return (
                shiftleft(
                    table_index * width
                    + pmod(xxhash64(item["digests"], lit(table_index)), width),
                    32,
                )
                + i
                + 1
            )

        return transform(items, encode_entry)

    def update_cells(entries: Column) -> Column:
        def update_cell(cell: Column, start: Column, next_start: Column) -> Column:
            cell_entries = F.slice(entries, start + 2, next_start - start - 1)
            updated = aggregate(
                cell_entries,
                cell,
                lambda acc, entry: _subtract_cell(
                    acc, items[entry.bitwiseAND(_LOW_32_MASK) - 1]
                ),
            )
            return when(next_start == start + 1, cell).otherwise(updated)

        indices = sequence(lit(0), size(entries) - 1)
        return _let(
            F.filter(indices, lambda i: entries[i].bitwiseAND(_LOW_32_MASK) == 0),
            lambda starts: transform(
                sketch, lambda cell, i: update_cell(cell, starts[i], starts[i + 1])
            ),
        )

    sentinels = sequence(
        lit(0).cast("long"), shiftleft(size(sketch).cast("long"), 32), lit(2**32)
    )
    return _let(
        sort_array(concat(sentinels, *map(encode_entries, range(_NUM_TABLES)))),
        update_cells,
    )


def _build_sketch(digests: Column, width: Column) -> Column:
    empty_sketch = array_repeat(
        _make_cell(lit(0), lit(0).cast("long"), lit(0)), _NUM_TABLES * width
    )
    negated = transform(
        digests, lambda digest: _make_cell(lit(-1), digest, F.hash(digest))
    )
    return _let(
        empty_sketch,
        lambda sketch: _let(negated, lambda items: _remove_items(sketch, items, width)),
    )


def _serialise_sketch(sketch: Column) -> Column:
    def serialise_cell(cell: Column) -> Column:
        return concat_ws(":", cell["count"], F.hex(cell["digests"]), cell["checks"])

    return array_join(transform(sketch, serialise_cell), " ")


def _parse_sketch(fingerprint: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        return _make_cell(
            fields[0].cast("int"),
            conv(fields[1], 16, -10).cast("long"),
            fields[2].cast("int"),
        )

    return transform(
        split(fingerprint, " "), lambda cell_str: _let(split(cell_str, ":"), parse_cell)
    )


def _pure_cells(sketch: Column) -> Column:
    """Return the cells that hold exactly one digest, deduplicated by digest."""
    pure = F.filter(
        sketch,
        lambda cell: (F.abs(cell["count"]) == 1)
        & (F.hash(cell["digests"]) == cell["checks"]),
    )

    def deduplicate(cells: Column) -> Column:
        return F.filter(
            cells,
            lambda cell, i: (i == 0)
            | (cell["digests"] != get(cells, i - 1)["digests"]),
        )

    return _let(sort_array(pure), deduplicate)


def _peel_sketch(diff_sketch: Column, width: Column) -> Column:
    """Decode a difference sketch into single-digest cells, or return null if it cannot be fully peeled."""

    def build_state(sketch: Column, decoded: Column) -> Column:
        return _let(
            sketch,
            lambda cells: struct(
                cells.alias("cells"),
                _pure_cells(cells).alias("pure"),
                decoded.alias("found"),
            ),
        )

    def peel_once(state: Column, _: Column) -> Column:
        next_state = build_state(
            _remove_items(state["cells"], state["pure"], width),
            concat(state["found"], state["pure"]),
        )
        return when(size(state["pure"]) == 0, state).otherwise(next_state)

    def extract_result(state: Column) -> Column:
        is_empty = forall(
            state["cells"], lambda cell: (cell["count"] == 0) & (cell["digests"] == 0)
        )
        return when(is_empty, state["found"])

    steps = array_repeat(lit(0), _PEELING_STEPS)
    return aggregate(
        steps,
        build_state(diff_sketch, array().cast(_SKETCH_TYPE)),
        peel_once,
        extract_result,
    )


def _table_total(sketch: Column) -> Column:
    return (
        aggregate(sketch["count"], lit(0.0), lambda acc, count: acc + count)
        / _NUM_TABLES
    )


def _estimate_diff_size(diff_sketch: Column) -> Column:
    """Estimate a difference sketch's size from its counts, which vary like a random walk with one step per digest."""
    sum_squares = (
        aggregate(
            diff_sketch["count"], lit(0.0), lambda acc, count: acc + F.pow(count, 2)
        )
        / _NUM_TABLES
    )
    net_count = _table_total(diff_sketch)
    return greatest(
        (FINGERPRINT_WIDTH * sum_squares - F.pow(net_count, 2))
        / (FINGERPRINT_WIDTH - 1),
        F.abs(net_count),
    )


def _build_comparison(decoded: Column, first_sketch: Column, width: Column) -> Column:
    removed = F.filter(decoded, lambda item: item["count"] > 0)["digests"]
    added = F.filter(decoded, lambda item: item["count"] < 0)["digests"]
    union_size = _table_total(first_sketch) + array_size(added)
    similarity = when(union_size == 0, 1.0).otherwise(
        (union_size - array_size(decoded)) / union_size
    )
    return struct(
        removed.alias("removed"),
        added.alias("added"),
        similarity.alias("likeness"),
        width.alias("width"),
    )


def _build_version(text: Column) -> Column:
    """Build a struct of a text's paragraph ``digests`` and its fingerprint ``sketch``."""
    return _let(
        _hash_paragraphs(text),
        lambda digests: struct(
            digests.alias("digests"),
            _build_sketch(digests, lit(FINGERPRINT_WIDTH)).alias("sketch"),
        ),
    )


def _reconcile_versions(first: Column, second: Column) -> Column:
    """Decode the diff of two fingerprints. On failure, retry at the estimated diff size, then keep doubling the width."""

    def run_attempt(previous: Column, attempt: Column) -> Column:
        width = previous["next_width"]
        sketches = transform(
            array(first, second),
            lambda version: when(attempt == 0, version["sketch"]).otherwise(
                _build_sketch(version["digests"], width)
            ),
        )

        def try_decode(diff_sketch: Column) -> Column:
            estimated_width = when(
                attempt == 0,
                _estimate_diff_size(diff_sketch) * _CELLS_PER_DIFFERENCE / _NUM_TABLES,
            )
            next_width = greatest(2 * width, estimated_width.cast("int"))
            return struct(
                _peel_sketch(diff_sketch, width).alias("found"),
                width.alias("width"),
                next_width.alias("next_width"),
            )

        next_state = _let(
            _let(sketches, lambda pair: zip_with(pair[0], pair[1], _subtract_cell)),
            try_decode,
        )
        return when(previous["found"].isNotNull(), previous).otherwise(next_state)

    initial_state = struct(
        lit(None).cast(_SKETCH_TYPE).alias("found"),
        lit(0).alias("width"),
        lit(FINGERPRINT_WIDTH).alias("next_width"),
    )
    final_state = aggregate(sequence(lit(0), lit(_RETRIES)), initial_state, run_attempt)
    return _let(
        final_state,
        lambda state: _build_comparison(
            state["found"], first["sketch"], state["width"]
        ),
    )


def _with_column_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator, which prevents the optimizer from inlining its expression at each use."""
    with configured(df.sparkSession, _ANALYZER_CONF):
        return df.withColumn(name, explode(array(value)))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, a string under 1 KB, for every row.

    Null text is treated as empty and long texts are never truncated. Rows are processed independently, so null and
    duplicate ids pass through. Other columns are ignored. Empty input gives empty output.
    """
    sketch = _build_version(col("text"))["sketch"]
    return _with_column_barrier(docs, "fingerprint", _serialise_sketch(sketch)).select(
        "doc_id", "fingerprint"
    )


def compare_fingerprints(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Add a ``change`` struct describing how two texts differ, using only their fingerprint columns.

    ``removed`` and ``added`` are paragraph digests, ``likeness`` is the Jaccard similarity of the paragraph sets
    (1 if both are empty), and ``width`` is the number of cells per table. The first three are null if the texts
    differ in more paragraphs than a fingerprint can decode; use ``compare_versions`` in that case.
    """
    width = lit(FINGERPRINT_WIDTH)

    def compare_to_second(sketch: Column) -> Column:
        decoded = _peel_sketch(
            zip_with(sketch, _parse_sketch(col(second_col)), _subtract_cell), width
        )
        return _let(decoded, lambda items: _build_comparison(items, sketch, width))

    both_not_null = isnotnull(first_col) & isnotnull(second_col)
    return _with_column_barrier(
        df,
        "change",
        when(both_not_null, _let(_parse_sketch(col(first_col)), compare_to_second)),
    )


def compare_versions(docs: DataFrame, version_cols: Sequence[str]) -> DataFrame:
    """Replace ``text`` with its ``fingerprint``, and each text column in ``version_cols`` with its diff from ``text``.

    Each diff is the struct from ``compare_fingerprints``, computed with sketches enlarged as needed, plus that
    version's ``fingerprint``. Edge cases are handled as in ``fingerprint_documents``, but other columns pass through,
    except that an existing ``fingerprint`` column is overwritten.
    """

    def compare_all(base: Column) -> Column:
        def compare_to_base(other: Column) -> Column:
            fingerprint = _serialise_sketch(other["sketch"])
            return _let(
                _reconcile_versions(base, other),
                lambda comparison: comparison.withField("fingerprint", fingerprint),
            )

        diffs = transform(
            transform(array(*version_cols).cast("array<string>"), _build_version),
            compare_to_base,
        )
        return struct(
            _serialise_sketch(base["sketch"]).alias("own"), diffs.alias("versions")
        )

    df = _with_column_barrier(
        docs, "fingerprint", _let(_build_version(col("text")), compare_all)
    )
    changes = {
        name: col("fingerprint.versions")[i] for i, name in enumerate(version_cols)
    }
    return df.withColumns(changes | {"fingerprint": col("fingerprint.own")}).drop(
        "text"
    )
