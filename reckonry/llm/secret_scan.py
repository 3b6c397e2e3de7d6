"""Detect and redact credentials, using a random forest to filter out false positives.

A high-recall regex extracts *candidates*: values assigned to names such as ``password``, passwords in URLs, private
keys and long mixed tokens. Most are checksums, identifiers or placeholders. A forest trained on labelled findings
classifies them by length, character class transitions, dictionary coverage, path and surrounding words.

The trees are compiled to ``IF`` expressions, so a scan is a single SQL projection with no Python UDF or shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

# Substrings of variable names that typically hold credentials.
_SECRET_NAME_PATTERN = (
    "passw|pwd|secret|token|api.?key|access.?key|private.?key|credential|auth|bearer"
)
# Keywords that indicate a non-secret value.
_BENIGN_WORD_PATTERN = r"commit|sha\d|md5|hash|checksum|digest|integrity|uuid|[ _]id\b|etag|base64|public|revision"
# Words commonly found in placeholders and identifiers.
_DICTIONARY = (
    "password passwd secret token key api access private public auth user admin root login account client server "
    "example sample dummy fake test demo mock placeholder redacted change replace insert enter your here default none "
    "null true false undefined required optional string value name config setting env environ get set create update "
    "delete read write load request response handler manager factory service controller provider builder session "
    "file path data base index main source build docs image static assets version release report local host http"
).split()
# Documented formats of widely used credentials.
_KNOWN_FORMATS = (
    r"(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    r"gh[pousr]_[0-9A-Za-z]{36}",
    r"glpat-[\w-]{20}",
    r"xox[abprs]-\d{6}",
    r"[sr]k_live_[0-9A-Za-z]{24}",
    r"AIza[\w-]{35}",
    r"-----BEGIN",
)
# Path categories: tests and documentation, generated files, and configuration.
_PATH_PATTERNS = (
    "test|spec|fixture|mock|example|docs?/|readme",
    r"lock|\.sum|\.min\.|vendor",
    r"\.env|conf|deploy",
)
# The first pattern matches runs of one character class to count transitions; the rest match individual classes.
_CHAR_CLASS_PATTERNS = (
    "[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++",
    "[0-9]",
    "[A-Z]",
    "[0-9a-f]",
    "[_./-]",
    r"[$<({\[%*]",
)

_CONTEXT_CHARACTERS = 48
# Value prefixes. Anchoring on a rare character and using a lookbehind is much cheaper than searching for the names.
_URL_PREFIX_PATTERN = r"://[^\s:/@]{1,64}+:"
_ASSIGNMENT_PREFIX_PATTERN = rf"""[:=](?<=(?i:{_SECRET_NAME_PATTERN})[\w-]{{0,16}}["']?[ \t]{{0,4}}[:=])[=>]?+[ \t]{{0,4}}+["']?+"""
_CANDIDATE_PATTERN = "|".join(
    (
        rf"{_URL_PREFIX_PATTERN}[^\s@/]{{4,}}+(?=@)",
        rf"""{_ASSIGNMENT_PREFIX_PATTERN}(?!-----|(?i:bearer|basic) )[^\s"',;]{{6,}}(?<![.)])""",
        r"-----BEGIN[A-Z ]{0,20} PRIVATE KEY-----[\w\s+/=\\:,.]*+(?:-----END[A-Z ]{0,20} PRIVATE KEY-----)?",
        r"""(?<![\w+/-])(?=[\w+/-]{20})(?=[A-Z]?+[a-z_+/-]*+[A-Z\d])[\w+/-]++(?![ \t]?[:=][ \t]?["']?\w)={0,2}""",
    )
)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _features_sql() -> str:
    """Build SQL for the feature array of a ``finding`` struct (``value``, ``before``, ``after``, ``path``)."""

    def match_ratio(pattern: str) -> str:
        return f"regexp_count(finding.value, {_quote_sql_string(pattern)}) / length(finding.value)"

    def has_match(text_sql: str, pattern: str) -> str:
        return f"int({text_sql} RLIKE {_quote_sql_string(pattern)})"

    dictionary_sql = _quote_sql_string(
        "|".join(sorted(_DICTIONARY, key=len, reverse=True))
    )
    context_sql = "lower(concat(finding.before, ' ', finding.after))"
    features = (
        "length(finding.value)",
        *map(match_ratio, _CHAR_CLASS_PATTERNS),
        "size(array_distinct(split(finding.value, '')))",
        f"1 - length(regexp_replace(lower(finding.value), {dictionary_sql}, '')) / length(finding.value)",
        has_match("finding.value", "|".join(_KNOWN_FORMATS)),
        *(
            has_match("lower(finding.path)", path_pattern)
            for path_pattern in _PATH_PATTERNS
        ),
        has_match(
            "finding.before",
            rf"(?:{_URL_PREFIX_PATTERN}|{_ASSIGNMENT_PREFIX_PATTERN}|(?i:bearer|basic) )\z",
        ),
        has_match(
            "lower(finding.before)", rf"(?:{_BENIGN_WORD_PATTERN})[^\n]{{0,8}}\z"
        ),
        has_match(context_sql, _SECRET_NAME_PATTERN),
        has_match(context_sql, _BENIGN_WORD_PATTERN),
    )
    return f"array({', '.join(f'double({feature})' for feature in features)})"


@dataclass(frozen=True)
class SecretForest:
    """A JSON-serializable forest. Each tree is SQL over the ``features`` array that returns 1 for a secret, else 0."""

    trees: list[str]

    def score(self) -> str:
        """Build SQL for the fraction of trees that classify ``finding`` as a secret."""
        return _let(
            "features",
            _features_sql(),
            f"({' + '.join(self.trees)}) / {len(self.trees)}",
        )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree of an MLlib debug string to SQL."""
    line = next(lines)
    if not (split := re.search(r"If \(feature (\d+) <= (\S+)\)", line)):
        return str(round(float(line.rpartition(" ")[2])))
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"IF(features[{split[1]}] <= {split[2]}D, {left_sql}, {right_sql})"


def _finding_struct(findings: DataFrame) -> Column:
    fields = (
        coalesce(findings[name], lit("")).alias(name)
        for name in ("value", "before", "after", "path")
    )
    return struct(*fields).alias("finding")


def train_forest(
    findings: DataFrame, *, max_findings: int = 50_000, trees: int = 25, depth: int = 10
) -> SecretForest:
    """Train a forest on a random sample of at most ``max_findings`` labelled findings.

    ``findings`` is the output of ``extract_candidates`` with a boolean ``is_secret`` label. Rows without a label or a
    value are dropped. Raises ``ValueError`` if no rows remain.
    """
    labelled_df = findings.filter(col("is_secret").isNotNull() & (length("value") > 0))
    sample_df = (
        labelled_df.select(_finding_struct(labelled_df), "is_secret")
        .orderBy(xxhash64("finding"))
        .limit(max_findings)
    )
    if labelled_df.isEmpty():
        raise ValueError("there are no labelled findings to learn from")
    features = array_to_vector(expr(_let("finding", "finding", _features_sql())))
    training_df = sample_df.select(
        features.alias("features"), col("is_secret").cast("double").alias("label")
    ).cache()
    try:
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, maxBins=64, seed=0
        ).fit(training_df)
    finally:
        training_df.unpersist()
    return SecretForest(
        [
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in forest.trees
        ]
    )


def _split_on_candidates(docs: DataFrame, path_col: str | None) -> DataFrame:
    """Return each ``row`` with its ``pieces``: one per candidate, holding the preceding ``gap`` and the ``finding``.

    A final piece holds the trailing text and a null finding. The array is empty if the text has no candidates.
    """
    prefix_sql = _quote_sql_string(
        f"^(?:{_URL_PREFIX_PATTERN}|[:=][=>]?+[ \\t]{{0,4}}+[\"']?+)"
    )
    finding_sql = f"""named_struct(
        'value', substr(matches[i], length(gap) - length(gaps[i]) + 1),
        'before', right(gap, {_CONTEXT_CHARACTERS}),
        'after', left(gaps[i + 1], {_CONTEXT_CHARACTERS}),
        'path', path)"""
    piece_sql = _let(
        "gap",
        f"concat(gaps[i], coalesce(regexp_extract(get(matches, i), {prefix_sql}, 0), ''))",
        f"named_struct('gap', gap, 'finding', IF(i < size(matches), {finding_sql}, NULL))",
    )
    pieces_sql = _let(
        "gaps",
        f"split(text, {_quote_sql_string(_CANDIDATE_PATTERN)})",
        f"transform(gaps, (unused, i) -> {piece_sql})",
    )
    matches_sql = (
        f"regexp_extract_all(text, {_quote_sql_string(_CANDIDATE_PATTERN)}, 0)"
    )
    pieces_sql = _let(
        "matches", matches_sql, f"IF(size(matches) > 0, {pieces_sql}, array())"
    )
    path = coalesce(col(path_col).cast("string"), lit("")) if path_col else lit("")
    input_df = docs.select(struct("*").alias("row"), "text", path.alias("path"))
    # The generator stops the optimizer from inlining the regex scan wherever its result is referenced.
    return input_df.selectExpr("row", f"explode(array({pieces_sql})) AS pieces")


def _locate_candidates(docs: DataFrame, path_col: str | None) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``finding`` for each candidate.

    Offsets use block sums (square root decomposition) to limit the cost for documents with many candidates.
    """

    def sum_slice(values: str, offset: str, count: str) -> str:
        return f"aggregate(slice({values}, {offset} + 1, {count}), 0L, (total, value) -> total + value)"

    sizes_sql = "transform(pieces, piece -> length(piece.gap) + coalesce(length(piece.finding.value), 0))"
    block_sums_sql = f"transform(sequence(0, size(pieces), stride), first -> {sum_slice('sizes', 'first', 'stride')})"
    start_sql = f"{sum_slice('strides', '0', 'int(i div stride)')} + {sum_slice('sizes', 'i - i % stride', 'i % stride')}"
    located_sql = f"transform(pieces, (piece, i) -> struct({start_sql} + length(piece.gap) AS start, piece.finding AS finding))"
    located_sql = _let(
        "sizes",
        sizes_sql,
        _let(
            "stride",
            "int(sqrt(size(pieces))) + 1",
            _let("strides", block_sums_sql, located_sql),
        ),
    )
    return (
        _split_on_candidates(docs, path_col)
        .selectExpr("row.doc_id", f"inline({located_sql})")
        .filter("finding IS NOT NULL")
    )


def extract_candidates(docs: DataFrame, path_col: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``start``, ``value``, ``before``, ``after`` and ``path`` per candidate, for hand labelling."""
    return _locate_candidates(docs, path_col).select("doc_id", "start", "finding.*")


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``start``, ``length``, ``value_sha256``, ``score`` and ``is_secret``.

    Offsets are zero-based, in code points, and the raw value is not returned. ``path_col`` names a column with each
    document's file path or source; nulls in it are treated as empty. Null and empty texts have no candidates, and
    texts are never truncated. Null and duplicate ids pass through, other columns are ignored, and empty input
    produces empty output.
    """
    scored_df = _locate_candidates(docs, path_col).selectExpr(
        "doc_id",
        "start",
        "length(finding.value) AS length",
        "sha2(finding.value, 256) AS value_sha256",
        f"{forest.score()} AS score",
    )
    return scored_df.withColumn("is_secret", col("score") >= threshold)


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str | None = None,
    threshold: float = 0.5,
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace each secret that ``scan_secrets`` detects with ``mask``, preserving all rows, columns and null texts."""
    value_sql = f"IF(finding IS NULL, '', IF({forest.score()} >= {threshold}, {_quote_sql_string(mask)}, finding.value))"
    redacted_sql = f"array_join(transform(pieces, piece -> concat(piece.gap, {_let('finding', 'piece.finding', value_sql)})), '')"
    text = when(size("pieces") > 0, expr(redacted_sql)).otherwise(col("row.text"))
    return (
        _split_on_candidates(docs, path_col)
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )
