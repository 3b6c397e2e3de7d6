"""Ledger constraint checks: required fields, types, lengths, ranges, allowed values, primary keys and foreign keys.

Unlike staging, these checks don't normalize the raw text: ``" Completed "`` is not an allowed status.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    length,
    lit,
    struct,
    when,
)

from reckonry.functions.dates import date_literal
from reckonry.functions.parsing import null_if_empty, parse
from reckonry.model import MALFORMED, TEXT, Field, Table
from reckonry.operators.joins import lookup_join
from reckonry.operators.keys import find_duplicate_keys, find_orphan_keys
from reckonry.runtime.scratch import materialize
from reckonry.runtime.session import map_concurrently


def first_violated_rule(
    field: Field, value: Column, raw_text: Column | None = None, prefix: str = ""
) -> Column:
    """Return ``prefix`` plus the name of the first ``field`` rule that a typed value violates, or null if valid.

    Pass the ``raw_text`` the value was parsed from to distinguish parse failures from missing values.
    """
    null_rule = lit(f"{prefix}not_null")
    if raw_text is not None and field.dtype != TEXT:
        null_rule = when(raw_text != "", f"{prefix}type").otherwise(null_rule)
    rule = when(value.isNull(), null_rule)
    if field.max_length is not None:
        rule = rule.when(length(value) > field.max_length, f"{prefix}length")
    if field.minimum is not None:
        rule = rule.when(value < field.minimum, f"{prefix}range")
    if field.maximum is not None:
        rule = rule.when(value > field.maximum, f"{prefix}range")
    if field.allowed:
        rule = rule.when(~value.isin(*field.allowed), f"{prefix}allowed_value")
    return rule


def describe_violations(
    fields: Iterable[Field], typed_col: str | None = None
) -> Column:
    """Build a message such as ``quantity: range; status: not_null``, or an empty string if all fields are valid.

    If the columns hold raw text, ``typed_col`` names the struct column with the parsed values.
    """
    violations = (
        first_violated_rule(
            f,
            col(f"{typed_col}.{f.name}" if typed_col else f.name),
            col(f.name),
            f"{f.name}: ",
        )
        for f in fields
    )
    return concat_ws("; ", *violations)


def _evaluate_once(value: Column) -> Column:
    """Wrap an expression in a single-row generator so Spark doesn't re-evaluate it for each downstream filter."""
    return explode(array(value))


@cache
def _typed_row(table: Table) -> Column:
    return _evaluate_once(
        struct(
            *(
                parse(col(field.name), field.dtype).alias(field.name)
                for field in table.fields
            )
        )
    )


@cache
def _violated_rules_by_field(table: Table) -> dict[str, Column]:
    return {
        f.name: first_violated_rule(f, col(f"typed.{f.name}"), col(f.name))
        for f in table.fields
    }


@cache
def _describe_field_violations(table: Table) -> Column:
    return describe_violations(table.fields, "typed")


def validate_rows(raw: DataFrame, table: Table) -> DataFrame:
    """Add a ``typed`` struct of parsed values to raw rows, and a ``reason`` for rows that violate a field rule."""
    violations = _describe_field_violations(table)
    if MALFORMED in raw.columns:
        violations = when(col(MALFORMED).isNotNull(), "record: malformed").otherwise(
            violations
        )
    validated_df = raw.withColumn("typed", _typed_row(table)).withColumn(
        "reason", _evaluate_once(violations)
    )
    return validated_df.withColumn("reason", null_if_empty(col("reason")))


def as_typed(validated_df: DataFrame, table: Table) -> DataFrame:
    """Replace the raw text columns of validated rows with their typed values."""
    return validated_df.drop(*table.columns).select("*", "typed.*").drop("typed")


def as_typed_with_originals(validated_df: DataFrame, table: Table) -> DataFrame:
    """Like ``as_typed``, but preserve the raw text in an ``original`` array for rows that have a ``reason``."""
    original = when(col("reason").isNotNull(), array(*table.columns))
    return as_typed(validated_df.withColumn("original", original), table)


def get_rejected_raw_rows(typed_df: DataFrame, table: Table) -> DataFrame:
    """Return the rows from ``as_typed_with_originals`` that have a ``reason``, with their raw text restored."""
    raw_cols = {
        name: col("original")[index] for index, name in enumerate(table.columns)
    }
    return typed_df.filter("reason IS NOT NULL").withColumns(raw_cols).drop("original")


def sound_rows(raw: DataFrame, table: Table) -> DataFrame:
    """Return the rows that pass every field rule, with typed values and text fields unchanged."""
    return (
        as_typed(validate_rows(raw, table), table)
        .filter("reason IS NULL")
        .drop("reason")
    )


def faulty_rows(raw: DataFrame, table: Table) -> DataFrame:
    """Return the rows that violate a field rule, as raw text, with the rejection ``reason``."""
    return validate_rows(raw, table).filter("reason IS NOT NULL").drop("typed")


def _find_dangling_references(
    raw: DataFrame, key: str, raw_parents: DataFrame, stored_parents: DataFrame
) -> DataFrame:
    """Return ``key`` values whose parent is missing or arrives (``known_since``) after first use (``used_since``)."""
    parent_keys = raw_parents.select(
        key, col("delivery_date").alias("known_since")
    ).union(stored_parents.select(key, date_literal(date.min)))
    return (
        raw.select(key, col("delivery_date").alias("used_since"))
        .unionByName(parent_keys, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.min("used_since").alias("used_since"),
            F.min("known_since").alias("known_since"),
        )
        .filter(
            "used_since IS NOT NULL AND (known_since IS NULL OR used_since < known_since)"
        )
    )


def _find_table_violations(
    raw: Mapping[Table, DataFrame], stored: Mapping[Table, DataFrame], table: Table
) -> DataFrame:
    df = raw[table]
    rules = dict(_violated_rules_by_field(table))
    if parent := table.parent:
        dangling_refs = materialize(
            _find_dangling_references(df, parent.key, raw[parent], stored[parent])
        )
        df = lookup_join(df, dangling_refs, parent.key, "left")
        is_dangling = expr(
            "used_since IS NOT NULL AND (known_since IS NULL OR delivery_date < known_since)"
        )
        rules[parent.key] = coalesce(
            rules[parent.key], when(is_dangling, "foreign_key")
        )
    validated_df = df.withColumn("typed", _typed_row(table)).select(
        "line_id",
        null_if_empty(col(table.key)).alias("row_key"),
        *(rule.alias(name) for name, rule in rules.items()),
    )
    unpivoted_df = validated_df.unpivot(
        ["line_id", "row_key"], table.columns, "column_name", "rule"
    )
    return unpivoted_df.filter("rule IS NOT NULL").select(
        lit(table.name).alias("table_name"), "line_id", "column_name", "rule", "row_key"
    )


def constraint_violations(
    raw: Mapping[Table, DataFrame], stored: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return one row per invalid field value in the raw tables, with the first rule it violates.

    A foreign key must reference a parent that is stored or arrived in the same or an earlier delivery. The few
    dangling references are found from the keys alone, then a single scan per table checks all its rules. Duplicate
    keys are treated as corrections, not violations.
    """
    spark = next(iter(raw.values())).sparkSession
    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, partial(_find_table_violations, raw, stored), raw),
    )


def _check_table_integrity(
    tables: Mapping[Table, DataFrame], table: Table
) -> DataFrame:
    df = tables[table]

    def count_violations(
        invalid_keys: DataFrame, column_name: str, check_name: str
    ) -> DataFrame:
        return invalid_keys.selectExpr(
            f"'{column_name}' AS column_name",
            f"'{check_name}' AS check_name",
            "coalesce(sum(count), 0) AS faulty_rows",
        )

    violation_counts = [
        count(first_violated_rule(field, col(field.name))).alias(field.name)
        for field in table.fields
    ]
    counts_by_field = df.agg(*violation_counts).unpivot(
        [], table.columns, "column_name", "faulty_rows"
    )
    checks = [
        counts_by_field.select(
            "column_name", lit("field_rules").alias("check_name"), "faulty_rows"
        ),
        count_violations(find_duplicate_keys(df, table.key), table.key, "primary_key"),
    ]
    if table.parent:
        foreign_key = table.parent.key
        checks.append(
            count_violations(
                find_orphan_keys(df, foreign_key, tables[table.parent]),
                foreign_key,
                "foreign_key",
            )
        )
    return reduce(DataFrame.unionByName, checks).select(
        lit(table.name).alias("table_name"), "*"
    )


def check_ledger_integrity(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the rows that fail each integrity check in typed tables, such as those migrated from another system."""
    return reduce(
        DataFrame.unionByName,
        (_check_table_integrity(tables, table) for table in tables),
    )
