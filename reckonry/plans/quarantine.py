"""Permissive loads: load valid rows and quarantine the rest with their raw text and rejection reason."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from reckonry.model import TABLES, Table
from reckonry.operators.constraints import (
    faulty_rows,
    as_typed_with_originals,
    get_rejected_raw_rows,
    validate_rows,
    sound_rows,
)
from reckonry.operators.joins import lookup_join
from reckonry.operators.keys import find_orphan_keys
from reckonry.operators.merging import upsert_with_changes
from reckonry.plans.ledger import begin_ledger_draft, commit_ledger, read_ledger
from reckonry.plans.upserts import replace_table, upsert_rows
from reckonry.runtime.scratch import materialize, temporary_folder
from reckonry.runtime.session import map_concurrently, run_concurrently
from reckonry.sources.store import Draft, Store, Version

OUTCOMES = "load_outcomes"


def quarantine_table_name(table: Table) -> str:
    return f"quarantined_{table.name}"


def _merge_table_name(table: Table) -> str:
    return f"merged_{table.name}"


def _write_quarantine(
    draft: Draft, table: Table, refused: DataFrame, batch_name: str
) -> None:
    """Quarantine a batch's rejected rows, replacing any from an earlier attempt at the same batch."""
    name = quarantine_table_name(table)
    batch_df = refused.withColumn("batch", lit(batch_name))
    draft.ensure(name, batch_df.schema)
    existing_df = draft.read(name)
    is_same_batch = col("batch") == batch_name
    if existing_df.filter(is_same_batch).isEmpty():
        draft.append(
            name, existing_df.limit(0).unionByName(batch_df, allowMissingColumns=True)
        )
    else:
        draft.replace(
            name,
            existing_df.filter(~is_same_batch).unionByName(
                batch_df, allowMissingColumns=True
            ),
        )


def _orphan_reason(table: Table) -> str | None:
    return table.parent and f"{table.parent.key}: foreign_key"


def _validate_with_foreign_keys(
    raw_df: DataFrame, table: Table, parent_dfs: Sequence[DataFrame], scratch: str
) -> DataFrame:
    """Return typed rows, with the rejection ``reason`` and ``original`` values set on invalid rows.

    Orphan keys are found first, using only the key columns. There are usually few, so full rows are not shuffled.
    """
    if table.parent:
        foreign_key = table.parent.key
        orphan_keys_df = materialize(
            find_orphan_keys(raw_df, foreign_key, *parent_dfs), scratch
        )
        orphan_reasons_df = orphan_keys_df.select(
            foreign_key, lit(_orphan_reason(table)).alias("orphan_reason")
        )
        validated_df = validate_rows(
            lookup_join(raw_df, orphan_reasons_df, foreign_key, "left"), table
        )
        validated_df = validated_df.withColumn(
            "reason", coalesce("reason", "orphan_reason")
        ).drop("orphan_reason")
    else:
        validated_df = validate_rows(raw_df, table)
    return materialize(as_typed_with_originals(validated_df, table), scratch)


def _classify_load_outcomes(
    validated_df: DataFrame, existing_df: DataFrame, table: Table, scratch: str
) -> DataFrame:
    """Label each row with its load outcome.

    Only existing or duplicate keys are looked up, because all other valid rows are inserts.
    """
    valid_keys_df = validated_df.filter("reason IS NULL").select(table.key, "line_id")
    conflicting_keys_df = (
        valid_keys_df.unionByName(
            existing_df.select(table.key), allowMissingColumns=True
        )
        .groupBy(table.key)
        .agg(
            F.max("line_id").alias("last_line"),
            count("line_id").alias("lines"),
            count("*").alias("rows"),
        )
        .filter("rows > 1")
    )
    merge_outcome = when(expr("line_id < last_line"), "superseded").when(
        expr("lines < rows"), "replaced"
    )
    outcome = (
        when(col("reason").isNull(), merge_outcome.otherwise("inserted"))
        .when(col("reason") == _orphan_reason(table), "missing_parent")
        .otherwise("invalid_field")
    )
    return lookup_join(
        validated_df, materialize(conflicting_keys_df, scratch), table.key, "left"
    ).select(lit(table.name).alias("table_name"), "line_id", outcome.alias("outcome"))


def _validate_in_dependency_order(
    raw_dfs: Mapping[Table, DataFrame], draft: Draft, scratch: str
) -> dict[Table, DataFrame]:
    """Validate parent tables first. Each foreign key must match an existing row or a valid row in the same batch."""
    validated_dfs = {}
    for table in sorted(raw_dfs, key=TABLES.index):
        parent_dfs = [draft.read(table.parent.name)] if table.parent else []
        if table.parent in validated_dfs:
            parent_dfs.append(validated_dfs[table.parent].filter("reason IS NULL"))
        validated_dfs[table] = _validate_with_foreign_keys(
            raw_dfs[table], table, parent_dfs, scratch
        )
    return validated_dfs


def load_with_quarantine(
    store: Store, raw_dfs: Mapping[Table, DataFrame], batch_name: str
) -> Version:
    """Load rows that satisfy all ledger constraints and quarantine the rest. Rejections cascade to child rows.

    ``OUTCOMES`` records for each input row whether it was ``inserted``, ``replaced`` an existing row, was
    ``superseded`` by a later row, or was quarantined for an ``invalid_field`` or a ``missing_parent``.
    """
    draft = begin_ledger_draft(store)
    with temporary_folder(store.spark, "batch") as scratch:
        validated_dfs = _validate_in_dependency_order(raw_dfs, draft, scratch)
        existing_dfs = read_ledger(draft)

        def write_outcomes() -> None:
            outcome_dfs = map_concurrently(
                store.spark,
                lambda t: _classify_load_outcomes(
                    validated_dfs[t], existing_dfs[t], t, scratch
                ),
                validated_dfs,
            )
            draft.replace(OUTCOMES, reduce(DataFrame.unionByName, outcome_dfs))

        write_tasks = [write_outcomes]
        for table, df in validated_dfs.items():
            valid_df, rejected_df = df.filter("reason IS NULL"), get_rejected_raw_rows(
                df, table
            )
            write_tasks.append(partial(upsert_rows, draft, table, valid_df, "line_id"))
            write_tasks.append(
                partial(_write_quarantine, draft, table, rejected_df, batch_name)
            )
        run_concurrently(store.spark, *write_tasks)
    return commit_ledger(draft)


def upsert_table(
    store: Store, table: Table, raw_df: DataFrame, batch_name: str
) -> Version:
    """Upsert valid rows into one table without checking foreign keys, keeping the last row for each key."""
    draft = begin_ledger_draft(store)
    merged_df = upsert_with_changes(
        draft.read(table.name), sound_rows(raw_df, table), table.key
    )
    run_concurrently(
        store.spark,
        lambda: replace_table(draft, _merge_table_name(table), table, merged_df),
        lambda: _write_quarantine(draft, table, faulty_rows(raw_df, table), batch_name),
    )
    draft.project(table.name, _merge_table_name(table), table.columns)
    return commit_ledger(draft)


def read_with_changes(version: Version, table: Table) -> DataFrame:
    """Read the result of the table's last ``upsert_table`` call, including each row's ``change_type``."""
    return version.read(_merge_table_name(table))
