"""Initialize the ledger in a store and commit changes to it."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from reckonry.model import REVIEW_LOG, REVIEW_LOG_SCHEMA, TABLES, Table
from reckonry.operators.audit import row_totals
from reckonry.operators.constraints import sound_rows
from reckonry.operators.joins import lookup_join
from reckonry.operators.keys import find_orphan_keys
from reckonry.operators.merging import find_rows_to_insert
from reckonry.plans.upserts import adopt_table
from reckonry.plans.views import bind_session_views, refresh_views
from reckonry.runtime.scratch import materialize, temporary_folder
from reckonry.runtime.session import create_empty_dataframe
from reckonry.sources.store import Draft, Store, Version


def begin_ledger_draft(store: Store) -> Draft:
    """Begin a draft, creating the ledger tables and review log if missing. Existing tables are preserved."""
    draft = store.begin()
    for table in TABLES:
        draft.ensure(table.name, table.schema)
    draft.ensure(REVIEW_LOG, REVIEW_LOG_SCHEMA)
    return draft


def commit_ledger(draft: Draft, **notes: object) -> Version:
    """Publish a ledger draft and refresh the store's views to point at the new version."""
    version = draft.publish(**notes)
    refresh_views(version)
    return version


def read_ledger(version: Version) -> dict[Table, DataFrame]:
    return {table: version.read(table.name) for table in TABLES}


def adopt_ledger(
    store: Store, paths: Mapping[Table, str], reviews: str | None = None
) -> Version:
    """Bootstrap a store from existing Parquet tables. Sources are never modified, and copied only if partitioned."""
    draft = begin_ledger_draft(store)
    if draft.number:
        raise FileExistsError(f"{store.root} already holds a ledger")
    for table, path in paths.items():
        adopt_table(draft, table, path)
    if reviews:
        draft.adopt(REVIEW_LOG, reviews, REVIEW_LOG_SCHEMA)
    return draft.publish()


def _insert_if_absent(draft: Draft, table: Table, raw: DataFrame) -> DataFrame:
    """Append and return the valid rows of ``raw``, skipping orphan rows and keys that already exist."""
    with temporary_folder(draft.store.spark, "references") as scratch_dir:
        if parent := table.parent:
            orphan_keys = materialize(
                find_orphan_keys(raw, parent.key, draft.read(parent.name)), scratch_dir
            )
            raw = lookup_join(raw, orphan_keys, parent.key, "left_anti")
        return draft.append(
            table.name,
            find_rows_to_insert(
                draft.read(table.name), sound_rows(raw, table), table.key
            ),
        )


def initialize_ledger(
    store: Store,
    seed_data: Mapping[Table, DataFrame] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create missing tables, insert the raw ``seed_data`` rows (parent tables first) and register the views.

    A seed row is inserted only if it satisfies every field constraint, its parent exists and its key is new. Existing
    rows never change, so reruns are idempotent. Returns each table's row counts (before, added, after) and total amount.

    Temporary views are refreshed by the jobs that this session runs on the store. If ``database`` names a database in
    the Spark catalog, persistent views are also created there and refreshed by subsequent jobs from any session.
    """
    draft = begin_ledger_draft(store)
    summaries = []
    for table in TABLES:
        has_seed_data = seed_data and table in seed_data
        inserted = (
            _insert_if_absent(draft, table, seed_data[table])
            if has_seed_data
            else create_empty_dataframe(store.spark, table.schema)
        )
        totals = row_totals(table.name, draft.read(table.name), table.amount_column)
        summaries.append(
            totals.withColumn("rows_added", inserted.select(count("*")).scalar())
        )
    bind_session_views(store)
    commit_ledger(draft, **({"view_database": database} if database else {}))
    return reduce(DataFrame.unionByName, summaries).selectExpr(
        "table_name",
        "row_count - rows_added AS rows_before",
        "rows_added",
        "row_count AS rows_after",
        "total",
    )
