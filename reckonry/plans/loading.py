"""Atomic delivery loads into the ledger, with an audit log of every attempt.

The new tables, the exports and the ``success`` event are published in a single commit. A run that stops earlier
changes only the log and is never recorded as successful. Each event is stored in the notes of its version.
"""

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import Future
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, StructType

from reckonry.errors import InvalidInput
from reckonry.model import (
    ORDERS,
    PAYMENTS,
    RUN_EVENT_SCHEMA,
    TABLES,
    TEXT,
    Table,
    build_schema,
)
from reckonry.operators.audit import run_history
from reckonry.operators.constraints import as_typed, validate_rows
from reckonry.operators.issues import Reconcile, kpis_and_issues
from reckonry.operators.joins import fits_broadcast, sift, anti_join_aggregate
from reckonry.operators.keys import find_orphan_keys
from reckonry.plans.exports import export_ledger
from reckonry.plans.ledger import begin_ledger_draft, commit_ledger
from reckonry.plans.upserts import parquet_options, upsert_rows
from reckonry.runtime import files
from reckonry.runtime.scratch import materialize, materialize_measured, temporary_folder
from reckonry.runtime.session import (
    map_concurrently,
    in_background,
    create_empty_dataframe,
    run_concurrently,
)
from reckonry.sources.csv_files import read_delivered
from reckonry.sources.store import Draft, Store, Version

_LOG_SCHEMA = StructType(
    [*RUN_EVENT_SCHEMA, *build_schema(delivery=TEXT, is_settled=BooleanType())]
)
_ROOT_TABLES = [table for table in TABLES if not table.parent]
_CHILD_TABLES = [table for table in TABLES if table.parent]

# Writes a batch into one table of a draft, like ``upsert_rows``.
type Upsert = Callable[[Draft, Table, DataFrame, str], None]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """The state of one attempt to load a delivery. The counts are ledger totals after a successful load.

    ``is_settled`` is true once the delivery is loaded or rejected, and stays false after any other failure.
    """

    run_id: int
    delivery: str
    status: str = "running"
    is_settled: bool = False
    orders_loaded: int = 0
    payments_loaded: int = 0
    issues_exported: int = 0
    error_message: str | None = None


@dataclass(frozen=True)
class _Batch:
    """A delivery that has passed all validation that does not require the ledger.

    ``outside_references`` holds, for each child table, the foreign keys with no parent row in the delivery.
    """

    rows: dict[Table, DataFrame]
    outside_references: dict[Table, DataFrame]


def _publish_with_event(draft: Draft, run: Run) -> Run:
    event = {
        "event_no": 1 if run.status == "running" else 2,
        "event_at": datetime.now(UTC).isoformat(),
    }
    commit_ledger(draft, last_run_id=run.run_id, run_event=asdict(run) | event)
    return run


def _raise_if_invalid(errors: Iterable[str | None]) -> None:
    if message := "; ".join(filter(None, errors)):
        raise InvalidInput(message)


def _select_validation_errors(validated_df: DataFrame) -> DataFrame:
    return validated_df.select("line_id", "reason").dropna(subset="reason")


def _read_batch(spark: SparkSession, delivery: str, scratch: str) -> _Batch:
    """Cast and validate a delivery, materializing it first so the loaded rows are exactly the validated rows.

    Root tables are small and are validated first. If they contain an error, nothing will be loaded: the child
    tables are still fully validated, but only their errors are materialized.
    """
    read_table = partial(read_delivered, spark, delivery, scratch=scratch)
    raw_dfs = dict(
        zip(TABLES, map_concurrently(spark, read_table, TABLES), strict=True)
    )
    typed_dfs, errors = {}, {}

    def validate_table(table: Table, is_rejected: bool) -> None:
        df = as_typed(validate_rows(raw_dfs[table], table), table)
        output_df = _select_validation_errors(df) if is_rejected else df
        typed_dfs[table], metrics = materialize_measured(
            output_df, scratch, parquet_options(table), count=F.count("reason")
        )
        if count := metrics["count"]:
            line, reason = (
                _select_validation_errors(typed_dfs[table]).orderBy("line_id").first()
            )
            errors[table] = (
                f"{table.file_name}: {count} rows break a field rule, first line {line} ({reason})"
            )

    for tables in (_ROOT_TABLES, _CHILD_TABLES):
        map_concurrently(
            spark, partial(validate_table, is_rejected=bool(errors)), tables
        )
    _raise_if_invalid(map(errors.get, TABLES))

    def find_external_keys(child: Table) -> DataFrame:
        return materialize(
            find_orphan_keys(
                typed_dfs[child], child.parent.key, typed_dfs[child.parent]
            ),
            scratch,
        )

    return _Batch(
        typed_dfs,
        dict(
            zip(
                _CHILD_TABLES,
                map_concurrently(spark, find_external_keys, _CHILD_TABLES),
                strict=True,
            )
        ),
    )


def _check_references(draft: Draft, batch: _Batch) -> None:
    def check_foreign_key(child: Table) -> str | None:
        # The lookup keys are materialized, so Spark knows their size and can scan the ledger without shuffling it.
        parent = child.parent
        key = child.parent.key
        lookup_df = batch.outside_references[child]
        parent_df = draft.read(parent.name)
        if not fits_broadcast(lookup_df):
            parent_df, _ = sift(parent_df, lookup_df.select(key))
        orphans_df = anti_join_aggregate(
            lookup_df, parent_df.join(lookup_df, key, "left_semi"), key
        )
        count, example = orphans_df.agg(F.sum("count"), F.min(key)).first()
        return (
            f"{child.file_name}: {count} rows name unknown {parent.name}, such as {example}"
            if count
            else None
        )

    _raise_if_invalid(
        map_concurrently(draft.store.spark, check_foreign_key, _CHILD_TABLES)
    )


def _load_and_export(
    draft: Draft, batch: _Batch, upsert: Upsert, reconcile: Reconcile
) -> dict[str, int]:
    spark = draft.store.spark
    _check_references(draft, batch)
    map_concurrently(
        spark, lambda table: upsert(draft, table, batch.rows[table], "line_id"), TABLES
    )
    orders_df = draft.read(ORDERS.name)
    payments_df = draft.read(PAYMENTS.name)
    order_count, payment_count, (_, issue_count) = run_concurrently(
        spark,
        orders_df.count,
        payments_df.count,
        lambda: export_ledger(draft, orders_df, payments_df, reconcile),
    )
    return {
        "orders_loaded": order_count,
        "payments_loaded": payment_count,
        "issues_exported": issue_count,
    }


def _run_load(
    store: Store,
    delivery_name: str,
    read_batch: Callable[[], _Batch],
    upsert: Upsert = upsert_rows,
    reconcile: Reconcile = kpis_and_issues,
) -> Run:
    draft = begin_ledger_draft(store)
    run = _publish_with_event(
        draft, Run(draft.notes.get("last_run_id", 0) + 1, delivery_name)
    )
    try:
        draft = store.begin()
        counts = _load_and_export(draft, read_batch(), upsert, reconcile)
    except Exception as error:
        failure = {
            "is_settled": isinstance(error, InvalidInput),
            "error_message": str(error) or repr(error),
        }
        _publish_with_event(store.begin(), replace(run, status="failed", **failure))
        raise
    return _publish_with_event(
        draft, replace(run, status="success", is_settled=True, **counts)
    )


def load_delivery(store: Store, delivery: str) -> Run:
    """Validate the four CSV files in the ``delivery`` directory, upsert them, and export KPIs and issues.

    Any row that violates a field or foreign key constraint rejects the delivery with ``InvalidInput``, even
    if a later row would replace it. Every failure is logged before it is raised.
    """
    with temporary_folder(store.spark, "delivery") as scratch:
        return _run_load(
            store,
            files.base_name(delivery),
            partial(_read_batch, store.spark, delivery, scratch),
        )


def _read_run_events(version: Version) -> DataFrame:
    """Read run events from the notes of all versions up to this one. Events may be duplicated across versions."""
    spark = version.store.spark
    version_path = version.store.version_path(version.number)
    if "run_event" not in version.notes:
        return create_empty_dataframe(spark, _LOG_SCHEMA)
    notes_df = spark.read.json(
        files.parent(version_path),
        build_schema(notes=build_schema(run_event=_LOG_SCHEMA)),
    )
    is_published = col("_metadata.file_name") <= files.base_name(version_path)
    return (
        notes_df.filter(is_published)
        .select("notes.run_event.*")
        .dropna(subset="run_id")
    )


def read_runs(version: Version) -> DataFrame:
    """Return the store's run history, with one row per load attempt."""
    return run_history(_read_run_events(version))


def list_pending_deliveries(store: Store, inbox: str) -> list[str]:
    """List the directories in ``inbox`` that the store has neither loaded nor rejected, sorted by name.

    Names that start with a dot or an underscore are skipped, so they can be used for uploads in progress.
    """
    if not files.exists(store.spark, inbox):
        raise InvalidInput(f"{inbox} does not exist")
    deliveries = {
        files.base_name(path): path for path in files.list_entries(store.spark, inbox)
    }
    processed_df = _read_run_events(store.current()).filter(
        col("is_settled") & col("delivery").isin(list(deliveries))
    )
    for run in processed_df.select("delivery").distinct().collect():
        del deliveries[run.delivery]
    return list(deliveries.values())


def load_deliveries(
    store: Store,
    inbox: str,
    upsert: Upsert = upsert_rows,
    *,
    read_ahead: int = 1,
    reconcile: Reconcile = kpis_and_issues,
) -> Version:
    """Load pending deliveries sequentially, prefetching the next ``read_ahead`` in the background.

    A rejected delivery does not block later ones. Any other failure stops processing, and the next call resumes
    from that delivery, as it does after a crash.
    """
    spark = store.spark
    deliveries = list_pending_deliveries(store, inbox)
    with ExitStack() as stack:
        delivery_stacks = [stack.enter_context(ExitStack()) for _ in deliveries]

        @cache
        def submit_read(index: int) -> Future[_Batch]:
            scratch = delivery_stacks[index].enter_context(
                temporary_folder(spark, "delivery")
            )
            read_batch = partial(_read_batch, spark, scratch=scratch)
            return delivery_stacks[index].enter_context(
                in_background(spark, read_batch, [deliveries[index]])
            )[0]

        def read_with_prefetch(index: int) -> _Batch:
            current_future, *_ = map(
                submit_read, range(len(deliveries))[index : index + 1 + read_ahead]
            )
            return current_future.result()

        for index, delivery in enumerate(deliveries):
            with delivery_stacks[index]:
                try:
                    _run_load(
                        store,
                        files.base_name(delivery),
                        partial(read_with_prefetch, index),
                        upsert,
                        reconcile,
                    )
                except InvalidInput as error:
                    logger.info("%s was rejected: %s", delivery, error)
    return store.current()
