"""Scratch stores and replayed inputs for queries that run a job."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from reckonry.model import TABLES, Table
from reckonry.plans.ledger import adopt_ledger
from reckonry.runtime.scratch import scratch_folder, temporary_folder
from reckonry.sources.dataset import Dataset
from reckonry.sources.jdbc import Database, embedded_database
from reckonry.sources.replay import unpack_as_single_delivery, unpack_deliveries
from reckonry.sources.store import Store

# Queries run jobs with a fixed timestamp by default, so results are deterministic for a given dataset.
FIXED_NOW = datetime(2026, 1, 2, tzinfo=UTC)


def create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, scratch_folder(spark, "store"))


def create_ledger_store(data: Dataset, *tables: Table) -> Store:
    """Create a scratch store seeded with the given ledger tables from the dataset (all four by default)."""
    store = create_empty_store(data.spark)
    adopt_ledger(store, {table: data.ledger_path(table) for table in tables or TABLES})
    return store


@contextmanager
def one_delivery(data: Dataset, *tables: Table) -> Iterator[str]:
    """Yield a temporary directory with all raw rows of the given tables (all four by default) as CSV."""
    with temporary_folder(data.spark, "delivery") as temp_dir:
        unpack_as_single_delivery(data.spark, data.raw_tables(*tables), temp_dir)
        yield temp_dir


@contextmanager
def delivery_inbox(data: Dataset) -> Iterator[str]:
    """Yield a temporary directory with one CSV delivery per delivery date."""
    with temporary_folder(data.spark, "deliveries") as temp_dir:
        yield unpack_deliveries(data.spark, data.raw_tables(), temp_dir)


def open_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Open the database specified in the session config, falling back to an embedded database."""
    configured_db = Database.from_settings(spark)
    return nullcontext(configured_db) if configured_db else embedded_database(spark)
