"""Readers for a directory of Parquet tables: the ledger, the raw delivery archive, uploads and audit records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reckonry import model
from reckonry.model import Table
from reckonry.operators.staging import stage


@dataclass(frozen=True)
class Dataset:
    """Reads each table with its declared schema from the ``<name>.parquet`` file or directory in ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def ledger_path(self, table: Table) -> str:
        return self.path(f"ledger_{table.name}")

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def ledger(self, table: Table) -> DataFrame:
        """Read a table's typed rows from the ledger."""
        return self.spark.read.schema(table.schema).parquet(self.ledger_path(table))

    def raw(self, table: Table) -> DataFrame:
        """Read the rows from all deliveries as unparsed strings."""
        return self._read(f"raw_{table.name}", table.raw_schema)

    def staged(self, table: Table) -> DataFrame:
        """Return the rows from all deliveries, typed and normalized."""
        return stage(self.raw(table), table)

    def ledger_tables(self, *tables: Table) -> dict[Table, DataFrame]:
        """Read the given ledger tables, defaulting to all four."""
        return {table: self.ledger(table) for table in tables or model.TABLES}

    def raw_tables(self, *tables: Table) -> dict[Table, DataFrame]:
        """Read the given raw tables, defaulting to all four."""
        return {table: self.raw(table) for table in tables or model.TABLES}

    @property
    def customers(self) -> DataFrame:
        return self.ledger(model.CUSTOMERS)

    @property
    def orders(self) -> DataFrame:
        return self.ledger(model.ORDERS)

    @property
    def payments(self) -> DataFrame:
        return self.ledger(model.PAYMENTS)

    @property
    def targets(self) -> DataFrame:
        return self.ledger(model.TARGETS)

    @property
    def order_files(self) -> DataFrame:
        return self._read("order_files", model.UPLOAD_SCHEMA)

    @property
    def reviews(self) -> DataFrame:
        return self._read("investigation_reviews", model.REVIEW_LOG_SCHEMA)

    @property
    def review_inbox(self) -> DataFrame:
        return self._read("review_inbox", model.REVIEW_INBOX_SCHEMA)

    @property
    def run_events(self) -> DataFrame:
        return self._read("run_events", model.RUN_EVENT_SCHEMA)
