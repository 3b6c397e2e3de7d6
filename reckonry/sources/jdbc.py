"""Read and write ledger tables in a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from datetime import date
from tempfile import TemporaryDirectory

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, array_max, lit, octet_length

from reckonry.errors import ControlTotalMismatch
from reckonry.model import Table
from reckonry.runtime.session import is_local

# ``spark.reckonry.jdbc.url``, ``.user``, ``.password`` and so on are passed to Spark's JDBC source.
SETTING_PREFIX = "spark.reckonry.jdbc."

# ID columns use the widest VARCHAR that all databases support. Other strings use the database's unbounded text type.
_ID_TYPE = "VARCHAR(4000)"
# Maximum comparable VARCHAR width for databases that cannot compare unbounded text.
_COMPARABLE_WIDTHS = {"db2": 32_672, "derby": 32_672}
# Rename statements for databases that do not support ALTER TABLE ... RENAME TO.
_RENAME_STATEMENTS = {
    "db2": "RENAME TABLE {old} TO {new}",
    "derby": "RENAME TABLE {old} TO {new}",
    "sqlserver": "EXEC sp_rename {old}, {new}",
}


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


@dataclass(frozen=True)
class Database:
    """A database configured through Spark JDBC options. ``connections`` limits concurrent connections."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Return the database specified in the session config, or ``None`` if no URL is set."""
        settings = spark.conf.getAll
        options = {
            k.removeprefix(SETTING_PREFIX): v
            for k, v in settings.items()
            if k.startswith(SETTING_PREFIX)
        }
        return cls(spark, options) if "url" in options else None

    @property
    def _product(self) -> str:
        return self.options["url"].split(":")[1]

    def quote(self, column: str) -> str:
        """Quote a column name using Spark's JDBC dialect for this database, for use in ``read_query``."""
        dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.options["url"]).quoteIdentifier(column)

    @contextmanager
    def _transaction(self):
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.options)
        with closing(
            java.sql.DriverManager.getConnection(self.options["url"], properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _save(
        self, df: DataFrame, name: str, column_types: str = "", mode: str = "overwrite"
    ) -> None:
        defaults = {"batchsize": "10000"} | (
            {"createTableColumnTypes": column_types} if column_types else {}
        )
        writer = df.write.format("jdbc").options(**defaults | dict(self.options))
        writer.options(dbtable=name, numPartitions=self.connections).mode(mode).save()

    def _comparable(self, df: DataFrame) -> str:
        """Build a select list for ``df``, casting text columns where needed so the database can compare rows."""
        max_width = _COMPARABLE_WIDTHS.get(self._product)
        text_columns = _text_columns(df)
        if not max_width:
            return "*"
        if not df.filter(
            array_max(array(lit(0), *map(octet_length, text_columns))) > max_width
        ).isEmpty():
            raise ControlTotalMismatch(
                "a repeated task has doubled rows that are too long to compare; publish again"
            )
        casts = {
            name: f"CAST({self.quote(name)} AS VARCHAR({max_width}))"
            for name in text_columns
        }
        return ", ".join(casts.get(name, self.quote(name)) for name in df.columns)

    def write_table(self, df: DataFrame, name: str) -> None:
        """Overwrite a table with ``df``, whose rows must be distinct. Column types depend only on the schema.

        Each task commits independently, so a task that fails just after committing inserts duplicates when retried.
        If that happens, the table is deduplicated in the database.
        """
        column_types = ", ".join(
            f"{column} {_ID_TYPE}"
            for column in _text_columns(df)
            if column.endswith(("_id", "_key"))
        )
        self._save(df, name, column_types)
        if (
            self.read_query(f"SELECT COUNT(*) AS written FROM {name}").first()[0]
            > df.count()
        ):
            self._save(df.limit(0), f"{name}_once", column_types)
            with self._transaction() as statement:
                statement.execute(
                    f"INSERT INTO {name}_once SELECT DISTINCT {self._comparable(df)} FROM {name}"
                )
            self.rename_tables({f"{name}_once": name})

    def rename_tables(self, new_names: Mapping[str, str]) -> None:
        """Rename tables in the given order in one transaction, replacing any existing target tables."""
        for name in new_names.values():
            # Ensure the target exists, since not every database supports DROP TABLE IF EXISTS.
            self._save(self.spark.range(0), name, mode="ignore")
        rename_sql = _RENAME_STATEMENTS.get(
            self._product, "ALTER TABLE {old} RENAME TO {new}"
        )
        with self._transaction() as statement:
            for old_name, new_name in new_names.items():
                statement.execute(f"DROP TABLE {new_name}")
                statement.execute(rename_sql.format(old=old_name, new=new_name))

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **{"fetchsize": "10000", **self.options}
        )

    def read_query(self, sql: str) -> DataFrame:
        """Push a query down to the database. The result is read over one connection, so keep it small."""
        return self._reader().option("query", sql).load()

    def read_table(
        self, table: Table, min_date: date | None = None, max_date: date | None = None
    ) -> DataFrame:
        """Read a full table, in parallel if both date bounds are given. The bounds do not filter rows."""
        reader = self._reader().option("dbtable", table.public_name)
        if min_date and max_date:
            reader = reader.options(
                partitionColumn=table.date_column,
                lowerBound=min_date.isoformat(),
                upperBound=max_date.isoformat(),
                numPartitions=self.connections,
            )
        return reader.load()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-process Derby database for publishing without a server.

    Other processes cannot access it, so it only works in local mode.
    """
    if not is_local(spark):
        raise RuntimeError(
            f"executors cannot reach an embedded database; set {SETTING_PREFIX}url"
        )
    with TemporaryDirectory(prefix="reckonry-") as temp_dir:
        spark._jvm.java.lang.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{temp_dir}/derby.log"
        )
        url = f"jdbc:derby:{temp_dir}/ledger"
        try:
            yield Database(spark, {"url": f"{url};create=true"})
        finally:
            # Derby signals a successful shutdown by raising an exception.
            with suppress(Py4JJavaError):
                spark._jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")
