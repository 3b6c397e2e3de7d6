"""Replay archived rows in their original input layout, for backfills and test runs.

Batch jobs read CSV directories, and streaming jobs read directories that receive files over time. These functions
write archived rows in those layouts without changing the data.
"""

from collections.abc import Iterator, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckonry.functions.dates import in_date_range
from reckonry.model import Table
from reckonry.runtime import files
from reckonry.runtime.session import map_concurrently
from reckonry.sources.csv_files import DIALECT

# Limit file size because each file is read by a single task.
_CSV_OPTIONS = DIALECT | {"maxRecordsPerFile": "500000"}
# An inbox holds all deliveries at once. Compressed files are not splittable, so use a lower record limit.
_INBOX_OPTIONS = DIALECT | {"maxRecordsPerFile": "200000", "compression": "snappy"}


def unpack_as_single_delivery(
    spark: SparkSession, raw_tables: Mapping[Table, DataFrame], output_dir: str
) -> None:
    """Write all archived rows of each table as a single CSV delivery in ``output_dir``."""

    def write_table(table: Table) -> None:
        raw_tables[table].drop("delivery_date").write.options(**_CSV_OPTIONS).csv(
            f"{output_dir}/{table.file_name}"
        )

    map_concurrently(spark, write_table, raw_tables)


def unpack_deliveries(
    spark: SparkSession, raw_tables: Mapping[Table, DataFrame], output_dir: str
) -> str:
    """Write one directory per ``delivery_date``, named after the date, and return the parent inbox path.

    Each table is read once. Tables with no rows in a delivery get a header-only file.
    """
    inbox_dir = f"{output_dir}/inbox"

    def write_table(table: Table) -> None:
        staging_dir = f"{output_dir}/{table.name}"
        raw_tables[table].write.options(**_INBOX_OPTIONS).partitionBy(
            "delivery_date"
        ).csv(staging_dir)
        for partition_dir in files.list_entries(spark, staging_dir):
            files.move(
                spark,
                partition_dir,
                f"{inbox_dir}/{partition_dir.rpartition('=')[2]}/{table.file_name}",
            )

    files.make_folder(spark, inbox_dir)
    map_concurrently(spark, write_table, raw_tables)
    for delivery_dir in files.list_entries(spark, inbox_dir):
        for table in raw_tables:
            if not files.exists(spark, path := f"{delivery_dir}/{table.file_name}"):
                files.create(
                    spark, path, f"line_id,{','.join(table.columns)}\n".encode()
                )
    return inbox_dir


def replay_in_batches(
    spark: SparkSession,
    feeds: Mapping[str, tuple[DataFrame, str]],
    num_batches: int = 2,
) -> Iterator[date | None]:
    """Append rows to feed directories in date order, in up to ``num_batches`` equal date ranges.

    ``feeds`` maps each directory to a DataFrame and its date column, which must not contain nulls. Yields the end
    date after each batch, or ``None`` after the final one.
    """
    primary_df, primary_date_col = next(iter(feeds.values()))
    min_date, max_date = primary_df.select(
        F.min(primary_date_col), F.max(primary_date_col)
    ).first()
    cutoffs = (
        sorted(
            {
                min_date + (max_date - min_date) * i // num_batches
                for i in range(1, num_batches)
            }
        )
        if min_date
        else []
    )

    start = None
    for end in [*cutoffs, None]:
        batch = {
            path: df.filter(in_date_range(date_col, start, end))
            for path, (df, date_col) in feeds.items()
        }
        map_concurrently(
            spark,
            lambda feed: feed[1].write.mode("append").parquet(feed[0]),
            batch.items(),
        )
        yield end
        start = end and end + timedelta(days=1)
