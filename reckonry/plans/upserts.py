"""Incremental upserts: ledger tables are partitioned by month, and only affected partitions are rewritten."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reckonry.functions.dates import month_start
from reckonry.model import Table
from reckonry.operators.joins import sift
from reckonry.operators.keys import find_duplicate_keys
from reckonry.operators.merging import upsert
from reckonry.runtime import files
from reckonry.runtime.scratch import materialize, temporary_folder
from reckonry.runtime.session import map_concurrently, estimated_bytes
from reckonry.sources.store import Draft, StoredTable

# Size in bytes at which a table is partitioned. Below it, a full rewrite is faster than finding the affected rows.
PARTITION_SETTING = "spark.reckonry.partitionFromBytes"
_PARTITION_FROM_BYTES = 32 << 20
_NULL_PARTITION = "none"
# A partition is compacted once it has more than this many files below this size.
_MOST_SMALL_FILES, _SMALL_FILE_BYTES = 32, 8 << 20


def parquet_options(table: Table) -> dict[str, str]:
    """Return Parquet write options that disable dictionary encoding for ids and amounts.

    These columns have high cardinality, so building a dictionary is not worth the cost.
    """
    high_cardinality_columns = (
        "line_id",
        table.key,
        table.parent and table.parent.key,
        table.amount_column,
    )
    return {
        f"parquet.enable.dictionary#{name}": "false"
        for name in high_cardinality_columns
        if name
    }


def _month_column(table: Table) -> Column:
    return month_start(table.date_column).alias("month")


def _parse_partition_month(path: str) -> str | None:
    column, _, month = files.base_name(path).partition("=")
    return (
        month.replace("__HIVE_DEFAULT_PARTITION__", _NULL_PARTITION)
        if column == "month"
        else None
    )


def _is_partitioned(stored_table: StoredTable) -> bool:
    return any(map(_parse_partition_month, stored_table.paths))


def _is_below_partition_threshold(stored_table: StoredTable, *dfs: DataFrame) -> bool:
    threshold_bytes = int(
        dfs[0].sparkSession.conf.get(PARTITION_SETTING, str(_PARTITION_FROM_BYTES))
    )
    return (
        not _is_partitioned(stored_table)
        and sum(map(estimated_bytes, dfs)) < threshold_bytes
    )


def _needs_compaction(spark: SparkSession, path: str) -> bool:
    sizes = (
        files.list_entries(spark, path).values() if _parse_partition_month(path) else ()
    )
    return sum(size < _SMALL_FILE_BYTES for size in sizes) > _MOST_SMALL_FILES


def _write_month_partitions(
    draft: Draft,
    name: str,
    table: Table,
    df: DataFrame,
    retained_paths: Iterable[str] = (),
    passthrough_df: DataFrame | None = None,
) -> None:
    """Write rows partitioned by month.

    Rebalancing keeps the file count per partition low and lets adaptive execution split a large partition into
    several tasks. Rows in ``passthrough_df`` skip the shuffle and are written by the tasks that read them.
    """
    path = draft.new_path(name)
    output_df = df.select("*", _month_column(table)).hint("rebalance", "month")
    if passthrough_df is not None:
        output_df = passthrough_df.select("*", _month_column(table)).unionByName(
            output_df
        )
    output_df.write.options(**parquet_options(table)).partitionBy("month").parquet(
        path, compression="zstd"
    )
    draft.tables[name] = StoredTable(
        df.schema, (*retained_paths, *files.list_entries(draft.store.spark, path))
    )


def adopt_table(
    draft: Draft, table: Table, path: str, schema: StructType | None = None
) -> None:
    """Register existing Parquet data as a ledger table. Partitioned data is rewritten into monthly partitions."""
    spark = draft.store.spark
    schema = schema or table.schema
    draft.adopt(table.name, path, schema)
    if not files.is_file(spark, path) and files.find_last_match(spark, path, "*=*"):
        _write_month_partitions(
            draft, table.name, table, draft.read(table.name).select(schema.names)
        )


def replace_table(draft: Draft, name: str, table: Table, df: DataFrame) -> None:
    """Overwrite the table ``name`` with ``df``, partitioning by month if the ledger's ``table`` is partitioned."""
    if _is_partitioned(draft.tables[table.name]):
        _write_month_partitions(draft, name, table, df)
    else:
        draft.replace(name, df)


def upsert_rows(draft: Draft, table: Table, batch: DataFrame, sequence: str) -> None:
    """Upsert a materialized batch, keeping the row with the highest ``sequence`` for each key.

    Only partitions that contain or receive a batch key are rewritten; the others keep their files. Unpartitioned
    directories, such as an adopted table, are split into monthly partitions on the first partitioned upsert.

    Only existing or duplicate keys need merging, so the other rows are never shuffled by key.
    """
    spark = draft.store.spark
    stored_table = draft.tables[table.name]
    keys = [table.key]
    existing_df = stored_table.read(spark)
    if _is_below_partition_threshold(stored_table, existing_df, batch):
        draft.replace(table.name, upsert(existing_df, batch, keys, sequence))
        return

    def select_partitions(months: set[str | None]) -> StoredTable:
        return StoredTable(
            stored_table.schema,
            tuple(
                path
                for path in stored_table.paths
                if _parse_partition_month(path) in months
            ),
        )

    with temporary_folder(spark, "upsert") as scratch:
        candidates_df, _ = sift(
            existing_df.select(*dict.fromkeys([table.key, table.date_column])),
            batch.select(keys),
        )
        matched_df, duplicate_keys_df = map_concurrently(
            spark,
            lambda df: materialize(df, scratch),
            (
                candidates_df.join(batch.select(keys).distinct(), keys, "left_semi"),
                find_duplicate_keys(batch, table.key),
            ),
        )
        unpartitioned_df = select_partitions({None}).read(spark)
        months = reduce(
            DataFrame.union,
            (
                df.select(_month_column(table))
                for df in (matched_df, batch, unpartitioned_df)
            ),
        )
        # Safe to collect: there is only one row per distinct month.
        months = months.distinct().select(col("month").cast("string")).collect()
        affected_paths = select_partitions(
            {None, *(row.month or _NULL_PARTITION for row in months)}
        ).paths
        fragmented_paths = tuple(
            path for path in affected_paths if _needs_compaction(spark, path)
        )
        compact_paths = tuple(
            path for path in affected_paths if path not in fragmented_paths
        )

        conflicting_keys_df = matched_df.select(keys).union(
            duplicate_keys_df.select(keys)
        )
        target_df, passthrough_df = sift(
            StoredTable(stored_table.schema, compact_paths).read(spark),
            conflicting_keys_df,
        )
        target_df = target_df.union(
            StoredTable(stored_table.schema, fragmented_paths).read(spark)
        )
        updates_df, inserts_df = sift(batch, conflicting_keys_df)
        merged_df = upsert(
            target_df, updates_df, keys, sequence, matched_df.select(keys)
        ).union(inserts_df.select(existing_df.columns))
        _write_month_partitions(
            draft,
            table.name,
            table,
            merged_df,
            (path for path in stored_table.paths if path not in affected_paths),
            passthrough_df,
        )
