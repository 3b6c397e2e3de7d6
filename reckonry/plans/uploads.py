"""Ingest CSV files uploaded by branches in varying layouts."""

from pyspark.sql import DataFrame

from reckonry.model import ORDERS, Table
from reckonry.runtime.scratch import materialize, temporary_folder
from reckonry.runtime.session import map_concurrently
from reckonry.sources.store import Store, Version
from reckonry.sources.uploads import parse_records, find_rejected_files

RECORDS = "uploaded_records"
MALFORMED_RECORDS = "malformed_records"
REJECTED_FILES = "rejected_files"


def ingest_uploads(
    store: Store, uploads_df: DataFrame, table: Table = ORDERS
) -> Version:
    """Split uploads into parsed records, records with the wrong field count, and files with missing columns."""
    draft = store.begin()
    with temporary_folder(store.spark, "uploads") as scratch:
        records_df = materialize(parse_records(uploads_df, table), scratch)
        outputs = {
            RECORDS: records_df.filter("malformed IS NULL").drop("malformed"),
            MALFORMED_RECORDS: records_df.filter("malformed IS NOT NULL").select(
                "file_name", "record_no", "malformed.*"
            ),
            REJECTED_FILES: find_rejected_files(uploads_df, table),
        }
        map_concurrently(
            store.spark, lambda name: draft.replace(name, outputs[name]), outputs
        )
    return draft.publish()
