"""Crash recovery drill: abort a load between table writes to verify on real storage that restarting is safe."""

from contextlib import suppress

from pyspark.sql import DataFrame

from reckonry.model import PAYMENTS, Table
from reckonry.plans.loading import load_deliveries
from reckonry.plans.upserts import upsert_rows
from reckonry.sources.store import Draft, Store


class _SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing ``except Exception`` handlers, so the run cannot log a failure."""


def load_with_simulated_crash(
    store: Store, inbox: str, crash_table: Table = PAYMENTS
) -> None:
    """Load from ``inbox``, but abort the first valid run with all of its tables written except ``crash_table``."""

    def upsert_or_crash(
        draft: Draft, table: Table, batch: DataFrame, sequence_column: str
    ) -> None:
        if table == crash_table:
            raise _SimulatedCrash
        upsert_rows(draft, table, batch, sequence_column)

    with suppress(_SimulatedCrash):
        # Disable read-ahead: a prefetched delivery would be discarded by the crash and read again on restart.
        load_deliveries(store, inbox, upsert_or_crash, read_ahead=0)
