"""Builders for small test tables and datasets. All data is synthetic."""

import csv
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType

from reckonry import model
from reckonry.model import CUSTOMERS, ORDERS, PAYMENTS, TABLES, TARGETS, Table

SCHEMAS = {
    **{f"ledger_{table.name}": table.schema for table in TABLES},
    **{f"raw_{table.name}": table.raw_schema for table in TABLES},
    "order_files": model.UPLOAD_SCHEMA,
    "investigation_reviews": StructType(
        [f for f in model.REVIEW_LOG_SCHEMA if f.name != "submission_id"]
    ),
    "review_inbox": model.REVIEW_INBOX_SCHEMA,
    "run_events": model.RUN_EVENT_SCHEMA,
}


def customer(
    customer_id="C1", region="North", segment="Retail", signup="2029-12-01"
) -> tuple:
    return customer_id, region, segment, signup


def order(
    order_id="O1",
    amount="100",
    day="2030-01-01",
    status="completed",
    discount="0",
    buyer="C1",
    category="Tools",
    units=1,
) -> tuple:
    return order_id, buyer, day, category, units, amount, discount, status


def payment(
    payment_id="P1",
    order_id="O1",
    amount="100",
    day="2030-01-01",
    status="success",
    method="card",
) -> tuple:
    return payment_id, order_id, day, method, status, amount


def target(day="2030-01-01", revenue="100", rate="0.8", order_count=1) -> tuple:
    return day, revenue, rate, order_count


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. Dates and decimals may be passed as strings."""
    parsers = {DateType: date.fromisoformat, DecimalType: Decimal}

    def parse_value(value, field):
        return (
            parsers.get(type(field.dataType), str)(value)
            if isinstance(value, str)
            else value
        )

    records = [
        {
            field.name: parse_value(value, field)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | Table, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a typed DataFrame from rows, using a ledger table's schema or an explicit one."""
    schema = schema.schema if isinstance(schema, Table) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_raw_rows(
    rows: Iterable[Sequence], delivery_date: str = "2030-02-01", first_line: int = 1
) -> list[tuple]:
    """Convert rows to the raw archive format: line ID, delivery date, then the values as strings."""
    return [
        (
            line_id,
            delivery_date,
            *(None if value is None else str(value) for value in row),
        )
        for line_id, row in enumerate(rows, first_line)
    ]


def write_delivery(
    output_dir: Path, rows_by_table: Mapping[Table, Iterable[Sequence]]
) -> str:
    """Write a delivery as four plain CSV files without line numbers and return its directory."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        with (output_dir / table.file_name).open(
            "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows([table.columns, *rows_by_table.get(table, ())])
    return str(output_dir)


def write_dataset(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a Parquet dataset and return its directory. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            output_dir / f"{name}.parquet",
            row_group_size=200,
        )
    return str(output_dir)


# Synthetic, deliberately malformed values.
_INVALID_TEXT = [
    None,
    "",
    " ",
    "x" * 60,
    "two\nlines",
    "cr\r\nlf",
    'a "b", c\\',
    "#note",
    "\N{GRINNING FACE}" * 20,
    "null",
]
_INVALID_DATES = [
    None,
    "",
    "2030-02-30",
    "2030-03",
    "01/02/2030",
    " 2030-01-09 ",
    "2030-01-09\n",
    "0000-01-01",
    "2030-1-9",
]
_INVALID_NUMBERS = [
    None,
    "",
    "NaN",
    "1,204.50",
    "-3",
    "1e2",
    " +7 ",
    "2.5",
    ".005",
    "98765432109",
    "5\t",
    "٥",
    "-0.004",
]
# The last two sort differently by code point than by UTF-16 code unit.
_LABELS = ["North", "NORTH", "Île, Sud", 'Racks 19"', "ｚ", "\N{GRINNING FACE}"]


class _EdgeCaseDataGenerator:
    """Generates random tables with low-cardinality keys, dates and amounts to force ties, duplicates and hot keys."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def day(self) -> date:
        return date(2030, 1, 1) + timedelta(
            days=self.pick([*range(24), 30, 31, 58, 59, *range(120, 130)])
        )

    def key(self, prefix: str, count: int, start: int = 0) -> str:
        """Return a random key, skewed so that about a third of calls return the same hot key."""
        return f"{prefix}{start if self.random.random() < 1 / 3 else self.random.randrange(start, start + count)}"

    def customer(self, customer_id: str) -> tuple:
        return customer(
            customer_id,
            self.pick(_LABELS),
            self.pick(_LABELS[:3]),
            self.day() - timedelta(days=40),
        )

    def order(self, order_id: str, buyer: str) -> tuple:
        amount = self.pick(
            ["50.00"] * 30
            + ["100.00"] * 30
            + ["0.00", "0.01", "33.33", "900.00", "70000.00"]
        )
        status = self.pick(["completed"] * 4 + ["pending", "cancelled"])
        discount = self.pick(["0"] * 8 + ["50", "60.5"])
        return order(
            order_id,
            amount,
            self.day(),
            status,
            discount,
            buyer,
            self.pick(_LABELS),
            self.pick([1, 1, 2, 3]),
        )

    def payment(self, payment_id: str, order_id: str) -> tuple:
        amount = self.pick(["50", "50", "100", "100", "0", "25.01"])
        status = self.pick(["success", "success", "failed", "pending"])
        return payment(
            payment_id,
            order_id,
            amount,
            self.day(),
            status,
            self.pick(["card", "CARD", "wire"]),
        )

    def target(self, day: date) -> tuple:
        return target(
            day,
            self.pick(["0", "300", "500.00", "900", "90000"]),
            self.pick(["0", "0.3333", "0.5", "1"]),
            6,
        )

    def ledger(self) -> dict[str, list[tuple]]:
        """Generate ledger tables with unique keys and no nulls, but some orphan rows and load rule violations."""
        orders = [self.order(f"O{i}", self.key("C", 24)) for i in range(300)]
        orders += [
            order("SAME", "-5", units=0, status="Cancelled"),
            order("", buyer="", category=""),
        ]
        orders += [order('q"\N{GRINNING FACE}, \\', category="y" * 200)]
        orders += [
            order("ALONE", day="2030-03-20", status="cancelled"),
            order(" padded "),
            order("two\nlines"),
        ]
        # The earliest and latest order dates contain only orders that some queries filter out.
        orders += [
            order("FIRST", day="2029-11-30", status="cancelled"),
            order("SECOND", day="2029-12-20", buyer="?"),
        ]
        orders += [
            order("LAST", day="2030-06-01", status="cancelled"),
            order("LATTER", day="2030-05-20", buyer="?"),
        ]
        payments = [self.payment(f"P{i}", self.key("O", 330)) for i in range(900)]
        payments += [
            payment("SAME", "O1", "-1"),
            payment("LATE", "O2", "1", "2030-07-04"),
        ]
        return {
            "ledger_customers": [self.customer(f"C{i}") for i in (*range(20), 99)],
            "ledger_orders": orders,
            "ledger_payments": payments,
            "ledger_targets": [
                self.target(day)
                for day in sorted({self.day() - timedelta(days=2) for _ in range(80)})
            ],
        }

    def spoil(self, row: Sequence, table: Table) -> list:
        def maybe_corrupt(value, field):
            if self.random.random() > 0.12:
                return value
            if field.dtype == model.TEXT:
                return self.pick(
                    [
                        *_INVALID_TEXT,
                        f" {value.upper()}\xa0",
                        f" {value.upper()} ",
                        f"{value}\t",
                        "UNKNOWN",
                    ]
                )
            return self.pick(
                _INVALID_DATES if field.dtype == model.DATE else _INVALID_NUMBERS
            )

        return [
            maybe_corrupt(value, field)
            for value, field in zip(row, table.fields, strict=True)
        ]

    def deliveries(self) -> dict[str, list[tuple]]:
        """Generate five deliveries: valid, corrupt, referencing parent rows in the corrupt one, valid, targets only."""
        raw_rows = {table: [] for table in TABLES}
        key_offsets = {
            2: (10, 250),
            3: (100, 1000),
            4: (100, 1000),
            5: (10, 250),
            6: (0, 0),
        }
        for month, (customer_offset, order_offset) in key_offsets.items():
            customers = [
                self.customer(self.key("C", 20, customer_offset)) for _ in range(40)
            ]
            orders = [
                self.order(self.key("O", 150, order_offset), self.pick(customers)[0])
                for _ in range(200)
            ]
            payments = [
                self.payment(self.key("P", 400, 800), self.pick(orders)[0])
                for _ in range(150)
            ]
            rows = {CUSTOMERS: customers, ORDERS: orders, PAYMENTS: payments}
            rows[TARGETS] = [self.target(self.day()) for _ in range(12)]
            if month == 3:
                rows = {
                    table: [self.spoil(row, table) for row in rows[table]]
                    for table in TABLES
                }
            elif month == 4:
                rows |= {
                    CUSTOMERS: [],
                    PAYMENTS: payments
                    + [self.payment(f"X{i}", "LOST") for i in range(30)],
                }
            elif month == 6:
                rows = {TARGETS: rows[TARGETS]}
            for table, table_rows in rows.items():
                # Line numbers increase within a delivery but are not monotonic across deliveries.
                raw_rows[table] += make_raw_rows(
                    table_rows, f"2030-{month:02d}-01", (month * 3 % 7 - 3) * 10**12
                )
        return {
            f"raw_{table.name}": self.random.sample(rows, len(rows))
            for table, rows in raw_rows.items()
        }

    def moment(self) -> datetime:
        return datetime.fromordinal(self.day().toordinal()).replace(
            hour=self.pick([0, 12, 23]), tzinfo=UTC
        )

    def audit_records(self) -> dict[str, list[tuple]]:
        def make_review() -> tuple:
            issue_key = self.pick(
                [self.key("O", 300), self.key("P", 900), "SAME", "o1 "]
            )
            return (
                issue_key,
                self.pick(model.SEVERITIES),
                "desk_1",
                "escalated",
                self.pick(_INVALID_TEXT),
                self.moment(),
            )

        def make_submission(submission_id: int) -> tuple:
            *text_fields, timestamp = make_review()
            text_fields = [
                self.pick(_INVALID_TEXT) if self.random.random() < 0.15 else text
                for text in text_fields
            ]
            return submission_id, *text_fields, self.pick([timestamp, None])

        def make_event(run_id: int, sequence: int) -> tuple:
            status = self.pick(["running", "success", "failed", "Running"])
            return (
                run_id,
                sequence,
                self.moment(),
                status,
                run_id,
                sequence,
                0,
                self.pick(_INVALID_TEXT),
            )

        inbox = [make_submission(i * 7) for i in range(120)]
        events = [
            make_event(run_id, sequence)
            for run_id in range(40)
            for sequence in range(self.pick([1, 2, 4]))
        ]
        return {
            "investigation_reviews": [(i * 3, *make_review()) for i in range(400)],
            "review_inbox": self.random.choices(inbox, k=240),
            "run_events": self.random.choices(events, k=150),
        }

    def order_files(self) -> list[tuple]:
        def make_csv() -> str:
            header = self.random.sample(
                [*ORDERS.columns, "memo"], self.pick([9, 9, 9, 8])
            )
            field_counts = [len(header)] * 8 + [1, len(header) - 1, len(header) + 1]
            row_count = self.pick([0, 3, 20])
            records = [header] + [
                self.random.choices(_INVALID_TEXT, k=self.pick(field_counts))
                for _ in range(row_count)
            ]

            def format_field(text: str | None) -> str:
                is_quoted = text is not None and (
                    set(text) & set('",\n') or self.random.random() < 0.2
                )
                return '"' + text.replace('"', '""') + '"' if is_quoted else text or ""

            line_ending = self.pick(["\n", "\r\n", "\n\n", "\r\n\r\n"])
            lines = (",".join(map(format_field, row)) for row in records)
            return (
                self.pick(["", "\ufeff"])
                + line_ending.join(lines)
                + self.pick(["", line_ending])
            )

        return [(f"file{i}.csv", make_csv()) for i in range(40)] + [
            ("empty.csv", ""),
            ("mark.csv", "\ufeff"),
        ]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    generator = _EdgeCaseDataGenerator(seed)
    tables = generator.ledger() | generator.deliveries() | generator.audit_records()
    return write_dataset(output_dir, **tables, order_files=generator.order_files())
