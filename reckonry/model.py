"""Table definitions, schemas and column constraints for the ledger."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampType()
INT = IntegerType()
LONG = LongType()
AMOUNT = DecimalType(12, 2)  # row-level monetary amount
MONEY = DecimalType(18, 2)  # aggregated monetary amount
FRACTION = DecimalType(5, 4)  # a rate from 0 to 1
PERCENT = DecimalType(5, 2)  # a rate from 0 to 100

# Allowed values for the status and severity columns.
ORDER_STATUSES = ("completed", "pending", "cancelled")
PAYMENT_STATUSES = ("success", "failed", "pending")
SEVERITIES = ("low", "medium", "high")

# Corrupt record column added when reading CSV. Holds the raw text of a record that does not match the header.
MALFORMED = "malformed"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


@dataclass(frozen=True)
class Field:
    """A required column and its value constraints.

    ``is_label`` marks free text that is trimmed and lowercased in staging. ``default`` is the raw value used
    when the column is missing from a file entirely.
    """

    name: str
    dtype: DataType = TEXT
    max_length: int | None = None
    minimum: int | None = None
    maximum: int | None = None
    allowed: tuple[str, ...] = ()
    is_label: bool = False
    default: str | None = None


@dataclass(frozen=True)
class Table:
    """A ledger table. The first field is the primary key; the foreign key to ``parent`` shares the parent's key name.

    ``name`` is used in reports and in the store, ``public_name`` for files, views and database tables.
    """

    name: str
    public_name: str
    fields: tuple[Field, ...]
    date_column: str
    amount_column: str | None = None
    parent: Table | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def defaults(self) -> dict[str, str]:
        return {
            field.name: field.default
            for field in self.fields
            if field.default is not None
        }

    @property
    def file_name(self) -> str:
        return f"{self.public_name}.csv"

    @property
    def schema(self) -> StructType:
        """Typed schema of the stored table."""
        return build_schema(**{field.name: field.dtype for field in self.fields})

    @property
    def raw_schema(self) -> StructType:
        """Schema of raw input rows: arrival order and delivery date, followed by every column as a string."""
        return build_schema(
            line_id=LONG, delivery_date=DATE, **dict.fromkeys(self.columns, TEXT)
        )


CUSTOMERS = Table(
    name="customers",
    public_name="customers",
    fields=(
        Field("customer_id", max_length=20),
        Field("region", max_length=50, is_label=True),
        Field("segment", max_length=30, is_label=True),
        Field("signup_date", DATE),
    ),
    date_column="signup_date",
)

ORDERS = Table(
    name="orders",
    public_name="orders",
    fields=(
        Field("order_id", max_length=20),
        Field("customer_id", max_length=20),
        Field("order_date", DATE),
        Field("product_category", max_length=30, is_label=True),
        Field("quantity", INT, minimum=1),
        Field("order_amount", AMOUNT, minimum=0),
        Field("discount_amount", AMOUNT, minimum=0, default="0"),
        Field("status", max_length=20, allowed=ORDER_STATUSES, is_label=True),
    ),
    date_column="order_date",
    amount_column="order_amount",
    parent=CUSTOMERS,
)

PAYMENTS = Table(
    name="payments",
    public_name="payments",
    fields=(
        Field("payment_id", max_length=20),
        Field("order_id", max_length=20),
        Field("payment_date", DATE),
        Field("payment_method", max_length=30, is_label=True),
        Field("payment_status", max_length=20, allowed=PAYMENT_STATUSES, is_label=True),
        Field("payment_amount", AMOUNT, minimum=0),
    ),
    date_column="payment_date",
    amount_column="payment_amount",
    parent=ORDERS,
)

TARGETS = Table(
    name="targets",
    public_name="daily_kpi_targets",
    fields=(
        Field("metric_date", DATE),
        Field("target_revenue", AMOUNT, minimum=0),
        Field("target_payment_success_rate", FRACTION, minimum=0, maximum=1),
        Field("target_order_count", INT, minimum=0),
    ),
    date_column="metric_date",
    amount_column="target_revenue",
)

# In dependency order: parent tables come before their children.
TABLES = (CUSTOMERS, ORDERS, PAYMENTS, TARGETS)

# Required fields of a submitted review; the notes and timestamp are optional.
REVIEW_FIELDS = (
    Field("issue_key", max_length=20),
    Field("severity", allowed=SEVERITIES),
    Field("reviewer", max_length=100),
    Field("decision", max_length=30),
)

_DECISION = {field.name: TEXT for field in REVIEW_FIELDS} | {
    "reviewer_notes": TEXT,
    "reviewed_at": TIME,
}
REVIEW_INBOX_SCHEMA = build_schema(submission_id=LONG, **_DECISION)
REVIEW_LOG = "investigation_reviews"
REVIEW_LOG_SCHEMA = build_schema(review_id=LONG, submission_id=LONG, **_DECISION)

RUN_COUNTS = ("orders_loaded", "payments_loaded", "issues_exported")
RUN_EVENT_SCHEMA = build_schema(
    run_id=LONG,
    event_no=INT,
    event_at=TIME,
    status=TEXT,
    **dict.fromkeys(RUN_COUNTS, LONG),
    error_message=TEXT,
)

UPLOAD_SCHEMA = build_schema(file_name=TEXT, content=TEXT)
