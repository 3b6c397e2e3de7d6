"""Finance KPIs, data-quality checks and controlled ledger loads on Apache Spark."""

__version__ = "0.1.0"
