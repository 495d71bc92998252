"""Build a categorized spending ledger and reports from bank text messages with Spark."""

__version__ = "0.1.0"
