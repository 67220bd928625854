"""Spark jobs for a bank's ledger warehouse: loads, daily marts, trial balance and controls."""

__version__ = "0.1.0"
