"""Fraud scoring for account-to-account transfers, on Apache Spark."""

__version__ = "0.1.0"
