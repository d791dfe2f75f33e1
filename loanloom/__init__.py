"""Loan-default features, models, decisions and monitoring on Spark."""

__version__ = "0.1.0"
