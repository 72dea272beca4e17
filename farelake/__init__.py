"""Taxi ride analytics on Spark: from CSV exports and a message topic to a data lake, marts and reports."""

__version__ = "0.1.0"
