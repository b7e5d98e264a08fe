"""Spark jobs that turn pay-and-display parking exports into validated layers, marts and reports."""

__version__ = "0.1.0"
