"""Reconcile stored counts and sizes with their source data using Apache Spark."""

__version__ = "0.1.0"
