"""Lightweight statistical models of drift and size.

Each model is fitted on exact aggregates that Spark computes in a single pass. Training therefore
never iterates over the fact tables, and produces the same model regardless of partitioning.
"""
