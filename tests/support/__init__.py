"""Test helpers for building small input tables and checking results and execution metrics."""
