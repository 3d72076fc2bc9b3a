"""Lazy DataFrame transformations used by the jobs. Nothing in this package writes data."""
