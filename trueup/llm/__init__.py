"""Operators that prepare a corpus for language model training.

Each module implements one DataFrame operator. ``queries`` applies them to a directory of tables.
Nothing else in the library imports this package.

Unless documented otherwise, operators treat null text as empty, pass unused columns through, and
overwrite any existing column that has the same name as an output column.
"""
