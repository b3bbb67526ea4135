"""Operators that take DataFrames and return DataFrames, so they compose with ``DataFrame.transform``."""
