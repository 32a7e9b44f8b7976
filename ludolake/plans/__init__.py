"""Game market tables, each defined as a transformation of other DataFrames.

Functions that only build a table's column expressions are cached. Expressions are immutable and hold no data,
and building them for a wide table takes thousands of JVM calls.
"""
