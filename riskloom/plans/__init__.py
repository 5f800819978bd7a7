"""Predefined queries over a directory of input tables.

Each takes `(spark, data_dir)` and returns a DataFrame. Input tables are never modified: queries
that write output use a new directory in the shared workspace.
"""
