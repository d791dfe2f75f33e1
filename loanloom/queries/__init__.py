"""Predefined queries and jobs over a data directory, each with the signature ``(spark, data_dir)``.

The directory contains the input tables and the deployed model, and is treated as read-only. Queries that run
a full job write to the shared scratch directory and return the table saved there.
"""
