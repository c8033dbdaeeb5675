"""Predefined queries and jobs.

Each takes a SparkSession and a directory of input tables and returns a DataFrame. Jobs that write
results also accept `output_dir`, which defaults to a new directory in the shared workspace.
"""
