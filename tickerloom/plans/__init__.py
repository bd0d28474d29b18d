"""Predefined jobs and reports. Each takes a SparkSession and a data directory and returns a DataFrame.

Plans that write data also accept ``store_dir``. If it is omitted, they use a temporary store that
lasts until the application exits, leaving the data directory unchanged.
"""
