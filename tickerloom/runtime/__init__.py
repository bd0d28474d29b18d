"""Spark runtime utilities for sessions, file I/O, intermediate results and concurrent jobs."""
