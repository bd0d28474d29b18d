"""Batch jobs that write to a store. All are safe to rerun after an interruption."""
