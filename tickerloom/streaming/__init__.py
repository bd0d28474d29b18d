"""Structured Streaming versions of the ingestion, indicator and monitoring jobs.

Bars and headlines can arrive weeks late and must still be processed, so a watermark could never
evict state. State is therefore kept in the store's tables instead of executor memory, and each
micro-batch reads only the part it needs. Every ``start_...`` function returns the running query;
see ``runner.start`` for triggers and checkpoint recovery.
"""
