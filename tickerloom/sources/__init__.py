"""Readers and parsers for external sources: price feeds, news API responses and databases."""
