"""Tokenization and truncation helpers for headlines and search phrases."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Input limit of the text models, in code points. Sentiment uses only this prefix of a title.
MAX_SCORED_CHARS = 512

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, without Unicode normalization.

    Tokens are extracted first because lowercasing can expand a letter into a letter plus a
    combining mark.
    """
    return F.transform(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
        lambda token: F.lower(token),
    )


def truncate_for_scoring(title: Column | str) -> Column:
    """Truncate a title to the sentiment model's input limit."""
    return F.substring(title, 1, MAX_SCORED_CHARS)


def exceeds_scoring_limit(title: Column | str) -> Column:
    """Check whether a title exceeds the sentiment model's input limit."""
    return F.length(title) > MAX_SCORED_CHARS
