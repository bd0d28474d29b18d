"""Convert model output to predicted classes, directions and signed sentiment scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTIMENT_CLASSES = ("negative", "neutral", "positive")


def is_probability(p_up: Column) -> Column:
    """Check whether a value is in [0, 1]. False for NaN, which Spark orders above all numbers."""
    return p_up.between(0.0, 1.0)


def predicted_class(p_up: Column) -> Column:
    """Return 1 (up) if ``p_up`` is strictly greater than 0.5, otherwise 0."""
    return (p_up > 0.5).cast("int")


def direction_and_confidence(p_up: Column) -> dict[str, Column]:
    """Return the predicted direction and its probability, rounded half-even to four decimals."""
    return {
        "direction": F.when(p_up > 0.5, "up").when(p_up <= 0.5, "down"),
        "confidence": F.bround(F.greatest(p_up, 1 - p_up), 4),
    }


def signed_sentiment(label: Column, score: Column) -> Column:
    """Return ``score`` for a positive label, ``-score`` for a negative label, and 0 otherwise."""
    signed = F.when(label == "positive", score).when(label == "negative", -score)
    return F.coalesce(signed, F.lit(0.0))
