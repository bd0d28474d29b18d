"""Binary classification metrics as aggregate expressions that work with any grouping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.numeric import ratio_or_zero

# Maps each confusion matrix cell to its (actual, predicted) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
METRICS = ("accuracy", "precision", "recall", "f1")

_MIN_PROBABILITY = 1e-15


def confusion_counts(label_col: str, prediction_col: str = "predicted") -> list[Column]:
    """Count ``tp``, ``fp``, ``fn`` and ``tn``, excluding rows with a null label."""
    return [
        F.count_if(
            (F.col(label_col) == actual) & (F.col(prediction_col) == predicted)
        ).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_total() -> Column:
    """Sum the four confusion matrix counts."""
    return F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")


def metrics_from_counts() -> dict[str, Column]:
    """Compute accuracy, precision, recall and F1 from the confusion matrix counts.

    The positive class is 1. A metric is 0 if its denominator is zero.
    """
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    return {
        "accuracy": ratio_or_zero(tp + tn, confusion_total()),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def log_loss(target: Column, p_up: Column) -> Column:
    """Return the negative log of the probability assigned to each row's true class."""
    p_true = F.when(target == 1, p_up).otherwise(1 - p_up)
    return -F.log(F.greatest(p_true, F.lit(_MIN_PROBABILITY)))
