"""Percentages and classification metrics that handle division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_DECIMALS = 4


def percent(
    numerator: Column | str, denominator: Column | str, decimals: int | None = None
) -> Column:
    """Return the ratio as a percentage, optionally rounded half-even; null on division by zero."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    value = F.try_divide(numerator * 100.0, denominator)
    return value if decimals is None else F.bround(value, decimals)


def confusion_metrics() -> dict[str, Column]:
    """Compute accuracy, precision, recall and F1 from ``tp``, ``fp``, ``tn`` and ``fn``.

    A metric with a zero denominator is 0.
    """
    tp, fp, tn, fn = (F.col(name) for name in ("tp", "fp", "tn", "fn"))
    fractions = {
        "accuracy": (tp + tn, tp + fp + tn + fn),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    return {
        name: F.bround(safe_divide(numerator, denominator), METRIC_DECIMALS)
        for name, (numerator, denominator) in fractions.items()
    }


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
