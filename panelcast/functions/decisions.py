"""Column expressions for rain predictions, advisory tiers and contributing weather conditions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.calendar import MONSOON

DEFAULT_THRESHOLD = 0.5

# Decision thresholds available to forecasters, in percent.
THRESHOLD_PERCENTS = range(10, 91, 5)

# Minimum rain probability for the high and moderate advisory tiers.
HIGH_ADVISORY = 0.70
MODERATE_ADVISORY = 0.40

# Thresholds for weather conditions that favour next-day rain.
HUMID_ABOVE_PCT = 80
WET_DAY_ABOVE_MM = 5
WET_SPELL_ABOVE_MM = 20
LOW_PRESSURE_BELOW_HPA = 1005


def validate_threshold(threshold: float) -> None:
    """Raise ``ValueError`` if ``threshold`` is outside the allowed range."""
    min_threshold = THRESHOLD_PERCENTS[0] / 100
    max_threshold = THRESHOLD_PERCENTS[-1] / 100
    if not min_threshold <= threshold <= max_threshold:
        raise ValueError(
            f"the threshold must be from {min_threshold} to {max_threshold}, not {threshold}"
        )


def predicted(threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 if ``prob`` is at least ``threshold``, 0 if it is lower, and null if it is null."""
    return (F.col("prob") >= threshold).cast("int")


def decision_columns(threshold: float = DEFAULT_THRESHOLD) -> dict[str, Column]:
    """Derive the prediction, signed margin (percentage points) and advisory tier from ``prob``."""
    validate_threshold(threshold)
    prob = F.col("prob")
    advisory = (
        F.when(prob >= HIGH_ADVISORY, "high")
        .when(prob >= MODERATE_ADVISORY, "moderate")
        .when(prob.isNotNull(), "low")
    )
    return {
        "predicted": predicted(threshold),
        "margin_points": 100 * (prob - threshold),
        "advisory": advisory,
    }


def prediction_outcome(threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Classify each prediction as TP, FP, FN or TN using ``prob`` and ``y_true``."""
    predicted_rain = F.col("prob") >= threshold
    actual_rain = F.col("y_true") == 1
    return (
        F.when(predicted_rain & actual_rain, "TP")
        .when(predicted_rain, "FP")
        .when(actual_rain, "FN")
        .otherwise("TN")
    )


def rain_conditions() -> Column:
    """Return an array naming the rain-favouring conditions met by each row of model inputs.

    Null values never satisfy a condition. The three-day total is rounded first so that
    floating-point error in the sum cannot push it over the threshold.
    """
    is_wet_day = F.col("rain_sum") > WET_DAY_ABOVE_MM
    is_wet_spell = F.round("rain_sum_3d_total", 6) > WET_SPELL_ABOVE_MM
    conditions = {
        "high_humidity": F.col("relative_humidity_2m_mean") > HUMID_ABOVE_PCT,
        "monsoon": F.col("season") == MONSOON,
        "persistent_rain": is_wet_day | is_wet_spell,
        "low_pressure": F.col("pressure_msl_mean") < LOW_PRESSURE_BELOW_HPA,
    }
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
