"""The column catalog: each column's declared role, checked against the feature matrix schema."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from panelcast.schema import (
    CYCLICAL_COLUMNS,
    HOURLY_SUMMARIES,
    LABEL,
    LAG_FEATURES,
    LIVE_MEASURES,
    TRAILING_FEATURES,
)
from panelcast.session import create_local_dataframe

log = logging.getLogger(__name__)


class CatalogEntry(NamedTuple):
    """A column's role and the rationale for it."""

    role: str
    rationale: str

    @property
    def is_input(self) -> bool:
        return self.role in ("numeric", "categorical")


CATALOG = {
    LABEL: CatalogEntry(
        "target", "What the models predict; unknown until the next day has ended."
    ),
    "location": CatalogEntry(
        "categorical", "Gives each station its own base rate of rain."
    ),
    "weather_code": CatalogEntry(
        "categorical", "Names a kind of sky; the numbers have no order."
    ),
    "season": CatalogEntry(
        "categorical", "Marks the sharp onset and retreat of the monsoon."
    ),
    **{
        name: CatalogEntry(
            "numeric", "Measured on the day itself, so it is known when forecasting."
        )
        for name in [*LIVE_MEASURES, *HOURLY_SUMMARIES]
        if name != "weather_code"
    },
    **dict.fromkeys(
        ["latitude", "longitude"],
        CatalogEntry("numeric", "Places stations that training never saw."),
    ),
    **dict.fromkeys(
        CYCLICAL_COLUMNS,
        CatalogEntry("numeric", "The time of year, with no jump at New Year."),
    ),
    **{
        lag.name: CatalogEntry(
            "numeric", f"Persistence and change: {lag.source} on day D-{lag.days}."
        )
        for lag in LAG_FEATURES
    },
    **{
        window.name: CatalogEntry(
            "numeric", f"Build-up: {window.source} over days D-{window.days} to D-1."
        )
        for window in TRAILING_FEATURES
    },
    "date": CatalogEntry("metadata", "Identifies and orders rows."),
    "region": CatalogEntry(
        "metadata", "Follows from the station, so it adds nothing as an input."
    ),
    "month": CatalogEntry(
        "metadata", "For reports; the models get its sine and cosine."
    ),
    "day_of_year": CatalogEntry(
        "metadata", "For reports; the models get its sine and cosine."
    ),
    "year": CatalogEntry(
        "metadata", "Decides the split; as an input it would not carry over."
    ),
    "precipitation_sum": CatalogEntry(
        "dropped", "Duplicates rain_sum where it does not snow."
    ),
    "next_date": CatalogEntry("dropped", "Looks ahead; only labelling may use it."),
    "next_day_rain_sum": CatalogEntry("dropped", "Gives the label away."),
}


def detect_schema_drift(features_df: DataFrame) -> dict[str, list[str]]:
    """Return the columns missing from the catalog and the model inputs missing from ``features_df``."""
    actual_cols = features_df.columns
    return {
        "uncatalogued": [name for name in actual_cols if name not in CATALOG],
        "missing_inputs": [
            n for n, entry in CATALOG.items() if entry.is_input and n not in actual_cols
        ],
    }


def build_catalog_report(features_df: DataFrame) -> DataFrame:
    """Report the role, presence and null count of every column in the catalog or ``features_df``."""
    drift = detect_schema_drift(features_df)
    if any(drift.values()):
        log.warning("the feature matrix has drifted from the catalog: %s", drift)
    uncatalogued_entry = CatalogEntry(
        "uncatalogued", "Built, but nobody has declared what it is for."
    )
    entries = CATALOG | dict.fromkeys(drift["uncatalogued"], uncatalogued_entry)
    counts = features_df.selectExpr(
        *[f"count_if(`{name}` IS NULL)" for name in features_df.columns]
    ).first()
    null_counts = dict(zip(features_df.columns, counts, strict=True))
    return create_local_dataframe(
        features_df.sparkSession,
        [
            (
                name,
                entry.role,
                entry.is_input,
                name in null_counts,
                null_counts.get(name),
                entry.rationale,
            )
            for name, entry in entries.items()
        ],
        "column_name string, column_role string, is_input boolean, in_matrix boolean,"
        " n_nulls bigint, rationale string",
    )
