"""Incremental recomputation of the rows in a derived table that depend on changed station days."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.keys import filter_by_station_days
from panelcast.schema import PANEL_KEY


def _expand_date_ranges(station_days: DataFrame, back: int, ahead: int) -> DataFrame:
    day_range = F.sequence(F.unix_date("date") - back, F.unix_date("date") + ahead)
    exploded = station_days.select("location", F.explode(day_range).alias("day"))
    return exploded.select(
        "location", F.date_from_unix_date("day").alias("date")
    ).distinct()


class WindowedTransform(NamedTuple):
    """A panel transform whose output for day D depends on days D - back through D + ahead."""

    derive: Callable[[DataFrame], DataFrame]
    back: int = 0
    ahead: int = 0

    def affected_by(self, changed_keys: DataFrame) -> DataFrame:
        """Return the station days whose derived row may be inserted, updated or deleted."""
        return _expand_date_ranges(changed_keys, back=self.ahead, ahead=self.back)

    def needed_for(self, changed_keys: DataFrame) -> DataFrame:
        """Return the input station days required to recompute the affected rows."""
        padding_days = self.back + self.ahead
        return _expand_date_ranges(changed_keys, back=padding_days, ahead=padding_days)

    def recompute(self, panel: DataFrame, changed_keys: DataFrame) -> DataFrame:
        """Recompute the affected rows; the values match a full refresh of the updated ``panel``."""
        input_df = filter_by_station_days(panel, self.needed_for(changed_keys))
        derived_df = filter_by_station_days(
            self.derive(input_df), self.affected_by(changed_keys)
        )
        return derived_df.select(
            *PANEL_KEY, *[name for name in derived_df.columns if name not in PANEL_KEY]
        )
