"""Window functions over a station's history that avoid processing it all in a single task.

Each history is split into blocks of ``BLOCK_DAYS`` days, with one window partition per block.
A panel has one row per station day, so partition size is bounded regardless of volume or skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BLOCK_DAYS = 1024
DAY = "_day"
BLOCK = "_block"


def _block_id(day: Column) -> Column:
    return F.floor(day / BLOCK_DAYS)


def assign_overlapping_blocks(
    panel: DataFrame, back: int = 0, ahead: int = 0
) -> DataFrame:
    """Assign rows to blocks for windows that look ``back`` and ``ahead`` calendar days.

    Rows that a neighbouring block's windows need are replicated into that block. Evaluate
    expressions over :func:`block_window`, then remove the copies with :func:`drop_block_overlap`.
    """
    day = F.unix_date("date")
    block_ids = F.sequence(_block_id(day - ahead), _block_id(day + back))
    return panel.select("*", day.alias(DAY), F.explode(block_ids).alias(BLOCK))


def block_window() -> WindowSpec:
    """Return a date-ordered window per station and block. All uses share one shuffle and sort."""
    return Window.partitionBy("location", BLOCK).orderBy(DAY)


def is_core_row() -> Column:
    """Return whether a row is in its own block rather than an overlap copy."""
    return F.col(BLOCK) == _block_id(F.col(DAY))


def drop_block_overlap(blocked_df: DataFrame) -> DataFrame:
    """Drop the overlap rows and helper columns added by :func:`assign_overlapping_blocks`."""
    return blocked_df.filter(is_core_row()).drop(DAY, BLOCK)


def adjacent_day_value(value: Column | str, offset: int) -> Column:
    """Return ``value`` on the next (1) or previous (-1) day in the block, or null if missing."""
    window = block_window()
    day_exists = F.lead(DAY, offset).over(window) == F.col(DAY) + offset
    return F.when(day_exists, F.lead(value, offset).over(window))


def next_day_value(value: Column | str) -> Column:
    """Return ``value`` on the next calendar day in the block, or null if that day is missing."""
    return adjacent_day_value(value, 1)


def with_neighbour_rows(
    panel: DataFrame, offsets: Mapping[str, int], values: Sequence[str] = ()
) -> DataFrame:
    """Add structs with the date and ``values`` of the station's rows at the given *row* offsets.

    ``offsets`` maps each new column to its offset, negative for earlier rows. A neighbour may lie
    beyond a date gap of any length, so a fixed block overlap can miss it. Instead, the few rows
    at each block's boundaries go through a second, much smaller window per station.
    """
    row_struct = F.struct("date", *values)
    max_offset = max(abs(offset) for offset in offsets.values())
    window = block_window()
    is_boundary_row = (
        F.lag(DAY, max_offset).over(window).isNull()
        | F.lead(DAY, max_offset).over(window).isNull()
    )
    day = F.unix_date("date")
    neighbours_df = panel.withColumns({DAY: day, BLOCK: _block_id(day)}).withColumns(
        {"_at_edge": is_boundary_row}
        | {n: F.lead(row_struct, offset).over(window) for n, offset in offsets.items()}
    )
    station_window = Window.partitionBy("location").orderBy(DAY)
    boundary_df = neighbours_df.filter("_at_edge").withColumns(
        {
            n: F.coalesce(n, F.lead(row_struct, offset).over(station_window))
            for n, offset in offsets.items()
        }
    )
    return (
        neighbours_df.filter("NOT _at_edge")
        .unionByName(boundary_df)
        .drop(DAY, BLOCK, "_at_edge")
    )
