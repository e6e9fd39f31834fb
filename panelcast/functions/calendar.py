"""Date parts, cyclical encodings and seasons."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MONSOON = "Southwest_Monsoon"

# Month numbers for each season of the monsoon climate.
SEASON_MONTHS = {
    "Winter": (1, 2),
    "Summer_PreMonsoon": (3, 4, 5),
    MONSOON: (6, 7, 8, 9),
    "Post_Monsoon": (10, 11, 12),
}
MONTH_NAMES = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
DAYS_PER_YEAR = 365.25


def season(month: Column) -> Column:
    """Map a month number to its season name."""
    season_by_month = {
        number: name for name, months in SEASON_MONTHS.items() for number in months
    }
    return F.element_at(
        F.lit([season_by_month[number] for number in range(1, 13)]), month
    )


def month_name(month: Column) -> Column:
    """Map a month number to its abbreviated English name."""
    return F.element_at(F.lit(MONTH_NAMES), month)


def cyclical_features(month: Column, day_of_year: Column) -> dict[str, Column]:
    """Encode month and day of year as sine/cosine pairs, so December is adjacent to January."""
    month_angle = 2 * math.pi * month / 12
    day_angle = 2 * math.pi * day_of_year / DAYS_PER_YEAR
    return {
        "month_sin": F.sin(month_angle),
        "month_cos": F.cos(month_angle),
        "day_of_year_sin": F.sin(day_angle),
        "day_of_year_cos": F.cos(day_angle),
    }


def calendar_columns(date_col: str = "date") -> dict[str, Column]:
    """Return all features derived from the date column, keyed by column name."""
    month = F.month(date_col)
    day_of_year = F.dayofyear(date_col)
    return {
        "year": F.year(date_col),
        "month": month,
        "day_of_year": day_of_year,
        **cyclical_features(month, day_of_year),
        "season": season(month),
    }
