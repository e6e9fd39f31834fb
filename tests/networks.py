"""Synthetic model input data for a weather station network."""

import datetime as dt

import numpy as np
import pyarrow as pa

from panelcast.schema import LABEL, NUMERIC_INPUTS
from panelcast.sources.scratch import materialize


def make_station_network_df(spark, n_stations, n_days):
    """Generate one row of features and a rain label per station and day.

    Rain probability increases with humidity and latitude, for weather code 61 and at station 5.
    """
    rng = np.random.default_rng(7)
    station_ids, day_offsets = np.divmod(np.arange(n_stations * n_days), n_days)
    columns = {
        name: rng.normal(size=len(day_offsets)).round(1) for name in NUMERIC_INPUTS
    }
    columns |= {"latitude": station_ids % 5 * 1.0, "longitude": station_ids % 3 * 1.0}
    weather_codes = rng.choice([0, 3, 61], len(day_offsets))
    log_odds = columns["relative_humidity_2m_mean"] + columns["latitude"] / 2 - 2
    log_odds += 2 * (weather_codes == 61) + 9 * (station_ids == 5)
    columns |= {
        "location": [f"Station {station_id:04}" for station_id in station_ids],
        "date": [
            dt.date(2020, 1, 1) + dt.timedelta(offset)
            for offset in day_offsets.tolist()
        ],
        "weather_code": weather_codes,
        "season": rng.choice(["Winter", "Post_Monsoon"], len(day_offsets)),
        LABEL: (rng.logistic(size=len(day_offsets)) < log_odds).astype(np.int32),
    }
    return materialize(spark.createDataFrame(pa.table(columns)))
