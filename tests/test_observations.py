from panelcast.sources.tables import read_table
from panelcast.streaming.live import _get_latest_observations
from tests.support import day, make_poll_row, write_tables


def test_latest_observations_do_not_parse_hourly_data(spark, tmp_path):
    # The hourly timestamp is deliberately malformed, so any attempt to parse it would fail.
    polls = [
        make_poll_row(1, "Alder", [0, 1]),
        make_poll_row(2, "Alder", [1, 2], hours_later=1, hourly={"time": ["no time"]}),
        make_poll_row(3, "Alder", [2, 3], hours_later=2, hourly={"time": []}),
    ]
    data_dir = write_tables(tmp_path, live_polls=polls)
    observations_df = _get_latest_observations(
        read_table(spark, data_dir, "live_polls")
    )
    rows = observations_df.select("date", "poll_id", "rain_sum").collect()
    assert sorted(rows) == [(day(0), 1, 0.0), (day(1), 2, 1.0), (day(2), 2, 2.0)]
