import csv
from pathlib import Path
from panelcast.schema import PANEL_COLUMNS
from panelcast.sources.panel_csv import read_lines

EDGE_CASE_NAMES = [
    "",
    " padded ",
    'Birch, "Upper"',
    "back\\slash",
    "Écluse",
    "NaN",
    "#1",
    '"',
]


def _make_csv_line(**fields):
    row = dict.fromkeys(PANEL_COLUMNS, "1") | {"date": "2020-02-29"} | fields
    return ",".join(row.values())


def _read_exported_lines(workspace):
    files = Path(workspace.read_report("export")["folder"]).glob("*.csv")
    return [file.read_text(encoding="utf-8").splitlines() for file in files]


def test_read_lines_preserves_line_numbers_across_partitions(spark, tmp_path):
    lines = [str(number) if number % 7 else "" for number in range(1, 2000)]
    (tmp_path / "long.csv").write_text("\r\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = read_lines(session, str(tmp_path)).select("line_no", "line_text")
    assert sorted(lines_df.collect()) == list(enumerate(lines, start=1))
