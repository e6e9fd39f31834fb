import pytest

from panelcast import cli


def test_list_prints_one_line_per_query(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_queries())


def test_run_saves_full_result(spark, tiny_tables, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_path = str(tmp_path / "tiers")
    options = ["--data-dir", tiny_tables, "--threshold", "0.9", "--save", output_path]
    cli.main(["run", "advisory_tiers", *options])
    assert "margin_points" in capsys.readouterr().out
    assert (
        spark.read.parquet(output_path)
        .filter("predicted = 1")
        .agg({"prob": "min"})
        .first()[0]
        >= 0.9
    )


def test_run_rejects_unsupported_query_option(tiny_tables, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "gap_report", "--data-dir", tiny_tables, "--threshold", "0.5"])
    assert "takes no --threshold" in capsys.readouterr().err
