"""Test the command-line interface."""

from datetime import datetime

import pandas as pd
import pytest

from crankwatch import cli


def test_settings_are_parsed_as_typed_options():
    parser = cli.build_parser()
    assert (
        parser.parse_args(["anomaly_events", "in", "--warning", "2.5"]).warning == 2.5
    )
    assert (
        parser.parse_args(
            ["batch_monitoring_run", "in", "--no-publish-metrics"]
        ).publish_metrics
        is False
    )
    assert parser.parse_args(
        ["time_slice", "in", "--end", "2026-03-01"]
    ).end == datetime(2026, 3, 1)
    assert all(name in parser.format_help() for name in cli.COMMANDS)


def test_result_is_printed_or_saved(spark, awkward_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["dataset_summary", awkward_dir])
    assert "BEFORE-1970" in capsys.readouterr().out
    cli.main(
        [
            "recent_alerts",
            awkward_dir,
            "--count",
            "2",
            "--save",
            str(tmp_path / "alerts"),
        ]
    )
    assert pd.read_parquet(tmp_path / "alerts").alert_no.max() == 2


def test_streaming_missing_table_exits_with_clear_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    with pytest.raises(
        SystemExit, match="no such file or folder: .*engine_readings.parquet"
    ):
        cli.main(["stream_running_baselines", str(tmp_path)])


@pytest.mark.parametrize("options", [[], ["--output", ""]])
@pytest.mark.parametrize("command", sorted(cli.STORING_COMMANDS))
def test_write_commands_require_output_path(command, options, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "in", *options])
    assert "--output" in capsys.readouterr().err.splitlines()[-1]
