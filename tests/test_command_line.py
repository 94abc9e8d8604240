from datetime import date

import pytest

from firmlake import __main__ as command_line
from firmlake.jobs.features import intent_scores
from tests.support import values


def test_runs_plan_with_cli_options(spark, tables, lake, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    output_path = str(tmp_path / "result")
    options = [
        "--tables",
        tables,
        "--lake",
        lake.root,
        "--as-of",
        "2026-05-31",
        "--output",
        output_path,
    ]
    command_line.main(["daily_intent_scores", *options])
    assert values(spark.read.parquet(output_path)) == values(
        intent_scores(lake.features).read(spark, [date(2026, 5, 31)])
    )
    assert not spark.read.parquet(output_path).isEmpty()


def test_rejects_option_not_supported_by_plan(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["seed_frontier", "--tables", "anywhere", "--strict"])
    assert "--strict" in capsys.readouterr().err


def test_help_lists_all_plans():
    help_text = command_line.build_parser().format_help()
    assert all(name in help_text for name in command_line.discover_plans())
