"""End-to-end CLI tests, from CSV input to forecast output."""

from __future__ import annotations

import csv

from panelcast.cli import main
from panelcast.jobs import discover_jobs
from panelcast.sources.forecast_files import read_forecasts
from panelcast.sources.schemas import TEST
from tests import town


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_accepts_forecast_day_and_writes_result(spark, town_dir, tmp_path):
    options = [
        "--input",
        town_dir,
        "--forecast-day",
        "30",
        "--result",
        f"{tmp_path}/rows",
    ]
    assert main(["run", "history_summary", *options]) == 0
    assert spark.read.parquet(f"{tmp_path}/rows").first().last_day == 28


def test_missing_input_prints_one_line_error(spark, tmp_path, capsys):
    assert main(["run", "history_summary", "--input", str(tmp_path)]) == 1
    assert "holds none of demand_history.parquet" in capsys.readouterr().err


def test_trained_ensemble_scores_csv_without_other_inputs(spark, town_dir, tmp_path):
    model_dir = f"{tmp_path}/model"
    output_dir = f"{tmp_path}/output"
    test_rows = [row for row in town.tables()["demand_test"] if "\n" not in row[3]]
    with open(tmp_path / "test.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [[field.header for field in TEST.fields], *test_rows]
        )

    train_options = ["--preset", "quick", "--max-depth", "2", "--row-share", "0.9"]
    assert (
        main(["train", "--input", town_dir, "--model", model_dir, *train_options]) == 0
    )
    assert (
        main(
            [
                "score",
                "--input",
                str(tmp_path),
                "--model",
                model_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )

    assert read_forecasts(spark, output_dir).filter(
        "demand BETWEEN 0 AND 1"
    ).count() == len(test_rows)
