"""The ``panelcast`` CLI: run a job, train or score with a forecaster, or evaluate forecasts."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from panelcast.jobs import discover_jobs, get_job_parameters, get_job_description
from panelcast.models.forecaster import load_forecaster, train_forecaster
from panelcast.plans.evaluation import score_published
from panelcast.plans.inputs import read_inputs
from panelcast.settings import (
    DEFAULT_TIMELINE,
    PRESETS,
    ForecastSettings,
    SettingsError,
    Timeline,
)
from panelcast.sources.forecast_files import write_forecasts
from panelcast.sources.schemas import TEST
from panelcast.sources.tables import InputError, read_table

# Types of the ``Booster`` fields that can be overridden for all models at once.
_TRAINING_OPTION_TYPES = {
    "max_rounds": int,
    "patience": int,
    "max_depth": int,
    "learning_rate": float,
    "row_share": float,
    "feature_share": float,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    try:
        options.command(options)
    except (InputError, SettingsError, FileNotFoundError) as error:
        print(f"panelcast: {error}", file=sys.stderr)
        return 1
    return 0


def _list_jobs(options: argparse.Namespace) -> None:
    sys.stdout.write(
        "".join(
            f"{name}: {get_job_description(job)}\n"
            for name, job in discover_jobs().items()
        )
    )


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    settings = _build_settings(options)
    available_kwargs = {
        "output_dir": options.output,
        "profile_dir": options.profiles,
        "settings": settings,
        "timeline": settings.timeline,
    }
    for name, flag in (("output_dir", "--output"), ("profile_dir", "--profiles")):
        if available_kwargs[name] and name not in get_job_parameters(job):
            raise SettingsError(f"{options.job} takes no {flag}")
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in get_job_parameters(job)
    }
    result_df = job(_get_spark_session(), options.input, **job_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=False)


def _train(options: argparse.Namespace) -> None:
    inputs = read_inputs(_get_spark_session(), options.input, options.profiles)
    train_forecaster(*inputs, options.model, _build_settings(options))


def _score(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    requests_df = read_table(spark, options.input, TEST)
    forecasts_df = load_forecaster(spark, options.model).forecast(requests_df)
    write_forecasts(forecasts_df, {"forecast": "forecast"}, options.output)


def _evaluate(options: argparse.Namespace) -> None:
    scores_df = score_published(
        read_inputs(_get_spark_session(), options.input), options.forecasts
    )
    scores_df.orderBy("segment", "method").show(100, truncate=False)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("panelcast").getOrCreate()


def _build_settings(options: argparse.Namespace) -> ForecastSettings:
    overrides = {
        name: value
        for name in _TRAINING_OPTION_TYPES
        if (value := getattr(options, name)) is not None
    }
    settings = PRESETS[options.preset].with_budget(**overrides)
    return replace(settings, timeline=Timeline(options.forecast_day))


def _build_parser() -> argparse.ArgumentParser:
    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument(
        "--input", required=True, help="folder with the input tables"
    )

    training_args = argparse.ArgumentParser(add_help=False)
    training_args.add_argument(
        "--forecast-day", type=int, default=DEFAULT_TIMELINE.forecast_day
    )
    training_args.add_argument(
        "--profiles", help="profile store to use in place of the history"
    )
    training_args.add_argument(
        "--preset", choices=PRESETS, default="standard", help="how long to train"
    )
    for name, option_type in _TRAINING_OPTION_TYPES.items():
        training_args.add_argument(
            f"--{name.replace('_', '-')}", type=option_type, help="overrides the preset"
        )

    parser = argparse.ArgumentParser(
        prog="panelcast", description="Demand forecasts on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name all jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", parents=[input_args, training_args], help="run one job"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--output", help="folder for the forecasts, tables or report that it writes"
    )
    run_parser.add_argument(
        "--result", help="new folder for its rows as Parquet; else a few are shown"
    )
    run_parser.set_defaults(command=_run_job)

    train_parser = subparsers.add_parser(
        "train", parents=[input_args, training_args], help="train and store an ensemble"
    )
    train_parser.add_argument("--model", required=True, help="folder to store it in")
    train_parser.set_defaults(command=_train)

    score_parser = subparsers.add_parser(
        "score", parents=[input_args], help="forecast with a stored ensemble"
    )
    score_parser.add_argument(
        "--model", required=True, help="folder that it is stored in"
    )
    score_parser.add_argument(
        "--output", required=True, help="folder for the CSV forecast"
    )
    score_parser.set_defaults(command=_score)

    evaluate_parser = subparsers.add_parser(
        "evaluate", parents=[input_args], help="score published forecasts"
    )
    evaluate_parser.add_argument(
        "--forecasts", required=True, help="folder that they were published in"
    )
    evaluate_parser.set_defaults(command=_evaluate)
    return parser
