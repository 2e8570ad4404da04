"""Jobs that ingest CSV files into typed tables, write a baseline forecast and validate inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelcast.concurrency import run_concurrently
from panelcast.operators.lookup import fit_lookup, look_up
from panelcast.operators.rows import history_until, compute_mean_label, with_constant
from panelcast.operators.validation import count_violations
from panelcast.plans.inputs import read_tables
from panelcast.settings import DEFAULT_TIMELINE, Timeline
from panelcast.sources.deliveries import TABLES_BY_KIND, LINE_KEY, ingest, value_columns
from panelcast.sources.forecast_files import write_forecasts
from panelcast.sources.schemas import DELIVERIES, HISTORY, TEST, TRAIN
from panelcast.sources.scratch import resolve_output_folder
from panelcast.sources.tables import read_table


def ingest_history_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest history CSV files, quarantining invalid lines, and return one row per line."""
    folder = resolve_output_folder(spark, output_dir, "ingested-history")
    ingested = ingest(read_table(spark, data_dir, DELIVERIES), ["history"], folder)
    return ingested.read(columns=[*LINE_KEY, "status", *value_columns(["history"])])


def ingest_train_test_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest train and test CSVs as two tables deduplicated on Index; return one row per line."""
    roles = ["train", "test"]
    folder = resolve_output_folder(spark, output_dir, "ingested-rows")
    ingested = ingest(read_table(spark, data_dir, DELIVERIES), roles, folder)
    return ingested.read().selectExpr(
        *LINE_KEY, "kind AS role", "status", *value_columns(roles)
    )


def csv_to_lookup_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Ingest all delivered CSV files and write the history lookup forecast for the test rows.

    Rows with no match in the history fall back to the mean training label (level 7).
    """
    folder = resolve_output_folder(spark, output_dir, "csv-forecast")
    ingested = ingest(
        read_table(spark, data_dir, DELIVERIES), list(TABLES_BY_KIND), f"{folder}/lines"
    )
    lookup_store, train_mean = run_concurrently(
        spark,
        lambda: fit_lookup(history_until(ingested.accepted("history"), timeline)),
        lambda: compute_mean_label(ingested.accepted("train")),
    )
    test_df = with_constant(ingested.accepted("test"), "train_mean", train_mean)
    result_df = look_up(test_df, lookup_store, default="train_mean", forecast="demand")
    forecast_df = result_df.select("row_index", "demand", "level_used")
    return write_forecasts(forecast_df, {"lookup": "demand"}, f"{folder}/forecast")


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each input that would fail to parse, match no profile or be defaulted.

    The job fails if an input's column names or types differ from its declared schema.
    """
    tables = (HISTORY, TRAIN, TEST)
    reports = [
        count_violations(df).select(lit(table.name).alias("table_name"), "*")
        for table, df in zip(tables, read_tables(spark, data_dir, *tables), strict=True)
    ]
    return reduce(DataFrame.unionByName, reports)
