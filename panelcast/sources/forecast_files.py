"""Forecasts as CSV with the header ``Index,demand``, and the report of the run that made them."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelcast.concurrency import map_concurrently
from panelcast.functions.numeric import clip
from panelcast.sources.scratch import cached, checkpoint
from panelcast.sources.versions import require_latest_version, new_version

log = logging.getLogger(__name__)

FORECAST_SCHEMA = "Index bigint, demand double"


def write_forecasts(
    df: DataFrame,
    output_columns: Mapping[str, str],
    folder: str,
    report: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Publish a set of forecasts, clipped to 0..1, and return the sorted input rows.

    ``output_columns`` maps each output name to its column. Each output is a folder of CSV part
    files that are in Index order when read in file name order, so no single task has to write it
    all. The rows are sorted once for all outputs, which are committed atomically with the report.
    """
    # Cache the input: a sort samples it before the full read, and it may be costly to recompute.
    with cached(df):
        sorted_df = checkpoint(df.orderBy("row_index"))
    with new_version(df.sparkSession, folder) as version:

        def write_output(name: str) -> None:
            forecast_df = sorted_df.select("row_index", clip(col(output_columns[name])))
            forecast_df.toDF("Index", "demand").write.csv(
                f"{version.path}/{name}", header=True
            )

        map_concurrently(df.sparkSession, write_output, output_columns)
        version.manifest.update(outputs=list(output_columns), report=report or {})
    log.info("published %s: %s", version.path, json.dumps(version.manifest))
    return sorted_df


def read_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest set of forecasts in a folder as ``(method, row_index, demand)``."""
    version = require_latest_version(spark, folder)

    def read_output(name: str) -> DataFrame:
        df = spark.read.csv(
            f"{version.path}/{name}", FORECAST_SCHEMA, header=True, enforceSchema=False
        )
        return df.select(lit(name), "Index", "demand").toDF(
            "method", "row_index", "demand"
        )

    return reduce(DataFrame.unionByName, map(read_output, version.manifest["outputs"]))


def write_report(spark: SparkSession, folder: str, report: Mapping[str, Any]) -> None:
    """Publish and log the report of a run that writes no forecast."""
    with new_version(spark, folder) as version:
        version.manifest.update(report=report)
    log.info("published %s: %s", version.path, json.dumps(report))


def read_report(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the report of the latest completed run in a folder."""
    return require_latest_version(spark, folder).manifest["report"]
