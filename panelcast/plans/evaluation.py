"""Validate published forecast files and score them once ground truth is available."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from panelcast.operators.joins import Dimension, left_join_all
from panelcast.operators.scoring import accuracy_metrics
from panelcast.plans.inputs import ForecastInputs
from panelcast.sources.forecast_files import read_forecasts
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import InputError, create_literal_table
from panelcast.sources.versions import require_latest_version

SEGMENTS = ("seen", "unseen", "all")

_READING_KEY = ["geohash", "day_no", "clock"]


def score_published(inputs: ForecastInputs, folder: str) -> DataFrame:
    """Return accuracy metrics and the validation R2 for each forecast in a folder.

    A test row's ground truth is the mean of the readings with the same location, day and clock.
    Rows without a matching reading are not scored. A row is ``seen`` if its location is in the
    training set. Raises ``InputError`` if a forecast has a missing, duplicate or unexpected Index,
    or a demand that is null or outside 0..1.
    """
    spark = inputs.test.sparkSession
    manifest = require_latest_version(spark, folder).manifest
    methods = manifest["outputs"]
    report = manifest["report"]
    forecasts = read_forecasts(spark, folder).groupBy("row_index", "method")
    forecasts = forecasts.agg(
        count("*").alias("n_lines"), F.max("demand").alias("prediction")
    )
    lines_agg = collect_list(struct("method", "n_lines", "prediction")).alias("lines")
    joined_df = _build_ground_truth(inputs).join(
        forecasts.groupBy("row_index").agg(lines_agg), "row_index", "full"
    )
    joined_df = materialize(joined_df, "published-forecasts")
    _validate_forecasts(joined_df, methods, folder)

    segment = explode(array("segment", lit("all")))
    exploded_df = joined_df.withColumn("segment", segment).select(
        "segment", "demand", inline("lines")
    )
    n_scored = count("demand").alias("n_scored")
    scores = exploded_df.groupBy("method", "segment").agg(n_scored, *accuracy_metrics())
    validation_r2 = {
        method: r2.get("pooled") for method, r2 in report.get("r2", {}).items()
    }
    validation_r2["best"] = validation_r2.get(report.get("winner"))
    method_segments = create_literal_table(
        spark,
        [
            (method, segment, validation_r2.get(method))
            for method in methods
            for segment in SEGMENTS
        ],
        "method string, segment string, validation_r2 double",
    )
    count_cols = ["n_rows", "n_scored"]
    result_df = method_segments.join(scores, ["method", "segment"], "left").fillna(
        0, count_cols
    )
    return result_df.select(
        "method", "segment", *count_cols, "bias", "rmse", "r2", "validation_r2"
    )


def _build_ground_truth(inputs: ForecastInputs) -> DataFrame:
    first_day, last_day = inputs.test.agg(F.min("day_no"), F.max("day_no")).first()
    readings = inputs.past.filter(col("day_no").between(first_day, last_day))
    actuals = readings.groupBy(*_READING_KEY).agg(avg("demand").alias("demand"))
    seen_locations = inputs.train.select(
        "geohash", lit("seen").alias("segment")
    ).distinct()
    dimensions = [
        Dimension(materialize(actuals, "true-demand"), _READING_KEY),
        Dimension(materialize(seen_locations, "seen-locations"), ["geohash"]),
    ]
    joined_df = left_join_all(
        inputs.test.select("row_index", *_READING_KEY), dimensions
    )
    return joined_df.select("row_index", "demand", "segment").fillna(
        {"segment": "unseen"}
    )


def _validate_forecasts(df: DataFrame, methods: list[str], folder: str) -> None:
    in_range = forall(
        "lines", lambda line: line["prediction"].between(0, 1).eqNullSafe(True)
    )
    error_reason = (
        when(isnull("segment"), "is not among the rows to forecast")
        .when(
            zeroifnull(array_size("lines")) < len(methods), "is absent from a forecast"
        )
        .when(exists("lines", lambda line: line["n_lines"] > 1), "is repeated")
        .when(~in_range, "has a demand that is missing or outside 0..1")
    )
    if (
        violation := df.select("row_index", error_reason)
        .filter(error_reason.isNotNull())
        .first()
    ):
        raise InputError(f"{folder}: Index {violation[0]} {violation[1]}")
