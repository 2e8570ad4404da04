"""Cross-fitting: one model per left-out fold, so every labelled row has an honest prediction."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, first

from panelcast.concurrency import compute_task_count
from panelcast.features.table import NON_FEATURES, feature_names
from panelcast.models.boosting import (
    FitSpec,
    FoldModel,
    TrainingSet,
    feature_array,
    feature_vector,
    fit_all,
)
from panelcast.models.finished_fits import FinishedFits
from panelcast.operators.folds import out_of_fold_or_mean
from panelcast.operators.rows import ROW_KEY
from panelcast.settings import ForecastSettings
from panelcast.sources.scratch import cached, materialize

# Every task sends a histogram per tree node, so tasks should be few and full.
_TARGET_TASKS = 32

_VECTOR_COLUMNS = ("fold", "demand", "features")

# The fold models of each booster, by its name.
Models = Mapping[str, Sequence[FoldModel]]


class CrossFitResult(NamedTuple):
    """Fold models, and their stored predictions for every row of a feature table."""

    models: Models
    predictions: DataFrame


def cross_fit(
    table: DataFrame, settings: ForecastSettings, work_dir: str | None = None
) -> CrossFitResult:
    """Fit every booster without every fold, and predict all rows."""
    models = fit_folds(table, settings, work_dir)
    return CrossFitResult(models, materialize(predict(table, models), "predictions"))


def fit_folds(
    table: DataFrame,
    settings: ForecastSettings,
    work_dir: str | None = None,
    labels: DataFrame | None = None,
) -> Models:
    """Fit every booster without every fold. Each fit is distributed, and several run at once.

    Finished fits are kept in ``work_dir``, if given, and are not repeated on the same rows.
    ``labels`` are as in ``training_set``.
    """
    folds = range(settings.n_folds)
    fits = [
        FitSpec(fold, each, name)
        for name, each in settings.boosters.items()
        for fold in folds
    ]
    with training_set(table, settings, labels) as training:
        if work_dir:
            fitted = FinishedFits(training, work_dir).fit_or_load(fits)
        else:
            fitted = fit_all(training, fits)
    return {
        name: [fitted[fit] for fit in fits if fit.name == name]
        for name in settings.boosters
    }


@contextmanager
def training_set(
    table: DataFrame, settings: ForecastSettings, labels: DataFrame | None = None
) -> Iterator[TrainingSet]:
    """The rows of a feature table that have a fold, made ready for any number of fits.

    ``labels`` gives the rows other values of ``fold`` and ``demand``.
    """
    rows = (table if labels is None else labels).filter(col("fold").isNotNull())
    fold_sizes = dict(rows.groupBy("fold").count().collect())
    if len(fold_sizes) < 2:
        raise ValueError("cross-fitting needs labelled rows of at least two locations")
    n_tasks = compute_task_count(
        sum(fold_sizes.values()), settings.rows_per_task, _TARGET_TASKS
    )
    features = feature_vector(feature_names(table))
    # Row sampling goes by position. Placing the rows by their key makes a fit repeatable, also
    # when a lost partition has to be computed again.
    if labels is None:
        placed = rows.repartition(n_tasks, *ROW_KEY).withColumn("features", features)
    else:
        # A join would choose its own partitions, and the wide rows would be shuffled twice.
        halves = table.select(*ROW_KEY, features).unionByName(
            rows, allowMissingColumns=True
        )
        whole = (first(name, ignorenulls=True).alias(name) for name in _VECTOR_COLUMNS)
        placed = halves.repartition(n_tasks, *ROW_KEY).groupBy(*ROW_KEY).agg(*whole)
    vectors = (
        placed.dropna(subset="fold")
        .sortWithinPartitions(*ROW_KEY)
        .select(*_VECTOR_COLUMNS)
    )
    if n_tasks == 1:
        with cached(vectors):
            yield TrainingSet(vectors, fold_sizes, n_tasks, settings.parallel_fits)
        return
    arrays = feature_array(feature_names(table)).alias("features")
    if labels is None:
        to_bin = rows.select(*ROW_KEY, "geohash", "fold", "demand", arrays)
    else:
        # As one array in single precision, the features take half the room in the join's shuffle.
        packed = table.select(*ROW_KEY, "geohash", arrays)
        to_bin = packed.join(rows.select(*ROW_KEY, "fold", "demand"), list(ROW_KEY))
    yield TrainingSet(vectors, fold_sizes, n_tasks, settings.parallel_fits, to_bin)


def predict(
    table: DataFrame, models: Models, names: Sequence[str] | None = None
) -> DataFrame:
    """``NON_FEATURES`` and one unclipped prediction per booster, in one pass without a shuffle.

    A row with a fold gets the model that never saw it, any other row the mean of all fold models.
    ``names`` are the features in the order of training; by default, those of the table.
    """
    rows = table.select(*NON_FEATURES, feature_vector(names or feature_names(table)))
    predictions = []
    for name, fold_models in models.items():
        columns = {each.fold: f"{name}_without_{each.fold}" for each in fold_models}
        for each in fold_models:
            # Used only here, the prediction is not computed for the rows of other folds.
            needed = expr(f"if(fold IS NULL OR fold = {each.fold}, prediction, NULL)")
            scored = each.model.transform(rows)
            rows = scored.withColumn(columns[each.fold], needed).drop("prediction")
        by_fold = {fold: col(column) for fold, column in columns.items()}
        predictions.append(out_of_fold_or_mean(by_fold).alias(name))
    return rows.select(*NON_FEATURES, *predictions)


def rounds_kept(models: Models) -> dict[str, list[int]]:
    """How many trees early stopping has left in each fold model."""
    return {
        name: [each.rounds_kept for each in folds] for name, folds in models.items()
    }
