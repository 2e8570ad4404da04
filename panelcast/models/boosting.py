"""Train gradient-boosted tree models, each with one fold held out for early stopping.

Training sets that fit in a single task use MLlib, which cannot add trees to an existing model.
Trees are therefore fitted in blocks, each on the residuals of the previous blocks, and then merged
into one model.

MLlib re-bins the rows for every block and scans all of them for every tree level of every fit.
Larger training sets are instead binned once, and their fits share each pass in ``histogram_trees``.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from typing import NamedTuple

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, var_pop

from panelcast.concurrency import SharedConcurrencyLimiter, map_concurrently
from panelcast.models.binning import compute_bin_edges, build_binned_blocks
from panelcast.models.histogram_trees import ResidualBlocks, Tree
from panelcast.models.tree_export import to_mllib_model
from panelcast.settings import Booster
from panelcast.sources.scratch import get_shared_folder

log = logging.getLogger(__name__)

# Just below the largest finite float32.
_MAX_FLOAT_SQL = "3e38F"

# Quantize features so that trees cannot split on floating-point noise: the difference of two equal
# means can be 0 or 1e-17 depending on summation order.
_QUANTIZATION_SCALE_SQL = f"{2**32}D"

# Maximum boosting rounds per block. Progress is logged at least this often.
_BLOCK_ROUNDS = 200

# MLlib gives the first tree of a fit a weight of 1, which would overfit. Trees are therefore fitted
# one at a time, scaled by the learning rate, until at most this fraction of the signal can remain.
_BLOCK_RESIDUAL_THRESHOLD = 0.1

# After that, whole blocks are scaled by this weight, and their later trees use a higher learning
# rate to compensate.
_BLOCK_WEIGHT = 0.5

_QUEUED_TASKS_PER_CORE = 5

# Every task sends histograms, so a core only gets an extra task above this many binned rows.
_BINNED_ROWS_PER_TASK = 400_000

# Limits concurrent fits across the whole process, including those of jobs running in parallel.
_FIT_LIMITER = SharedConcurrencyLimiter()


class TrainingSet(NamedTuple):
    """Training rows of ``(fold, demand, features)`` and the row count of each non-empty fold.

    If the rows span multiple tasks, ``to_bin`` holds the same rows with their row key and
    ``geohash``, and with the features as an array.
    """

    rows: DataFrame
    fold_sizes: Mapping[int, int]
    n_tasks: int
    parallel_fits: int
    to_bin: DataFrame | None = None

    @property
    def fits_at_once(self) -> int:
        """Just enough concurrent fits to saturate the cores, as each caches a copy of the rows."""
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return min(
            self.parallel_fits,
            math.ceil(_QUEUED_TASKS_PER_CORE * n_cores / self.n_tasks),
        )


class FitSpec(NamedTuple):
    """A booster to fit and the fold to hold out."""

    fold: int
    booster: Booster
    name: str = "booster"


class _WeightedTree(NamedTuple):
    java_model: JavaObject
    weight: float


@dataclass(frozen=True)
class FoldModel:
    """A model trained with ``fold`` held out, and its validation RMSE after each round."""

    fold: int
    model: GBTRegressionModel
    n_valid: int = 0
    valid_rmse: Sequence[float] = ()

    @property
    def rounds_kept(self) -> int:
        return self.model.getNumTrees

    def importances(self, feature_cols: Sequence[str]) -> list[tuple[str, float]]:
        """Return normalized gain importances, sorted by descending value and then by name."""
        pairs = zip(
            feature_cols, self.model.featureImportances.toArray().tolist(), strict=True
        )
        return sorted(pairs, key=lambda pair: (-pair[1], pair[0]))


# A fit that has finished training, and a callable that builds its model while other fits continue.
_CompletedFit = tuple[FitSpec, Callable[[], FoldModel]]


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Convert ``feature_array`` to an ML vector column named ``features``."""
    return array_to_vector(feature_array(feature_cols)).alias("features")


def feature_array(feature_cols: Sequence[str]) -> Column:
    """Assemble the given columns into a single float32 array.

    MLlib accepts neither nulls nor infinities. Values are clamped to a finite range and nulls are
    imputed with its minimum, so one split can isolate them and no rows have to be dropped.
    """
    quantized = (
        f"cast(rint({name} * {_QUANTIZATION_SCALE_SQL}) / {_QUANTIZATION_SCALE_SQL} + 0 AS float)"
        for name in feature_cols
    )
    clamped = (
        f"least(greatest({expr}, -{_MAX_FLOAT_SQL}), {_MAX_FLOAT_SQL})"
        for expr in quantized
    )
    return F.expr(f"array({', '.join(clamped)})")


def fit_all(
    training: TrainingSet,
    specs: Sequence[FitSpec],
    on_complete: Callable[[FitSpec, FoldModel], None] | None = None,
) -> dict[FitSpec, FoldModel]:
    """Fit all specs concurrently, as in ``fit_without_fold``, calling ``on_complete`` for each."""
    spark, models = training.rows.sparkSession, {}

    def complete_fit(spec: FitSpec, build_model: Callable[[], FoldModel]) -> None:
        models[spec] = build_model()
        if on_complete:
            on_complete(spec, models[spec])

    if training.to_bin is None:
        builders = ((spec, partial(_fit_in_blocks, training, *spec)) for spec in specs)
    else:
        builders = _fit_binned(training, specs)
    map_concurrently(
        spark, lambda builder: complete_fit(*builder), builders, training.fits_at_once
    )
    return models


def fit_without_fold(
    training: TrainingSet, fold: int, booster: Booster, name: str = "booster"
) -> FoldModel:
    """Train on the other folds and keep the trees up to the best round on ``fold``.

    If the booster has no patience set, all rounds are kept. An empty validation fold cannot trigger
    early stopping, so it gets a short, fixed number of rounds.
    """
    spec = FitSpec(fold, booster, name)
    return fit_all(training, [spec])[spec]


def find_best_round(errors: Sequence[float], patience: int) -> int:
    """Return the earliest round (1-based) with the lowest error before early stopping triggers."""
    best_index = 0
    for index, error in enumerate(errors):
        if index - best_index > patience:
            break
        if error < errors[best_index]:
            best_index = index
    return best_index + 1


def _count_single_rounds(booster: Booster) -> int:
    return next(
        n
        for n in count(1)
        if (1 - booster.learning_rate) ** n <= _BLOCK_RESIDUAL_THRESHOLD
    )


def _find_best_and_last_round(
    booster: Booster, errors: Sequence[float]
) -> tuple[int, int]:
    """Return the best round and the round to stop at, given the validation errors so far."""
    if not booster.patience:
        return booster.max_rounds, booster.max_rounds
    if not errors:
        last_round = min(
            _count_single_rounds(booster) + booster.patience, booster.max_rounds
        )
        return last_round, last_round
    best_round = find_best_round(errors, booster.patience)
    return best_round, min(best_round + booster.patience, booster.max_rounds)


def _fit_binned(
    training: TrainingSet, specs: Sequence[FitSpec]
) -> Iterator[_CompletedFit]:
    spark = training.rows.sparkSession
    n_rows = sum(training.fold_sizes.values())
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = min(
        training.n_tasks, n_cores * math.ceil(n_rows / n_cores / _BINNED_ROWS_PER_TASK)
    )
    # Long-running fits write checkpoints to the shared folder.
    get_shared_folder(spark)
    for max_bins in {spec.booster.max_bins for spec in specs}:
        edges = compute_bin_edges(training.to_bin, n_rows, max_bins)
        # Rows from one location share many feature values, so co-locate them for pre-aggregation.
        blocks = build_binned_blocks(training.to_bin, edges, n_tasks, order=["geohash"])
        matching_specs = [spec for spec in specs if spec.booster.max_bins == max_bins]
        yield from _fit_jointly(training, matching_specs, blocks, edges)


def _fit_jointly(
    training: TrainingSet,
    specs: Sequence[FitSpec],
    blocks: RDD,
    edges: Sequence[np.ndarray],
) -> Iterator[_CompletedFit]:
    def build_model(spec: FitSpec, trees: list[Tree], errors: list[float]) -> FoldModel:
        valid_df = training.to_bin.filter(col("fold") == spec.fold)
        r2_suffix = _format_r2_suffix(valid_df, errors[: len(trees)])
        log.info(
            "%s, fold %d: kept %d rounds%s", spec.name, spec.fold, len(trees), r2_suffix
        )
        model = to_mllib_model(valid_df.sparkSession, trees, edges)
        return FoldModel(
            spec.fold, model, training.fold_sizes.get(spec.fold, 0), errors
        )

    pending = {fit_id: ([], []) for fit_id in range(len(specs))}
    residuals = ResidualBlocks(
        blocks, edges, [(spec.fold, spec.booster) for spec in specs]
    )
    with closing(residuals), _FIT_LIMITER.several_of(
        training.parallel_fits
    ) as reserve_slots:
        while pending:
            # A completed fit frees a slot for the next one, from this training set or another job.
            active_ids = list(islice(pending, reserve_slots(len(pending))))
            for fit_id, (tree, sse) in residuals.add_trees(active_ids).items():
                (fold, booster, name), (trees, errors) = specs[fit_id], pending[fit_id]
                trees.append(tree)
                if booster.patience and fold in training.fold_sizes:
                    errors.append(rmse := math.sqrt(sse / training.fold_sizes[fold]))
                    log.info(
                        "%s, fold %d, round %d: error %.5f",
                        name,
                        fold,
                        len(errors),
                        rmse,
                    )
                best_round, last_round = _find_best_and_last_round(booster, errors)
                if len(trees) >= last_round:
                    del pending[fit_id]
                    yield specs[fit_id], partial(
                        build_model, specs[fit_id], trees[:best_round], errors
                    )


def _fit_in_blocks(
    training: TrainingSet, fold: int, booster: Booster, name: str
) -> FoldModel:
    in_fold = col("fold") == fold
    valid_df = training.rows.filter(in_fold)
    train_df = training.rows.filter(~in_fold)
    spark = train_df.sparkSession
    n_valid = training.fold_sizes.get(fold, 0)
    n_single = _count_single_rounds(booster)
    best_round, last_round = _find_best_and_last_round(booster, [])
    trees: list[_WeightedTree] = []
    errors: list[float] = []

    with _FIT_LIMITER.one_of(training.fits_at_once):
        while len(trees) < last_round:
            # End the block where early stopping could trigger, to avoid fitting unnecessary trees.
            n_rounds = min(
                1 if len(trees) < n_single else _BLOCK_ROUNDS, last_round - len(trees)
            )
            block = _fit_block(
                _compute_residuals(train_df, trees), booster, len(trees), n_rounds
            )
            if booster.patience and n_valid:
                residuals_df = _compute_residuals(valid_df, trees)
                mse_by_round = _build_gbt_model(spark, block).evaluateEachIteration(
                    residuals_df, "squared"
                )
                errors += map(math.sqrt, mse_by_round)
                best_round, last_round = _find_best_and_last_round(booster, errors)
                log.info(
                    "%s, fold %d, round %d: error %.5f",
                    name,
                    fold,
                    len(errors),
                    errors[-1],
                )
            trees += block

    log.info(
        "%s, fold %d: kept %d rounds%s",
        name,
        fold,
        best_round,
        _format_r2_suffix(valid_df, errors[:best_round]),
    )
    return FoldModel(
        fold, _build_gbt_model(spark, trees[:best_round]), n_valid, errors[:last_round]
    )


def _fit_block(
    df: DataFrame, booster: Booster, start_round: int, n_rounds: int
) -> list[_WeightedTree]:
    scale = max(_BLOCK_WEIGHT if n_rounds > 1 else 0, booster.learning_rate)
    if not start_round:
        # Offset the labels so that the first tree, once scaled, starts from the mean, not zero.
        mean = round(df.agg(avg("label")).first()[0], 6)
        df = df.withColumn("label", col("label") + mean / scale - mean)
    model = GBTRegressor(
        lossType="squared",
        maxIter=n_rounds,
        # MLlib fits each tree to twice the residual.
        stepSize=booster.learning_rate / scale / 2,
        maxDepth=booster.max_depth,
        maxBins=booster.max_bins,
        minInstancesPerNode=booster.min_leaf_rows,
        subsamplingRate=booster.row_share,
        featureSubsetStrategy=(
            "all" if booster.feature_share == 1 else str(booster.feature_share)
        ),
        seed=booster.seed + start_round,
    ).fit(df)
    weights = (scale * weight for weight in model.treeWeights)
    return list(map(_WeightedTree, model._java_obj.trees(), weights))


def _compute_residuals(df: DataFrame, trees: Sequence[_WeightedTree]) -> DataFrame:
    if not trees:
        return df.selectExpr("demand AS label", "features")
    predictions_df = _build_gbt_model(df.sparkSession, trees).transform(df)
    return predictions_df.selectExpr("demand - prediction AS label", "features")


def _build_gbt_model(
    spark: SparkSession, trees: Sequence[_WeightedTree]
) -> GBTRegressionModel:
    """Build a model through Py4J, since only the JVM class can be constructed from trees."""
    gateway = spark.sparkContext._gateway
    package = spark._jvm.org.apache.spark.ml.regression
    java_trees = gateway.new_array(package.DecisionTreeRegressionModel, len(trees))
    weights = gateway.new_array(spark._jvm.double, len(trees))
    for i, tree in enumerate(trees):
        java_trees[i], weights[i] = tree
    java_model = package.GBTRegressionModel(
        "boosted", java_trees, weights, java_trees[0].numFeatures()
    )
    return GBTRegressionModel(java_model)


def _format_r2_suffix(valid_df: DataFrame, errors: Sequence[float]) -> str:
    if not errors or not log.isEnabledFor(logging.INFO):
        return ""
    variance = valid_df.agg(var_pop("demand")).first()[0]
    return f", R2 {1 - errors[-1] ** 2 / variance:.4f}" if variance else ""
