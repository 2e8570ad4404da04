"""Scoring, blending and stacking jobs that use three profile forecasts as ensemble members.

The members are the mean demand per location and hour over the full history (``m1``), over recent
days (``m2``) and on the anchor day's weekday (``m3``). They use the same ensemble code as the
boosted models, but need no training and are fully deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from panelcast.concurrency import run_concurrently
from panelcast.features import history
from panelcast.functions.numeric import clip
from panelcast.models.blending import build_blend, find_optimal_blend, score_grid
from panelcast.models.ensemble import fit_ensemble
from panelcast.models.joint_moments import JointMoments, compute_overall_moments
from panelcast.models.self_training import pseudo_label
from panelcast.operators.folds import assign_balanced_folds, fold_if_train
from panelcast.operators.levels import LOCATION, PROFILE_KEY, Statistic, explode_levels
from panelcast.operators.lookup import attach, store_profile
from panelcast.operators.profiles import union_by_name
from panelcast.operators.rows import (
    ROW_KEY,
    TRAIN_ROLE,
    filter_train_rows,
    compute_mean_label,
    union_train_test,
    filter_test_rows,
    with_role,
)
from panelcast.operators.scoring import POOLED, select_best, score_folds
from panelcast.plans.inputs import read_inputs, read_tables
from panelcast.settings import DEFAULT_TIMELINE, Timeline
from panelcast.sources.forecast_files import read_forecasts, write_forecasts
from panelcast.sources.schemas import HISTORY, TRAIN
from panelcast.sources.scratch import resolve_output_folder
from panelcast.sources.tables import create_literal_table

MEMBERS = ("m1", "m2", "m3")

_PERCENT_COLUMNS = ("w1_pct", "w2_pct", "w3_pct")


def member_forecasts(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return each row's key, fold, label and three member forecasts."""
    df = _with_members_and_folds(*_read_all_rows(spark, data_dir), timeline)
    return df.select(*ROW_KEY, "fold", "demand", *MEMBERS)


def fold_r2_scores(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return each member's RMSE and R2 per location fold and over all training rows (fold -1)."""
    df = _with_members_and_folds(*_read_train_rows(spark, data_dir), timeline)
    scores = score_folds(df, MEMBERS)
    return scores.selectExpr("method AS member", "fold", "n_rows", "rmse", "r2")


def blend_weight_search(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Grid-search the blend weights, returning R2 for all 144 combinations and flagging the best."""
    scores = score_grid(_compute_train_moments(spark, data_dir, timeline))
    best_percents = select_best(scores)
    return create_literal_table(
        spark,
        [(*percents, r2, percents == best_percents) for percents, r2 in scores.items()],
        "w1_pct int, w2_pct int, w3_pct int, r2 double, is_best boolean",
    )


def blend_weights_refined(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return the optimal continuous blend weights, their R2 and the best grid-search R2."""
    moments = _compute_train_moments(spark, data_dir, timeline)
    scores = score_grid(moments)
    best_percents = select_best(scores)
    blend = (
        find_optimal_blend(moments) if moments else build_blend(MEMBERS, best_percents)
    )
    r2 = moments.r2(moments.sse(blend)) if moments else None
    return create_literal_table(
        spark,
        [(*blend.weights.values(), r2, scores[best_percents])],
        "w1 double, w2 double, w3 double, r2 double, grid_r2 double",
    )


def blend_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Forecast the test rows with the best grid weights on the training rows and write a CSV."""
    df = _with_members(*_read_all_rows(spark, data_dir), timeline)
    best_percents = select_best(
        score_grid(compute_overall_moments(filter_train_rows(df), MEMBERS))
    )
    weights = dict(zip(_PERCENT_COLUMNS, best_percents, strict=True))
    forecasts = filter_test_rows(df).select(
        "row_index",
        *(lit(percent).alias(name) for name, percent in weights.items()),
        clip(build_blend(MEMBERS, best_percents).column()).alias("forecast"),
    )
    folder = resolve_output_folder(spark, output_dir, "blend-forecast")
    return write_forecasts(forecasts, {"blend": "forecast"}, folder, weights)


def ridge_stack_weights(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return the ridge coefficients and holdout R2 for each held-out fold."""
    df = _with_members_and_folds(*_read_train_rows(spark, data_dir), timeline)
    ensemble = fit_ensemble(df, MEMBERS)
    stack_scores = [score for score in ensemble.scores if score.method == "stack"]
    n_rows_by_fold = {s.fold: s.n_rows for s in stack_scores}
    r2_by_fold = {s.fold: s.r2 for s in stack_scores}
    fold_results = [
        (
            fold,
            n_rows_by_fold.get(POOLED, 0) - n_rows_by_fold.get(fold, 0),
            *(
                [model.intercept, *model.weights.values()]
                if model
                else [None] * (1 + len(MEMBERS))
            ),
            r2_by_fold.get(fold),
        )
        for fold, model in ensemble.stack.items()
    ]
    coef_schema = "intercept double, w1 double, w2 double, w3 double"
    return create_literal_table(
        spark, fold_results, f"fold int, n_fit bigint, {coef_schema}, holdout_r2 double"
    )


def ridge_stack_forecast(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return unclipped ridge stack predictions: out-of-fold for train, fold-averaged for test."""
    df = _with_members_and_folds(*_read_all_rows(spark, data_dir), timeline)
    predictions = fit_ensemble(filter_train_rows(df), MEMBERS).apply(df)
    return predictions.select(*ROW_KEY, "fold", col("stack").alias("prediction"))


def candidate_selection(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return the R2 of each member, the blend and the stack, flagging the best candidate."""
    df = _with_members_and_folds(*_read_train_rows(spark, data_dir), timeline)
    ensemble = fit_ensemble(df, MEMBERS)
    candidate_scores = [
        (method, candidate_no, r2, method == ensemble.winner)
        for candidate_no, (method, r2) in enumerate(ensemble.pooled_r2.items(), start=1)
    ]
    schema = "method string, candidate_no int, r2 double, is_best boolean"
    return create_literal_table(spark, candidate_scores, schema)


def candidate_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Write each candidate's forecast and the best forecast as CSV, then read the files back."""
    df = _with_members_and_folds(*_read_all_rows(spark, data_dir), timeline)
    ensemble = fit_ensemble(filter_train_rows(df), MEMBERS)
    outputs = {name: name for name in (*ensemble.candidates, "best")}
    forecasts = ensemble.apply(filter_test_rows(df)).select("row_index", *outputs)
    folder = resolve_output_folder(spark, output_dir, "candidate-forecasts")
    write_forecasts(forecasts, outputs, folder, ensemble.report())
    return read_forecasts(spark, folder)


def pseudo_labelled_rows(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Build the self-training set.

    Test rows are pseudo-labelled with the best forecast, and folds are reassigned over all rows.
    """
    df = _with_members_and_folds(*_read_all_rows(spark, data_dir), timeline)
    return pseudo_label(fit_ensemble(filter_train_rows(df), MEMBERS).apply(df))


def _read_all_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    readings, train, test = read_inputs(spark, data_dir)
    return readings, union_train_test(train, test)


def _read_train_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    readings, train = read_tables(spark, data_dir, HISTORY, TRAIN)
    return readings, with_role(train, TRAIN_ROLE)


def _compute_train_moments(
    spark: SparkSession, data_dir: str, timeline: Timeline
) -> JointMoments | None:
    return compute_overall_moments(
        _with_members(*_read_train_rows(spark, data_dir), timeline), MEMBERS
    )


def _with_members(
    readings: DataFrame, df: DataFrame, timeline: Timeline, *folds: DataFrame
) -> DataFrame:
    statistics = history.select_statistics("hgh_mean", "recent_gh_mean", "same_dow_gh")
    profile = union_by_name(
        [history.profile(readings, statistics.values(), timeline), *folds]
    )
    store, train_mean = run_concurrently(
        df.sparkSession,
        lambda: store_profile(profile),
        lambda: compute_mean_label(filter_train_rows(df)),
    )
    fold_statistic = {"fold": Statistic(LOCATION, "fold")} if folds else {}
    enriched_df = attach(df, store, statistics | fold_statistic)
    long_run_mean = coalesce("hgh_mean", lit(train_mean))
    member_cols = (coalesce(name, long_run_mean) for name in statistics)
    return enriched_df.withColumns(dict(zip(MEMBERS, member_cols, strict=True)))


def _with_members_and_folds(
    readings: DataFrame, df: DataFrame, timeline: Timeline
) -> DataFrame:
    fold_profile = explode_levels(
        assign_balanced_folds(filter_train_rows(df)), [LOCATION]
    ).select(*PROFILE_KEY, "fold")
    return _with_members(readings, df, timeline, fold_profile).withColumn(
        "fold", fold_if_train()
    )
