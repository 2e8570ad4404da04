"""Tests that non-training jobs handle an empty history or entirely empty inputs."""

from __future__ import annotations

import pytest

from panelcast.jobs import discover_jobs, get_job_parameters
from panelcast.plans import features_sql, lookups_sql
from tests import town
from tests.support import assert_matches_sql, write_tables

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "settings" not in get_job_parameters(job)
}

# Reports whose row count does not depend on the input data.
FIXED_ROW_COUNTS = {
    "history_summary": 1,
    "blend_weights_refined": 1,
    "input_validation_report": 3,
    "leakage_audit": 3,
    "candidate_selection": 5,
    "ridge_stack_weights": 5,
    "fallback_level_accuracy": 6,
    "fold_leakage_comparison": 6,
    "train_test_feature_shift": 122,
    "blend_weight_search": 144,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(town.tables(), ())
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_inputs_return_empty_or_fixed_size_result(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("empty", ["demand_history", "demand_train"])
def test_rows_are_preserved_when_one_input_is_empty(spark, tmp_path, empty):
    data_dir = write_tables(tmp_path, **town.tables() | {empty: []})
    for name, sql in {
        "feature_table_build": features_sql.FEATURE_TABLE_BUILD,
        "previous_day_forecast": lookups_sql.PREVIOUS_DAY_FORECAST,
    }.items():
        assert_matches_sql(JOBS[name](spark, data_dir), sql, data_dir)
