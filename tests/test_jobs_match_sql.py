"""Tests that every job with a reference SQL query returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from panelcast.jobs import discover_jobs
from panelcast.plans import (
    backtests_sql,
    blending_sql,
    diagnostics_sql,
    features_sql,
    ingestion_sql,
    lookups_sql,
    maintenance_sql,
    profiles_sql,
)
from panelcast.streaming import results_sql
from tests.support import assert_matches_sql, get_test_data_dir

JOBS = discover_jobs()
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for name in JOBS
    for module in (
        backtests_sql,
        blending_sql,
        diagnostics_sql,
        features_sql,
        ingestion_sql,
        lookups_sql,
        maintenance_sql,
        profiles_sql,
        results_sql,
    )
    if hasattr(module, name.upper())
}


@pytest.fixture(params=["town", "supplied"])
def data_dir(request, town_dir):
    return town_dir if request.param == "town" else get_test_data_dir("sf0.001")


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), REFERENCE_SQL[name], data_dir)
