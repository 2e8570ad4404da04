"""Tests that published forecasts are scored from their files and invalid files are rejected."""

from __future__ import annotations

import pytest

from panelcast.plans.evaluation import score_published
from panelcast.plans.inputs import ForecastInputs
from panelcast.sources.forecast_files import write_forecasts
from panelcast.sources.tables import InputError, create_literal_table

ROW_SCHEMA = "row_index bigint, geohash string, day_no int, clock string, demand double"


def get_scores_by_segment(spark, output_dir, csv_body: str):
    rows = [
        (1, "a", 49, "3:0", 0.2),
        (2, "a", 49, "4:0", 0.6),
        (3, "b", 49, "3:0", None),
    ]
    df = create_literal_table(spark, rows, ROW_SCHEMA)
    report = {"r2": {"own": {"pooled": 0.9}}}
    write_forecasts(df.limit(0), {"own": "demand"}, str(output_dir), report)
    (output_dir / "v000001/own/more.csv").write_text(f"Index,demand\n{csv_body}")
    inputs = ForecastInputs(df, df.filter("geohash = 'a'"), df.drop("demand"))
    return {
        row.segment: row[2:]
        for row in score_published(inputs, str(output_dir)).collect()
    }


def test_rows_without_actuals_are_counted_but_not_scored(spark, tmp_path):
    assert get_scores_by_segment(spark, tmp_path, "1,0.3\n2,0.7\n3,1") == {
        "seen": pytest.approx((2, 2, 0.1, 0.1, 0.75, 0.9)),
        "unseen": (1, 0, None, None, None, 0.9),
        "all": pytest.approx((3, 2, 0.1, 0.1, 0.75, 0.9)),
    }


# These invalid files are synthetic test data.
@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        ("1,0\n2,0", "Index 3 is absent"),
        ("1,0\n2,0\n3,0\n2,0", "Index 2 is repeated"),
        ("1,0\n2,0\n3,0\n4,0", "Index 4 is not among"),
        ("1,1.5\n2,0\n3,0", "Index 1 has a demand"),
        ("1,0\n2,\n3,0", "Index 2 has a demand"),
    ],
)
def test_rejects_invalid_forecast_file(spark, tmp_path, lines, complaint):
    with pytest.raises(InputError, match=complaint):
        get_scores_by_segment(spark, tmp_path, lines)
