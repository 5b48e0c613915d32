"""Tests for scenario projections of operating measures."""

import pandas as pd
import pytest

from tallyforge.plans import revenue
from tallyforge.plans.revenue.projection import PROJECTED_MEASURES
from tests.support import assert_same_rows, to_pandas, write_table


def make_linear_growth_history(lob: str, months: int) -> list[dict]:
    """Build monthly history with revenue rising by 1 a month from 100 and simple values for the other measures."""
    return [
        {
            "lob": lob,
            "year_month": 201601 + i // 12 * 100 + i % 12,
            "measure_name": name,
            "measure_value": value,
        }
        for i in range(months)
        for name, value in {
            "Total Revenue": 100.0 + i,
            "New Business Revenue": {49: None, 50: 182.0}.get(i, i - 8.0),
            "Cancellation Revenue": -20.0,
            "Renewal Rate": i / 100,
        }.items()
    ]


@pytest.fixture
def lines(tmp_path):
    rows = [
        *make_linear_growth_history("long", 60),
        *make_linear_growth_history("short", 59),
    ]
    return write_table(
        tmp_path,
        "revenue_measures",
        ({"row_id": i, **row} for i, row in enumerate(rows)),
    )


def test_scenario_adjustments_propagate_only_to_commission_and_share(
    spark, lines, tmp_path
):
    result = revenue.revenue_scenario_projection(
        spark, lines, str(tmp_path / "out")
    ).collect()
    result = {
        (row.scenario, row.step): [row[name] for name in PROJECTED_MEASURES]
        for row in result
    }
    assert len(result) == 67 * 6
    assert result["Base Prediction", 1] == pytest.approx(
        [160, 148, 40, -20, 0.54, 140, -8 / 140]
    )
    assert result["New Business Revenue_2.5", 1] == pytest.approx(
        [160, 148, 41, -20, 0.54, 140, -8 / 140]
    )
    assert result["Rate Commission_10.0", 1][-2:] == pytest.approx([154, 6 / 154])
    assert result["Rate Commission Percentage_5.0", 1][-2:] == pytest.approx(
        [148 / 1.06, -0.06]
    )
    assert result["Rate Commission Percentage_5.0", 2][-2:] == [None, None]

    saved_forecasts = pd.read_parquet(tmp_path / "out" / "projections").set_index(
        ["scenario", "step"]
    )["forecast"]
    assert (
        150 < saved_forecasts["Base Prediction", 1] < 180
        and saved_forecasts.notna().all()
    )
    assert (
        saved_forecasts["Rate Commission_10.0", 1]
        != saved_forecasts["Base Prediction", 1]
    )


def test_projected_revenue_matches_seasonal_forecast(spark, data):
    projected = (
        revenue.revenue_scenario_projection(spark, data)
        .select("lob", "step", "total_revenue")
        .distinct()
    )
    forecast = revenue.revenue_seasonal_forecast(spark, data).where(
        "phase = 'future' and step <= 6"
    )
    assert_same_rows(projected, forecast.select("lob", "step", "forecast").collect())


def test_loads_and_validates_custom_scenarios_from_csv(spark, lines, tmp_path):
    path = tmp_path / "own.csv"
    path.write_text("scenario,measure,percent\nDouble,renewal_rate,100\n")
    result = to_pandas(
        revenue.revenue_scenario_projection(spark, lines, scenario_path=str(path))
    )
    assert len(result) == 6 and result["renewal_rate"].min() == pytest.approx(1.08)
    path.write_text("scenario,measure,percent\nTypo,renewals,1\n")
    with pytest.raises(ValueError, match="Typo"):
        revenue.revenue_scenario_projection(spark, lines, scenario_path=str(path))
