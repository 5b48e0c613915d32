"""Revenue analysis and forecasting across insurance lines of business."""

from tallyforge.plans.revenue.analysis import (
    remainder_normality_test,
    revenue_cross_correlation,
    revenue_metric_report,
    seasonal_decomposition,
    series_autocorrelation,
    stationarity_test,
)
from tallyforge.plans.revenue.forecast import (
    revenue_forecast_build,
    revenue_operating_forecast,
    revenue_seasonal_forecast,
)
from tallyforge.plans.revenue.history import (
    revenue_derived_metrics,
    revenue_history_prepare,
    revenue_month_sheet,
)
from tallyforge.plans.revenue.projection import revenue_scenario_projection
from tallyforge.plans.revenue.scenarios import (
    revenue_scenario_forecast,
    scenario_target_adjustments,
)
from tallyforge.plans.revenue.tuning import (
    arima_order_search,
    revenue_lasso_tuning,
    revenue_model_comparison,
    revenue_ridge_tuning,
    revenue_tree_tuning,
)

__all__ = [
    "arima_order_search",
    "remainder_normality_test",
    "revenue_cross_correlation",
    "revenue_derived_metrics",
    "revenue_forecast_build",
    "revenue_history_prepare",
    "revenue_lasso_tuning",
    "revenue_metric_report",
    "revenue_model_comparison",
    "revenue_month_sheet",
    "revenue_operating_forecast",
    "revenue_ridge_tuning",
    "revenue_scenario_forecast",
    "revenue_scenario_projection",
    "revenue_seasonal_forecast",
    "revenue_tree_tuning",
    "scenario_target_adjustments",
    "seasonal_decomposition",
    "series_autocorrelation",
    "stationarity_test",
]
