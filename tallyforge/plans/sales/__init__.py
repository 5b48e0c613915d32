"""Sales jobs for order, line item, customer and supplier data."""

from tallyforge.plans.sales.claims import two_provider_members
from tallyforge.plans.sales.firms import ingest_firm_responses
from tallyforge.plans.sales.kpi import (
    kpi_dimension_totals,
    kpi_revenue_calendar,
    kpi_seasonal_forecast,
    kpi_top_mix_by_country,
    kpi_weekly_forecast,
)
from tallyforge.plans.sales.products import (
    best_seller_by_country_year,
    product_category_rollup,
)
from tallyforge.plans.sales.supply import (
    daily_units_backtest,
    facility_assignment,
    inventory_daily_balance,
    regional_demand_trend,
)

__all__ = [
    "best_seller_by_country_year",
    "daily_units_backtest",
    "facility_assignment",
    "ingest_firm_responses",
    "inventory_daily_balance",
    "kpi_dimension_totals",
    "kpi_revenue_calendar",
    "kpi_seasonal_forecast",
    "kpi_top_mix_by_country",
    "kpi_weekly_forecast",
    "product_category_rollup",
    "regional_demand_trend",
    "two_provider_members",
]
