"""Inventory balances, demand forecasting and facility assignment."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import mape, smape
from tallyforge.functions.calendar import to_calendar_date, period_end, period_index
from tallyforge.functions.numeric import is_finite, floor_as_double
from tallyforge.kernels.timeseries import differenced_ar_forecast
from tallyforge.operators.joins import with_global_aggregates
from tallyforge.operators.neighbours import find_nearest_neighbours
from tallyforge.operators.periods import fill_empty_periods
from tallyforge.operators.series import Series, apply_per_series
from tallyforge.plans.sales.kpi import read_orders_with_customers
from tallyforge.plans.sales.products import read_line_items_with_parts
from tallyforge.runtime import materialize, spread
from tallyforge.sources.tables import read_table

OPENING_STOCK = 500

# Lead times for stock movements. Every third location is remote and uses the order lead time for deliveries too.
DELIVERY_LEAD_DAYS = 1
ORDER_LEAD_DAYS = 2
REMOTE_MODULUS = 3

# Scale factors for deriving account coordinates, and the travel cost per order per kilometre.
KM_PER_NATION = 40.0
BALANCE_PER_KM = 10
COST_PER_KM = 0.5

# A centre's capacity, as a multiple of the mean demand per centre.
CAPACITY_FACTOR = 2


def inventory_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closing stock per location, item and day, accounting for order and delivery lead times."""
    is_delivery = F.col("l_returnflag") == "R"
    is_local_delivery = is_delivery & (F.col("l_suppkey") % REMOTE_MODULUS != 0)
    lead_days = F.when(is_local_delivery, DELIVERY_LEAD_DAYS).otherwise(ORDER_LEAD_DAYS)
    movements = (
        read_line_items_with_parts(spark, data_dir)
        .filter(is_finite("l_quantity"))
        .select(
            F.col("l_suppkey").alias("location_id"),
            F.col("p_type").alias("item"),
            F.date_add(to_calendar_date("l_shipdate"), lead_days).alias(
                "inventory_date"
            ),
            (F.when(is_delivery, 1).otherwise(-1) * F.col("l_quantity")).alias(
                "change"
            ),
        )
    )
    daily = (
        movements.dropna()
        .groupBy("location_id", "item", "inventory_date")
        .agg(F.sum("change").alias("net_change"))
    )
    # Daily aggregation bounds each window partition to one row per day, even for skewed keys.
    running_window = Window.partitionBy("location_id", "item").orderBy("inventory_date")
    return daily.withColumn(
        "closing_stock", OPENING_STOCK + F.sum("net_change").over(running_window)
    )


def regional_demand_trend(
    spark: SparkSession, data_dir: str, years_ahead: int = 3
) -> DataFrame:
    """Fit a least-squares trend to each region's yearly order counts and extrapolate it by ``years_ahead`` years."""
    yearly = (
        read_orders_with_customers(spark, data_dir)
        .filter(F.isnotnull("o_orderdate"))
        .groupBy(
            F.col("c_nationkey").alias("region_id"), F.year("o_orderdate").alias("year")
        )
        .count()
    )
    regressions = yearly.groupBy("region_id").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "count"))).alias("observed"),
        F.sequence(F.max("year") + 1, F.max("year") + years_ahead).alias("coming"),
        F.regr_slope("count", "year").alias("slope"),
        F.avg("year").alias("mean_year"),
        F.avg("count").alias("mean_demand"),
    )
    year = F.col("demand_year")
    all_years = F.concat(F.map_keys("observed"), "coming")
    region_years = regressions.filter(F.size("observed") >= 2).withColumn(
        "demand_year", F.explode(all_years)
    )
    trend = F.col("mean_demand") + F.col("slope") * (year - F.col("mean_year"))
    return region_years.select(
        "region_id", year, F.col("observed")[year].alias("demand"), trend.alias("trend")
    )


def _compute_account_positions(
    accounts: DataFrame, key_col: str, nation_col: str, balance_col: str
) -> DataFrame:
    position = F.array(
        F.col(nation_col) * KM_PER_NATION,
        floor_as_double(F.col(balance_col) / BALANCE_PER_KM),
    )
    return accounts.filter(F.isnotnull(nation_col) & is_finite(balance_col)).select(
        key_col, position.alias("position")
    )


def facility_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each region to its nearest service centre and return the load and travel cost per centre.

    Suppliers represent centres and customers represent regions. Capacity does not constrain the assignment; it is
    only used to flag overloaded centres.
    """
    centres = _compute_account_positions(
        read_table(spark, data_dir, "supplier"), "s_suppkey", "s_nationkey", "s_acctbal"
    )
    centres = centres.withColumnRenamed("s_suppkey", "centre_id")
    regions = _compute_account_positions(
        read_table(spark, data_dir, "customer"), "c_custkey", "c_nationkey", "c_acctbal"
    )
    demand = (
        read_table(spark, data_dir, "orders")
        .groupBy(F.col("o_custkey").alias("c_custkey"))
        .count()
    )
    nearest = find_nearest_neighbours(
        spread(regions, "c_custkey"), centres, dimensions=2, k=1
    )
    assignments = nearest.select("c_custkey", F.inline("neighbours"))
    loads = (
        assignments.join(demand, "c_custkey", "left")
        .groupBy("centre_id")
        .agg(
            F.count("*").alias("regions"),
            F.sum("count").alias("demand"),
            F.sum(F.col("count") * F.col("distance") * COST_PER_KM).alias(
                "travel_cost"
            ),
        )
    )
    loads = materialize(
        centres.select("centre_id").join(loads, "centre_id", "left").fillna(0)
    )
    loads_with_capacity = with_global_aggregates(
        loads, (CAPACITY_FACTOR * F.avg("demand")).alias("capacity")
    )
    return loads_with_capacity.select(
        *loads.columns, (F.col("demand") > F.col("capacity")).alias("over_capacity")
    )


def daily_units_backtest(
    spark: SparkSession,
    data_dir: str,
    held_out_days: int = 95,
    order: int = 6,
    min_days: int = 200,
) -> DataFrame:
    """Backtest a differenced autoregressive forecast of daily units per return flag on the last ``held_out_days``."""
    line_items = read_table(spark, data_dir, "lineitem").dropna(
        subset=["l_returnflag", "l_shipdate"]
    )
    daily = (
        line_items.filter(is_finite("l_quantity"))
        .groupBy(
            F.col("l_returnflag").alias("series"),
            period_index("l_shipdate", "day").alias("day"),
        )
        .agg(F.sum("l_quantity").alias("units"))
    )

    def backtest(series: Series) -> Iterator[tuple]:
        if len(units := series["units"]) >= min_days:
            forecasts = differenced_ar_forecast(
                units[:-held_out_days], order, held_out_days
            )
            yield from zip(
                series["day"][-held_out_days:], units[-held_out_days:], forecasts
            )

    daily_filled = fill_empty_periods(daily, ["series"], "day")
    series_window = Window.partitionBy("series")
    return apply_per_series(
        daily_filled,
        "series",
        "day",
        backtest,
        "day int, actual double, forecast double",
    ).select(
        "series",
        period_end("day", "day").alias("sale_day"),
        "actual",
        "forecast",
        mape("actual", "forecast").over(series_window).alias("mape"),
        smape("actual", "forecast").over(series_window).alias("smape"),
    )
