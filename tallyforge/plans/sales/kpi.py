"""Order KPIs and revenue forecasts."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.functions import as_column
from tallyforge.functions.aggregates import sum_or_zero
from tallyforge.functions.calendar import period_end, period_index
from tallyforge.functions.numeric import finite_or_null, is_finite
from tallyforge.functions.strings import case_when
from tallyforge.kernels.timeseries import seasonal_forecast
from tallyforge.operators.periods import fill_empty_periods
from tallyforge.operators.reshape import melt
from tallyforge.operators.series import Series, first_order_forecast, apply_per_series
from tallyforge.sources.tables import read_table

GRAINS = ("day", "week_mon", "week_sun", "month")
REPORTING_WEEK = "week_mon"
MIN_SEASONS = 4


def read_orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read orders and inner join them to customers with a non-null country."""
    customers = read_table(spark, data_dir, "customer").filter(
        F.isnotnull("c_nationkey")
    )
    return read_table(spark, data_dir, "orders").join(
        customers, F.col("o_custkey") == F.col("c_custkey")
    )


def _for_grain(period_fn: Callable[[str, str], Column], column: str) -> Column:
    return case_when(
        (F.col("grain") == grain, period_fn(column, grain)) for grain in GRAINS
    )


def kpi_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and revenue by day, week and month, flagging each grain's highest and lowest revenue.

    Weeks end on Monday or Sunday, depending on the grain. Missing weeks and months are zero-filled; days are not.
    """
    orders = read_table(spark, data_dir, "orders").filter(F.isnotnull("o_orderdate"))
    totals = (
        orders.withColumn("grain", F.explode(F.lit(list(GRAINS))))
        .groupBy("grain", _for_grain(period_index, "o_orderdate").alias("period"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("o_custkey").alias("customers"),
            sum_or_zero(finite_or_null("o_totalprice")).alias("revenue"),
        )
    )

    def is_first_by_revenue(sort_order: Callable[[Column], Column]) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy("grain").orderBy(
                    sort_order(F.round("revenue", 2)), "period"
                )
            )
            == 1
        )

    return fill_empty_periods(
        totals, ["grain"], "period", only=F.col("grain") != "day"
    ).select(
        "grain",
        _for_grain(period_end, "period").alias("period_end"),
        "order_count",
        "customers",
        "revenue",
        is_first_by_revenue(F.desc).alias("is_highest"),
        is_first_by_revenue(F.asc).alias("is_lowest"),
    )


def kpi_top_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's most frequent segment and channel combination, with its peak week."""
    orders = read_orders_with_customers(spark, data_dir).select(
        F.col("c_nationkey").alias("country"),
        F.col("c_mktsegment").alias("segment"),
        F.col("o_orderpriority").alias("channel"),
        period_index("o_orderdate", REPORTING_WEEK).alias("week"),
    )
    weekly_counts = (
        orders.dropna(subset=["segment", "channel"]).groupBy(*orders.columns).count()
    )
    peak_week = F.min(
        F.when(F.isnotnull("week"), F.struct(-F.col("count"), "week", "count"))
    )
    mixes = weekly_counts.groupBy("country", "segment", "channel")
    mixes = mixes.agg(F.sum("count").alias("order_count"), peak_week.alias("peak"))
    top_mix = F.min(
        F.struct(-F.col("order_count"), "segment", "channel", "order_count", "peak")
    )
    country_summary = mixes.groupBy("country").agg(
        top_mix.alias("mix"), F.sum("order_count").alias("country_orders")
    )
    return country_summary.select(
        "country",
        "mix.segment",
        "mix.channel",
        "mix.order_count",
        "country_orders",
        period_end("mix.peak.week", REPORTING_WEEK).alias("peak_week"),
        F.col("mix.peak.count").alias("peak_orders"),
    )


def kpi_dimension_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and revenue separately by country, segment, channel and month of year in one scan.

    An order is excluded only from the dimensions where its value is null.
    """
    dimensions = {
        "country": "c_nationkey",
        "segment": "c_mktsegment",
        "channel": "o_orderpriority",
        "month": F.month("o_orderdate"),
    }
    string_dimensions = {
        name: as_column(value).cast("string") for name, value in dimensions.items()
    }
    orders, customers = (
        read_table(spark, data_dir, name) for name in ("orders", "customer")
    )
    orders = orders.join(
        customers, F.col("o_custkey") == F.col("c_custkey"), "left"
    ).withColumns(string_dimensions)
    price = finite_or_null("o_totalprice")
    return (
        melt(
            orders,
            list(dimensions),
            ["o_custkey", "o_totalprice"],
            into=("dimension", "member"),
        )
        .groupBy("dimension", "member")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("o_custkey").alias("customers"),
            sum_or_zero(price).alias("revenue"),
            F.avg(price).alias("mean_order"),
            F.max(price).alias("largest_order"),
        )
    )


def _load_weekly_revenue(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    """Load weekly revenue per channel, zero-filling gaps between each channel's first and last week."""
    orders = read_table(spark, data_dir, "orders").dropna(
        subset=["o_orderpriority", "o_orderdate"]
    )
    weekly_revenue = (
        orders.filter(is_finite("o_totalprice"))
        .groupBy(
            F.col("o_orderpriority").alias("channel"),
            period_index("o_orderdate", grain).alias("week"),
        )
        .agg(F.sum("o_totalprice").alias("revenue"))
    )
    return fill_empty_periods(weekly_revenue, ["channel"], "week")


def kpi_weekly_forecast(
    spark: SparkSession, data_dir: str, weeks: int = 5
) -> DataFrame:
    """Forecast weekly revenue per channel using an AR(1) model, with 95% margins of error."""
    weekly_revenue = _load_weekly_revenue(spark, data_dir, REPORTING_WEEK)
    forecasts = first_order_forecast(
        weekly_revenue, ["channel"], "week", "revenue", steps=weeks, min_pairs=10
    )
    return forecasts.select(
        "channel",
        "step",
        period_end("week", REPORTING_WEEK).alias("week_end"),
        "forecast",
        "margin",
    )


def kpi_seasonal_forecast(
    spark: SparkSession, data_dir: str, weeks: int = 5, season: int = 12
) -> DataFrame:
    """Forecast weekly revenue per channel using a seasonal model, with 95% margins of error.

    Weeks run Monday to Sunday, and ``season`` is the seasonal period in weeks.
    """

    def forecast_series(series: Series) -> Iterator[tuple]:
        if len(series["revenue"]) >= MIN_SEASONS * season:
            for step, row in enumerate(
                zip(*seasonal_forecast(series["revenue"], season, weeks)), start=1
            ):
                yield step, int(series["week"][-1]) + step, *row

    weekly_revenue = _load_weekly_revenue(spark, data_dir, "week_sun")
    forecasts = apply_per_series(
        weekly_revenue,
        "channel",
        "week",
        forecast_series,
        "step int, week int, forecast double, margin double",
    )
    return forecasts.select(
        "channel",
        "step",
        period_end("week", "week_sun").alias("week_end"),
        "forecast",
        "margin",
    )
