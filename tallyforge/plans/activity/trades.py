"""Backtesting of a trading strategy on daily price bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.calendar import to_calendar_date
from tallyforge.functions.numeric import is_finite, floor_as_double
from tallyforge.operators.trading import TRADE_COLUMNS, backtest
from tallyforge.runtime import materialize
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.tables import read_table

# A tick of this type sets the next day's stop-loss to the current day's low.
SIGNAL_TICK = "error"


def daily_bars(events: DataFrame) -> DataFrame:
    """Aggregate ticks into one bar per instrument (``user_id``) and day, flooring prices to whole units."""
    ticks = (
        events.dropna(subset=["user_id", "ts"])
        .filter(is_finite("value"))
        .withColumn("price", floor_as_double("value"))
    )
    low = F.min("price")
    return ticks.groupBy("user_id", to_calendar_date("ts").alias("bar_day")).agg(
        F.min(F.struct("ts", "price"))["price"].alias("open"),
        F.max("price").alias("high"),
        low.alias("low"),
        (low / 2).alias("support"),
        F.when(F.bool_or(F.col("event_type") == SIGNAL_TICK), low)
        .otherwise(0.0)
        .alias("signal"),
    )


def trade_position_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the trade entry, stop-loss, take-profit and result per instrument and day. Writes ``bars`` as CSV."""
    traded_bars = materialize(
        backtest(daily_bars(read_table(spark, data_dir, "events")))
    )
    JobOutput(spark, "trade_position_replay", output_dir).csv("bars", traded_bars)
    return traded_bars.select("user_id", "bar_day", *TRADE_COLUMNS)
