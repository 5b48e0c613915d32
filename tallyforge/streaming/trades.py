"""Stateful trade simulation over a stream of price bars."""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyforge.functions.numeric import floor_divide
from tallyforge.operators.trading import (
    BAR_SCHEMA,
    POSITION_COLUMNS,
    TRADE_COLUMNS,
    TRADED_BAR_SCHEMA,
    simulate_trades,
    decode_epoch_days,
    encode_epoch_days,
)
from tallyforge.sources.outputs import JobOutput
from tallyforge.streaming.runner import append_to_table

# Instruments with consecutive IDs share a state record to amortize the overhead of each Python call.
INSTRUMENTS_PER_STATE_GROUP = 256

# One array per field, with one element per instrument in the state group.
STATE_SCHEMA = """
    user_id array<bigint>, entry array<double>, stop_loss array<double>, take_profit array<double>,
    result array<double>, support array<double>, signal array<double>, bar_day array<int>"""


def _simulate_group_trades(
    key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous_positions = (
        pd.DataFrame(dict(zip(POSITION_COLUMNS, state.get))) if state.exists else None
    )
    traded_bars, positions = simulate_trades(
        pd.concat(batches).drop(columns="group"), previous_positions
    )
    state.update(tuple(positions[name].tolist() for name in POSITION_COLUMNS))
    yield traded_bars


def track_positions(bars: DataFrame) -> DataFrame:
    """Add the trade columns to a stream of daily bars, keeping one position per instrument in state.

    Each instrument's bars must arrive in date order across micro-batches.
    """
    groups = (
        encode_epoch_days(bars)
        .withColumn("group", floor_divide("user_id", INSTRUMENTS_PER_STATE_GROUP))
        .groupBy("group")
    )
    timeout = GroupStateTimeout.NoTimeout
    return decode_epoch_days(
        groups.applyInPandasWithState(
            _simulate_group_trades, TRADED_BAR_SCHEMA, STATE_SCHEMA, "append", timeout
        )
    )


def follow_price_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Simulate trades on daily bars streamed from a Parquet directory and append them to the ``trades`` table."""
    traded_bars = track_positions(spark.readStream.schema(BAR_SCHEMA).parquet(data_dir))
    trades = append_to_table(
        traded_bars,
        JobOutput(spark, "follow_price_bars", output_dir),
        "trades",
        interval,
    )
    return trades.select("user_id", "bar_day", *TRADE_COLUMNS)
