"""A vectorised stop-loss and take-profit strategy. Batch and streaming jobs share ``simulate_trades``."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.runtime import partition_by

BAR_SCHEMA = "user_id bigint, bar_day date, open double, high double, low double, support double, signal double"
TRADE_COLUMNS = ["entry", "stop_loss", "take_profit", "result"]
TRADED_BAR_SCHEMA = BAR_SCHEMA.replace(" date,", " int,") + "".join(
    f", {name} double" for name in TRADE_COLUMNS
)

# A position holds the trade state at the end of a bar, plus the bar fields needed to process the next one.
POSITION_COLUMNS = ["user_id", *TRADE_COLUMNS, "support", "signal", "bar_day"]

# Ratio of the take-profit distance to the stop-loss distance.
REWARD_TO_RISK = 2


def encode_epoch_days(bars: DataFrame) -> DataFrame:
    """Convert ``bar_day`` to epoch days for ``simulate_trades``, avoiding one Python object per date in pandas."""
    return bars.withColumn("bar_day", F.unix_date("bar_day"))


def decode_epoch_days(bars: DataFrame) -> DataFrame:
    return bars.withColumn("bar_day", F.date_from_unix_date("bar_day"))


def _advance_trades(
    prices: np.ndarray, trades: np.ndarray, indices: np.ndarray
) -> None:
    """Update ``trades`` in place at ``indices`` from each preceding bar. A non-zero result marks a closed trade."""
    (open_price, high, low, support, _), (*_, prev_support, prev_signal) = (
        prices[:, indices],
        prices[:, indices - 1],
    )
    entry, stop, target, prev_result = trades[:, indices - 1]
    is_new_trade = prev_result != 0
    entry = np.where(is_new_trade, open_price, entry)
    stop = np.where(
        is_new_trade, np.where(open_price < prev_support, support, prev_support), stop
    )
    stop = np.where(prev_signal != 0, prev_signal, stop)
    target = np.where(is_new_trade, entry + REWARD_TO_RISK * (entry - stop), target)
    exit_price = np.where(low <= stop, stop, np.where(high > target, target, entry))
    trades[:, indices] = entry, stop, target, exit_price - entry


def simulate_trades(
    bars: pd.DataFrame, positions: pd.DataFrame | None
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Resume from ``positions`` and return the bars with trade columns added, along with the updated positions.

    The n-th bars of all instruments are processed in one vectorised step.
    """
    pdf = pd.concat([bars, positions], ignore_index=True).sort_values(
        ["user_id", "bar_day"]
    )
    is_new = pdf.index < len(bars)
    bar_number = pdf.groupby("user_id").cumcount().to_numpy()
    if (
        is_late := (~is_new & (bar_number > 0)) | pdf.duplicated(["user_id", "bar_day"])
    ).any():
        raise ValueError(
            f"A bar of instrument {pdf['user_id'][is_late].iloc[0]} is repeated or out of order."
        )

    prices = pdf[["open", "high", "low", "support", "signal"]].to_numpy().T
    initial_trades = np.outer([1, 0, 1 + REWARD_TO_RISK, 0], prices[0]) + 0.0
    trades = np.where(
        is_new, initial_trades, pdf.reindex(columns=TRADE_COLUMNS).to_numpy().T
    )
    for indices in np.split(np.argsort(bar_number), np.bincount(bar_number).cumsum())[
        1:-1
    ]:
        _advance_trades(prices, trades, indices)
    pdf[TRADE_COLUMNS] = trades.T
    return pdf[is_new], pdf.drop_duplicates("user_id", keep="last")[POSITION_COLUMNS]


def backtest(bars: DataFrame) -> DataFrame:
    """Add the trade columns to daily bars. Tasks stream their sorted bars, carrying one position between batches."""

    def simulate_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_position = None
        for batch in batches:
            traded_bars, positions = simulate_trades(batch, last_position)
            last_position = positions.tail(1)
            yield traded_bars

    sorted_bars = partition_by(encode_epoch_days(bars), "user_id").sortWithinPartitions(
        "user_id", "bar_day"
    )
    return decode_epoch_days(
        sorted_bars.mapInPandas(simulate_partition, TRADED_BAR_SCHEMA)
    )
