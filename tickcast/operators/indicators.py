"""Chart indicators of hourly closing prices: Bollinger bands, MACD and RSI.

Exponential averages depend on all earlier prices, so a plain loop would keep a
symbol's whole history in one task. Here a history is cut into pieces of
``PIECE_HOURS`` hours. All averages of a row form one state, which each price
changes by the same linear step; the end state of a piece is therefore its start
state times a power of that step, plus what the piece adds on its own. Pieces are
first reduced to what they add, a short pass over one small row per piece finds
every start state, and then all pieces are worked out side by side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast.functions.timecols import floor_time
from tickcast.session import materialize, ship_package

PIECE_HOURS = 512
BAND_ROWS, BAND_WIDTH = 20, 2.0
FAST, SLOW, SIGNAL = 2 / 13, 2 / 27, 2 / 10  # weight of a new value in EMA(12), EMA(26), EMA(9)
RSI_CHANGES = 14
KEEP = 1 - 1 / RSI_CHANGES  # what an average rise or fall keeps at each step

# State: EMA(12), EMA(26), signal, average rise, average fall. STEP turns a state into
# the next one's share of it; BY_PRICE is what a price adds.
STEP = np.diag([1 - FAST, 1 - SLOW, 1 - SIGNAL, KEEP, KEEP])
STEP[0, 2], STEP[1, 2] = SIGNAL * (1 - FAST), -SIGNAL * (1 - SLOW)
BY_PRICE = np.array([FAST, SLOW, SIGNAL * (FAST - SLOW), 0, 0])

FOUND = ["band_middle", "band_lower", "band_upper", "macd", "macd_signal", "rsi"]
CARRY = ("symbol string, piece long, rows_before long, last array<double>, start array<double>")


def hourly_closes(ticks: DataFrame) -> DataFrame:
    """Price of the last tick of every symbol and UTC hour: ``symbol, hour, close``."""
    last = F.max(F.struct("event_time", "price"))["price"]
    return (ticks.where("price IS NOT NULL")
            .groupBy("symbol", floor_time("event_time", "hour").alias("hour"))
            .agg(last.alias("close")))


def _gains(changes: np.ndarray) -> np.ndarray:
    """What changes of price add to the average rise and fall, one row each."""
    return np.stack([np.maximum(changes, 0), np.maximum(-changes, 0)], axis=1) / RSI_CHANGES


def run_states(closes: np.ndarray, previous: float, start: np.ndarray) -> np.ndarray:
    """The state after each close, from the state and close before them.

    Doubling: after k rounds, a row holds what the last 2^k rows add to it.
    """
    states = closes[:, None] * BY_PRICE
    states[:, 3:] = _gains(np.diff(closes, prepend=previous))
    states[0] += start @ STEP
    power, reach = STEP, 1
    while reach < len(states):
        states[reach:] = states[reach:] + states[:-reach] @ power
        power, reach = power @ power, 2 * reach
    return states


def _first_state(closes: np.ndarray) -> np.ndarray:
    """The state before a symbol's first close, from its first 15 closes.

    Averages of price start at the first close. Those of rises and falls start as
    plain means in row 15; before it they are not used, so they are given the start
    from which the linear step arrives at these means.
    """
    start = np.array([closes[0], closes[0], 0.0, 0.0, 0.0])
    if len(closes) > RSI_CHANGES:
        gains = _gains(np.diff(closes[:RSI_CHANGES + 1]))
        faded = KEEP ** np.arange(RSI_CHANGES - 1, -1, -1)
        start[3:] = (gains * (1 - faded)[:, None]).sum(axis=0) / KEEP ** (RSI_CHANGES + 1)
    return start


def carry_over(pieces: pd.DataFrame) -> pd.DataFrame:
    """Start state of every piece of one symbol, from one summary row per piece."""
    pieces = pieces.sort_values("piece")
    heads = np.concatenate(pieces["head"].iloc[:RSI_CHANGES + 1].to_list())
    state, last, rows, out = _first_state(heads), np.empty(0), 0, []
    for piece in pieces.itertuples():
        out.append((piece.symbol, piece.piece, rows, last, state))
        state = state @ np.linalg.matrix_power(STEP, piece.rows) + piece.added
        if len(last):
            state[3:] += _gains(piece.head[:1] - last[-1])[0] * KEEP ** (piece.rows - 1)
        last = np.concatenate([last, piece.tail])[1 - BAND_ROWS:]
        rows += piece.rows
    return pd.DataFrame(out, columns=["symbol", "piece", "rows_before", "last", "start"])


def piece_indicators(closes: np.ndarray, rows_before: int, last: np.ndarray, start: np.ndarray
                     ) -> np.ndarray:
    """Indicators of each close in a piece (columns of ``FOUND``), NaN where undefined."""
    found = np.full((len(closes), len(FOUND)), np.nan)
    known = np.concatenate([last, closes])
    if len(known) >= BAND_ROWS:
        windows = np.lib.stride_tricks.sliding_window_view(known, BAND_ROWS)
        middle, spread = windows.mean(axis=1), BAND_WIDTH * windows.std(axis=1)
        found[-len(windows):, :3] = np.stack([middle, middle - spread, middle + spread], axis=1)
    states = run_states(closes, last[-1] if len(last) else closes[0], start)
    found[:, 3], found[:, 4] = states[:, 0] - states[:, 1], states[:, 2]
    moves = states[:, 3] + states[:, 4]
    defined = (moves > 0) & (np.arange(len(closes)) + rows_before >= RSI_CHANGES)
    found[defined, 5] = 100 * states[defined, 3] / moves[defined]
    return found


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _added(closes: pa.Array) -> pa.Array:
    """What a piece adds to the state, without the change from the close before it."""
    each = (c.values.to_numpy() for c in closes)
    return pa.array([run_states(c, c[0], np.zeros(5))[-1] for c in each], pa.list_(pa.float64()))


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField(name, T.DoubleType()) for name in FOUND])))
def _indicators(closes: pa.Array, rows_before: pa.Array, last: pa.Array, start: pa.Array
                ) -> pa.Array:
    found = [piece_indicators(c.values.to_numpy(), n.as_py(), b.values.to_numpy(),
                              s.values.to_numpy())
             for c, n, b, s in zip(closes, rows_before, last, start)]
    rows = np.concatenate(found) if found else np.empty((0, len(FOUND)))
    columns = [pa.array(column, pa.float64(), from_pandas=True) for column in rows.T]
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
        pa.StructArray.from_arrays(columns, FOUND))


def technical_indicators(closes: DataFrame, work_dir: str, piece_hours: int = PIECE_HOURS
                         ) -> DataFrame:
    """Indicators of every row of ``closes`` (``symbol, hour, close``).

    Rows follow each other in time whatever hours are missing between them. Bands
    are the mean of 20 closes and 2 standard deviations around it, null before row
    20. MACD is EMA(12) less EMA(26), its signal EMA(9) of that; each average starts
    at its first value. RSI is null before row 15 and while the price has not moved.
    Pieces are written to ``work_dir`` once.
    """
    ship_package(closes.sparkSession)
    number = F.floor(F.unix_micros("hour") / (piece_hours * 3_600_000_000))
    pieces = materialize(
        closes.groupBy("symbol", number.alias("piece"))
        .agg(F.sort_array(F.collect_list(F.struct("hour", "close"))).alias("rows"))
        .withColumn("closes", F.transform("rows", lambda row: row["close"].cast("double"))),
        f"{work_dir}/pieces")
    summaries = pieces.select(
        "symbol", "piece", F.size("closes").alias("rows"), _added("closes").alias("added"),
        F.slice("closes", 1, RSI_CHANGES + 1).alias("head"),
        F.expr(f"slice(closes, greatest(1, size(closes) - {BAND_ROWS - 2}), {BAND_ROWS - 1})")
        .alias("tail"))
    carried = summaries.groupBy("symbol").applyInPandas(carry_over, CARRY)
    found = _indicators("closes", "rows_before", "last", "start").alias("found")
    return (pieces.join(carried, ["symbol", "piece"]).select("symbol", "rows", found)
            .select("symbol", F.inline(F.arrays_zip("rows", "found")))
            .select("symbol", "rows.hour", "rows.close", "found.*"))
