"""Correlation of every pair of series, worked out block against block.

Joining series point by point makes a row per pair and point, and a running total per
pair. Here series are put into blocks, and two blocks meet in one group as matrices of
times and series, whose products give the moments of all their pairs at once. What is
shuffled is each series once per block, and what comes out is one row per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.session import ship_package

BLOCK_SERIES = 512
# Values that differ by no more are one value, which correlates with nothing.
LEAST_SPREAD = 1e-9
# Moments are trusted while a variance keeps this share of the squares it comes from.
LEAST_SHARE = 0.01

PAIRS = "symbol_a string, symbol_b string, hours long, correlation double"


def _spread(values: np.ndarray) -> np.ndarray:
    return np.nanmax(values, axis=0) - np.nanmin(values, axis=0)


def correlate_one(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlation of a series with each column of ``others``, from their shared times alone.

    NaN marks a missing value, and in the result a series that did not move. Every
    column shares a time with ``one``.
    """
    shared = ~np.isnan(one)[:, None] & ~np.isnan(others)
    a, b = np.where(shared, one[:, None], np.nan), np.where(shared, others, np.nan)
    moved = (_spread(a) > LEAST_SPREAD) & (_spread(b) > LEAST_SPREAD)
    a, b = (np.nan_to_num(v - np.nanmean(v, axis=0)) for v in (a, b))
    size = np.sqrt((a * a).sum(axis=0)) * np.sqrt((b * b).sum(axis=0))
    return np.divide((a * b).sum(axis=0), size, out=np.full(len(moved), np.nan), where=moved)


def correlate_blocks(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared times and correlation of each column of ``a`` with each of ``b``.

    NaN marks a missing value, and in the result pairs with fewer than two shared times
    or a series that did not move in them. Pairs whose moments lose too many digits, such
    as those that differ only outside their shared times, are worked out one by one.
    """
    in_a, in_b = (~np.isnan(v) * 1.0 for v in (a, b))
    x, y = (np.nan_to_num(v - np.nanmedian(v, axis=0)) for v in (a, b))
    times = in_a.T @ in_b
    n = np.maximum(times, 1)
    sum_x, sum_y = x.T @ in_b, in_a.T @ y
    squares_x, squares_y = (x * x).T @ in_b, in_a.T @ (y * y)
    apart_x, apart_y = squares_x - sum_x ** 2 / n, squares_y - sum_y ** 2 / n
    sure = ((apart_x > np.maximum(LEAST_SHARE * squares_x, n * LEAST_SPREAD ** 2))
            & (apart_y > np.maximum(LEAST_SHARE * squares_y, n * LEAST_SPREAD ** 2)))
    pairs = times >= 2
    found = np.full(times.shape, np.nan)
    np.divide(x.T @ y - sum_x * sum_y / n, np.sqrt(np.abs(apart_x)) * np.sqrt(np.abs(apart_y)),
              out=found, where=pairs & sure)
    moving = (_spread(a) > LEAST_SPREAD)[:, None] & (_spread(b) > LEAST_SPREAD)
    unsure = pairs & ~sure & moving
    for i in np.flatnonzero(unsure.any(axis=1)):
        found[i, unsure[i]] = correlate_one(a[:, i], b[:, unsure[i]])
    return times.astype(np.int64), np.clip(found, -1, 1)


def _correlate_group(table: pa.Table) -> pa.Table:
    """Pairs between the one or two blocks in ``table``, which has a row per series."""
    hours, changes = (table[name].combine_chunks().flatten().to_numpy()
                      for name in ("hours", "changes"))
    lengths = table["hours"].combine_chunks().value_lengths().to_numpy()
    known, row = np.unique(hours, return_inverse=True)
    values = np.full((len(known), len(lengths)), np.nan)
    values[row, np.repeat(np.arange(len(lengths)), lengths)] = changes
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    blocks = table["block"].to_numpy()
    first, last = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
    times, found = correlate_blocks(values[:, first], values[:, last])
    i, j = np.nonzero(np.triu(times >= 2, 1) if low == high else times >= 2)
    symbols = table["symbol"].combine_chunks()
    return pa.table({"symbol_a": symbols.take(pa.array(first[i])),
                     "symbol_b": symbols.take(pa.array(last[j])),
                     "hours": times[i, j],
                     "correlation": pa.array(found[i, j], from_pandas=True)})


def pair_correlations(changes: DataFrame, n_symbols: int, block_series: int = BLOCK_SERIES
                      ) -> DataFrame:
    """Correlation of ``change`` for each pair of symbols that share at least two hours.

    ``changes`` has one row per ``symbol`` and ``hour`` (a whole number); ``n_symbols``,
    about how many symbols there are, sets the number of blocks. A group holds the hours
    of two blocks: 6 MB for 30 days.
    """
    ship_package(changes.sparkSession)
    blocks = max(1, -(-n_symbols // block_series))
    series = (changes.where("change IS NOT NULL").groupBy("symbol")
              .agg(F.collect_list(F.struct("hour", "change")).alias("rows"))
              .select("symbol", F.col("rows.hour").alias("hours"),
                      F.col("rows.change").alias("changes"),
                      F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int").alias("block")))
    meeting = series.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    cells = meeting.select(F.least("block", "other").alias("low"),
                           F.greatest("block", "other").alias("high"),
                           "block", "symbol", "hours", "changes")
    pairs = cells.groupBy("low", "high").applyInArrow(_correlate_group, PAIRS)
    return pairs.select(F.least("symbol_a", "symbol_b").alias("symbol_a"),
                        F.greatest("symbol_a", "symbol_b").alias("symbol_b"),
                        "hours", "correlation")
