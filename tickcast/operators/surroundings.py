"""Ticks around given instants or other ticks, found without sorting a whole history at once.

"The last tick before" and "the five ticks on each side" are window functions over a
symbol's history, and one symbol may hold a large share of all ticks. The history is
therefore cut into slices of an hour, each worked out on its own. What a slice needs
from its neighbours, a few ticks at its edges, is lent to it beforehand; only one small
row per symbol and slice takes part in that exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions.timecols import MICROS

SLICE = f"floor(at / {MICROS['hour']})"


def _sliced(ticks: DataFrame) -> DataFrame:
    """``symbol, at, slice`` and ``tick``, the pair of time and price; ticks need a price."""
    return (ticks.where("price IS NOT NULL")
            .select("symbol", F.unix_micros("event_time").alias("at"),
                    F.struct("event_time", "price").alias("tick"))
            .withColumn("slice", F.expr(SLICE)))


def ticks_around(instants: DataFrame, ticks: DataFrame) -> DataFrame:
    """Every row of ``instants`` (``symbol``, ``at`` and more) with the ticks next to ``at``.

    ``before`` is the symbol's last tick at or before ``at``, ``after`` its first tick
    later than that, however far away; each is a struct of ``event_time`` and ``price``,
    null where there is none. Rows without a symbol or an instant are left out.
    """
    asked = (instants.where("symbol IS NOT NULL AND at IS NOT NULL")
             .select("symbol", F.unix_micros("at").alias("at"), F.struct("*").alias("asked"))
             .withColumn("slice", F.expr(SLICE)))
    rows = asked.unionByName(_sliced(ticks), allowMissingColumns=True)

    edges = rows.groupBy("symbol", "slice").agg(F.min("tick").alias("first"),
                                                F.max("tick").alias("last"))
    others = Window.partitionBy("symbol").rowsBetween(Window.unboundedPreceding, -1)
    lent = edges.select(
        "symbol", "slice",
        F.last("last", True).over(others.orderBy("slice")).alias("earlier"),
        F.last("first", True).over(others.orderBy(F.desc("slice"))).alias("later"))

    # A tick at the very instant counts as before it, so it comes first in time order.
    inside = Window.partitionBy("symbol", "slice").rowsBetween(Window.unboundedPreceding, 0)
    is_asked = F.col("asked").isNotNull()
    near = rows.select(
        "symbol", "slice", "asked",
        F.last("tick", True).over(inside.orderBy("at", is_asked)).alias("before"),
        F.last("tick", True).over(inside.orderBy(F.desc("at"), F.desc(is_asked))).alias("after"))
    return (near.where(is_asked).join(lent, ["symbol", "slice"])
            .select("asked.*", F.coalesce("before", "earlier").alias("before"),
                    F.coalesce("after", "later").alias("after")))


def with_neighbours(ticks: DataFrame, each_side: int) -> DataFrame:
    """``symbol, event_time, price`` of all ticks and ``neighbours``, the prices around them.

    Those are the prices of up to ``each_side`` ticks of the symbol directly before and
    as many directly after, in no particular order.
    """
    rows = _sliced(ticks)
    by_slice = Window.partitionBy("symbol", "slice")

    def edge(order, name):
        nth = F.row_number().over(by_slice.orderBy(order))
        return (rows.withColumn("nth", nth).where(F.col("nth") <= each_side)
                .groupBy("symbol", "slice").agg(F.sort_array(F.collect_list("tick")).alias(name)))

    edges = edge(F.asc("at"), "first").join(edge(F.desc("at"), "last"), ["symbol", "slice"])
    # Every slice has a tick, so this many slices hold enough of them.
    others = Window.partitionBy("symbol").orderBy("slice")
    earlier = F.flatten(F.collect_list("last").over(others.rowsBetween(-each_side, -1)))
    later = F.flatten(F.collect_list("first").over(others.rowsBetween(1, each_side)))
    lent = (edges.select("symbol", "slice", F.concat(
                F.slice(F.reverse(earlier), 1, each_side), F.slice(later, 1, each_side)).alias("ticks"))
            .select("symbol", "slice", F.explode("ticks").alias("tick"), F.lit(True).alias("lent")))

    in_time = by_slice.orderBy("tick.event_time")
    sides = [F.collect_list("tick.price").over(in_time.rowsBetween(*frame))
             for frame in ((-each_side, -1), (1, each_side))]
    return (rows.drop("at").withColumn("lent", F.lit(False)).unionByName(lent)
            .withColumn("neighbours", F.concat(*sides)).where("NOT lent")
            .select("symbol", "tick.event_time", "tick.price", "neighbours"))
