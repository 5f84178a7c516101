"""Place documents in shards by descending a weighted hash tree.

The tree has regions, racks and shards. At each level a document draws one
hash per child, scaled by the child's weight, and follows the smallest; so a
child gets rows in proportion to its weight, and a changed weight moves rows
only into or out of its own subtree. A new shard is added as a region of its
own: no other weight changes, and rows move only into it.

Placement depends on ``doc_id`` and the tree alone. Rows that share a
``doc_id`` (or have none) share a shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.tables import read_corpus
from tickcast.session import materialize, new_run_dir

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
ROW_OVERHEAD_BYTES = 16
# Rows numbered together in one task.
ROWS_PER_BLOCK = 500_000


@dataclass(frozen=True)
class ShardTree:
    """``regions[r][k]`` maps the shards of rack k in region r to their weights."""

    regions: tuple[tuple[dict[int, float], ...], ...]

    @classmethod
    def even(cls, shards: int) -> "ShardTree":
        """Equal weights: full racks and regions, numbered in order."""
        racks = [{s: 1.0 for s in range(a, min(a + SHARDS_PER_RACK, shards))}
                 for a in range(0, shards, SHARDS_PER_RACK)]
        return cls(tuple(tuple(racks[a:a + RACKS_PER_REGION])
                         for a in range(0, len(racks), RACKS_PER_REGION)))

    def grown(self, weight: float = 1.0) -> "ShardTree":
        """The tree with one more shard, in a region of its own."""
        new = 1 + max((s for region in self.regions for rack in region for s in rack), default=-1)
        return ShardTree((*self.regions, ({new: weight},)))


def _draw(key: Column, level: str, child: Column, weight: Column) -> Column:
    """Exponential draw with rate ``weight``: the smallest of several wins by its share."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child), 11)
    return -F.log((bits.cast("double") + 0.5) / F.lit(float(2**53))) / weight


def _descend(key: Column, level: str, children: Column) -> Column:
    """The id of the child that wins; ``children`` is an array of (id, weight)."""
    draws = F.transform(children, lambda c: F.struct(
        _draw(key, level, c["id"], c["weight"]).alias("draw"), c["id"].alias("id")))
    return F.array_min(draws)["id"]


def _children(weights: dict[int, float]) -> Column:
    return F.array(*[F.struct(F.lit(i).alias("id"), F.lit(float(w)).alias("weight"))
                     for i, w in weights.items() if w > 0])


def place(docs: DataFrame, tree: ShardTree, column: str) -> DataFrame:
    """Add the shard of each row's ``doc_id`` as ``column``."""
    racks = [rack for region in tree.regions for rack in region]
    numbers = iter(range(len(racks)))
    by_region = [{next(numbers): math.fsum(rack.values()) for rack in region}
                 for region in tree.regions]
    region = _children({i: math.fsum(r.values()) for i, r in enumerate(by_region)})
    rack = F.array(*map(_children, by_region))
    shard = F.array(*map(_children, racks))
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return (docs.withColumn(column, _descend(key, "region", region))
            .withColumn(column, _descend(key, "rack", F.get(rack, F.col(column))))
            .withColumn(column, _descend(key, "shard", F.get(shard, F.col(column)))))


def number_slots(placed: DataFrame, work_dir: str, rows_per_block: int = ROWS_PER_BLOCK
                 ) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each ``shard``.

    Rows are dealt evenly to blocks, whatever keys they share, and numbered
    within their block from where the blocks before it end. The dealt rows are
    written to ``work_dir`` first, so that counts and numbers see the same deal
    when a task runs again.
    """
    rows = placed.count()
    blocks = max(1, math.ceil(rows / rows_per_block))
    deal = F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int")
    # Packed up, the rows' own columns cannot clash with those added here.
    dealt = materialize(placed.select(F.struct("*").alias("row"), "shard", "doc_id",
                                      deal.alias("block")), work_dir)
    counts = dealt.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    before = F.expr("sum(rows) OVER (PARTITION BY shard ORDER BY block "
                    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    starts = counts.select("shard", "block", F.coalesce(before, F.lit(0)).alias("start"))
    within = F.expr("row_number() OVER (PARTITION BY shard, block ORDER BY doc_id) - 1")
    kept = [F.col(f"row.`{name}`") for name in placed.columns if name.lower() != "slot"]
    return (dealt.withColumn("within", within).join(starts, ["shard", "block"])
            .select(*kept, (F.col("start") + F.col("within")).alias("slot")))


def shard_placement_job(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shard, slot and shard after growth of every document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_corpus(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    tree = ShardTree.even(shards)
    placed = place(place(docs, tree, "shard"), tree.grown(), "grown_shard")
    numbered = number_slots(placed, new_run_dir(spark, "shard-placement"))
    return numbered.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"),
                           "shard", "slot", "grown_shard")
