"""Weighted placement of rows in a tree of regions, racks and shards.

A row descends from the root. At each level every node below it draws an exponential
waiting time from the row's key and the node's own name, scaled by the weight of its whole
subtree, and the row goes on below the node with the smallest draw. A row therefore
needs draws for one region's racks and one rack's shards only.

A node's draws depend on nothing but its name and weight. When a shard's weight changes, only
the draws of its own rack, its region and itself do. Rows move into these subtrees or out of them,
and all others keep their rows. A shard that opens a new region takes rows only into itself.

Defined cases: rows with equal keys share a shard, so repeated rows and rows
with a null key stay together; an empty table gives an empty one; texts are not read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one shard are numbered in this many parts, so that no task sorts a whole shard.
NUMBERING_PARTS = 1024


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    number: int
    weight: float = 1.0


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 5) -> list[Shard]:
    """Equal shards, filling one rack after another and one region after another."""
    return [
        Shard(n // (racks_per_region * shards_per_rack), n // shards_per_rack, n) for n in range(shards)
    ]


def _lowest_draw(key: Column, level: str, weights: dict[int, float]) -> Column:
    """The number of the node with the smallest waiting time -ln(u) / weight; ties go to the lower number."""

    def draw(number: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level} {number}")), 11)
        return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(float(weight))

    if len(weights) == 1:
        return F.lit(next(iter(weights)))
    return F.least(*(F.struct(draw(n, w).alias("draw"), F.lit(n).alias("number")) for n, w in sorted(weights.items())))["number"]


def descend(key: Column, tree: list[Shard]) -> Column:
    """The number of the shard that ``key`` reaches."""
    levels = ["region", "rack", "number"]

    def below(nodes: list[Shard], depth: int) -> Column:
        level, weights = levels[depth], {}
        for shard in nodes:
            weights[getattr(shard, level)] = weights.get(getattr(shard, level), 0.0) + shard.weight
        winner = _lowest_draw(key, level, weights)
        if depth == len(levels) - 1:
            return winner
        branches = [(n, below([s for s in nodes if getattr(s, level) == n], depth + 1)) for n in sorted(weights)]
        # The winner is worked out once, and of the branches only its own.
        chosen = F.transform(F.array(winner), lambda w: F.coalesce(*(F.when(w == n, branch) for n, branch in branches)))
        return F.get(chosen, F.lit(0))

    nodes = [s for s in tree if s.weight > 0]
    if not nodes:
        raise ValueError("the tree has no shard with a positive weight")
    return below(nodes, 0)


def number_rows(df: DataFrame, group: str, order: list[str], name: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps.

    Rows are dealt by hash into parts that are numbered apart; a part begins
    where the parts before it end. Rows that are equal in ``order`` are
    interchangeable.
    """
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_PARTS)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_part")
        .agg(F.count("*").alias("_rows"))
        .select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(group, "_part").orderBy(*order)
    return (
        dealt.withColumn("_row", F.row_number().over(inside))
        .join(starts, [group, "_part"])
        .withColumn(name, F.col("_start") + F.col("_row") - 1)
        .drop("_part", "_row", "_start")
    )
