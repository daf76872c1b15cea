"""For each point in time and space, the first older one of the same spot and direction.

Points are put in blocks some radii wide, each with the points just around it, so that few
points are copied. In most blocks, all points are compared with each other.

Crowded blocks are divided into cells so small that all points of a cell match each other in place
and direction. For the points of a cell, the cell's own first point is then a match, or
else too young to have older matches beside it. So only points older than it are
brought in from neighbouring cells: a crowded spot adds few candidates, whatever its size.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.proximity import PACKED, REACH, cell_index

# Side of a block in radii, and the most points of a block that are all compared.
BLOCK, FEW = 4, 100


def _blocks(points: DataFrame, max_m: float) -> DataFrame:
    """Points once for each block (``_bx, _by``) within reach, whether it is their own (``_home``), and how many it has (``_near``)."""
    side, reach = BLOCK * max_m, 1.01 * max_m

    def reached(c: str) -> F.Column:
        low, high = (F.floor((F.col(c) + d) / F.lit(float(side))).cast("bigint") for d in (-reach, reach))
        return F.explode(F.sequence(low, high))

    copies = points.withColumn("_bx", reached("x")).withColumn("_by", reached("y"))
    home = (F.col("_bx") == cell_index("x", side)) & (F.col("_by") == cell_index("y", side))
    return copies.withColumn("_home", home).withColumn("_near", F.count(F.lit(1)).over(Window.partitionBy("_bx", "_by")))


def _older_in_cells(points: DataFrame, max_m: float, max_turn: float) -> DataFrame:
    """Each point of a block with the older ones (``b``) of neighbouring cells that may be its first match."""
    sectors = math.ceil(360 / max_turn)
    width = 360 / sectors
    turn_reach = math.ceil(max_turn / width)
    block, cell = ["_bx", "_by"], ["_cx", "_cy", "_sector"]
    placed = (points.withColumn("_cx", cell_index("x", PACKED * max_m)).withColumn("_cy", cell_index("y", PACKED * max_m))
              .withColumn("_sector", F.floor(F.pmod("angle", F.lit(360.0)) / width).cast("int") % sectors))

    steps = range(-REACH, REACH + 1)
    turns = {turn % sectors for turn in range(-turn_reach, turn_reach + 1)}
    around = F.explode(F.array(*[
        F.struct((F.col("_cx") + dx).alias("_cx"), (F.col("_cy") + dy).alias("_cy"), ((F.col("_sector") + turn) % sectors).alias("_sector"))
        for dx, dy, turn in product(steps, steps, sorted(turns))]))
    first = placed.groupBy(*block, *cell).agg(F.min(F.struct("at", "id")).alias("first"))
    wanted = first.select(*block, F.struct(*cell).alias("cell"), "first", around.alias("from")).select(*block, "cell", "first", "from.*")
    older = placed.join(wanted, [*block, *cell]).where(F.struct("at", "id") <= F.col("first")).select(
        *block, "cell.*", F.struct("at", "id", "angle", "x", "y").alias("b"))
    return placed.where("_home").join(older, [*block, *cell])


def first_visits(points: DataFrame, max_m: float, max_turn: float, min_ms: int) -> DataFrame:
    """``after_id, before_id, gap_ms, distance_m``: each point's first match, for points that have one.

    ``points`` has ``id``, ``at`` (milliseconds), ``angle`` (degrees), ``x`` and ``y`` (metres), none of them
    null, and each id once. A match is at least ``min_ms`` older, at most ``max_m`` away and turned by at most
    ``max_turn``, the shorter way round. Ties in time go to the smaller id.
    """
    columns, block = ["id", "at", "angle", "x", "y"], ["_bx", "_by"]
    blocks = _blocks(points.select(columns), max_m).checkpoint()
    few, crowded = blocks.where(F.col("_near") <= FEW), blocks.where(F.col("_near") > FEW)
    near = few.where("_home").join(few.select(*block, F.struct(columns).alias("b")), block)
    candidates = near.select(*columns, "b").unionByName(_older_in_cells(crowded, max_m, max_turn).select(*columns, "b"))

    turned = F.pmod(F.col("angle") - F.col("b.angle"), F.lit(360.0))
    distance = F.hypot(F.col("x") - F.col("b.x"), F.col("y") - F.col("b.y"))
    pairs = candidates.withColumn("distance_m", distance).where(
        (F.col("at") - F.col("b.at") >= min_ms) & (F.col("distance_m") <= max_m) & (F.least(turned, 360 - turned) <= max_turn))
    best = pairs.groupBy("id", "at").agg(F.min(F.struct("b.at", "b.id", "distance_m")).alias("b"))
    return best.select(F.col("id").alias("after_id"), F.col("b.id").alias("before_id"), (F.col("at") - F.col("b.at")).alias("gap_ms"),
                       F.col("b.distance_m").alias("distance_m"))
