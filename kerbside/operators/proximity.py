"""Distance joins in projected metres, without pairing whole groups.

Points are bucketed on a square grid whose cell equals the search radius. Any
two points within the radius lie in the same or adjacent cells, so the right
side is copied into its 3 x 3 neighbourhood and joined on (key, cell): an
equi-join that Spark can hash-partition, and that AQE can split when one cell
is dense. Only candidate pairs of neighbouring cells are compared.

Chains of points need fewer pairs: in cells narrower than the radius, all points of
a cell are linked anyway, so cells are chained instead of points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.components import connected_components

_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
# With sides of this share of a radius, two points of a cell are always within the radius,
# and two points within the radius are at most REACH cells apart.
PACKED, REACH = 0.7, 2


def cell_index(c: str, side: float) -> F.Column:
    return F.floor(F.col(c) / F.lit(float(side))).cast("bigint")


def pairs_within(left: DataFrame, right: DataFrame, radius: float, keys: Sequence[str] = (),
                 left_xy: tuple[str, str] = ("x", "y"), right_xy: tuple[str, str] = ("x", "y"),
                 distance: str = "distance_m") -> DataFrame:
    """Every (left, right) pair with equal ``keys`` at most ``radius`` apart.

    Columns of ``right`` other than the keys must not clash with ``left``'s.
    Adds ``distance``.
    """
    lx, ly = left_xy
    rx, ry = right_xy
    lb = left.withColumn("_cx", cell_index(lx, radius)).withColumn("_cy", cell_index(ly, radius))
    offsets = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _OFFSETS]))
    rb = (right.withColumn("_o", offsets)
          .withColumn("_cx", cell_index(rx, radius) + F.col("_o.dx"))
          .withColumn("_cy", cell_index(ry, radius) + F.col("_o.dy"))
          .drop("_o"))
    j = lb.join(rb, [*keys, "_cx", "_cy"])
    d = F.hypot(F.col(lx) - F.col(rx), F.col(ly) - F.col(ry))
    return j.withColumn(distance, d).where(F.col(distance) <= F.lit(float(radius))).drop("_cx", "_cy")


def chained(points: DataFrame, link_m: float, keys: Sequence[str]) -> DataFrame:
    """Group points with equal ``keys`` that are linked by steps of at most ``link_m``.

    ``points`` has the ``keys``, ``id``, ``x`` and ``y``. Adds ``group_id``, the smallest id of the
    point's group, and ``size``, its number of points. A point without a key or a position is a group of its own.
    """
    cell = [*keys, "_cx", "_cy"]
    placed = points.withColumn("_cx", cell_index("x", PACKED * link_m)).withColumn("_cy", cell_index("y", PACKED * link_m)).checkpoint()
    spots = placed.select(*cell, "x", "y").dropna().distinct()
    # Each pair of neighbouring cells is met from one side only.
    ahead = [(dx, dy) for dx in range(REACH + 1) for dy in range(-REACH, REACH + 1) if (dx, dy) > (0, 0)]
    around = F.explode(F.array(*[F.struct((F.col("_cx") + dx).alias("_cx"), (F.col("_cy") + dy).alias("_cy")) for dx, dy in ahead]))
    copies = spots.select(*keys, around.alias("to"), F.struct(*cell).alias("src"), F.col("x").alias("x2"), F.col("y").alias("y2")).select(
        *keys, "to.*", "src", "x2", "y2")
    near = F.hypot(F.col("x") - F.col("x2"), F.col("y") - F.col("y2")) <= F.lit(float(link_m))
    links = spots.join(copies, cell).where(near).select("src", F.struct(*cell).alias("dst")).distinct()

    cells = placed.dropna(subset=cell).groupBy(F.struct(*cell).alias("v")).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
    labelled = cells.join(connected_components(cells.select("v"), links), "v")
    groups = labelled.groupBy("label").agg(F.min("id").alias("group_id"), F.sum("n").alias("size"))
    found = labelled.join(groups, "label").select("v.*", "group_id", "size")
    return (placed.join(found, cell, "left").drop("_cx", "_cy")
            .withColumn("group_id", F.coalesce("group_id", "id")).withColumn("size", F.coalesce("size", F.lit(1)).cast("bigint")))
