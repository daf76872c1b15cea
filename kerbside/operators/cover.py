"""Finding the rectangles that hold each point, by covers of mixed cell sizes.

A rectangle is covered by large cells where it has room for them and by small ones
along its edges. Points in an inner cell are inside without a look at the bounds; only
those in an edge cell are compared. Cells have sides of 1, 1/2, ... 1/256 degree, which
are exact decimals, so a point never falls into a wrong cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.sources.landing import if_few

FINEST = 8
# An edge cell is at most this part of the rectangle's longer side, unless it is of the finest size.
EDGE = 32
POINT = "decimal(23,18)"


def mixed_cover(rectangles: DataFrame) -> DataFrame:
    """``rectangles`` with a row for each cell of its cover: ``level, gx, gy`` and whether it is ``inner``.

    The sides of a cell are ``1/2^level`` degrees. Reversed and flat rectangles have no cells.
    """
    def span(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(low).cast("bigint"), F.floor(high).cast("bigint")))

    cells = (rectangles.where((F.col("west") < F.col("east")) & (F.col("south") < F.col("north")))
             .withColumn("gx", span("west", "east")).withColumn("gy", span("south", "north")).withColumn("level", F.lit(0)))
    longer = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"))
    for level in range(FINEST + 1):
        parts = F.lit(1 << level)

        def within(cell: str, low: str, high: str) -> Column:
            return (F.col(cell) >= F.col(low) * parts) & (F.col(cell) + 1 <= F.col(high) * parts)

        inner = within("gx", "west", "east") & within("gy", "south", "north")
        own = F.struct("level", "gx", "gy", inner.alias("inner"))
        if level == FINEST:
            return cells.withColumn("inner", F.when(F.col("level") == level, inner).otherwise(F.col("inner")))
        halves = F.array(*[F.struct(F.lit(level + 1).alias("level"), (F.col("gx") * 2 + i).alias("gx"), (F.col("gy") * 2 + j).alias("gy"),
                                    F.lit(False).alias("inner")) for i in (0, 1) for j in (0, 1)])
        finer = F.lit(2 << level)
        touching = F.filter(halves, lambda c: (c["gx"] <= F.col("east") * finer) & (c["gx"] + 1 > F.col("west") * finer)
                            & (c["gy"] <= F.col("north") * finer) & (c["gy"] + 1 > F.col("south") * finer))
        # A cell that was settled on an earlier level stays as it is.
        settled = F.struct("level", "gx", "gy", F.col("inner") if "inner" in cells.columns else F.lit(False).alias("inner"))
        small = parts * longer >= EDGE
        grown = F.when(F.col("level") < level, F.array(settled)).when(inner | small, F.array(own)).otherwise(touching)
        cells = cells.withColumn("_cell", F.explode(grown)).drop("level", "gx", "gy", "inner").select("*", "_cell.*").drop("_cell")


def in_rectangles(points: DataFrame, rectangles: DataFrame, lon: str = "lon_dec", lat: str = "lat_dec") -> DataFrame:
    """Each point with each rectangle that holds it, bounds included: the columns of both.

    Points meet cells by equal keys. The cells, some hundred for each rectangle at most, are
    broadcast where they are few, so that points stay where they are.
    """
    place = [F.floor(F.col(c).try_cast(POINT) * (1 << FINEST)).cast("bigint") for c in (lon, lat)]
    levels = F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright("_x", FINEST - k).alias("gx"), F.shiftright("_y", FINEST - k).alias("gy"))
                       for k in range(FINEST + 1)])
    placed = (points.withColumn("_x", place[0]).withColumn("_y", place[1]).withColumn("_cell", F.explode(levels))
              .select("*", "_cell.*").drop("_x", "_y", "_cell"))
    inside = F.col(lon).between(F.col("west"), F.col("east")) & F.col(lat).between(F.col("south"), F.col("north"))
    return (placed.join(if_few(mixed_cover(rectangles)), ["level", "gx", "gy"]).where(F.col("inner") | inside)
            .drop("level", "gx", "gy", "inner"))
