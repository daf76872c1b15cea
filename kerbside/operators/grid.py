"""Splitting areas into degree cells and web map tiles, and placing points in cells.

Cells and tiles are generated on the executors with ``explode(sequence(...))``.
The first axis is exploded, then rows are hash-spread by (area, column) before
the second axis is exploded, so an area with a very fine step does not emit all
its cells from a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import gridmath as G
from kerbside.functions import tilemath as TM


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    n = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return df.repartition(int(n), *keys)


def _range(lo, hi):
    """1-based inclusive index range, empty when ``hi < lo``."""
    return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def bbox_grid(areas: DataFrame, edge: str = "clip") -> DataFrame:
    """Cells of one step in degrees, numbered from 1 at the south-west corner.

    ``edge="clip"`` adds narrower last cells so the whole area is covered;
    ``edge="drop"`` keeps whole cells only, leaving east and north strips out.
    Areas with no step, or with ``east <= west`` or ``north <= south``, give no cells.
    Columns: area_id, ix, iy, west, south, east, north (decimal(12,8)).
    """
    a = areas.where(F.col("step").isNotNull() & (F.col("step") > 0)
                    & (F.col("east") > F.col("west")) & (F.col("north") > F.col("south")))
    a = a.select(
        "area_id", F.col("west").alias("a_west"), F.col("south").alias("a_south"),
        F.col("east").alias("a_east"), F.col("north").alias("a_north"), "step",
        G.grid_size(F.col("west"), F.col("east"), F.col("step"), edge).alias("nx"),
        G.grid_size(F.col("south"), F.col("north"), F.col("step"), edge).alias("ny"),
    )
    cols = a.withColumn("ix", F.explode(_range(F.lit(1).cast("bigint"), F.col("nx"))))
    cols = _spread(cols, "area_id", "ix")
    cells = cols.withColumn("iy", F.explode(_range(F.lit(1).cast("bigint"), F.col("ny"))))
    return cells.select(
        "area_id", "ix", "iy",
        G.cell_low(F.col("a_west"), F.col("ix"), F.col("step")).alias("west"),
        G.cell_low(F.col("a_south"), F.col("iy"), F.col("step")).alias("south"),
        G.cell_high(F.col("a_west"), F.col("a_east"), F.col("ix"), F.col("step"), edge).alias("east"),
        G.cell_high(F.col("a_south"), F.col("a_north"), F.col("iy"), F.col("step"), edge).alias("north"),
    )


def tile_range(areas: DataFrame, rounding: str = "floor") -> DataFrame:
    """Corner tiles of each area at its zoom: ``x0..x1`` from west/east, ``y0..y1`` from north/south."""
    z = F.col("zoom")
    a = areas.where(z.isNotNull() & (F.col("east") >= F.col("west")) & (F.col("north") >= F.col("south")))
    return a.select(
        "area_id", z.alias("z"),
        TM.lon_to_tile_x(F.col("west"), z, rounding).alias("x0"),
        TM.lon_to_tile_x(F.col("east"), z, rounding).alias("x1"),
        TM.lat_to_tile_y(F.col("north"), z, rounding).alias("y0"),
        TM.lat_to_tile_y(F.col("south"), z, rounding).alias("y1"),
    )


def tile_cover(areas: DataFrame, rounding: str = "floor") -> DataFrame:
    """Every tile in the inclusive corner range. Columns: area_id, z, tile_x, tile_y.

    ``rounding="floor"`` uses the tiles holding the corners, so every point of
    the area lies in a listed tile; ``"nearest"`` reproduces the original
    loader's rounding, which can miss the west column and north row.
    """
    r = tile_range(areas, rounding)
    xs = r.withColumn("tile_x", F.explode(_range(F.col("x0"), F.col("x1"))))
    xs = _spread(xs, "area_id", "tile_x")
    return xs.withColumn("tile_y", F.explode(_range(F.col("y0"), F.col("y1")))).select(
        "area_id", "z", "tile_x", "tile_y")


def assign_cells(points: DataFrame, areas: DataFrame, lon: str = "lon_dec", lat: str = "lat_dec",
                 edge: str = "clip") -> DataFrame:
    """Give each point the one cell of its area's grid that holds it.

    Cells are half-open ``[west, east) x [south, north)`` except on the grid's
    outer east and north edges, which are closed. Indices come from the exact
    decimal offset to the area's corner, so no per-cell comparison or range join
    is needed; points outside the area (or its whole-cell grid) get no row.
    Adds ``ix, iy``.
    """
    a = areas.where(F.col("step").isNotNull() & (F.col("step") > 0)
                    & (F.col("east") > F.col("west")) & (F.col("north") > F.col("south"))).select(
        "area_id", F.col("west").alias("_w"), F.col("south").alias("_s"), F.col("east").alias("_e"),
        F.col("north").alias("_n"), F.col("step").alias("_step"),
        G.grid_size(F.col("west"), F.col("east"), F.col("step"), edge).alias("_nx"),
        G.grid_size(F.col("south"), F.col("north"), F.col("step"), edge).alias("_ny"),
    )
    j = points.join(a, "area_id")
    x, y = F.col(lon), F.col(lat)
    if edge == "clip":
        x_hi, y_hi = F.col("_e"), F.col("_n")
    else:
        x_hi = F.col("_w") + F.col("_nx").cast("decimal(20,0)") * F.col("_step")
        y_hi = F.col("_s") + F.col("_ny").cast("decimal(20,0)") * F.col("_step")
    inside = (x >= F.col("_w")) & (x <= x_hi) & (y >= F.col("_s")) & (y <= y_hi)

    def index(at, start: str, cells: str):
        # Division rounds, so the cell it gives is checked against the exact cell edge.
        near = F.floor((at - F.col(start)) / F.col("_step")).cast("bigint")
        edge_of = F.col(start) + near.cast("decimal(20,0)") * F.col("_step")
        return F.least(F.when(at < edge_of, near).otherwise(near + 1), F.col(cells))

    ix, iy = index(x, "_w", "_nx"), index(y, "_s", "_ny")
    return (j.where(inside & (F.col("_nx") > 0) & (F.col("_ny") > 0))
            .withColumn("ix", ix).withColumn("iy", iy)
            .drop("_w", "_s", "_e", "_n", "_step", "_nx", "_ny"))


def cell_counts(areas: DataFrame, edge: str = "clip") -> DataFrame:
    """``area_id, cells``: the number of grid cells of each area, computed without generating them."""
    nx = G.grid_size(F.col("west"), F.col("east"), F.col("step"), edge)
    ny = G.grid_size(F.col("south"), F.col("north"), F.col("step"), edge)
    return areas.select("area_id", (nx * ny).alias("cells"))


def tile_counts(areas: DataFrame, rounding: str = "floor") -> DataFrame:
    """``area_id, tiles``: the number of tiles in each area's cover, computed from its corner tiles."""
    r = tile_range(areas, rounding)
    n = (F.greatest(F.col("x1") - F.col("x0") + 1, F.lit(0))
         * F.greatest(F.col("y1") - F.col("y0") + 1, F.lit(0)))
    return r.select("area_id", n.alias("tiles"))


def degree_buckets(areas: DataFrame) -> DataFrame:
    """Each area's 1-degree buckets ``(gx, gy)``: the floor of every longitude and
    latitude it spans. A point lies in an area only if its bucket is one of them,
    so rectangles can be matched to points by an equi-join on the bucket."""
    gx = F.sequence(F.floor("west").cast("bigint"), F.floor("east").cast("bigint"))
    gy = F.sequence(F.floor("south").cast("bigint"), F.floor("north").cast("bigint"))
    return (areas.withColumn("gx", F.explode(gx)).withColumn("gy", F.explode(gy)))
