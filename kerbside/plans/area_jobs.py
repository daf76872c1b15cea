"""Jobs over areas and requested rectangles: extracts for teams, and the plan of the next run's cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators import grid as GR
from kerbside.operators.cover import in_rectangles
from kerbside.plans import common as C
from kerbside.plans import jobs as J
from kerbside.plans.fetch_jobs import quadrants
from kerbside.session import under
from kerbside.sources import sinks as SK
from kerbside.sources import tables as TB
from kerbside.sources.landing import if_few

EXTRACT = ["team", "dataset", "id", "seen_at", "x", "y"]


def deliver_team_extracts(spark: SparkSession, data_dir: str, root: str | None = None, run_date: str = "20240617") -> DataFrame:
    """Give each team the images and detected objects of a landed day inside the rectangles it asked for.

    However many of its rectangles hold a feature, a team gets it once. Extracts lie in a folder
    each below ``extracts/`` and are replaced together, as a version of the day; a team that lost
    all its features has none in it. Returns the rows of all extracts.
    """
    time = F.when(F.col("dataset") == "images", F.col("captured_at")).otherwise(F.col("last_seen_at"))
    found = C.landed_points(spark, data_dir, None, run_date).where(F.col("id").isNotNull())
    first = F.min(F.struct("cell_key", "ordinal", "lon", "lat", "lon_dec", "lat_dec", time.alias("seen_at"))).alias("f")
    features = found.groupBy("dataset", "id").agg(first).select("dataset", "id", "f.*").drop("cell_key", "ordinal")
    asked = TB.read_area_requests(spark, data_dir).select(F.trim("team").alias("team"), "west", "south", "east", "north").distinct()
    held = in_rectangles(features, asked).select("team", "dataset", "id", "lon", "lat", "seen_at").distinct()
    extracts = C.with_lambert93(held).select(EXTRACT)
    target = under(J.job_root(spark, root, data_dir), "extracts")
    SK.publish(extracts.hint("rebalance", "team"), target, run_date, ["team"])
    return SK.read_published(spark, target, schema=extracts.schema).select(EXTRACT)


def plan_adaptive_grid(spark: SparkSession, data_dir: str, cap: int = 500, min_side: float = 0.001) -> DataFrame:
    """Cells for the next run: each area is cut in four, again and again, where past answers hold ``cap`` records or more.

    One row per area, dataset and cell with its bounds and ``known``, the distinct ids found in it so far.
    Cells at the minimum side are not cut further. A point on an edge counts for both
    cells, as the service returns it for both.
    """
    areas, columns = TB.read_areas(spark, data_dir), ["west", "south", "east", "north"]
    used = GR.bbox_grid(areas).select("area_id").distinct()
    cells = (areas.join(used, "area_id", "left_semi").select("area_id", *columns)
             .withColumn("dataset", F.explode(F.array(*map(F.lit, TB.ENTITY_DATASETS)))).withColumn("cell", F.lit("")))
    key = ["dataset", "area_id", "cell"]
    points = C.landed_points(spark, data_dir).where(F.col("id").isNotNull()).select("dataset", "area_id", "id", "lon_dec", "lat_dec").distinct()
    done, points = None, points.withColumn("cell", F.lit("")).checkpoint()
    while True:
        inside = F.col("lon_dec").between(F.col("west"), F.col("east")) & F.col("lat_dec").between(F.col("south"), F.col("north"))
        # Cells are joined by name; bounds only tell a cut cell's four parts from each other.
        cut_from = F.left("part", F.greatest(F.lit(0), F.length("part") - 1))
        named = if_few(cells.withColumnRenamed("cell", "part").withColumn("cell", cut_from))
        points = points.join(named, key).where(inside).select("dataset", "area_id", "id", "lon_dec", "lat_dec", F.col("part").alias("cell")).checkpoint()
        known = points.groupBy(*key, "id").agg(F.lit(1)).groupBy(*key).agg(F.count(F.lit(1)).alias("known"))
        counted = cells.join(known, key, "left").withColumn("known", F.coalesce("known", F.lit(0)))
        full = (F.col("known") >= cap) & (F.col("east") - F.col("west") >= min_side) & (F.col("north") - F.col("south") >= min_side)
        counted = counted.withColumn("full", full).checkpoint()
        left = counted.where(~F.col("full"))
        done = left if done is None else done.unionByName(left)
        cut = counted.where("full")
        if cut.isEmpty():
            return done.select("dataset", "area_id", *columns, F.col("known").cast("bigint").alias("known"))
        points = points.join(if_few(cut.select(*key)), key, "left_semi")
        cells = quadrants(cut.drop("known", "full")).withColumn("cell", F.concat("cell", F.col("quadrant").cast("string"))).drop("quadrant")
