"""Pipeline pieces shared by the jobs and reports.

Each function takes DataFrames (or the folder holding the input tables) and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import crs, geometry as GEO
from kerbside.functions.timeparse import since_to_millis
from kerbside.sources import entities as EN
from kerbside.sources import landing as LD
from kerbside.sources import tables as TB
from kerbside.sources import tiles as TL

ENTITY_KEEP = ("dataset", "run_date", "area_id", "cell_key")
TILE_CARRY = ("dataset", "run_date", "area_id", "z", "x", "y")


# ---------------------------------------------------------------- areas

def area_cutoffs(areas: DataFrame) -> DataFrame:
    """``area_id, cutoff_ms``: each area's start date as epoch milliseconds."""
    return areas.select("area_id", since_to_millis(F.col("since"), F.col("tz")).alias("cutoff_ms"))


# ---------------------------------------------------------------- entities

def landed_entity_payloads(spark: SparkSession, data_dir: str, dataset: str | None = None,
                           run_date: str | None = None) -> DataFrame:
    raw = LD.only_days(TB.read_entity_payloads(spark, data_dir), dataset, run_date)
    return LD.landed_entities(raw)


def classified_landed(spark: SparkSession, data_dir: str, dataset: str | None = None,
                      run_date: str | None = None) -> DataFrame:
    return EN.classify(landed_entity_payloads(spark, data_dir, dataset, run_date))


def landed_points(spark: SparkSession, data_dir: str, dataset: str | None = None,
                  run_date: str | None = None) -> DataFrame:
    """Point records of ok payloads of the landed days, with their payload's day, area and cell."""
    return EN.point_records(classified_landed(spark, data_dir, dataset, run_date), ENTITY_KEEP)


def distinct_by_area_id(points: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """One row per (area_id, id) among rows with a non-null id.

    A record returned by two cells is the same record; the copy from the
    smallest (fetch_id, ordinal) is kept, so results do not depend on partitioning.
    Partial aggregation runs before the shuffle.
    """
    keep = [c for c in cols if c not in ("area_id", "id")]
    best = F.min(F.struct("fetch_id", "ordinal", *keep)).alias("_b")
    return (points.where(F.col("id").isNotNull())
            .groupBy("area_id", "id").agg(best)
            .select("area_id", "id", *[F.col("_b")[c].alias(c) for c in keep]))


def day_points(spark: SparkSession, data_dir: str, dataset: str, run_date: str,
               cols: tuple[str, ...] = ("lon", "lat", "lon_dec", "lat_dec")) -> DataFrame:
    """Distinct (area_id, id) point records of one dataset on one landed day."""
    return distinct_by_area_id(landed_points(spark, data_dir, dataset, run_date), cols)


def with_lambert93(df: DataFrame, lon: str = "lon", lat: str = "lat", x: str = "x", y: str = "y") -> DataFrame:
    ex, ny = crs.lonlat_to_lambert93(F.col(lon), F.col(lat))
    return df.withColumn(x, ex).withColumn(y, ny)


# ---------------------------------------------------------------- tiles

def landed_tile_payloads(spark: SparkSession, data_dir: str, dataset: str | None = None,
                         run_date: str | None = None) -> DataFrame:
    raw = LD.only_days(TB.read_tile_payloads(spark, data_dir), dataset, run_date)
    return LD.landed_tiles(raw)


def decoded_landed_tiles(spark: SparkSession, data_dir: str, dataset: str | None = None,
                         run_date: str | None = None, requested_only: bool = True) -> DataFrame:
    """Decoded rows of the landed tiles (tile rows and feature rows)."""
    landed = landed_tile_payloads(spark, data_dir, dataset, run_date)
    layers = TL.TILE_LAYERS if requested_only else None
    return TL.decode_tiles(landed, layers, carry=TILE_CARRY)


def tile_geometry(features: DataFrame) -> DataFrame:
    """Add clipped geometry and its counts to decoded feature rows.

    ``clipped``: parts after removing the overlap buffer (double tile-local
    coordinates); ``n_parts``, ``n_points``; ``points_before``.
    """
    # Exploded from an array of one, so that a filter on the counts does not clip everything a second time.
    parts_d = GEO.as_double_parts(F.col("parts"))
    return (features
            .withColumn("points_before", GEO.vertex_count(F.col("parts")))
            .select("*", F.explode_outer(F.array(GEO.clip_to_tile(parts_d, F.col("geom_type"), F.col("extent")))).alias("clipped"))
            .withColumn("n_parts", F.size("clipped"))
            .withColumn("n_points", GEO.vertex_count(F.col("clipped"))))


def mercator_fn(z, tx, ty, extent):
    def fn(px, py):
        return crs.tile_to_mercator(z, tx, ty, px, py, extent)
    return fn


def l93_fn(z, tx, ty, extent):
    def fn(px, py):
        mx, my = crs.tile_to_mercator(z, tx, ty, px, py, extent)
        return crs.mercator_to_lambert93(mx, my)
    return fn


def with_first_point_l93(df: DataFrame) -> DataFrame:
    """Lambert-93 ``x, y`` and degrees ``lon, lat`` of the first kept vertex."""
    v = GEO.first_vertex(F.col("clipped"))
    mx, my = crs.tile_to_mercator(F.col("z"), F.col("x"), F.col("y"), v["x"], v["y"], F.col("extent"))
    lon, lat = crs.mercator_to_lonlat(mx, my)
    ex, ny = crs.lonlat_to_lambert93(lon, lat)
    return df.withColumn("lon", lon).withColumn("lat", lat).withColumn("l93_x", ex).withColumn("l93_y", ny)


def tile_point_features(spark: SparkSession, data_dir: str, dataset: str, run_date: str,
                        layers: tuple[str, ...]) -> DataFrame:
    """Point features of the given layers in ok tiles of a landed day, with something kept
    inside the tile square; adds ``lon, lat, l93_x, l93_y`` of the first kept point."""
    dec = decoded_landed_tiles(spark, data_dir, dataset, run_date)
    f = TL.feature_rows(dec).where(F.col("layer").isin(*layers) & (F.col("geom_type") == 1))
    f = tile_geometry(f).where(F.col("n_points") > 0)
    return with_first_point_l93(f)
