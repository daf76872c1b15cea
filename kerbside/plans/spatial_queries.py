"""Proximity reports between images and detected objects of one landed day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.proximity import chained, pairs_within
from kerbside.operators.revisits import first_visits
from kerbside.plans import common as C
from kerbside.plans.tile_queries import image_catalogue

DAY = "20240617"


def _day_l93(spark, data_dir, dataset, run_date, cols=()):
    pts = C.day_points(spark, data_dir, dataset, run_date, ("lon", "lat", *cols))
    return C.with_lambert93(pts)


def nearest_sign(spark: SparkSession, data_dir: str, run_date: str = DAY, radius_m: float = 50.0) -> DataFrame:
    """Each image with the nearest traffic sign of its area within the radius (ties: smaller id)."""
    images = _day_l93(spark, data_dir, "images", run_date).select(
        "area_id", F.col("id").alias("image_id"), "x", "y")
    signs = (_day_l93(spark, data_dir, "map_features", run_date, ("object_type",))
             .where(F.col("object_type") == "traffic_sign")
             .select("area_id", F.col("id").alias("sign_id"), F.col("x").alias("sx"), F.col("y").alias("sy")))
    pairs = pairs_within(images, signs, radius_m, ["area_id"], right_xy=("sx", "sy"))
    best = pairs.groupBy("area_id", "image_id").agg(F.min(F.struct("distance_m", "sign_id")).alias("b"))
    return (images.select("area_id", "image_id").join(best, ["area_id", "image_id"], "left")
            .select("area_id", "image_id", F.col("b.sign_id").alias("sign_id"),
                    F.col("b.distance_m").alias("distance_m")))


def images_near_features(spark: SparkSession, data_dir: str, run_date: str = DAY,
                         radius_m: float = 25.0) -> DataFrame:
    """For each detected object, the distinct images of its area captured within the radius."""
    feats = _day_l93(spark, data_dir, "map_features", run_date, ("object_type",)).select(
        "area_id", F.col("id").alias("feature_id"), "object_type", "x", "y")
    images = _day_l93(spark, data_dir, "images", run_date).select(
        "area_id", F.col("id").alias("image_id"), F.col("x").alias("ix"), F.col("y").alias("iy"))
    # The right side is copied to neighbouring cells, and there are fewer objects than images.
    spots = feats.drop("object_type")
    pairs = pairs_within(images, spots, radius_m, ["area_id"], left_xy=("ix", "iy"))
    per = pairs.groupBy("area_id", "feature_id").agg(F.countDistinct("image_id").alias("images"))
    return (feats.join(per, ["area_id", "feature_id"], "left")
            .select("area_id", "feature_id", "object_type", F.coalesce("images", F.lit(0)).cast("bigint")
                    .alias("images")))


def detection_groups(spark: SparkSession, data_dir: str, run_date: str = DAY, link_m: float = 10.0) -> DataFrame:
    """Detections of the same kind chained within the link distance, grouped transitively."""
    feats = _day_l93(spark, data_dir, "map_features", run_date, ("object_value",))
    return chained(feats, link_m, ["area_id", "object_value"]).select("area_id", "id", "group_id", "size")


def before_after_images(spark: SparkSession, data_dir: str, max_m: float = 10.0, max_turn: float = 30.0,
                        min_days: int = 365) -> DataFrame:
    """Each image with the oldest one of the same spot and viewing direction, to compare a street over time.

    The older image is at least ``min_days`` older, at most ``max_m`` metres away and turned by at most
    ``max_turn`` degrees. Images without a time, a direction or a position are left out.
    """
    images = image_catalogue(spark, data_dir).select("id", F.col("captured_at").alias("at"), F.col("compass_angle").alias("angle"), "x", "y")
    known = images.dropna()
    return first_visits(known, max_m, max_turn, min_days * 86_400_000)
