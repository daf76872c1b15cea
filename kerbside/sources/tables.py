"""Schemas and readers of the input tables.

``areas`` holds one row per area of interest (the run settings), ``area_requests``
one row per rectangle that a team asked for.
``entity_payloads`` and ``tile_payloads`` hold one row per fetched response.
Readers pass explicit schemas, so column pruning and filter pushdown reach the
Parquet scan and partition discovery never retypes a run day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AREAS_SCHEMA = T.StructType([
    T.StructField("area_id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("west", T.DecimalType(12, 8)),
    T.StructField("south", T.DecimalType(12, 8)),
    T.StructField("east", T.DecimalType(12, 8)),
    T.StructField("north", T.DecimalType(12, 8)),
    T.StructField("step", T.DecimalType(12, 8)),
    T.StructField("zoom", T.IntegerType()),
    T.StructField("since", T.StringType()),
    T.StructField("tz", T.StringType()),
])

AREA_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("west", T.DecimalType(12, 8)),
    T.StructField("south", T.DecimalType(12, 8)),
    T.StructField("east", T.DecimalType(12, 8)),
    T.StructField("north", T.DecimalType(12, 8)),
    T.StructField("zoom", T.IntegerType()),
])

ENTITY_PAYLOADS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("run_date", T.StringType()),
    T.StructField("area_id", T.StringType()),
    T.StructField("cell_key", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

TILE_PAYLOADS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("run_date", T.StringType()),
    T.StructField("area_id", T.StringType()),
    T.StructField("z", T.IntegerType()),
    T.StructField("x", T.LongType()),
    T.StructField("y", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

ENTITY_DATASETS = ("images", "map_features")
TILE_DATASETS = ("coverage", "detections", "signs")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(AREAS_SCHEMA).parquet(table_path(data_dir, "areas"))


def read_area_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(AREA_REQUESTS_SCHEMA).parquet(table_path(data_dir, "area_requests"))


def read_entity_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ENTITY_PAYLOADS_SCHEMA).parquet(table_path(data_dir, "entity_payloads"))


def read_tile_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(TILE_PAYLOADS_SCHEMA).parquet(table_path(data_dir, "tile_payloads"))
