"""End-to-end load jobs: land raw responses, stage features, publish layers.

Every step ends in a write below ``root`` (a shared folder), so a later step
can be rerun without the network, lineage stays short, and a lost executor only
costs the tasks of the current step. Publishing adds a version and then switches readers to it.

    root/landed/entity/dataset=../run_date=..            raw responses, credential masked
    root/landed/tile/dataset=../run_date=..
    root/staged/entity/dataset=../run_date=../layer=..   features before time filter and reprojection
    root/staged/tile/dataset=../run_date=../layer=..     clipped, Web Mercator, multi-geometries
    root/published/<table>                               filtered, Lambert-93, one version a run
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions import crs, geometry as GEO
from kerbside.operators import filters as FL
from kerbside.plans import common as C
from kerbside.session import under, work_folder
from kerbside.sources import entities as EN
from kerbside.sources import landing as LD
from kerbside.sources import sinks as SK
from kerbside.sources import tables as TB
from kerbside.sources import tiles as TL

ENTITY_DAY, TILE_DAY = "20240617", "20240618"

# Published table per dataset (entity loads) or tile layer (tile loads).
TABLES = {
    "images": "images", "map_features": "map_features",
    "sequence": "tile_sequences", "image": "tile_images", "point": "tile_points", "traffic_sign": "tile_signs",
}

# Load modes, compared exactly.
MODES = ("images", "map_features", "image", "point", "signalisation")


class PartialDayError(RuntimeError):
    """A landed day holds failed payloads and partial publishing was not allowed."""


def job_root(spark: SparkSession, root: str | None, data_dir: str | None = None) -> str:
    """The given root, or ``<spark.checkpoint.dir>/kerbside/<input key>`` on the shared file system.

    The default is keyed by the input folder, so stores built from different
    inputs never mix days.
    """
    if root:
        return root
    base = under(work_folder(spark), "kerbside")
    if data_dir:
        key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
        base = under(base, key)
    return base


# ---------------------------------------------------------------- staged schemas

STAGED_ENTITY_COLUMNS = ("dataset", "run_date", "area_id", "cell_key", "id", "lon", "lat", "captured_at",
                         "exif_orientation", "object_value", "object_type", "aligned_direction",
                         "first_seen_at", "last_seen_at")

STAGED_ENTITY_SCHEMA = T.StructType([
    T.StructField("area_id", T.StringType()), T.StructField("cell_key", T.StringType()),
    T.StructField("fetch_id", T.LongType()), T.StructField("ordinal", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType()),
    T.StructField("captured_at", T.LongType()), T.StructField("exif_orientation", T.IntegerType()),
    T.StructField("object_value", T.StringType()), T.StructField("object_type", T.StringType()),
    T.StructField("aligned_direction", T.DoubleType()),
    T.StructField("first_seen_at", T.LongType()), T.StructField("last_seen_at", T.LongType()),
    T.StructField("dataset", T.StringType()), T.StructField("run_date", T.StringType()),
    T.StructField("layer", T.StringType()),
])

GEOM_T = T.StructType([
    T.StructField("type", T.StringType()), T.StructField("srid", T.IntegerType()),
    T.StructField("parts", T.ArrayType(T.ArrayType(T.StructType([
        T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])))),
])

STAGED_TILE_SCHEMA = T.StructType([
    T.StructField("area_id", T.StringType()), T.StructField("fetch_id", T.LongType()),
    T.StructField("z", T.IntegerType()), T.StructField("tile_x", T.LongType()), T.StructField("tile_y", T.LongType()),
    T.StructField("extent", T.IntegerType()), T.StructField("feature_id", T.DecimalType(20, 0)),
    T.StructField("geom_type", T.StringType()), T.StructField("parts", T.IntegerType()),
    T.StructField("points", T.IntegerType()), T.StructField("sum_x", T.DoubleType()),
    T.StructField("sum_y", T.DoubleType()), T.StructField("captured_at", T.LongType()),
    T.StructField("first_seen_at", T.LongType()), T.StructField("last_seen_at", T.LongType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", GEOM_T),
    T.StructField("dataset", T.StringType()), T.StructField("run_date", T.StringType()),
    T.StructField("layer", T.StringType()),
])

STAGED_TILE_COLUMNS = ("dataset", "run_date", "layer", "z", "tile_x", "tile_y", "feature_id", "geom_type", "parts",
                       "points", "sum_x", "sum_y", "captured_at", "last_seen_at", "attributes")

LANDED_ENTITY_SCHEMA = T.StructType(
    [f for f in TB.ENTITY_PAYLOADS_SCHEMA.fields if f.name not in ("dataset", "run_date")]
    + [T.StructField("dataset", T.StringType()), T.StructField("run_date", T.StringType())])
LANDED_TILE_SCHEMA = T.StructType(
    [f for f in TB.TILE_PAYLOADS_SCHEMA.fields if f.name not in ("dataset", "run_date")]
    + [T.StructField("tile_path", T.StringType()), T.StructField("dataset", T.StringType()),
       T.StructField("run_date", T.StringType())])


# ---------------------------------------------------------------- staging

def entity_features(classified: DataFrame) -> DataFrame:
    """Staged entity rows: point records of ok payloads, columns of the other dataset null."""
    r = EN.point_records(classified, C.ENTITY_KEEP)
    img = F.col("dataset") == "images"
    mf = F.col("dataset") == "map_features"
    return r.select(
        "dataset", "run_date", F.col("dataset").alias("layer"), "area_id", "cell_key", "fetch_id", "ordinal", "id",
        "lon", "lat",
        F.when(img, F.col("captured_at")).alias("captured_at"),
        F.when(img, F.col("exif_orientation")).alias("exif_orientation"),
        *[F.when(mf, F.col(c)).alias(c) for c in ("object_value", "object_type", "aligned_direction",
                                                  "first_seen_at", "last_seen_at")],
    )


def tile_features(decoded: DataFrame) -> DataFrame:
    """Staged tile rows: requested layers, clipped to the tile square, in Web Mercator, promoted to multi."""
    f = C.tile_geometry(TL.feature_rows(decoded).where(F.col("geom_type").isin(1, 2)))
    f = f.where(F.col("n_parts") > 0)
    merc = GEO.map_vertices(F.col("clipped"), C.mercator_fn(F.col("z"), F.col("x"), F.col("y"), F.col("extent")))
    f = f.withColumn("merc", merc)
    return f.select(
        "dataset", "run_date", "layer", "area_id", "fetch_id", "z", F.col("x").alias("tile_x"),
        F.col("y").alias("tile_y"), "extent", "feature_id",
        GEO.multi_type_name(F.col("geom_type")).alias("geom_type"),
        F.col("n_parts").cast("int").alias("parts"), F.col("n_points").cast("int").alias("points"),
        GEO.sum_coordinate(F.col("merc"), "x").alias("sum_x"), GEO.sum_coordinate(F.col("merc"), "y").alias("sum_y"),
        TL.attribute_long("captured_at").alias("captured_at"),
        TL.attribute_long("first_seen_at").alias("first_seen_at"),
        TL.attribute_long("last_seen_at").alias("last_seen_at"),
        "attributes",
        F.struct(GEO.multi_type_name(F.col("geom_type")).alias("type"), F.lit(3857).alias("srid"),
                 F.col("merc").alias("parts")).alias("geometry"),
    )


def stage_days(spark: SparkSession, staged: DataFrame, root: str, days: list[tuple[str, str]], layers_of) -> None:
    """Replace the listed days of a staged store in one write; every requested
    layer of a day is replaced, so a layer that disappeared in a rerun becomes empty."""
    SK.replace_days(staged, root, days, partition_by=("layer",), leaves=lambda d: [(x,) for x in layers_of(d)])


def stage_entity_days(spark: SparkSession, landed_root: str, staged_root: str,
                      days: list[tuple[str, str]]) -> None:
    """Restage entity days from the landed store."""
    landed = LD.read_landed(spark, landed_root, LANDED_ENTITY_SCHEMA)
    stage_days(spark, entity_features(EN.classify(landed)), staged_root, days, lambda d: [d])


def decode_landed_days(spark: SparkSession, landed_root: str, days: list[tuple[str, str]]) -> DataFrame:
    landed = LD.read_landed(spark, landed_root, LANDED_TILE_SCHEMA)
    landed = landed.where(F.col("dataset").isin(*{d for d, _ in days}) & F.col("run_date").isin(*{r for _, r in days}))
    return TL.decode_tiles(landed, TL.TILE_LAYERS, carry=C.TILE_CARRY)


def stage_tile_days(spark: SparkSession, landed_root: str, staged_root: str, days: list[tuple[str, str]],
                    decoded: DataFrame | None = None) -> None:
    """Restage tile days from the landed store (or their given decode); failed tiles yield no features."""
    dec = decoded if decoded is not None else decode_landed_days(spark, landed_root, days)
    stage_days(spark, tile_features(dec), staged_root, days, lambda d: TL.TILE_LAYERS.get(d, ()))


def read_staged(spark: SparkSession, root: str, schema: T.StructType, dataset: str | None = None,
                run_date: str | None = None, layer: str | None = None) -> DataFrame:
    df = spark.read.schema(schema).option("basePath", root).parquet(root)
    df = LD.only_days(df, dataset, run_date)
    return df.where(F.col("layer") == layer) if layer is not None else df


def stage_entity_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land and stage every day of the entity payload table; returns the staged store."""
    root = job_root(spark, root, data_dir)
    raw = TB.read_entity_payloads(spark, data_dir)
    landed_root, staged_root = under(root, "landed", "entity"), under(root, "staged", "entity")
    days = LD.land_payloads(spark, raw, landed_root, LD.ENTITY_REQUEST_KEY)
    stage_entity_days(spark, landed_root, staged_root, days)
    return read_staged(spark, staged_root, STAGED_ENTITY_SCHEMA).select(*STAGED_ENTITY_COLUMNS)


def stage_tile_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land and stage every day of the tile payload table; returns the staged store."""
    root = job_root(spark, root, data_dir)
    raw = TB.read_tile_payloads(spark, data_dir)
    landed_root, staged_root = under(root, "landed", "tile"), under(root, "staged", "tile")
    days = LD.land_payloads(spark, raw, landed_root, LD.TILE_REQUEST_KEY)
    stage_tile_days(spark, landed_root, staged_root, days)
    return read_staged(spark, staged_root, STAGED_TILE_SCHEMA).select(*STAGED_TILE_COLUMNS)


def land_entity_payloads(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land every day of the entity table; returns one row per landed request."""
    root = job_root(spark, root, data_dir)
    landed_root = under(root, "landed", "entity")
    LD.land_payloads(spark, TB.read_entity_payloads(spark, data_dir), landed_root, LD.ENTITY_REQUEST_KEY)
    landed = LD.read_landed(spark, landed_root, LANDED_ENTITY_SCHEMA)
    return LD.entity_landing_report(landed)


def land_tile_payloads(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land every day of the tile table; returns one row per landed tile request."""
    root = job_root(spark, root, data_dir)
    landed_root = under(root, "landed", "tile")
    LD.land_payloads(spark, TB.read_tile_payloads(spark, data_dir), landed_root, LD.TILE_REQUEST_KEY)
    landed = LD.read_landed(spark, landed_root, LANDED_TILE_SCHEMA)
    return LD.tile_landing_report(landed)


# ---------------------------------------------------------------- guard

def check_publishable(failed: int, what: str, allow_partial: bool) -> None:
    if failed and not allow_partial:
        raise PartialDayError(f"{what}: {failed} failed payload(s); nothing published")


# ---------------------------------------------------------------- entity loads

ENTITY_TABLE_COLUMNS = {
    "images": ("area_id", "id", "captured_at", "exif_orientation", "x", "y"),
    "map_features": ("area_id", "id", "object_value", "object_type", "aligned_direction", "first_seen_at",
                     "last_seen_at", "x", "y"),
}


def entity_table_rows(staged: DataFrame, cutoffs: DataFrame, dataset: str) -> DataFrame:
    """Staged rows at or after their area's start date, with Lambert-93 ``x, y``."""
    return C.with_lambert93(FL.filter_since(staged.join(cutoffs, "area_id"), dataset))


def load_entity_tables(spark: SparkSession, data_dir: str, root: str | None, datasets: tuple[str, ...], run_date: str,
                       allow_partial: bool = True, table_prefix: str = "") -> dict[str, DataFrame]:
    """Land, stage and publish one day of several entity datasets together; returns their tables by dataset."""
    root = job_root(spark, root, data_dir)
    raw = LD.only_days(TB.read_entity_payloads(spark, data_dir), datasets, run_date)
    landed_root, staged_root = under(root, "landed", "entity"), under(root, "staged", "entity")
    days = [(dataset, run_date) for dataset in datasets]
    LD.land_payloads(spark, raw, landed_root, LD.ENTITY_REQUEST_KEY, days=days)
    landed = LD.read_landed(spark, landed_root, LANDED_ENTITY_SCHEMA, datasets, run_date)
    failed = EN.classify(landed).where(F.col("state") == "failed").count()
    check_publishable(failed, f"{', '.join(datasets)} {run_date}", allow_partial)
    stage_entity_days(spark, landed_root, staged_root, days)
    cut = C.area_cutoffs(TB.read_areas(spark, data_dir))
    out = {}
    for dataset in datasets:
        staged = read_staged(spark, staged_root, STAGED_ENTITY_SCHEMA, dataset, run_date, dataset)
        target = under(root, "published", table_prefix + TABLES[dataset])
        SK.publish(entity_table_rows(staged, cut, dataset).select(*ENTITY_TABLE_COLUMNS[dataset]), target, run_date)
        out[dataset] = SK.read_published(spark, target)
    return out


def load_images(spark: SparkSession, data_dir: str, root: str | None = None, run_date: str = ENTITY_DAY,
                allow_partial: bool = True, table_prefix: str = "") -> DataFrame:
    """Publish image points captured since each area's start date, in Lambert-93."""
    return load_entity_tables(spark, data_dir, root, ("images",), run_date, allow_partial, table_prefix)["images"]


def load_map_features(spark: SparkSession, data_dir: str, root: str | None = None, run_date: str = ENTITY_DAY,
                      allow_partial: bool = True, table_prefix: str = "") -> DataFrame:
    """Publish detected map objects last seen since each area's start date, in Lambert-93."""
    return load_entity_tables(spark, data_dir, root, ("map_features",), run_date, allow_partial, table_prefix)["map_features"]


# ---------------------------------------------------------------- tile loads

def tile_table_rows(staged: DataFrame, cutoffs: DataFrame, layer: str, *more: str) -> DataFrame:
    """Staged features of a layer seen after their area's cutoff: the published row, with
    its whole geometry in Lambert-93 and every attribute. ``more`` names staged columns to add."""
    rows = FL.filter_after(staged.join(cutoffs, "area_id"), layer)
    l93 = GEO.map_vertices(F.col("geometry.parts"), crs.mercator_to_lambert93)
    return rows.select("area_id", "z", "tile_x", "tile_y", "feature_id", "captured_at", "first_seen_at",
                       "last_seen_at", "attributes", "parts", "points",
                       F.struct("geometry.type", F.lit(2154).alias("srid"), l93.alias("parts")).alias("geometry"), *more)


def tile_table_summary(table: DataFrame, layer: str) -> DataFrame:
    """A published tile table with the columns most readers need in place of geometry and attributes:
    the length of lines, the first position of points."""
    head = ["area_id", "z", "tile_x", "tile_y", "feature_id"]
    attribute = F.col("attributes")
    if layer == "sequence":
        return table.select(*head, attribute["id"].alias("sequence_id"), "captured_at", "parts", "points",
                            GEO.line_length(F.col("geometry.parts")).alias("length_m"))
    first = GEO.first_vertex(F.col("geometry.parts"))
    own = (["captured_at", attribute["sequence_id"].alias("sequence_id")] if layer == "image" else
           [attribute["value"].alias("object_value"), "first_seen_at", "last_seen_at"])
    return table.select(*head, *own, first["x"].alias("x"), first["y"].alias("y"))


def load_tile_tables(spark: SparkSession, data_dir: str, root: str | None, datasets: tuple[str, ...], run_date: str,
                     allow_partial: bool = True, table_prefix: str = "") -> dict[str, DataFrame]:
    """Land, stage and publish one day of several tile datasets together; returns their tables' summaries by layer."""
    root = job_root(spark, root, data_dir)
    raw = LD.only_days(TB.read_tile_payloads(spark, data_dir), datasets, run_date)
    landed_root, staged_root = under(root, "landed", "tile"), under(root, "staged", "tile")
    days = [(dataset, run_date) for dataset in datasets]
    LD.land_payloads(spark, raw, landed_root, LD.TILE_REQUEST_KEY, days=days)
    # Decode once: the guard and the staging both read this (spilled to disk if large).
    decoded = decode_landed_days(spark, landed_root, days).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        failed = TL.tile_rows(decoded).where(F.col("state") == "failed").count()
        check_publishable(failed, f"{', '.join(datasets)} {run_date}", allow_partial)
        stage_tile_days(spark, landed_root, staged_root, days, decoded)
    finally:
        decoded.unpersist()
    cut = C.area_cutoffs(TB.read_areas(spark, data_dir))
    out = {}
    for dataset, layer in ((dataset, layer) for dataset in datasets for layer in TL.TILE_LAYERS[dataset]):
        staged = read_staged(spark, staged_root, STAGED_TILE_SCHEMA, dataset, run_date, layer)
        target = under(root, "published", table_prefix + TABLES[layer])
        SK.publish(tile_table_rows(staged, cut, layer), target, run_date)
        out[layer] = tile_table_summary(SK.read_published(spark, target), layer)
    return out


def load_tile_coverage(spark: SparkSession, data_dir: str, root: str | None = None, run_date: str = TILE_DAY,
                       allow_partial: bool = True, table_prefix: str = "") -> dict[str, DataFrame]:
    """One download, two tables: sequences and images of the coverage tiles."""
    return load_tile_tables(spark, data_dir, root, ("coverage",), run_date, allow_partial, table_prefix)


def load_tile_images(spark: SparkSession, data_dir: str, root: str | None = None, run_date: str = TILE_DAY,
                     allow_partial: bool = True, table_prefix: str = "") -> DataFrame:
    """Image points of a landed coverage day, captured strictly after each area's cutoff."""
    return load_tile_coverage(spark, data_dir, root, run_date, allow_partial, table_prefix)["image"]


def load_tile_sequences(spark: SparkSession, data_dir: str, root: str | None = None, run_date: str = TILE_DAY,
                        allow_partial: bool = True, table_prefix: str = "") -> DataFrame:
    """Sequence lines of a landed coverage day, clipped to their tiles, in Lambert-93."""
    return load_tile_coverage(spark, data_dir, root, run_date, allow_partial, table_prefix)["sequence"]


def load_tile_points(spark: SparkSession, data_dir: str, root: str | None = None, run_date: str = TILE_DAY,
                     allow_partial: bool = True, table_prefix: str = "") -> DataFrame:
    """Point detections of a landed day, last seen strictly after each area's cutoff."""
    return load_tile_tables(spark, data_dir, root, ("detections",), run_date, allow_partial, table_prefix)["point"]


def load_tile_signs(spark: SparkSession, data_dir: str, root: str | None = None, run_date: str = TILE_DAY,
                    allow_partial: bool = True, table_prefix: str = "") -> DataFrame:
    """Traffic-sign detections of a landed day, last seen strictly after each area's cutoff."""
    return load_tile_tables(spark, data_dir, root, ("signs",), run_date, allow_partial, table_prefix)["traffic_sign"]


def load_by_mode(spark: SparkSession, data_dir: str, root: str | None = None, mode: str = "point",
                 run_date: str | None = None, allow_partial: bool = True) -> DataFrame:
    """Run the load job a mode names; unknown modes raise before anything is read or written.

    ``images`` and ``map_features`` load entities; ``image`` loads tile images and
    sequences (returning the images); ``point`` and ``signalisation`` load detections.
    ``run_date`` is the landed day to load, by default the job's own.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {', '.join(MODES)}")
    load = {"images": load_images, "map_features": load_map_features, "image": load_tile_images,
            "point": load_tile_points, "signalisation": load_tile_signs}[mode]
    day = {} if run_date is None else {"run_date": run_date}
    return load(spark, data_dir, root, allow_partial=allow_partial, **day)


# ---------------------------------------------------------------- expected results as DuckDB SQL

LAND_ENTITY_PAYLOADS_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM entity_payloads),
runs AS (SELECT dataset, run_date, run_id, min(fetched_at) AS started FROM e GROUP BY ALL),
latest AS (SELECT dataset, run_date, arg_max(run_id, started) AS run_id FROM runs GROUP BY ALL),
k AS (SELECT e.*, row_number() OVER (PARTITION BY e.dataset, e.run_date, e.cell_key
                                     ORDER BY e.fetched_at DESC, e.fetch_id DESC) AS rn
      FROM e JOIN latest USING (dataset, run_date, run_id))
SELECT dataset, run_date, cell_key, run_id, fetch_id, status, CAST(octet_length(body) AS INTEGER) AS body_bytes,
       timezone('UTC', fetched_at) AS fetched_at,
       regexp_replace(url, 'access_token=[^&\s]*', 'access_token=***', 'g') AS url,
       regexp_replace(error, 'access_token=[^&\s]*', 'access_token=***', 'g') AS error
FROM k WHERE rn = 1
"""
