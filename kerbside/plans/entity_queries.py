"""Queries over areas and entity responses. Each takes ``(spark, data_dir)``,
the folder holding the input tables, plus documented keyword parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions import crs, tilemath as TM
from kerbside.functions.gridmath import bounds_suffix, cell_key_bounds
from kerbside.functions.timeparse import day_start_millis, millis_to_utc_day
from kerbside.operators import filters as FL
from kerbside.operators import grid as GR
from kerbside.operators import requests as RQ
from kerbside.operators.cover import in_rectangles
from kerbside.plans import common as C
from kerbside.session import under
from kerbside.sources import entities as EN
from kerbside.sources import landing as LD
from kerbside.sources import sinks as SK
from kerbside.sources import tables as TB

DAY = "20240617"


def since_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's start date as the epoch-ms cutoff of the time filters."""
    return C.area_cutoffs(TB.read_areas(spark, data_dir))


def bbox_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells covering each area, with narrower last cells."""
    return GR.bbox_grid(TB.read_areas(spark, data_dir), edge="clip")


def bbox_grid_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole cells only, as the original loader computed them."""
    return GR.bbox_grid(TB.read_areas(spark, data_dir), edge="drop")


def tile_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiles at each area's zoom that hold part of the area."""
    return GR.tile_cover(TB.read_areas(spark, data_dir), rounding="floor")


def tile_cover_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiles from corner positions rounded to the nearest index (original behaviour)."""
    return GR.tile_cover(TB.read_areas(spark, data_dir), rounding="nearest")


def tile_cover_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiles that at least two rectangles need, counted by areas and by team requests, so that
    a run fetches each shared tile once. Rows with equal bounds are separate rectangles."""
    bounds = ("west", "south", "east", "north", "zoom")
    rectangles = TB.read_areas(spark, data_dir).select(F.lit("areas").alias("area_id"), *bounds).unionByName(
        TB.read_area_requests(spark, data_dir).select(F.lit("requests").alias("area_id"), *bounds))
    counts = GR.tile_cover(rectangles).groupBy("z", "tile_x", "tile_y").agg(
        *[F.count_if(F.col("area_id") == table).alias(table) for table in ("areas", "requests")])
    return counts.where(F.col("areas") + F.col("requests") >= 2)


def entity_requests(spark: SparkSession, data_dir: str, run_date: str = DAY) -> DataFrame:
    """Each cell's request for both entity datasets, with no credential."""
    areas = TB.read_areas(spark, data_dir)
    return RQ.entity_requests(GR.bbox_grid(areas), areas, run_date)


def tile_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tile's request path, storage key and layers for the three tile datasets."""
    return RQ.tile_requests(GR.tile_cover(TB.read_areas(spark, data_dir))).drop("url")


def classify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw entity response labelled ok, empty or failed, with its record count."""
    return EN.classification(TB.read_entity_payloads(spark, data_dir))


def read_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ok entity response as one typed row per record."""
    raw = TB.read_entity_payloads(spark, data_dir).dropDuplicates(["fetch_id"])
    return EN.records(EN.classify(raw)).select(*EN.READ_ENTITIES_COLUMNS)


def points_in_area(spark: SparkSession, data_dir: str, run_date: str = DAY) -> DataFrame:
    """Image points of a landed day lying inside each area's rectangle (closed bounds)."""
    ids = C.day_points(spark, data_dir, "images", run_date).groupBy("id").agg(
        F.min(F.struct("lon_dec", "lat_dec")).alias("p")).select("id", "p.*")
    areas = TB.read_areas(spark, data_dir).select("area_id", "west", "south", "east", "north")
    return in_rectangles(ids, areas).select("area_id", "id")


def assign_cells(spark: SparkSession, data_dir: str, run_date: str = DAY) -> DataFrame:
    """The one grid cell holding each image point of an area."""
    pts = C.day_points(spark, data_dir, "images", run_date)
    return GR.assign_cells(pts, TB.read_areas(spark, data_dir)).select("area_id", "id", "ix", "iy")


def limit_per_cell(spark: SparkSession, data_dir: str, run_date: str = DAY, n: int = 5) -> DataFrame:
    """At most n records per cell response, lowest ids first."""
    cl = C.classified_landed(spark, data_dir, "images", run_date)
    recs = EN.records(cl, ("cell_key",))
    return FL.limit_per_cell(recs, n).select("cell_key", "id", F.col("rank").cast("int"))


def point_tiles(spark: SparkSession, data_dir: str, run_date: str = DAY, zoom: int = 14) -> DataFrame:
    """Zoom-14 tile of each image point, by floor and by nearest rounding."""
    pts = C.day_points(spark, data_dir, "images", run_date)
    z = F.lit(zoom)
    fx, fy = TM.frac_tile_x(F.col("lon"), z), TM.frac_tile_y(F.col("lat"), z, clamp=False)
    return pts.select(
        "area_id", "id",
        TM.tile_index(fx, z, "floor", clamp=False).alias("tile_x"),
        TM.tile_index(fy, z, "floor", clamp=False).alias("tile_y"),
        TM.tile_index(fx, z, "nearest", clamp=False).alias("near_x"),
        TM.tile_index(fy, z, "nearest", clamp=False).alias("near_y"),
    )


def reproject_points(spark: SparkSession, data_dir: str, run_date: str = DAY) -> DataFrame:
    """Image points in Lambert-93, as integer centimetres."""
    pts = C.with_lambert93(C.day_points(spark, data_dir, "images", run_date))
    return pts.select("area_id", "id", crs.to_centimetres(F.col("x")).alias("x_cm"),
                      crs.to_centimetres(F.col("y")).alias("y_cm"))


def orientation_counts(spark: SparkSession, data_dir: str, run_date: str = DAY) -> DataFrame:
    """Distinct images per area and camera orientation flag on a landed day."""
    pts = C.day_points(spark, data_dir, "images", run_date, ("exif_orientation",))
    return pts.groupBy("area_id", "exif_orientation").agg(F.count("*").alias("images"))


def _captured_points(spark, data_dir):
    """Images with a capture time, one row each: a copy without a time must not hide one with it."""
    return C.distinct_by_area_id(C.landed_points(spark, data_dir, "images").where(F.col("captured_at").isNotNull()), ("captured_at",))


def approx_distinct_images(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct images per area over all landed image payloads (HyperLogLog++)."""
    pts = C.landed_points(spark, data_dir, "images").where(F.col("id").isNotNull())
    return pts.groupBy("area_id").agg(F.approx_count_distinct("id", rsd).cast("double").alias("images_est"))


def approx_capture_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per area, exact image count and approximate median and 90th percentile capture time."""
    pts = _captured_points(spark, data_dir)
    q = F.percentile_approx("captured_at", [0.5, 0.9], accuracy)
    return pts.groupBy("area_id").agg(F.count("*").alias("n"), q.alias("q")).select(
        "area_id", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))


def approx_top_values(spark: SparkSession, data_dir: str, share: float = 0.02) -> DataFrame:
    """Frequent object kinds per object type over all landed map-feature payloads.

    Counts are aggregated per (type, value) with partial aggregation before the
    shuffle, then compared with the type's total; counts here are exact, which
    satisfies the estimate bounds.
    """
    pts = C.landed_points(spark, data_dir, "map_features").where(
        F.col("id").isNotNull() & F.col("object_value").isNotNull())
    first = pts.groupBy("object_type", "id").agg(F.min(F.struct("fetch_id", "ordinal", "object_value")).alias("b"))
    per_value = first.groupBy("object_type", F.col("b.object_value").alias("object_value")).agg(
        F.count("*").alias("c"))
    w = Window.partitionBy("object_type")
    return (per_value.withColumn("n", F.sum("c").over(w))
            .where(F.col("c") >= F.lit(share) * F.col("n"))
            .select("object_type", "object_value", F.col("c").cast("double").alias("count_est")))


def capped_cells(spark: SparkSession, data_dir: str, cap: int = 500) -> DataFrame:
    """Ok cell responses of the landed days that hold at least ``cap`` records."""
    cl = C.classified_landed(spark, data_dir)
    return cl.where((F.col("state") == "ok") & (F.col("records") >= cap)).select(
        "dataset", "run_date", "area_id", "cell_key", "records")


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records returned by two or more cells on the same landed day."""
    recs = EN.records(C.classified_landed(spark, data_dir), C.ENTITY_KEEP).where(F.col("id").isNotNull())
    return (recs.groupBy("dataset", "run_date", "id").agg(F.countDistinct("cell_key").cast("int").alias("cells"))
            .where(F.col("cells") >= 2))


def images_per_cell(spark: SparkSession, data_dir: str, run_date: str = DAY) -> DataFrame:
    """Distinct images and latest capture per ok or empty landed cell of a day."""
    cl = C.classified_landed(spark, data_dir, "images", run_date).where(F.col("state") != "failed")
    recs = EN.point_records(cl, ("cell_key",)).where(F.col("id").isNotNull())
    per = recs.groupBy("cell_key").agg(F.countDistinct("id").alias("images"), F.max("captured_at").alias("latest"))
    return (cl.select("area_id", "cell_key").join(per, "cell_key", "left")
            .select("area_id", "cell_key", F.coalesce("images", F.lit(0)).cast("bigint").alias("images"), "latest"))


def stale_cells(spark: SparkSession, data_dir: str, run_date: str = DAY, horizon_days: int = 365) -> DataFrame:
    """Grid cells whose latest image of the day is missing or older than the horizon."""
    areas = TB.read_areas(spark, data_dir)
    pts = C.day_points(spark, data_dir, "images", run_date, ("lon_dec", "lat_dec", "captured_at"))
    latest = GR.assign_cells(pts, areas).groupBy("area_id", "ix", "iy").agg(F.max("captured_at").alias("latest"))
    limit = day_start_millis(F.lit(run_date)) - F.lit(horizon_days * 86400000)
    cells = GR.bbox_grid(areas).select("area_id", "ix", "iy")
    return (cells.join(latest, ["area_id", "ix", "iy"], "left")
            .where(F.col("latest").isNull() | (F.col("latest") < limit))
            .select("area_id", "ix", "iy", "latest"))


def capture_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct images per area and UTC capture day over all landed image payloads."""
    pts = _captured_points(spark, data_dir)
    return pts.groupBy("area_id", millis_to_utc_day(F.col("captured_at")).alias("day")).agg(
        F.count("*").alias("images"))


def rolling_capture_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct captures per area with a trailing seven-day sum (calendar days)."""
    daily = capture_days(spark, data_dir).withColumnRenamed("images", "daily")
    w = (Window.partitionBy("area_id").orderBy(F.unix_date("day").cast("bigint")).rangeBetween(-6, 0))
    return daily.withColumn("trailing_7d", F.sum("daily").over(w).cast("bigint"))


def sign_inventory(spark: SparkSession, data_dir: str, run_date: str = DAY) -> DataFrame:
    """Traffic signs per area and kind, last seen since the area's start date."""
    pts = C.day_points(spark, data_dir, "map_features", run_date, ("object_type", "object_value", "last_seen_at"))
    cut = C.area_cutoffs(TB.read_areas(spark, data_dir))
    s = pts.where(F.col("object_type") == "traffic_sign").join(cut, "area_id")
    s = s.where(F.col("last_seen_at") >= F.col("cutoff_ms"))
    return s.groupBy("area_id", "object_value").agg(F.count("*").alias("signs"))


def new_images_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and landed day: images seen, and images no earlier landed day returned."""
    pts = C.landed_points(spark, data_dir, "images").where(F.col("id").isNotNull())
    seen = pts.select("area_id", "run_date", "id").distinct()
    first = seen.groupBy("area_id", "id").agg(F.min("run_date").alias("first_day"))
    j = seen.join(first, ["area_id", "id"])
    per = j.groupBy("area_id", "run_date").agg(
        F.count("*").alias("seen"),
        F.count(F.when(F.col("run_date") == F.col("first_day"), 1)).alias("new"))
    ok_days = (C.classified_landed(spark, data_dir, "images").where(F.col("state") == "ok")
               .select("area_id", "run_date").distinct())
    return (ok_days.join(per, ["area_id", "run_date"], "left")
            .select("area_id", "run_date", F.coalesce("seen", F.lit(0)).cast("bigint").alias("seen"),
                    F.coalesce("new", F.lit(0)).cast("bigint").alias("new")))


def feature_changes(spark: SparkSession, data_dir: str, day1: str = "20240603", day2: str = "20240617") -> DataFrame:
    """Map features added, removed or re-seen between two landed days, over cells fetched well on both."""
    def good(day):
        cl = C.classified_landed(spark, data_dir, "map_features", day)
        return cl.withColumn("bounds", cell_key_bounds(F.col("cell_key"), F.col("run_date"), F.col("dataset")))

    g1, g2 = good(day1), good(day2)
    ok_bounds = (g1.where(F.col("state") != "failed").select("bounds").distinct()
                 .join(g2.where(F.col("state") != "failed").select("bounds").distinct(), "bounds"))

    def last_seen(g, name):
        recs = EN.point_records(g.where(F.col("state") == "ok"), ("area_id", "bounds")).where(F.col("id").isNotNull())
        recs = recs.join(ok_bounds, "bounds", "left_semi")
        return recs.groupBy("area_id", "id").agg(F.max("last_seen_at").alias(name), F.lit(True).alias(name + "_p"))

    j = last_seen(g1, "last_seen_d1").join(last_seen(g2, "last_seen_d2"), ["area_id", "id"], "full")
    p1, p2 = F.col("last_seen_d1_p").isNotNull(), F.col("last_seen_d2_p").isNotNull()
    change = (F.when(p1 & ~p2, F.lit("removed")).when(~p1 & p2, F.lit("added"))
              .when(~F.col("last_seen_d1").eqNullSafe(F.col("last_seen_d2")), F.lit("updated")))
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "area_id", "id", "change", "last_seen_d1", "last_seen_d2")


def retry_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of each dataset's newest landed day that are missing or failed."""
    areas = TB.read_areas(spark, data_dir)
    cl = C.classified_landed(spark, data_dir)
    newest = cl.groupBy("dataset").agg(F.max("run_date").alias("run_date"))
    day = (cl.join(newest, ["dataset", "run_date"], "left_semi")
           .withColumn("bounds", cell_key_bounds(F.col("cell_key"), F.col("run_date"), F.col("dataset")))
           .groupBy("dataset", "area_id", "bounds")
           .agg(F.max(F.when(F.col("state") != "failed", 1).otherwise(0)).alias("good"),
                F.max(F.when(F.col("state") == "failed", 1).otherwise(0)).alias("bad")))
    cells = GR.bbox_grid(areas).withColumn(
        "bounds", bounds_suffix(F.col("west"), F.col("south"), F.col("east"), F.col("north")))
    per_dataset = F.explode(F.array(*[F.lit(d) for d in TB.ENTITY_DATASETS]))
    req = cells.withColumn("dataset", per_dataset).join(newest.select("dataset"), "dataset", "left_semi")
    j = req.join(day, ["dataset", "area_id", "bounds"], "left")
    return (j.where(F.coalesce(F.col("good"), F.lit(0)) == 0)
            .select("dataset", "area_id", "ix", "iy",
                    F.when(F.col("bad") == 1, F.lit("failed")).otherwise(F.lit("missing")).alias("reason")))


def latest_per_feature(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One current row per detected object: the one last seen most recently.

    The table below ``<root>/latest_features`` is read and only days that it does not hold yet
    are merged into it, in one pass; merging a day again changes nothing. A day that
    was landed anew may have lost rows, so the table is then rebuilt from all days.
    """
    from kerbside.plans.jobs import job_root

    base = under(job_root(spark, root, data_dir), "latest_features")
    table, merged = under(base, "table"), under(base, "days")
    # A day is known by its responses: how many, and the sum of their hashed ids.
    raw = LD.only_days(TB.read_entity_payloads(spark, data_dir), "map_features")
    days = {tuple(r) for r in LD.chosen_rows(raw, LD.ENTITY_REQUEST_KEY).groupBy("run_date").agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("fetch_id").cast("decimal(38,0)")).cast("string")).collect()}
    held = {tuple(r) for r in SK.read_published(spark, merged).collect()} if SK.published_versions(spark, merged) else set()
    current = SK.read_published(spark, table) if held and held <= days else None
    new = sorted(day for day, _, _ in (days - held if current is not None else days))
    if new or current is None:
        SK.publish(merge_latest(current, _seen_features(spark, data_dir, new)), table)
        SK.publish(spark.createDataFrame(sorted(days), "run_date string, responses long, ids string"), merged)
    return SK.read_published(spark, table).select(*LATEST_COLUMNS)


def _seen_features(spark: SparkSession, data_dir: str, days: list[str]) -> DataFrame:
    """Detected objects with an id and a last sighting, of the given landed days."""
    raw = LD.only_days(TB.read_entity_payloads(spark, data_dir), "map_features").where(F.col("run_date").isin(days))
    return EN.point_records(EN.classify(LD.landed_entities(raw)), C.ENTITY_KEEP).where(
        F.col("id").isNotNull() & F.col("last_seen_at").isNotNull())


LATEST_COLUMNS = ("id", "object_value", "object_type", "aligned_direction", "first_seen_at", "last_seen_at",
                  "lon", "lat", "run_date")


def merge_latest(current: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Merge new staged map-feature rows into the current one-row-per-id table.

    A row replaces the current one only when its ``last_seen_at`` is greater
    (ties: later run_date, then smaller cell_key), so merging the same day again
    changes nothing. Spark trims each id to its best row before the shuffle.
    """
    cols = list(LATEST_COLUMNS) + ["cell_key"]
    rows = new_rows.select(*cols)
    if current is not None:
        rows = rows.unionByName(current.select(*cols))
    w = Window.partitionBy("id").orderBy(F.col("last_seen_at").desc(), F.col("run_date").desc(),
                                         F.col("cell_key").asc())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(*cols)


def density_forecast(spark: SparkSession, data_dir: str, cap: int = 500, safety: float = 0.8,
                     quantile: float = 0.95) -> DataFrame:
    """Records each cell is expected to return, from its past ok and empty responses, and the
    largest step (4 decimals, in degrees) at which its parts stay under ``safety * cap``.

    One row per dataset, area and ``bbox`` asked for. A response at the cap says only that
    there are more records: such a cell is ``capped``, its expected number is a lower bound,
    and its step is halved at least.
    """
    past = C.classified_landed(spark, data_dir).where(F.col("state") != "failed")
    past = past.select("dataset", "area_id", F.regexp_extract("url", "bbox=([^&]*)", 1).alias("bbox"), "records")
    cells = past.where(F.col("bbox") != "").groupBy("dataset", "area_id", "bbox").agg(
        F.count("*").alias("responses"),
        F.percentile_approx("records", quantile, 10000).alias("expected_records"),
        (F.max("records") >= cap).alias("capped"))
    edges = F.split("bbox", ",")
    west, south, east, north = (F.get(edges, i).try_cast("double") for i in range(4))
    step = F.least(east - west, north - south)
    parts = F.greatest(F.lit(1.0), F.sqrt(F.col("expected_records") / (safety * cap)),
                       F.when(F.col("capped"), 2.0).otherwise(1.0))
    return cells.withColumn("recommended_step", F.floor(step / parts * 10000 + 1e-6) / 10000)


# ---------------------------------------------------------------- expected results as DuckDB SQL
# Each states the result of the query of the same name over views named after the tables.
# Grid sizes use integer arithmetic on bounds scaled by 1e8, so they are exact.

_GRID_SQL = """
WITH a AS (
  SELECT area_id, CAST(round(west * 100000000) AS BIGINT) w, CAST(round(south * 100000000) AS BIGINT) s,
         CAST(round(east * 100000000) AS BIGINT) e, CAST(round(north * 100000000) AS BIGINT) n,
         CAST(round(step * 100000000) AS BIGINT) st
  FROM areas WHERE step IS NOT NULL AND step > 0 AND east > west AND north > south),
c AS (SELECT *, {nx} AS nx, {ny} AS ny FROM a),
x AS (SELECT *, unnest(range(1, nx + 1)) AS ix FROM c),
xy AS (SELECT *, unnest(range(1, ny + 1)) AS iy FROM x)
SELECT area_id, ix, iy,
  CAST(CAST(w + (ix - 1) * st AS DECIMAL(18,0)) * 0.00000001 AS DECIMAL(12,8)) AS west,
  CAST(CAST(s + (iy - 1) * st AS DECIMAL(18,0)) * 0.00000001 AS DECIMAL(12,8)) AS south,
  CAST(CAST({east} AS DECIMAL(18,0)) * 0.00000001 AS DECIMAL(12,8)) AS east,
  CAST(CAST({north} AS DECIMAL(18,0)) * 0.00000001 AS DECIMAL(12,8)) AS north
FROM xy
"""

BBOX_GRID_SQL = _GRID_SQL.format(nx="(e - w + st - 1) // st", ny="(n - s + st - 1) // st",
                                 east="least(w + ix * st, e)", north="least(s + iy * st, n)")
BBOX_GRID_DROP_SQL = _GRID_SQL.format(nx="(e - w) // st", ny="(n - s) // st", east="w + ix * st", north="s + iy * st")

_TILE_COVER_SQL = """
WITH a AS (
  SELECT area_id, zoom AS z, pow(2, zoom) AS nt,
         CAST(west AS DOUBLE) w, CAST(east AS DOUBLE) e,
         least(greatest(CAST(north AS DOUBLE), -85.05112878), 85.05112878) n,
         least(greatest(CAST(south AS DOUBLE), -85.05112878), 85.05112878) s
  FROM areas WHERE zoom IS NOT NULL AND east >= west AND north >= south),
r AS (
  SELECT area_id, z, nt,
    least(greatest(CAST({f}(nt * (w + 180) / 360) AS BIGINT), 0), CAST(nt AS BIGINT) - 1) x0,
    least(greatest(CAST({f}(nt * (e + 180) / 360) AS BIGINT), 0), CAST(nt AS BIGINT) - 1) x1,
    least(greatest(CAST({f}(nt * (1 - asinh(tan(radians(n))) / pi()) / 2) AS BIGINT), 0), CAST(nt AS BIGINT) - 1) y0,
    least(greatest(CAST({f}(nt * (1 - asinh(tan(radians(s))) / pi()) / 2) AS BIGINT), 0), CAST(nt AS BIGINT) - 1) y1
  FROM a),
x AS (SELECT *, unnest(range(x0, x1 + 1)) AS tile_x FROM r)
SELECT area_id, z, tile_x, unnest(range(y0, y1 + 1)) AS tile_y FROM x
"""

TILE_COVER_SQL = _TILE_COVER_SQL.format(f="floor")
TILE_COVER_NEAREST_SQL = _TILE_COVER_SQL.format(f="round")

CLASSIFY_PAYLOADS_SQL = """
WITH p AS (SELECT DISTINCT fetch_id, status, body FROM entity_payloads),
t AS (SELECT fetch_id, status,
             CASE WHEN body IS NULL OR octet_length(body) = 0 THEN NULL ELSE try(decode(body)) END AS txt FROM p),
j AS (SELECT fetch_id, status, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS js FROM t),
k AS (SELECT fetch_id,
             status IS NULL OR status NOT BETWEEN 200 AND 299 OR js IS NULL
               OR coalesce(json_type(js, '$.data'), '') <> 'ARRAY' AS failed, js FROM j)
SELECT fetch_id,
  CASE WHEN failed THEN 'failed' WHEN json_array_length(js, '$.data') = 0 THEN 'empty' ELSE 'ok' END AS state,
  CASE WHEN failed THEN NULL ELSE CAST(json_array_length(js, '$.data') AS INTEGER) END AS records
FROM k
"""

_ISO_MS = """CASE json_type(rec, '$.{f}')
      WHEN 'VARCHAR' THEN epoch_us(try_cast(regexp_replace(json_extract_string(rec, '$.{f}'),
                                                           '([+-]\\d{{2}})(\\d{{2}})$', '\\1:\\2') AS TIMESTAMPTZ)) // 1000
      WHEN 'NULL' THEN NULL
      ELSE try_cast(json_extract(rec, '$.{f}')::VARCHAR AS BIGINT) END"""

def _records_sql(source: str, keep: str = "", prefix: str = "") -> str:
    """CTEs ``recs``: one row per record of the ok payloads selected by ``source``
    (which yields fetch_id, status, body and the ``keep`` columns)."""
    k = f"{keep}, " if keep else ""
    x = prefix
    return f"""
{x}p AS ({source}),
{x}t AS (SELECT *, CASE WHEN body IS NULL OR octet_length(body) = 0 THEN NULL ELSE try(decode(body)) END AS txt FROM {x}p),
{x}j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS js FROM {x}t),
{x}ok AS (SELECT * FROM {x}j
       WHERE status BETWEEN 200 AND 299 AND js IS NOT NULL AND json_type(js, '$.data') = 'ARRAY'
         AND json_array_length(js, '$.data') > 0),
{x}r AS (SELECT *, unnest(range(CAST(json_array_length(js, '$.data') AS BIGINT))) AS ordinal FROM {x}ok),
{x}e AS (SELECT *, json_extract(js, '$.data[' || ordinal || ']') AS rec FROM {x}r),
{x}g AS (SELECT *, json_extract_string(rec, '$.geometry.type') AS geom_type,
             coalesce(json_array_length(rec, '$.geometry.coordinates'), 0) AS ncoord FROM {x}e),
{x}recs AS (
SELECT {k}fetch_id, CAST(ordinal AS INTEGER) AS ordinal,
  CASE json_type(rec, '$.id') WHEN 'VARCHAR' THEN json_extract_string(rec, '$.id') WHEN 'NULL' THEN NULL
       ELSE json_extract(rec, '$.id')::VARCHAR END AS id,
  geom_type,
  CASE WHEN geom_type = 'Point' AND ncoord >= 2
       THEN try_cast(json_extract(rec, '$.geometry.coordinates[0]')::VARCHAR AS DOUBLE) END AS lon,
  CASE WHEN geom_type = 'Point' AND ncoord >= 2
       THEN try_cast(json_extract(rec, '$.geometry.coordinates[1]')::VARCHAR AS DOUBLE) END AS lat,
  {_ISO_MS.format(f="captured_at")} AS captured_at,
  try_cast(json_extract_string(rec, '$.exif_orientation') AS INTEGER) AS exif_orientation,
  json_extract_string(rec, '$.object_value') AS object_value,
  json_extract_string(rec, '$.object_type') AS object_type,
  try_cast(json_extract_string(rec, '$.aligned_direction') AS DOUBLE) AS aligned_direction,
  {_ISO_MS.format(f="first_seen_at")} AS first_seen_at,
  {_ISO_MS.format(f="last_seen_at")} AS last_seen_at
FROM {x}g)"""


READ_ENTITIES_SQL = ("WITH " + _records_sql("SELECT DISTINCT fetch_id, status, body FROM entity_payloads")
                     + "\nSELECT * FROM recs")

# The landed rows of entity_payloads: latest run per day, latest try per cell.
_LANDED_ENTITIES_CTE = """
dedup AS (SELECT DISTINCT * FROM entity_payloads),
runs AS (SELECT dataset, run_date, run_id, min(fetched_at) AS started FROM dedup GROUP BY ALL),
latest AS (SELECT dataset, run_date, arg_max(run_id, started) AS run_id FROM runs GROUP BY ALL),
ranked AS (SELECT d.*, row_number() OVER (PARTITION BY d.dataset, d.run_date, d.cell_key
                                          ORDER BY d.fetched_at DESC, d.fetch_id DESC) AS rn
           FROM dedup d JOIN latest USING (dataset, run_date, run_id)),
landed AS (SELECT * FROM ranked WHERE rn = 1)"""


def _points_ctes(dataset: str, run_date: str, prefix: str = "") -> str:
    """CTEs ending in ``<prefix>pts``: distinct (area_id, id) Point records of one landed
    day, the copy of the smallest (fetch_id, ordinal) kept. Needs ``landed``."""
    x = prefix
    src = (f"SELECT fetch_id, status, body, area_id, cell_key FROM landed "
           f"WHERE dataset = '{dataset}' AND run_date = '{run_date}'")
    return _records_sql(src, "area_id, cell_key", prefix) + f""",
{x}pt AS (SELECT *, row_number() OVER (PARTITION BY area_id, id ORDER BY fetch_id, ordinal) AS k FROM {x}recs
       WHERE geom_type = 'Point' AND lon IS NOT NULL AND lat IS NOT NULL AND id IS NOT NULL),
{x}pts AS (SELECT * FROM {x}pt WHERE k = 1)"""


def _day_points_sql(dataset: str, run_date: str) -> str:
    return "WITH " + _LANDED_ENTITIES_CTE + "," + _points_ctes(dataset, run_date)


ORIENTATION_COUNTS_SQL = _day_points_sql("images", DAY) + """
SELECT area_id, exif_orientation, count(*) AS images FROM pts GROUP BY area_id, exif_orientation"""

IMAGES_PER_CELL_SQL = ("WITH " + _LANDED_ENTITIES_CTE + "," + _records_sql(
    f"SELECT fetch_id, status, body, area_id, cell_key FROM landed WHERE dataset = 'images' AND run_date = '{DAY}'",
    "area_id, cell_key") + f""",
cls AS (SELECT area_id, cell_key FROM j
        WHERE status BETWEEN 200 AND 299 AND js IS NOT NULL AND json_type(js, '$.data') = 'ARRAY'),
per AS (SELECT cell_key, count(DISTINCT id) AS images, max(captured_at) AS latest FROM recs
        WHERE geom_type = 'Point' AND lon IS NOT NULL AND lat IS NOT NULL AND id IS NOT NULL GROUP BY cell_key)
SELECT c.area_id, c.cell_key, coalesce(per.images, 0) AS images, per.latest
FROM cls c LEFT JOIN per USING (cell_key)""")

DUPLICATE_IDS_SQL = ("WITH " + _LANDED_ENTITIES_CTE + "," + _records_sql(
    "SELECT fetch_id, status, body, dataset, run_date, cell_key FROM landed", "dataset, run_date, cell_key") + """
SELECT dataset, run_date, id, CAST(count(DISTINCT cell_key) AS INTEGER) AS cells FROM recs
WHERE id IS NOT NULL GROUP BY dataset, run_date, id HAVING count(DISTINCT cell_key) >= 2""")

CAPTURE_DAYS_SQL = ("WITH " + _LANDED_ENTITIES_CTE + "," + _records_sql(
    "SELECT fetch_id, status, body, area_id FROM landed WHERE dataset = 'images'", "area_id") + """,
pt AS (SELECT *, row_number() OVER (PARTITION BY area_id, id ORDER BY fetch_id, ordinal) AS k FROM recs
       WHERE geom_type = 'Point' AND lon IS NOT NULL AND lat IS NOT NULL AND id IS NOT NULL)
SELECT area_id, CAST(make_timestamp(captured_at * 1000) AS DATE) AS day, count(*) AS images
FROM pt WHERE k = 1 AND captured_at IS NOT NULL GROUP BY ALL""")

_L93_SQL = (f"(700000 + {crs.L93_C!r} * exp(-{crs.L93_N!r} * L) * sin({crs.L93_N!r} * (radians(lon) - radians(3.0))))",
            f"({crs.L93_YS!r} - {crs.L93_C!r} * exp(-{crs.L93_N!r} * L) * cos({crs.L93_N!r} * (radians(lon) - radians(3.0))))")

REPROJECT_POINTS_SQL = _day_points_sql("images", DAY) + f""",
iso AS (SELECT area_id, id, lon,
          0.5 * ln((1 + sin(radians(lat))) / (1 - sin(radians(lat))))
          - {crs.L93_E!r} * 0.5 * ln((1 + {crs.L93_E!r} * sin(radians(lat))) / (1 - {crs.L93_E!r} * sin(radians(lat))))
          AS L FROM pts)
SELECT area_id, id, CAST(floor({_L93_SQL[0]} * 100 + 0.5) AS BIGINT) AS x_cm,
       CAST(floor({_L93_SQL[1]} * 100 + 0.5) AS BIGINT) AS y_cm FROM iso"""

POINT_TILES_SQL = _day_points_sql("images", DAY) + """,
f AS (SELECT area_id, id, pow(2, 14) * (lon + 180) / 360 AS fx,
             pow(2, 14) * (1 - asinh(tan(radians(lat))) / pi()) / 2 AS fy FROM pts)
SELECT area_id, id, CAST(floor(fx) AS BIGINT) AS tile_x, CAST(floor(fy) AS BIGINT) AS tile_y,
       CAST(round(fx) AS BIGINT) AS near_x, CAST(round(fy) AS BIGINT) AS near_y FROM f"""

_CUTOFF_CTE = r"""
sv AS (SELECT area_id, tz, trim(since) AS s FROM areas),
sp AS (SELECT area_id, tz, regexp_matches(s, '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2}))?(Z|[+-]\d{2}:\d{2})?$') AS ok,
              regexp_extract(s, '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2}))?(Z|[+-]\d{2}:\d{2})?$',
                             ['y', 'mo', 'd', 'h', 'mi', 'se', 'off']) AS g FROM sv),
sl AS (SELECT area_id, tz, ok, g.off AS off,
              try(make_timestamp(CAST(g.y AS BIGINT), CAST(g.mo AS BIGINT), CAST(g.d AS BIGINT),
                                 CAST(coalesce(nullif(g.h, ''), '0') AS BIGINT),
                                 CAST(coalesce(nullif(g.mi, ''), '0') AS BIGINT),
                                 CAST(coalesce(nullif(g.se, ''), '0') AS DOUBLE))) AS local_ts FROM sp),
cutoffs AS (
  SELECT area_id, CASE WHEN NOT ok OR local_ts IS NULL THEN NULL
    WHEN off = 'Z' THEN epoch_us(local_ts) // 1000
    WHEN off <> '' THEN epoch_us(local_ts) // 1000
         - (CASE WHEN substr(off, 1, 1) = '-' THEN -1 ELSE 1 END)
           * (CAST(substr(off, 2, 2) AS BIGINT) * 60 + CAST(substr(off, 5, 2) AS BIGINT)) * 60000
    ELSE epoch_us(timezone(coalesce(tz, 'UTC'), local_ts)) // 1000 END AS cutoff_ms
  FROM sl)"""

SINCE_CUTOFF_SQL = "WITH " + _CUTOFF_CTE + "\nSELECT area_id, cutoff_ms FROM cutoffs"


def _load_sql(dataset: str, cols: str) -> str:
    src = (f"SELECT fetch_id, status, body, area_id FROM landed "
           f"WHERE dataset = '{dataset}' AND run_date = '{DAY}'")
    time_col = EN.ENTITY_TIME_COLUMN[dataset]
    return ("WITH " + _LANDED_ENTITIES_CTE + "," + _records_sql(src, "area_id") + "," + _CUTOFF_CTE + f""",
pt AS (SELECT r.*, c.cutoff_ms FROM recs r JOIN cutoffs c USING (area_id)
       WHERE geom_type = 'Point' AND lon IS NOT NULL AND lat IS NOT NULL AND {time_col} >= cutoff_ms),
iso AS (SELECT *, 0.5 * ln((1 + sin(radians(lat))) / (1 - sin(radians(lat))))
          - {crs.L93_E!r} * 0.5 * ln((1 + {crs.L93_E!r} * sin(radians(lat))) / (1 - {crs.L93_E!r} * sin(radians(lat))))
          AS L FROM pt)
SELECT {cols}, {_L93_SQL[0]} AS x, {_L93_SQL[1]} AS y FROM iso""")


LOAD_IMAGES_SQL = _load_sql("images", "area_id, id, captured_at, exif_orientation")
LOAD_MAP_FEATURES_SQL = _load_sql("map_features", "area_id, id, object_value, object_type, aligned_direction, "
                                                  "first_seen_at, last_seen_at")

SIGN_INVENTORY_SQL = _day_points_sql("map_features", DAY) + "," + _CUTOFF_CTE + """
SELECT p.area_id, p.object_value, count(*) AS signs FROM pts p JOIN cutoffs c USING (area_id)
WHERE p.object_type = 'traffic_sign' AND p.last_seen_at >= c.cutoff_ms GROUP BY p.area_id, p.object_value"""


def _landed_records_sql(where: str, keep: str) -> str:
    src = f"SELECT fetch_id, status, body, {keep} FROM landed WHERE {where}"
    return "WITH " + _LANDED_ENTITIES_CTE + "," + _records_sql(src, keep)


LIMIT_PER_CELL_SQL = _landed_records_sql(f"dataset = 'images' AND run_date = '{DAY}'", "cell_key") + """,
d AS (SELECT DISTINCT cell_key, id FROM recs WHERE id IS NOT NULL),
rk AS (SELECT cell_key, id, CAST(row_number() OVER (PARTITION BY cell_key ORDER BY id) AS INTEGER) AS rank FROM d)
SELECT * FROM rk WHERE rank <= 5"""

NEW_IMAGES_PER_RUN_SQL = _landed_records_sql("dataset = 'images'", "area_id, run_date") + """,
okd AS (SELECT DISTINCT area_id, run_date FROM j
        WHERE status BETWEEN 200 AND 299 AND js IS NOT NULL AND json_type(js, '$.data') = 'ARRAY'
          AND json_array_length(js, '$.data') > 0),
seen AS (SELECT DISTINCT area_id, run_date, id FROM recs
         WHERE geom_type = 'Point' AND lon IS NOT NULL AND lat IS NOT NULL AND id IS NOT NULL),
firsts AS (SELECT area_id, id, min(run_date) AS first_day FROM seen GROUP BY ALL),
per AS (SELECT s.area_id, s.run_date, count(*) AS seen, count(*) FILTER (WHERE s.run_date = f.first_day) AS new
        FROM seen s JOIN firsts f USING (area_id, id) GROUP BY ALL)
SELECT o.area_id, o.run_date, coalesce(per.seen, 0) AS seen, coalesce(per.new, 0) AS new
FROM okd o LEFT JOIN per USING (area_id, run_date)"""

ROLLING_CAPTURE_COUNTS_SQL = _landed_records_sql("dataset = 'images'", "area_id") + """,
pt AS (SELECT *, row_number() OVER (PARTITION BY area_id, id ORDER BY fetch_id, ordinal) AS k FROM recs
       WHERE geom_type = 'Point' AND lon IS NOT NULL AND lat IS NOT NULL AND id IS NOT NULL),
daily AS (SELECT area_id, CAST(make_timestamp(captured_at * 1000) AS DATE) AS day, count(*) AS daily
          FROM pt WHERE k = 1 AND captured_at IS NOT NULL GROUP BY ALL)
SELECT a.area_id, a.day, a.daily, CAST(sum(b.daily) AS BIGINT) AS trailing_7d
FROM daily a JOIN daily b ON a.area_id = b.area_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.area_id, a.day, a.daily"""

CAPPED_CELLS_SQL = _landed_records_sql("true", "dataset, run_date, area_id, cell_key") + """
SELECT dataset, run_date, area_id, cell_key, CAST(json_array_length(js, '$.data') AS INTEGER) AS records FROM ok
WHERE json_array_length(js, '$.data') >= 500"""

LATEST_PER_FEATURE_SQL = _landed_records_sql("dataset = 'map_features'", "run_date, cell_key") + """,
c AS (SELECT * FROM recs WHERE geom_type = 'Point' AND lon IS NOT NULL AND lat IS NOT NULL
                           AND id IS NOT NULL AND last_seen_at IS NOT NULL),
best AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_seen_at DESC, run_date DESC, cell_key) AS k
         FROM c)
SELECT id, object_value, object_type, aligned_direction, first_seen_at, last_seen_at, lon, lat, run_date
FROM best WHERE k = 1"""

FEATURE_CHANGES_SQL = _landed_records_sql(
    "dataset = 'map_features' AND run_date IN ('20240603', '20240617')", "run_date, area_id, cell_key") + """,
b AS (SELECT *, substr(cell_key, length(run_date) + length('map_features') + 3) AS bounds FROM j),
good AS (SELECT bounds FROM b
         WHERE status BETWEEN 200 AND 299 AND js IS NOT NULL AND json_type(js, '$.data') = 'ARRAY'
         GROUP BY bounds HAVING count(DISTINCT run_date) = 2),
rb AS (SELECT r.*, substr(r.cell_key, length(r.run_date) + length('map_features') + 3) AS bounds FROM recs r),
ls AS (SELECT run_date, area_id, id, max(last_seen_at) AS last_seen FROM rb
       WHERE geom_type = 'Point' AND lon IS NOT NULL AND lat IS NOT NULL AND id IS NOT NULL
         AND bounds IN (SELECT bounds FROM good) GROUP BY ALL),
d1 AS (SELECT * FROM ls WHERE run_date = '20240603'), d2 AS (SELECT * FROM ls WHERE run_date = '20240617'),
f AS (SELECT coalesce(d1.area_id, d2.area_id) AS area_id, coalesce(d1.id, d2.id) AS id,
             d1.id IS NOT NULL AS p1, d2.id IS NOT NULL AS p2, d1.last_seen AS last_seen_d1, d2.last_seen AS last_seen_d2
      FROM d1 FULL JOIN d2 ON d1.area_id = d2.area_id AND d1.id = d2.id)
SELECT area_id, id, CASE WHEN p1 AND NOT p2 THEN 'removed' WHEN p2 AND NOT p1 THEN 'added' ELSE 'updated' END AS change,
       last_seen_d1, last_seen_d2
FROM f WHERE NOT (p1 AND p2) OR last_seen_d1 IS DISTINCT FROM last_seen_d2"""

ENTITY_REQUESTS_SQL = "WITH cells AS (" + BBOX_GRID_SQL + f"""),
ds AS (SELECT * FROM (VALUES ('images', '{",".join(EN.ENTITY_FIELDS["images"])}', 'start_captured_at'),
                             ('map_features', '{",".join(EN.ENTITY_FIELDS["map_features"])}', 'start_last_seen_at'))
       AS t(dataset, fields, start_param)),
b AS (SELECT c.*, d.*, a.since,
             CAST(CAST(c.west AS DECIMAL(12,4)) AS VARCHAR) AS w4, CAST(CAST(c.south AS DECIMAL(12,4)) AS VARCHAR) AS s4,
             CAST(CAST(c.east AS DECIMAL(12,4)) AS VARCHAR) AS e4, CAST(CAST(c.north AS DECIMAL(12,4)) AS VARCHAR) AS n4
      FROM cells c JOIN areas a USING (area_id), ds d)
SELECT dataset, area_id, ix, iy, concat_ws(',', w4, s4, e4, n4) AS bbox,
       replace(concat_ws('_', '{DAY}', dataset, w4, s4, e4, n4), '.', '_') AS cell_key, fields,
       concat('{RQ.DEFAULT_ENTITY_HOST}/', dataset, '?fields=', fields, '&', start_param, '=', coalesce(since, ''),
              '&bbox=', concat_ws(',', w4, s4, e4, n4)) AS url
FROM b"""


def _l93_points_sql(name: str, source: str) -> str:
    return f"""{name} AS (SELECT *, {_L93_SQL[0]} AS x, {_L93_SQL[1]} AS y FROM (
  SELECT *, 0.5 * ln((1 + sin(radians(lat))) / (1 - sin(radians(lat))))
     - {crs.L93_E!r} * 0.5 * ln((1 + {crs.L93_E!r} * sin(radians(lat))) / (1 - {crs.L93_E!r} * sin(radians(lat)))) AS L
  FROM {source}))"""


def _two_day_sets_sql() -> str:
    return ("WITH " + _LANDED_ENTITIES_CTE + "," + _points_ctes("images", DAY, "i_") + ","
            + _points_ctes("map_features", DAY, "f_") + ",\n" + _l93_points_sql("ip", "i_pts") + ",\n"
            + _l93_points_sql("fp", "f_pts"))


NEAREST_SIGN_SQL = _two_day_sets_sql() + """,
c AS (SELECT i.area_id, i.id AS image_id, f.id AS sign_id, sqrt((i.x - f.x) ^ 2 + (i.y - f.y) ^ 2) AS d
      FROM ip i JOIN fp f ON i.area_id = f.area_id AND f.object_type = 'traffic_sign'),
best AS (SELECT area_id, image_id, arg_min(sign_id, (d, sign_id)) AS sign_id, min(d) AS distance_m FROM c
         WHERE d <= 50.0 GROUP BY ALL)
SELECT i.area_id, i.id AS image_id, best.sign_id, best.distance_m
FROM ip i LEFT JOIN best ON best.area_id = i.area_id AND best.image_id = i.id"""

IMAGES_NEAR_FEATURES_SQL = _two_day_sets_sql() + """,
c AS (SELECT f.area_id, f.id AS feature_id, count(DISTINCT i.id) AS images FROM fp f JOIN ip i
      ON i.area_id = f.area_id AND sqrt((i.x - f.x) ^ 2 + (i.y - f.y) ^ 2) <= 25.0 GROUP BY ALL)
SELECT f.area_id, f.id AS feature_id, f.object_type, coalesce(c.images, 0) AS images
FROM fp f LEFT JOIN c ON c.area_id = f.area_id AND c.feature_id = f.id"""

# Coordinates are compared exactly: the record's coordinate text as a decimal,
# scaled by 1e8 alongside the bounds (8 decimals), so cell edges are integer tests.
_ASSIGN_TEMPLATE = ("WITH " + _LANDED_ENTITIES_CTE + ","
                    + _points_ctes("images", DAY).replace(
                        "  geom_type,\n", "  geom_type,\n"
                        "  try_cast(json_extract(rec, '$.geometry.coordinates[0]')::VARCHAR AS DECIMAL(38,18)) AS lon_dec,\n"
                        "  try_cast(json_extract(rec, '$.geometry.coordinates[1]')::VARCHAR AS DECIMAL(38,18)) AS lat_dec,\n", 1)
                    + """,
a AS (SELECT area_id, CAST(round(west * 100000000) AS HUGEINT) w, CAST(round(south * 100000000) AS HUGEINT) s,
             CAST(round(east * 100000000) AS HUGEINT) e, CAST(round(north * 100000000) AS HUGEINT) n,
             CAST(round(step * 100000000) AS HUGEINT) st
      FROM areas WHERE step IS NOT NULL AND step > 0 AND east > west AND north > south),
q AS (SELECT p.area_id, p.id, p.captured_at, CAST(floor(p.lon_dec * 100000000) AS HUGEINT) AS xf,
             CAST(floor(p.lat_dec * 100000000) AS HUGEINT) AS yf,
             p.lon_dec * 100000000 AS xs, p.lat_dec * 100000000 AS ys, a.* EXCLUDE (area_id)
      FROM pts p JOIN a USING (area_id))
SELECT area_id, id, CAST(least((xf - w) // st + 1, (e - w + st - 1) // st) AS BIGINT) AS ix,
       CAST(least((yf - s) // st + 1, (n - s + st - 1) // st) AS BIGINT) AS iy<extra>
FROM q WHERE xs >= w AND xs <= e AND ys >= s AND ys <= n""")

ASSIGN_CELLS_SQL = _ASSIGN_TEMPLATE.replace("<extra>", "")

STALE_CELLS_SQL = f"""
WITH assigned AS ({_ASSIGN_TEMPLATE.replace("<extra>", ", captured_at")}),
cells AS ({BBOX_GRID_SQL}),
latest AS (SELECT area_id, ix, iy, max(captured_at) AS latest FROM assigned GROUP BY ALL)
SELECT c.area_id, c.ix, c.iy, l.latest FROM cells c LEFT JOIN latest l USING (area_id, ix, iy)
WHERE l.latest IS NULL OR l.latest < epoch_us(CAST(strptime('{DAY}', '%Y%m%d') AS TIMESTAMP)) // 1000 - CAST(365 AS BIGINT) * 86400000
"""
