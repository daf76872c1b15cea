"""Outputs laid out for other readers: GeoJSON documents and a spatially clustered store."""

from __future__ import annotations

import math
import operator
from collections import deque
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import tilemath as TM
from kerbside.plans import common as C
from kerbside.plans import jobs as J
from kerbside.session import under
from kerbside.sources import entities as EN


def feature_collections(classified: DataFrame) -> DataFrame:
    """One RFC 7946 FeatureCollection per ok payload.

    The body is parsed as VARIANT, so ids and geometries keep their JSON form
    exactly; every record member other than ``id`` and ``geometry`` goes under
    ``properties``. Records with a null or missing geometry are left out;
    record order is kept. Columns: dataset, run_date, cell_key, features, document.
    """
    data = F.try_variant_get(F.parse_json(EN.body_text(F.col("body"))), "$.data", "array<variant>")
    recs = F.transform(data, lambda r: F.try_variant_get(r, "$", "map<string,variant>"))
    with_geom = F.filter(recs, lambda m: m.isNotNull() & F.coalesce(
        ~F.is_variant_null(m["geometry"]), F.lit(False)))
    feats = F.transform(with_geom, lambda m: F.struct(
        F.lit("Feature").alias("type"), m["id"].alias("id"), m["geometry"].alias("geometry"),
        F.map_filter(m, lambda k, v: ~k.isin("id", "geometry")).alias("properties")))
    doc = F.to_json(F.struct(F.lit("FeatureCollection").alias("type"), F.col("found").alias("features")))
    return (EN.ok_payloads(classified).select("dataset", "run_date", "cell_key", feats.alias("found"))
            .select("dataset", "run_date", "cell_key", F.size("found").cast("int").alias("features"), doc.alias("document")))


# For a write of many small files: without checksum files where the file system is a disk.
PLAIN_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_feature_collections(docs: DataFrame, root: str) -> None:
    """One text file per cell and day: ``root/dataset=../run_date=../cell_key=../part-*.txt``.

    On a local or mounted disk they get no checksum files beside them, which take as long to create as the documents.
    """
    (docs.repartition("dataset", "run_date", "cell_key").select("dataset", "run_date", "cell_key", "document")
     .write.mode("overwrite").options(**PLAIN_FILES).partitionBy("dataset", "run_date", "cell_key").text(root))


def to_feature_collections(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """GeoJSON documents of every ok landed cell payload, also written as text files.

    The documents are made once and kept in the checkpoint folder; the files and the result are both read from there.
    """
    docs = feature_collections(C.classified_landed(spark, data_dir)).checkpoint()
    write_feature_collections(docs, under(J.job_root(spark, root, data_dir), "geojson"))
    return docs


def zorder(df: DataFrame, zoom: int = 14) -> DataFrame:
    """Add the point's zoom-14 ``tile_x, tile_y`` and their Morton key ``zkey``."""
    z = F.lit(zoom)
    tx = TM.tile_index(TM.frac_tile_x(F.col("lon"), z), z, "floor", clamp=False)
    ty = TM.tile_index(TM.frac_tile_y(F.col("lat"), z, clamp=False), z, "floor", clamp=False)
    return (df.withColumn("tile_x", tx).withColumn("tile_y", ty)
            .withColumn("zkey", TM.interleave_bits(F.col("tile_x"), F.col("tile_y"), bits=zoom + 1)))


def write_clustered(df: DataFrame, target: str, files: int | None = None) -> None:
    """Range-partition by ``zkey`` and sort within files, so each file holds a narrow
    key range and Parquet keeps min/max lon and lat per row group for pruning. A dense
    tile is split by position over several files."""
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, "zkey", "lon", "lat").sortWithinPartitions("zkey", "lon", "lat").write.mode("overwrite").parquet(target)


def cluster_spatially(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Staged image points of every landed day, laid out by zoom-14 Z-order key."""
    root = J.job_root(spark, root, data_dir)
    staged = J.stage_entity_features(spark, data_dir, root).where(F.col("dataset") == "images")
    rows = zorder(staged.select("run_date", "cell_key", "id", "lon", "lat"))
    target = under(root, "clustered", "images")
    write_clustered(rows, target)
    return spark.read.parquet(target).select("run_date", "cell_key", "id", "lon", "lat", "tile_x", "tile_y", "zkey")


def key_ranges(west: float, south: float, east: float, north: float, most: int = 32, zoom: int = 14) -> list[tuple[int, int]]:
    """At most about ``most`` ranges of Z-order keys that hold every tile of a rectangle, and few others.

    A quarter of the map is one range of keys. Quarters that the rectangle cuts are halved
    both ways, largest first, until there are enough of them.
    """
    x0, x1 = (math.floor((lon + 180) / 360 * 2 ** zoom + near) for lon, near in ((west, -1e-6), (east, 1e-6)))
    y0, y1 = (math.floor((1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2 * 2 ** zoom + near) for lat, near in ((north, -1e-6), (south, 1e-6)))
    found, cut = [], deque([(zoom, 0, 0, 0)])
    while cut:
        bits, x, y, key = cut.popleft()
        last_x, last_y = x + (1 << bits) - 1, y + (1 << bits) - 1
        if x > x1 or last_x < x0 or y > y1 or last_y < y0:
            continue
        if x0 <= x and last_x <= x1 and y0 <= y and last_y <= y1 or len(found) + len(cut) >= most:
            found.append((key, key + (1 << 2 * bits) - 1))
        else:
            half = bits - 1
            cut += [(half, x + (i << half), y + (j << half), key + ((i + 2 * j) << 2 * half)) for j in (0, 1) for i in (0, 1)]
    joined = []
    for low, high in sorted(found):
        if joined and joined[-1][1] + 1 == low:
            joined[-1] = (joined[-1][0], high)
        else:
            joined.append((low, high))
    return joined


def in_rectangle(clustered: DataFrame, west: float, south: float, east: float, north: float) -> DataFrame:
    """The points of a clustered layout inside a rectangle, bounds included.

    Its key ranges reach the scan, which skips all files and row groups outside them.
    """
    ranges = [F.col("zkey").between(low, high) for low, high in key_ranges(west, south, east, north)]
    near = reduce(operator.or_, ranges, F.lit(False))
    return clustered.where(near & F.col("lon").between(west, east) & F.col("lat").between(south, north))
