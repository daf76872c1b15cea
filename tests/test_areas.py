"""Rectangles: covers of mixed cells, extracts for teams, adaptive cells and lookups by key range."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from kerbside.operators.cover import in_rectangles, mixed_cover
from kerbside.plans import area_jobs as AJ
from kerbside.plans import common as C
from kerbside.plans import entity_queries as EQ
from kerbside.plans import layout_queries as LQ
from kerbside.sources import tables as TB

BOUNDS = "west decimal(12,8), south decimal(12,8), east decimal(12,8), north decimal(12,8)"


def _degrees(value):
    return Decimal(value).scaleb(-4)


def test_covers_find_the_same_pairs_as_all_comparisons(spark):
    rng = random.Random(4)
    areas = []
    for i in range(150):
        x, y = rng.randint(-30000, 30000), rng.randint(-20000, 20000)
        areas.append((i, _degrees(x), _degrees(y), _degrees(x + rng.choice([0, 7, 900, 10000, 40000])), _degrees(y + rng.choice([-5, 39, 1250, 30000]))))
    points = [(i, _degrees(rng.randint(-40000, 40000)), _degrees(rng.randint(-30000, 30000))) for i in range(600)]
    points += [(1000 + i, a[1 + i % 2 * 2], a[2 + i % 3 // 2 * 2]) for i, a in enumerate(areas)]  # corners
    points += [(5000, None, Decimal(1)), (5001, Decimal(10) ** 15, Decimal(1))]
    rectangles = spark.createDataFrame(areas, f"area_id long, {BOUNDS}")
    found = in_rectangles(spark.createDataFrame(points, "id long, lon_dec decimal(38,18), lat_dec decimal(38,18)"), rectangles)
    expected = sorted((p, a) for p, x, y in points for a, w, s, e, n in areas
                      if x is not None and w < e and s < n and w <= x <= e and s <= y <= n)
    assert sorted((r["id"], r["area_id"]) for r in found.select("id", "area_id").collect()) == expected
    cover = mixed_cover(rectangles.where("area_id < 50"))
    assert cover.where("inner").count() > 0 and cover.groupBy("area_id").count().agg(F.max("count")).first()[0] < 800


def test_points_in_area_equal_all_comparisons(spark, small):
    points = C.day_points(spark, small, "images", EQ.DAY).groupBy("id").agg(F.min(F.struct("lon_dec", "lat_dec")).alias("p")).collect()
    areas = TB.read_areas(spark, small).where("west < east and south < north").collect()
    expected = sorted((a.area_id, r.id) for r in points for a in areas if a.west <= r.p.lon_dec <= a.east and a.south <= r.p.lat_dec <= a.north)
    assert sorted(map(tuple, EQ.points_in_area(spark, small).collect())) == expected and expected


def test_each_team_gets_a_feature_once(spark, odd, root):
    found = AJ.deliver_team_extracts(spark, odd, root)
    first = {}
    for r in C.landed_points(spark, odd, None, "20240617").where("id is not null").collect():
        key = (r.dataset, r.id)
        first[key] = min(first.get(key, r), r, key=lambda r: (r.cell_key, r.ordinal))
    asked = TB.read_area_requests(spark, odd).where("west < east and south < north").collect()
    expected = {(a.team.strip(" "), *key, r.captured_at if key[0] == "images" else r.last_seen_at) for key, r in first.items() for a in asked
                if a.west <= r.lon_dec <= a.east and a.south <= r.lat_dec <= a.north}
    rows = [tuple(r)[:4] for r in found.collect()]
    assert set(rows) == expected and len(rows) == len(expected) > 0
    assert AJ.deliver_team_extracts(spark, odd, root).count() == len(rows)


def _expected_cells(points, bounds, cap, side):
    west, south, east, north = bounds
    known = len({i for i, x, y in points if west <= x <= east and south <= y <= north})
    if known < cap or east - west < side or north - south < side:
        return [(*bounds, known)]
    def middle(a, b):
        return ((a + b) / 2).quantize(Decimal("1e-8"), "ROUND_HALF_UP")
    x, y = middle(west, east), middle(south, north)
    return [c for w, e in ((west, x), (x, east)) for s, n in ((south, y), (y, north)) for c in _expected_cells(points, (w, s, e, n), cap, side)]


def test_crowded_cells_are_cut_until_they_stay_under_the_cap(spark, small):
    cap, side = 12, Decimal("0.001")
    points = {}
    for r in C.landed_points(spark, small).where("id is not null").collect():
        points.setdefault((r.dataset, r.area_id), []).append((r.id, r.lon_dec, r.lat_dec))
    used = {r.area_id for r in EQ.bbox_grid(spark, small).select("area_id").distinct().collect()}
    expected = sorted((d, a.area_id, *c) for a in TB.read_areas(spark, small).collect() if a.area_id in used for d in TB.ENTITY_DATASETS
                      for c in _expected_cells(points.get((d, a.area_id), []), (a.west, a.south, a.east, a.north), cap, side))
    found = sorted(map(tuple, AJ.plan_adaptive_grid(spark, small, cap, float(side)).collect()))
    assert found == expected and len(found) > 2 * len(used)


def test_lookups_by_rectangle_read_key_ranges(spark, tmp_path):
    rng = random.Random(8)
    rows = LQ.zorder(spark.createDataFrame([(i, rng.uniform(1, 6), rng.uniform(42, 50)) for i in range(3000)], "id long, lon double, lat double"))
    LQ.write_clustered(rows, str(tmp_path / "clustered"), 8)
    clustered = spark.read.parquet(str(tmp_path / "clustered"))
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    for west, south, east, north in [(2.0, 45.0, 3.0, 46.5), (1.5, 42.0, 1.6, 49.9), (3.0, 44.0, 3.0001, 44.0001), (9.0, 1.0, 9.1, 1.1)]:
        found = LQ.in_rectangle(clustered, west, south, east, north)
        inside = F.col("lon").between(west, east) & F.col("lat").between(south, north)
        assert sorted(found.collect()) == sorted(clustered.where(inside).collect())
        assert "GreaterThanOrEqual(zkey," in found._jdf.queryExecution().executedPlan().toString()
        assert len(LQ.key_ranges(west, south, east, north)) <= 40
    spark.conf.unset("spark.sql.maxMetadataStringLength")
