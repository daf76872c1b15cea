"""Column expressions: time parsing, projections, tile and grid maths, clipping."""

import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kerbside.functions import crs, geometry as GEO, tilemath as TM
from kerbside.functions.text import redact
from kerbside.functions.timeparse import since_to_millis, wire_time_to_millis
from kerbside.operators import grid as GR


def test_since_forms(spark):
    rows = [("2024-01-15", None, 1705276800000), ("2024-01-15T00:00:00", "UTC", 1705276800000),
            ("  2024-01-15 ", "Europe/Paris", 1705273200000), ("2024-01-15 01:00:00", "Europe/Paris", 1705276800000),
            ("2024-01-15T00:00:00Z", "Europe/Paris", 1705276800000),
            ("2024-01-15T01:00:00+01:00", None, 1705276800000), ("15/01/2024", None, None),
            ("2024-02-30", None, None), ("2024-01-15T00:00", None, None)]
    df = spark.createDataFrame(rows, "s string, tz string, want bigint")
    got = df.select(since_to_millis(F.col("s"), F.col("tz")).alias("g"), "want").collect()
    assert [r.g for r in got] == [r.want for r in got]


def test_wire_times(spark):
    rows = [("1705276800001", 1705276800001), ("2024-01-15T10:00:00+0000", 1705312800000),
            ("2024-01-15T10:00:00.123Z", 1705312800123), ("2024-01-15T11:00:00+01:00", 1705312800000),
            ("2024-01-15T10:00:00.5Z", 1705312800500), (None, None), ("soon", None)]
    df = spark.createDataFrame(rows, "s string, want bigint")
    got = df.select(wire_time_to_millis(F.col("s")).alias("g"), "want").collect()
    assert [r.g for r in got] == [r.want for r in got]


CONTROL = [  # lon, lat, EPSG:3857 x, y, EPSG:2154 x, y (regression values from the projection formulas)
    (3.0, 46.5, 333958.472, 5860839.830, 700000.000, 6600000.000),
    (2.3522, 48.8566, 261845.706, 6250564.350, 652469.023, 6862035.259),
    (4.135, 43.675, 460306.094, 5415284.665, 791549.991, 6286876.093),
    (-4.4861, 48.3904, -499390.368, 6172050.987, 146632.979, 6836262.327),
    (9.45, 42.7, 1051969.188, 5266419.697, 1228546.045, 6199420.644),
]


def test_projection_control_points(spark):
    df = spark.createDataFrame([c[:2] for c in CONTROL], "lon double, lat double")
    mx, my = crs.lonlat_to_mercator(F.col("lon"), F.col("lat"))
    lx, ly = crs.lonlat_to_lambert93(F.col("lon"), F.col("lat"))
    bx, by = crs.mercator_to_lambert93(mx, my)
    got = df.select(mx.alias("mx"), my.alias("my"), lx.alias("lx"), ly.alias("ly"), bx.alias("bx"),
                    by.alias("by")).collect()
    for r, c in zip(got, CONTROL):
        assert r.mx == pytest.approx(c[2], abs=1e-3) and r.my == pytest.approx(c[3], abs=1e-3)
        assert r.lx == pytest.approx(c[4], abs=1e-3) and r.ly == pytest.approx(c[5], abs=1e-3)
        assert r.bx == pytest.approx(c[4], abs=1e-3) and r.by == pytest.approx(c[5], abs=1e-3)


def test_tile_georeference(spark):
    df = spark.createDataFrame([(0.0, 0.0), (2048.0, 2048.0), (4096.0, 2048.0)], "px double, py double")
    mx, my = crs.tile_to_mercator(F.lit(14), F.lit(8380), F.lit(5978), F.col("px"), F.col("py"), F.lit(4096))
    lx, ly = crs.mercator_to_lambert93(mx, my)
    got = df.select(mx.alias("mx"), my.alias("my"), lx.alias("x"), ly.alias("y")).collect()
    want = [(459845.162, 5415410.580, 791214.726, 6286962.210), (461068.155, 5414187.587, 792113.588, 6286091.924),
            (462291.147, 5414187.587, 792999.801, 6286104.802)]
    for r, w in zip(got, want):
        assert (r.mx, r.my, r.x, r.y) == pytest.approx(w, abs=1e-3)


def _areas(spark, rows):
    return spark.createDataFrame(
        [(a, None, Decimal(w), Decimal(s), Decimal(e), Decimal(n), None if st is None else Decimal(st), z, "2024-01-15",
          None) for a, w, s, e, n, st, z in rows],
        "area_id string, label string, west decimal(12,8), south decimal(12,8), east decimal(12,8), "
        "north decimal(12,8), step decimal(12,8), zoom int, since string, tz string")


GRIDS = [  # area, west, south, east, north, step, cells with edge=drop, cells with edge=clip
    ("A", "4.00", "43.60", "4.25", "43.75", "0.04", 18, 28),
    ("fit", "4.00", "43.60", "4.10", "43.70", "0.01", 100, 100),
    ("narrow", "4.00", "43.60", "4.03", "43.75", "0.04", 0, 4),
    ("meridian", "-0.10", "45.00", "0.10", "45.10", "0.10", 2, 2),
    ("reversed", "4.25", "43.60", "4.00", "43.75", "0.04", 0, 0),
]


def test_grids(spark):
    areas = _areas(spark, [(g[0], *g[1:6], None) for g in GRIDS])
    for edge, idx in (("drop", 6), ("clip", 7)):
        counts = {r.area_id: r["count"] for r in GR.bbox_grid(areas, edge).groupBy("area_id").count().collect()}
        assert {g[0]: counts.get(g[0], 0) for g in GRIDS} == {g[0]: g[idx] for g in GRIDS}
    cells = GR.bbox_grid(areas.where("area_id = 'A'"), "clip")
    last = cells.where("ix = 7 and iy = 4").first()
    assert (last.west, last.east, last.south, last.north) == (Decimal("4.24"), Decimal("4.25"), Decimal("43.72"),
                                                              Decimal("43.75"))


def test_assign_cells_edges(spark):
    areas = _areas(spark, [("A", "4.00", "43.60", "4.25", "43.75", "0.04", None)])
    pts = spark.createDataFrame([("A", "p", Decimal("4.04"), Decimal("43.64")),
                                 ("A", "q", Decimal("4.25"), Decimal("43.75")),
                                 ("A", "out", Decimal("4.26"), Decimal("43.70"))],
                                "area_id string, id string, lon_dec decimal(38,18), lat_dec decimal(38,18)")
    got = {r.id: (r.ix, r.iy) for r in GR.assign_cells(pts, areas).collect()}
    assert got == {"p": (2, 2), "q": (7, 4)}


COVERS = [  # area, zoom, floor x/y ranges, nearest x/y ranges
    ("A", 12, (2093, 2096, 1493, 1495), (2094, 2096, 1493, 1496)),
    ("A", 14, (8374, 8385, 5973, 5982), (8374, 8385, 5973, 5983)),
    ("B", 14, (8374, 8385, 5973, 5982), (8375, 8385, 5974, 5983)),
]


def test_tile_covers(spark):
    bounds = {"A": ("4.00", "43.60", "4.25", "43.75"), "B": ("4.015", "43.60", "4.25", "43.74")}
    for name, z, floor_r, near_r in COVERS:
        areas = _areas(spark, [(name, *bounds[name], None, z)])
        for rounding, want in (("floor", floor_r), ("nearest", near_r)):
            r = GR.tile_range(areas, rounding).first()
            assert (r.x0, r.x1, r.y0, r.y1) == want
            n = GR.tile_cover(areas, rounding).count()
            assert n == (want[1] - want[0] + 1) * (want[3] - want[2] + 1)


def test_clip_lines_and_points(spark):
    rows = [([[(0, 0), (2048, 2048), (4160, 2048)]], 2, [[(0, 0), (2048, 2048), (4096, 2048)]]),
            ([[(-10, 10), (10, 10), (10, 5000), (20, 5000), (20, 20), (30, 20)]], 2,
             [[(0, 10), (10, 10), (10, 4096)], [(20, 4096), (20, 20), (30, 20)]]),
            ([[(5000, 5000), (6000, 6000)]], 2, []),
            ([[(4096, 100), (4200, 100), (4096, 200)]], 2, []),
            ([[(5, 5)], [(5000, 1)], [(4096, 0)]], 1, [[(5, 5)], [(4096, 0)]])]
    df = spark.createDataFrame(
        [([[{"x": x, "y": y} for x, y in p] for p in parts], g) for parts, g, _ in rows],
        "parts array<array<struct<x:bigint,y:bigint>>>, g int")
    out = df.select(GEO.clip_to_tile(GEO.as_double_parts(F.col("parts")), F.col("g"), F.lit(4096)).alias("c"))
    got = [[[(v.x, v.y) for v in p] for p in r.c] for r in out.collect()]
    assert got == [w for _, _, w in rows]


def test_line_length_and_zorder(spark):
    df = spark.createDataFrame([([[{"x": 0.0, "y": 0.0}, {"x": 3.0, "y": 4.0}], [{"x": 0.0, "y": 0.0}]],)],
                               "p array<array<struct<x:double,y:double>>>")
    assert df.select(GEO.line_length(F.col("p"))).first()[0] == 5.0
    z = spark.range(1).select(TM.interleave_bits(F.lit(3).cast("bigint"), F.lit(5).cast("bigint"), 4)).first()[0]
    assert z == 0b100111


def test_redact(spark):
    # Made-up credentials for the test.
    df = spark.createDataFrame([("https://h/x?access_token=TKN|abc&bbox=1",), ("curl: x?access_token=zz returned",),
                                (None,)], "t string")
    got = [r[0] for r in df.select(redact(F.col("t"))).collect()]
    assert got == ["https://h/x?access_token=***&bbox=1", "curl: x?access_token=*** returned", None]


def test_long_lines_are_clipped_in_linear_time(spark):
    """Comparing every vertex with all others would take minutes here."""
    line = "transform(sequence(1, 200000), i -> struct(CAST(i % 4000 AS DOUBLE) AS x, CAST(i DIV 4000 AS DOUBLE) AS y))"
    began = time.monotonic()
    row = spark.range(1).selectExpr(f"array({line}) AS parts").select(F.size(F.get(GEO.clip_lines(F.col("parts"), F.lit(4096)), 0)).alias("n")).first()
    assert row.n == 200_000 and time.monotonic() - began < 30


def test_clipped_lines_need_two_different_vertices(spark):
    def clipped(*xs):
        line = "array(" + ",".join(f"struct({x}D AS x, 5D AS y)" for x in xs) + ")"
        return spark.range(1).selectExpr(f"array({line}) AS parts").select(F.size(GEO.clip_lines(F.col("parts"), F.lit(4096))).alias("n")).first().n
    assert [clipped(1, 1), clipped(1, 1, 2), clipped(1, 2, 1), clipped(1)] == [0, 1, 1, 0]
