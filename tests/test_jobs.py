"""End-to-end jobs and reports on the small and odd tables."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kerbside.plans import entity_queries as EQ
from kerbside.plans import jobs as J
from kerbside.plans import spatial_queries as SQ
from kerbside.sources import sinks as SK
from kerbside.plans import common as C


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_entity_load_matches_staging(spark, request, folder, root):
    d = request.getfixturevalue(folder)
    pub = J.load_images(spark, d, root)
    staged = J.stage_entity_features(spark, d, root + "-all").where(
        (F.col("dataset") == "images") & (F.col("run_date") == J.ENTITY_DAY))
    cut = EQ.since_cutoff(spark, d)
    want = staged.join(cut, "area_id").where(F.col("captured_at") >= F.col("cutoff_ms")).count()
    assert pub.count() == want
    assert pub.columns == ["area_id", "id", "captured_at", "exif_orientation", "x", "y"]


def test_publish_replaces_and_guard_raises(spark, odd, root):
    first = J.load_images(spark, odd, root).count()
    again = J.load_images(spark, odd, root).count()
    assert first == again
    failed = C.classified_landed(spark, odd, "images", J.ENTITY_DAY).where("state = 'failed'").count()
    if failed:
        with pytest.raises(J.PartialDayError):
            J.load_images(spark, odd, root + "-strict", allow_partial=False)


def test_unknown_mode_raises_before_reading(spark):
    for mode in ("", "Images", " point", "tiles"):
        with pytest.raises(ValueError):
            J.load_by_mode(spark, "/nonexistent", "/nonexistent", mode)


def test_tile_loads_share_staging(spark, small, root):
    img = J.load_tile_images(spark, small, root)
    seq = SK.read_published(spark, root + "/published/tile_sequences")
    assert img.columns[-2:] == ["x", "y"]
    assert seq.where(F.col("parts") < 1).count() == 0


def _brute_l93(spark, d, dataset):
    pts = C.with_lambert93(C.day_points(spark, d, dataset, J.ENTITY_DAY, ("lon", "lat", "object_type",
                                                                           "object_value")))
    return pts.select("area_id", "id", "x", "y", "object_type", "object_value").toPandas()


def test_nearest_sign_brute_force(spark, small):
    got = SQ.nearest_sign(spark, small).toPandas().set_index(["area_id", "image_id"]).sort_index()
    imgs = _brute_l93(spark, small, "images")
    signs = _brute_l93(spark, small, "map_features")
    signs = signs[signs.object_type == "traffic_sign"]
    rows = []
    for im in imgs.itertuples():
        s = signs[signs.area_id == im.area_id]
        d = ((s.x - im.x) ** 2 + (s.y - im.y) ** 2) ** 0.5
        c = pd.DataFrame({"id": s.id, "d": d})
        c = c[c.d <= 50.0].sort_values(["d", "id"])
        rows.append((im.area_id, im.id, None if c.empty else c.id.iloc[0]))
    want = pd.DataFrame(rows, columns=["area_id", "image_id", "sign_id"]).set_index(["area_id", "image_id"]).sort_index()
    assert list(got.sign_id.fillna("-")) == list(want.sign_id.fillna("-"))


def test_detection_groups_brute_force(spark, small):
    got = SQ.detection_groups(spark, small).toPandas()
    f = _brute_l93(spark, small, "map_features")
    parent = {(r.area_id, r.id): (r.area_id, r.id) for r in f.itertuples()}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k
    g = f[f.object_value.notna()]
    for a in g.itertuples():
        for b in g.itertuples():
            if (a.area_id == b.area_id and a.object_value == b.object_value
                    and ((a.x - b.x) ** 2 + (a.y - b.y) ** 2) ** 0.5 <= 10.0):
                ra, rb = find((a.area_id, a.id)), find((b.area_id, b.id))
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    want = {k: find(k)[1] for k in parent}
    assert {(r.area_id, r.id): r.group_id for r in got.itertuples()} == want


def _landed_tiles_python(spark, d, dataset=None, run_date=None):
    """Landed tile rows decoded on the driver with the plain decoder, for small test tables."""
    from kerbside.sources.mvt import TileError, decode_tile, json_error_message
    rows = C.landed_tile_payloads(spark, d, dataset, run_date).collect()
    out = []
    for r in rows:
        ok = r.status is not None and 200 <= r.status <= 299 and r.body is not None \
            and json_error_message(r.body) is None
        feats = []
        if ok:
            try:
                feats = list(decode_tile(r.body))
            except TileError:
                ok = False
        out.append((r, ok, feats))
    return out


def test_tile_points_match_plain_pipeline(spark, small, root):
    import math

    from kerbside.functions import crs
    got = {(r.tile_x, r.tile_y, int(r.feature_id)): (r.x, r.y)
           for r in J.load_tile_points(spark, small, root).collect()}
    cut = {r.area_id: r.cutoff_ms for r in EQ.since_cutoff(spark, small).collect()}
    R = 6378137.0
    want = {}
    for r, ok, feats in _landed_tiles_python(spark, small, "detections", J.TILE_DAY):
        if not ok or cut.get(r.area_id) is None:
            continue
        for name, _, _, extent, fid, gtype, parts, attrs in feats:
            seen = attrs.get("last_seen_at")
            if name != "point" or gtype != 1 or seen is None or int(float(seen)) <= cut[r.area_id]:
                continue
            kept = [(x, y) for p in parts for x, y in p if 0 <= x <= extent and 0 <= y <= extent]
            if not kept:
                continue
            px, py = kept[0]
            s = 2 * math.pi * R / 2 ** r.z
            mx, my = -math.pi * R + s * (r.x + px / extent), math.pi * R - s * (r.y + py / extent)
            lon, lat = math.degrees(mx / R), math.degrees(math.atan(math.sinh(my / R)))
            sp = math.sin(math.radians(lat))
            iso = math.atanh(sp) - crs.L93_E * math.atanh(crs.L93_E * sp)
            rr = crs.L93_C * math.exp(-crs.L93_N * iso)
            th = crs.L93_N * math.radians(lon - 3.0)
            want[(r.x, r.y, fid)] = (700000 + rr * math.sin(th), crs.L93_YS - rr * math.cos(th))
    assert want and got.keys() == want.keys()
    for k, (x, y) in want.items():
        assert abs(got[k][0] - x) < 1e-3 and abs(got[k][1] - y) < 1e-3


def _clip_line_python(line, e):
    """Straightforward Liang-Barsky clip of a polyline to [0, e]^2, for comparison."""
    pieces, cur = [], None
    for (ax, ay), (bx, by) in zip(line, line[1:]):
        dx, dy = bx - ax, by - ay
        t0, t1, out = 0.0, 1.0, False
        for p, q in ((-dx, ax), (dx, e - ax), (-dy, ay), (dy, e - ay)):
            if p == 0:
                out = out or q < 0
            elif p < 0:
                t0 = max(t0, q / p)
            else:
                t1 = min(t1, q / p)
        if out or not t0 < t1:
            cur = None
            continue
        c0 = (ax, ay) if t0 == 0 else (ax + t0 * dx, ay + t0 * dy)
        c1 = (bx, by) if t1 == 1 else (ax + t1 * dx, ay + t1 * dy)
        if cur is None:
            cur = [c0]
            pieces.append(cur)
        cur.append(c1)
        if t1 != 1:
            cur = None
    return [p for p in pieces if len(set(p)) >= 2]


def test_tile_sequences_match_plain_pipeline(spark, small, root):
    import math

    from kerbside.functions import crs
    got = {(r.tile_x, r.tile_y, int(r.feature_id)): (r.parts, r.points, r.length_m)
           for r in J.load_tile_sequences(spark, small, root).collect()}
    cut = {r.area_id: r.cutoff_ms for r in EQ.since_cutoff(spark, small).collect()}
    R = 6378137.0

    def l93(r, extent, px, py):
        s = 2 * math.pi * R / 2 ** r.z
        mx, my = -math.pi * R + s * (r.x + px / extent), math.pi * R - s * (r.y + py / extent)
        lon, lat = math.degrees(mx / R), math.degrees(math.atan(math.sinh(my / R)))
        sp = math.sin(math.radians(lat))
        rr = crs.L93_C * math.exp(-crs.L93_N * (math.atanh(sp) - crs.L93_E * math.atanh(crs.L93_E * sp)))
        th = crs.L93_N * math.radians(lon - 3.0)
        return 700000 + rr * math.sin(th), crs.L93_YS - rr * math.cos(th)

    want = {}
    for r, ok, feats in _landed_tiles_python(spark, small, "coverage", J.TILE_DAY):
        if not ok or cut.get(r.area_id) is None:
            continue
        for name, _, _, extent, fid, gtype, parts, attrs in feats:
            t = attrs.get("captured_at")
            if name != "sequence" or gtype != 2 or t is None or int(float(t)) <= cut[r.area_id]:
                continue
            pieces = [q for p in parts for q in _clip_line_python([(float(x), float(y)) for x, y in p], extent)]
            if not pieces:
                continue
            length = 0.0
            for q in pieces:
                pts = [l93(r, extent, x, y) for x, y in q]
                length += sum(math.dist(a, b) for a, b in zip(pts, pts[1:]))
            want[(r.x, r.y, fid)] = (len(pieces), sum(len(q) for q in pieces), length)
    assert want and got.keys() == want.keys()
    for k, (parts, points, length) in want.items():
        assert got[k][:2] == (parts, points)
        assert got[k][2] == pytest.approx(length, rel=1e-9, abs=1e-6)


def test_forecast_halves_the_step_of_capped_cells(spark, small):
    cells = EQ.density_forecast(spark, small, cap=5).collect()
    past = {}
    for r in C.classified_landed(spark, small).where("state != 'failed'").select("dataset", "area_id", "url", "records").collect():
        past.setdefault((r.dataset, r.area_id, r.url.split("bbox=")[1].split("&")[0]), []).append(r.records)
    assert {(c.dataset, c.area_id, c.bbox): c.responses for c in cells} == {k: len(v) for k, v in past.items()}
    assert any(c.capped for c in cells) and not all(c.capped for c in cells)
    for c in cells:
        west, south, east, north = map(float, c.bbox.split(","))
        step = min(east - west, north - south)
        assert c.capped == (max(past[c.dataset, c.area_id, c.bbox]) >= 5)
        assert c.recommended_step <= (step / 2 if c.capped else step) + 1e-9


def test_dense_tile_is_spread_over_files(spark, tmp_path):
    from kerbside.plans import layout_queries as LQ
    points = spark.range(4000).select(F.col("id").cast("string").alias("id"), (2.0 + F.col("id") * 1e-7).alias("lon"),
                                      F.lit(48.8).alias("lat"))
    LQ.write_clustered(LQ.zorder(points), str(tmp_path / "points"), files=4)
    assert len(list((tmp_path / "points").glob("*.parquet"))) == 4
