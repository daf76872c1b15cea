"""Reports compared with the same figures worked out in plain Python from decoded tiles and records."""

import json
import math
import pathlib
from collections import Counter, defaultdict

import pytest

from kerbside.functions import crs
from kerbside.plans import common as C
from kerbside.plans import entity_queries as EQ
from kerbside.plans import jobs as J
from kerbside.plans import layout_queries as LQ
from kerbside.sources.tiles import TILE_LAYERS
from test_jobs import _landed_tiles_python

RADIUS = 6378137.0


@pytest.fixture(scope="module")
def tiles(spark, small):
    return _landed_tiles_python(spark, small)


@pytest.fixture(scope="module")
def features(tiles):
    """Tile row, layer, layer's place, feature's place, extent, id, geometry type, parts and attributes."""
    return [(r, *f) for r, ok, found in tiles if ok for f in found]


@pytest.fixture(scope="module")
def records(spark, small):
    """Point records of all landed entity responses, one row for each copy."""
    return C.landed_points(spark, small).where("id IS NOT NULL").collect()


def _mercator(tile, extent, x, y):
    size = 2 * math.pi * RADIUS / 2 ** tile.z
    return -math.pi * RADIUS + size * (tile.x + x / extent), math.pi * RADIUS - size * (tile.y + y / extent)


def _lambert(mx, my):
    sine = math.tanh(my / RADIUS)
    r = crs.L93_C * math.exp(-crs.L93_N * (math.atanh(sine) - crs.L93_E * math.atanh(crs.L93_E * sine)))
    turn = crs.L93_N * (mx / RADIUS - math.radians(3.0))
    return 700000 + r * math.sin(turn), crs.L93_YS - r * math.cos(turn)


def _inside(extent, parts):
    return [(x, y) for part in parts for x, y in part if 0 <= x <= extent and 0 <= y <= extent]


def _whole(value):
    return None if value is None else int(float(value))


def test_estimates_stay_near_exact_figures(spark, small, records):
    ids, captured, kinds = defaultdict(set), defaultdict(dict), defaultdict(dict)
    for r in records:
        if r.dataset == "images":
            ids[r.area_id].add(r.id)
            if r.captured_at is not None:
                captured[r.area_id].setdefault(r.id, set()).add(r.captured_at)
        elif r.object_value is not None:
            place = (r.fetch_id, r.ordinal, r.object_value)
            kinds[r.object_type][r.id] = min(kinds[r.object_type].get(r.id, place), place)
    distinct = {r.area_id: r.images_est for r in EQ.approx_distinct_images(spark, small).collect()}
    assert distinct.keys() == ids.keys() and all(abs(distinct[a] - len(ids[a])) <= max(1, 0.03 * len(ids[a])) for a in ids)
    times = {r.area_id: r for r in EQ.approx_capture_quantiles(spark, small).collect()}
    assert times.keys() == captured.keys()
    for area, found in captured.items():
        row, low, high = times[area], sorted(map(min, found.values())), sorted(map(max, found.values()))
        assert row.n == len(found)
        for share, value in ((0.5, row.p50), (0.9, row.p90)):
            at = math.ceil(share * len(found)) - 1
            assert low[at] <= value <= high[at]
    want = {(kind, value): n for kind, found in kinds.items() for value, n in Counter(v for _, _, v in found.values()).items()
            if n >= 0.02 * len(found)}
    assert {(r.object_type, r.object_value): r.count_est for r in EQ.approx_top_values(spark, small).collect()} == want and want


def test_tile_requests_name_path_key_and_layers(spark, small):
    want = {(d, r.area_id, f"{d}/2/{r.z}/{r.tile_x}/{r.tile_y}", f"{r.z}/{r.tile_x}/{r.tile_y}/{r.z}_{r.tile_x}_{r.tile_y}.mvt", layers)
            for r in EQ.tile_cover(spark, small).collect() for d, layers in TILE_LAYERS.items()}
    rows = EQ.tile_requests(spark, small).collect()
    assert {(r.dataset, r.area_id, r.path, r.tile_key, tuple(r.layers)) for r in rows} == want and len(rows) == len(want)


def test_retries_are_cells_without_a_good_answer(spark, small):
    landed = C.classified_landed(spark, small).collect()
    newest = {r.dataset: max(o.run_date for o in landed if o.dataset == r.dataset) for r in landed}
    answers = defaultdict(set)
    for r in landed:
        if r.run_date == newest[r.dataset]:
            bounds = tuple(map(float, r.url.split("bbox=")[1].split("&")[0].split(",")))
            answers[r.dataset, r.area_id, bounds].add(r.state)
    want = set()
    for cell in EQ.bbox_grid(spark, small).collect():
        for dataset in newest:
            found = answers[dataset, cell.area_id, tuple(map(float, (cell.west, cell.south, cell.east, cell.north)))]
            if not found - {"failed"}:
                want.add((dataset, cell.area_id, cell.ix, cell.iy, "failed" if found else "missing"))
    assert {tuple(r) for r in EQ.retry_requests(spark, small).collect()} == want and want


def test_signs_load_by_their_mode(spark, small, root, features):
    cutoffs, want = {r.area_id: r.cutoff_ms for r in EQ.since_cutoff(spark, small).collect()}, {}
    for tile, layer, _, _, extent, key, kind, parts, attributes in features:
        seen, cutoff, kept = _whole(attributes.get("last_seen_at")), cutoffs.get(tile.area_id), _inside(extent, parts)
        if (tile.dataset, tile.run_date, layer, kind) == ("signs", J.TILE_DAY, "traffic_sign", 1) and kept and None not in (seen, cutoff) and seen > cutoff:
            want[tile.x, tile.y, key] = _lambert(*_mercator(tile, extent, *kept[0]))
    got = {(r.tile_x, r.tile_y, int(r.feature_id)): (r.x, r.y) for r in J.load_by_mode(spark, small, root, "signalisation").collect()}
    assert want and got.keys() == want.keys() and all(math.dist(got[k], want[k]) < 1e-3 for k in want)


def test_documents_hold_the_records_with_a_geometry(spark, small, root):
    want = {}
    for r in C.classified_landed(spark, small).where("state = 'ok'").collect():
        body = r.body if isinstance(r.body, str) else bytes(r.body).decode()
        want[r.dataset, r.run_date, r.cell_key] = [
            {"type": "Feature", "id": record.get("id"), "geometry": record["geometry"],
             "properties": {k: v for k, v in record.items() if k not in ("id", "geometry")}}
            for record in json.loads(body)["data"] if isinstance(record, dict) and record.get("geometry") is not None]
    rows = LQ.to_feature_collections(spark, small, root).collect()
    assert want and len(rows) == len(want)
    for r in rows:
        features = want[r.dataset, r.run_date, r.cell_key]
        document = json.loads(r.document)
        assert document["type"] == "FeatureCollection" and r.features == len(features)
        assert [{"id": None, **f} for f in document["features"]] == features
    files = spark.read.text(f"{root}/geojson", recursiveFileLookup=True)
    assert sorted(r.value for r in files.collect()) == sorted(r.document for r in rows)
    assert not list(pathlib.Path(root, "geojson").rglob(".part-*.crc"))


def test_tiles_shared_by_rectangles(spark, small):
    def place(degrees, zoom):
        return min(max(math.floor(degrees * 2 ** zoom), 0), 2 ** zoom - 1)

    def down(lat):
        return (1 - math.asinh(math.tan(math.radians(min(max(float(lat), -85.05112878), 85.05112878)))) / math.pi) / 2

    counts = defaultdict(Counter)
    for name, table in (("areas", "areas"), ("requests", "area_requests")):
        for r in spark.read.parquet(f"{small}/{table}.parquet").select("west", "south", "east", "north", "zoom").collect():
            if None not in tuple(r) and r.east >= r.west and r.north >= r.south:
                columns = range(place((float(r.west) + 180) / 360, r.zoom), place((float(r.east) + 180) / 360, r.zoom) + 1)
                for x in columns:
                    for y in range(place(down(r.north), r.zoom), place(down(r.south), r.zoom) + 1):
                        counts[r.zoom, x, y][name] += 1
    got = {(r.z, r.tile_x, r.tile_y): (r.areas, r.requests) for r in EQ.tile_cover_overlap(spark, small).collect()}
    assert got == {k: (n["areas"], n["requests"]) for k, n in counts.items() if n.total() > 1} and got
