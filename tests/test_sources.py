"""Decoding and classification of raw responses, and landing of reruns."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbside.sources import entities as EN
from kerbside.sources import landing as LD
from kerbside.sources import tables as TB
from kerbside.sources import tiles as TL
from kerbside.sources.mvt import TileError, decode_tile
from kerbside.sources.sinks import replace_days

# Two one-feature tiles (layers image and sequence), extent 4096, feature id 1.
IMAGE_TILE = bytes.fromhex("1a330a05696d616765120f0801120200001801220509802080201a0b63617074757265645f617422072081f8"
                           "abd3d0312880207802")
SEQUENCE_TILE = bytes.fromhex("1a3c0a0873657175656e636512150801120200001802220b09000012802080208021001a0b6361707475"
                              "7265645f617422072080f8abd3d0312880207802")


def test_decode_fixture_tiles():
    feats = list(decode_tile(IMAGE_TILE + SEQUENCE_TILE))
    assert [(f[0], f[4], f[5], f[6], f[7]["captured_at"]) for f in feats] == [
        ("image", 1, 1, [[(2048, 2048)]], "1705276800001"),
        ("sequence", 1, 2, [[(0, 0), (2048, 2048), (4160, 2048)]], "1705276800000")]
    assert list(decode_tile(b"")) == []
    with pytest.raises(TileError):
        list(decode_tile(IMAGE_TILE[:-6]))
    assert list(decode_tile(SEQUENCE_TILE, None))[0][3] == 4096


def _tile_payloads(spark, rows):
    t = dt.datetime(2024, 6, 18, 1, 0)
    return spark.createDataFrame(
        [(i, "coverage-20240618-1", "coverage", "20240618", "a", 14, 8380, 5978 + i, "u", st, body, err, t)
         for i, (st, body, err) in enumerate(rows)], TB.TILE_PAYLOADS_SCHEMA)


def test_tile_outcomes(spark):
    # Made-up responses: a good tile, an empty tile, an error document saved with status 200,
    # a truncated tile, an HTTP error and a timeout.
    rows = [(200, IMAGE_TILE + SEQUENCE_TILE, None), (200, b"", None),
            (200, b'{"error":{"message":"x"}}', None), (200, IMAGE_TILE[:-6], None),
            (429, b"too many", "HTTP 429"), (None, None, "timeout")]
    dec = TL.decode_tiles(_tile_payloads(spark, rows), TL.TILE_LAYERS, carry=("dataset",))
    states = {r.fetch_id: (r.state, r.reason) for r in TL.tile_rows(dec).collect()}
    assert states == {0: ("ok", None), 1: ("empty", None), 2: ("failed", "error_document"),
                      3: ("failed", "unreadable"), 4: ("failed", "http_status"), 5: ("failed", "no_response")}
    feats = TL.feature_rows(dec).collect()
    assert sorted(f.layer for f in feats) == ["image", "sequence"]


def _entity_payloads(spark, rows, run_id="images-20240617-1", start=None):
    t0 = start or dt.datetime(2024, 6, 17, 2, 0)
    return spark.createDataFrame(
        [(fid, run_id, "images", run_id.split("-")[1], "a", key, "u", st, body, None, t0 + dt.timedelta(minutes=m))
         for fid, key, st, body, m in rows], TB.ENTITY_PAYLOADS_SCHEMA)


def test_entity_classification_and_records(spark):
    # Made-up response bodies covering the wire variations.
    good = (b'{"data":[{"id":"1","geometry":{"type":"Point","coordinates":[4.135,43.675]},'
            b'"captured_at":1705276800001,"exif_orientation":1},'
            b'{"id":2,"geometry":{"type":"Point","coordinates":[4.1,43.6,12.0]},"captured_at":"2024-01-15T10:00:00+0000"},'
            b'{"id":"3","geometry":{"type":"LineString","coordinates":[[4.1,43.6],[4.2,43.7]]}},'
            b'{"id":"4","geometry":null}]}')
    rows = [(1, "k1", 200, good, 0), (2, "k2", 200, b'{"data":[]}', 1), (3, "k3", 200, b'{"data": [ ]}', 2),
            (4, "k4", 200, b'{"error":{"message":"x"}}', 3), (5, "k5", 200, b'{"data":[{"id":"1"', 4),
            (6, "k6", 200, b"", 5), (7, "k7", 500, good, 6), (8, "k8", None, None, 7),
            (9, "k9", 200, b'\xff\xfe{"data":[]}', 8)]
    c = {r.fetch_id: (r.state, r.records) for r in EN.classification(_entity_payloads(spark, rows)).collect()}
    assert c == {1: ("ok", 4), 2: ("empty", 0), 3: ("empty", 0), 4: ("failed", None), 5: ("failed", None),
                 6: ("failed", None), 7: ("failed", None), 8: ("failed", None), 9: ("failed", None)}
    classified = EN.classify(_entity_payloads(spark, rows))
    assert [r.fetch_id for r in EN.ok_payloads(classified).collect()] == [1]
    recs = EN.records(classified).orderBy("ordinal").collect()
    assert [(r.id, r.geom_type, r.lon, r.captured_at) for r in recs] == [
        ("1", "Point", 4.135, 1705276800001), ("2", "Point", 4.1, 1705312800000),
        ("3", "LineString", None, None), ("4", None, None, None)]


def test_landing_keeps_latest_run_and_latest_try(spark):
    body = b'{"data":[]}'
    first = _entity_payloads(spark, [(1, "k1", 200, body, 0), (2, "k2", None, None, 1), (3, "k2", 200, body, 90),
                                     (3, "k2", 200, body, 90)], "images-20240617-1")
    second = _entity_payloads(spark, [(10, "k1", 200, body, 0)], "images-20240617-2",
                              start=dt.datetime(2024, 6, 17, 14, 0))
    landed = LD.landed_entities(first).select("cell_key", "fetch_id").collect()
    assert sorted(landed) == [("k1", 1), ("k2", 3)]
    both = LD.landed_entities(first.unionByName(second)).select("cell_key", "fetch_id").collect()
    assert sorted(both) == [("k1", 10)]


def test_land_rerun_replaces_only_its_day(spark, root):
    body = b'{"data":[]}'
    five = _entity_payloads(spark, [(i, f"k{i}", 200, body, i) for i in range(5)])
    two = _entity_payloads(spark, [(i, f"k{i}", 200, body, i) for i in range(2)])
    other = _entity_payloads(spark, [(99, "k", 200, body, 0)], "images-20240603-1")
    LD.land_payloads(spark, five.unionByName(other), root, LD.ENTITY_REQUEST_KEY)
    LD.land_payloads(spark, two, root, LD.ENTITY_REQUEST_KEY)
    from kerbside.plans.jobs import LANDED_ENTITY_SCHEMA
    got = LD.read_landed(spark, root, LANDED_ENTITY_SCHEMA).groupBy("run_date").count().collect()
    assert {r.run_date: r["count"] for r in got} == {"20240617": 2, "20240603": 1}
    LD.land_payloads(spark, two.limit(0), root, LD.ENTITY_REQUEST_KEY, days=[("images", "20240617")])
    assert LD.read_landed(spark, root, LANDED_ENTITY_SCHEMA, "images", "20240617").count() == 0


def test_landed_urls_hold_no_token(spark, small, root):
    raw = TB.read_entity_payloads(spark, small)
    LD.land_payloads(spark, raw, root, LD.ENTITY_REQUEST_KEY)
    written = spark.read.parquet(root)
    assert written.where(F.col("url").rlike("access_token=[^*]") | F.col("error").rlike("access_token=[^*]")).count() == 0


def test_one_stored_file_can_be_read_by_several_tasks(spark, tmp_path):
    """Made-up bodies of 64 kB each, written by one task."""
    digits = F.transform(F.sequence(F.lit(1), F.lit(2000)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256))
    rows = spark.range(0, 400, 1, 1).select("id", F.to_binary(F.array_join(digits, ""), F.lit("hex")).alias("body"),
                                            F.lit("signs").alias("dataset"), F.lit("20240604").alias("run_date"))
    replace_days(rows, str(tmp_path / "days"), [("signs", "20240604")])
    file, = (tmp_path / "days").rglob("*.parquet")
    parts = pq.ParquetFile(file).metadata
    sizes = [parts.row_group(i).num_rows for i in range(parts.num_row_groups)]
    assert sum(sizes) == 400 and max(sizes) <= 200
