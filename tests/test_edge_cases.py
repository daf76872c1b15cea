"""Writers and readers on inputs where rounding, clocks or failures could lose rows."""

import time

import pytest
from pyspark.sql import functions as F

from kerbside.functions.timeparse import since_to_millis
from kerbside.operators.grid import assign_cells
from kerbside.sources import sinks as SK
from kerbside.sources import tiles as TL
from kerbside.sources.mvt import tile_class


def _days(spark, rows):
    return spark.createDataFrame(rows, "v int, dataset string, run_date string")


def test_days_are_replaced_whatever_the_clock_says(spark, root, monkeypatch):
    days = [("a", "20240601"), ("a", "20240602")]
    SK.replace_days(_days(spark, [(1, *days[0]), (2, *days[1])]), root, days)
    monkeypatch.setattr(time, "time", lambda: 4e9)
    SK.replace_days(_days(spark, [(3, *days[0])]), root, days)
    assert [r["v"] for r in spark.read.parquet(root).collect()] == [3]


def test_failed_publish_leaves_the_old_table(spark, root):
    SK.publish(spark.range(3), root)
    with pytest.raises(Exception, match="stop here"):
        SK.publish(spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop here"))).otherwise(F.col("id")).cast("long").alias("id")), root)
    assert SK.read_published(spark, root).count() == 3


def test_publishing_that_stops_before_its_switch_changes_nothing(spark, root, monkeypatch):
    SK.publish(spark.range(3), root, "first")
    with monkeypatch.context() as patched:
        patched.setattr(SK, "_switch", lambda *a: (_ for _ in ()).throw(RuntimeError("stop here")))
        with pytest.raises(RuntimeError, match="stop here"):
            SK.publish(spark.range(5), root, "second")
    assert SK.read_published(spark, root).count() == 3 and SK.published_versions(spark, root) == ["first"]


def test_versions_stay_readable_and_can_be_restored(spark, root):
    SK.publish(spark.range(3), root, "first")
    SK.publish(spark.range(0), root, "second")
    held = SK.read_published(spark, root, "first")
    SK.publish(spark.range(4), root, "first")
    assert held.count() == 3 and SK.read_published(spark, root, "second").count() == 0
    assert SK.published_versions(spark, root) == ["second", "first"] and SK.read_published(spark, root).count() == 4
    def written():
        return {name for name in SK.data_files(spark, root) if name.startswith("part-")}
    files = written()
    SK.restore(spark, root, "second")
    assert SK.read_published(spark, root).columns == ["id"] and SK.read_published(spark, root).count() == 0
    assert written() == files
    with pytest.raises(FileNotFoundError):
        SK.restore(spark, root, "third")


def test_points_just_below_a_cell_edge_stay_in_their_cell(spark):
    areas = spark.sql("select 'a' area_id, 4.00BD west, 0.00BD south, 5.00BD east, 1.00BD north, 0.04BD step").select(
        "area_id", *[F.col(c).cast("decimal(12,8)").alias(c) for c in ("west", "south", "east", "north", "step")])
    points = spark.createDataFrame([("a", "4.03999999999"), ("a", "4.04"), ("a", "5")], "area_id string, at string").select(
        "area_id", "at", F.col("at").cast("decimal(20,14)").alias("lon"), F.lit("0.5").cast("decimal(20,14)").alias("lat"))
    got = {r["at"]: r["ix"] for r in assign_cells(points, areas, "lon", "lat").collect()}
    assert got == {"4.03999999999": 1, "4.04": 2, "5": 25}


def test_start_dates_with_tabs_and_impossible_offsets(spark):
    rows = [("2024-01-01\t", 1704067200000), ("2024-01-01T00:00:00+19:00", None), ("2024-01-01T00:00:00+18:00", 1704002400000)]
    got = spark.createDataFrame(rows, "since string, expected long").select(since_to_millis(F.col("since"), F.lit(None).cast("string")).alias("got"), "expected")
    assert all(r["got"] == r["expected"] for r in got.collect())


def test_attribute_text_that_is_not_utf8_fails_its_tile_only(spark):
    tile = tile_class()()
    layer = tile.layers.add(name=b"image", version=2)
    layer.keys.append(b"k")
    layer.values.add(string_value="wxyz")
    layer.features.add(type=1, tags=[0, 0], geometry=[bytes([9, 2, 2])])
    good = tile.SerializeToString()
    rows = [(1, 200, good, None), (2, 200, good.replace(b"wxyz", b"w\xff\xfez"), None), (3, None, None, "GET /x?access_token=made-up&y failed")]
    payloads = spark.createDataFrame([(*r, "coverage") for r in rows], "fetch_id long, status int, body binary, error string, dataset string")
    got = {r["fetch_id"]: r for r in TL.tile_rows(TL.decode_tiles(payloads)).collect()}
    assert [got[i]["state"] for i in (1, 2, 3)] == ["ok", "failed", "failed"]
    assert "made-up" not in got[3]["error"]
