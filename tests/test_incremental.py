"""Jobs that take up where they stopped: staging, merging, publishing versions and fetching."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kerbside.plans import entity_queries as EQ
from kerbside.plans import jobs as J
from kerbside.sources import landing as LD
from kerbside.sources import sinks as SK
from kerbside.sources import tables as TB
from kerbside.streaming import stage as ST


def _rows(df):
    return sorted(str(tuple(r)) for r in df.select(*[c for c in df.columns if c != "attributes"]).collect())


@pytest.mark.parametrize("kind", ["entity", "tile"])
def test_a_later_batch_reads_only_its_new_rows(spark, small, root, monkeypatch, kind):
    table = TB.read_entity_payloads(spark, small) if kind == "entity" else TB.read_tile_payloads(spark, small)
    staged_rows, seen = ST._staged_rows, []

    def watched(kind, landed):
        seen.append({r["fetch_id"] for r in landed.select("fetch_id").collect()})
        return staged_rows(kind, landed)

    monkeypatch.setattr(ST, "_staged_rows", watched)
    handle = ST.batch_handler(spark, kind, root)
    early = F.col("fetched_at") < F.expr("timestamp '2024-06-11 03:00:00'")
    for number, batch in enumerate([table.where(early), table.where(~early), table.where(~early)]):
        handle(batch, number)
    # The last batch repeats the one before, so nothing in it is new.
    assert seen[0] and seen[1] and not seen[0] & seen[1] and not seen[2]
    batch = (J.stage_entity_features if kind == "entity" else J.stage_tile_features)(spark, small, root + "-whole")
    assert _rows(ST.staged_store(spark, kind, root)) == _rows(batch)


def test_a_stop_between_the_writes_of_a_batch_doubles_nothing(spark, small, root, monkeypatch):
    handle, table = ST.batch_handler(spark, "entity", root), TB.read_entity_payloads(spark, small)
    replace_days = SK.replace_days
    with monkeypatch.context() as patched:
        def stopping(df, path, days, **more):
            if path.endswith("chosen"):
                raise RuntimeError("stop here")
            return replace_days(df, path, days, **more)
        patched.setattr(SK, "replace_days", stopping)
        with pytest.raises(RuntimeError, match="stop here"):
            handle(table, 0)
    handle(table, 0)
    assert _rows(ST.staged_store(spark, "entity", root)) == _rows(J.stage_entity_features(spark, small, root + "-whole"))


@pytest.mark.parametrize("stopped", [False, True])
def test_a_day_that_only_gains_rows_is_not_written_anew(spark, small, root, monkeypatch, stopped):
    data, day = f"{root}-data", TB.read_tile_payloads(spark, small).where("run_date = '20240618'").dropDuplicates(["dataset", "z", "x", "y"])
    day.write.parquet(f"{data}/tile_payloads.parquet")
    day = TB.read_tile_payloads(spark, data)
    handle, late = ST.batch_handler(spark, "tile", root), F.xxhash64("x", "y") % 3 == 0
    handle(day.where(~late), 0)
    before, replace_days = SK.data_files(spark, f"{root}/staged"), SK.replace_days
    if stopped:
        with monkeypatch.context() as patched:
            patched.setattr(SK, "replace_days", lambda df, path, *a, **k: 1 / 0 if path.endswith("chosen") else replace_days(df, path, *a, **k))
            with pytest.raises(ZeroDivisionError):
                handle(day.where(late), 1)
    handle(day.where(late), 1)
    assert stopped or before < SK.data_files(spark, f"{root}/staged")
    assert _rows(ST.staged_store(spark, "tile", root)) == _rows(J.stage_tile_features(spark, data, root + "-whole"))


def test_new_days_are_merged_and_changed_days_rebuilt(spark, small, root, tmp_path, monkeypatch):
    table, data = TB.read_entity_payloads(spark, small), str(tmp_path / "data")
    days, read = sorted(r[0] for r in table.where("dataset = 'map_features'").select("run_date").distinct().collect()), []
    seen_features = EQ._seen_features
    monkeypatch.setattr(EQ, "_seen_features", lambda spark, data_dir, new: read.append(new) or seen_features(spark, data_dir, new))

    def merged(rows):
        rows.write.mode("overwrite").parquet(f"{data}/entity_payloads.parquet")
        return _rows(EQ.latest_per_feature(spark, data, root))

    merged(table.where(F.col("run_date") < days[-1]))
    whole = merged(table)
    assert whole == merged(table) == _rows(EQ.latest_per_feature(spark, small, root + "-whole"))
    assert read[:2] == [days[:-1], days[-1:]] and len(read) == 3
    shorter = table.where((F.col("run_date") < days[-1]) | (F.xxhash64("cell_key") % 2 == 0))
    assert merged(shorter) == _rows(EQ.latest_per_feature(spark, data, root + "-again"))


def test_landed_tiles_keep_their_path(spark, small, root):
    J.land_tile_payloads(spark, small, root)
    rows = spark.read.parquet(f"{root}/landed/tile")
    assert rows.where(F.col("tile_path") != F.expr("concat(z, '/', x, '/', y, '/', z, '_', x, '_', y, '.mvt')")).count() == 0 < rows.count()
    assert rows.where("tile_path is null").count() == 0


def test_placed_and_plain_rows_land_alike(spark, odd):
    """Rows held in memory have no place in a file and are ranked whole."""
    table = TB.read_entity_payloads(spark, odd)
    plain = spark.createDataFrame(table.collect(), table.schema)
    assert _rows(LD.landed_entities(table)) == _rows(LD.landed_entities(plain))
