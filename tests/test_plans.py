"""Physical plans: day filters reach the scan, no Python runs for entity work,
and columns are pruned."""

import re

from pyspark.sql import DataFrameWriter

from kerbside.plans import common as C
from kerbside.plans import entity_queries as EQ
from kerbside.plans import jobs as J
from kerbside.plans import layout_queries as LQ
from kerbside.sources import sinks as SK


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_pushed_to_scan(spark, small):
    p = plan(C.landed_points(spark, small, "images", "20240617"))
    assert "PushedFilters: [IsNotNull(dataset), IsNotNull(run_date), EqualTo(dataset,images), EqualTo(run_date,20240617)]" in p


def test_entity_reports_stay_in_jvm(spark, small):
    for df in (EQ.reproject_points(spark, small), EQ.orientation_counts(spark, small), EQ.assign_cells(spark, small)):
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p and "MapInArrow" not in p


def test_landing_shuffles_no_bodies(spark, small):
    """Every exchange of the plan, with the columns it moves, is free of bodies; the result still has them."""
    for landed in (C.landed_entity_payloads(spark, small), C.landed_tile_payloads(spark, small)):
        assert "body" in landed.columns
        lines = landed._jdf.queryExecution().toString().split("== Physical Plan ==")[1].splitlines()
        moved = [i for i, line in enumerate(lines) if re.search(r"\bExchange hashpartitioning", line)]
        below = [next(line for line in lines[i + 1:] if "Project" in line or "Scan" in line or "Aggregate" in line) for i in moved]
        assert not [line for line in below if re.search(r"\bbody#", line)]
        assert "SortMergeJoin" not in "".join(lines) and "BroadcastHashJoin" in "".join(lines)


def test_scan_reads_only_needed_columns(spark, small):
    p = plan(EQ.since_cutoff(spark, small))
    assert "ReadSchema: struct<area_id:string,since:string,tz:string>" in p


def test_staging_clips_each_feature_once(spark, small):
    plan = J.tile_features(C.decoded_landed_tiles(spark, small))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_distinct") == 1


def test_documents_are_made_once(spark, small, root):
    made = LQ.feature_collections(C.classified_landed(spark, small))._jdf.queryExecution().optimizedPlan().toString()
    assert made.count("from_json(") == 1 and made.count("parseJson(") == 1
    assert "FileScan" not in plan(LQ.to_feature_collections(spark, small, root))


def test_days_are_written_without_sorting_a_tasks_rows(spark, root, monkeypatch):
    name, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a, **k: (seen.append(spark.conf.get(name)), write(*a, **k)))
    before, days = spark.conf.get(name), [("a", "20240601"), ("b", "20240601")]
    rows = spark.range(0, 100, 1, 1).selectExpr("id", "if(id % 2 = 0, 'a', 'b') AS dataset", "'20240601' AS run_date")
    SK.replace_days(rows, root, days)
    assert int(seen[0]) > 1 and spark.conf.get(name) == before
    assert spark.read.parquet(root).groupBy("dataset").count().orderBy("dataset").collect() == [("a", 50), ("b", 50)]


def test_days_are_written_with_small_python_batches(spark, root, monkeypatch):
    name, seen, write = "spark.sql.execution.arrow.maxBytesPerBatch", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a, **k: (seen.append(spark.conf.get(name)), write(*a, **k)))
    before = spark.conf.get(name)
    SK.replace_days(spark.range(9).selectExpr("id", "'a' AS dataset", "'20240601' AS run_date"), root, [("a", "20240601")])
    assert seen[0] == "4MB" and spark.conf.get(name) == before
