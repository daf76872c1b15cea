"""Incremental staging of payload rows as they land.

The payload table is read as a file stream. Each micro-batch is written to a
raw store under ``batch=<id>/dataset=../run_date=..`` (overwriting that batch's
folder, so a replayed batch never doubles rows). Then the landed rows of the days it
touched are chosen anew, from short columns: the latest run of the day wins, the latest try
of each request wins, copies count once. Only chosen rows that were not staged
before are parsed or decoded. Their features are added to the day. Only a day with rows that lost their
place, or of a batch that is tried again after a stop, is written anew from its remaining features and
the new ones. The staged store therefore ends equal to a batch staging of the same rows, whatever the batch sizes, arrival order, or stops and restarts from the checkpoint.

    root/raw/batch=../dataset=../run_date=..             payload rows as they came, credential masked
    root/staged/dataset=../run_date=../layer=..          features of the landed rows
    root/chosen/dataset=../run_date=..                   ids of the rows that are staged
    root/begun/<batch>                                   empty files, one for each batch whose staging has begun
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.plans import common as C
from kerbside.plans import jobs as J
from kerbside.session import under
from kerbside.sources import entities as EN
from kerbside.sources import landing as LD
from kerbside.sources import sinks as SK
from kerbside.sources import tables as TB
from kerbside.sources import tiles as TL

KINDS = {
    "entity": (TB.ENTITY_PAYLOADS_SCHEMA, LD.ENTITY_REQUEST_KEY),
    "tile": (TB.TILE_PAYLOADS_SCHEMA, LD.TILE_REQUEST_KEY),
}


def _raw_schema(schema: T.StructType) -> T.StructType:
    rest = [f for f in schema.fields if f.name not in ("dataset", "run_date")]
    return T.StructType(rest + [T.StructField("batch", T.LongType()), T.StructField("dataset", T.StringType()),
                                T.StructField("run_date", T.StringType())])


def _staged_rows(kind: str, landed: DataFrame) -> DataFrame:
    if kind == "entity":
        return J.entity_features(EN.classify(landed))
    return J.tile_features(TL.decode_tiles(landed, TL.TILE_LAYERS, carry=C.TILE_CARRY))


CHOSEN_SCHEMA = T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("dataset", T.StringType()),
                              T.StructField("run_date", T.StringType())])
ROW = ["dataset", "run_date", "fetch_id"]


def _of_days(rows: DataFrame, days: list[tuple[str, str]]) -> DataFrame:
    """Rows of the given days; the filters on each column prune partitions."""
    return rows.where(F.col("dataset").isin(*{d for d, _ in days}) & F.col("run_date").isin(*{r for _, r in days})
                      & F.concat_ws("/", "dataset", "run_date").isin(*[f"{d}/{r}" for d, r in days]))


def _stored(spark: SparkSession, root: str, schema: T.StructType, days: list[tuple[str, str]]) -> DataFrame:
    """What a day-partitioned store holds of the days; nothing before its first write."""
    if not SK.data_files(spark, root):
        return spark.createDataFrame([], schema)
    return _of_days(spark.read.schema(schema).option("basePath", root).parquet(root), days)


def _growing_days(before: DataFrame, chosen: DataFrame) -> list[tuple[str, str]]:
    """Days with staged rows, all of which are still chosen (a short list)."""
    rows = before.join(chosen.withColumn("kept", F.lit(True)), ROW, "left")
    lost = rows.groupBy(*LD.DAY_COLS).agg(F.count_if(F.col("kept").isNull()).alias("lost"))
    return LD.payload_days(lost.where(F.col("lost") == 0))


def restage_days(spark: SparkSession, kind: str, root: str, days: list[tuple[str, str]], repeated: bool = True) -> None:
    """Bring the given days of the staged store up to date with the raw rows stored for them.

    A stop may have left features of the same rows in the store. When ``repeated``, each day is therefore written whole.
    """
    schema, key = KINDS[kind]
    raw_root, staged_root, chosen_root = under(root, "raw"), under(root, "staged"), under(root, "chosen")
    layers_of = (lambda d: [d]) if kind == "entity" else (lambda d: TL.TILE_LAYERS.get(d, ()))
    raw = LD.with_place(_of_days(spark.read.schema(_raw_schema(schema)).option("basePath", raw_root).parquet(raw_root), days))
    chosen = LD.chosen_rows(raw, key).checkpoint()
    before = _stored(spark, chosen_root, CHOSEN_SCHEMA, days)
    first = raw.groupBy(*ROW).agg(F.min(F.struct("batch", *LD.PLACE)).alias("at")).select(*ROW, "at.*")
    fresh = chosen.join(before, ROW, "left_anti").join(first, ROW).checkpoint()

    # Fresh rows lie in few batches, mostly the newest; bodies of other batches are not read.
    batches = [r["batch"] for r in fresh.select("batch").distinct().collect()]
    bodies = (raw.where(F.col("batch").isin(batches)).join(LD.if_few(fresh.select(*LD.PLACE)), LD.PLACE, "left_semi")
              .drop("batch", *LD.PLACE))
    staged_schema = J.STAGED_ENTITY_SCHEMA if kind == "entity" else J.STAGED_TILE_SCHEMA
    growing = [] if repeated else _growing_days(before, chosen)
    if growing:
        SK.add_to_days(_staged_rows(kind, _of_days(bodies, growing)), staged_root, ("layer",))
    # A stop before the last write below leaves fresh rows staged but not listed: they are staged anew.
    whole = sorted(set(days) - set(growing))
    if whole:
        unchanged = LD.if_few(chosen.join(fresh, ROW, "left_anti"))
        stays = _stored(spark, staged_root, staged_schema, whole).join(unchanged, ROW, "left_semi")
        J.stage_days(spark, stays.unionByName(_staged_rows(kind, _of_days(bodies, whole))), staged_root, whole, layers_of)
    SK.replace_days(chosen, chosen_root, days)


def batch_handler(spark: SparkSession, kind: str, root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        target = under(root, "raw", f"batch={batch_id}")
        LD.redacted(batch).write.mode("overwrite").partitionBy("dataset", "run_date").parquet(target)
        days = LD.payload_days(spark.read.schema(CHOSEN_SCHEMA).parquet(target))
        repeated = not SK.leave_mark(spark, under(root, "begun", str(batch_id)))
        restage_days(spark, kind, root, days, repeated)
    return handle


def start_staging(spark: SparkSession, kind: str, source: str, root: str, checkpoint: str,
                  files_per_batch: int | None = None, available_now: bool = True):
    """Start the staging stream over payload files at ``source`` (a folder or glob).

    ``root`` receives ``raw/``, ``staged/``, ``chosen/`` and ``begun/``; ``checkpoint`` holds the stream's
    progress. With ``available_now`` the query processes what has landed and
    stops; otherwise it keeps running. Returns the StreamingQuery.
    """
    schema, _ = KINDS[kind]
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    writer = (stream.writeStream.foreachBatch(batch_handler(spark, kind, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def staged_store(spark: SparkSession, kind: str, root: str) -> DataFrame:
    """The staged store written by the stream, with the batch staging's columns."""
    staged_root = under(root, "staged")
    if kind == "entity":
        return J.read_staged(spark, staged_root, J.STAGED_ENTITY_SCHEMA).select(*J.STAGED_ENTITY_COLUMNS)
    return J.read_staged(spark, staged_root, J.STAGED_TILE_SCHEMA).select(*J.STAGED_TILE_COLUMNS)


def run_staging(spark: SparkSession, kind: str, source: str, root: str, checkpoint: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Process every landed payload file once (resuming from the checkpoint) and
    return the staged store."""
    q = start_staging(spark, kind, source, root, checkpoint, files_per_batch)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return staged_store(spark, kind, root)
