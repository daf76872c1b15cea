"""Landing of raw responses: which payload rows make up each landed day.

A fetch run is ``<dataset>-<yyyyMMdd>-<attempt>``. For each (dataset, run_date)
only the day's latest run survives (the run whose earliest ``fetched_at`` is
greatest); within it each request keeps its latest try. Identical stored copies
of a row share a ``fetch_id`` and count once.

Bodies are never shuffled. Both choices are made on short columns; what they leave out is
then dropped where it lies: other runs by a table of one row a day, beaten tries and copies by
their place in the files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.text import redact
from kerbside.functions.tilemath import tile_key

DAY_COLS = ("dataset", "run_date")
ENTITY_REQUEST_KEY = ("cell_key",)
TILE_REQUEST_KEY = ("z", "x", "y")
PLACE = ["_file", "_row"]
MOST_BROADCAST = 500_000


def latest_runs(payloads: DataFrame) -> DataFrame:
    """One row per (dataset, run_date): the run that replaced the day's earlier runs."""
    runs = payloads.groupBy(*DAY_COLS, "run_id").agg(F.min("fetched_at").alias("run_start"))
    w = Window.partitionBy(*DAY_COLS).orderBy(F.col("run_start").desc(), F.col("run_id").desc())
    return (runs.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .select(*DAY_COLS, "run_id"))


def _beaten(rows: DataFrame, request_key: Sequence[str]) -> DataFrame:
    """The place of each row that a later try of its request, or a copy, replaces."""
    w = Window.partitionBy(*DAY_COLS, *request_key).orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc(), *PLACE)
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") > 1).select(*PLACE)


def with_place(payloads: DataFrame) -> DataFrame:
    """Rows read from files with the file and row number they lie at, which tell copies apart."""
    return payloads.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def if_few(rows: DataFrame) -> DataFrame:
    """Short rows to join, broadcast only where ``MOST_BROADCAST`` of them are not exceeded."""
    rows = rows.persist()
    return F.broadcast(rows) if rows.count() <= MOST_BROADCAST else rows


def resolve_landed(payloads: DataFrame, request_key: Sequence[str]) -> DataFrame:
    """The landed rows: latest run per day, latest try per request within it.

    Rows read from files are told apart by file and row number. Beaten rows are few (retries
    of the days at hand) and are broadcast; a backlog too large for that is joined by shuffling. Rows that come from no file are ranked whole.
    """
    def of_latest_run(rows: DataFrame) -> DataFrame:
        # One short row per dataset and day: small enough to broadcast after any number of years.
        return rows.join(F.broadcast(latest_runs(payloads)), [*DAY_COLS, "run_id"], "left_semi")

    try:
        placed = with_place(payloads)
    except AnalysisException:
        w = Window.partitionBy(*DAY_COLS, *request_key).orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
        return of_latest_run(payloads).withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    kept = of_latest_run(placed)
    return kept.join(if_few(_beaten(kept, request_key)), PLACE, "left_anti").drop(*PLACE)


def chosen_rows(payloads: DataFrame, request_key: Sequence[str]) -> DataFrame:
    """``dataset, run_date, fetch_id`` of the landed rows, from short columns alone."""
    kept = payloads.join(F.broadcast(latest_runs(payloads)), [*DAY_COLS, "run_id"], "left_semi")
    return (kept.groupBy(*DAY_COLS, *request_key).agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_last"))
            .select(*DAY_COLS, "_last.fetch_id"))


def landed_entities(payloads: DataFrame) -> DataFrame:
    return resolve_landed(payloads, ENTITY_REQUEST_KEY)


def landed_tiles(payloads: DataFrame) -> DataFrame:
    return resolve_landed(payloads, TILE_REQUEST_KEY)


def only_days(payloads: DataFrame, dataset: str | Sequence[str] | None = None, run_date: str | None = None) -> DataFrame:
    """Restrict raw rows to one or several datasets and/or a run day (pushed down to the scan)."""
    if dataset is not None:
        payloads = payloads.where(F.col("dataset") == dataset if isinstance(dataset, str) else F.col("dataset").isin(*dataset))
    if run_date is not None:
        payloads = payloads.where(F.col("run_date") == run_date)
    return payloads


def redacted(df: DataFrame) -> DataFrame:
    """Mask access_token values in ``url`` and ``error``."""
    return df.withColumn("url", redact(F.col("url"))).withColumn("error", redact(F.col("error")))


def storable(rows: DataFrame) -> DataFrame:
    """Landed rows as they are stored: without credentials, tiles with the ``tile_path`` they were asked under."""
    rows = redacted(rows)
    return rows.withColumn("tile_path", tile_key(F.col("z"), F.col("x"), F.col("y"))) if "z" in rows.columns else rows


def entity_landing_report(landed: DataFrame) -> DataFrame:
    """One row per landed (dataset, run_date, cell_key) without the body."""
    return redacted(landed).select(
        "dataset", "run_date", "cell_key", "run_id", "fetch_id", "status",
        F.octet_length("body").cast("int").alias("body_bytes"),
        "fetched_at", "url", "error",
    )


def tile_landing_report(landed: DataFrame) -> DataFrame:
    """One row per landed (dataset, run_date, z, tile_x, tile_y) without the body."""
    return redacted(landed).select(
        "dataset", "run_date", "z", F.col("x").alias("tile_x"), F.col("y").alias("tile_y"),
        "area_id", "run_id", "fetch_id", "status",
        F.octet_length("body").cast("int").alias("body_bytes"),
        "fetched_at", "url", "error",
    )


def payload_days(payloads: DataFrame) -> list[tuple[str, str]]:
    """The distinct (dataset, run_date) pairs of a payload table (a short list)."""
    rows = payloads.select(*DAY_COLS).distinct().collect()
    return sorted((r["dataset"], r["run_date"]) for r in rows)


def day_path(root: str, dataset: str, run_date: str) -> str:
    return f"{root.rstrip('/')}/dataset={dataset}/run_date={run_date}"


def land_payloads(spark: SparkSession, payloads: DataFrame, root: str, request_key: Sequence[str],
                  days: Iterable[tuple[str, str]] | None = None) -> list[tuple[str, str]]:
    """Write the landed rows of each day under ``root/dataset=../run_date=..``.

    Bodies are written unchanged (zero-byte bodies included, unlike a file
    listing); urls and error texts are written with the credential masked.
    Each landed day's folder is replaced as a whole, so a rerun replaces only
    its day and a listed day with no rows becomes empty. Returns the days.
    """
    from kerbside.sources.sinks import replace_days

    days = list(days) if days is not None else payload_days(payloads)
    return replace_days(storable(resolve_landed(payloads, request_key)), root, days)


def read_landed(spark: SparkSession, root: str, schema, dataset: str | Sequence[str] | None = None,
                run_date: str | None = None) -> DataFrame:
    """Read a landed store back; day filters prune partitions."""
    df = spark.read.schema(schema).option("basePath", root).parquet(root)
    return only_days(df, dataset, run_date)
