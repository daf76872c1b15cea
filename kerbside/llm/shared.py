"""Helpers the operators share: the shared work folder and Arrow batch loops."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder all executors share, ``spark.checkpoint.dir``.

    Where the session names none (a local one), a temporary folder is set.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not named:
        named = tempfile.mkdtemp(prefix="checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(named)
    return named.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex}"


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and read from the shared folder afterwards."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a number of its own for each row, stored in the shared folder so that it stays the same."""
    spark, folder = df.sparkSession, new_folder(df.sparkSession, "numbered")
    df.withColumn(name, F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def map_rows(df: DataFrame, schema: str, make: Callable[[], Callable[[list], Iterator[tuple]]]) -> DataFrame:
    """Run a plain function over ``df``'s rows, a few hundred at a time.

    ``make`` is called once per task and returns a function from the columns of
    a slice (one list each) to result tuples in the order of ``schema``. Slices
    keep the Python side small when texts are long.
    """
    from pyspark.sql.types import StructType
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                columns = [c.to_pylist() for c in batch.slice(at, 512).columns]
                rows = list(work(*columns))
                if rows:
                    arrays = [pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)]
                    yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, schema)


def filter_rows(df: DataFrame, column: str, make: Callable[[], Callable[[list], list[bool]]]) -> DataFrame:
    """The rows of ``df`` that a plain function of one column keeps, as they are and where they are.

    ``make`` is called once per task and returns a function from a slice's values to flags.
    """
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = make()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                yield part.filter(pa.array(keep(part.column(at).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)
