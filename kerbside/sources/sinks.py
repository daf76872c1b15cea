"""Sinks: day-partitioned stores, published tables and spatial databases."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.session import under

SWITCHES = "_switches"
# Folders that a task writes side by side, and bytes that it hands to its Python worker at once.
WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16", "spark.sql.execution.arrow.maxBytesPerBatch": "4MB"}

# A row group is read by one task. Rows of a day's store take much work each (a tile to decode, lines to
# project), so its row groups are small enough to be spread over all cores.
ROW_GROUP_BYTES = 4 << 20


def partition_path(root: str, **keys: str) -> str:
    return "/".join([root.rstrip("/")] + [f"{k}={v}" for k, v in keys.items()])


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def data_files(spark, path: str) -> set[str]:
    """Names of the data files below ``path``; each write job gives its files new names."""
    p, fs = _fs(spark, path)
    names = set()
    if fs.exists(p):
        it = fs.listFiles(p, True)
        while it.hasNext():
            names.add(it.next().getPath().getName())
    return {n for n in names if not n.startswith(("_", "."))}


def leave_mark(spark, path: str) -> bool:
    """Create an empty file; false if it was there before."""
    p, fs = _fs(spark, path)
    return fs.createNewFile(p)


@contextmanager
def side_by_side(spark) -> Iterator[None]:
    """Partitioned writes keep a file open for each folder, instead of first sorting a task's rows by folder.

    A sort holds all rows of the task, and staged geometry takes many times the memory of
    its tile. Beyond the folders of ``WRITE_CONF`` a task sorts what is left. Bodies to decode
    reach Python a few at a time, as a worker holds two batches while it reads.
    """
    before = {name: spark.conf.get(name, None) for name in WRITE_CONF}
    for name, value in WRITE_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def replace_days(df: DataFrame, root: str, days: Iterable[tuple[str, str]],
                 partition_by: Sequence[str] = (), leaves=None) -> list[tuple[str, str]]:
    """Replace the listed days of a store partitioned by dataset, run_date (and ``partition_by``).

    One write job with dynamic partition overwrite replaces every partition the
    rows reach; days not listed are untouched. Listed leaf folders the rows did
    not reach (a day, or a day's layer, that has no rows any more) are then
    overwritten empty. ``leaves(dataset)`` lists a dataset's expected values of
    ``partition_by``. Returns the days.
    """
    days = sorted(set(days))
    if not days:
        return days
    spark = df.sparkSession
    keys = F.concat_ws("\u0001", F.col("dataset"), F.col("run_date"))
    wanted = df.where(F.col("dataset").isin(*{d for d, _ in days}) & F.col("run_date").isin(*{r for _, r in days})
                      & keys.isin(*[f"{d}\u0001{r}" for d, r in days]))
    paths = [partition_path(root, dataset=dataset, run_date=run_date, **dict(zip(partition_by, values)))
             for dataset, run_date in days for values in (leaves(dataset) if leaves else [()])]
    before = {path: data_files(spark, path) for path in paths}
    with side_by_side(spark):
        (wanted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("parquet.block.size", ROW_GROUP_BYTES)
         .partitionBy("dataset", "run_date", *partition_by).parquet(root))
    schema = df.drop("dataset", "run_date", *partition_by).schema
    for path in paths:
        if not data_files(spark, path) - before[path]:
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    return days


def add_to_days(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> None:
    """Add rows to days of a store that ``replace_days`` keeps, beside what the days hold. A second call adds them again."""
    with side_by_side(df.sparkSession):
        (df.write.mode("append").option("parquet.block.size", ROW_GROUP_BYTES)
         .partitionBy("dataset", "run_date", *partition_by).parquet(root))


def publish(df: DataFrame, target: str, version: str = "current", partition_by: Sequence[str] = ()) -> None:
    """Add a version to the published table at ``target`` and make it the current one.

    The version is written whole beside the others. Then one empty file that names it is
    added: until that moment readers get the version before, and a job that stops at any
    point leaves it as it is. A run with no rows publishes an empty table. ``partition_by``
    gives each value of its columns a folder within the version.
    """
    publish_versions(df.withColumn("version", F.lit(version)), target, [version], partition_by)


def publish_versions(df: DataFrame, target: str, versions: Sequence[str], partition_by: Sequence[str] = ()) -> str:
    """Add several versions in one write, rows by their ``version`` column; the last listed becomes current.

    Returns the folder of the write, which holds the rows of all of them.
    """
    spark, written = df.sparkSession, uuid.uuid4().hex
    df.write.partitionBy("version", *partition_by).parquet(under(target, written))
    for version in versions:
        place = under(target, written, f"version={version}")
        if not data_files(spark, place):
            spark.createDataFrame([], df.drop("version").schema).write.mode("overwrite").parquet(place)
    for version in versions:
        _switch(spark, target, version, written)
    return under(target, written)


def _switch(spark, target: str, version: str, written: str) -> None:
    """Name the current version. A file's name says it all, so there is no half-written state."""
    number = max([n for n, _, _ in _switches(spark, target)], default=0) + 1
    p, fs = _fs(spark, under(target, SWITCHES, f"{number:012d}~{version}~{written}"))
    if not fs.createNewFile(p):
        raise FileExistsError(f"{p} was published meanwhile")


def _switches(spark, target: str) -> list[tuple[int, str, str]]:
    """Every switch so far, oldest first: its number, the version and the write that holds it."""
    p, fs = _fs(spark, under(target, SWITCHES))
    names = sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []
    return [(int(number), version, written) for number, version, written in (n.split("~") for n in names if n[0] != ".")]


def published_versions(spark, target: str) -> list[str]:
    """The versions that can be read, the current one last."""
    return list(dict.fromkeys(version for _, version, _ in reversed(_switches(spark, target))))[::-1]


def read_published(spark, target: str, version: str | None = None, schema=None) -> DataFrame:
    """The current version of a published table, or the newest write of a named one.

    A version with folders of its own needs the table's ``schema``, which says of what type their names are.
    """
    found = [(v, written) for _, v, written in _switches(spark, target) if version in (None, v)]
    if not found:
        raise FileNotFoundError(f"{target} has no version {version or 'yet'}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(under(target, found[-1][1], f"version={found[-1][0]}"))


def restore(spark, target: str, version: str) -> None:
    """Make an earlier version current again, without writing its rows anew."""
    found = [written for _, v, written in _switches(spark, target) if v == version]
    if not found:
        raise FileNotFoundError(f"{target} has no version {version}")
    _switch(spark, target, version, found[-1])


def multi_ewkt(geometry: Column) -> Column:
    """EWKT text of a multi-geometry (``type, srid, parts``) to a tenth of a millimetre, such as
    ``SRID=2154;MULTIPOINT((700000.0000 6600000.0000))``."""
    def part(p):
        return F.concat(F.lit("("), F.array_join(
            F.transform(p, lambda v: F.format_string("%.4f %.4f", v["x"], v["y"])), ","), F.lit(")"))
    return F.concat(F.lit("SRID="), geometry["srid"], F.lit(";"), F.upper(geometry["type"]), F.lit("("),
                    F.array_join(F.transform(geometry["parts"], part), ","), F.lit(")"))


def loadable(rows: DataFrame) -> DataFrame:
    """Rows in types that a database takes: attributes as JSON text, the geometry as ``geom_ewkt``."""
    return rows.withColumn("attributes", F.to_json("attributes")).withColumnRenamed("geometry", "geom_ewkt")


def publish_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                 staging_suffix: str = "_staging") -> None:
    """Replace several spatial database tables together.

    Each layer is first written to its own staging table by the executors in
    parallel (JDBC commits per partition, so the target is never written
    directly). Then one driver-side transaction empties every target and copies
    the staging rows in, converting EWKT with ``ST_GeomFromEWKT``, creating
    missing targets first. Readers see all six tables change at once or not at all.
    """
    for name, df in tables.items():
        df.write.mode("overwrite").jdbc(url, name + staging_suffix, properties=properties)
    spark = next(iter(tables.values())).sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        for name in tables:
            stage = name + staging_suffix
            st.execute(f"CREATE TABLE IF NOT EXISTS {name} AS "
                       f"SELECT *, ST_GeomFromEWKT(geom_ewkt) AS geom FROM {stage} WHERE false")
            st.execute(f"TRUNCATE {name}")
            st.execute(f"INSERT INTO {name} SELECT *, ST_GeomFromEWKT(geom_ewkt) FROM {stage}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
