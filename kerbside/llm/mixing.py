"""Mixing sources to target weights by pivotal dependent rounding.

A source's target over its size says how often each of its documents should be taken on
average, such as 1.3 times. All are taken once, and what remains is each one's chance of a
further copy. Chances are rounded in pairs: a random part of one document's expected
words moves to the other until one chance is 0 or 1, so their sum stays as it is. Every block
of documents leaves one open chance; these meet in the blocks of the next level, until a
source has one left. Its words then miss the target by less than one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.shared import kept

BLOCK = 4096
RESULTS = ["source", "size", "source_size", "target", "copies"]


def targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, most: float) -> dict[str | None, float]:
    """Each source's share of ``share`` times all sizes, ``most`` times its own size at most.

    Sources in the order of their code points, null last, have the ``weights`` in turn. What
    exceeds a source's limit goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    found, left, free = {}, share * sum(sizes.values()), order
    while free:
        rate = left / sum(weight[s] for s in free)
        full = [s for s in free if rate * weight[s] > most * sizes[s]]
        found |= {s: float(most * sizes[s]) for s in full} if full else {s: rate * weight[s] for s in free}
        left -= sum(found[s] for s in full)
        free = [s for s in free if s not in found] if full else []
    return found


def transfer(a: float, x: float, b: float, y: float, luck: float) -> tuple[float, float]:
    """New chances of two documents of ``a`` and ``b`` words, one of them 0 or 1; ``a*x + b*y`` stays."""
    up, down = min(1 - x, b * y / a), min(x, b * (1 - y) / a)
    if luck * (up + down) < down:
        return (1.0, max(0.0, y - a * (1 - x) / b)) if 1 - x <= b * y / a else (min(1.0, x + b * y / a), 0.0)
    return (0.0, min(1.0, y + a * x / b)) if x <= b * (1 - y) / a else (max(0.0, x - b * (1 - y) / a), 1.0)


def _paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round the chances of each block, whose rows follow each other; one row is held at a time."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
        source, block, size, chance, luck = (rows.column(c).to_pylist() for c in ("source", "block", "size", "chance", "luck"))
        last = None
        for i, x in enumerate(chance):
            if 0 < x < 1:
                if last is not None and (source[last], block[last]) == (source[i], block[i]):
                    chance[last], chance[i] = transfer(size[last], chance[last], size[i], x, luck[i])
                    last = next((j for j in (last, i) if 0 < chance[j] < 1), None)
                else:
                    last = i
        rows = rows.set_column(rows.schema.get_field_index("chance"), "chance", pa.array(chance, pa.float64()))
        held = None if last is None else rows.slice(last, 1)
        if last is None:
            yield rows
        else:
            yield rows.slice(0, last)
            yield rows.slice(last + 1)
    if held is not None:
        yield held


def _luck(*of) -> Column:
    """An even number from 0 to 1 that follows from the row."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 52)) / float(1 << 52)


def mix(docs: DataFrame, size: Column, keep: list[str], weights: tuple[float, ...] = (1.0,), share: float = 1.0, most: int = 2) -> DataFrame:
    """How many ``copies`` of each document a mix takes, with its ``size``, ``source_size`` and its source's ``target``.

    ``share`` is the size of the mix over that of all documents, ``weights`` are dealt to the
    sources in turn (see :func:`targets`), and no document is taken more than ``most`` times.
    A source's copies come within one document of its target. The ``keep`` columns are carried
    along, so few and short ones keep the shuffles small; those named as a result give way to it.

    The choice follows from the rows alone: a rerun takes the same. A null size counts as 0,
    null sources are a source, repeated rows are chosen each by itself, and an empty table
    gives an empty result. The driver holds a row for each source.
    """
    names = [c for c in keep if c not in RESULTS]
    units = kept(docs.select(*names, "source", F.coalesce(size, F.lit(0)).cast("bigint").alias("size"))
                 .withColumn("number", F.monotonically_increasing_id()).withColumn("key", F.xxhash64(*names, "source", "size")))
    spark = docs.sparkSession
    found = {r["source"]: r for r in units.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()}
    wanted = targets({s: r["size"] for s, r in found.items()}, weights, share, most)
    kind = docs.schema["source"].dataType.simpleString()

    def beside(rows: DataFrame, values: list[tuple], names: str) -> DataFrame:
        """``rows`` with values of their source, of which there is one row each."""
        table = spark.createDataFrame(values, f"its {kind}, {names}")
        return rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("its"))).drop("its")

    units = beside(units, [(s, r["size"], wanted[s], -(-r["n"] // BLOCK)) for s, r in found.items()], "source_size bigint, target double, blocks bigint")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.col("expected") - F.floor("expected")
    # Empty documents have no words to move.
    units = (units.withColumn("expected", expected).withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
             .withColumn("chance", F.when(F.col("size") > 0, chance).otherwise((_luck("key", F.lit(0)) < chance).cast("double"))))
    blocks, level, done = max([-(-r["n"] // BLOCK) for r in found.values()], default=1), 1, None
    while True:
        dealt = (units.withColumn("luck", _luck("key", F.lit(level))).repartition("source", "block")
                 .sortWithinPartitions("source", "block", F.desc("size"), "luck"))
        rounded = kept(dealt.mapInArrow(_paired, dealt.schema))
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1) if blocks > 1 else F.lit(False)
        settled = rounded.where(~is_open)
        done = settled if done is None else done.unionByName(settled)
        if blocks == 1:
            break
        units = rounded.where(is_open).withColumn("block", F.floor(F.col("block") / BLOCK))
        blocks, level = -(-blocks // BLOCK), level + 1
    done = done.withColumn("copies", (F.floor("expected") + F.round("chance")).cast("bigint"))

    # The last open chance leaves a source off its target: one document about as long as what is missing makes up for it.
    taken = {r["source"]: r["taken"] for r in done.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()}
    missing = beside(done, [(s, wanted[s] - n) for s, n in taken.items()], "missing double")
    fits = F.when(F.col("missing") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
    off = F.abs(F.abs("missing") - F.col("size"))
    change = (missing.where(fits & (off < F.abs("missing"))).groupBy("source")
              .agg(F.min(F.struct(off.alias("off"), "key", "number", F.signum("missing").cast("bigint").alias("more"))).alias("best")).collect())
    changed = spark.createDataFrame([(r["best"]["number"], r["best"]["more"]) for r in change], "number bigint, more bigint")
    return (done.join(F.broadcast(changed), "number", "left").withColumn("copies", F.col("copies") + F.coalesce("more", F.lit(0)))
            .select(*names, *RESULTS))


def taken(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as its ``copies`` say."""
    return mixed.where(F.col("copies") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
