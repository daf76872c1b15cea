"""Hard negatives by pruning on coordinates.

A hard negative of an anchor is of another label but scores nearly as high as one of the
anchor's positives. Scores are inner products, so every search has a floor below which rows
don't matter. Rows are dealt into buckets by length. A bucket too short to reach an anchor's
floor is never visited. Within a block of a bucket, each coordinate of the directions
is a sorted list. From the floor follows an angle within which a row must lie, and from that
a range of values for each coordinate; the ranges of the anchor's largest coordinates
are cut from their lists and intersected, and what is left is scored exactly.

Two searches run one after the other: the nearest rows of the same label, then, with
their scores as floors, the negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.shared import kept, map_rows

BLOCK = 4096
ANCHORS = 2048
# Whole components up to this size keep inner products of 4,096 of them exact in doubles.
LARGEST = 1 << 20
SLACK = 1e-9


class Block:
    """Rows of similar length, with each coordinate of their directions sorted."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.sqrt((vectors ** 2).sum(axis=1))
        self.longest = lengths.max(initial=0.0)
        self.directions = vectors / np.where(lengths > 0, lengths, 1.0)[:, None]
        self.order = self.directions.argsort(axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0)

    def within(self, anchor: np.ndarray, floor: float, focus: int = 3) -> np.ndarray:
        """Places of all rows that may score ``floor`` or more with the anchor, and maybe some others."""
        length = np.sqrt((anchor ** 2).sum())
        if floor <= 0:
            return np.arange(len(self.vectors))
        if floor > length * self.longest * (1 + SLACK):
            return np.arange(0)
        angle = np.arccos(min(1.0, floor / (length * self.longest)))
        own = np.arccos(np.clip(anchor / length, -1, 1))
        ranges = []
        for i in np.abs(anchor).argsort(kind="stable")[::-1][:focus]:
            low, high = np.cos(min(np.pi, own[i] + angle)) - SLACK, np.cos(max(0.0, own[i] - angle)) + SLACK
            start, stop = np.searchsorted(self.sorted[:, i], (low, high), side="left")
            ranges.append((stop - start, i, start, stop, low, high))
        ranges.sort()
        _, i, start, stop, _, _ = ranges[0]
        found = self.order[start:stop, i]
        for _, i, _, _, low, high in ranges[1:]:
            values = self.directions[found, i]
            found = found[(values >= low) & (values < high)]
        return found


def _numbers(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def _first(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, ties to the smaller id."""
    if len(scores) > most:
        near = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
        return near[np.lexsort((ids[near], -scores[near]))][:most]
    return np.lexsort((ids, -scores))


def _search(anchors: DataFrame, rows: DataFrame, buckets: list[tuple], schema: str, choose: Callable) -> DataFrame:
    """Meet each anchor with every block of rows that can reach its ``floor``.

    ``choose`` gets an anchor's row and the ids, labels and exact scores of the rows that may reach it.
    """
    def spots(blocks: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: b.cast("int"))

    groups = max(1, -(-anchors.count() // ANCHORS))
    near = F.array(*[F.struct(F.lit(bucket).alias("bucket"), F.lit(blocks).alias("blocks"), F.lit(longest).alias("longest"))
                     for bucket, blocks, longest in buckets])
    reached = F.filter(near, lambda b: F.col("floor") <= F.col("length") * b["longest"] * (1 + SLACK))
    visits = (anchors.withColumn("near", F.explode(reached)).withColumn("block", F.explode(spots(F.col("near.blocks"))))
              .withColumn("bucket", F.col("near.bucket")).withColumn("group", F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int")).drop("near"))
    dealt = rows.withColumn("group", F.explode(spots(F.lit(groups))))

    def compare(asking: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(own):
            block, ids, labels = Block(_numbers(own["vector"])), own["vec_id"].to_numpy(), own["label"].to_numpy()
            for anchor, vector in zip(asking.itertuples(), _numbers(asking["vector"])):
                at = block.within(vector, anchor.floor)
                at = at[ids[at] != anchor.anchor_id]
                found += choose(anchor, ids[at], labels[at], lambda kept: block.vectors[at[kept]] @ vector)
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    keys = ["bucket", "block", "group"]
    return visits.groupBy(keys).cogroup(dealt.groupBy(keys)).applyInPandas(compare, schema)


def _best(found: DataFrame, by: list[str], score: str, key: str, most: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), F.asc(key))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   steps: int = 256, sample: int = 2_000) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``; ``is_anchor`` is a condition on it. Components are
    cut to whole multiples of ``1/steps``, and a score is the inner product of those. An anchor's
    positives are its ``positives`` highest other rows of the same label. For each, the ``negatives``
    highest rows of another label follow that score from ``least`` to ``most`` percent of
    it. Fewer are returned where there are no more; ties go to the smaller id.

    Rows with a null id, label or vector, or a null or non-finite component, take no part, nor
    do vectors of another length than most. Whole components count as ``LARGEST`` at most.
    Other columns may have any name. Repeated rows count once; an empty table gives an
    empty result. ``sample`` rows give the first search its floors and change no result.
    """
    spark = vectors.sparkSession
    result = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), F.floor(
        F.greatest(F.lit(-1e15), F.least(F.lit(1e15), x.cast("double") * steps))).cast("double"))))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
            .select("vec_id", "label", whole.alias("whole"), F.coalesce(is_anchor, F.lit(False)).alias("asks")))
    usual = rows.groupBy(F.size("whole").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], result)

    def packed():
        def work(ids: list, labels: list, values: list, asks: list) -> Iterator[tuple]:
            for key, label, vector, ask in zip(ids, labels, values, asks):
                own = np.array(vector)
                length = float(np.sqrt((own ** 2).sum()))
                # Lengths of a bucket differ by a tenth at most.
                yield key, label, own.tobytes(), length, int(np.log(max(length, 1.0)) / np.log(1.1)), ask
        return work

    label_type = vectors.schema["label"].dataType.simpleString()
    placed = kept(map_rows(rows.where(F.size("whole") == usual["n"]).distinct(),
                           f"vec_id bigint, label {label_type}, vector binary, length double, bucket int, asks boolean", packed))
    # The buckets are as many as lengths can differ, a few hundred at most.
    buckets = [(r["bucket"], -(-r["n"] // BLOCK), r["longest"]) for r in
               placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest")).collect()]
    sizes = F.create_map(*[F.lit(x) for bucket, blocks, _ in buckets for x in (bucket, blocks)])
    entries = placed.select("vec_id", "label", "vector", "bucket", F.pmod(F.xxhash64("vec_id"), sizes[F.col("bucket")]).cast("int").alias("block"))

    known = placed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vec_id", "label", "vector").toPandas()
    seeds = spark.sparkContext.broadcast((known["vec_id"].to_numpy(), known["label"].to_numpy(), _numbers(known["vector"])))

    def with_floors():
        def work(ids: list, labels: list, packed_vectors: list, lengths: list) -> Iterator[tuple]:
            own_ids, own_labels, own = seeds.value
            for key, label, vector, length in zip(ids, labels, packed_vectors, lengths):
                scores = own[(own_labels == label) & (own_ids != key)] @ np.frombuffer(vector)
                yield key, label, vector, length, float(np.partition(scores, -positives)[-positives]) if len(scores) >= positives else -np.inf
        return work

    asking = map_rows(placed.where("asks").select("vec_id", "label", "vector", "length"),
                      f"anchor_id bigint, label {label_type}, vector binary, length double, floor double", with_floors)

    def alike(anchor, ids: np.ndarray, labels: np.ndarray, scored: Callable) -> list[tuple]:
        same = np.flatnonzero(labels == anchor.label)
        scores = scored(same)
        return [(anchor.anchor_id, ids[same[i]], int(scores[i])) for i in _first(scores, ids[same], positives)]

    found = _best(_search(asking, entries, buckets, "anchor_id bigint, positive_id bigint, score bigint", alike),
                  ["anchor_id"], "score", "positive_id", positives)
    # A score below zero has no share of itself below it.
    matched = (found.where(F.col("score") >= 0).groupBy("anchor_id")
               .agg(F.collect_list("positive_id").alias("positives"), F.collect_list("score").alias("scores"))
               .withColumn("floor", F.array_min("scores") * (least / 100)))
    again = kept(placed.where("asks").select(F.col("vec_id").alias("anchor_id"), "label", "vector", "length").join(matched, "anchor_id"))

    def unlike(anchor, ids: np.ndarray, labels: np.ndarray, scored: Callable) -> list[tuple]:
        other = np.flatnonzero(labels != anchor.label)
        scores, own = scored(other), ids[other]
        out = []
        for key, score in zip(anchor.positives, anchor.scores):
            fit = np.flatnonzero((100 * scores >= least * score) & (100 * scores <= most * score))
            out += [(anchor.anchor_id, key, own[fit[i]], score, int(scores[fit[i]])) for i in _first(scores[fit], own[fit], negatives)]
        return out

    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    best = _best(_search(again, entries, buckets, schema, unlike), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
