"""Nearest neighbours by cosine with an inverted multi-index.

Unit vectors are cut into two halves, each quantised with its own centroids, so every
pair of centroids is a cell. A query visits cells by the sum of its two distances, from
a heap, until they hold a share of all entries and as many as the result needs,
and these are compared exactly.
Centroids are fitted on a bounded sample; every vector is indexed. The number of cells grows
with the square root of the number of entries. How large a share finds the wanted part of
the neighbours is measured on the sample: small where vectors form clusters, large where they don't.

Equal vectors are one entry with their smallest ids, however many there are. Cells and
queries are dealt out in blocks of bounded size, each pair of blocks compared once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.shared import kept, map_rows

BLOCK = 4096
DIGITS = 12  # cosines are rounded to this many, so that vectors of one direction tie


def unit(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=-1, keepdims=True)


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances to all centroids, without the vectors' own length."""
    return (centroids ** 2).sum(axis=1) - 2 * vectors @ centroids.T


def centroids(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm from evenly spaced rows; a centroid without rows stays."""
    found = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(vectors, found).argmin(axis=1)
        for i in range(len(found)):
            if (rows := vectors[own == i]).size:
                found[i] = rows.mean(axis=0)
    return found


class MultiIndex:
    """The centroids of both halves and how many entries each cell holds."""

    def __init__(self, sample: np.ndarray, count: int):
        self.half = sample.shape[1] // 2
        self.left, self.right = (centroids(part, count) for part in (sample[:, :self.half], sample[:, self.half:]))
        self.sizes: dict[int, int] = {}

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = _nearest(vectors[:, :self.half], self.left), _nearest(vectors[:, self.half:], self.right)
        return left.argmin(axis=1) * len(self.right) + right.argmin(axis=1)

    def share_for(self, recall: float, neighbours: int, sample: np.ndarray, asked: int = 200) -> float:
        """The share of entries to visit for finding ``recall`` of the neighbours, measured inside ``sample``.

        Neighbours lie nearer in the whole table than in a sample of it, so there the share finds no fewer.
        """
        cells = np.divmod(self.cells(sample), len(self.right))
        needed = []
        for at in np.unique(np.linspace(0, len(sample) - 1, asked).astype(int)):
            left, right = (_nearest(part, known) for part, known in ((sample[at, :self.half], self.left), (sample[at, self.half:], self.right)))
            far = left[cells[0]] + right[cells[1]]
            scores = sample @ sample[at]
            scores[at] = -np.inf
            nearest = np.argsort(-scores)[:min(neighbours, len(sample) - 1)]
            needed += np.searchsorted(np.sort(far), far[nearest], side="right").tolist()
        return float(np.quantile(needed, recall, method="higher")) / len(sample) if needed else 1.0

    def visited(self, vector: np.ndarray, share: float, least: int = 1) -> Iterator[int]:
        """Filled cells, nearest first, until they hold ``share`` of the entries, and ``least`` of them."""
        left, right = _nearest(vector[:self.half], self.left), _nearest(vector[self.half:], self.right)
        a, b = left.argsort(kind="stable"), right.argsort(kind="stable")
        wanted, queue = max(share * sum(self.sizes.values()), least), [(left[a[0]] + right[b[0]], 0, 0)]
        while queue and wanted > 0:
            _, i, j = heapq.heappop(queue)
            cell = int(a[i] * len(b) + b[j])
            if cell in self.sizes:
                wanted -= self.sizes[cell]
                yield cell
            # Each pair is reached once: along the second half, and down the first from its start.
            if j + 1 < len(b):
                heapq.heappush(queue, (left[a[i]] + right[b[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(queue, (left[a[i + 1]] + right[b[0]], i + 1, 0))


def _best(queries: np.ndarray, entries: np.ndarray, ids: list[list[int]], most: int) -> Iterator[tuple[int, int, float]]:
    """The nearest ``most`` ids of each query, ties to the smaller id."""
    first = np.array([i[0] for i in ids])
    scores = np.round(queries @ entries.T, DIGITS)
    for row, own in enumerate(scores):
        floor = np.partition(own, -most)[-most] if len(own) > most else -np.inf
        near = np.flatnonzero(own >= floor)
        near = near[np.lexsort((first[near], -own[near]))][:most]
        found = sorted((-own[i], key) for i in near for key in ids[i])[:most]
        for score, key in found:
            yield row, key, -score


def nearest_vectors(vectors: DataFrame, is_query, neighbours: int = 5, recall: float = 0.95, sample: int = 10_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query row's nearest other rows.

    ``vectors`` has ``vec_id, embedding``; ``is_query`` is a condition on it. ``score`` is
    the cosine in double precision; ranks start at 1 and ties go to the smaller id. With
    fewer candidates, all are returned. ``recall`` is the part of the true neighbours to find,
    ``sample`` the number of entries on which the index is fitted.

    Vectors that are null, zero, of another length than most, or hold a null or a
    non-finite component take no part. Other columns may have any name. Repeated vectors
    are all found, and repeated rows count once; an empty table gives an empty result.
    """
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & usable & F.exists("embedding", lambda x: x != 0))
            .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    spark = vectors.sparkSession
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("embedding") == usual["n"])

    # One entry for each distinct vector, with as many ids as any result can need.
    place = Window.partitionBy("embedding").orderBy("vec_id")
    entries = kept(rows.select("embedding", "vec_id").withColumn("place", F.dense_rank().over(place))
                   .where(F.col("place") <= neighbours + 1)
                   .groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")))
    fitted = entries.orderBy(F.xxhash64("embedding")).limit(sample).select("embedding").collect()
    known = unit(np.array([r["embedding"] for r in fitted]))
    index = MultiIndex(known, max(16, math.ceil(entries.count() ** 0.25)))
    share = index.share_for(recall, neighbours, known)
    plain = spark.sparkContext.broadcast(index)

    def to_cells():
        def work(embedding: list, ids: list) -> Iterator[tuple]:
            units = unit(np.array(embedding))
            return zip(plain.value.cells(units).tolist(), (u.tobytes() for u in units), ids)
        return work

    placed = kept(map_rows(entries.select("embedding", "ids"), "cell int, vector binary, ids array<bigint>", to_cells))
    # At most one row for each pair of centroids.
    sizes = placed.groupBy("cell").count()
    index.sizes = {r["cell"]: r["count"] for r in sizes.collect()}
    filled = spark.sparkContext.broadcast(index)

    asking = rows.where("asks").select("vec_id", "embedding").distinct()
    asked = kept(asking.join(entries, "embedding").select("vec_id", "embedding", F.element_at("ids", 1).alias("entry")))
    questions = asked.groupBy("entry").agg(F.first("embedding").alias("embedding"))
    query_blocks = max(1, -(-questions.count() // BLOCK))

    def to_visits():
        def work(entry: list, embedding: list) -> Iterator[tuple]:
            for key, vector in zip(entry, unit(np.array(embedding))):
                for cell in filled.value.visited(vector, share, neighbours + 1):
                    for block in range(-(-filled.value.sizes[cell] // BLOCK)):
                        yield cell, block, key, vector.tobytes()
        return work

    visits = (map_rows(questions.select("entry", "embedding"), "cell int, block int, entry bigint, vector binary", to_visits)
              .withColumn("asked", F.pmod(F.xxhash64("entry"), F.lit(query_blocks)).cast("int")))
    dealt = (placed.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("vector"), F.ceil(F.col("count") / BLOCK)).cast("int")).drop("count")
             .withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))

    def compare(asked_rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked_rows) and len(own):
            queries, known = (np.frombuffer(b"".join(x["vector"]), np.float64).reshape(len(x), -1) for x in (asked_rows, own))
            keys = asked_rows["entry"].tolist()
            for at in range(0, len(keys), 256):
                found += [(keys[at + row], key, score) for row, key, score in
                          _best(queries[at:at + 256], known, own["ids"].tolist(), neighbours + 1)]
        return pd.DataFrame(found, columns=["entry", "vec_id", "score"])

    keys = ["cell", "block", "asked"]
    near = visits.groupBy(keys).cogroup(dealt.groupBy(keys)).applyInPandas(compare, "entry bigint, vec_id bigint, score double")
    order = [F.desc("score"), F.asc("vec_id")]
    best = (near.withColumn("place", F.row_number().over(Window.partitionBy("entry").orderBy(*order)))
            .where(F.col("place") <= neighbours + 1).select("entry", "vec_id", "score", "place"))
    # A query may be among its own nearest; without it, one place fewer is needed.
    gathered = best.groupBy("entry").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, neighbours)
    return (asked.select(F.col("vec_id").alias("query_id"), "entry").distinct().join(gathered, "entry")
            .select("query_id", F.posexplode(others).alias("at", "near"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("near.vec_id").alias("vec_id"), F.col("near.score").alias("score")))
