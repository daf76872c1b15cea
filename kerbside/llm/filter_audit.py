"""How filters of a corpus work together: what each removes alone, and after others.

For each part of the corpus and each filter, the ids of the rows that fail are kept as a
sorted list. What a filter removes after others is its list without the union of theirs.
Lists are merged by galloping: the run of ids before the next id of any other list is
found by doubling steps and taken whole. Rows are cut into ranges of ids, which bounds
the lists, and only the sizes of the results leave a range.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.shared import kept, map_rows

LISTS = "part string, n_rows bigint, failing array<array<bigint>>, marked array<array<bigint>>"


def gallop(ids: list[int], wanted: int, at: int) -> int:
    """The first place from ``at`` on that holds ``wanted`` or more."""
    step = 1
    while at + step < len(ids) and ids[at + step] < wanted:
        at += step
        step *= 2
    return bisect_left(ids, wanted, at, min(at + step, len(ids)))


def union(lists: list[list[int]]) -> list[int]:
    """The ids of all sorted lists, each once."""
    out, heads = [], [(ids[0], i, 0) for i, ids in enumerate(lists) if ids]
    heapify(heads)
    while heads:
        _, i, at = heappop(heads)
        ids = lists[i]
        stop = gallop(ids, heads[0][0], at) if heads else len(ids)
        out += ids[at:stop]
        # An id that another list holds too is left to that list.
        stop += bool(heads) and stop < len(ids) and ids[stop] == heads[0][0]
        if stop < len(ids):
            heappush(heads, (ids[stop], i, stop))
    return out


def difference(ids: list[int], gone: list[int]) -> list[int]:
    """The ids of one sorted list that another does not hold."""
    out, at, place = [], 0, 0
    while at < len(ids):
        place = gallop(gone, ids[at], place)
        stop = gallop(ids, gone[place], at) if place < len(gone) else len(ids)
        out += ids[at:stop]
        at = stop + (stop < len(ids) and ids[stop] == gone[place])
    return out


def posting_lists(rows: DataFrame, part: Column, filters: dict[str, Column], marks: dict[str, Column]) -> DataFrame:
    """For each range of ids and each part in it: its rows, the failing ids of each filter, the ids of each mark.

    ``filters`` and ``marks`` are conditions; null counts as false. A null part is the empty one.
    """
    flags = [F.array(*[F.coalesce(c, F.lit(False)) for c in found.values()]).cast("array<boolean>") for found in (filters, marks)]
    numbered = rows.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), flags[0].alias("fails"), flags[1].alias("marks"),
                           F.monotonically_increasing_id().alias("id"))
    sizes = len(filters), len(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, lists = defaultdict(int), defaultdict(lambda: tuple([[] for _ in range(n)] for n in sizes))
            for name, *own, key in zip(*(c.to_pylist() for c in batch.columns)):
                counts[name] += 1
                for ids, held in zip(lists[name], own):
                    for i, yes in enumerate(held):
                        if yes:
                            ids[i].append(key)
            found = [[*counts], [*counts.values()], *([lists[name][side] for name in counts] for side in (0, 1))]
            lists_of_ids = pa.list_(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, (pa.string(), pa.int64(), lists_of_ids, lists_of_ids))],
                                             names=["part", "n_rows", "failing", "marked"])

    return numbered.mapInArrow(run, LISTS)


def _effects() -> object:
    def work(parts: list, n_rows: list, failing: list, marked: list) -> Iterator[tuple]:
        for part, n, lists, marks in zip(parts, n_rows, failing, marked):
            for before in range((1 << len(lists)) - 1):
                gone = union([ids for i, ids in enumerate(lists) if before >> i & 1])
                for i, ids in enumerate(lists):
                    if not before >> i & 1:
                        removed = difference(ids, gone)
                        yield (part, before, i, n - len(gone) - len(removed), len(removed), len(ids) - len(removed),
                               [len(removed) - len(difference(removed, own)) for own in marks])
    return work


def audit(rows: DataFrame, part: Column, filters: dict[str, Column], marks: dict[str, Column]) -> DataFrame:
    """What each filter does at each step of each order in which the filters can be applied.

    ``filters`` gives each filter's name and the condition under which a row fails it;
    ``marks`` names kinds of rows whose loss counts by itself, such as good ones. With k
    filters, each part has k! x k rows: ``part, filter_order`` (their names joined), ``step``
    (from 1), and counts of rows: ``kept`` after the step, ``removed`` by it, ``redundant``
    (fail, but were removed before), ``unique_fails`` (fail no other filter), one column for
    each mark of those removed here, and ``shapley`` (removed by the filter, summed over all orders).

    Repeated rows count each. Conditions that are null count as passed, a null part as the
    empty one. An empty table gives an empty result.
    """
    names, lost = list(filters), [F.col("lost")[i].alias(name) for i, name in enumerate(marks)]
    sizes = ["kept", "removed", "redundant"]
    found = map_rows(posting_lists(rows, part, filters, marks),
                     "part string, before int, filter int, kept bigint, removed bigint, redundant bigint, lost array<bigint>", _effects)
    summed = found.groupBy("part", "before", "filter").agg(
        *[F.sum(c).alias(c) for c in sizes], F.array(*[F.sum(F.col("lost")[i]) for i in range(len(marks))]).alias("lost"))
    orders = [("".join(names[i] for i in order), step + 1, sum(1 << i for i in order[:step]), order[step])
              for order in permutations(range(len(names))) for step in range(len(names))]
    listed = rows.sparkSession.createDataFrame(orders, "filter_order string, step int, before int, filter int")
    own = Window.partitionBy("part", "filter")
    # The orders are as many as the filters allow, whatever the rows.
    return (kept(summed).join(F.broadcast(listed), ["before", "filter"])
            .withColumn("unique_fails", F.max(F.when(F.col("step") == len(names), F.col("removed"))).over(own)).withColumn("shapley", F.sum("removed").over(own))
            .select("part", "filter_order", "step", *sizes, "unique_fails", *lost, "shapley"))


def with_repeats(rows: DataFrame, content: str, key: str = "doc_id") -> DataFrame:
    """``rows`` with ``repeats``: whether a row of a smaller ``key`` has the same ``content``.

    Rows with a null key repeat nothing and are repeated by none. However many rows share a
    content, only its smallest key meets them, joined on the key.
    """
    first = rows.groupBy(content).agg(F.min(key).alias(key)).where(F.col(key).isNotNull()).withColumn("first", F.lit(True))
    return (rows.join(first, [key, content], "left")
            .withColumn("repeats", F.col(key).isNotNull() & F.col("first").isNull()).drop("first"))
