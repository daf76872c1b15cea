"""Geometry as Column expressions over ``parts: array<array<struct<x,y>>>``.

A point geometry has one vertex per part; a line has one part per member line.
All work is done with Spark's higher-order functions, so it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT_T = "struct<x:double,y:double>"
PARTS_T = f"array<array<{POINT_T}>>"

MULTI_NAMES = {1: "MultiPoint", 2: "MultiLineString", 3: "MultiPolygon"}


def _xy(x: Column, y: Column) -> Column:
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def as_double_parts(parts: Column) -> Column:
    """Cast integer tile-local parts to double vertices."""
    return F.transform(parts, lambda p: F.transform(p, lambda v: _xy(v["x"], v["y"])))


def vertex_count(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0), lambda acc, p: acc + F.size(p))


def _inside(v: Column, extent: Column) -> Column:
    return (v["x"] >= 0) & (v["x"] <= extent) & (v["y"] >= 0) & (v["y"] <= extent)


def clip_points(parts: Column, extent: Column) -> Column:
    """Keep the point vertices that lie in the closed square ``[0, E]^2``."""
    kept = F.transform(parts, lambda p: F.filter(p, lambda v: _inside(v, extent)))
    return F.filter(kept, lambda p: F.size(p) > 0)


def _clip_segment(a: Column, b: Column, extent: Column) -> Column:
    """Liang-Barsky clip of segment ``a -> b`` to ``[0, E]^2``.

    Returns ``struct(keep, t0, t1, c0, c1)``; ``keep`` is true when a piece of
    positive parameter length lies in the square (a repeated vertex inside
    counts as kept). Most segments lie wholly inside or beyond one edge, which is told
    without computing where they cross.
    """
    e = extent.cast("double")
    dx = b["x"] - a["x"]
    dy = b["y"] - a["y"]
    ps = [-dx, dx, -dy, dy]
    qs = [a["x"], e - a["x"], a["y"], e - a["y"]]
    parallel_out = F.lit(False)
    enter, leave = [F.lit(0.0)], [F.lit(1.0)]
    for p, q in zip(ps, qs):
        parallel_out = parallel_out | ((p == 0) & (q < 0))
        enter.append(F.when(p < 0, q / p))
        leave.append(F.when(p > 0, q / p))
    t0 = F.greatest(*enter)
    t1 = F.least(*leave)
    keep = ~parallel_out & (t0 < t1)
    c0 = F.when(t0 == 0, a).otherwise(_xy(a["x"] + t0 * dx, a["y"] + t0 * dy))
    c1 = F.when(t1 == 1, b).otherwise(_xy(a["x"] + t1 * dx, a["y"] + t1 * dy))

    def segment(kept, start, end, first, last):
        return F.struct(kept.alias("keep"), start.alias("t0"), end.alias("t1"), first.alias("c0"), last.alias("c1"))
    beyond = [(a[c] < 0) & (b[c] < 0) | (a[c] > e) & (b[c] > e) for c in ("x", "y")]
    return (F.when(_inside(a, extent) & _inside(b, extent), segment(F.lit(True), F.lit(0.0), F.lit(1.0), a, b))
            .when(beyond[0] | beyond[1], segment(F.lit(False), F.lit(0.0), F.lit(1.0), a, b))
            .otherwise(segment(keep, t0, t1, c0, c1)))


def let(value: Column, body) -> Column:
    """Bind ``value`` once and use it in ``body(v)``.

    Referring to a computed array twice inside a higher-order function would
    recompute it each time; binding it as a lambda variable computes it once.
    """
    return F.get(F.transform(F.array(value), body), 0)


SEG_T = f"array<struct<keep:boolean,t0:double,t1:double,c0:{POINT_T},c1:{POINT_T}>>"
TAG_T = f"array<struct<v:{POINT_T},start:boolean>>"


def clip_line_part(part: Column, extent: Column) -> Column:
    """Cut one line part to the square; returns the pieces inside, as parts.

    A piece starts at every kept segment whose predecessor did not end inside
    the square; its vertices are the entry point and then each segment's exit
    or end point. Pieces with fewer than two distinct vertices are dropped.
    Work is linear in the number of vertices, and a part that lies wholly inside is taken as it is.
    """
    n = F.size(part)
    segs = F.when(n >= 2, F.transform(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
        lambda i: _clip_segment(F.get(part, i), F.get(part, i + 1), extent),
    )).otherwise(F.array().cast(SEG_T))

    def tag(segs_v):
        def one(s, i):
            prev = F.get(segs_v, F.greatest(i - 1, F.lit(0)))
            continues = (i > 0) & prev["keep"] & (prev["t1"] == 1)
            return (F.when(~s["keep"], F.array().cast(TAG_T))
                    .when(continues, F.array(F.struct(s["c1"].alias("v"), F.lit(False).alias("start"))))
                    .otherwise(F.array(F.struct(s["c0"].alias("v"), F.lit(True).alias("start")),
                                       F.struct(s["c1"].alias("v"), F.lit(False).alias("start")))))
        return F.flatten(F.transform(segs_v, one))

    def cut(tagged):
        starts = F.filter(F.transform(tagged, lambda t, i: F.when(t["start"], i).otherwise(F.lit(-1))),
                          lambda i: i >= 0)

        def pieces(st):
            total = F.size(tagged)
            return F.transform(st, lambda s, k: F.transform(
                F.slice(tagged, s + 1, F.coalesce(F.get(st, k + 1), total) - s), lambda t: t["v"]))
        return let(starts, pieces)

    whole = (n >= 2) & F.forall(part, lambda v: _inside(v, extent))
    pieces = F.when(whole, F.array(part)).otherwise(let(segs, lambda sv: let(tag(sv), cut)))
    # Telling structs apart compares each with all others, so it is left to pieces that begin with a repeated vertex.
    return F.filter(pieces, lambda p: (F.get(p, 0) != F.get(p, 1)) | (F.size(F.array_distinct(p)) >= 2))


def clip_lines(parts: Column, extent: Column) -> Column:
    """Cut every part of a line geometry to the square ``[0, E]^2``."""
    return F.flatten(F.transform(parts, lambda p: clip_line_part(p, extent)))


def clip_to_tile(parts: Column, geom_type: Column, extent: Column) -> Column:
    """Remove what lies in the tile's overlap buffer (points filtered, lines cut)."""
    return (
        F.when(geom_type == 1, clip_points(parts, extent))
        .when(geom_type == 2, clip_lines(parts, extent))
        .otherwise(parts)
    )


def multi_type_name(geom_type: Column) -> Column:
    """Promote to a Multi type name: points to MultiPoint, lines to MultiLineString."""
    return (F.when(geom_type == 1, F.lit("MultiPoint"))
            .when(geom_type == 2, F.lit("MultiLineString"))
            .when(geom_type == 3, F.lit("MultiPolygon")))


def map_vertices(parts: Column, fn) -> Column:
    """Apply ``fn(x, y) -> (x', y')`` to every vertex."""
    def one(v):
        x2, y2 = fn(v["x"], v["y"])
        return _xy(x2, y2)
    return F.transform(parts, lambda p: F.transform(p, one))


def sum_coordinate(parts: Column, field: str) -> Column:
    return F.aggregate(F.flatten(parts), F.lit(0.0), lambda acc, v: acc + v[field])


def line_length(parts: Column) -> Column:
    """Summed straight distances between consecutive vertices of each part."""
    def part_len(p):
        return F.aggregate(
            F.sequence(F.lit(1), F.greatest(F.size(p) - 1, F.lit(1))),
            F.lit(0.0),
            lambda acc, i: acc + F.when(
                F.size(p) >= 2,
                F.hypot(F.get(p, i)["x"] - F.get(p, i - 1)["x"],
                        F.get(p, i)["y"] - F.get(p, i - 1)["y"]),
            ).otherwise(F.lit(0.0)),
        )
    return F.aggregate(F.transform(parts, part_len), F.lit(0.0), lambda acc, v: acc + v)


def first_vertex(parts: Column) -> Column:
    return F.get(F.get(parts, 0), 0)
