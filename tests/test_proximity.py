"""Chains, revisits and nearby images compared with plain Python, on made-up points and on the tables."""

import math
import random

import pytest

from kerbside.operators.proximity import chained
from kerbside.operators.revisits import FEW, _blocks, first_visits
from kerbside.plans import common as C
from kerbside.plans import spatial_queries as SQ

YEAR = 365 * 86_400_000


def _first_visits(images, max_m=10.0, max_turn=30.0, min_ms=YEAR):
    found = {}
    for a in images:
        older = []
        for b in images:
            turned = (a["angle"] - b["angle"]) % 360
            if (a["at"] - b["at"] >= min_ms and math.hypot(a["x"] - b["x"], a["y"] - b["y"]) <= max_m
                    and min(turned, 360 - turned) <= max_turn):
                older.append((b["at"], b["id"]))
        if older:
            found[a["id"]] = (min(older)[1], a["at"] - min(older)[0])
    return found


def _rows(result):
    rows = result.collect()
    assert len({r["after_id"] for r in rows}) == len(rows)
    return {r["after_id"]: (r["before_id"], r["gap_ms"]) for r in rows}


@pytest.mark.parametrize("max_turn", [30.0, 47.0, 180.0])
def test_first_visits_on_crowded_streets(spark, max_turn):
    """Positions and directions on whole numbers give ties and points exactly at the limits."""
    draw = random.Random(7)
    images = [{"id": str(i), "at": draw.randrange(12) * YEAR // 3, "angle": float(draw.choice([-10, 0, 20, 30, 60, 350, 360, draw.randrange(360)])),
               "x": float(draw.randrange(-20, 40)), "y": float(draw.randrange(0, 15))} for i in range(600)]
    df = spark.createDataFrame(images, "id string, at bigint, angle double, x double, y double")
    assert _rows(first_visits(df, 10.0, max_turn, YEAR)) == _first_visits(images, max_turn=max_turn)
    assert first_visits(df.where("false"), 10.0, max_turn, YEAR).count() == 0


def test_chains_of_crowded_points(spark):
    """A dense spot, a long chain, repeated positions, and points that lack a key or a position."""
    draw = random.Random(3)
    places = [(draw.uniform(0, 150), draw.uniform(0, 150)) for _ in range(250)]
    places += [(500 + draw.random(), 500 + draw.random()) for _ in range(200)] + [(1000.0 + 10 * i, -50.0) for i in range(40)] + [(0.0, 900.0)] * 3
    points = [(f"p{i}", draw.choice("ab") if i < 250 else "a", x, y) for i, (x, y) in enumerate(places)]
    points += [("lone1", None, 500.5, 500.5), ("lone2", None, 500.5, 500.5), ("lost", "a", None, None)]
    group = {p[0]: {p[0]} for p in points}
    for i, kind, x, y in points:
        for j, other, x2, y2 in points:
            if kind and x is not None and kind == other and x2 is not None and group[i] is not group[j] and math.hypot(x - x2, y - y2) <= 10:
                group[i] |= group[j]
                for member in group[j]:
                    group[member] = group[i]
    got = chained(spark.createDataFrame(points, "id string, kind string, x double, y double"), 10.0, ["kind"]).collect()
    assert {r["id"]: (r["group_id"], r["size"]) for r in got} == {i: (min(g), len(g)) for i, g in group.items()}
    assert len(got) == len(points)


def test_images_near_features_brute_force(spark, small):
    def points(dataset):
        return C.with_lambert93(C.day_points(spark, small, dataset, SQ.DAY, ("lon", "lat"))).select("area_id", "id", "x", "y").collect()

    images = points("images")
    want = {(f.area_id, f.id): sum(i.area_id == f.area_id and math.hypot(i.x - f.x, i.y - f.y) <= 25 for i in images) for f in points("map_features")}
    assert {(r.area_id, r.feature_id): r.images for r in SQ.images_near_features(spark, small).collect()} == want


def test_first_visits_moves_few_copies_of_scattered_images(spark):
    """Each image of a street goes to the blocks within reach, not to every neighbouring cell."""
    street = spark.range(2000).selectExpr("cast(id as string) id", "id * 86400000 at", "double(id % 360) angle", "id * 7.0D x", "0D y")
    assert _blocks(street, 10.0).count() < 4 * 2000


def test_first_visits_in_a_crowded_block_beside_a_quiet_one(spark):
    """The block from 0 to 40 m has too many images to compare them all; its neighbour has few."""
    draw = random.Random(5)
    images = [{"id": str(i), "at": draw.randrange(9) * YEAR // 2, "angle": float(draw.randrange(360)),
               "x": float(draw.randrange(0, 40) if i < 3 * FEW else draw.randrange(40, 80)), "y": float(draw.randrange(0, 20))} for i in range(3 * FEW + 40)]
    df = spark.createDataFrame(images, "id string, at bigint, angle double, x double, y double")
    assert {r[0] > FEW for r in _blocks(df, 10.0).select("_near").collect()} == {True, False}
    assert _rows(first_visits(df, 10.0, 30.0, YEAR)) == _first_visits(images)
