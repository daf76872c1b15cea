"""Hard negatives, source mixing and the filter audit, on small rows made for the tests."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbside.llm import filter_audit, mixing
from kerbside.llm.hard_negatives import hard_negatives

IDS = st.lists(st.integers(0, 60), unique=True).map(sorted)


# ---------------------------------------------------------------- hard negatives

def _expected_negatives(rows, positives=5, negatives=3):
    known = {r[0]: (r[1], np.floor(256 * np.array(r[2], np.float64)).astype(int)) for r in rows}
    out = []
    for anchor, (label, own) in known.items():
        if anchor % 5:
            continue
        ranked = sorted(((-int(own @ v), key) for key, (_, v) in known.items() if key != anchor))
        for score, positive in [(s, k) for s, k in ranked if known[k][0] == label][:positives]:
            fit = [(s, k) for s, k in ranked if known[k][0] != label and 50 * -score <= 100 * -s <= 95 * -score]
            out += [(anchor, positive, i + 1, key, -score, -s) for i, (s, key) in enumerate(fit[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("stretch", [0.0, 2.0])
def test_hard_negatives_equal_all_scores(spark, stretch):
    random = np.random.default_rng(3)
    centres = random.normal(size=(4, 6))
    rows = [(i, int(random.integers(3)), [float(np.float32(x)) for x in
             (centres[i % 4] + random.normal(size=6) / 3) * np.exp(stretch * random.normal())]) for i in range(300)]
    rows += [(300 + i, 2 - i % 3, rows[5][2]) for i in range(12)]  # equal vectors: ties
    odd = [(400, None, [1.0] * 6), (401, 1, None), (402, 1, [float("nan")] * 6), (403, 1, [None] + [1.0] * 5), (None, 1, [1.0] * 6), (404, 1, [1.0])]
    table = spark.createDataFrame(rows + odd + rows[:7], "vec_id long, label int, embedding array<float>").withColumn("rank", F.lit("x"))
    found = hard_negatives(table, F.col("vec_id") % 5 == 0, sample=40)
    assert sorted(map(tuple, found.collect())) == _expected_negatives(rows)


def test_hard_negatives_of_few_rows(spark):
    schema = "vec_id long, label int, embedding array<float>"
    assert hard_negatives(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    # Zero vectors score 0, which is a share of 0; below 0 there is none.
    rows = [(0, 1, [0.0, 0.0]), (1, 1, [0.0, 0.0]), (2, 2, [1.0, 0.0]), (5, 3, [1.0, 0.0]), (6, 3, [-1.0, 0.0])]
    found = hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == _expected_negatives(rows) == [(0, 1, 1, 2, 0, 0), (0, 1, 2, 5, 0, 0), (0, 1, 3, 6, 0, 0)]


# ---------------------------------------------------------------- mixing

def test_targets_reshare_what_exceeds_a_source():
    found = mixing.targets({"b": 100, "a": 10, None: 1000}, (3, 1, 2), 1.5, 2)
    assert found == {"a": 20.0, "b": 200.0, None: 1665 - 220.0}
    assert mixing.targets({"a": 0, "b": 8}, (1,), 1.0, 2) == {"a": 0.0, "b": 8.0}
    assert mixing.targets({}, (1,), 1.0, 2) == {}


@given(st.integers(1, 500), st.floats(0.01, 0.99), st.integers(1, 500), st.floats(0.01, 0.99), st.floats(0, 1))
def test_transfer_keeps_the_expected_words(a, x, b, y, luck):
    p, q = mixing.transfer(a, x, b, y, luck)
    assert (p in (0, 1) or q in (0, 1)) and 0 <= p <= 1 and 0 <= q <= 1
    assert a * p + b * q == pytest.approx(a * x + b * y)


def test_transfer_keeps_each_chance_on_average():
    found = [mixing.transfer(30, 0.3, 70, 0.6, (i + 0.5) / 10_000) for i in range(10_000)]
    assert np.mean(found, axis=0) == pytest.approx([0.3, 0.6], abs=1e-3)


def test_mix_meets_its_targets_however_the_rows_lie(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 8)  # several levels
    rows = [(i, "x " * (1 + i * 37 % 50), f"s{i % 3}" if i % 7 else None, "own") for i in range(900)]
    rows += [(None, "x x", "s1", "own")] * 3 + [(901, None, "s1", "own"), (902, "", "s0", "own")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    words = F.regexp_count("text", F.lit("x"))
    mixed = [mixing.mix(t, words, ["doc_id", "copies"], (3, 1, 2), 1.5).collect() for t in (table.repartition(5), table.coalesce(1))]
    assert sorted(map(str, mixed[0])) == sorted(map(str, mixed[1]))
    assert Counter(r["doc_id"] for r in mixed[0]) == Counter(r[0] for r in rows)
    for source in ("s0", "s1", "s2", None):
        own = [r for r in mixed[0] if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 25
        assert {r["copies"] for r in own} <= {0, 1, 2}


def test_mix_of_no_rows_and_the_mix_itself(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.mix(spark.createDataFrame([], schema), F.length("text"), ["doc_id"]).collect() == []
    table = spark.createDataFrame([(1, "abc", "a"), (2, "de", "a")], schema)
    taken = mixing.taken(mixing.mix(table, F.length("text"), ["doc_id", "text"], share=2.0)).select("doc_id", "text").collect()
    assert sorted(map(tuple, taken)) == [(1, "abc"), (1, "abc"), (2, "de"), (2, "de")]


# ---------------------------------------------------------------- filter audit

@given(IDS, IDS, IDS)
def test_merged_lists_equal_sets(a, b, c):
    assert filter_audit.union([a, b, c]) == sorted({*a, *b, *c})
    assert filter_audit.difference(a, b) == sorted({*a} - {*b})


def test_audit_equals_applying_each_order(spark):
    random = np.random.default_rng(5)
    rows = [(["x", "y", None, ""][i % 4], *(bool(b) for b in random.random(4) < 0.4), "z") for i in range(400)]
    rows += [("only", None, False, True, None, "z")] + rows[:3]
    table = spark.createDataFrame(rows, "lang string, a boolean, b boolean, c boolean, good boolean, part string")
    found = filter_audit.audit(table, F.col("lang"), {n: F.col(n.lower()) for n in "ABC"}, {"good_lost": F.col("good")})
    expected, shares = {}, Counter()
    for part in ("x", "y", "", "only"):
        own = [r for r in rows if (r[0] or "") == part]
        for order in permutations("ABC"):
            left = list(range(len(own)))
            for step, name in enumerate(order):
                fails = {i for i, r in enumerate(own) if r["ABC".index(name) + 1]}
                gone = [i for i in left if i in fails]
                left = [i for i in left if i not in fails]
                alone = sum(1 for i in fails if sum(map(bool, own[i][1:4])) == 1)
                expected[part, "".join(order), step + 1] = [len(left), len(gone), len(fails) - len(gone), alone, sum(bool(own[i][4]) for i in gone)]
                shares[part, name] += len(gone)
    assert {tuple(r[:3]): list(r[3:]) for r in found.collect()} == {k: [*v, shares[k[0], k[1][k[2] - 1]]] for k, v in expected.items()}
    assert filter_audit.audit(table.limit(0), F.col("lang"), {"A": F.col("a")}, {}).collect() == []


def test_repeats_are_later_rows_of_equal_content(spark):
    rows = [(3, "a"), (1, "a"), (2, "b"), (None, "a"), (1, "a"), (4, "b"), (None, "c")]
    found = filter_audit.with_repeats(spark.createDataFrame(rows, "doc_id long, text string"), "text")
    assert sorted((str(r["doc_id"]), r["text"], r["repeats"]) for r in found.collect()) == [
        ("1", "a", False), ("1", "a", False), ("2", "b", False), ("3", "a", True), ("4", "b", True), ("None", "a", False), ("None", "c", False)]
