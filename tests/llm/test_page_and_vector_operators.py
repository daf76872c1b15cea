"""Archives, address rules and vector search, against exact round trips and brute force."""

import base64
import gzip
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from kerbside.llm import queries, url_filter, vector_search, warc


def test_archive_round_trip(spark, tmp_path):
    rows = [(3, "http://a.example/x", "<p>same</p>"), (1, "http://b.example/\r\ny", "<p>same</p>"), (2, None, None), (4, "u", ""),
            (5, "u", "WARC/1.1\r\n\r\n"), (6, "u", "é🙂" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1)).repartition(3)
    folder = str(tmp_path / "archive")
    warc.write_archive(pages, folder)
    chunks = warc.read_archive(spark, folder, chunk_bytes=1000)
    got = {r["page_id"]: r for r in warc.payloads(chunks).collect()}
    first = {}
    for key, _, html in sorted(rows):
        data = (html or "").encode()
        response = first.setdefault(data, key)
        found = got[key]
        assert (found["payload_bytes"], found["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (found["record_type"], found["refers_to"]) == (("response", None) if response == key else ("revisit", response))
    parts = chunks.where("record_id = 6").orderBy("chunk").collect()
    assert b"".join(r["data"] for r in parts).decode() == rows[-1][2] and max(len(r["data"]) for r in parts) == 1000
    raw = gzip.open(next((tmp_path / "archive").glob("*.warc.gz"))).read()
    assert raw.startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_other_peoples_archives(spark, tmp_path):
    """Records of several kinds with made-up ids, one file packed and one plain."""
    def record(kind, key, content, kind_of_content, *more):
        lines = [f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{key}>", *more, f"Content-Type: {kind_of_content}", f"Content-Length: {len(content)}"]
        return "\r\n".join([*lines, "", ""]).encode() + content + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    packed = [record("warcinfo", "a", b"software: x\r\n", "application/warc-fields"), record("request", "b", b"GET / HTTP/1.1\r\nHost: x\r\n\r\n", "application/http; msgtype=request"),
              record("response", "c", http + b"hello", "application/http; msgtype=response", "WARC-Target-URI: http://x/"),
              record("revisit", "d", http, "application/http; msgtype=response", "WARC-Refers-To: <urn:uuid:c>", "WARC-Payload-Digest: sha1:ABC")]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, packed)))
    (tmp_path / "two.warc").write_bytes(record("resource", "e", b"plain", "text/plain") + record("metadata", "f", b"", "text/plain"))
    (tmp_path / "notes.txt").write_text("no archive")
    found = {r["record_id"]: (r["record_type"], r["refers_to"], bytes(r["data"])) for r in warc.read_archive(spark, str(tmp_path)).collect()}
    assert found == {"urn:uuid:a": ("warcinfo", None, b"software: x\r\n"), "urn:uuid:b": ("request", None, b""), "urn:uuid:c": ("response", None, b"hello"),
                     "urn:uuid:d": ("revisit", "urn:uuid:c", b""), "urn:uuid:e": ("resource", None, b"plain"), "urn:uuid:f": ("metadata", None, b"")}


def test_archive_without_pages_and_with_least_bytes(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    warc.write_archive(pages.where("false"), str(tmp_path / "none"))
    assert warc.payloads(warc.read_archive(spark, str(tmp_path / "none"))).count() == 0
    warc.write_archive(pages, str(tmp_path / "small"), least_bytes=3)
    assert warc.read_archive(spark, str(tmp_path / "small")).where("record_type = 'revisit'").count() == 0


def test_longest_rule_wins(spark):
    urls = {1: ("http://A.Example.org/es/1?x#y", "a.example.org", "/es/1", "example.org/es/", "block"),
            2: ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
            3: ("https://other.org/en/12", "other.org", "/en/12", "org/", "allow"),
            4: ("https://notexample.com/de/", "notexample.com", "/de/", "com/de/", "block"),
            5: (None, "", "", None, "allow"), 6: ("no scheme", "", "", None, "allow"), 7: ("x://h.net?q=/a", "h.net", "", None, "allow"),
            8: ("x://a.org", "a.org", "", None, "allow")}
    pages = spark.createDataFrame([(k, v[0]) for k, v in urls.items()], "page_id long, url string").withColumn("host", F.lit(1)).withColumn("n", F.lit(1))
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, queries.ALLOWED, queries.BLOCKED).collect()}
    assert got == {k: v[1:] for k, v in urls.items()}
    assert url_filter.judge_urls(pages.where("false"), queries.ALLOWED, queries.BLOCKED).count() == 0


def test_templates_take_over_where_no_rule_fits(spark):
    rows = [(i, f"http://site{i % 5}.com/{'de' if i % 2 else 'fr'}/{i}") for i in range(400)]
    rows += [(1000 + i, f"http://free.net/{'de' if i % 2 else 'fr'}/{i}") for i in range(100)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = url_filter.judge_urls(pages, ["com/fr/"], ["com/de/"]).where("rule is null").collect()
    assert len(found) == 100 and all(r["verdict"] == ("block" if "/de/" in r["path"] else "allow") for r in found)


def test_templates_reach_down_to_the_last_segment(spark):
    """Sites whose paths differ in their sixth segment only, and one path of 300 segments."""
    def path(i):
        return f"a/b/c/d/e/{'bad' if i % 2 else 'good'}/{i}"
    rows = [(i, f"http://site.com/{path(i)}") for i in range(400)] + [(1000 + i, f"http://free.net/{path(i)}") for i in range(100)]
    rows += [(2000, "http://free.net/" + "/".join("abc"[i % 3] for i in range(300)))]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = url_filter.judge_urls(pages, ["site.com/a/b/c/d/e/good/"], ["site.com/a/b/c/d/e/bad/"]).where("rule is null").collect()
    assert len(found) == 101 and all(r["verdict"] == ("block" if "/bad/" in r["path"] else "allow") for r in found)
    assert next(r["template"] for r in found if r["page_id"] == 2000).count("/") == 300


def _exact(vectors, asked, most):
    keys, values = list(vectors), vector_search.unit(np.array(list(vectors.values())))
    found = {}
    for key in asked:
        scores = values @ values[keys.index(key)]
        found[key] = [k for _, k in sorted((-round(float(s), 12), k) for s, k in zip(scores, keys) if k != key)[:most]]
    return found


def test_vector_search_recall_ties_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=16).tolist() for i in range(600)}
    vectors |= {1000 + i: vectors[0] for i in range(300)}  # one very common vector
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None, *[1.0] * 15]), (2200, [1.0]), (2250, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").withColumn("cell", F.lit("x")).withColumn("rank", F.lit(1))
    got = vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0, neighbours=5).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    expected = _exact(vectors, [k for k in vectors if k % 50 == 0], 5)
    assert found.keys() == expected.keys() and all(len(v) == 5 for v in found.values())
    assert sum(len(set(found[k]) & set(expected[k])) for k in expected) >= 0.9 * 5 * len(expected)
    assert found[0] == [1000, 1001, 1002, 1003, 1004] and found[1000] == [0, 1001, 1002, 1003, 1004]


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in got] == [(1, 1), (2, 2)]
    assert vector_search.nearest_vectors(few.where("false"), F.col("vec_id") == 0).count() == 0


def test_random_cells_are_visited_by_distance():
    rng = random.Random(1)
    sample = vector_search.unit(np.array([[rng.gauss(0, 1) for _ in range(8)] for _ in range(500)]))
    index = vector_search.MultiIndex(sample, 4)
    index.sizes = dict.fromkeys(range(16), 1)
    left, right = (vector_search._nearest(sample[0][s], c) for s, c in ((slice(4), index.left), (slice(4, 8), index.right)))
    order = list(index.visited(sample[0], 1.0))
    distances = [left[c // 4] + right[c % 4] for c in order]
    assert sorted(order) == list(range(16)) and distances == sorted(distances)


def test_scaled_vectors_tie(spark):
    """Vectors of one direction are equally near, whatever their lengths."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=24)
    vectors = [(0, rng.normal(size=24).tolist()), *((i, (base * rng.uniform(0.01, 90)).tolist()) for i in range(1, 60))]
    got = vector_search.nearest_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).orderBy("rank")
    assert [r["vec_id"] for r in got.collect()] == [1, 2, 3, 4, 5]


def test_clustered_vectors_need_few_visits():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    clustered = vector_search.unit(np.repeat(centres, 50, axis=0) + 0.05 * rng.normal(size=(2000, 16)))
    spread = vector_search.unit(rng.normal(size=(2000, 16)))
    small, large = (vector_search.MultiIndex(v, 16).share_for(0.95, 5, v) for v in (clustered, spread))
    assert small < 0.1 < large <= 1
    assert vector_search.MultiIndex(spread[:1], 16).share_for(0.95, 5, spread[:1]) == 1.0
