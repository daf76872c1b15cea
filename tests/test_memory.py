"""What a Python worker holds at once does not follow the size of the batches it is given."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import types as T
from kerbside.sources.mvt import decode_tile, tile_class
from kerbside.sources.tiles import _ARROW_SCHEMA, _decoder

MB = 1 << 20


def test_decoder_takes_few_bodies_at_a_time():
    """Made-up answers of 100 kB each; none of them is a tile."""
    n = 640
    batch = pa.RecordBatch.from_pydict({"fetch_id": list(range(n)), "status": pa.array([404] * n, pa.int32()), "body": [bytes(100_000)] * n,
                                        "error": pa.array([None] * n, pa.string())})
    tracemalloc.start()
    try:
        rows = sum(b.num_rows for b in _decoder(None, (), _ARROW_SCHEMA)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == n and peak < 20 * MB


def _tile(features: int) -> bytes:
    """A made-up tile whose features have six attributes each, the first key twice."""
    tile = tile_class()()
    layer = tile.layers.add(name=b"image", keys=[b"abcde"[i:i + 1] for i in range(5)])
    for i in range(6):
        layer.values.add(int_value=i)
    for i in range(features):
        layer.features.add(id=i, type=1, tags=[0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 0, 5], geometry=[bytes([9, 2, 2])])
    return tile.SerializeToString()


def test_decoder_holds_features_in_arrays():
    n = 20_000
    batch = pa.RecordBatch.from_pydict({"fetch_id": [1], "status": pa.array([200], pa.int32()), "body": [_tile(n)], "error": pa.array([None], pa.string())})
    tracemalloc.start()
    try:
        found = list(_decoder(None, (), _ARROW_SCHEMA)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(b.num_rows for b in found) == n + 1 and peak < 16 * MB
    assert found[0]["attributes"][1].as_py() == [("a", "5"), ("b", "1"), ("c", "2"), ("d", "3"), ("e", "4")]
    assert next(decode_tile(_tile(1)))[7] == {"a": "5", "b": "1", "c": "2", "d": "3", "e": "4"}


class _Requests:
    """Stands in for a request table and gives the function that runs in its tasks."""

    schema, columns = T.StructType([T.StructField("url", T.StringType()), T.StructField("key", T.StringType())]), ["url", "key"]

    def repartition(self, partitions):
        return self

    def mapInArrow(self, run, schema):
        return run


class _Answers:
    def get(self, url, key):
        return 200, bytes(bytearray(100_000)), None
