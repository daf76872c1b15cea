"""Vector tile payloads: decoding into feature rows on the executors.

``decode_tiles`` runs the per-tile protobuf decode inside ``mapInArrow`` (Arrow
batches in and out, no per-row serialisation through Spark). Each input tile
yields one *tile row* (``feature_index`` null) carrying its outcome and layer
summary, plus one row per feature of the requested layers. Everything after the
decode (clipping, georeferencing, reprojection, filters) is Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions.text import TOKEN_MASK, TOKEN_PATTERN
from kerbside.sources.mvt import TileError, json_error_message, read_layers

# Layers each tile dataset asks for.
TILE_LAYERS = {
    "coverage": ("sequence", "image"),
    "detections": ("point",),
    "signs": ("traffic_sign",),
}

VERTEX_T = T.StructType([T.StructField("x", T.LongType()), T.StructField("y", T.LongType())])
LAYER_SUMMARY_T = T.StructType([T.StructField("features", T.IntegerType()),
                                T.StructField("extent", T.IntegerType())])

DECODED_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("tile_features", T.IntegerType()),
    T.StructField("tile_layers", T.MapType(T.StringType(), LAYER_SUMMARY_T)),
    T.StructField("layer", T.StringType()),
    T.StructField("layer_index", T.IntegerType()),
    T.StructField("feature_index", T.IntegerType()),
    T.StructField("extent", T.IntegerType()),
    T.StructField("feature_id", T.DecimalType(20, 0)),
    T.StructField("geom_type", T.IntegerType()),
    T.StructField("parts", T.ArrayType(T.ArrayType(VERTEX_T))),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
])

_ARROW_SCHEMA = pa.schema([
    ("fetch_id", pa.int64()),
    ("state", pa.string()),
    ("reason", pa.string()),
    ("error", pa.string()),
    ("tile_features", pa.int32()),
    ("tile_layers", pa.map_(pa.string(), pa.struct([("features", pa.int32()), ("extent", pa.int32())]))),
    ("layer", pa.string()),
    ("layer_index", pa.int32()),
    ("feature_index", pa.int32()),
    ("extent", pa.int32()),
    ("feature_id", pa.decimal128(20, 0)),
    ("geom_type", pa.int32()),
    ("parts", pa.list_(pa.list_(pa.struct([("x", pa.int64()), ("y", pa.int64())])))),
    ("attributes", pa.map_(pa.string(), pa.string())),
])

_FLUSH_ROWS = 8192
# Bodies turned into Python values at a time; a batch may hold thousands.
_TAKEN_ROWS = 64
# Columns that only tile rows have, and those that all features of a layer share.
_OF_TILE = ("reason", "error", "tile_features", "tile_layers")
_OF_LAYER = ("layer", "layer_index", "extent")


def _tile_outcome(status, body, error):
    """(state, reason, error text) before decoding; state None means decode it."""
    if status is None:
        return "failed", "no_response", error or "no response"
    if not 200 <= status <= 299:
        return "failed", "http_status", error or f"HTTP {status}"
    if body is None:
        return "failed", "unreadable", error or "no body"
    msg = json_error_message(body)
    if msg is not None:
        return "failed", "error_document", f"error document: {msg}"
    return None, None, None


def _decoder(layers_by_dataset: Mapping[str, Sequence[str]] | None, carry: Sequence[str],
             arrow_schema: pa.Schema):
    wanted = None if layers_by_dataset is None else {k: frozenset(v) for k, v in layers_by_dataset.items()}
    types = {f.name: f.type for f in arrow_schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Values are kept once a tile or layer, and features in arrays, one of each kind a layer.
        # Rows name their tile and layer by place; a tile row has no layer (-1).
        kept, arrays, sizes = {}, {}, {}

        def clear():
            kept.update({n: [] for n in types})
            arrays.update({n: [] for n in ("tile", "layer", "feature", "x", "y", "parts", "rows", "keys", "values", "attributes")})
            sizes.update(dict.fromkeys(("rows", "x", "parts", "attributes"), 0))

        def add_rows(layer, feature, part_stops, attribute_stops):
            for name, values in (("tile", np.full(len(feature), len(kept["fetch_id"]) - 1)), ("layer", np.full(len(feature), layer)),
                                 ("feature", feature), ("rows", part_stops + sizes["parts"]),
                                 ("attributes", attribute_stops + sizes["attributes"])):
                arrays[name].append(values)
            sizes["rows"] += len(feature)

        def add_layer(name, li, extent, features, geometry):
            x, y, part_stops, feature_stops = geometry
            add_rows(len(kept["layer"]), np.arange(len(features.ids)), feature_stops, features.attribute_stops)
            for column, value in zip(_OF_LAYER, (name, li, extent)):
                kept[column].append(value)
            kept["feature_id"] += features.ids
            kept["geom_type"] += features.types
            for column, texts, places in (("keys", features.keys, features.attributes[:, 0]), ("values", features.values, features.attributes[:, 1])):
                arrays[column].append(pa.array(texts, pa.string()).take(pa.array(places)))
            for column, values in (("x", x), ("y", y), ("parts", part_stops + sizes["x"])):
                arrays[column].append(values)
            sizes["x"] += len(x)
            sizes["parts"] += len(part_stops)
            sizes["attributes"] += len(features.attributes)

        def flush():
            def joined(name):
                return np.concatenate([np.zeros(0, np.int64), *arrays[name]])

            def stops(name):
                return pa.array(np.concatenate([np.zeros(1, np.int64), *arrays[name]]).astype(np.int32))

            layer = joined("layer")
            of_tile = layer < 0
            tile, tile_row = pa.array(joined("tile")), pa.array(joined("tile"), mask=~of_tile)
            feature_row = pa.array(np.cumsum(~of_tile) - 1, mask=of_tile)
            vertices = pa.StructArray.from_arrays([pa.array(joined("x")), pa.array(joined("y"))], names=["x", "y"])
            no_feature = pa.array(of_tile)
            columns = {
                "parts": pa.ListArray.from_arrays(stops("rows"), pa.ListArray.from_arrays(stops("parts"), vertices), mask=no_feature),
                "attributes": pa.MapArray.from_arrays(stops("attributes"), *(
                    pa.concat_arrays([pa.array([], pa.string()), *arrays[n]]) for n in ("keys", "values")), mask=no_feature),
                "feature_index": pa.array(joined("feature"), pa.int32(), mask=of_tile),
                "feature_id": pa.array(kept["feature_id"], pa.uint64()).cast(types["feature_id"]).take(feature_row),
                "geom_type": pa.array(kept["geom_type"], types["geom_type"]).take(feature_row)}
            for name in types.keys() - columns.keys():
                place = pa.array(layer, mask=of_tile) if name in _OF_LAYER else tile_row if name in _OF_TILE else tile
                columns[name] = pa.array(kept[name], types[name]).take(place)
            clear()
            return pa.RecordBatch.from_arrays([columns[n] for n in types], schema=arrow_schema)

        clear()
        for part in (batch.slice(at, _TAKEN_ROWS) for batch in batches for at in range(0, batch.num_rows, _TAKEN_ROWS)):
            d = part.to_pydict()
            datasets = d.get("_layers_of") or [None] * part.num_rows
            for i, (fid, status, body, err, ds) in enumerate(
                    zip(d["fetch_id"], d["status"], d["body"], d["error"], datasets)):
                carried = {c: d[c][i] for c in carry}
                state, reason, text = _tile_outcome(status, body, err)
                text = text and re.sub(TOKEN_PATTERN, TOKEN_MASK, text)
                layers, summary = [], {}
                if state is None:
                    layer_filter = None if wanted is None else wanted.get(ds, frozenset())
                    try:
                        for layer in read_layers(body):
                            name, _, extent, features, _ = layer
                            summary.setdefault(name, {"features": 0, "extent": extent})["features"] += len(features.ids)
                            if layer_filter is None or name in layer_filter:
                                layers.append(layer)
                        state = "ok" if any(s["features"] for s in summary.values()) else "empty"
                    except TileError as exc:
                        state, reason, text, layers, summary = "failed", "unreadable", str(exc), [], {}
                row = {"fetch_id": fid, "state": state, "reason": reason, "error": text,
                       "tile_features": sum(s["features"] for s in summary.values()), "tile_layers": list(summary.items())}
                for name, value in (row | carried).items():
                    kept[name].append(value)
                none = np.zeros(1, np.int64)
                add_rows(-1, none, none, none)
                for layer in layers:
                    add_layer(*layer)
                if sizes["rows"] >= _FLUSH_ROWS or sizes["x"] >= 8 * _FLUSH_ROWS:
                    yield flush()
        if sizes["rows"]:
            yield flush()

    return run


def decode_tiles(payloads: DataFrame, layers_by_dataset: Mapping[str, Sequence[str]] | None = None,
                 carry: Sequence[str] = ()) -> DataFrame:
    """Decode tile bodies on the executors.

    ``layers_by_dataset`` limits the feature rows to each dataset's layers
    (filters cannot pass through ``mapInArrow``, so the decoder takes them);
    None keeps every layer. ``carry`` columns of the payload (for example the
    tile address and run day) are copied onto every output row, so no join back
    to the payloads is needed. The tile row of every input is always emitted.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    base = ("fetch_id", "status", "body", "error")
    cols = [F.col(c) for c in base] + [F.col(c) for c in carry if c not in base]
    carry = [c for c in carry if c not in DECODED_SCHEMA.names]
    if layers_by_dataset is not None:
        cols.append(F.col("dataset").alias("_layers_of"))
    sel = payloads.select(*cols)
    extra = [payloads.schema[c] for c in carry]
    spark_schema = T.StructType(list(DECODED_SCHEMA.fields) + [T.StructField(f.name, f.dataType) for f in extra])
    arrow_schema = pa.schema(list(_ARROW_SCHEMA) + [pa.field(f.name, to_arrow_type(f.dataType)) for f in extra])
    return sel.mapInArrow(_decoder(layers_by_dataset, carry, arrow_schema), spark_schema)


def tile_rows(decoded: DataFrame) -> DataFrame:
    """One row per tile: ``fetch_id, state, reason, error, tile_features, tile_layers`` and carried columns."""
    return decoded.where(F.col("feature_index").isNull()).drop(
        "layer", "layer_index", "feature_index", "extent", "feature_id", "geom_type", "parts", "attributes")


def feature_rows(decoded: DataFrame) -> DataFrame:
    """One row per decoded feature (tiles that decoded)."""
    return decoded.where(F.col("feature_index").isNotNull()).drop("reason", "error", "tile_features", "tile_layers")


def attribute_long(name: str) -> F.Column:
    """A numeric attribute as bigint (integers, or floats holding whole numbers)."""
    text = F.col("attributes")[name]
    return F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint"))
