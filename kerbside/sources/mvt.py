"""Decoding of Mapbox Vector Tile 2.1 bodies into flat feature records.

The message layout follows the public Vector Tile Specification 2.1:

    Tile    3: layers
    Layer   1: name, 2: features, 3: keys, 4: values, 5: extent (default 4096), 15: version
    Feature 1: id (uint64), 2: tags (packed key/value index pairs), 3: type, 4: geometry (packed)
    Value   1: string, 2: float, 3: double, 4: int64, 5: uint64, 6: sint64, 7: bool

The schema is built in code with the protobuf runtime, so no generated module or
compiler is needed. This module is a per-row helper used inside ``mapInArrow``.
"""

from __future__ import annotations

import json
from itertools import chain
from typing import NamedTuple

import numpy as np
from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

DEFAULT_EXTENT = 4096

# Geometry command ids (low three bits of a command integer).
CMD_MOVE_TO, CMD_LINE_TO, CMD_CLOSE_PATH = 1, 2, 7


def _build_tile_class():
    fdp = descriptor_pb2.FileDescriptorProto(name="kerbside_vector_tile.proto", package="kerbside_vt",
                                             syntax="proto2")
    F = descriptor_pb2.FieldDescriptorProto
    opt, rep = F.LABEL_OPTIONAL, F.LABEL_REPEATED

    value = fdp.message_type.add(name="Value")
    for name, num, typ in [("string_value", 1, F.TYPE_STRING), ("float_value", 2, F.TYPE_FLOAT),
                           ("double_value", 3, F.TYPE_DOUBLE), ("int_value", 4, F.TYPE_INT64),
                           ("uint_value", 5, F.TYPE_UINT64), ("sint_value", 6, F.TYPE_SINT64),
                           ("bool_value", 7, F.TYPE_BOOL)]:
        value.field.add(name=name, number=num, type=typ, label=opt)

    feature = fdp.message_type.add(name="Feature")
    feature.field.add(name="id", number=1, type=F.TYPE_UINT64, label=opt)
    feature.field.add(name="tags", number=2, type=F.TYPE_UINT32, label=rep)
    feature.field.add(name="type", number=3, type=F.TYPE_UINT32, label=opt)
    # Packed numbers are bytes on the wire; a whole layer's are decoded together.
    feature.field.add(name="geometry", number=4, type=F.TYPE_BYTES, label=rep)

    layer = fdp.message_type.add(name="Layer")
    layer.field.add(name="version", number=15, type=F.TYPE_UINT32, label=opt)
    layer.field.add(name="name", number=1, type=F.TYPE_BYTES, label=opt)
    layer.field.add(name="features", number=2, type=F.TYPE_MESSAGE, label=rep, type_name=".kerbside_vt.Feature")
    layer.field.add(name="keys", number=3, type=F.TYPE_BYTES, label=rep)
    layer.field.add(name="values", number=4, type=F.TYPE_MESSAGE, label=rep, type_name=".kerbside_vt.Value")
    layer.field.add(name="extent", number=5, type=F.TYPE_UINT32, label=opt, default_value=str(DEFAULT_EXTENT))

    tile = fdp.message_type.add(name="Tile")
    tile.field.add(name="layers", number=3, type=F.TYPE_MESSAGE, label=rep, type_name=".kerbside_vt.Layer")

    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("kerbside_vt.Tile"))


_TILE = None


def tile_class():
    global _TILE
    if _TILE is None:
        _TILE = _build_tile_class()
    return _TILE


class TileError(ValueError):
    """A body that is not a decodable vector tile."""


class Features(NamedTuple):
    """The features of a layer, column by column. Attributes name their texts by place, as most texts recur."""

    ids: list[int | None]
    types: list[int]
    keys: list[str]
    values: list[str | None]
    attributes: np.ndarray  # key and value of every attribute, as places in ``keys`` and ``values``
    attribute_stops: np.ndarray  # where each feature stops among them


def value_text(v) -> str | None:
    """A tile attribute value as text: the decimal digits of integers, the
    shortest round-trip form of floats and doubles, ``true``/``false``."""
    for field, value in v.ListFields():
        if field.number == 1:
            try:
                return value.decode() if isinstance(value, bytes) else value
            except UnicodeDecodeError as exc:
                raise TileError(f"attribute text is not UTF-8: {exc.reason}") from exc
        if field.number == 2:
            return str(np.float32(value))
        return ("true" if value else "false") if field.number == 7 else repr(value)
    return None


def _attributes(tags: list, keys: list[str], values: list) -> tuple[np.ndarray, np.ndarray]:
    """Key and value places of all features' attributes, and where each feature stops among them.

    Of a key that a feature repeats, the last value counts.
    """
    counts = np.array([len(t) for t in tags], np.int64)
    flat = np.fromiter(chain.from_iterable(tags), np.int64, counts.sum())
    odd = np.flatnonzero(counts % 2)
    pairs = flat[:counts[:odd[0]].sum() if odd.size else None].reshape(-1, 2)
    if (pairs >= (len(keys), len(values))).any():
        raise TileError("tag index out of range")
    if odd.size:
        raise TileError("odd number of tag indices")
    counts //= 2
    if len(pairs):
        place = {}
        same = np.array([place.setdefault(k, i) for i, k in enumerate(keys)])
        feature = np.repeat(np.arange(len(counts)), counts)
        slot = feature * len(keys) + same[pairs[:, 0]]
        found, first = np.unique(slot, return_index=True)
        if len(found) < len(slot):
            last = len(slot) - 1 - np.unique(slot[::-1], return_index=True)[1]
            order = first.argsort()
            pairs = np.stack([pairs[first[order], 0], pairs[last[order], 1]], axis=1)
            counts = np.bincount(feature[first], minlength=len(counts))
    return pairs, np.cumsum(counts)


def _varints(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit numbers packed in ``data``, and how many of them lie before each of the ``ends``."""
    raw = np.frombuffer(data, np.uint8)
    last = np.flatnonzero(raw < 128)
    starts = np.concatenate(([0], last[:-1] + 1))[:len(last)]
    lengths = last - starts + 1
    if len(raw) and (raw[ends[ends > 0] - 1] > 127).any() or (lengths > 10).any():
        raise TileError("geometry holds an unfinished number")
    shift = 7 * (np.arange(len(raw)) - np.repeat(starts, lengths)).astype(np.uint64)
    values = np.add.reduceat((raw & 127).astype(np.uint64) << shift, starts) if len(raw) else np.zeros(0, np.uint64)
    return (values & np.uint64(0xFFFFFFFF)).astype(np.int64), np.searchsorted(last, ends)


def _commands(values: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, ...]:
    """Place, kind, count and feature of every command, in order. All features are read side by side, a command at a time."""
    at, found = np.concatenate(([0], stops[:-1]))[:len(stops)], [np.zeros((4, 0), np.int64)]
    live = np.flatnonzero(at < stops)
    while live.size:
        kind, count = values[at[live]] & 7, values[at[live]] >> 3
        if not np.isin(kind, (CMD_MOVE_TO, CMD_LINE_TO, CMD_CLOSE_PATH)).all():
            raise TileError("unknown geometry command")
        after = at[live] + 1 + 2 * np.where(kind == CMD_CLOSE_PATH, 0, count)
        if (after > stops[live]).any():
            raise TileError("geometry command runs past its parameters")
        found.append(np.stack([at[live], kind, count, live]))
        at[live] = after
        live = live[after < stops[live]]
    commands = np.concatenate(found, axis=1)
    return tuple(commands[:, commands[0].argsort()])


def decode_geometry(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Decode the command streams of a layer's features: ``x, y`` of all vertices, where each part stops
    among them, and where each feature stops among the parts.

    Every MoveTo vertex opens a part (so a multi-point has one part per point);
    LineTo vertices extend the open part; ClosePath repeats a ring's first
    vertex. The cursor carries across parts, as the specification requires.
    """
    values, stops = _varints(b"".join(packed), np.cumsum([len(p) for p in packed], dtype=np.int64))
    place, kind, count, feature = _commands(values, stops)
    count = np.where(kind == CMD_CLOSE_PATH, 1, count)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    place, kind, feature = (np.repeat(c, count) for c in (place, kind, feature))
    moves, closes = kind == CMD_MOVE_TO, kind == CMD_CLOSE_PATH
    first = np.flatnonzero(np.diff(feature, prepend=-1))
    if not moves[first].all():
        raise TileError("a line or ring has no MoveTo before it")

    part_starts, part = np.flatnonzero(moves), np.cumsum(moves) - 1
    of_feature = np.repeat(first, np.diff(first, append=len(feature)))

    def positions(offset: int) -> np.ndarray:
        steps = np.where(closes, 0, values[np.where(closes, 0, place + offset + 2 * nth)])
        steps = (steps >> 1) ^ -(steps & 1)
        total = np.cumsum(steps)
        found = total - (total - steps)[of_feature]
        found[closes] = found[part_starts[part[closes]]]
        return found

    parts_of = np.bincount(feature[part_starts], minlength=len(packed))
    return positions(1), positions(2), np.append(part_starts[1:], len(feature))[:len(part_starts)], np.cumsum(parts_of)


def json_error_message(body: bytes) -> str | None:
    """The message of a JSON error document saved in place of a tile, else None."""
    head = body.lstrip()[:1]
    if head != b"{":
        return None
    try:
        doc = json.loads(body.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if isinstance(doc, dict) and "error" in doc:
        err = doc["error"]
        if isinstance(err, dict):
            return str(err.get("message", "error document"))
        return str(err)
    return None


def read_layers(body: bytes):
    """Yield ``(layer, layer_index, extent, features, geometry)`` for each layer of a tile.

    ``features`` are :class:`Features`, ``geometry`` is that of :func:`decode_geometry`. Raises TileError when the body is not a decodable tile.
    """
    msg = tile_class()()
    try:
        msg.ParseFromString(body)
    except Exception as exc:  # the runtime raises DecodeError or RuntimeError
        raise TileError(f"undecodable tile: {exc}") from None
    for li, layer in enumerate(msg.layers):
        try:
            name = layer.name.decode("utf-8")
        except UnicodeDecodeError:
            raise TileError("layer name is not UTF-8") from None
        extent = layer.extent if layer.HasField("extent") else DEFAULT_EXTENT
        try:
            keys = [k.decode("utf-8") for k in layer.keys]
        except UnicodeDecodeError:
            raise TileError("attribute key is not UTF-8") from None
        values = [value_text(v) for v in layer.values]
        found = list(layer.features)
        features = Features([f.id if f.HasField("id") else None for f in found], [f.type for f in found], keys, values,
                            *_attributes([f.tags for f in found], keys, values))
        yield name, li, extent, features, decode_geometry([b"".join(f.geometry) for f in found])


def decode_tile(body: bytes, layers: frozenset[str] | None = None, found: dict | None = None):
    """Yield one tuple per feature of a single tile's (requested) layers:

    ``(layer, layer_index, feature_index, extent, feature_id, geom_type, parts, attributes)``

    ``found``, if given, receives every layer read, empty ones included, as
    ``name: {"features": count, "extent": extent}``.
    """
    for name, li, extent, features, (x, y, part_stops, feature_stops) in read_layers(body):
        if found is not None:
            found.setdefault(name, {"features": 0, "extent": extent})["features"] += len(features.ids)
        if layers is None or name in layers:
            vertices = list(zip(x.tolist(), y.tolist()))
            parts = [vertices[start:stop] for start, stop in zip([0, *part_stops], part_stops)]
            texts = [(features.keys[k], features.values[v]) for k, v in features.attributes.tolist()]
            attributes = [dict(texts[start:stop]) for start, stop in zip([0, *features.attribute_stops], features.attribute_stops)]
            for fi, (start, stop) in enumerate(zip([0, *feature_stops], feature_stops)):
                yield name, li, fi, extent, features.ids[fi], features.types[fi], parts[start:stop], attributes[fi]
