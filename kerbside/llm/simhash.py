"""Near-duplicate groups from 64-bit SimHash fingerprints, by anchor points.

Two fingerprints that differ in at most four bits differ in at most two bits of
one of their 32-bit halves. The anchors of a half are the words of a perfect
Hamming code on its first 31 bits, with the last bit free: every half lies within
one bit (the covering radius) of an anchor. Two halves at most two bits apart have a
half between them, one bit from each, so they share an anchor within two bits of
both: the covering radius plus the threshold's share of each. Every distinct
fingerprint is copied to those anchors (at most 17 a half) and compared there.

Anchors with many fingerprints are dealt out in blocks, every pair of blocks on its
own, so no task holds a whole anchor. Tasks return a spanning forest of what they
link, not every pair. Equal fingerprints are one row throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.shared import kept, map_rows, numbered
from kerbside.operators.components import connected_components

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEED = 42
PIECE = 1 << 16
BLOCK = 2048
BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, words: int) -> int:
    """The signed 64-bit SimHash of a text's shingles of ``words`` words.

    A-Z are lower-cased and words end at ASCII white space. A bit is 1 if it is
    set in over half the shingles' XXH64 hashes, repeated shingles included. A
    text of fewer words is one shingle; one without words has fingerprint 0.
    """
    found = (text or "").encode().translate(LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(words, len(found))
    starts, ends = starts[:len(found) - size + 1].tolist(), ends[size - 1:].tolist()
    counts = np.zeros((8, 8), np.int64)
    one = xxhash.xxh64_intdigest
    for at in range(0, len(starts), PIECE):
        hashes = np.array([one(joined[a:b], SEED) for a, b in zip(starts[at:at + PIECE], ends[at:at + PIECE])], np.uint64)
        lanes = hashes.view(np.uint8).reshape(-1, 8)
        counts += [np.bincount(lanes[:, i], minlength=256) @ BITS for i in range(8)]
    set_bits = np.packbits((counts * 2 > len(starts)).ravel(), bitorder="little")
    return int(set_bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, fingerprint`` (bigint) for every row of ``docs``."""
    def make():
        return lambda ids, texts: ((i, fingerprint(t, words)) for i, t in zip(ids, texts))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), f"doc_id {id_type}, fingerprint bigint", make)


# The syndrome of each byte at each place: the positions 1 to 31 of its set bits, combined by XOR.
SYNDROME = np.array([[np.bitwise_xor.reduce([8 * place + i + 1 for i in range(8) if byte >> i & 1 and 8 * place + i < 31] or [0])
                      for byte in range(256)] for place in range(4)], np.int64)


def anchors(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and anchors: each half with all anchors within two bits of it."""
    halves = halves.astype(np.int64)
    wrong = np.zeros_like(halves)
    for place in range(4):
        wrong ^= SYNDROME[place][(halves >> (8 * place)) & 255]
    at, found = [np.arange(len(halves))], [halves ^ np.where(wrong > 0, 1 << np.maximum(wrong - 1, 0), 0)]
    # At one bit or none lies the nearest anchor; its twin has the free bit flipped.
    at.append(at[0])
    found.append(found[0] ^ (1 << 31))
    # At two bits: the pairs of positions whose combination is the syndrome.
    for first in range(1, 32):
        second = wrong ^ first
        rows = np.flatnonzero((wrong > 0) & (second > first))
        at.append(rows)
        found.append(halves[rows] ^ (1 << (first - 1)) ^ (1 << (second[rows] - 1)))
    return np.concatenate(at), np.concatenate(found)


def _at_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False)
        for side in (0, 1):
            at, found = anchors((values >> (32 * side)) & 0xFFFFFFFF)
            yield pa.RecordBatch.from_arrays([pa.array(found * 2 + side), pa.array(values[at])], ["anchor", "fingerprint"])


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits; unsigned, as bits are counted in absolute values."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _forest(values: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Links that connect what lies within ``most`` bits, one fewer than each group's size."""
    left = values
    while len(left) > 1:
        root, edge, left = left[0], left[:1], left[1:]
        while len(edge) and len(left):
            near = np.zeros(len(left), bool)
            for value in edge:
                near |= _apart(left, value) <= most
            edge, left = left[near], left[~near]
            for value in edge:
                yield root, value


def _linked(most: int):
    """Compare the fingerprints of each anchor and block pair; rows arrive sorted by both."""
    def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch | None:
        edges = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
        starts = np.concatenate([[0], edges])
        sizes = np.diff(np.concatenate([starts, [len(keys)]]))
        src, dst = [], []
        small = starts[sizes == 2]
        near = small[_apart(values[small], values[small + 1]) <= most]
        src.append(values[near])
        dst.append(values[near + 1])
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            found = np.array(list(_forest(values[start:start + size], most)), np.int64).reshape(-1, 2)
            src.append(found[:, 0])
            dst.append(found[:, 1])
        src, dst = np.concatenate(src), np.concatenate(dst)
        pairs = np.unique(np.stack([np.minimum(src, dst), np.maximum(src, dst)], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty((0, 2), np.int64), np.empty(0, np.int64)
        for batch in batches:
            a, b, v = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            keys, values = np.concatenate([keys, np.stack([a, b], axis=1)]), np.concatenate([values, v])
            # The last group may go on in the next batch.
            whole = np.flatnonzero(np.any(keys != keys[-1], axis=1))
            cut = whole[-1] + 1 if len(whole) else 0
            if cut:
                yield links(keys[:cut], values[:cut])
                keys, values = keys[cut:], values[cut:]
        if len(keys):
            yield links(keys, values)

    return run


def near_links(prints: DataFrame, most_bits: int = 4) -> DataFrame:
    """Links ``src, dst`` that connect all distinct fingerprints at most ``most_bits`` (0 to 4) apart.

    ``prints`` has one distinct bigint column, ``fingerprint``.
    """
    if not 0 <= most_bits <= 4:
        raise ValueError("anchors cover distances up to 4 bits")
    copies = prints.select("fingerprint").mapInArrow(_at_anchors, "anchor bigint, fingerprint bigint")
    crowded = (copies.groupBy("anchor").count().where(F.col("count") > BLOCK)
               .select("anchor", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.least(block, other) * F.col("blocks") + F.greatest(block, other))
    dealt = (copies.join(crowded, "anchor", "left")
             .select("anchor", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("bigint")))
                                         .otherwise(pairs)).alias("pair"), "fingerprint"))
    return (dealt.repartition("anchor", "pair").sortWithinPartitions("anchor", "pair")
            .mapInArrow(_linked(most_bits), "src bigint, dst bigint").distinct())


def near_duplicates(docs: DataFrame, words: int = 4, most_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in ``most_bits`` bits or
    fewer; ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included. ``fingerprint`` has 16 lowercase hex digits.

    Only ``doc_id`` and ``text`` are read, so other columns may have any name. Null,
    empty and blank texts have fingerprint 0 and are linked like others; repeated
    rows stay, each with the same result; an empty table gives an empty result.
    """
    prints = kept(fingerprints(docs, words))
    smallest = kept(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    reached = connected_components(smallest.select(F.col("fingerprint").alias("v")), near_links(smallest, most_bits))
    named = reached.join(smallest, reached["v"] == smallest["fingerprint"]).select("v", "label", "first_id")
    component = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = named.join(component, "label").select(F.col("v").alias("fingerprint"), "component_id")
    return (prints.join(found, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def one_of_each(docs: DataFrame, words: int = 4, most_bits: int = 4) -> DataFrame:
    """One row of each group of near-duplicates in ``docs``, with all its columns: the first as stored.

    Rows are told apart by their place, so a null or repeated ``doc_id`` changes nothing. Of
    repeated rows one stays; null, empty and blank texts are one group.
    """
    own = "row number"
    rows = numbered(docs, own)
    groups = near_duplicates(rows.select(F.col(own).alias("doc_id"), "text"), words, most_bits)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(own))
    return rows.join(first, own, "left_semi").select(docs.columns)
