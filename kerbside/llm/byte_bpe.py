"""Byte-level BPE encoding and decoding without regular expressions.

Code points are mapped to four classes: letter, number, white space, other. Each
code point then either keeps the current run or opens one; such steps compose
associatively, so a running maximum of the opened positions gives every code
point's run at once. The few rules for blanks and contractions move boundaries next
to it. The slices are merged by rank, with a cache, as most of them recur. Each id
keeps the byte offset of its text, by which decoding puts all tokens in place at once.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kerbside.llm.shared import map_rows

SPACE, LETTER, NUMBER, OTHER = range(4)
# Unicode's White_Space code points.
BLANKS = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ["s", "t", "m", "d", "re", "ve", "ll"]
CACHED = 1 << 17
LONG = 100
TOGETHER = 1 << 19
PIECE = 1 << 22


def code_point_classes() -> np.ndarray:
    """The class of every code point, by its general category."""
    kind = {"L": LETTER, "N": NUMBER}
    classes = np.array([kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    classes[BLANKS] = SPACE
    return classes


def slice_starts(codes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the slices of a text begin; each is merged on its own.

    A slice is a contraction after an apostrophe, a run of one class with one blank
    before it, or white space: all of a run but its last code point where text
    follows, else the whole run.
    """
    if not len(codes):
        return np.empty(0, np.int64)
    kind = classes[codes]
    index = np.arange(len(codes))
    opened = np.ones(len(codes), bool)
    opened[1:] = kind[1:] != kind[:-1]
    run = np.maximum.accumulate(np.where(opened, index, 0))
    # After white space, the slice begins at the last blank, or that is a slice of its own.
    after = index[1:][opened[1:] & (kind[:-1] == SPACE)]
    opened[after - 1] = True
    opened[after] = codes[after - 1] != 0x20
    quotes = np.flatnonzero((codes[:-1] == 0x27) & (run[:-1] == index[:-1]) & opened[:-1] & (kind[1:] == LETTER))
    if len(quotes):
        padded = np.append(codes, [0, 0])
        done = np.zeros(len(quotes), bool)
        for letters in CONTRACTIONS:
            fits = ~done
            for i, letter in enumerate(letters):
                fits &= padded[quotes + 1 + i] == ord(letter)
            found, done = quotes[fits], done | fits
            opened[found + 1] = False
            rest = found + 1 + len(letters)
            opened[rest[rest < len(codes)]] = True
    return np.flatnonzero(opened)


class Merges:
    """Slices and their packed ids. Slices not seen before are merged many at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.known = ranks, {}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self.size = max(ranks.values()) + 1
        joins = [(ranks[w[:i]] * self.size + ranks[w[i:]], rank) for w, rank in ranks.items()
                 for i in range(1, len(w)) if w[:i] in ranks and w[i:] in ranks]
        self.pairs, self.joined = np.array(sorted(joins) or [(-1, 0)]).T.copy()

    def learn(self, pieces: set[str]) -> None:
        """Find the ids of all slices that are not known yet."""
        if len(self.known) > CACHED:
            self.known.clear()
        new = list(pieces.difference(self.known))
        words = [piece.encode() for piece in new]
        short = [i for i, word in enumerate(words) if len(word) < LONG]
        for i, ids in zip(short, self._merged([words[i] for i in short])):
            self.known[new[i]] = ids
        for piece, word in zip(new, words):
            if len(word) >= LONG:
                self.known[piece] = np.array(self._merged_long(word), "<u4").tobytes()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each joined pair, or ``size`` where the pair is no token."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.joined[at], self.size)

    def _merged(self, words: list[bytes]) -> list[bytes]:
        """Join each word's pair of lowest rank, the leftmost of equals, until none is left."""
        found: list[bytes] = [b""] * len(words)
        names = np.flatnonzero([len(w) > 0 for w in words])
        ids = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        lengths = np.array([len(words[i]) for i in names], np.int64)
        pairs = np.append(self._rank(ids[:-1], ids[1:]), self.size) if len(ids) else ids
        while len(names):
            starts = np.cumsum(lengths) - lengths
            pairs[starts + lengths - 1] = self.size
            best = np.minimum.reduceat(pairs * len(pairs) + np.arange(len(pairs)), starts)
            rank, at = np.divmod(best, len(pairs))
            done = rank == self.size
            if done.any():
                packed = ids.astype("<u4").tobytes()
                for i in np.flatnonzero(done):
                    found[names[i]] = packed[4 * starts[i]:4 * (starts[i] + lengths[i])]
            at, rank = at[~done], rank[~done]
            ids[at] = rank
            left = np.repeat(~done, lengths)
            left[at + 1] = False
            places = np.cumsum(left)[at] - 1
            ids, pairs, names, lengths = ids[left], pairs[left], names[~done], lengths[~done] - 1
            if len(ids):
                after, before = np.minimum(places + 1, len(ids) - 1), np.maximum(places - 1, 0)
                pairs[places] = self._rank(ids[places], ids[after])
                # What this sets beyond a word's end is unset above.
                pairs[before] = np.where(places > 0, self._rank(ids[before], ids[places]), pairs[before])
        return found

    def _merged_long(self, word: bytes) -> list[int]:
        """The same for one word, with a queue, so that its length hardly matters."""
        ranks, n = self.ranks, len(word)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that begins at each byte
        queue = [(ranks[word[i:i + 2]], i, i + 2) for i in range(n - 1) if word[i:i + 2] in ranks]
        heapq.heapify(queue)
        while queue:
            _, at, stop = heapq.heappop(queue)
            middle = end[at]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two has been joined with another since
            end[at], end[middle] = stop, 0
            if stop < n:
                before[stop] = at
                if (joined := word[at:end[stop]]) in ranks:
                    heapq.heappush(queue, (ranks[joined], at, end[stop]))
            if (left := before[at]) >= 0 and (joined := word[left:stop]) in ranks:
                heapq.heappush(queue, (ranks[joined], left, stop))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[word[at:end[at]]])
            at = end[at]
        return ids


class Vocabulary:
    """The bytes of every id, end to end, with where each begins and its length."""

    def __init__(self, ranks: dict[bytes, int]):
        size = max(ranks.values(), default=-1) + 1
        words = [b""] * size
        for word, rank in ranks.items():
            words[rank] = word
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(words), np.uint8)

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        return (np.cumsum(lengths) - lengths).astype("<u4")

    def text(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        pieces = []
        for at in range(0, len(ids), PIECE):
            part = ids[at:at + PIECE]
            lengths = self.lengths[part]
            places = np.repeat(self.starts[part] - offsets[at:at + PIECE] + int(offsets[at]), lengths)
            places += np.arange(len(places))
            pieces.append(self.data[places].tobytes())
        return b"".join(pieces)


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A rank file: on each line a token in base64 and its id. A vocabulary's size bounds it."""
    lines = spark.read.text(path).collect()
    return {base64.b64decode(word): int(rank) for word, rank in (r["value"].split() for r in lines if r["value"].strip())}


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, ids, offsets`` for every row of ``docs``.

    ``ids`` and ``offsets`` hold one little-endian unsigned 32-bit integer a token: its
    id and the byte at which its text begins. Special tokens are ordinary text. Only
    ``doc_id`` and ``text`` are read, so other columns may have any name. A null text
    is empty and has no ids; repeated rows stay; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        classes, merges, vocabulary = code_point_classes(), Merges(shared.value), Vocabulary(shared.value)

        def sliced(text: str) -> list[str]:
            starts = slice_starts(np.frombuffer(text.encode("utf-32-le"), "<u4"), classes).tolist()
            return [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]

        def work(keys: list, texts: list) -> Iterator[tuple]:
            waiting, size = [], 0
            for i, (key, text) in enumerate(zip(keys, texts), 1):
                waiting.append((key, sliced(text or "")))
                size += len(text or "")
                if size >= TOGETHER or i == len(keys):
                    merges.learn({piece for _, pieces in waiting for piece in pieces})
                    for name, pieces in waiting:
                        packed = b"".join([merges.known[piece] for piece in pieces])
                        yield name, packed, vocabulary.offsets(np.frombuffer(packed, "<u4")).tobytes()
                    waiting, size = [], 0
        return work

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), f"doc_id {id_type}, ids binary, offsets binary", make)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, ids, decoded`` (the text's bytes) for every row that :func:`encode` returned."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def make():
        vocabulary = Vocabulary(shared.value)

        def work(keys: list, ids: list, offsets: list) -> Iterator[tuple]:
            for key, packed, places in zip(keys, ids, offsets):
                yield key, packed, vocabulary.text(np.frombuffer(packed, "<u4"), np.frombuffer(places, "<u4").astype(np.int64))
        return work

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return map_rows(encoded.select("doc_id", "ids", "offsets"), f"doc_id {id_type}, ids binary, decoded binary", make)
