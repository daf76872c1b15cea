"""Document quality by votes of the nearest labelled documents.

Every text becomes a vector of character-trigram weights. A truncated singular
value decomposition of the labelled sample gives the latent space; the sample's
latent vectors (``per_label`` rows a label at most) go to all tasks. Each document
is then compared with all of them, in blocks of exact cosine products, and the
labels of its nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.shared import filter_rows, map_rows

BINS = 1024
PIECE = 1 << 20

# Byte classes for the shape of a text: letters, digits, blanks and bytes beyond
# ASCII share one class each; every punctuation mark keeps its own.
SHAPE = np.arange(256, dtype=np.int64)
SHAPE[128:] = ord("a")
SHAPE[ord("a"):ord("z") + 1] = ord("a")
SHAPE[ord("A"):ord("Z") + 1] = ord("A")
SHAPE[ord("0"):ord("9") + 1] = ord("0")
LOWER = np.arange(256, dtype=np.int64)
LOWER[ord("A"):ord("Z") + 1] += 32


def _trigrams(codes: np.ndarray) -> np.ndarray:
    mixed = (codes[:-2] * 65536 + codes[1:-1] * 256 + codes[2:]) * 2654435761
    return np.bincount((mixed >> 16) & (BINS - 1), minlength=BINS)


def text_vector(text: str | None) -> np.ndarray:
    """Weights of shape trigrams, letter trigrams and word repetition, each of unit length."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    shape, letters = np.zeros(BINS), np.zeros(BINS)
    for at in range(0, len(data), PIECE):
        piece = data[at:at + PIECE + 2]
        if len(piece) >= 3:
            shape += _trigrams(SHAPE[piece])
            letters += _trigrams(LOWER[piece])
    words = (text or "").split()
    repeated = sum(map(eq, words, words[1:])) / max(1, len(words) - 1)
    parts = []
    for counts, weight in ((shape, 1.0), (letters, 0.5)):
        weights = np.sqrt(counts)
        parts.append(weights * (weight / max(1e-9, np.linalg.norm(weights))))
    return np.concatenate([*parts, [repeated * 1.5 if words else 0.0]]).astype(np.float32)


class LatentNeighbours:
    """The latent space of the labelled sample, and the vote of its nearest rows."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int):
        self.labels, self.neighbours = labels.astype(np.float64), neighbours
        self.prior = float(self.labels.mean()) if len(labels) else 1.0
        if len(labels):
            self.centre = vectors.mean(axis=0)
            moved = vectors - self.centre
            values, axes = np.linalg.eigh(moved.T @ moved)
            self.axes = axes[:, ::-1][:, :dimensions].astype(np.float32)
            self.known = self._latent(vectors)

    def _latent(self, vectors: np.ndarray) -> np.ndarray:
        found = (vectors - self.centre) @ self.axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def score(self, vectors: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(vectors), self.prior)
        near = self._latent(vectors) @ self.known.T
        k = min(self.neighbours, near.shape[1])
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, top, axis=1), 0.0).astype(np.float64) ** 4
        votes = (weight * self.labels[top]).sum(axis=1) + 1e-6 * self.prior
        return np.clip(votes / (weight.sum(axis=1) + 1e-6), 0.0, 1.0)


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 1500, dimensions: int = 48,
        neighbours: int = 9) -> LatentNeighbours:
    """Fit on at most ``per_label`` documents of each label, chosen by a hash of their id.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, quality`` (0 or 1; others
    are ignored). With no labelled document, every score is 1.
    """
    chosen = None
    for label in (0, 1):
        part = (labels.where(F.col("quality") == label).select("doc_id", "quality")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label))
        chosen = part if chosen is None else chosen.unionByName(part)
    # Two times per_label ids at most, so the broadcast has a fixed bound.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def make():
        return lambda quality, text: ((q, text_vector(t).tobytes()) for q, t in zip(quality, text))

    found = map_rows(rows.select("quality", "text"), "quality int, vector binary", make).collect()
    vectors = np.array([np.frombuffer(r["vector"], np.float32) for r in found])
    return LatentNeighbours(vectors, np.array([r["quality"] for r in found]), dimensions, neighbours)


def quality_scores(docs: DataFrame, labels: DataFrame, **fitting) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: 0 (poor) to 1 (good).

    Only ``doc_id`` and ``text`` are read, so other columns may have any name.
    Null and empty texts, having nothing to compare, get the vote of the rows
    nearest to an empty text; repeated rows each get their score; an empty table
    gives an empty result. ``fitting`` goes to :func:`fit`.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, **fitting))

    def make():
        def work(ids: list, texts: list) -> Iterator[tuple]:
            scores = model.value.score(np.array([text_vector(t) for t in texts]))
            return zip(ids, scores.tolist())
        return work

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), f"doc_id {id_type}, score double", make)


def keep_good(docs: DataFrame, labels: DataFrame, least: float, **fitting) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, **fitting))
    return filter_rows(docs, "text", lambda: lambda texts: (model.value.score(np.array([text_vector(t) for t in texts])) >= least).tolist())
