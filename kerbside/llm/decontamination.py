"""Find test items inside training documents, by BM25 retrieval and an overlap check.

The test items are the indexed side: an inverted index whose posting lists are cut into
blocks of items, each with its largest impact. Every passage of every document is a query
against block-max WAND's conditions. Long lists that together can't make up much of a
score only count with their largest impacts at first; the other lists' block maxima then
say which blocks may hold an item that reaches the threshold. Only the postings of
these blocks are scored. As the threshold is fixed, all blocks are tested at once instead
of one after the other. What is retrieved counts only if the passage also holds the item's
word shingles and its answer's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.shared import filter_rows, map_rows

# ASCII letters and digits and all bytes beyond ASCII make words; the rest parts them.
WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
SHINGLE = 5
BLOCK = 16
SHARD = 1 << 24  # bytes of test items searched at once
PASSAGES = 128  # searched at once
PUT_OFF = 0.3  # score that long lists may make up before they are read
REACHED = 1 - 1e-9  # for bounds, which are summed in another order than scores
K1, B = 1.2, 0.75


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(WORDS).split()


def shingles(words: list) -> set[tuple]:
    """All runs of five words; a shorter text is one run."""
    return set(zip(*(words[i:] for i in range(SHINGLE)))) if len(words) >= SHINGLE else {tuple(words)}


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The whole numbers of all ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class ItemIndex:
    """Posting lists of the items' words. Impacts are shares of the score that retrieves the item."""

    def __init__(self, items: list[tuple], share: float):
        self.terms: dict[bytes, int] = {}
        read = [(key, self._numbers(question), self._numbers(answer)) for key, question, answer in items]
        # Items of like length share a block, so that its largest impact fits all of them.
        self.items = sorted((i for i in read if i[1] or i[2]), key=lambda i: len(i[1]) + len(i[2]))
        lengths = np.array([len(question) + len(answer) for _, question, answer in self.items])
        # Passages overlap by half, so each holds whole what is no longer than a step.
        self.step = max(64, int(lengths.max(initial=0)))
        self.blocks = -(-len(self.items) // BLOCK)
        words = np.fromiter((w for _, question, answer in self.items for w in question + answer), np.int64, lengths.sum())
        pairs, tf = np.unique(words * len(self.items) + np.repeat(np.arange(len(self.items)), lengths), return_counts=True)
        term, self.item = np.divmod(pairs, max(1, len(self.items)))
        found = np.bincount(term, minlength=len(self.terms) + 1)
        rarity = np.log1p((len(self.items) - found + 0.5) / (found + 0.5))
        impact = rarity[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[self.item] / max(1, lengths.sum()) * len(self.items)))
        self.impact = impact / (share * np.bincount(self.item, impact)[self.item])
        self.places, starts = np.unique(term * self.blocks + self.item // BLOCK, return_index=True)
        self.starts = np.append(starts, len(term))
        self.peaks = np.maximum.reduceat(self.impact, starts) if len(starts) else self.impact
        self.block = self.places % max(1, self.blocks)
        self.lists = np.searchsorted(self.places, np.arange(len(self.terms) + 2) * self.blocks)
        self.most = np.zeros(len(self.terms) + 1)
        np.maximum.at(self.most, term, self.impact)
        longest = np.argsort(self.most / np.maximum(1, np.diff(self.lists)), kind="stable")
        self.late = np.zeros(len(self.most), bool)
        self.late[longest[np.cumsum(self.most[longest]) <= PUT_OFF]] = True

    def _numbers(self, text: str | None) -> list[int]:
        return [self.terms.setdefault(word, len(self.terms) + 1) for word in words_of(text)]

    def retrieve(self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Passage, item and score wherever a passage (a range of ``terms``) reaches an item's threshold."""
        own = np.repeat(np.arange(len(starts)), ends - starts) * len(self.most) + terms[_ranges(starts, ends)]
        passage, term = np.divmod(np.unique(own), len(self.most))
        late = self.late[term]
        lists = self.lists[term[~late]], self.lists[term[~late] + 1]
        at = _ranges(*lists)
        reach = np.bincount(np.repeat(passage[~late], lists[1] - lists[0]) * self.blocks + self.block[at], self.peaks[at], len(starts) * self.blocks)
        reach = reach.reshape(-1, self.blocks) + np.bincount(passage[late], self.most[term[late]], len(starts))[:, None]
        passages, blocks = np.nonzero(reach >= REACHED)
        if not len(blocks):
            return
        # All lists of these passages, in these blocks only.
        lists = np.searchsorted(passage, passages), np.searchsorted(passage, passages, "right")
        pair = np.repeat(np.arange(len(blocks)), lists[1] - lists[0])
        wanted = term[_ranges(*lists)] * self.blocks + blocks[pair]
        at = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
        held = self.places[at] == wanted
        at, pair = at[held], pair[held]
        held = (np.bincount(pair, self.peaks[at], len(blocks)) >= REACHED)[pair]
        at, pair = at[held], pair[held]
        postings = _ranges(self.starts[at], self.starts[at + 1])
        places = np.repeat(pair, self.starts[at + 1] - self.starts[at]) * BLOCK + self.item[postings] % BLOCK
        scores = np.bincount(places, self.impact[postings])
        for place in np.flatnonzero(scores >= 1).tolist():
            pair, column = divmod(place, BLOCK)
            yield int(passages[pair]), int(blocks[pair]) * BLOCK + column, float(scores[place])

    def matches(self, text: str | None, overlap: float) -> Iterator[tuple[int, float, float]]:
        """Each item found in the text, with its best BM25 share and overlap."""
        words = words_of(text)
        terms = np.fromiter(map(self.terms.get, words, repeat(0)), np.int64, len(words))
        reach = np.concatenate([[0.0], np.cumsum(self.most[terms])])
        starts = np.arange(0, max(1, len(words) - self.step), self.step)
        ends = np.minimum(starts + 2 * self.step, len(words))
        likely = reach[ends] - reach[starts] >= REACHED
        starts, ends = starts[likely], ends[likely]
        best: dict[int, tuple[float, float]] = {}
        for first in range(0, len(starts), PASSAGES):
            own = slice(first, first + PASSAGES)
            for passage, retrieved in groupby(self.retrieve(terms, starts[own], ends[own]), itemgetter(0)):
                held = terms[starts[first + passage]:ends[first + passage]].tolist()
                found, held = shingles(held), set(held)
                for _, at, score in retrieved:
                    _, question, answer = self.items[at]
                    wanted, needed = shingles(question + answer), set(answer)
                    shared = len(wanted & found) / len(wanted)
                    if shared >= overlap and len(needed & held) >= overlap * len(needed):
                        best[at] = max(best.get(at, (0.0, 0.0)), (shared, score))
        return ((self.items[at][0], score, shared) for at, (shared, score) in best.items())


def _indexes(items: DataFrame, share: float) -> Iterator[Broadcast[ItemIndex]]:
    """An index for each shard of the items, built when its turn comes."""
    size = sum(F.coalesce(F.octet_length(c), F.lit(0)) for c in ("question", "answer"))
    shards = -(-(items.agg(F.sum(size)).first()[0] or 0) // SHARD)
    for shard in range(shards):
        rows = items.where(F.pmod(F.xxhash64("question", "answer"), F.lit(shards)) == shard).distinct().collect()
        index = ItemIndex([tuple(r) for r in rows], share)
        if index.items:
            yield items.sparkSession.sparkContext.broadcast(index)


def find_items(docs: DataFrame, items: DataFrame, share: float = 0.7, overlap: float = 0.8) -> DataFrame:
    """``doc_id, item_id, score, overlap``: each test item that a document holds.

    ``items`` has ``item_id, question, answer``; the answer may be null. An item is
    retrieved where a passage reaches ``share`` of the BM25 score of the item's own
    text, and kept if the passage holds ``overlap`` of its five-word shingles and of
    its answer's words. Case and punctuation don't count.

    Items go to the tasks in shards of about 16 MB of text, tens of thousands of items; each shard
    reads the documents once.
    Only the named columns are read, so others may have any name. Items and texts that
    are null or without words match nothing; a repeated row is searched and returned
    again; without items or documents the result is empty.
    """
    id_type, item_type = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, score double, overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(items.select("item_id", "question", "answer"), share):
        def make(index=index):
            return lambda ids, texts: ((key, *match) for key, text in zip(ids, texts) for match in index.value.matches(text, overlap))
        found = found.unionByName(map_rows(docs.select("doc_id", "text"), schema, make))
    return found


def without_items(docs: DataFrame, items: DataFrame, share: float = 0.7, overlap: float = 0.8) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_items` finds nothing, with all their columns."""
    for index in _indexes(items.select("item_id", "question", "answer"), share):
        def make(index=index):
            return lambda texts: [not any(index.value.matches(text, overlap)) for text in texts]
        docs = filter_rows(docs, "text", make)
    return docs
