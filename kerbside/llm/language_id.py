"""Language identification with a character language model for each language.

The models are interpolated Kneser-Ney models of trigrams. Trigrams of all labelled
documents are counted where the documents are; a trigram's three code points, packed in
one integer, are its hash. Each language has a sorted array of these hashes with their
probabilities. The arrays are files that tasks map into memory, so models may be larger
than it. A text has the language whose model needs the fewest nats
a trigram. Where even that one needs more than nearly all texts of the language did, the
text is rejected as being in no known language.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.shared import kept, map_rows

BITS = 21
LOW = (1 << BITS) - 1
PAIR = (1 << 2 * BITS) - 1
PIECE = 1 << 20
HELD = 1 << 20  # probabilities looked up at once
EVIDENCE = 40  # trigrams after which more text adds no confidence
DISCOUNT = 0.75


def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct trigrams of a text's lower-cased words, and their counts.

    Everything but letters is a blank, and blanks follow no other. None without letters.
    """
    keys, counts = [], []
    text = (text or "").lower()
    for at in range(0, len(text), PIECE):
        codes = np.frombuffer(f" {text[at:at + PIECE]} ".encode("utf-32-le"), "<u4").astype(np.int64)
        codes = np.where(letter[codes], codes, 32)
        codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
        if len(codes) > 2:
            found = np.unique((codes[:-2] << 2 * BITS) | (codes[1:-1] << BITS) | codes[2:], return_counts=True)
            keys.append(found[0])
            counts.append(found[1])
    return _summed(keys, counts) if len(keys) != 1 else (keys[0], counts[0])


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not keys:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    own, at = np.unique(np.concatenate(keys), return_inverse=True)
    return own, np.bincount(at, np.concatenate(counts), len(own)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each task's trigrams by language."""
    letter = _is_letter()
    held: dict[str, list[tuple]] = {}
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                held.setdefault(lang, []).append(trigrams(text, letter))
            held = {lang: [_summed(*map(list, zip(*found)))] for lang, found in held.items()}
    for lang, [(keys, counts)] in held.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(counts)], ["lang", "gram", "n"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes and values of each batch as the bytes of their arrays."""
    for batch in batches:
        grams, share, rest = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        yield pa.RecordBatch.from_arrays([pa.array([grams.tobytes()]), pa.array([np.column_stack([share, rest]).tobytes()])], ["grams", "values"])


class LanguageModels:
    """Where the models of all languages are: in two files, one language after the other."""

    def __init__(self, sizes: dict[str, int], uniform: float, name: str):
        self.languages, self.uniform, self.name = sorted(sizes), uniform, name
        self.ends = np.cumsum([sizes[lang] for lang in self.languages])
        self.limits = np.full(len(sizes), np.inf)


class Judge:
    """The models as a task sees them."""

    def __init__(self, models: LanguageModels):
        self.models, self.letter, self.parts = models, _is_letter(), []
        if models.languages:
            grams = np.memmap(SparkFiles.get(f"{models.name}.grams"), np.int64, "r")
            values = np.memmap(SparkFiles.get(f"{models.name}.values"), np.float64, "r").reshape(-1, 2)
            self.parts = list(zip(np.split(grams, models.ends[:-1]), np.split(values, models.ends[:-1])))

    def _values(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each gram's own probability, and the share that it leaves to shorter grams when it is the context."""
        share, rest = np.zeros((len(keys), len(self.parts))), np.ones((len(keys), len(self.parts)))
        for i, (grams, values) in enumerate(self.parts):
            at = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
            seen = grams[at] == keys
            share[seen, i], rest[seen, i] = values[at[seen]].T
        return share, rest

    def logs(self, keys: np.ndarray) -> np.ndarray:
        """Logarithms of the trigrams' probabilities, a column a language."""
        single = 0.99 * self._values(keys & LOW)[0] + 0.01 * self.models.uniform
        pair = self._values(keys & PAIR)[0] + self._values((keys >> BITS) & LOW)[1] * single
        return np.log(self._values(keys)[0] + self._values(keys >> BITS)[1] * pair)

    def entropies(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
        """Each text's number of trigrams, and the nats a trigram under each language's model."""
        held, size = [], 0
        for text in texts:
            held.append(trigrams(text, self.letter))
            size += len(held[-1][0]) * len(self.parts)
            if size >= HELD:
                yield from self._needed(held)
                held, size = [], 0
        if held:
            yield from self._needed(held)

    def _needed(self, held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, np.ndarray]]:
        keys, at = np.unique(np.concatenate([own for own, _ in held]), return_inverse=True)
        logs, start = self.logs(keys), 0
        for own, counts in held:
            total = int(counts.sum())
            yield total, -(counts @ logs[at[start:start + len(own)]]) / max(1, total)
            start += len(own)

    def judge(self, texts: list[str | None]) -> Iterator[tuple[str, float, bool]]:
        """Language, confidence and whether the text is rejected, for each text."""
        for total, needed in self.entropies(texts):
            if not total or not self.parts:
                yield "und", 0.0, True
                continue
            best = int(needed.argmin())
            odds = np.exp((needed[best] - needed) * min(total, EVIDENCE))
            yield self.models.languages[best], float(1 / odds.sum()), bool(needed[best] > self.models.limits[best])


def _discounted(grams: DataFrame) -> DataFrame:
    """``lang, gram, share, rest``: probabilities after each context, and what the contexts leave."""
    context = F.shiftright("gram", BITS)
    contexts = grams.groupBy("lang", context.alias("context")).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
    shares = (grams.withColumn("context", context).join(contexts, ["lang", "context"])
              .select("lang", "gram", ((F.col("n") - DISCOUNT) / F.col("total")).alias("share"), F.lit(None).cast("double").alias("rest")))
    return shares.unionByName(contexts.select("lang", F.col("context").alias("gram"), F.lit(None).cast("double").alias("share"),
                                              (DISCOUNT * F.col("kinds") / F.col("total")).alias("rest")))


def _models(counts: DataFrame) -> LanguageModels:
    """Models from all trigrams' counts (``lang, gram, n``)."""
    # Shorter grams count in how many different contexts they occur.
    pairs = kept(counts.groupBy("lang", F.col("gram").bitwiseAND(F.lit(PAIR)).alias("gram")).agg(F.count(F.lit(1)).alias("n")))
    singles = pairs.groupBy("lang", F.col("gram").bitwiseAND(F.lit(LOW)).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.groupBy("lang").agg(F.count(F.lit(1)).alias("total"))
    alone = singles.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"), F.lit(None).cast("double").alias("rest"))
    values = kept(_discounted(counts).unionByName(_discounted(pairs)).unionByName(alone).groupBy("lang", "gram")
                  .agg(F.coalesce(F.max("share"), F.lit(0.0)).alias("share"), F.coalesce(F.max("rest"), F.lit(1.0)).alias("rest")))
    sizes = {r["lang"]: r["count"] for r in values.groupBy("lang").count().collect()}
    models = LanguageModels(sizes, 1 / (singles.select("gram").distinct().count() + 1), f"languages-{uuid.uuid4().hex}")
    if sizes:
        # Spark removes this folder with the session. One partition is fetched at a time.
        path = os.path.join(tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), models.name)
        packed = values.orderBy("lang", "gram").select("gram", "share", "rest").mapInArrow(_pack, "grams binary, values binary")
        with open(f"{path}.grams", "wb") as grams, open(f"{path}.values", "wb") as shares:
            for row in packed.toLocalIterator():
                grams.write(row["grams"])
                shares.write(row["values"])
        for kind in ("grams", "values"):
            counts.sparkSession.sparkContext.addFile(f"{path}.{kind}")
    return models


def fit(docs: DataFrame) -> LanguageModels:
    """Models from every trigram of every row of ``docs`` (``text, lang``) with a language.

    Each language's limit of rejection is set on all its documents.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    models = _models(kept(known.mapInArrow(_count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))))

    def make():
        judge, places = Judge(models), {lang: i for i, lang in enumerate(models.languages)}
        return lambda langs, texts: ((lang, float(needed[places[lang]])) for lang, (total, needed) in zip(langs, judge.entropies(texts)) if total)

    needed = map_rows(known, "lang string, needed double", make).groupBy("lang").agg(F.percentile_approx("needed", 0.99).alias("most"))
    for row in needed.collect():
        models.limits[models.languages.index(row["lang"])] = 1.2 * row["most"]
    return models


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every row of ``docs``.

    ``score`` (0 to 1) is the language's share among all models, given what the text can
    show. Null texts and texts without letters are ``und`` with score 0 and rejected, as is
    everything where no language was learnt. Only ``doc_id`` and ``text`` are read, so other
    columns may have any name; repeated rows stay; an empty table gives an empty result.
    """
    def make():
        judge = Judge(models)
        return lambda ids, texts: ((i, *found) for i, found in zip(ids, judge.judge(texts)))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), f"doc_id {id_type}, lang_pred string, score double, rejected boolean", make)
