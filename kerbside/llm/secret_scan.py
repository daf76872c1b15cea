"""Credentials in texts: candidates by pattern, false positives removed by a random forest.

Any unbroken run of 16 or more key characters with letters and digits is a candidate,
and so is a shorter value with both that is assigned to a credential's name.
The forest sees its length, how often its characters change class, how much of it is
made of dictionary words, where it stands and which words are next to it. It is trained
on findings that people have judged (:func:`reviewed_findings`); :func:`known_findings` makes some where there are none.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.shared import kept, map_rows

# An equals sign belongs to a run only at its end; elsewhere it parts a name from its value.
CANDIDATE = re.compile(r"[A-Za-z0-9_+/-]{16,}(?:=+(?![A-Za-z0-9_+/=-]))?")
LETTER, DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")
WORD = re.compile(r"[a-z]{3,}")
# Words next to a credential, and those next to identifiers that are no secret.
SECRET_WORDS = re.compile(r"(?i:token|secret|passw|pwd|api.?key|credential|auth(?!or(?!i[sz]))|bearer|private)")
HARMLESS_WORDS = re.compile(r"(?i)sha|md5|commit|checksum|digest|uuid|href|src=|id=|version|example")
ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
# A credential's name up to the sign that assigns, and a value: to the quote's end, or to what ends a bare one.
NAME = re.compile(rf"{SECRET_WORDS.pattern}[^\s=:]*\s*$")
SIGN = re.compile("[=:]")
VALUE = re.compile(r"""\s{0,8}(?:"([^"\s]{6,})|'([^'\s]{6,})|([^\s"'`&,;<>(){}\[\]=:]{6,}+(?:=+(?![A-Za-z0-9_+/=-]))?)(?![(\[]))""")
BESIDE = 30
# Public forms of credentials: access key ids, personal and chat tokens, signed web tokens.
FORMS = re.compile(r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|eyJ[A-Za-z0-9_-]{10,}|sk_live_[A-Za-z0-9]{16,})$")
FINDING = "start int, stop int, secret string, before string, after string, features array<double>"


def _class(char: str) -> str:
    return "a" if char.islower() else "A" if char.isupper() else "0" if char.isdigit() else "-"


def features(secret: str, before: str, after: str) -> list[float]:
    """What the forest sees of a candidate, besides its share of dictionary words."""
    classes = [_class(c) for c in secret]
    kinds = Counter(classes)
    changes = sum(a != b for a, b in zip(classes, classes[1:])) / max(1, len(secret) - 1)
    return [float(min(len(secret), 200)), changes, len(set(secret)) / min(len(secret), 64),
            *(kinds[k] / len(secret) for k in "aA0-"), float(before.endswith(("/", "\\", ".", "@")) or after.startswith(("/", "@", "."))),
            float("/" in secret), float(bool(ASSIGNED.search(before))), float(bool(SECRET_WORDS.search(before))),
            float(bool(HARMLESS_WORDS.search(before))), float(before[-1:] in "\"'"), float(after[:1] in "\"'")]


def spans(text: str) -> Iterator[tuple[int, int]]:
    """Where the candidates of a text are. Runs within a value assigned to a credential's name are part of it."""
    starts, stops = [], [0]
    for sign in SIGN.finditer(text):
        if NAME.search(text, max(0, sign.start() - BESIDE), sign.start()) and (value := VALUE.match(text, sign.end())):
            start, found = value.start(value.lastindex), value[value.lastindex]
            found = found if value.lastindex < 3 else found.rstrip(".?")
            if start >= stops[-1] and "://" not in found and LETTER.search(found) and DIGIT.search(found):
                starts.append(start)
                stops.append(start + len(found))
    yield from zip(starts, stops[1:])
    for m in CANDIDATE.finditer(text):
        after = bisect_right(stops, m.start(), 1) - 1
        if (after == len(starts) or starts[after] >= m.end()) and LETTER.search(m[0]) and DIGIT.search(m[0]):
            yield m.span()


def common_words(docs: DataFrame, least_share: float = 1e-5) -> DataFrame:
    """The dictionary, a ``word`` a row: those in two or more documents and in ``least_share`` of all.

    Letters next to digits are no word here, or pieces of random keys would become words.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{3,}\b"), 0))
    return (docs.select(F.explode(words).alias("word")).groupBy("word").count()
            .where(F.col("count") >= max(2.0, least_share * docs.count())).select("word"))


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one row a candidate: its place in code points, itself, the text beside it and its features."""
    def make():
        def work(ids: list, texts: list) -> Iterator[tuple]:
            for key, text in zip(ids, texts):
                for start, stop in spans(text or ""):
                    secret, before, after = text[start:stop], text[max(0, start - BESIDE):start], text[stop:stop + 10]
                    yield key, start, stop, secret, before, after, features(secret, before, after), WORD.findall(secret.lower())
        return work

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _with_dictionary_share(map_rows(docs.select("doc_id", "text"), f"doc_id {id_type}, {FINDING}, words array<string>", make), docs)


def _with_dictionary_share(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``found`` with the share of each ``secret`` that dictionary ``words`` cover as its last feature."""
    # The number tells repeated rows apart; it is stored with them, so it stays the same.
    found = kept(found.withColumn("number", F.monotonically_increasing_id()))
    covered = (found.select("number", F.explode("words").alias("word")).join(common_words(docs), "word")
               .groupBy("number").agg(F.sum(F.length("word")).alias("covered")))
    share = F.coalesce("covered", F.lit(0)) / F.length("secret")
    return (found.join(covered, "number", "left").withColumn("features", F.concat("features", F.array(share)))
            .drop("number", "words", "covered"))


def reviewed_findings(reviewed: DataFrame, docs: DataFrame) -> DataFrame:
    """``features, label`` of ``reviewed`` strings: ``text, found, is_credential``. ``docs`` give the dictionary.

    A string is seen where its text holds it first. Rows with a null, and strings that are empty or not in their text, are left out.
    """
    def make():
        def work(texts: list, found: list, labels: list) -> Iterator[tuple]:
            for text, secret, label in zip(texts, found, labels):
                if text and secret and label is not None and (at := text.find(secret)) >= 0:
                    before, after = text[max(0, at - BESIDE):at], text[at + len(secret):at + len(secret) + 10]
                    yield secret, features(secret, before, after), float(label), WORD.findall(secret.lower())
        return work

    rows = map_rows(reviewed.select("text", "found", "is_credential"), "secret string, features array<double>, label double, words array<string>", make)
    return _with_dictionary_share(rows, docs).select("features", "label")


def known_findings(found: DataFrame) -> DataFrame:
    """``features, label`` of candidates that their form or setting decides; the rest is left out.

    Public credential forms and values assigned to a credential's name are secrets.
    Parts of addresses and paths, and what stands alone in prose, are not. What follows a
    credential's name without a sign may be either.
    """
    named = F.col("before").rlike(f"{SECRET_WORDS.pattern}[^\\s=:]*\\s*[=:]\\s*[\"']?$")
    secret = F.col("secret").rlike(FORMS.pattern) | named
    harmless = F.col("before").rlike(r"[/@.]$") | F.col("after").rlike(r"^[/@.]") | (F.col("before").rlike(r"\p{L}\s$") & ~F.col("before").rlike(rf"{SECRET_WORDS.pattern}\S*\s$"))
    return found.select("features", F.when(secret, 1.0).when(harmless, 0.0).alias("label")).where(F.col("label").isNotNull())


def fit(findings: DataFrame, most: int = 20_000) -> RandomForestClassificationModel | None:
    """A forest from ``most`` labelled findings at most, or none unless both labels occur."""
    parts = [findings.where(F.col("label") == label).orderBy(F.xxhash64("features")).limit(most // 2) for label in (0.0, 1.0)]
    rows = kept(parts[0].unionByName(parts[1]).select(array_to_vector("features").alias("features"), "label"))
    if rows.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=30, maxDepth=8, seed=7).fit(rows)


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, least: float = 0.5) -> DataFrame:
    """``doc_id, start, stop, secret, score``: each credential found in ``docs``.

    The forest learns from candidates that their form or setting decides, and from ``findings``
    where given: ``features`` and ``label`` (1 secret, 0 not). ``start`` and ``stop`` count
    code points. Where only one label is known, every candidate is returned with score 1.

    Only ``doc_id`` and ``text`` are read, so other columns may have any name. Null and
    empty texts hold nothing; repeated rows are each searched; an empty table gives an
    empty result.
    """
    found = kept(candidates(docs))
    known = known_findings(found)
    model = fit(known if findings is None else known.unionByName(findings.select("features", F.col("label").cast("double").alias("label"))))
    if model is None:
        scored = found.withColumn("score", F.lit(1.0))
    else:
        scored = (model.transform(found.withColumn("vector", array_to_vector("features")).drop("features").withColumnRenamed("vector", "features"))
                  .withColumn("score", vector_to_array("probability")[1]))
    return scored.where(F.col("score") >= least).select("doc_id", "start", "stop", "secret", "score")
