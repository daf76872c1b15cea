"""Operators on document texts, against brute force, exact round trips and held-out rows."""

import hashlib
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from kerbside.llm import byte_bpe, decontamination, language_id, personal_data, quality, queries, secret_scan, simhash
from kerbside.plans.review_queries import labelled_findings

# Invented texts: null, empty, blank, repeated, short and very long ones.
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "one two"), (5, "one two"), (6, "x" * 200_000), (7, "a b " * 30_000), (8, "É🙂 中文  's")]


def _docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return (spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("own")).withColumn("fingerprint", F.lit(1))
            .withColumn("spans", F.lit(0)).withColumn("ids", F.lit(None).cast("string")))


def _near_copies(seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    rows = []
    for group in range(40):
        text = [rng.choice(words) for _ in range(300)]
        for _ in range(rng.randint(1, 4)):
            copy = list(text)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(300)] = rng.choice(words)
            rows.append((len(rows) + 10, " ".join(copy)))
    return rows


def _components(prints, most):
    """Brute force: flood fill over all pairs."""
    left, found = dict(prints), {}
    while left:
        first = min(left)
        edge, group = [(first, left.pop(first))], []
        while edge:
            key, value = edge.pop()
            group.append(key)
            near = [k for k, v in left.items() if (v ^ value).bit_count() <= most]
            edge += [(k, left.pop(k)) for k in near]
        found |= dict.fromkeys(group, min(group))
    return found


def test_near_duplicates_equal_all_pairs(spark):
    rows = _near_copies() + ODD
    got = simhash.near_duplicates(_docs(spark, rows)).collect()
    assert len(got) == len(rows)
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in got}
    assert {r["doc_id"]: r["component_id"] for r in got} == _components(prints, 4)
    for key, text in rows[:20] + ODD[:6]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert prints[key] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_crowded_anchors_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rng, base = random.Random(5), 0x123456789ABCDEF
    values = {base ^ sum(1 << b for b in rng.sample(range(40, 62), rng.randint(0, 4))) for _ in range(150)} | {rng.getrandbits(62) for _ in range(50)}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    assert {v: root(v) for v in values} == _components({v: v for v in values}, 4)


def test_encoding_equals_the_tokenizer_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.read_ranks(spark, queries.rank_file())
    # The split pattern published with the rank files.
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    pieces = ["'", "s", "re", "ll", " ", "  ", "\n", "\t", "a", "É", "1", "²", "!", "\u00a0", "中", "🙂", "word", "<|endoftext|>", "\x1c"]
    rows = ODD + [(100 + i, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 30)))) for i in range(300)]
    got = queries.encoded_digests(_docs(spark, rows), ranks).collect()
    expected = []
    for key, text in rows:
        ids = library.encode_ordinary(text or "")
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        expected.append((key, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, got)) == sorted(expected)


def test_fixed_spans_equal_the_plain_patterns(spark):
    """Addresses and numbers here are made up for the test."""
    rng = random.Random(4)
    pieces = ["a@b.com", "+x", "1.2.3.4", ".5", "999", "4111 1111 1111 1111", "-", " ", "é", "🙂", "+49 30 1234567", "x.y@", "0", "@", "\n", "(017) 555-7713"]
    rows = ODD + [(100 + i, "".join(rng.choice(pieces) for _ in range(rng.randint(1, 12)))) for i in range(400)]
    docs = _docs(spark, rows)
    got = sorted((r["doc_id"], [tuple(s) for s in r["fixed_spans"]], [tuple(s) for s in r["spans"]]) for r in personal_data.find_personal_data(docs).collect())

    def digits(text):
        return re.sub("[^0-9]", "", text)

    def luhn(text):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(text))) % 10 == 0
    plain = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    expected = sorted((key, [(kind, *m.span()) for kind, (pattern, valid) in plain.items()
                             for m in re.finditer(pattern, (text or "")[:10_000]) if valid(m[0])]) for key, text in rows)
    assert [(key, fixed) for key, fixed, _ in got] == expected
    assert all(set(fixed) <= set(spans) for _, fixed, spans in got)


def test_personal_data_beside_the_fixed_patterns(spark):
    """Invented addresses and numbers: written out ones are added, what follows an order's word is not."""
    rows = [(i, f"call 030 555 {1000 + i} or write to anna{i} [at] site [dot] org") for i in range(60)]
    rows += [(100 + i, f"see order 030 555 {1000 + i}-x") for i in range(60)] + [(200 + i, f"phone +49 30 555{1000 + i} now") for i in range(60)]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["stop"]) for s in r["spans"]] for r in personal_data.find_personal_data(_docs(spark, rows)).collect()}
    for key, text in rows:
        expected = ([("email", text.index("anna"), len(text)), ("phone", 5, 17)] if key < 100 else [] if key < 200 else [("phone", 6, 20)])
        assert found[key] == expected


def test_personal_data_in_a_text_of_200000_numbers(spark):
    """The address is made up. The time for such a text must not grow with the square of its numbers."""
    text = ", ".join(str(10 + i % 90) for i in range(200_000)) + " me@here.org" + " 1234567" * 3
    docs = _docs(spark, [(1, text)])
    start = time.monotonic()
    found = personal_data.find_personal_data(docs).first()
    assert [tuple(s) for s in found["fixed_spans"]] == [("email", text.index("me@"), text.index("me@") + 11)]
    assert personal_data.redact(docs).first()["text"] == text.replace("me@here.org", "[EMAIL]")
    assert time.monotonic() - start < 60


def test_redaction_of_many_spans(spark):
    """Invented addresses, far more text than one piece."""
    text = "é🙂 ".join(f"u{i}@ex{i}.org or 10.0.0.{i % 256}, " + "x" * (i % 700) for i in range(400))
    masked = "é🙂 ".join("[EMAIL] or [IP], " + "x" * (i % 700) for i in range(400))
    assert personal_data.redact(_docs(spark, [(1, text)])).first()["text"] == masked


def test_redaction_keeps_everything_else(spark):
    """The address and number are made up for the test."""
    docs = _docs(spark, [(1, "mail me@here.org or +1 (212) 555-0100."), (2, "nothing here"), (3, None)])
    got = personal_data.redact(docs)
    assert got.columns == docs.columns
    assert [r["text"] for r in got.orderBy("doc_id").collect()] == ["mail [EMAIL] or [PHONE].", "nothing here", None]


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = queries.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert len(judged) > 50 and (judged["predicted"] == judged["quality"]).mean() > 0.95
    empty = quality.quality_scores(_docs(spark, ODD), labels.where("false")).collect()
    assert [r["score"] for r in empty] == [1.0] * len(ODD)


def test_quality_learns_from_1500_documents_a_label(spark):
    """The texts are made up for the test."""
    docs = _docs(spark, [(i, f"text number {i}") for i in range(3200)])
    model = quality.fit(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")))
    assert len(model.labels) == 3000 and len(model.centre) == 2 * 1024 + 1


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    judged = queries.languages(spark, folder).where("held_out").join(docs, "doc_id").toPandas()
    assert len(judged) > 100 and (judged["lang_pred"] == judged["lang"]).mean() > 0.95
    known = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), ("x", None)], "text string, lang string")
    found = {r["doc_id"]: r for r in language_id.identify(_docs(spark, [*ODD, (20, "the dog and the cat")]), language_id.fit(known)).collect()}
    assert found[1]["lang_pred"] == found[3]["lang_pred"] == "und" and found[20]["lang_pred"] == "en"
    nothing = language_id.fit(known.where("false"))
    assert {r["lang_pred"] for r in language_id.identify(_docs(spark, ODD), nothing).collect()} == {"und"}


def test_language_models_hold_every_trigram(spark):
    """Texts of random letters, made up for the test, against a plain model of all their trigrams."""
    rng, texts = random.Random(6), {}
    for lang, first in (("one", 0x4E00), ("two", 0x5000)):
        texts[lang] = "".join(chr(first + rng.randrange(1000)) for _ in range(400_000))
    models = language_id.fit(spark.createDataFrame([(t, lang) for lang, t in texts.items()], "text string, lang string"))

    counts = {lang: Counter(zip(f" {t}", t, f"{t[1:]} ")) for lang, t in texts.items()}
    letters = len({c for own in counts.values() for _, _, c in own})

    def plain(own):
        pairs = Counter((b, c) for _, b, c in own)
        singles, tables = Counter(c for _, c in pairs), []
        for grams in (own, pairs):
            total, kinds = Counter(), Counter()
            for gram, n in grams.items():
                total[gram[:-1]] += n
                kinds[gram[:-1]] += 1
            tables.append((grams, total, kinds))

        def probability(gram):
            found = 0.99 * singles[gram[2]] / len(pairs) + 0.01 / (letters + 1)
            for (grams, total, kinds), own_gram in ((tables[1], gram[1:]), (tables[0], gram)):
                if total[own_gram[:-1]]:
                    found = (max(0, grams[own_gram] - 0.75) + 0.75 * kinds[own_gram[:-1]] * found) / total[own_gram[:-1]]
            return found
        return probability
    known = {lang: plain(own) for lang, own in counts.items()}
    # Half of each text is from either language, so neither is certain.
    docs = [(i, texts["one"][i * 9:i * 9 + 4] + texts["two"][i * 7:i * 7 + 4]) for i in range(50)]
    for row in language_id.identify(_docs(spark, docs), models).collect():
        text = docs[row["doc_id"]][1]
        odds = {lang: math.prod(map(p, zip(f" {text}", text, f"{text[1:]} "))) for lang, p in known.items()}
        assert row["lang_pred"] == max(odds, key=odds.get)
        assert row["score"] == pytest.approx(max(odds.values()) / sum(odds.values()), rel=1e-6)


def test_rare_languages_reject_texts_too(spark):
    """One document among thousands, all made up for the test, sets its language's limit."""
    rows = [(f"the cat and the dog number {'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyzabcd'[i // 100 % 10]}{'efghijklmn'[i // 1000]}", "en")
            for i in range(6000)]
    models = language_id.fit(spark.createDataFrame([*rows, ("le chat et le chien", "fr")], "text string, lang string"))
    assert models.languages == ["en", "fr"] and all(math.isfinite(limit) for limit in models.limits)


def test_leaked_items_equal_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet").toPandas() for t in ("documents", "benchmark"))
    whole = {i: decontamination.shingles(decontamination.words_of(t)) for i, t in zip(items["item_id"], items["text"])}
    expected = set()
    for key, text in zip(docs["doc_id"], docs["text"]):
        own = decontamination.shingles(decontamination.words_of(text))
        expected |= {(key, i) for i, s in whole.items() if len(s & own) >= 0.8 * len(s)}
    found = queries.leaked_items(spark, folder)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected and expected
    one = spark.createDataFrame([(1, "one two", None), (2, None, None)], "item_id int, question string, answer string")
    odd = _docs(spark, ODD)
    assert sorted(r["doc_id"] for r in decontamination.find_items(odd, one).collect()) == [4, 5, 5]
    assert decontamination.without_items(odd, one).count() == len(ODD) - 3
    assert decontamination.find_items(odd, one.where("false")).count() == 0


def test_index_retrieves_what_scoring_every_item_does():
    """Words and items are random and made up for the test."""
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(6000)]
    texts = [" ".join(words[at:at + rng.randrange(1, 60)]) for at in rng.sample(range(5900), 300)]
    index = decontamination.ItemIndex([(i, t, None) for i, t in enumerate(texts)] + [(-1, None, None)], 0.7)
    assert len(index.items) == 300 and index.late.any()
    terms = np.array([index.terms.get(w.encode(), 0) for w in words])
    starts = np.arange(0, 5900, 50)
    found = {(p, at): score for p, at, score in index.retrieve(terms, starts, starts + 100)}
    expected = {}
    for p, start in enumerate(starts):
        held = np.isin(np.repeat(index.places // index.blocks, np.diff(index.starts)), terms[start:start + 100])
        scores = np.bincount(index.item[held], index.impact[held], 300)
        expected |= {(p, at): scores[at] for at in np.flatnonzero(scores >= 1).tolist()}
    assert found == pytest.approx(expected) and 100 < len(found) < 300 * len(starts)


def test_documents_are_read_once_for_ten_thousand_items(spark):
    """Items are numbers in words, made up for the test; two documents hold one each."""
    items = spark.range(10000).selectExpr("id AS item_id", "concat_ws(' ', transform(sequence(1, 12), i -> concat('n', id, 'x', i))) AS question",
                                          "concat('answer ', id) AS answer")
    held = [(r["item_id"], f"before it {r['question']} {r['answer']} after it") for r in items.where("item_id IN (7, 9999)").collect()]
    found = decontamination.find_items(_docs(spark, held + ODD), items)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(7, 7), (9999, 9999)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_secrets_are_told_from_harmless_ids(spark):
    """All credentials and ids here are random and made up for the test."""
    rng = random.Random(9)
    rows, secret = [], set()
    for key in range(200):
        value = "".join(rng.choice("0123456789abcdef") for _ in range(40))
        rows.append((key, f'some words token = "{value}" and more' if key % 2 else f"some words at example.org/{value} and more"))
        secret |= {key} if key % 2 else set()
    docs = _docs(spark, rows + [(k + 1000, t) for k, t in ODD])
    found = secret_scan.find_secrets(docs).collect()
    assert {r["doc_id"] for r in found} == secret
    texts = dict(rows)
    assert all(texts[r["doc_id"]][r["start"]:r["stop"]] == r["secret"] for r in found)


def test_forest_judges_held_out_reviews(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    reviewed = labelled_findings(spark, folder).withColumn("held_out", F.crc32("found") % 4 == 0)
    model = secret_scan.fit(secret_scan.reviewed_findings(reviewed.where("not held_out"), docs))
    rest = secret_scan.reviewed_findings(reviewed.where("held_out"), docs)
    judged = model.transform(rest.withColumn("features", array_to_vector("features"))).select("label", "prediction").toPandas()
    usual = max(judged["label"].mean(), 1 - judged["label"].mean())
    accuracy = (judged["label"] == judged["prediction"]).mean()
    print("accuracy on held-out reviews", accuracy, "of the usual label", usual, len(judged))
    assert len(judged) > 200 and accuracy > usual + 0.1


def test_secrets_in_settings_and_addresses(spark):
    """All credentials and ids here are random and made up for the test."""
    rng = random.Random(2)
    forms = [("the api_key={}", 32), ("export SERVICE_TOKEN_V2={}\nexport MODE=fast", 40), ("see https://example.org/cb?access_token={}&page=2", 24),
             ('password = "{}"', 12), ("db_password={}\n", 9), ("my password: {}.", 8), ("see commit {} for more", None), ("at example.org/{}/index", None)]
    rows, expected = [], set()
    for key in range(400):
        form, length = forms[key % len(forms)]
        value = "a1" + "".join(rng.choice("0123456789abcdef") for _ in range((length or 40) - 2))
        rows.append((key, form.format(value)))
        expected |= {(key, value)} if length else set()
    assert {(r["doc_id"], r["secret"]) for r in secret_scan.find_secrets(_docs(spark, rows)).collect()} == expected


def test_dictionary_holds_words_of_all_documents(spark):
    """The words are made up for the test: each stands in two of many documents."""
    def word(n):
        return "w" + "".join(chr(97 + n // 26 ** i % 26) for i in range(4))
    rows = [(key, f"{word(key // 2)} a1{word(key)}2b") for key in range(50_000)]
    assert {r["word"] for r in secret_scan.common_words(_docs(spark, rows)).collect()} == {word(n) for n in range(25_000)}
    found = secret_scan.candidates(_docs(spark, [(1, "apple"), (2, "apple"), (3, "12345apple1234567890"), (3, "12345apple1234567890")])).collect()
    assert [r["features"][-1] for r in found] == [0.25, 0.25]


def test_empty_tables(spark):
    none = _docs(spark, ODD).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert simhash.near_duplicates(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert quality.quality_scores(none, labels).count() == 0
    assert secret_scan.find_secrets(none).count() == 0
