"""The text-preparation operators over a folder of tables, each a function of ``(spark, data_dir)``.

The folder holds ``documents`` (``doc_id, text, lang, source, n_chars``), ``labels``
(``doc_id, quality, toxic``), ``benchmark`` (``item_id, text``), ``pages`` (``page_id, url, html``), ``finding_reviews`` (``text, found, verdict``)
and ``embeddings`` (``vec_id, embedding``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import (byte_bpe, decontamination, filter_audit, language_id, mixing, personal_data, quality, secret_scan, simhash,
                          url_filter, vector_search, warc)
from kerbside.llm.shared import kept, new_folder
from kerbside.plans.review_queries import labelled_findings

ALLOWED = ["org/", "com/fr/"]
BLOCKED = ["example.org/es/", "example.org/en/1", "com/de/"]
KEPT_FROM = 0.7
WORDS = r"[^\x20\x09-\x0D]+"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def test_items(benchmark: DataFrame) -> DataFrame:
    """``item_id, question, answer`` from whole texts: the last sentence is the answer."""
    last = r"(?s)^(.*[.?!])\s+([^.?!]+[.?!]*\s*)$"
    return benchmark.select("item_id", F.when(F.col("text").rlike(last), F.regexp_extract("text", last, 1)).otherwise(F.col("text")).alias("question"),
                            F.when(F.col("text").rlike(last), F.regexp_extract("text", last, 2)).alias("answer"))


def rank_file() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Number of tokens, and digests of the ids and of the text decoded from them."""
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), words=4, most_bits=4)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC files in the shared folder and read them back."""
    folder = new_folder(spark, "warc")
    warc.write_archive(_table(spark, data_dir, "pages"), folder, least_bytes=0)
    return warc.payloads(warc.read_archive(spark, folder))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoded_digests(_table(spark, data_dir, "documents"), byte_bpe.read_ranks(spark, rank_file()))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), ALLOWED, BLOCKED)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents, told from harmless strings as reviewers tell them."""
    docs = _table(spark, data_dir, "documents")
    return secret_scan.find_secrets(docs, secret_scan.reviewed_findings(labelled_findings(spark, data_dir), docs))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the fixed patterns' spans, their digest, and all spans as text."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("fixed_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(written("fixed_spans").cast("binary"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learnt from three quarters of the labels."""
    labels = _table(spark, data_dir, "labels").where(~_held_out(4, 2))
    scores = quality.quality_scores(_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= KEPT_FROM).cast("int").alias("predicted"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learnt from four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    found = language_id.identify(docs, language_id.fit(docs.where(~_held_out(5, 0))))
    return found.select("doc_id", _held_out(5, 0).alias("held_out"), "lang_pred", "score", "rejected")


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items found in documents."""
    return decontamination.find_items(_table(spark, data_dir, "documents"), test_items(_table(spark, data_dir, "benchmark")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth."""
    return vector_search.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, neighbours=5)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix half as large again as all documents, with the sources weighing 3, 1 and 2 in turn."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"), F.regexp_count("text", F.lit(WORDS)), ["doc_id"], weights=(3, 1, 2), share=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language, alone and after each other, and how many good and toxic documents go.

    A: under 100 words; B: under 80 % distinct words; C: over 10 % capitals; D: holds one of #$%&*|; E: repeats an earlier text.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all("text", F.lit(WORDS), F.lit(0))
    checked = kept(_table(spark, data_dir, "documents").select("doc_id", "lang", text.alias("text")).select(
        "doc_id", "lang", F.sha2("text", 256).alias("digest"), F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct_words"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("capitals"), F.length("text").alias("length"), F.col("text").rlike("[#$%&*|]").alias("signs")))
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(*[F.max(F.col(c) == 1).alias(c) for c in ("quality", "toxic")])
    filters = {"A": F.col("words") < 100, "B": 100 * F.col("distinct_words") < 80 * F.col("words"), "C": 100 * F.col("capitals") > 10 * F.col("length"),
               "D": F.col("signs"), "E": F.col("repeats")}
    return filter_audit.audit(filter_audit.with_repeats(checked, "digest").join(labels, "doc_id", "left"), F.col("lang"), filters,
                              {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")})
