"""From raw documents to token ids, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is written before
the next stage reads it. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import byte_bpe, decontamination, personal_data, queries, quality, simhash
from kerbside.llm.shared import new_folder


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null and empty texts are judged by the labelled texts nearest to an empty one; repeated rows are judged alike.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.keep_good(docs, labels, queries.KEPT_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of repeated rows, whatever their ids.

    Null, empty and blank texts are one group.
    """
    return simhash.one_of_each(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a test item. Null and empty texts hold none; repeated rows go or stay together."""
    return decontamination.without_items(docs, queries.test_items(spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew.

    All rows stay; a null text stays null, and so does its count.
    """
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, with digests of the ids and of the text decoded from them.

    Null texts are encoded as empty ones; repeated rows are each encoded.
    """
    return queries.encoded_digests(docs, byte_bpe.read_ranks(spark, queries.rank_file()))


STAGES = [("quality", keep_good), ("near duplicates", keep_one_of_each), ("test items", drop_leaked),
          ("personal data", mask_personal_data), ("token ids", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is kept in the shared folder."""
    folder, docs = new_folder(spark, "corpus"), spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
