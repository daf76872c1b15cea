"""What reviewers made of suspicious strings in logs, settings and notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources.tables import table_path


def labelled_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example for each string found in a text that reviewers call a credential or harmless by majority.

    Verdicts count whatever their case and outer spaces; unsure ones don't. Ties are left out, and so
    are strings that their text does not hold, as they show no context.
    """
    verdict = F.lower(F.trim("verdict"))

    def votes(name: str) -> F.Column:
        return F.count_if(F.coalesce(verdict == name, F.lit(False)))

    return (spark.read.parquet(table_path(data_dir, "finding_reviews")).where((F.col("found") != "") & F.contains("text", "found"))
            .groupBy("text", "found").agg(votes("credential").alias("yes"), votes("harmless").alias("no"))
            .where(F.col("yes") != F.col("no")).select("text", "found", (F.col("yes") > F.col("no")).alias("is_credential")))


LABELLED_FINDINGS_SQL = r"""
WITH votes AS (SELECT text, found, sum(CASE lower(trim(verdict)) WHEN 'credential' THEN 1 WHEN 'harmless' THEN -1 ELSE 0 END) AS lead
               FROM finding_reviews WHERE found <> '' AND contains(text, found) GROUP BY text, found)
SELECT text, found, lead > 0 AS is_credential FROM votes WHERE lead <> 0
"""
