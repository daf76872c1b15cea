"""Text helpers: credential redaction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A credential is the text after 'access_token=' up to the next '&', white space or end.
TOKEN_PATTERN = r"access_token=[^&\s]*"
TOKEN_MASK = "access_token=***"


def redact(text: Column) -> Column:
    """Replace every access_token value by ``***``; null stays null."""
    return F.regexp_replace(text, TOKEN_PATTERN, TOKEN_MASK)


def has_token(text: Column) -> Column:
    return F.coalesce(text.contains("access_token="), F.lit(False))
