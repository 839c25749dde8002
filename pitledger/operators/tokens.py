"""Split a text column into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.functions.text import tokens


def explode_tokens(df: DataFrame, column: str, delimiter: str) -> DataFrame:
    """Return one row per token, with a 1-based `token_no`. Null text yields one null-token row."""
    indexed_tokens = F.posexplode_outer(tokens(column, delimiter)).alias(
        "token_no", "token"
    )
    return df.select("*", indexed_tokens).withColumn("token_no", F.col("token_no") + 1)
