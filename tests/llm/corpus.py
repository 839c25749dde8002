"""Synthetic text and tables for the tests. None of it is real text."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support.tables import Rows, create_df, run_sql, to_arrow, tuples

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "doc key row text_key fingerprint component_id first lines dropped grade keep leaks score "
    "length piece start ids rank offset sequence_id serial part size payload digest vector a.b"
).split()

_WORDS = [
    "".join(parts) for parts in product("bdfgklmnrst", "aeiou", "bdfgklmnrst", "aeioué")
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(2, len(_WORDS) + 2)))


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate synthetic words with Zipf-distributed frequencies, as in natural language."""
    return " ".join(rng.choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, list(rows), "doc_id long, text string")


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in COLLIDING_COLUMNS))


def write_corpus(
    data_dir: Path, tables: Mapping[str, Rows], *, clashes: bool = False
) -> str:
    """Write all corpus tables and return the directory. Tables not in `tables` are written empty."""
    for name, ddl in CORPUS_SCHEMAS.items():
        table = to_arrow(tables.get(name, []), StructType.fromDDL(ddl))
        for column in COLLIDING_COLUMNS if clashes else ():
            table = table.append_column(column, pa.repeat("extra", len(table)))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return tuples(run_sql(data_dir, statement))
