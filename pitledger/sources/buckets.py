"""Read and write bucketed Parquet folders, which Spark can join on their key without a shuffle.

Spark supports bucketing only for catalog tables, so a folder is registered as an external table
for the duration of each read or write. Dropping the table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitledger.sources.files import qualify_path


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"pitledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def save_bucketed(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    key: Sequence[str],
    buckets: int,
) -> None:
    """Write a new folder in which each partition is bucketed and sorted by the key."""
    writer = df.write.partitionBy(*partition_by).bucketBy(buckets, *key).sortBy(*key)
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=qualify_path(df.sparkSession, folder)
        )


@contextmanager
def read_bucketed(
    scan: DataFrame, partition_by: StructType, key: Sequence[str], buckets: int
) -> Iterator[DataFrame]:
    """Yield the input files of a plain scan as a bucketed table, including all partition columns.

    The DataFrame is valid only inside the `with` block.
    """
    spark = scan.sparkSession
    depth = len(partition_by)
    schema = StructType([*scan.drop(*partition_by.names).schema, *partition_by])
    folders = {unquote(file).rpartition("/")[0] for file in scan.inputFiles()}
    if not folders:
        yield scan.to(schema)
        return

    def build_partition_spec(folder: str) -> str:
        partition_values = (
            segment.split("=", 1) for segment in folder.split("/")[-depth:]
        )
        spec = ", ".join(
            f"{column} = {_sql_string_literal(unquote(value))}"
            for column, value in partition_values
        )
        return f"PARTITION ({spec})"

    with _temporary_table_name(spark) as table_name:
        spark.sql(f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
            PARTITIONED BY ({", ".join(partition_by.names)})
            CLUSTERED BY ({", ".join(key)}) SORTED BY ({", ".join(key)}) INTO {buckets} BUCKETS
            LOCATION {_sql_string_literal(min(folders).rsplit("/", depth)[0])}""")
        spark.sql(
            f"ALTER TABLE {table_name} ADD {' '.join(map(build_partition_spec, folders))}"
        )
        yield spark.table(table_name)
