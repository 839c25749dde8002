"""Schema evolution for tables created before dig zones were tracked.

Only the schema changes. Existing files are not rewritten and read as null in the new columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitledger.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS, check_schema

# The columns that dig zone tracking adds to the staging and landing tables.
STAGING_ADDITIONS, LANDING_ADDITIONS = (
    StructType([SCHEMAS[table][name] for name in OPTIONAL_COLUMNS[table]])
    for table in ("movements", "raw_movements")
)


def _missing_fields(
    table: str, existing_schema: StructType, new_fields: StructType
) -> StructType:
    common_fields = StructType(
        [field for field in new_fields if field.name in existing_schema.names]
    )
    check_schema(table, existing_schema, common_fields)
    return StructType(
        [field for field in new_fields if field.name not in existing_schema.names]
    )


def add_missing_table_columns(
    spark: SparkSession, table: str, new_fields: StructType
) -> list[str]:
    """Add any missing columns to a catalog table and return their names. Idempotent."""
    missing = _missing_fields(table, spark.table(table).schema, new_fields)
    if missing.names:
        statement = f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({missing.toDDL()})"
        spark.sql(statement, args={"table": table})
    return missing.names


def read_with_added_columns(
    spark: SparkSession, path: str, new_fields: StructType
) -> DataFrame:
    """Read a Parquet directory outside the catalog in which only newer files have `new_fields`."""
    inferred_schema = spark.read.parquet(path).schema
    schema = StructType(
        [*inferred_schema, *_missing_fields(path, inferred_schema, new_fields)]
    )
    return spark.read.schema(schema).parquet(path)


def with_missing_columns(df: DataFrame, new_fields: StructType) -> DataFrame:
    """Add any missing columns to a DataFrame, filled with nulls."""
    missing = _missing_fields("in memory", df.schema, new_fields)
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing}
    )


def append_to_table(df: DataFrame, table: str) -> None:
    """Append to a catalog table by column name, since schema evolution affects column order."""
    schema = df.sparkSession.table(table).schema
    check_schema(table, schema, df.schema)
    df.to(schema).write.insertInto(table)
