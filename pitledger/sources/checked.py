"""Read tables while validating that every file has the declared columns.

Whether Spark infers a schema from one file or merges all of them, a column missing from a file is
read as null. To distinguish this from a stored null, the table is read with a sentinel default for
each column and then filtered for those sentinels. Valid files are skipped using their footer
statistics, so the check reads little more than the timestamp columns.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructField, StructType

from pitledger.sources.schemas import (
    OPTIONAL_COLUMNS,
    SCHEMAS,
    TIME,
    SchemaError,
    check_schema,
)

SOURCE_FILE = "_source_file"

_SENTINELS = {
    "bigint": "-9223372036854775783L",
    "int": "-2147483629",
    "string": "'\U0010ffff absent'",
    "date": "DATE '9999-12-17'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-17 00:00:00.000017'",
}


def _sentinel_literal(data_type: DataType) -> str:
    """Return a sentinel SQL literal near the minimum or maximum of the type's range."""
    if isinstance(data_type, ArrayType):
        return f"array({_sentinel_literal(data_type.elementType)})"
    if isinstance(data_type, StructType):
        fields = (
            f"'{field.name}', {_sentinel_literal(field.dataType)}"
            for field in data_type
        )
        return f"named_struct({', '.join(fields)})"
    if isinstance(data_type, DecimalType):
        return f"-{'9' * (data_type.precision - data_type.scale)}.{'7' * data_type.scale}BD"
    return _SENTINELS[data_type.simpleString()]


def _required_schema(table_name: str) -> StructType:
    return StructType(
        [
            f
            for f in SCHEMAS[table_name]
            if f.name not in OPTIONAL_COLUMNS.get(table_name, ())
        ]
    )


def _with_sentinel_default(field: StructField) -> StructField:
    """Return a copy of the field that defaults to its sentinel in files missing the column."""
    metadata = {"EXISTS_DEFAULT": _sentinel_literal(field.dataType)}
    return StructField(field.name, field.dataType, metadata=metadata)


def _is_sentinel(field: StructField) -> str:
    return f"{field.name} = {_sentinel_literal(field.dataType)}"


def _find_sentinel_columns(df: DataFrame, required_schema: StructType) -> DataFrame:
    """Return the `file` and `column` of every sentinel value found."""
    # Scan separately for predicates that footer statistics cannot answer: just one of them would
    # force every column in the same filter to be read.
    field_groups: dict[bool, list[StructField]] = {}
    for field in required_schema:
        needs_full_scan = field.dataType == TIME or isinstance(
            field.dataType, ArrayType
        )
        field_groups.setdefault(needs_full_scan, []).append(field)

    def find_sentinels(fields: list[StructField]) -> DataFrame:
        name_exprs = ", ".join(
            f"if({_is_sentinel(field)}, '{field.name}', NULL)" for field in fields
        )
        matches_df = df.where(" OR ".join(map(_is_sentinel, fields)))
        return matches_df.selectExpr(
            "_metadata.file_path AS file", f"explode(array({name_exprs})) AS column"
        )

    return reduce(DataFrame.union, map(find_sentinels, field_groups.values())).dropna()


def _missing_column_error(table_name: str, file: str, column: str) -> SchemaError:
    return SchemaError(f"table {table_name}, file {file}: column {column} is missing")


def _check_files(
    spark: SparkSession, table_name: str, path: str, file_format: str
) -> None:
    """Raise `SchemaError` for missing columns, i.e. sentinels that appear only as defaults."""
    required_schema = _required_schema(table_name)
    sentinel_schema = StructType(list(map(_with_sentinel_default, required_schema)))
    candidates_df = _find_sentinel_columns(
        spark.read.load(path, file_format, sentinel_schema), required_schema
    )
    if candidates_df.count():
        stored_sentinels_df = _find_sentinel_columns(
            spark.read.load(path, file_format, required_schema), required_schema
        )
        if first_missing := candidates_df.subtract(stored_sentinels_df).first():
            raise _missing_column_error(table_name, *first_missing)


def read_checked(
    spark: SparkSession, table_name: str, path: str, file_format: str
) -> DataFrame:
    """Read and validate a table, returning its declared columns followed by any extra columns.

    Raises `SchemaError` if a column is missing or has the wrong type in any file. Only
    `OPTIONAL_COLUMNS` may be missing from some of the files, in which case they are read as null.
    """
    try:
        df = spark.read.load(path, file_format, mergeSchema=True)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaError(
            f"table {table_name}: its files disagree on a column's type"
        ) from error
    declared_schema = SCHEMAS[table_name]
    check_schema(table_name, df.schema, declared_schema)
    if len(df.inputFiles()) > 1:
        _check_files(spark, table_name, path, file_format)
    ordered_schema = StructType(
        [
            *declared_schema,
            *(f for f in df.schema if f.name not in declared_schema.names),
        ]
    )
    return df if df.columns == ordered_schema.names else df.to(ordered_schema)


def stream_checked(reader: DataStreamReader, table_name: str, folder: str) -> DataFrame:
    """Stream a table's declared columns from the Parquet files that land in a folder.

    Adds each row's file path as `SOURCE_FILE`. Every micro-batch must go through `validate_batch`.
    """
    required_columns = _required_schema(table_name).names
    fields = [
        _with_sentinel_default(f) if f.name in required_columns else f
        for f in SCHEMAS[table_name]
    ]
    stream_df = reader.schema(StructType(fields)).parquet(folder)
    columns = (F.col(field.name).alias(field.name, metadata={}) for field in fields)
    source_file = F.col("_metadata.file_path").alias(
        SOURCE_FILE, metadata={"table": table_name}
    )
    return stream_df.select(*columns, source_file)


def validate_batch(batch_df: DataFrame) -> DataFrame:
    """Validate a `stream_checked` micro-batch and drop `SOURCE_FILE`; pass other batches through.

    Raises `SchemaError`, naming the file, if a source file lacks one of the batch's required
    columns. Files that yield a sentinel are checked against their own schema, so stored values
    that equal a sentinel are still valid.
    """
    if SOURCE_FILE not in batch_df.columns:
        return batch_df
    table_name = batch_df.schema[SOURCE_FILE].metadata["table"]
    required_fields = [
        field
        for field in _required_schema(table_name)
        if field.name in batch_df.columns
    ]
    candidates_df = (
        batch_df.where(" OR ".join(map(_is_sentinel, required_fields)))
        .select(SOURCE_FILE)
        .distinct()
    )
    for (file,) in candidates_df.toLocalIterator():
        file_columns = batch_df.sparkSession.read.parquet(unquote(file)).columns
        for field in required_fields:
            # Partition columns are stored in the path rather than in the file.
            if field.name not in file_columns and f"/{field.name}=" not in file:
                raise _missing_column_error(table_name, file, field.name)
    return batch_df.drop(SOURCE_FILE)
