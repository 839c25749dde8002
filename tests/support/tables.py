"""Helpers for writing test tables and collecting results as Python values."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitledger.sources.schemas import SCHEMAS
from pitledger.sources.store import WRITE_COLUMN

# Rows are tuples in column order, or dicts in which missing columns default to null.
Rows = Sequence[tuple | dict]


def to_arrow(rows: Rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, rows: Rows, schema_ddl: str) -> DataFrame:
    return spark.createDataFrame(
        to_arrow(rows, StructType.fromDDL(schema_ddl)), schema_ddl
    )


def write_rows(path: Path, table_name: str, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(rows, SCHEMAS[table_name]), path)


def write_tables(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every input table and return the directory. Tables not provided are written empty."""
    for name in SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def read_tables(input_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def run_sql(input_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return pa.table(connection.sql(query))


def tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_by_key(result: DataFrame, key: str = "movement_id") -> dict:
    """Collect rows as dicts indexed by the `key` column, which must be unique."""
    rows = result.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_matches_sql(result: DataFrame, input_dir: str, query: str) -> None:
    expected = run_sql(input_dir, query)
    assert result.columns == expected.column_names
    actual_rows = tuples(result)
    expected_rows = tuples(expected)
    assert len(actual_rows) == len(expected_rows) > 0
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert actual_row == tuple(
            pytest.approx(v, 1e-9) if isinstance(v, float) else v for v in expected_row
        )


def physical_plan(result: DataFrame) -> str:
    """Return the physical plan as text. After an action on `result`, this is the final plan."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_writes() -> Iterator[dict[str, DataFrame]]:
    """Record the DataFrames written to Parquet within the context, keyed by output path."""
    dfs_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str, *args, **options) -> None:
        dfs_by_path[path] = writer._df
        if WRITE_COLUMN in path:
            # Force planning now, since the job's input may only be in the catalog during the write.
            writer._df._jdf.queryExecution().executedPlan()
        original_parquet(writer, path, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_write)
        yield dfs_by_path


@contextmanager
def recorded_reads() -> Iterator[set[str]]:
    """Record the Parquet paths read within the context."""
    read_paths = set()
    original_parquet = DataFrameReader.parquet

    def record_read(reader: DataFrameReader, *paths: str, **options) -> DataFrame:
        read_paths.update(paths)
        return original_parquet(reader, *paths, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", record_read)
        yield read_paths


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
