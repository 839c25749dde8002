"""Lazy, schema-validated access to a job's input tables."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from pitledger.session import build_tables_concurrently
from pitledger.sources.checked import read_checked
from pitledger.sources.schemas import SCHEMAS, check_schema


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    """Return a table's path under `folder`. The path may be a single file or a directory."""
    return f"{folder.rstrip('/')}/{name}.{file_format}"


class Tables:
    """Input tables exposed as attributes, each loaded and schema-validated on first access."""

    movements: DataFrame
    raw_movements: DataFrame
    units: DataFrame
    aliases: DataFrame
    unit_attrs: DataFrame
    equipment: DataFrame
    line_items: DataFrame
    item_measures: DataFrame
    measure_attrs: DataFrame
    spotting_matrix: DataFrame
    vocab: DataFrame
    shift_calendar: DataFrame

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in SCHEMAS}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Tables:
        """Read tables from `<folder>/<name>.<format>`, in a typed format such as Parquet or ORC."""

        def open_table(name: str) -> DataFrame:
            return read_checked(
                spark, name, table_path(folder, name, file_format), file_format
            )

        return cls(open_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> Tables:
        """Read tables registered as `<namespace>.<name>` in any of the session's catalogs."""
        return cls(lambda name: spark.table(f"{namespace}.{name}"))

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        if unknown := sorted(overrides.keys() - SCHEMAS.keys()):
            raise ValueError(f"unknown tables: {', '.join(unknown)}")
        return Tables(
            lambda name: overrides[name] if name in overrides else getattr(self, name)
        )

    def check(self, first_name: str, *other_names: str) -> None:
        """Validate the named tables eagerly so that a long job fails fast on a schema mismatch."""
        build_tables_concurrently(
            getattr(self, first_name).sparkSession,
            lambda name: getattr(self, name),
            other_names,
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        with self._locks[name]:
            if name not in self._opened:
                df = self._open_table(name)
                check_schema(name, df.schema, SCHEMAS[name])
                self._opened[name] = df
        return self._opened[name]
