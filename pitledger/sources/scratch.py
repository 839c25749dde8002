"""Working space in the folder that the cluster shares, `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pitledger.sources.files import get_file_system

# Parquet checkpoint folders created in the innermost `temporary_work` block.
_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_work_tables", default=None
)


def _remove_at_exit(spark: SparkSession, temp_folder: str) -> None:
    fs, path = get_file_system(spark, temp_folder)
    fs.deleteOnExit(path)


def _unique_folder_path(parent: str) -> str:
    return f"{parent.rstrip('/')}/pitledger-{uuid.uuid4().hex}"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    It must be configured except in local mode, where it defaults to a new folder under the
    warehouse folder. That default is deleted when the application exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = _unique_folder_path(spark.conf.get("spark.sql.warehouse.dir"))
        sc.setCheckpointDir(folder)
        _remove_at_exit(spark, folder)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique, unused path under the checkpoint folder."""
    return _unique_folder_path(get_checkpoint_folder(spark))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint folder so that it survives executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame as Parquet so that later joins are planned using its actual size.

    Writes to a new folder, which is deleted when the enclosing `temporary_work` block exits, or at
    application exit if there is no such block.
    """
    spark = df.sparkSession
    folder = new_work_folder(spark)
    df.write.parquet(folder)
    if (tracked_folders := _temporary_folders.get()) is None:
        _remove_at_exit(spark, folder)
    else:
        tracked_folders.append(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Delete the Parquet checkpoints created inside the `with` block when it exits."""
    tracked_folders: list[str] = []
    token = _temporary_folders.set(tracked_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in tracked_folders:
            fs, path = get_file_system(spark, folder)
            fs.delete(path, True)
