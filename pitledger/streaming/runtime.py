"""Helpers to stream a table's files and publish each micro-batch exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitledger.config import Rules
from pitledger.enrichment.enricher import Enricher
from pitledger.sources.checked import SOURCE_FILE, validate_batch, stream_checked
from pitledger.sources.schemas import SCHEMAS
from pitledger.sources.store import Draft, Store
from pitledger.sources.tables import Tables, table_path

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 4000

_REPLAY_CHUNKS = 3 * REPLAY_BATCHES
_MAX_ROWS_PER_CHUNK = 10_000_000


def read_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in a directory. `publish_batches` validates them."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return stream_checked(reader, table, source_dir)


def stream_stored_table(
    store: Store, data_dir: str, table: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Stream columns of a stored table in `REPLAY_BATCHES` micro-batches, or more if it is large.

    A file is the smallest unit that Spark streams, so the table is first split into evenly sized
    chunks under the store root. That step is itself a checkpointed stream, so each replay splits
    only the files that have not been processed yet.
    """
    spark = store.spark
    chunks_dir = f"{store.root}/replay/pieces"
    # Opening the table validates all its files.
    row_count = getattr(Tables.from_folder(spark, data_dir), table).count()
    # A glob pattern lets the path match either a single file or a directory.
    path_glob = table_path(data_dir, f"{{{table}}}")
    source = spark.readStream.schema(SCHEMAS[table]).parquet(path_glob)
    source = source.select(SCHEMAS[table].names).select(*columns)
    source.writeStream.trigger(availableNow=True).start(
        chunks_dir,
        "parquet",
        checkpointLocation=f"{store.root}/replay/checkpoint",
        maxRecordsPerFile=min(
            math.ceil(row_count / _REPLAY_CHUNKS), _MAX_ROWS_PER_CHUNK
        ),
    ).awaitTermination()
    file_count = len(spark.read.schema(source.schema).parquet(chunks_dir).inputFiles())
    files_per_batch = min(math.ceil(file_count / REPLAY_BATCHES), MAX_FILES_PER_BATCH)
    return spark.readStream.load(
        chunks_dir, "parquet", source.schema, maxFilesPerTrigger=files_per_batch
    )


def publish_batches(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, Draft], None],
    every: str | None = None,
    columns: Sequence[str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `write_batch` and publishes the draft.

    With a trigger interval `every`, such as "1 minute", the query runs until stopped. Otherwise it
    stops after processing all available data. Joins and aggregations belong in `write_batch`, where
    adaptive query execution handles skewed keys as in any batch job.
    Only the given `columns` are read, and a file missing any of them fails the query.
    """
    if columns is not None:
        stream = stream.select(
            [n for n in stream.columns if n in (*columns, SOURCE_FILE)]
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Skip published batches: Spark reruns one that was published just before the query stopped.
        if batch_id > store.latest().notes.get("last_batch", -1):
            with store.publish(f"batch-{batch_id}") as draft:
                draft.notes["last_batch"] = batch_id
                write_batch(validate_batch(batch), draft)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def replay(
    start_query: Callable[[DataFrame, Enricher, Store], StreamingQuery],
    table: str,
    data_dir: str,
    store: Store,
    rules: Rules,
    columns: Sequence[str] = ("*",),
) -> Store:
    """Run a streaming job over a stored table, resuming from any earlier replay's checkpoint.

    Pass `columns` to replay only the columns that the job reads.
    """
    enricher = Enricher.from_folder(store.spark, data_dir, rules)
    start_query(
        stream_stored_table(store, data_dir, table, columns), enricher, store
    ).awaitTermination()
    return store
