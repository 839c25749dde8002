"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory, which holds
the ratings and the benchmark. All stages but the last preserve their input columns, including
extra ones. Every stage processes very long texts without truncation and handles empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.llm.decontamination import drop_contaminated
from pitledger.llm.lines import drop_recurring_lines
from pitledger.llm.packing import pack_pieces
from pitledger.llm.quality import select_documents
from pitledger.llm.queries import (
    SEQUENCE_TOKENS,
    TOP_GRADE,
    fit_quality_model,
    read_table,
    tokenize_documents,
)
from pitledger.llm.simhash import drop_near_duplicates
from pitledger.sources.store import Store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents predicted to be high quality and non-toxic, dropping null and blank texts.

    Each row is scored on its text alone. If there are no ratings, all non-blank texts are kept.
    """
    return select_documents(docs, fit_quality_model(spark, sf_dir), TOP_GRADE)


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines from all but their first document and recompute `n_chars`.

    Documents that are blank before or after cleaning are dropped. Exact copies and duplicate rows
    produce identical output, so the next stage can deduplicate them.
    """
    cleaned = drop_recurring_lines(docs).where(F.col("text").rlike(r"\S"))
    updates = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return cleaned.withColumns(updates)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each SimHash cluster.

    Duplicate rows share a cluster, as do all texts without words, including nulls. Documents are
    also matched on their original corpus text, looked up by id, because line deduplication has
    already removed the lines that near duplicates shared.
    """
    return drop_near_duplicates(docs, earlier=read_table(spark, sf_dir, "documents"))


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text copies a benchmark item, regardless of id. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its position in a training sequence and its token `ids`.

    Null text is treated as empty. Every row counts as a separate document, including duplicates.
    """
    packed = pack_pieces(tokenize_documents(docs), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_recurring_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, checkpointing each output as Parquet under the stage name.

    A stage's temporary tables are removed when it finishes. Pass the `output_dir` of an interrupted
    run to resume after its last completed stage; the default is a new directory in shared storage.
    """
    store = Store(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    if store.latest().notes.get("corpus", sf_dir) != sf_dir:
        raise ValueError(f"{store.root} holds the stages of another corpus")
    for name, stage in STAGES:
        if not store.has(name):
            with store.publish(name) as draft:
                draft.notes["corpus"] = sf_dir
                draft.replace(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs
