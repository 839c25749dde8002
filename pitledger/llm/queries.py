"""Queries that run each operator on a full table of a corpus directory with production settings."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.llm.chat import format_conversations
from pitledger.llm.decontamination import Contamination
from pitledger.llm.divergence import audit_sources
from pitledger.llm.extraction import (
    extract_main_text,
    fit_weights,
    label_by_article_element,
)
from pitledger.llm.licenses import scan_licenses
from pitledger.llm.lines import drop_recurring_lines
from pitledger.llm.neighbours import ProjectionIndex
from pitledger.llm.packing import pack_pieces
from pitledger.llm.quality import (
    GradeModel,
    fit_grade_model,
    grade_documents,
    sample_ratings,
)
from pitledger.llm.search import StratifiedIndex
from pitledger.llm.shards import write_shards
from pitledger.llm.simhash import find_near_duplicate_groups
from pitledger.llm.tokens import tokenize_and_split
from pitledger.llm.warc import (
    pages_to_captures,
    read_archives,
    resolve_revisits,
    write_archives,
)
from pitledger.sources.scratch import new_work_folder
from pitledger.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024

# A rated document scores one point for being well written and one for being non-toxic.
TOP_GRADE = 2

# The licence phrases that `license_report` counts and locates.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

# The sampling stride for query vectors, and the number of neighbours returned per query.
QUERY_STRIDE, NEIGHBOURS = 20, 20

# The number of documents returned per benchmark item.
SEARCH_HITS = 10

SHARDS, SHUFFLE_SEED = 8, 42


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant's messages."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with an article element."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages, fit_weights(label_by_article_element(pages)))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, each with a CRC-32 of its token ids.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_split(docs, tokenizer_path, SEQUENCE_TOKENS, END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document pieces to sequences using the minimum bin slack packing heuristic."""
    pieces = tokenize_documents(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_STRIDE == 0)
    return ProjectionIndex.build(vectors).search(queries, NEIGHBOURS)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base notice positions, declared licences and restrictiveness score."""
    base_notices = F.filter("notices", lambda notice: notice.phrase.isin(*BASE_PHRASES))
    scans = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "base", base_notices
    )
    return scans.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(base.label, labels)), ',') AS labels",
        "score",
        "array_join(expressions, '; ') AS expressions",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each 'copy' of a benchmark item or of an item class's shared text, with its alignment.

    Two other kinds of row reference no document: 'member' for each item in a copied class, and
    'too_short' for each item that is too short to search for.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = Contamination.search(docs, benchmark)
    report = contamination.copies().drop("text_key").withColumn("kind", F.lit("copy"))
    for kind, items in (
        ("member", contamination.members),
        ("too_short", contamination.too_short),
    ):
        report = report.unionByName(
            items.withColumn("kind", F.lit(kind)), allowMissingColumns=True
        )
    return report


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove recurring boilerplate lines from each document and count the lines dropped."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs, report_as="dropped").selectExpr(
        "doc_id",
        "text",
        "bigint(length(text)) AS n_chars",
        "size(dropped) AS lines_dropped",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back the record metadata.

    `output_dir` defaults to a new directory under the cluster's shared directory.
    """
    archive_dir = output_dir or new_work_folder(spark)
    pages = read_table(spark, data_dir, "pages")
    write_archives(pages_to_captures(pages, F.lit(datetime.now(UTC))), archive_dir)
    headers = read_archives(spark, archive_dir).selectExpr(
        "page_id",
        "record_type",
        "payload_digest",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS found_digest",
    )
    return resolve_revisits(headers, ["payload_bytes", "found_digest"]).selectExpr(
        "page_id",
        "payload_bytes",
        "found_digest AS payload_digest",
        "record_type",
        "refers_to",
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> GradeModel:
    """Fit a model for grades 0 to `TOP_GRADE` on a bounded sample of the labelled documents."""
    labels = read_table(spark, data_dir, "labels")
    ratings = labels.selectExpr("doc_id", "int(quality) + 1 - int(toxic) AS grade")
    return fit_grade_model(
        sample_ratings(read_table(spark, data_dir, "documents"), ratings)
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, top-grade probability and `keep` flag."""
    docs = read_table(spark, data_dir, "documents")
    return grade_documents(docs, fit_quality_model(spark, data_dir), TOP_GRADE)


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distances to other sources and overrepresented terms, per language and source."""
    audit = audit_sources(read_table(spark, data_dir, "documents"))
    pairs, terms = (
        df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
        for part, df in (("pair", audit.distances), ("term", audit.overused))
    )
    return pairs.union(terms)


def benchmark_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return StratifiedIndex.build(docs, only_for=benchmark).search(
        benchmark, SEARCH_HITS
    )


def sharded_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents in random order to shards of equal row count, and return a manifest.

    `size` is the text's length in bytes plus one for the end-of-document marker. Shards are split
    by row count, so adding a shard changes all of them and `grown_shard` is null. `output_dir`
    defaults to a new directory under the cluster's shared directory.
    """
    docs = read_table(spark, data_dir, "documents")
    shard_dir = output_dir or new_work_folder(spark)
    return write_shards(docs, shard_dir, SHARDS, SHUFFLE_SEED).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
