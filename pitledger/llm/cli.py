"""Apply one of the training data operators to a corpus folder, and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pitledger.llm import queries
from pitledger.session import build_session

COMMANDS = {
    "format-chats": queries.formatted_conversations,
    "extract-text": queries.page_main_texts,
    "pack": queries.packed_documents,
    "near-duplicates": queries.simhash_components,
    "neighbours": queries.embedding_neighbours,
    "licenses": queries.license_report,
    "benchmark-leaks": queries.benchmark_leaks,
    "dedup-lines": queries.documents_without_recurring_lines,
    "archive": queries.archived_pages,
    "grade": queries.document_grades,
    "audit-sources": queries.source_divergences,
    "search": queries.benchmark_search_hits,
    "shard": queries.sharded_documents,
}

# These commands write files to a dedicated subfolder and return an index of those files.
_SUBFOLDERS = {"archive": "archives", "shard": "shards"}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitledger.llm", description=__doc__)
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument("--input", required=True, help="folder of corpus tables")
    parser.add_argument("--output", required=True, help="new folder to write to")
    args = parser.parse_args(argv)
    spark = build_session(f"pitledger {args.command}")
    command = COMMANDS[args.command]
    if args.command in _SUBFOLDERS:
        index = command(spark, args.input, f"{args.output}/{_SUBFOLDERS[args.command]}")
        index.write.parquet(f"{args.output}/index")
    else:
        command(spark, args.input).write.parquet(args.output)
