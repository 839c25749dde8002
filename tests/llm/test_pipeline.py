"""End-to-end tests for the pipeline and all queries. All tables built here are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

import corpus_pipeline
from pitledger.llm import queries
from pitledger.llm.cli import main
from pitledger.sources.scratch import get_checkpoint_folder, checkpoint_to_parquet
from tests.llm.corpus import CORPUS_SCHEMAS, documents, random_text, write_corpus
from tests.support.tables import collect_by_key, tuples

# Expected output row count per query when every input table holds two all-null rows.
NULL_INPUT_ROW_COUNTS = {
    queries.formatted_conversations: 1,
    queries.page_main_texts: 2,
    queries.packed_documents: 2,
    queries.simhash_components: 2,
    queries.embedding_neighbours: 0,
    queries.license_report: 2,
    queries.benchmark_leaks: 0,
    queries.documents_without_recurring_lines: 2,
    queries.archived_pages: 1,
    queries.document_grades: 2,
    queries.source_divergences: 0,
    queries.benchmark_search_hits: 0,
    queries.sharded_documents: 2,
    corpus_pipeline.run: 0,
}


@pytest.fixture(scope="module")
def null_corpus(spark, tmp_path_factory) -> str:
    tables = dict.fromkeys(CORPUS_SCHEMAS, [{}, {}])
    return write_corpus(tmp_path_factory.mktemp("nulls"), tables, clashes=True)


@pytest.mark.parametrize(
    "query", NULL_INPUT_ROW_COUNTS, ids=lambda query: query.__name__
)
def test_queries_handle_empty_tables_and_all_null_rows(
    spark, null_corpus, tmp_path, query
):
    assert tuples(query(spark, write_corpus(tmp_path, {}))) == []
    assert len(tuples(query(spark, null_corpus))) == NULL_INPUT_ROW_COUNTS[query]


def test_each_stage_handles_all_null_rows(spark, null_corpus):
    docs_df = queries.read_table(spark, null_corpus, "documents")
    stage_outputs = [
        stage(spark, docs_df, null_corpus) for _, stage in corpus_pipeline.STAGES
    ]
    assert [len(tuples(df)) for df in stage_outputs] == [0, 0, 1, 2, 2]


def test_each_stage_removes_exactly_the_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    eval_text = random_text(rng, 30)
    footer = random_text(rng, 12)
    long_text = random_text(rng, 3000)
    texts = {n: random_text(rng, 80) for n in range(100)}
    texts |= {n: random_text(rng, 80).replace(" ", " | ") for n in range(100, 130)}
    texts |= {
        n: f"{random_text(rng, 40)} insult {random_text(rng, 40)}"
        for n in range(130, 160)
    }
    texts |= {
        200: f"{random_text(rng, 80)}\n{footer}",
        201: f"{random_text(rng, 80)}\n{footer}",
        202: footer,
    }
    texts |= {300: long_text, 301: long_text, 302: f"{long_text} more"}
    texts |= {400: f"{random_text(rng, 50)} {eval_text}"}
    tables = {
        "documents": [
            (n, text, "xx", "made up", len(text)) for n, text in texts.items()
        ],
        "labels": [
            (n, int(not 100 <= n < 130), int(n >= 130)) for n in range(160) if n % 5
        ],
        "benchmark": [(1, eval_text)],
    }
    folder = write_corpus(tmp_path, tables, clashes=True)
    docs_df = queries.read_table(spark, folder, "documents")
    expected_removals = [set(range(100, 160)), {202}, {301, 302}, {400}]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, expected_removals, strict=False
    ):
        result_df = checkpoint_to_parquet(stage(spark, docs_df, folder))
        assert result_df.dtypes == docs_df.dtypes
        assert (
            collect_by_key(docs_df, "doc_id").keys()
            - collect_by_key(result_df, "doc_id").keys()
            == removed_ids
        )
        docs_df = result_df
    texts[201] = texts[201].split("\n")[0]
    for doc_id, text, n_chars in tuples(docs_df.select("doc_id", "text", "n_chars")):
        assert (text, n_chars) == (texts[doc_id], len(texts[doc_id]))
    packed_rows = tuples(corpus_pipeline.pack_sequences(spark, docs_df, folder))
    assert {doc_id for doc_id, *_ in packed_rows} == collect_by_key(
        docs_df, "doc_id"
    ).keys()
    assert tuples(corpus_pipeline.run(spark, folder)) == packed_rows


def test_removes_near_duplicate_even_after_line_deduplication(spark, tmp_path):
    rng = random.Random(2)
    text = "\n".join(random_text(rng, 40) for _ in range(100))
    texts = [text, f"{text}\nby someone else", random_text(rng, 50)]
    folder = write_corpus(
        tmp_path, {"documents": [(*row, "", "", 0) for row in enumerate(texts)]}
    )
    docs_df = documents(spark, enumerate(texts))
    cleaned_df = checkpoint_to_parquet(
        corpus_pipeline.remove_recurring_lines(spark, docs_df, folder)
    )
    assert tuples(cleaned_df)[1] == (1, "by someone else")
    deduplicated_df = corpus_pipeline.remove_near_duplicates(spark, cleaned_df, folder)
    assert tuples(deduplicated_df) == [(0, texts[0]), (2, texts[2])]


def test_failed_run_resumes_and_does_not_truncate_long_text(
    spark, tmp_path, monkeypatch
):
    def fail_stage(*_):
        raise ConnectionError

    text = random_text(random.Random(3), 300_000)
    folder = write_corpus(tmp_path, {"documents": [(1, text, "", "", 0)]})
    stages = corpus_pipeline.STAGES
    output = str(tmp_path / "stages")
    checkpoint_folder = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    existing_checkpoints = set(checkpoint_folder.glob("pitledger-*"))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], fail_stage)]
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, folder, output)
    completed_stages = [(name, fail_stage) for name, _ in stages[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*completed_stages, *stages[2:]])
    pieces_df = corpus_pipeline.run(spark, folder, output).select("piece", "ids_crc32")
    expected_df = queries.tokenize_documents(documents(spark, [(1, text)])).select(
        pieces_df.columns
    )
    assert tuples(pieces_df) == tuples(expected_df)
    assert set(checkpoint_folder.glob("pitledger-*")) == existing_checkpoints
    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.run(spark, f"{folder}/.", output)


def test_cli_writes_results_and_archives(spark, samples, tmp_path):
    for command in ("licenses", "archive"):
        main(
            [
                command,
                "--input",
                str(samples / "sf0.001"),
                "--output",
                str(tmp_path / command),
            ]
        )
    counts = [
        spark.read.parquet(str(tmp_path / n)).count()
        for n in ("licenses", "archive/index")
    ]
    assert counts == [200, 50] and any(tmp_path.glob("archive/archives/*.warc.gz"))
