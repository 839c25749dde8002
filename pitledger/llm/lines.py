"""Deduplicate lines across documents by log template mining.

As in Drain (He et al., 2017), obvious variable tokens are masked, and a fixed-depth tree routes
each line to a leaf by its token count and leading tokens. Each remaining token is a field. Drain
then merges a leaf's lines sequentially, so its result depends on input order and a large leaf must
fit in one task. This module instead derives a line's templates in two ways:

- By support: count the distinct texts that have each value in each field of a leaf. A line's
  highest-support fields are its constants and the rest become wildcards. This finds frequent
  templates.
- By predecessor: compare the line with the earlier line that introduced the most of its prefix
  fields (`forerunner`). The fields they share form a template for both. This finds near-duplicate
  pairs even when coincidental matches with other lines distort their support counts.

Every step is a pre-aggregated count or a join, regardless of leaf size.

Most leaves contain one line or duplicates of it, and need no comparison. A first scan finds the
leaves whose lines differ, and a second scan fetches the tokens for those leaves only.

A line's *pattern* is its masked token sequence. The `wording` column holds the hash of the pattern,
and `spelling` the hash of the raw line.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.llm.blocks import (
    map_partitions,
    flat_map_values,
    text_key,
    sanitize_text,
)
from pitledger.llm.bloom import BloomFilter
from pitledger.operators.lookup import lookup, skew_join
from pitledger.sources.scratch import checkpoint_to_parquet

# Bytes that mark a token as a variable value: a number, date, id, email address or URL.
_VALUE_MARKER_BYTES = b"0123456789@/"
_VALUE_MARKER_PATTERN = re.compile(b"[%s]" % _VALUE_MARKER_BYTES)
_WILDCARD = b"<*>"


@dataclass(frozen=True)
class TemplateRules:
    """Settings for mining line templates and thresholds for treating them as recurring."""

    # Number of tokens that, with the token count, form the leaf key. Only masking generalises them.
    leading_tokens: int = 2
    # Minimum fraction and number of a line's tokens that a template keeps, capped at its length.
    similarity: float = 0.65
    min_constants: int = 4
    # A template recurs if it appears in this many distinct texts and its tokens across them total
    # at least `min_repeated_tokens`. Short lines match by chance, so they need more support.
    min_documents: int = 2
    min_repeated_tokens: int = 20
    # Whether the first document keeps its lines, so heavily duplicated text is not lost entirely.
    keep_first: bool = True


DEFAULT_TEMPLATE_RULES = TemplateRules()


def _tokenize_and_mask(line: bytes) -> list[bytes]:
    """Tokenize a line and mask its values. A line of mostly values is data and stays unmasked."""
    tokens = line.split()
    if len(line.translate(None, _VALUE_MARKER_BYTES)) == len(line):
        return tokens
    masked = [
        _WILDCARD if _VALUE_MARKER_PATTERN.search(token) else token for token in tokens
    ]
    return masked if 2 * masked.count(_WILDCARD) <= len(tokens) else tokens


def _hash_tokens(*tokens: bytes) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(tokens)) >> 1


def _leaf_key(tokens: list[bytes], rules: TemplateRules) -> int:
    return _hash_tokens(b"%d" % len(tokens), *tokens[: rules.leading_tokens])


def _hash_lines(text: bytes, rules: TemplateRules) -> Iterator[tuple]:
    """Yield each non-blank line's number, raw hash, leaf key, pattern hash and token count."""
    for line_number, line in enumerate(text.split(b"\n")):
        if tokens := _tokenize_and_mask(line):
            yield line_number, _hash_tokens(line), _leaf_key(
                tokens, rules
            ), _hash_tokens(b" ".join(tokens)), len(tokens)


def _build_line_patterns(
    texts: DataFrame, usage: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return the `leaf`, `length`, `masked` text and `copies` of each `wording` in `usage`.

    A template for the pattern has its leading tokens and at least `needed` constant fields.
    """
    bloom_filter = BloomFilter.of(usage, "spelling")

    def build_pattern_row(tokens: list[bytes]) -> tuple:
        num_tokens = len(tokens)
        masked = b" ".join(tokens)
        num_constants = max(
            math.ceil(rules.similarity * num_tokens),
            min(num_tokens, rules.min_constants),
        )
        min_fields = max(1, num_constants - rules.leading_tokens)
        return (
            _leaf_key(tokens, rules),
            _hash_tokens(masked),
            num_tokens,
            min_fields,
            masked,
        )

    def extract_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            lines_by_hash = {
                _hash_tokens(line): line
                for line in b"\n".join(batch[0].to_pylist()).split(b"\n")
            }
            hashes = np.fromiter(lines_by_hash, np.int64)
            candidates = (
                lines_by_hash[line_hash]
                for line_hash in hashes[bloom_filter.find(hashes)].tolist()
            )
            yield list(
                zip(
                    *map(build_pattern_row, map(_tokenize_and_mask, candidates)),
                    strict=True,
                )
            )

    schema = "leaf long, wording long, length int, needed int, masked string"
    patterns = map_partitions(
        texts.select("text"), extract_patterns, schema
    ).dropDuplicates(["wording"])
    return patterns.join(usage.select("wording", "copies"), "wording")


def _aggregate_pattern_usage(lines: DataFrame) -> DataFrame:
    """Return each pattern's distinct text count (`copies`), `first` occurrence and a `spelling`."""
    occurrence = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key", "line", "wording"
    )
    return (
        lines.groupBy("wording", "text_key")
        .agg(*(F.min(name).alias(name) for name in ("doc_id", "line", "spelling")))
        .groupBy("wording")
        .agg(
            F.count("*").alias("copies"),
            F.min(occurrence).alias("first"),
            F.min("spelling").alias("spelling"),
        )
    )


def _find_shared_fields(patterns: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return patterns with enough `fields` that recur in their leaf, and each field's `support`.

    `common` counts the fields shared with other patterns. Lines that share a template and may
    differ in k fields must match in one of the first k + 1 (prefix filtering); `early` holds the
    common fields in that prefix.
    """
    fields = (
        patterns.selectExpr("*", "posexplode(split(masked, ' ')) AS (place, token)")
        .where(F.col("place") >= rules.leading_tokens)
        .selectExpr(
            *("wording", "needed", "copies", "xxhash64(leaf, place, token) AS field"),
            "place <= length - needed AS is_early",
        )
    )
    aggregations = (
        F.sum("copies").alias("support"),
        (F.count("*") > 1).alias("is_common"),
    )
    field_support = checkpoint_to_parquet(
        fields.groupBy("field").agg(*aggregations).where("support > 1")
    )
    return (
        lookup(fields, field_support, "field", how="inner")
        .groupBy("wording")
        .agg(
            F.max("needed").alias("needed"),
            F.collect_list(F.struct("field", "support")).alias("fields"),
            F.count_if("is_common").alias("common"),
            F.expr("collect_list(field) FILTER (WHERE is_common AND is_early)").alias(
                "early"
            ),
        )
        .where("size(fields) >= needed")
    )


def _template_expressions(constants_col: str, rules: TemplateRules) -> list[str]:
    """Return SQL for the `template` hash and constant `tokens` count of a sorted field array."""
    token_count_expr = f"{rules.leading_tokens} + size({constants_col}) AS tokens"
    return [f"xxhash64({constants_col}) AS template", token_count_expr]


def _select_templates_by_support(
    shared_fields: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Build each pattern's template from its `needed` highest-support fields, including ties."""
    # As a column, `cutoff` could be inlined into the filter, repeating the sort for every field.
    constants_expr = """transform(array(sort_array(fields.support, false)[needed - 1]),
        cutoff -> sort_array(filter(fields, f -> f.support >= cutoff).field))[0]"""
    with_constants = shared_fields.withColumn("constants", F.expr(constants_expr))
    return with_constants.selectExpr(
        "wording", *_template_expressions("constants", rules)
    )


def _templates_from_predecessors(
    shared_fields: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Build the template each pattern shares with its predecessor, the latest candidate if tied."""
    variants = shared_fields.where("common >= needed")
    prefix_fields = variants.selectExpr("first", "explode(early) AS field")
    first_occurrences = checkpoint_to_parquet(
        prefix_fields.groupBy("field").agg(F.min("first").alias("opener"))
    )
    pairs = (
        lookup(
            prefix_fields.select("first.wording", "field"), first_occurrences, "field"
        )
        .where("opener.wording <> wording")
        .groupBy("wording", "opener")
        .count()
        .groupBy("wording")
        .agg(F.max(F.struct("count", "opener"))["opener"].alias("forerunner"))
    )
    pattern_fields = variants.selectExpr("wording", "needed", "fields.field AS own")
    predecessor_fields = variants.selectExpr("wording", "fields.field AS other")
    # Explode a one-element array so the intersection is computed once instead of per reference.
    constants = F.explode(F.array(F.sort_array(F.array_intersect("own", "other"))))
    return (
        lookup(
            pairs.join(pattern_fields, "wording"),
            predecessor_fields,
            {"wording": "forerunner.wording"},
        )
        .withColumn("constants", constants)
        .where("size(constants) >= needed")
        .selectExpr("wording", *_template_expressions("constants", rules), "forerunner")
    )


def mine_line_templates(
    docs: DataFrame, rules: TemplateRules = DEFAULT_TEMPLATE_RULES
) -> DataFrame:
    """Mine the line templates of each distinct text, skipping lines with no similar line.

    Returns `template` (a hash), its number of constant `tokens`, `text_key`, the text's smallest
    `doc_id` and the numbers of its `lines` that match the template.
    """
    texts = docs.select(
        "doc_id",
        text_key("text").alias("text_key"),
        sanitize_text("text").cast("binary").alias("text"),
    )
    schema = "line int, spelling long, leaf long, wording long, length int"
    lines = checkpoint_to_parquet(
        flat_map_values(texts, "text", partial(_hash_lines, rules=rules), schema)
    )
    leaves = checkpoint_to_parquet(
        lines.groupBy("leaf", "length")
        .agg(
            F.count("*").alias("lines"),
            F.min("wording").alias("wording"),
            (F.min("wording") != F.max("wording")).alias("varied"),
        )
        .where("lines > 1")
    )
    multi_pattern_leaves = leaves.where("varied").select("leaf")
    usage = checkpoint_to_parquet(
        _aggregate_pattern_usage(
            lookup(lines, multi_pattern_leaves, "leaf", how="left_semi")
        )
    )
    shared_fields = _find_shared_fields(
        checkpoint_to_parquet(_build_line_patterns(texts, usage, rules)), rules
    )
    shared_fields = checkpoint_to_parquet(
        shared_fields.join(usage.select("wording", "first"), "wording")
    )
    pair_templates = checkpoint_to_parquet(
        _templates_from_predecessors(shared_fields, rules)
    )
    # In a leaf with a single pattern, every token is a constant.
    exact_templates = leaves.where("NOT varied").select("wording", "wording", "length")
    templates = checkpoint_to_parquet(
        _select_templates_by_support(shared_fields, rules)
        .union(pair_templates.drop("forerunner"))
        .union(exact_templates)
    )
    # Count only a predecessor's first occurrence to limit fan-out, as it may have many successors.
    occurrence_cols = ["template", "tokens", "doc_id", "text_key", "line"]
    return (
        skew_join(lines, templates, "wording")
        .select(occurrence_cols)
        .union(
            pair_templates.select("template", "tokens", "forerunner.*").select(
                occurrence_cols
            )
        )
        .groupBy("template", "tokens", "text_key")
        .agg(F.min("doc_id").alias("doc_id"), F.collect_set("line").alias("lines"))
    )


def find_recurring_lines(
    docs: DataFrame, rules: TemplateRules = DEFAULT_TEMPLATE_RULES
) -> DataFrame:
    """Return `text_key` and sorted line numbers (`dropped`) for each text with lines to drop."""
    occurrences = checkpoint_to_parquet(mine_line_templates(docs, rules))
    first_text_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key"))[
        "text_key"
    ]
    recurring_templates = (
        occurrences.groupBy("template", "tokens")
        .agg(F.count("*").alias("texts"), first_text_key.alias("first_text"))
        .where(F.col("texts") >= rules.min_documents)
        .where(F.col("texts") * F.col("tokens") >= rules.min_repeated_tokens)
    )
    duplicates = lookup(
        occurrences, recurring_templates, ["template", "tokens"], how="inner"
    )
    if rules.keep_first:
        duplicates = duplicates.where("text_key <> first_text")
    line_numbers = duplicates.select("text_key", F.explode("lines").alias("line"))
    return line_numbers.groupBy("text_key").agg(
        F.sort_array(F.collect_set("line")).alias("dropped")
    )


def drop_recurring_lines(
    docs: DataFrame,
    rules: TemplateRules = DEFAULT_TEMPLATE_RULES,
    *,
    report_as: str | None = None,
) -> DataFrame:
    """Remove lines that match recurring templates from `text`, preserving all rows and columns.

    Lines are split on line feeds, and blank lines are kept. Exact duplicates of a text, including
    duplicate rows, count as one document and produce the same output. The first document is the one
    with the smallest `doc_id`; null ids sort last, and ties are broken by `text_key`. Null text
    stays null, and a text that loses every line becomes empty. `report_as` names a column to add or
    replace with the zero-based numbers of the dropped lines. Texts and lines are compared without
    truncation, and empty input gives empty output.
    """
    keyed_docs = docs.select(
        text_key("text").alias("text_key"), F.struct("*").alias("doc")
    )
    annotated_docs = lookup(
        keyed_docs, checkpoint_to_parquet(find_recurring_lines(docs, rules)), "text_key"
    )
    # As a column, `lines` could be inlined into a later filter, repeating the split for every line.
    filtered_text_expr = """transform(array(split(doc.text, '\\n')), lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n]), '\\n'))[0]"""
    doc = F.col("doc").withField(
        "text", F.expr(f"if(dropped IS NULL, doc.text, {filtered_text_expr})")
    )
    if report_as is not None:
        doc = doc.withField(
            report_as, F.coalesce("dropped", F.array().cast("array<int>"))
        )
    return annotated_docs.select(doc.alias("doc")).select("doc.*")
