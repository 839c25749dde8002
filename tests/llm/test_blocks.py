"""Tests for the shared operator helpers: blocks, word hashing and the Bloom filter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from pitledger.llm.blocks import (
    BLOCK_BYTES,
    split_batches,
    flat_map_values,
    text_bytes,
    sanitize_text,
)
from pitledger.llm.bloom import BloomFilter
from pitledger.llm.words import WordHashes
from tests.llm.corpus import documents
from tests.support.tables import tuples


def test_split_batches_limits_block_size_without_splitting_rows():
    texts = ["x" * 1000] * 3000 + ["y" * 3 * BLOCK_BYTES] + ["z"] * 10
    blocks = list(split_batches([pa.record_batch({"text": texts})]))
    assert [text for block in blocks for text in block["text"].to_pylist()] == texts
    assert all(block.nbytes <= BLOCK_BYTES or block.num_rows == 1 for block in blocks)


def test_flat_map_values_emits_zero_or_more_rows_per_value(spark):
    docs = documents(spark, [(1, "a b"), (2, ""), (None, "c")])
    words = flat_map_values(docs, "text", lambda text: zip(text.split()), "word string")
    assert tuples(words) == [(None, "c"), (1, "a"), (1, "b")]


def test_sanitize_text_replaces_malformed_bytes(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    malformed = spark.sql("SELECT string(X'61FF62') AS text")
    assert tuples(malformed.select(sanitize_text("text"))) == [("a�b",)]


def test_text_bytes_handles_sliced_arrays():
    data, offsets = text_bytes(pa.array(["skipped", "é", "", "ab", "skipped"])[1:4])
    assert (data.tobytes(), offsets.tolist()) == ("éab".encode(), [0, 2, 2, 4])


@given(st.lists(st.text("abAÉé1 .\n\0’ 語", max_size=12), min_size=1, max_size=6))
def test_word_hashes_match_iff_normalized_words_match(texts):
    expected = [regex.findall(r"語|[abé1]+", text.lower()) for text in texts]
    words = WordHashes.of(pa.array(texts))
    assert words.counts.tolist() == list(map(len, expected))
    all_words = [word for text in expected for word in text]
    pairs = set(zip(all_words, words.hashes, strict=True))
    assert len(pairs) == len(set(all_words)) == len(set(words.hashes))


def test_bloom_filter_finds_all_keys_with_few_false_positives(spark):
    hashes = spark.range(200_000).selectExpr("id", "xxhash64(id) AS key")
    keys = hashes.toArrow().sort_by("id")["key"].to_numpy()
    hits = BloomFilter.of(hashes.where("id < 10000"), "key").find(keys)
    assert hits[:10_000].tolist() == list(range(10_000)) and len(hits) < 10_020
    assert not len(BloomFilter.of(hashes.limit(0), "key").find(keys))


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr("pitledger.llm.bloom._MAX_BITS", 256)
    hashes = spark.range(5000).selectExpr("xxhash64(id) AS key")
    hits = BloomFilter.of(hashes, "key").find(hashes.toArrow()["key"].to_numpy())
    assert np.array_equal(hits, np.arange(5000))
