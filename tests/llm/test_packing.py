from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitledger.llm.packing import (
    assemble_sequences,
    find_best_fit_combination,
    pack_pieces,
    plan_bins,
)
from pitledger.llm.queries import TOKENIZER_FILE, packed_documents, read_table
from pitledger.llm.tokens import (
    ID_TYPE,
    tokenize_and_split,
    load_vocabulary,
    make_encoder,
)
from tests.llm.corpus import documents, random_text, with_colliding_columns
from tests.support.tables import create_df, tuples

PIECES_SCHEMA = "doc_id long, piece int, length long"


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return make_encoder(load_vocabulary(tokenizer_file()))


def count_contiguous_sequences(placements: list[tuple], capacity: int) -> int:
    """Count sequences in sorted (sequence_id, offset, length) rows; assert no gaps or overflow."""
    sizes = Counter()
    for sequence_id, offset, length in placements:
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    assert max(sizes.values()) <= capacity and list(sizes) == list(range(len(sizes)))
    return len(sizes)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from([*" \n\t\x1c\x85\xa0", "'ll", "'S", "<|endoftext|>"])
    )
)
def test_token_ids_match_tokenizers_library(encode, ids_of, parts):
    assert encode("".join(parts)).tolist() == ids_of("".join(parts))


def test_encodes_text_exceeding_fast_encoder_limits(encode, ids_of):
    text = " " * 1_100_000 + "x"
    assert encode(text).tolist() == ids_of(text)


def test_supports_alternative_tokenizer_type():
    path = tokenizer_file("word_bpe_49k.json")
    text = "Plain  Words, é"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert make_encoder(load_vocabulary(path))(text).tolist() == expected


@given(st.lists(st.integers(1, 12), max_size=9), st.integers(0, 40))
def test_best_fit_combination_is_optimal(lengths, capacity):
    best_fit = find_best_fit_combination(Counter(lengths), capacity)
    sums = (
        sum(combo)
        for size in range(len(lengths) + 1)
        for combo in combinations(lengths, size)
    )
    assert best_fit <= Counter(lengths)
    assert sum(best_fit.elements()) == max(total for total in sums if total <= capacity)


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 10**12)))
def test_plan_bins_assigns_all_pieces_at_any_scale(counts):
    assigned_counts = Counter()
    for combination, num_bins in plan_bins(counts, 30):
        assert sum(combination.elements()) <= 30
        assigned_counts.update(
            {length: count * num_bins for length, count in combination.items()}
        )
    assert assigned_counts == counts


def test_minimum_bin_slack_beats_best_fit_decreasing():
    # Best-fit decreasing would pack 5 + 4 and 4 + 3 + 2, then need a third bin for the last 2.
    plan = plan_bins({5: 1, 4: 2, 3: 1, 2: 2}, 10)
    assert list(plan) == [({5: 1, 3: 1, 2: 1}, 1), ({4: 2, 2: 1}, 1)]


def test_splits_only_oversized_documents_with_remainder_first(spark):
    docs_df = documents(
        spark, [(1, None), (2, ""), (3, " a" * 3), (4, " a" * 4), (None, " a" * 7)]
    )
    pieces_df = tokenize_and_split(
        with_colliding_columns(docs_df), tokenizer_file(), capacity=4, end_id=2
    )
    assert tuples(pieces_df.drop("ids")) == [
        (None, 0, 0, 4),
        (None, 1, 4, 4),
        (1, 0, 0, 1),
        (2, 0, 0, 1),
        (3, 0, 0, 4),
        (4, 0, 0, 1),
        (4, 1, 1, 4),
    ]


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randrange(60)) for _ in range(200)] + [
        random_text(rng, 60_000)
    ]
    pieces_df = tokenize_and_split(
        documents(spark, enumerate(texts)), tokenizer_file(), 64, end_id=2
    )
    packed_df = pack_pieces(pieces_df, 64)
    sequences = dict(tuples(assemble_sequences(packed_df).select("sequence_id", "ids")))
    ids_by_doc = defaultdict(list)
    for row in packed_df.drop("ids").orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(sequences[row.sequence_id], ID_TYPE)
        ids_by_doc[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert list(ids_by_doc.values()) == [[*ids_of(text), 2] for text in texts]


def test_handles_duplicate_rows_null_ids_and_colliding_columns(spark):
    rows = (
        [(1, 0, 3)] * 3000 + [(None, None, 7)] * 3000 + [(n, 0, 5) for n in range(3000)]
    )
    extra_columns = {
        name: F.lit("extra") for name in ("rank", "row", "size", "serial", "offset")
    }
    packed_df = pack_pieces(
        create_df(spark, rows, PIECES_SCHEMA).withColumns(extra_columns), 10
    )
    placements = tuples(packed_df.select("sequence_id", "offset", "length"))
    assert (len(placements), count_contiguous_sequences(placements, 10)) == (9000, 4500)
    assert tuples(packed_df.select("rank", "row", "size").distinct()) == [
        ("extra",) * 3
    ]


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 10"):
        pack_pieces(
            create_df(
                spark, [(1, 0, 11), (2, 0, None), (3, 0, 0), (4, 0, 10)], PIECES_SCHEMA
            ),
            10,
        )


def test_sample_data_packs_within_one_sequence_of_lower_bound(spark, samples, ids_of):
    folder = str(samples / "sf0.01")
    manifest_df = packed_documents(spark, folder)
    placements = tuples(manifest_df.select("sequence_id", "offset", "length"))
    lower_bound = math.ceil(sum(length for *_, length in placements) / 1024)
    assert count_contiguous_sequences(placements, 1024) <= lower_bound + 1
    texts = tuples(read_table(spark, folder, "documents").select("doc_id", "text"))
    ids = {doc_id: np.array([*ids_of(text), 2], ID_TYPE) for doc_id, text in texts}
    assert sum(length for *_, length in placements) == sum(map(len, ids.values()))
    for row in manifest_df.collect():
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
