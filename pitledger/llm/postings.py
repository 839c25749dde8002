"""Vectorised term frequency counting that avoids creating a Python object per term."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitledger.llm.blocks import split_batches, text_bytes

# Target batch size for term counting. Larger batches emit fewer duplicate terms, but the working
# arrays take about five times the batch size.
BATCH_BYTES = 2**24

# Translation tables that lowercase A-Z, keep non-ASCII bytes and map non-term bytes to spaces.
LETTERS, LETTERS_AND_DIGITS = (
    bytes(
        byte if byte > 127 or is_term_char(bytes([byte])) else 32 for byte in range(256)
    ).lower()
    for is_term_char in (bytes.isalpha, bytes.isalnum)
)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach `min_bytes`. The last may be smaller."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= min_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of identical rows, including 0 and the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def split_terms(texts: pa.Array, byte_map: bytes) -> tuple[pa.Array, np.ndarray]:
    """Tokenise non-null texts, returning the terms in order and each term's text index."""
    data, offsets = text_bytes(texts)
    normalised = pa.py_buffer(data.tobytes().translate(byte_map))
    tokens = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalised)
    )
    is_term = pc.not_equal(pc.binary_length(tokens.values), 0)
    return (
        tokens.values.filter(is_term),
        pc.list_parent_indices(tokens).filter(is_term).to_numpy(),
    )


def _dictionary_encode_terms(
    texts: pa.Array, byte_map: bytes
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded terms in order and the term count of each text.

    Texts are tokenised in batches to keep intermediate copies small.
    """
    term_chunks, lengths = [], []
    for batch in split_batches([pa.record_batch([texts], ["text"])]):
        terms, text_indices = split_terms(batch["text"], byte_map)
        term_chunks.append(terms.cast(pa.string()))
        lengths.append(np.bincount(text_indices, minlength=len(batch)))
    return pa.chunked_array(
        term_chunks
    ).dictionary_encode().combine_chunks(), np.concatenate(lengths)


@dataclass(frozen=True)
class Postings:
    """Frequency of each `vocabulary` term in each text, sorted by term index and text index."""

    vocabulary: pa.Array
    terms: np.ndarray
    texts: np.ndarray
    counts: np.ndarray
    # Number of terms in each text, including duplicates.
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_map: bytes) -> Postings:
        """Build postings from one or more non-null texts."""
        encoded, lengths = _dictionary_encode_terms(texts, byte_map)
        pairs = np.left_shift(encoded.indices.to_numpy(), 32, dtype=np.int64)
        pairs |= np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
        pairs.sort()
        bounds = run_bounds(pairs)
        pairs = pairs[bounds[:-1]]
        term_indices = (pairs >> 32).astype(np.int32)
        text_indices = pairs.astype(np.int32)
        return cls(
            encoded.dictionary, term_indices, text_indices, np.diff(bounds), lengths
        )
