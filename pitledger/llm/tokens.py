"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from pitledger.llm.blocks import map_partitions, sanitize_text

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# The split pattern of the byte-level pre-tokenizer.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ranks for plain byte-level BPE with ids in merge order, else None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config.get("normalizer")
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or (pre_tokenizer.get("add_prefix_space"), pre_tokenizer.get("use_regex"))
        != (False, True)
        or any(map(model.get, unsupported_options))
    ):
        return None
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable, 256)
    )
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = {
        token: model["vocab"].get(token)
        for token in [*map(chr, byte_decoder), *merged_tokens]
    }
    if None in ids.values() or np.any(
        np.diff([ids[token] for token in merged_tokens]) <= 0
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in ids.items()
    }


def load_vocabulary(path: str) -> dict:
    """Load a `tokenizers` JSON file into the plain dict that `make_encoder` expects."""
    raw_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(raw_json)
    added_tokens = [token["content"] for token in config.get("added_tokens", [])]
    return {"source": raw_json, "added": added_tokens, "ranks": _merge_ranks(config)}


def make_encoder(vocabulary: dict) -> Callable[[str], np.ndarray]:
    """Build an encoder that matches `tokenizers` without truncating or adding special tokens.

    Byte-level BPE uses `tiktoken`, which applies the same merges five times as fast. Texts that
    contain an added token or overflow its regex engine fall back to `tokenizers`.
    """

    @cache
    def get_tokenizer() -> Tokenizer:
        tokenizer = Tokenizer.from_str(vocabulary["source"])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_fallback(text: str) -> np.ndarray:
        return np.array(
            get_tokenizer().encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    if (ranks := vocabulary["ranks"]) is None:
        return encode_fallback
    encoding = tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    added_token_pattern = re.compile(
        "|".join(map(re.escape, vocabulary["added"])) or "(?!)"
    )

    def encode(text: str) -> np.ndarray:
        try:
            return (
                encode_fallback(text)
                if added_token_pattern.search(text)
                else encoding.encode_to_numpy(text)
            )
        except ValueError:
            return encode_fallback(text)

    return encode


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the result only if it exceeds `capacity`.

    Only a document's first piece can be shorter than `capacity`. Returns `doc_id`, `piece`
    (zero-based), `start` (token offset), `length` and `ids` (serialized as `ID_TYPE`). A null text
    is treated as empty and yields only `end_id`. Each row is a separate document, even if its id
    is null or duplicated. Other columns are ignored. The tokenizer file is read once on the
    driver and does not need to exist on the executors.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_file)
    )
    end_id_bytes = np.array([end_id], ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encode = None
        for batch in batches:
            encode = encode or make_encoder(vocabulary.value)
            pieces = []
            for row_index, text in enumerate(batch["text"].to_pylist()):
                ids = encode(text).astype(ID_TYPE, copy=False).tobytes() + end_id_bytes
                for piece, end in enumerate(
                    reversed(range(len(ids) // id_size, 0, -capacity))
                ):
                    start = max(end - capacity, 0)
                    pieces.append(
                        (
                            row_index,
                            piece,
                            start,
                            end - start,
                            ids[start * id_size : end * id_size],
                        )
                    )
            row_indices, *columns = zip(*pieces, strict=True)
            yield [batch["doc_id"].take(list(row_indices)), *columns]

    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    return map_partitions(
        texts, tokenize_partition, StructType([texts.schema[0], *piece_schema])
    )
