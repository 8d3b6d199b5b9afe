"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import json
import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    to_byte_buffer,
    prepare_arrow_text,
    bounded_slices,
    from_byte_buffer,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
)

PIECES = "doc_id long, piece int, start long, length long, token_ids binary"
TOKEN_ID = np.dtype("<u4")

_DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_REMEMBERED_CHUNKS = 200_000
_CHUNKS_PER_CALL = 256
# Byte ranges for ASCII letters and digits, and lead bytes of UTF-8 ranges that contain no whitespace.
_WORD_STARTS = ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xE0), (0xE4, 0xF4))
_STOPS = ".,!\n"
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def tokenize_and_chunk(
    docs: DataFrame,
    max_length: int,
    *,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `end_id` and split into `max_length`-token pieces; only the first may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length` and `token_ids`
    (little-endian unsigned 32-bit). `tokenizer_file` is read on the driver and defaults to
    the byte-level BPE tokenizer in TOKENIZER_DIR.

    A null or empty text produces one piece containing only `end_id`. Every row is encoded, including duplicates
    and rows with null ids. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER)
    )
    encoder = _Encoder(tokenizer_path.read_text("utf-8"))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            for rows in bounded_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][rows])
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                yield _build_chunk_batch(
                    batch["doc_id"][rows],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), prepare_arrow_text().alias("text")
    )
    return texts.mapInArrow(tokenize_partition, PIECES)


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_offsets = lengths_to_offsets(-(-doc_lengths // max_length))
    doc_idx = segment_ids(piece_offsets)
    piece_idx = segment_positions(piece_offsets)
    end = (doc_lengths[doc_idx] - 1) % max_length + 1 + piece_idx * max_length
    length = np.minimum(end, max_length)
    token_ids = from_byte_buffer(
        ids, lengths_to_offsets(length) * TOKEN_ID.itemsize, pa.large_binary()
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": end - length,
            "length": length,
            "token_ids": token_ids.cast(pa.binary()),
        }
    )


class _Encoder:
    """Batch tokenizer that encodes each distinct word only once where possible.

    Byte-level BPE never merges across a space before a word or a `_STOPS` character after one. Texts are split into
    chunks at those boundaries, and their token ids are assembled from those of the deduplicated chunks. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._chunks = pa.array([], pa.large_string())
        self._chunk_ids = pa.array([], pa.large_binary())
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._starts_word = np.zeros(256, bool)
        for low, high in _WORD_STARTS:
            self._starts_word[low : high + 1] = True
        spec = json.loads(tokenizer_json)
        self._widths = (
            _token_byte_lengths(spec) if _splits_at_word_edges(spec) else None
        )
        for token in spec["added_tokens"]:
            self._starts_word[token["content"].encode()[0]] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._widths is None:
            return self._encode_each(texts)
        data, offsets = to_byte_buffer(texts)
        is_boundary = self._word_edges(data)
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        id_bytes, id_offsets = to_byte_buffer(
            self._ids_of(from_byte_buffer(data, chunk_offsets, pa.large_string()))
        )
        return (
            id_bytes.view(TOKEN_ID),
            id_offsets[np.searchsorted(chunk_offsets, offsets)] // TOKEN_ID.itemsize,
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return token ids per chunk. Each task caches the first chunks it sees, which include the common ones."""
        num_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._chunk_ids, self._encode_chunks(dict_encoded.dictionary[num_cached:])]
        )
        self._chunks, self._chunk_ids = (
            dict_encoded.dictionary[:_REMEMBERED_CHUNKS],
            ids[:_REMEMBERED_CHUNKS],
        )
        return ids.take(dict_encoded.indices[num_cached:])

    def _word_edges(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        space_idx = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_idx] = self._starts_word[data[space_idx + 1]]
        for delimiter in _STOPS.encode():
            preceding_idx = np.flatnonzero(data[1:] == delimiter)
            is_boundary[preceding_idx + 1] = _IS_LETTER[data[preceding_idx]]
        return is_boundary

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode multiple chunks per tokenizer call, then use token byte lengths to split the ids by chunk."""
        data, offsets = to_byte_buffer(chunks)
        can_concatenate = self._word_edges(data)[offsets] & (
            np.diff(offsets, append=len(data)) > 1
        )
        can_concatenate[::_CHUNKS_PER_CALL] = False
        ids, _ = self._encode_each(
            from_byte_buffer(data, offsets[~can_concatenate], pa.large_string())
        )
        id_offsets = np.searchsorted(lengths_to_offsets(self._widths[ids]), offsets)
        return from_byte_buffer(ids, id_offsets * TOKEN_ID.itemsize, pa.large_binary())

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, TOKEN_ID)
            for text in texts.to_pylist()
        ]
        return np.concatenate([np.empty(0, TOKEN_ID), *ids]), lengths_to_offsets(
            [len(sequence) for sequence in ids]
        )


def _splits_at_word_edges(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    return (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] for token in spec["added_tokens"]
        )
        and not any(
            set(token["content"]) & {" ", *_STOPS} for token in spec["added_tokens"]
        )
    )


def _token_byte_lengths(spec: dict) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. A byte-level vocabulary uses one character per byte."""
    lengths_by_id = {
        token_id: len(token) for token, token_id in spec["model"]["vocab"].items()
    }
    lengths_by_id |= {
        token["id"]: len(token["content"].encode()) for token in spec["added_tokens"]
    }
    lookup_table = np.zeros(max(lengths_by_id) + 1, np.int32)
    lookup_table[list(lengths_by_id)] = list(lengths_by_id.values())
    return lookup_table
