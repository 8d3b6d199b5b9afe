"""Arrow and NumPy helpers for vectorised processing of text batches on executors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession

from tillhouse.llm.expressions import sanitize_text

_SLICE_BYTES = 4 << 20
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text i are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def prepare_arrow_text(text: Column | str = "text") -> Column:
    """Apply `sanitize_text` and set a default batch size for passing the text to Arrow UDFs.

    Spark's 64 MB batches are copied several times off-heap during transfer to Python. Unless the session
    already configures a batch size, it is set to fit within a single slice.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_KEY, None) is None:
        conf.set(_BATCH_BYTES_KEY, str(_SLICE_BYTES * 7 // 8))
    return sanitize_text(text)


def bounded_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of at most `_SLICE_BYTES` plus one text, to bound task memory usage."""
    if not len(texts):
        return
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    num_slices = offsets[-1] // _SLICE_BYTES + 1
    boundaries = np.searchsorted(
        offsets[:-1], np.arange(num_slices) * offsets[-1] // num_slices
    )
    boundaries = np.unique(np.append(boundaries, len(texts))).tolist()
    yield from map(slice, boundaries, boundaries[1:])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array, and its start offsets plus the final end offset."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a zero-copy array from `to_byte_buffer` output. `data_type` must be large_string or large_binary."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_words(texts: pa.Array, byte_map: bytes | None = None) -> TokenizedTexts:
    """Split texts on ASCII whitespace after applying an optional `bytes.maketrans` table."""
    data, offsets = to_byte_buffer(texts)
    translated = data.tobytes().translate(byte_map) if byte_map else data
    word_lists = pc.ascii_split_whitespace(
        from_byte_buffer(translated, offsets, pa.large_string())
    )
    encoded = word_lists.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Drop the empty strings produced by leading or trailing whitespace.
    blanks = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, blanks),
        offsets - np.searchsorted(blanks, offsets),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment to one double with `ufunc`, returning 0 for empty segments."""
    result = np.zeros(len(offsets) - 1)
    is_nonempty = np.diff(offsets) > 0
    result[is_nonempty] = ufunc.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return result


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit XXH3 hash of each string."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(values)
    )
