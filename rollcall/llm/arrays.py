"""Array helpers for the work inside a task.

Many short sequences are kept end to end in one array. Their *bounds* say where each lies: sequence
``i`` is ``values[bounds[i] : bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# About as much text as a task works on at a time. A longer text is worked on alone, and whole.
CHUNK_BYTES = 4 << 20

# The smallest counts that take one byte, two bytes and so on.
_VARINT_THRESHOLDS = np.array([0, *(1 << bits for bits in range(7, 63, 7))])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of sequences of these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """The number of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of every range ``start, start + 1, ..., start + size - 1``, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first always does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    mixed = values >> np.uint64(30)
    mixed ^= values
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sort_keys_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unsigned 64-bit keys in order, and the place that each came from; equal keys keep theirs.

    Sorting values is several times quicker than sorting their places, so each place rides in the
    low bits of its key. The rare keys that differ only in those bits are put right afterwards.
    """
    low_bits = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~low_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= low_bits
    order = packed.view(np.int64)
    in_order = keys.take(order)
    if (in_order[1:] < in_order[:-1]).any():
        order = order.take(np.argsort(in_order, kind="stable"))
        in_order = keys.take(order)
    return in_order, order


def label_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and the number of every value's run."""
    is_first = mark_run_starts(values)
    numbers = is_first.astype(np.int64)
    numbers[:1] = 0
    return np.flatnonzero(is_first), np.cumsum(numbers, out=numbers)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct unsigned 64-bit keys in order, and every key's place among them."""
    in_order, order = sort_keys_with_indices(keys)
    firsts, numbers = label_runs(in_order)
    places = np.empty(len(keys), np.int64)
    places[order] = numbers
    return in_order.take(firsts), places


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Divide consecutive items into slices whose sizes, less their last, sum to under ``limit``."""
    firsts = np.flatnonzero(mark_run_starts(sizes_to_offsets(sizes)[:-1] // limit))
    return (slice(*ends) for ends in pairwise([*firsts.tolist(), len(sizes)]))


def slice_texts_by_size(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Divide texts into slices of about ``limit`` bytes."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches down to about ``CHUNK_BYTES`` of their ``text`` column."""
    return (
        batch[part] for batch in batches for part in slice_texts_by_size(batch["text"])
    )


def flatten_bytes(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values end to end, and their bounds. Null has no bytes."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """The binary values that lie between the bounds, counted in bytes."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Write counts with seven bits to the byte, low bits first; gives the bytes and bounds."""
    longer = np.flatnonzero(values > 127)
    rest = values.take(longer)
    sizes = np.ones(len(values) + 1, np.int64)
    sizes[0], sizes[longer + 1] = 0, np.searchsorted(_VARINT_THRESHOLDS, rest, "right")
    bounds = np.cumsum(sizes, out=sizes)
    data = np.empty(bounds[-1], np.uint8)
    at = bounds.take(longer)
    data[bounds[:-1]] = values.astype(np.uint8)
    while len(rest):
        more = rest > 127
        data[at] = rest.astype(np.uint8) | more.view(np.uint8) << 7
        rest = rest.compress(more) >> 7
        at = at.compress(more) + 1
    return data, bounds


def decode_varints(data: np.ndarray) -> np.ndarray:
    """Read the counts that ``to_varints`` wrote."""
    is_last = data < 128
    values = data[is_last].astype(np.int64)
    earlier = np.flatnonzero(~is_last)
    next_to_last = np.flatnonzero(is_last.take(earlier + 1))
    at = earlier.take(next_to_last)
    unfinished = at - next_to_last
    while len(at):
        values[unfinished] = values.take(unfinished) << 7 | data.take(at) & 127
        more = np.flatnonzero(data.take(at - 1) > 127)
        unfinished = unfinished.take(more)
        at = at.take(more) - 1
    return values


def encode_byte_planes(values: np.ndarray) -> bytes:
    """All the values' first bytes, then all their second ones, and so on, which compress better."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def decode_byte_planes(data: bytes, dtype: type) -> np.ndarray:
    """Read the values that ``to_byte_planes`` wrote."""
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.stack(planes, axis=1).view(dtype).ravel()
