"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers in blocks of 128.

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). Layout (little-endian):

- header: block minimum (4 bytes), ``width`` (1), exception count (1) and ``patch_bytes`` (1);
- the low ``width`` bits of each value's delta from the minimum, as one 16-byte plane per bit;
- for each exception (a delta that needs more bits): its index (1) and high bits (``patch_bytes``).
"""

from math import ceil

import numpy as np

from rollcall.llm.arrays import sizes_to_offsets, ranges

BLOCK_SIZE = 128

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("patches", "u1"), ("patch_bytes", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode full blocks of values and return the encoded bytes and each block's size in bytes.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values.
    """
    blocks = values.reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    deltas = blocks - sorted_blocks[:, :1]
    percentile_values = sorted_blocks[
        :, max(1, ceil(BLOCK_SIZE * percentile / 100)) - 1
    ]
    widths = _bit_lengths(percentile_values - sorted_blocks[:, 0])
    high_bits = (deltas >> widths[:, None].astype(np.uint32)).ravel()
    exception_indices = np.flatnonzero(high_bits > 0)

    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["minimum"], headers["width"] = sorted_blocks[:, 0], widths
    headers["patches"] = np.bincount(
        exception_indices // BLOCK_SIZE, minlength=len(blocks)
    )
    headers["patch_bytes"] = (
        _bit_lengths(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - widths + 7
    ) // 8
    patch_sizes = headers["patches"].astype(np.int64) * (1 + headers["patch_bytes"])
    sizes = _HEADER_DTYPE.itemsize + _PLANE_BYTES * widths + patch_sizes
    block_offsets = sizes_to_offsets(sizes)[:-1]
    data = np.zeros(sizes.sum(), np.uint8)

    _view_as_records(data, _HEADER_DTYPE)[block_offsets] = headers
    for bit, plane_blocks, offsets in _iter_bit_planes(block_offsets, widths):
        plane = np.packbits(deltas & np.uint32(1 << bit) > 0, bitorder="little")
        _view_as_records(data, f"V{_PLANE_BYTES}")[offsets] = plane.view(
            f"V{_PLANE_BYTES}"
        )[plane_blocks]
    offsets, patch_bytes = _locate_patches(block_offsets, headers)
    data[offsets] = exception_indices % BLOCK_SIZE
    for byte in range(patch_bytes.max(initial=0)):
        has_byte = patch_bytes > byte
        data[offsets[has_byte] + 1 + byte] = (
            high_bits[exception_indices[has_byte]] >> 8 * byte & 255
        )
    return data, sizes


def decode_blocks(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks that start at the given byte offsets."""
    headers = _view_as_records(data, _HEADER_DTYPE)[block_offsets]
    byte_lanes = np.zeros((4, len(block_offsets) * BLOCK_SIZE), np.uint8)
    for bit, plane_blocks, offsets in _iter_bit_planes(block_offsets, headers["width"]):
        plane = np.zeros(len(block_offsets), f"V{_PLANE_BYTES}")
        plane[plane_blocks] = _view_as_records(data, plane.dtype)[offsets]
        byte_lanes[bit // 8] |= np.unpackbits(
            plane.view(np.uint8), bitorder="little"
        ) * (1 << bit % 8)
    values = np.stack(byte_lanes, axis=1).view("<u4").ravel()
    offsets, patch_bytes = _locate_patches(block_offsets, headers)
    patch_blocks = np.repeat(np.arange(len(block_offsets)), headers["patches"])
    for byte in range(patch_bytes.max(initial=0)):
        has_byte = patch_bytes > byte
        high_bits = data[offsets[has_byte] + 1 + byte].astype(np.uint32)
        shifts = headers["width"][patch_blocks[has_byte]] + 8 * byte
        values[patch_blocks[has_byte] * BLOCK_SIZE + data[offsets[has_byte]]] |= (
            high_bits << shifts
        )
    return (values.reshape(-1, BLOCK_SIZE) + headers["minimum"][:, None]).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _view_as_records(data: np.ndarray, dtype: np.dtype | str) -> np.ndarray:
    """Return a strided view in which element ``i`` is the record at byte offset ``i``."""
    count = max(0, len(data) - np.dtype(dtype).itemsize + 1)
    return np.ndarray(count, dtype, data, strides=1)


def _iter_bit_planes(block_offsets: np.ndarray, widths: np.ndarray):
    """Yield each bit, the indices of the blocks that store its plane, and the planes' offsets."""
    for bit in range(widths.max(initial=0)):
        plane_blocks = np.flatnonzero(widths > bit)
        yield bit, plane_blocks, block_offsets[
            plane_blocks
        ] + _HEADER_DTYPE.itemsize + bit * _PLANE_BYTES


def _locate_patches(
    block_offsets: np.ndarray, headers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and ``patch_bytes`` of every exception in the blocks."""
    counts = headers["patches"]
    patch_list_offsets = (
        block_offsets
        + _HEADER_DTYPE.itemsize
        + _PLANE_BYTES * headers["width"].astype(np.int64)
    )
    patch_bytes = np.repeat(headers["patch_bytes"], counts)
    return (
        np.repeat(patch_list_offsets, counts) + ranges(0, counts) * (1 + patch_bytes),
        patch_bytes,
    )
