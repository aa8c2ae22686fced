"""Integers packed in blocks, each as narrow as most of its values allow.

A block keeps its least value and stores the others as differences from it, in as many bits as a given
share of them need. Differences that need more are kept apart, with their places. A header says where
each block starts, so any part can be unpacked without the rest.

Layout: the number of values and of exceptions; the least value of each block; where the bits of each block
start, in bytes; the exceptions' places; their differences; all these as unsigned 32-bit integers, least byte
first. Then the width of each block in a byte, and the bits of all blocks.
"""

from __future__ import annotations

import numpy as np

#: Values of a block.
BLOCK = 128
#: The share of a block's differences that must fit its width.
FITTING = 0.98


def _shared_bits(width: int) -> list[tuple[int, int, int]]:
    """Which of eight values and of the ``width`` bytes that they fill share bits, and how far the byte begins above the value's lowest bit."""
    return [(i, j, 8 * j - i * width) for i in range(8) for j in range(i * width // 8, -(-(i + 1) * width // 8))]


def _to_bits(differences: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of each difference, a row of bytes for each block."""
    values = np.ascontiguousarray((differences & np.uint32((1 << width) - 1)).reshape(-1, 8).T)
    packed = np.zeros((width, values.shape[1]), np.uint8)
    for i, j, above in _shared_bits(width):
        packed[j] |= (values[i] >> above if above >= 0 else values[i] << -above).astype(np.uint8)
    return packed.T.reshape(len(differences), BLOCK * width // 8)


def _from_bits(rows: np.ndarray, width: int) -> np.ndarray:
    """The values whose lowest ``width`` bits are in ``rows``, a row for each block."""
    packed = np.ascontiguousarray(rows.reshape(len(rows) * BLOCK // 8, width).T).astype(np.uint32)
    values = np.zeros((8, packed.shape[1]), np.uint32)
    for i, j, above in _shared_bits(width):
        values[i] |= packed[j] << above if above >= 0 else packed[j] >> -above
    return (values.T & np.uint32((1 << width) - 1)).reshape(len(rows), BLOCK)


def pack(values: np.ndarray, fitting: float = FITTING) -> bytes:
    """Pack integers from 0 to 2**32 - 1."""
    n_blocks = -(-len(values) // BLOCK)
    blocks = np.full(n_blocks * BLOCK, values[-1] if len(values) else 0, np.uint32)
    blocks[: len(values)] = values
    blocks = blocks.reshape(n_blocks, BLOCK)
    least = blocks.min(1, initial=2**32 - 1)
    differences = blocks - least[:, None]
    last = max(1, int(np.ceil(fitting * BLOCK))) - 1
    widths = np.ceil(np.log2(np.partition(differences, last, axis=1)[:, last] + 1.0)).astype(np.uint8)
    places = np.flatnonzero(differences.astype(np.uint64) >> widths[:, None])
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.empty(int(sizes.sum()), np.uint8)
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        packed[starts[at][:, None] + np.arange(int(width) * (BLOCK // 8))] = _to_bits(differences[at], int(width))
    header = np.array([len(values), len(places)])
    parts = (header, least, starts, places, differences.ravel()[places])
    return b"".join([*(x.astype("<u4").tobytes() for x in parts), widths.tobytes(), packed.tobytes()])


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The packed integers from place ``first`` up to, but not including, ``last``; only their blocks are read."""
    size, n_exceptions = np.frombuffer(data, "<u4", 2)
    n_blocks = -(-int(size) // BLOCK)
    numbers = np.frombuffer(data, "<u4", 2 * n_blocks + 2 * int(n_exceptions), 8)
    least, starts, places, wide = np.split(numbers, [n_blocks, 2 * n_blocks, 2 * n_blocks + int(n_exceptions)])
    widths = np.frombuffer(data, np.uint8, n_blocks, 8 + numbers.nbytes)
    packed = np.frombuffer(data, np.uint8, offset=8 + numbers.nbytes + n_blocks)
    last = int(size) if last is None else min(last, int(size))
    begin, end = first // BLOCK, -(-last // BLOCK)
    values = np.zeros((max(end - begin, 0), BLOCK), np.uint32)
    for width in np.unique(widths[begin:end]):
        at = np.flatnonzero(widths[begin:end] == width)
        rows = packed[starts[begin + at].astype(np.int64)[:, None] + np.arange(int(width) * (BLOCK // 8))]
        values[at] = _from_bits(rows, int(width))
    values = values.ravel()
    within = slice(*np.searchsorted(places, [begin * BLOCK, end * BLOCK]))
    values[places[within].astype(np.int64) - begin * BLOCK] = wide[within]
    values += np.repeat(least[begin:end], BLOCK)
    return values[first - begin * BLOCK : max(last, first) - begin * BLOCK]
