"""Whole-batch text scans with numpy, for code that runs inside Spark tasks.

An Arrow column of texts is one contiguous run of UTF-8 bytes. These helpers cut it into
blocks of whole texts, find the words of a block and hash them, all as array operations,
so a task costs a few passes over its bytes instead of a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from feedforge._shipping import ship_by_value

ship_by_value(__name__)

BLOCK_BYTES = 1 << 19  # a worker process keeps what its largest arrays took, about 50 times this
GAP = 10  # the byte between texts: a line feed, which no word contains
BASE = 0x9E3779B97F4A7C15


@dataclass
class Block:
    """Some consecutive texts: ``data`` starts and ends with a gap and has one between texts.

    Text ``i`` is ``data[starts[i]:ends[i]]``; ``first`` is its row number in the column.
    """

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The number (within the block) of the text that holds each byte position."""
        return np.searchsorted(self.starts, positions, side="right") - 1


def blocks(texts, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut an Arrow string column into blocks of about ``block_bytes``; a null is an empty text.

    A longer text makes a block of its own: texts are never cut.
    """
    import pyarrow as pa

    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2]
    raw = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1
        to = min(max(to, at + 1), len(texts))
        cuts = offsets[at : to + 1] - offsets[at]
        number = np.arange(to - at)
        data = np.insert(raw[offsets[at] : offsets[to]], cuts, GAP)
        yield Block(at, data, cuts[:-1] + number + 1, cuts[1:] + number + 1)
        at = to


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z; every other byte stays."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def byte_class(inside: str | None = None, outside: str | None = None, high: bool = True) -> np.ndarray:
    """A table of 256 flags: the ASCII characters ``inside`` (or all but those ``outside``),
    and the bytes of every non-ASCII character if ``high``."""
    table = np.zeros(256, bool) if outside is None else np.ones(256, bool)
    for c in (inside if outside is None else outside) or "":
        table[ord(c)] = outside is None
    table[128:] = high
    return table


ALPHANUMERIC = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of set flags; the first and last flag must be unset."""
    edges = np.flatnonzero(flags[1:] != flags[:-1]) + 1
    return edges[0::2], edges[1::2]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(n: int, base: int = BASE) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class SpanHasher:
    """64-bit hashes of any spans of one byte array, each in constant time.

    Equal bytes have equal hashes, in every block and task.
    """

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), out=self._sums[1:])
        self._back = powers(len(data) + 1, pow(BASE, -1, 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])
