"""Words of many texts as numpy arrays: their places, their hashes and the hashes of word windows.

The functions work on one Arrow batch inside a Spark task. Separators are ASCII bytes,
so UTF-8 texts can be scanned byte by byte without decoding them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 512 * 1024
#: Ids that a span encoder remembers, but for those of its last slice of text.
MOST_IDS = 8_000_000
#: Spans that are Python strings and lists at the same time.
SPANS_TOGETHER = 16_384
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_BYTE = np.arange(256, dtype=np.uint8)
_FOLDED = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
#: Everything but a-z, A-Z, 0-9 and non-ASCII characters.
NOT_ALNUM = (_FOLDED < 0x80) & ~np.isin(_FOLDED, [*range(0x30, 0x3A), *range(0x61, 0x7B)])

BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2^64."""
    if base not in _powers or len(_powers[base]) < n:
        row = np.full(max(n, 65536), base, np.uint64)
        row[0] = 1
        _powers[base] = np.cumprod(row)
    return _powers[base][:n]


def spans_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = _BASES[0]) -> np.ndarray:
    """Rabin-Karp hashes modulo 2^64 of ``values[start:end]`` for many spans at once.

    Differences of one running sum give every span, and the inverse power of the base
    removes its place, so equal spans get equal hashes wherever they stand.
    """
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power(base, n), out=total[1:])
    return mix((total[end] - total[start]) * _power(pow(base, -1, 2**64), n + 1)[start])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can pick a bucket."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def bytes_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Hashes of ascending spans of bytes, worked out for ``SLICE_BYTES`` at a time to bound memory."""
    out, at = np.empty(len(start), np.uint64), 0
    while at < len(start):
        base = start[at]
        to = max(at + 1, int(np.searchsorted(end, base + SLICE_BYTES, "right")))
        out[at:to] = spans_hash(codes[data[base : end[to - 1]]], start[at:to] - base, end[at:to] - base)
        at = to
    return out


def text_slices(texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts take about ``max_bytes`` together; a longer text has its own."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
    sizes = np.cumsum(lengths.to_numpy(zero_copy_only=False) if isinstance(lengths, pa.Array) else lengths.to_numpy())
    at = 0
    while at < len(sizes):
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
        yield at, to
        at = to


class Words:
    """The words of a slice of texts: ``start`` and ``end`` in ``data``; row r has words ``rows[r]:rows[r + 1]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, separators: np.ndarray = SPACE, fold_case: bool = False):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
        first = offsets[0]
        self.data = np.frombuffer(data, np.uint8)[first : offsets[-1]] if data else np.zeros(0, np.uint8)
        self.offsets, self.fold = offsets - first, fold_case
        inside = ~separators[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.offsets] = True
        before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        self.start = np.flatnonzero(inside & (~before | edge[:-1]))
        self.end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.rows = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, A-Z read as a-z if the words fold case."""
        return bytes_hash(self.data, self.start, self.end, BYTE_CODES[_FOLDED] if self.fold else BYTE_CODES)

    def windows(self, n: int, short_whole: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, end and row of each window of n consecutive words of one text.

        With ``short_whole``, a text of fewer words, but not none, is one window.
        """
        counts = np.diff(self.rows)
        row = np.repeat(np.arange(len(counts)), counts)
        last = self.rows[1:][row]
        index = np.arange(len(self))
        keep = index + n <= last
        if short_whole:
            keep |= (counts[row] < n) & (index == self.rows[:-1][row])
        first = index[keep]
        return first, np.minimum(first + n, last[keep]), row[keep]


def second_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the same spans that are independent of those of ``spans_hash``."""
    return spans_hash(values, start, end, _BASES[1])


def covered(first: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of n words lie inside any of the spans ``first:end``."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, first, 1)
    np.subtract.at(edges, end, 1)
    return np.cumsum(edges[:-1]) > 0


def runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """The maximal runs of true values as (start, end)."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def gather(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the lists ``values[bounds[i]:bounds[i + 1]]`` for each i of ``which``; with the result's bounds."""
    sizes = np.diff(bounds)[which]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return values[np.repeat(bounds[:-1][which] - ends[:-1], sizes) + np.arange(ends[-1])], ends


class SpanEncoder:
    """Encodes spans of text as lists of ids, each different span once.

    Up to ``limit`` spans are remembered while they have up to ``MOST_IDS`` ids together, so
    texts without spaces, where a span is a whole text, do not fill the memory.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 600_000):
        self.encode, self.limit = encode, limit
        self.forget()

    def forget(self) -> None:
        self.known, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ascending spans of UTF-8 ``data`` in a row, and the bounds of each span's."""
        h = bytes_hash(data, start, end) ^ mix((end - start).astype(np.uint64))
        h, first, which = np.unique(h, return_index=True, return_inverse=True)
        if len(self.known) + len(h) > self.limit or len(self.ids) > MOST_IDS:
            self.forget()
        at = np.searchsorted(self.known, h)
        new = np.ones(len(h), bool)
        new[at < len(self.known)] = self.known[at[at < len(self.known)]] != h[at < len(self.known)]
        raw, own = data.tobytes(), first[new]
        ids, sizes = [self.ids], []
        for i in range(0, len(own), SPANS_TOGETHER):
            some = own[i : i + SPANS_TOGETHER]
            lists = self.encode([raw[a:b].decode() for a, b in zip(start[some].tolist(), end[some].tolist())])
            sizes += [len(x) for x in lists]
            ids.append(np.fromiter((i for x in lists for i in x), np.int32))
        self.places = np.insert(self.places, at[new], len(self.bounds) - 1 + np.arange(len(own)))
        self.known = np.insert(self.known, at[new], h[new])
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(sizes, dtype=np.int64)))
        self.ids = np.concatenate(ids)
        return gather(self.ids, self.bounds, self.places[np.searchsorted(self.known, h)][which])
