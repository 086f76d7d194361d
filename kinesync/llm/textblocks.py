"""Whole-text helpers for Arrow batches: bounded blocks of rows, and hashes of every word at once.

A word is a run of bytes other than space and the control characters tab to carriage return. Those bytes never
occur inside a multi-byte UTF-8 character, so words can be found on the raw bytes of a whole column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20_260_202).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers; each seed gives another hash."""
    z = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def row_blocks(batch: pa.RecordBatch, column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose ``column`` holds at most ``max_bytes``, or a single longer row."""
    ends, _ = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(ends, data)``: row ``i`` of a string or binary array is ``data[ends[i]:ends[i + 1]]``; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    ends = np.frombuffer(offsets, np.int64 if large else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    ends = ends.astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return ends - ends[0], whole[ends[0]:ends[-1]]


def word_spans(ends: np.ndarray, data: np.ndarray, inside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, stops, first)``: each word's byte range, and row ``i`` holds words ``first[i]:first[i + 1]``.

    ``inside`` marks the bytes of words where they aren't all but white space.
    """
    inside = ~_IS_SPACE[data] if inside is None else inside
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = ends[(ends > 0) & (ends < len(data))]
    begins[cut] = inside[cut]
    starts = np.flatnonzero(begins)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[cut - 1] = inside[cut - 1]
    stops = np.flatnonzero(closes) + 1
    return starts, stops, np.searchsorted(starts, ends)


def hashed_words(ends: np.ndarray, data: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: a 64-bit hash of every word, and row ``i`` holds words ``first[i]:first[i + 1]``."""
    starts, stops, first = word_spans(ends, data)
    return hashed_spans(data, starts, stops, lower), first


def hashed_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range; the ranges are in order and don't overlap."""
    if lower:
        data = _LOWER[data]
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # stretches of text, so that the sums below stay small beside a very long row
        to = max(at + 1, int(np.searchsorted(stops, starts[at] + BLOCK_BYTES, side="right")))
        lo, hi = int(starts[at]), int(stops[to - 1])
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[lo:hi]] * _powers(_BASE, hi - lo), out=sums[1:])
        s, e = starts[at:to] - lo, stops[at:to] - lo
        out[at:to] = (sums[e] - sums[s]) * _powers(_BASE_INVERSE, hi - lo)[s]
        at = to
    return mix(out)


def totals(marks: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of ``marks`` over each row's stretch ``ends[i]:ends[i + 1]``."""
    sums = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
    return sums[ends[1:]] - sums[ends[:-1]]


def hashed_runs(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)`` of every run of ``size`` words within a row; a row with fewer words gives one run of all."""
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate(([0], np.cumsum(runs)))
    row = np.repeat(np.arange(len(runs)), runs)
    begin = first[:-1][row] + np.arange(ends[-1]) - ends[:-1][row]
    length = np.minimum(counts, size)[row]
    out = mix(length.astype(np.uint64), 7)
    for k in range(size):
        here = length > k
        out[here] = mix(out[here] ^ words[begin[here] + k], k + 11)
    return out, ends
