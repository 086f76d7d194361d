"""Secrets in texts: fixed patterns, and a conditional random field that has learned how secrets look.

The field tags tokens by their shape, the words around them and how code-like the text is. It is fitted to tokens
around what the patterns find in a bounded sample, and then also finds secrets that no pattern describes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinesync.llm.chain_field import BEGIN, INSIDE, OUTSIDE, ChainField, fit_chain
from kinesync.llm.textblocks import hashed_spans, row_blocks, text_bytes, totals, word_spans

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "model"]
WINDOW = 12
SPANS = "array<struct<kind:string,start:long,stop:long>>"

_TOKEN, _LOW, _UP, _DIG, _MARK, _CODE = (np.zeros(256, bool) for _ in range(6))
_LOW[97:123] = _UP[65:91] = _DIG[48:58] = True
_MARK[list(b"+/_-")] = True
_TOKEN = _LOW | _UP | _DIG | _MARK
_TOKEN[128:] = True
_CODE[list(b"={}<>;()[]")] = True
_WORDS = 2048
_SHAPES = 8 * 32 * 8
N_FEATURES = _SHAPES + 3 * _WORDS + 256 + 4


def _token_features(ends: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(features, starts, stops, first)`` of every token of every row."""
    starts, stops, first = word_spans(ends, data, _TOKEN[data])
    has = [totals_of(kind[data], starts, stops) for kind in (_LOW, _UP, _DIG, _MARK)]
    length = stops - starts
    kinds = sum((h > 0).astype(np.int64) << k for k, h in enumerate(has)) | ((sum(has) < length).astype(np.int64) << 4)
    digit = _DIG[data]
    changes = np.zeros(len(data), bool)
    changes[1:] = digit[1:] != digit[:-1]
    mixed = np.minimum(totals_of(changes, np.minimum(starts + 1, stops), stops), 7)
    size = np.searchsorted([4, 8, 12, 16, 20, 32, 64], length, side="right")
    word = (hashed_spans(data, starts, stops, lower=True) % np.uint64(_WORDS - 1)).astype(np.int64) + 1
    row_start, row_stop = np.zeros(len(starts) + 1, bool), np.zeros(len(starts) + 1, bool)
    row_start[first] = True
    before = np.where(row_start[:-1], 0, np.roll(word, 1)) if len(word) else word
    second = np.where(row_start[:-1], 0, np.roll(before, 1)) if len(word) else word
    after = np.where(row_start[1:], 0, np.roll(word, -1)) if len(word) else word
    ahead = np.where(starts > 0, data[np.maximum(starts - 1, 0)], 32).astype(np.int64) if len(starts) else starts
    ahead = np.where(row_start[:-1], 32, ahead)
    code = np.searchsorted([0.002, 0.01, 0.04], totals(_CODE[data], ends) / np.maximum(np.diff(ends), 1))
    out = np.stack([(size * 32 + kinds) * 8 + mixed, _SHAPES + before, _SHAPES + _WORDS + second, _SHAPES + 2 * _WORDS + after,
                    _SHAPES + 3 * _WORDS + ahead, _SHAPES + 3 * _WORDS + 256 + np.repeat(code, np.diff(first))], axis=1)
    return out, starts, stops, first


def totals_of(marks: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(marks, dtype=np.int32)))
    return (sums[stops] - sums[starts]).astype(np.int64)


def _pattern_spans(ends: np.ndarray, data: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """``(row, start, kind, stop, start of the secret itself)`` in bytes of the block, in order."""
    whole, out = data.tobytes(), []
    for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
        out += [(i, m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(whole, a, b) if m.end(2) - m.start(2) >= 6]
        out += [(i, m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(whole, a, b)]
        out += [(i, m.start(), 2, m.end(), m.start()) for m in HEX.finditer(whole, a, b)]
    return sorted(out)


def _model_spans(ends: np.ndarray, data: np.ndarray, field: ChainField) -> list[tuple[int, int, int, int, int]]:
    features, starts, stops, first = _token_features(ends, data)
    tags = field.tag(features, first)
    found = np.flatnonzero(tags)
    if not len(found):
        return []
    row = np.searchsorted(first, found, side="right") - 1
    opens = (tags[found] == BEGIN) | np.concatenate(([True], (found[1:] != found[:-1] + 1) | (row[1:] != row[:-1])))
    closes = np.concatenate((opens[1:], [True]))
    return [(r, a, 3, b, a) for r, a, b in zip(row[opens].tolist(), starts[found[opens]].tolist(), stops[found[closes]].tolist())]


def _all_spans(ends: np.ndarray, data: np.ndarray, field: ChainField) -> list[tuple[int, int, int, int, int]]:
    """Those of the patterns, and of the model where it meets none of them."""
    fixed = _pattern_spans(ends, data)
    covered = np.zeros(len(data) + 1, bool)
    for _, a, _, b, _ in fixed:
        covered[a:b] = True
    return sorted(fixed + [s for s in _model_spans(ends, data, field) if not covered[s[1]:s[3]].any()])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of tokens with their tags: around what the patterns find, and one from the middle of each text."""
    for batch in batches:
        for rows in row_blocks(batch, "text"):
            ends, data = text_bytes(rows.column("text"))
            features, starts, stops, first = _token_features(ends, data)
            tags = np.zeros(len(starts), np.int8)
            centres = [((a + b) // 2, i) for i, (a, b) in enumerate(zip(first[:-1], first[1:])) if b - a >= WINDOW]
            for i, _, _, stop, secret in _pattern_spans(ends, data):
                a, b = np.searchsorted(stops, secret, side="right"), np.searchsorted(starts, stop)
                tags[a:b] = INSIDE
                tags[a:a + 1] = BEGIN
                if first[i + 1] - first[i] >= WINDOW:
                    centres.append((a, i))
            at = [min(max(c - WINDOW // 2, first[i]), first[i + 1] - WINDOW) for c, i in centres]
            yield pa.RecordBatch.from_arrays([pa.array([features[a:a + WINDOW].astype(np.int32).tobytes() for a in at], pa.binary()),
                                              pa.array([tags[a:a + WINDOW].tobytes() for a in at], pa.binary())], ["features", "tags"])


def fit_secrets(documents: DataFrame, max_documents: int = 6_000, max_windows: int = 20_000) -> ChainField:
    """A field fitted to windows of at most ``max_documents`` texts chosen by hash, at most ``max_windows`` in all."""
    chosen = (documents.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(max_documents).select(F.col("doc_id").alias("chosen")).distinct())
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen")).select("text")
    rows = (texts.mapInArrow(_windows, "features binary, tags binary")
            .orderBy(F.xxhash64("features"), "features", "tags").limit(max_windows).toPandas())
    features = np.frombuffer(b"".join(rows["features"]), np.int32).reshape(len(rows), WINDOW, -1) if len(rows) else np.zeros((0, WINDOW, 1), np.int32)
    tags = np.frombuffer(b"".join(rows["tags"]), np.int8).reshape(len(rows), WINDOW)
    return fit_chain(features, tags, N_FEATURES)


def find_secrets(documents: DataFrame, field: ChainField) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: ``kind``, ``start`` and ``stop`` (exclusive) in characters, by start.

    Kinds: ``assign`` (a named value such as a password), ``access`` (cloud access key), ``hex`` (long hexadecimal
    string), ``model`` (found by the field alone). A null or empty text has no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch, "text"):
                ends, data = text_bytes(rows.column("text"))
                spans = _all_spans(ends, data, field)
                characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)))
                at = np.searchsorted([s[0] for s in spans], np.arange(rows.num_rows + 1)).astype(np.int32)
                place = [characters[[s[k] for s in spans]] - characters[ends[[s[0] for s in spans]]] if spans else np.zeros(0, np.int64) for k in (1, 3)]
                found = pa.StructArray.from_arrays([pa.array([KINDS[s[2]] for s in spans], pa.string()), *map(pa.array, place)], ["kind", "start", "stop"])
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(at, found)], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, f"doc_id long, spans {SPANS}")


def mask_secrets(documents: DataFrame, field: ChainField, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``; of a named value, only the value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch, "text"):
                ends, data = text_bytes(rows.column("text"))
                texts, whole, spans = rows.column("text").to_pylist(), data.tobytes(), {}
                for s in _all_spans(ends, data, field):
                    spans.setdefault(s[0], []).append((s[4], s[3]))
                for i, found in spans.items():
                    parts, at = [], int(ends[i])
                    for a, b in sorted(found):
                        if b > at:
                            parts += [whole[at:max(a, at)], mask.encode() if a >= at else b""]
                            at = b
                    texts[i] = (b"".join(parts) + whole[at:ends[i + 1]]).decode()
                where = rows.schema.get_field_index("text")
                yield rows.set_column(where, rows.schema.field(where), pa.array(texts, rows.schema.field(where).type))

    return documents.mapInArrow(run, documents.schema)
