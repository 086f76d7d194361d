"""Quality rules: statistics of whole texts, two fixed limits, and boosted trees fitted to labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinesync.llm.boosted_trees import Trees, fit_trees
from kinesync.llm.textblocks import hashed_runs, hashed_spans, mix, row_blocks, text_bytes, totals, word_spans

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share", "letter_share", "digit_share",
            "capital_share", "line_length", "stops_per_word"]
#: More symbols, repeated lines or repeated words never make a text better.
MONOTONIC = {2: -1, 3: -1, 4: -1}

_SYMBOL, _LETTER, _DIGIT, _CAPITAL, _STOP = (np.zeros(256, bool) for _ in range(5))
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL[65:91] = True
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_DIGIT[48:58] = True
_STOP[list(b".!?")] = True


def _found_twice(keys: np.ndarray, later_only: bool) -> np.ndarray:
    """Which keys are equal to another one, or to an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    if not later_only:
        out[order[:-1][same]] = True
    return out


def statistics(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """``(STATISTICS, FEATURES)`` of every text, as one array each."""
    ends, data = text_bytes(rows.column("text"))
    starts, stops, first = word_spans(ends, data)
    n_words = np.diff(first)
    letters = (data & 0xC0) != 0x80
    before = np.concatenate(([0], np.cumsum(letters, dtype=np.int64)))
    word_chars = totals(before[stops] - before[starts], first)
    n_symbols = totals(_SYMBOL[data], ends)

    breaks = np.flatnonzero(data == 10)
    row_starts = ends[:-1][np.diff(ends) > 0]
    line_starts = np.unique(np.concatenate((row_starts, breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_stops = np.unique(np.concatenate((ends[1:][np.diff(ends) > 0], breaks)))
    line_starts = line_starts[data[line_starts] != 10]
    line_stops = line_stops[np.searchsorted(line_stops, line_starts, side="right")]
    full = np.searchsorted(starts, line_stops) > np.searchsorted(starts, line_starts)
    line_starts, line_stops = line_starts[full], line_stops[full]
    line_first = np.searchsorted(line_starts, ends)
    line_row = np.repeat(np.arange(rows.num_rows, dtype=np.uint64), np.diff(line_first))
    n_dup_lines = totals(_found_twice(hashed_spans(data, line_starts, line_stops) ^ mix(line_row, 3), True), line_first)

    runs, run_first = hashed_runs(hashed_spans(data, starts, stops), first, 5)
    run_row = np.repeat(np.arange(rows.num_rows), np.diff(run_first))
    twice = _found_twice(runs ^ mix(run_row.astype(np.uint64), 4), False)
    begin = (np.arange(len(runs)) - run_first[:-1][run_row] + first[:-1][run_row])[twice]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, begin, 1)
    np.add.at(cover, np.minimum(begin + 5, len(starts)), -1)
    n_repeat_words = totals(np.cumsum(cover)[:-1] > 0, first)

    n, size, lines = np.maximum(n_words, 1), np.maximum(np.diff(ends), 1), np.diff(line_first)
    features = np.stack([np.log1p(n_words), word_chars / n, n_symbols / size, n_dup_lines / np.maximum(lines, 1),
                         n_repeat_words / n, totals(_LETTER[data], ends) / size, totals(_DIGIT[data], ends) / size,
                         totals(_CAPITAL[data], ends) / size, np.log1p(size / np.maximum(lines, 1)),
                         totals(_STOP[data], ends) / n], axis=1)
    return np.stack([n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words], axis=1), features


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in row_blocks(batch, "text"):
            _, x = statistics(rows)
            yield pa.RecordBatch.from_arrays(
                [rows.column("good"), pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.reshape(-1)))],
                ["good", "features"])


def fit_quality(documents: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> Trees:
    """Trees that tell good from poor documents, fitted to at most ``max_labels`` labelled ones chosen by hash.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 poor); rows with a null in either are left out.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("good"))
              .orderBy(F.xxhash64("labelled"), "labelled", "good").limit(max_labels))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    rows = texts.select("good", "text").mapInArrow(_feature_rows, "good int, features array<double>").toPandas()
    x = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit_trees(x, rows["good"].to_numpy(np.float64), MONOTONIC)


def _verdicts(trees: Trees, needed: float, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    counts, x = statistics(rows)
    score = trees.score(x)
    failed = (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])
    return counts, failed, 1 / (1 + np.exp(-score)), ~failed & (score >= needed)


def judge(documents: DataFrame, trees: Trees, min_good: float = 0.2) -> DataFrame:
    """One row per row: ``doc_id``, the statistics, ``base_failed``, ``good`` (probability) and ``kept``.

    ``word_chars`` are the characters in words, ``n_symbols`` counts ``#*$%&|<>``, ``n_dup_lines`` the lines with a
    word that repeat an earlier line, and ``n_repeat_words`` the words inside runs of five words found twice or more.
    A text of under 10 words, or with over a fifth of its words in such runs, fails at once; a null text has no words.
    Others are kept if the trees give them a probability of at least ``min_good``.
    """
    needed = float(np.log(min_good / (1 - min_good)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch, "text"):
                counts, *verdicts = _verdicts(trees, needed, rows)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, counts.T), *map(pa.array, verdicts)],
                                                 ["doc_id", *STATISTICS, "base_failed", "good", "kept"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in STATISTICS) + ", base_failed boolean, good double, kept boolean"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def keep_good(documents: DataFrame, trees: Trees, min_good: float = 0.2) -> DataFrame:
    """The rows of ``documents`` that ``judge`` keeps, with all their columns."""
    needed = float(np.log(min_good / (1 - min_good)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch, "text"):
                yield rows.filter(pa.array(_verdicts(trees, needed, rows)[-1]))

    return documents.mapInArrow(run, documents.schema)
