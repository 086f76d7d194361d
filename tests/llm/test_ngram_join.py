"""The n-gram join against all pairs, on texts made up for the test."""

import re

import numpy as np
import pytest

from kinesync.llm import ngram_join as nj

SCHEMA = "doc_id long, text string, node int, block string, row_a int, columns int"


def _grams(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def _groups(rows, n, limit):
    """Each row's set size and group, from all pairs of rows."""
    sets = [_grams(t, n) for _, t in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= limit * len(x | y) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    name = lambda g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
    return sorted(str((d, len(s), name(g))) for (d, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("words, limit, tile", [(5, 80, 4_096), (5, 80, 9), (3, 85, 25), (1, 60, 7)])
def test_groups_equal_all_pairs(spark, monkeypatch, words, limit, tile):
    monkeypatch.setattr(nj, "TILE_ROWS", tile)
    monkeypatch.setattr(nj, "STRIP", 6)
    monkeypatch.setattr(nj, "COLUMNS", 50)
    rng = np.random.default_rng(words)
    base = [f"w{i}" for i in rng.integers(0, 900, 150)]
    texts = [None, "", " \n ", "one", "One", "one two", "ü" * 9_000, " ".join(base)]
    for k in range(90):  # copies of one text that differ from each other by about as much as the limit allows
        edited = list(base)
        for i in rng.integers(0, 150, rng.integers(1, 6)):
            edited[i] = f"edit{rng.integers(0, 40)}"
        texts.append(" ".join(edited))
    common = " ".join(base[:60])  # a passage that otherwise different texts share
    texts += [common + " " + " ".join(f"v{i}" for i in rng.integers(0, 9_999, n)) for n in rng.integers(3, 90, 30)]
    rows = [(None if i % 11 == 5 else 500 - i, t) for i, t in enumerate(texts)] + [(490, texts[9])] * 5
    made = spark.createDataFrame([(*r, 1, "b", 2, 3) for r in rows], SCHEMA).repartition(3)
    found = nj.ngram_components(made, words, limit).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in found) == _groups(rows, words, limit)


def test_empty_table(spark):
    assert nj.ngram_components(spark.createDataFrame([], SCHEMA)).count() == 0
