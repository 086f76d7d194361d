"""A large group of near copies whose likeness to each other lies around the limit."""

import numpy as np

from kinesync.llm.near_copies import Likeness, near_copy_components


def _texts():
    """Made-up texts: 150 versions of one text, in families that share some of their edits."""
    rng = np.random.default_rng(11)
    base = [f"w{i}" for i in range(100)]
    families = [rng.choice(100, 4, replace=False) for _ in range(30)]
    for k in range(150):
        words = list(base)
        for i in families[k % 30]:
            words[i] = f"f{k % 30}x{i}"
        for i in rng.choice(100, int(rng.integers(1, 5)), replace=False):
            words[i] = f"own{k}x{i}"
        yield " ".join(words)


def test_links_beside_the_centre_are_found(spark):
    texts = list(_texts())
    sets = [{tuple(t.split()[i:i + 3]) for i in range(98)} for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 10 < len(set(group)) < 140
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    like = Likeness(3, 85, bands=40, band_rows=2)  # so many bands that no linked pair is missed
    assert {r.doc_id: r.component_id for r in near_copy_components(docs, like).collect()} == dict(enumerate(group))
