"""Merkle manifests against a plain construction of the same trees."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from kinesync.llm import merkle_manifest as mm

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, row string"


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _leaf(row):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i:i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def _siblings(levels, i):
    out = []
    for nodes in levels[:-1]:
        out.append((nodes[i ^ 1] if i ^ 1 < len(nodes) else None, i % 2 == 1))
        i //= 2
    return out


@pytest.mark.parametrize("bits, part", [(1, 5), (2, 16), (10, 8_192)])
def test_every_proof_equals_the_plain_tree(spark, monkeypatch, bits, part):
    monkeypatch.setattr(mm, "BITS", bits)
    monkeypatch.setattr(mm, "PART_LEAVES", part)
    sizes = {None: 5, "": 1, "de": 37, "en": 64, "fr": 2, "é": 3}
    rows = [(100 * k + i, None if i % 3 else "s", lang, i or None, "ü" * i if i % 5 else None, 1, "r")
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(None, None, "de", None, None, 1, "r"), rows[9], rows[9]]  # no id, and repeated rows
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    first = lambda r: (r[0] is not None, r[0] or 0, _leaf(r))
    trees = {lang: _levels([_leaf(r) for r in sorted((r for r in rows if r[2] == lang), key=first)])
             for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))}
    top = _levels([t[-1][0] for t in trees.values()])
    want = sorted((str((r[0], leaf, trees[lang][-1][0], top[-1][0], _siblings(trees[lang], i) + _siblings(top, k))))
                  for k, lang in enumerate(trees)
                  for i, (r, leaf) in enumerate(zip(sorted((r for r in rows if r[2] == lang), key=first), trees[lang][0])))
    found = mm.manifest(docs, F.col("row")).withColumn("folded", mm.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(str((r.doc_id, r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof])) for r in found) == want
    assert all(r.folded == r.root and r.row == "r" for r in found)


def test_a_changed_row_does_not_fit(spark):
    docs = spark.createDataFrame([(i, "s", "en", 4, "text", 1, "r") for i in range(9)], SCHEMA)
    changed = mm.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars") + 1, F.col("text"))
    row = mm.manifest(docs, changed.alias("changed")).where(mm.fold_proof(F.col("changed"), F.col("proof")) == F.col("root"))
    assert row.count() == 0


def test_single_row_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, None, None, None, 1, "r")], SCHEMA)
    only = mm.manifest(docs).first()
    assert only.leaf == only.subroot == only.root == _hash("1:1----") and only.proof == []
    assert mm.manifest(docs.where("false")).count() == 0
