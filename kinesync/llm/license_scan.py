"""Licence notices in texts: logistic regression over sparse word pairs, confirmed against known notices.

A paragraph (a line of text) is scored by the word pairs that it shares with the classifier's vocabulary. Its weights
are a small table, so scoring is a broadcast join and a sum. Paragraphs without any such pair stay unscored: for them
the classifier always answers unknown. A notice can be wrapped over several short lines, so these are also scored
together with the lines after them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinesync.llm.license_notices import NOTICES, OTHERS

UNKNOWN = "unknown"
FAMILIES = [UNKNOWN, *sorted(NOTICES)]
WRAPPED_LINES = 6      # lines scored together
WRAPPED_LENGTH = 160   # characters of the longest line that can be part of a wrapped notice


def word_pairs(text: Column) -> Column:
    """Neighbouring words of a text, in lower case, joined by a space; numbers count as one word ``0``."""
    words = F.filter(F.split(F.regexp_replace(F.lower(text), "[0-9]+", "0"), r"[^\p{L}0-9]+"), lambda w: w != "")
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                      lambda a, b: F.concat_ws(" ", a, b))


@dataclass(frozen=True)
class LicenseModel:
    pairs: list[str]       # the vocabulary
    weights: np.ndarray    # (pairs, families)
    bias: np.ndarray       # (families,)
    notices: list[tuple[str, list[str]]]  # family and word pairs of each known notice


def fit_licenses(documents: DataFrame, max_paragraphs: int = 2_000, variants: int = 40, seed: int = 1) -> LicenseModel:
    """Fit to the known notices with words dropped or put in, and as unknown to at most ``max_paragraphs`` first lines
    of documents chosen by hash (without those that name a licence) and parts of notices.

    Every fifth row is held out to set how sharp the probabilities are, so that the unknown class is calibrated.
    """
    spark, rng = documents.sparkSession, np.random.default_rng(seed)
    texts = [(family, notice) for family in sorted(NOTICES) for notice in NOTICES[family]]
    known = spark.createDataFrame([(i, f, t) for i, (f, t) in enumerate(texts)] + [(len(texts) + i, UNKNOWN, t) for i, t in enumerate(OTHERS)],
                                  "n int, family string, text string").select("n", "family", word_pairs(F.col("text")).alias("pairs"))
    rows = [(r["family"], r["pairs"]) for r in known.orderBy("n").collect()]
    notices = rows[:len(texts)]
    plain = (documents.where("doc_id is not null and text is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_paragraphs)
             .select(F.substring_index("text", "\n", 1).alias("line")).where("lower(line) not like '%licen%'")
             .select(word_pairs(F.col("line")).alias("pairs")))
    vocabulary = sorted({p for _, pairs in notices for p in pairs})
    place = {p: i for i, p in enumerate(vocabulary)}
    sample = []
    for family, pairs in rows:
        for _ in range(variants):
            kept = [p for p in pairs if rng.random() > 0.15]
            sample.append((family if len(kept) >= 0.6 * len(pairs) else UNKNOWN, kept))
            sample.append((UNKNOWN, [p for p in pairs if rng.random() < 0.25]))
    sample += [(UNKNOWN, r["pairs"]) for r in plain.collect()]
    x, y = np.zeros((len(sample), len(vocabulary))), np.zeros((len(sample), len(FAMILIES)))
    for i, (family, pairs) in enumerate(sample):
        x[i, [place[p] for p in pairs if p in place]] = 1
        y[i, FAMILIES.index(family)] = 1
    held = np.arange(len(sample)) % 5 == 4
    weights, bias = _fit_softmax(x[~held], y[~held])
    sharpness = min(np.linspace(0.3, 3, 28), key=lambda s: _loss(s * (x[held] @ weights + bias), y[held]))
    return LicenseModel(vocabulary, weights * sharpness, bias * sharpness, notices)


def _loss(scores: np.ndarray, y: np.ndarray) -> float:
    return float((np.logaddexp.reduce(scores, axis=1) - (scores * y).sum(axis=1)).mean())


def _fit_softmax(x: np.ndarray, y: np.ndarray, steps: int = 400, rate: float = 2.0, ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    weights, bias = np.zeros((x.shape[1], y.shape[1])), np.zeros(y.shape[1])
    for _ in range(steps):
        scores = x @ weights + bias
        miss = y - np.exp(scores - np.logaddexp.reduce(scores, axis=1)[:, None])
        weights += rate * (x.T @ miss / len(x) - ridge * weights)
        bias += rate * miss.mean(axis=0)
    return weights, bias


def find_licenses(documents: DataFrame, model: LicenseModel, min_match: float = 0.6) -> DataFrame:
    """A row per paragraph that names a licence: ``doc_id``, ``paragraph`` (from 0), ``family``, ``probability``, ``match``.

    ``match`` is the largest share of a known notice's word pairs, of that family, that the paragraph holds. Both the
    classifier's first choice and a match of at least ``min_match`` are needed. Null and empty texts name none. Of a
    notice wrapped over lines, ``paragraph`` is the first line; it gives a row if no line near it names that family alone.
    """
    spark = documents.sparkSession
    columns = [f"w{i}" for i in range(len(FAMILIES))]
    table = spark.createDataFrame([(p, *map(float, w)) for p, w in zip(model.pairs, model.weights)],
                                  "pair string, " + ", ".join(f"{c} double" for c in columns))
    paragraphs = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), "text")
                  .select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("paragraph", "line")))
    short = (F.length("line") <= WRAPPED_LENGTH).alias("short")
    pairs = paragraphs.select("doc_id", "row", "paragraph", short, F.explode(F.array_distinct(word_pairs(F.col("line")))).alias("pair"))
    lines = (pairs.join(F.broadcast(table), "pair").repartition("row").groupBy("row", "doc_id", "paragraph", "short")
             .agg(F.collect_set("pair").alias("pairs"), *[F.sum(c).alias(c) for c in columns]))
    ahead = Window.partitionBy("row", "short").orderBy("paragraph").rangeBetween(0, WRAPPED_LINES - 1)
    scores = lambda sums: F.array(*[s + F.lit(float(b)) for s, b in zip(sums, model.bias)]).alias("scores")
    lines = lines.select("row", "doc_id", "paragraph", "short", "pairs", scores([F.col(c) for c in columns]), F.struct(
        F.lit(True).alias("wrapped"), F.array_distinct(F.flatten(F.collect_list("pairs").over(ahead))).alias("pairs"),
        scores([F.sum(c).over(ahead) for c in columns])).alias("joined"))
    alone = F.struct(F.lit(False).alias("wrapped"), "pairs", "scores")
    several = F.col("short") & (F.size("joined.pairs") > F.size("pairs"))
    scored = (lines.select("row", "doc_id", "paragraph", F.explode(F.when(several, F.array(alone, "joined")).otherwise(F.array(alone))).alias("x"))
              .select("row", "doc_id", "paragraph", "x.*"))
    top = F.array_max("scores")
    family = F.element_at(F.array(*map(F.lit, FAMILIES)), F.array_position("scores", top).cast("int"))
    known = spark.createDataFrame([(f, [sorted(set(p)) for g, p in model.notices if g == f]) for f in FAMILIES if f != UNKNOWN],
                                  "family string, notices array<array<string>>")
    match = F.array_max(F.transform("notices", lambda n: F.size(F.array_intersect("pairs", n)) / F.size(n)))
    near = Window.partitionBy("row", "family").orderBy("paragraph").rangeBetween(1 - WRAPPED_LINES, WRAPPED_LINES - 1)
    rank = F.struct(~F.col("wrapped"), "match", "paragraph")
    return (scored.withColumn("family", family).join(F.broadcast(known), "family").withColumn("match", match)
            .withColumn("probability", 1 / F.aggregate("scores", F.lit(0.0), lambda total, x: total + F.exp(x - top)))
            .where(F.col("match") >= min_match)
            .withColumn("best", F.max(rank).over(near)).where(~F.col("wrapped") | (rank == F.col("best")))
            .select("doc_id", "paragraph", "family", "probability", "match"))
