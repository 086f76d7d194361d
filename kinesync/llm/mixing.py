"""Mix sources to target weights by temperature, and lay the mix out as shuffled blocks of a token budget.

A source's weight is its token count raised to an exponent: 1 keeps the natural mix, 0 weighs all sources alike. The
exponent is found by bisection. Sources are then passed over as often as their weight asks for, in another order each
time, and every block holds each source in proportion to its weight.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinesync.llm.saved import saved


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def find_exponent(sources: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None) -> float:
    """The exponent for a target, from ``sources`` with one positive number of ``tokens`` each.

    ``max_repeats``: the flattest mix that passes over no source more than so many times as often as over another.
    ``min_entropy``: the mix nearest to the natural one whose entropy is at least this share of that of equal weights.
    """
    log_tokens = F.log("tokens")
    least, most, n = sources.agg(F.min(log_tokens), F.max(log_tokens), F.count("*")).first()
    if not n or least == most:
        return 1.0
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")

    def flat_enough(exponent: float) -> bool:
        share = F.exp(exponent * (log_tokens - most))
        total, mean = sources.agg(F.sum(share), F.sum(share * exponent * (log_tokens - most))).first()
        return math.log(total) - mean / total >= min_entropy * math.log(n) - 1e-9

    low, high = 0.0, 1.0
    for _ in range(40 if max_repeats else 14):
        middle = (low + high) / 2
        if max_repeats:
            low, high = (low, middle) if (1 - middle) * (most - least) <= math.log(max_repeats) else (middle, high)
        else:
            low, high = (middle, high) if flat_enough(middle) else (low, middle)
    return high if max_repeats else low


def mix_sources(documents: DataFrame, max_repeats: float | None = 2.0, min_entropy: float | None = None,
                budget_tokens: int | None = None, block_tokens: int = 1 << 20, tokens: Column | None = None) -> DataFrame:
    """The training order of ``documents`` (``doc_id``, ``source``, ``text``): one row each time that one is read.

    Returns ``doc_id``, ``source``, ``tokens``, ``copy`` (the pass over its source, from 0), ``block`` and ``place`` in
    the block. Without ``budget_tokens`` the budget is the least one that reads every document at least once; a
    smaller one leaves out the last documents of a source's order. ``tokens`` counts a row's tokens, by default its words;
    a null or empty text counts as one. A null source is a source of its own. Rows that share id and source are one
    document.
    """
    docs = saved(documents.select("doc_id", "source", F.greatest(F.lit(1), word_count() if tokens is None else tokens).alias("tokens"))
                 .groupBy("doc_id", "source").agg(F.sum("tokens").alias("tokens")))
    sources = saved(docs.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    exponent = find_exponent(sources, max_repeats if min_entropy is None else None, min_entropy)
    weight = F.pow("tokens", F.lit(exponent))
    total, needed = sources.agg(F.sum(weight), F.max(F.col("tokens") / weight)).first()
    budget = budget_tokens or (total or 0) * (needed or 0)
    blocks = max(1, math.ceil(budget / block_tokens))
    wanted = sources.select(F.col("source").alias("of"), F.col("tokens").alias("in_source"),
                            F.round(weight / F.lit(total or 1.0) * budget).cast("long").alias("wanted"))

    copies = (docs.join(wanted, F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("wanted") / F.col("in_source")).cast("int") - 1))))
              .withColumn("turn", F.xxhash64("doc_id", "copy"))
              .withColumn("part", F.pmod("turn", F.ceil(F.col("in_source") / block_tokens))))
    # A source's order is by part, then by hash: sums over small parts replace one running sum over a whole source.
    parts = copies.groupBy("source", "copy", "part").agg(F.sum("tokens").alias("in_part"))
    earlier = Window.partitionBy("source", "copy").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("of"), F.col("copy").alias("pass"), F.col("part").alias("slice"),
                         F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "copy", "part").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("copy") * F.col("in_source") + F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0))
    read = (copies.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("copy") == F.col("pass")) & (F.col("part") == F.col("slice")))
            .withColumn("at", at).where("at < wanted")
            .withColumn("block", F.floor(F.col("at") * blocks / F.col("wanted"))))
    order = Window.partitionBy("block").orderBy(F.xxhash64("turn", "block"), "doc_id", "copy")
    return read.select("doc_id", "source", "tokens", "copy", "block", F.row_number().over(order).alias("place"))
