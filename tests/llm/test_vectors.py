"""Exact top-k search against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from kinesync.llm.ball_search import top_k, whole_vectors


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, 8)).round(1)
    x[500:600] = x[0]  # ties
    odd = [(2000, None), (2001, []), (2002, [1.0] * 7 + [float("nan")]), (2003, [None] * 8), (2004, [float("inf")] * 8), (2010, [9.0, 9.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    made = spark.createDataFrame(rows + rows[:3] + odd, "vec_id long, embedding array<float>")
    got = top_k(whole_vectors(made), F.col("vec_id") % 10 == 0, k=5, shard_rows=200, query_rows=30).collect()
    whole = np.floor(256 * x.astype(np.float32).astype(np.float64))
    want = []
    for q in range(0, 900, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        want += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)]
    assert sorted(tuple(r) for r in got) == want
    assert top_k(whole_vectors(made.where("false")), F.lit(True)).count() == 0
