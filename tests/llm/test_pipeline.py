"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

from collections import Counter

import numpy as np

import corpus_pipeline


def _text(seed, edit=""):
    words = [f"w{i}" for i in np.random.default_rng(seed).integers(0, 9_999, 80)]
    return " ".join([*words[:-1], edit or words[-1]])


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rows = [(None, _text(1)), (None, _text(1)), (None, _text(1, "edited")),  # no copy has an id
            (None, _text(2)), (8, _text(2, "edited")), (7, _text(2)),
            *[(9, _text(3))] * 20,
            (5, _text(4)), (5, _text(5)),  # one id for two texts
            (None, _text(6)), (11, ""), (11, ""), (12, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    either = [t for i, t in kept if i is None and t in (_text(1), _text(1, "edited"))]
    assert len(either) == 1
    assert Counter(kept) == Counter([(None, either[0]), (7, _text(2)), (9, _text(3)), (5, _text(4)), (5, _text(5)),
                                     (None, _text(6)), (11, ""), (12, None), (None, "")])


def test_mix_repeats_rows_without_id_by_their_own_source(spark):
    rows = [(None, s, f"{s} {k} " + "w " * 20) for s, n in (("a", 60), ("b", 60), ("c", 60)) for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert Counter(r.text for r in corpus_pipeline.reach_target_mix(spark, docs, "").collect()) == Counter(t for _, _, t in rows)


def test_other_columns_come_back_unchanged(spark):
    extra = ["turn", "_row", "row", "times", "read", "of", "doc", "no_id", "col"]
    rows = [(i, f"s{i % 2}", _text(i), *[f"{c}{i}" for c in extra]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, " + ", ".join(f"`{c}` string" for c in extra))
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.reach_target_mix, corpus_pipeline.hide_secrets):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        assert set(map(tuple, out.collect())) == set(rows)


def test_every_stage_takes_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
