"""Failing messages are written as a table, which is what the job returns."""

import os

from kinesync import jobs
from kinesync.plans import dataset
from kinesync.tables import Tables


def test_rejects_are_written(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    found = jobs.sample_validate(spark, root)
    tables = Tables(spark, root)
    want = dataset.sample_validate(tables.topic_messages, tables.channel_specs)
    assert found.inputFiles() and all("/rejects/" in f for f in found.inputFiles())
    assert sorted(found.collect()) == sorted(want.collect())
