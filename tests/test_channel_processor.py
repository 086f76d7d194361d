"""Every channel of every valid configuration gets its messages decoded."""

import os

from kinesync import jobs


def test_all_valid_configurations_are_covered(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    rows = jobs.channel_processor(spark, root).groupBy("config_name", "channel").count().collect()
    specs = spark.read.parquet(f"{root}/channel_specs.parquet").collect()
    valid = {r.config_name for r in jobs.config_validate(spark, root).where("valid").collect()}
    assert len(valid) > 1
    assert {(r.config_name, r.channel) for r in rows} == {(s.config_name, s.channel) for s in specs if s.config_name in valid}
    counts = {(r.config_name, r.channel): r["count"] for r in rows}
    assert counts["hand_eye_small", "arm1_cp"] == counts["dual_arm", "arm1_cp"]
