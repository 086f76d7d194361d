"""Copies of messages go, whether or not the repeated ids can be broadcast."""

import pytest

from kinesync.sources import messages as msgs
from logs import messages


@pytest.mark.parametrize("bound", [100, 1])
def test_one_row_of_each_message_stays(spark, monkeypatch, bound):
    monkeypatch.setattr(msgs, "BROADCAST_MAX_ROWS", bound)
    log = [dict(msg_id=i, topic=msgs.CAM_LEFT, stamp_us=i, image=(1, 1, "bgr8", 3, bytes([i] * 3))) for i in (1, 2, 2, 3, 4, 4, 4)]
    kept = msgs.distinct_in_place(messages(spark, log).repartition(3)).collect()
    assert sorted((r.msg_id, bytes(r.image.data)) for r in kept) == [(i, bytes([i] * 3)) for i in (1, 2, 3, 4)]
    assert msgs.distinct_in_place(messages(spark, [])).count() == 0
