"""Building small message logs for tests; every row is made up for the tests."""

import datetime as dt

EPOCH = dt.datetime(1970, 1, 1)


def ts(us):
    """A naive UTC timestamp from microseconds since 1970."""
    return None if us is None else EPOCH + dt.timedelta(microseconds=int(us))


def messages(spark, rows):
    """A ``topic_messages`` frame from dicts; unspecified columns are null.

    Keys: msg_id, recording_id, topic, stamp_us, received_us, and optionally
    msg_type, seq, image, pose, joints, flag.
    """
    from kinesync.tables import SCHEMAS

    out = []
    for r in rows:
        stamp = r.get("stamp_us")
        out.append((r["msg_id"], r.get("recording_id", 1), r["topic"], r.get("msg_type", "t"), r.get("seq", 0),
                    None, ts(stamp), ts(r.get("received_us", stamp if stamp is not None else 0)),
                    r.get("image"), r.get("pose"), r.get("joints"), r.get("flag")))
    return spark.createDataFrame(out, SCHEMAS["topic_messages"])
