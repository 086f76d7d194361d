"""Images, CSV exports and datasets: conversions against NumPy, and exact write-then-read round trips."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinesync.functions import images
from kinesync.plans import dataset, record

FRAME = "struct<height:int,width:int,encoding:string,data:binary>"
STORED = (f"recording_id long, sample_idx long, stamp timestamp, camera_left_small {FRAME}, "
          "arm1_cp array<double>, arm1_jp array<double>")


def stored_rows(n, rec=7, seed=1):
    """Made-up stored samples: row i's frame bytes all equal (1 + i) mod 256."""
    rnd = np.random.default_rng(seed)
    t0 = dt.datetime(2026, 2, 3, 10, 0, 0)
    out = []
    for i in range(n):
        px = np.full(6 * 8 * 3, (1 + i) % 256, dtype=np.uint8).tobytes()
        cp = rnd.normal(size=16).tolist()
        cp[5] = 1e-05 * (i + 1)  # small values print in exponent form
        cp[6] = -123456.789012345
        out.append((rec, i, t0 + dt.timedelta(milliseconds=50 * i),
                    {"height": 6, "width": 8, "encoding": "bgr8", "data": px}, cp, rnd.normal(size=6).tolist()))
    return out


def test_to_bgr_conversions():
    rgb = bytes([10, 20, 30, 40, 50, 60])
    assert images.to_bgr(rgb, 1, 2, "rgb8", 6) == bytes([30, 20, 10, 60, 50, 40])
    bgra = bytes([1, 2, 3, 255, 4, 5, 6, 255])
    assert images.to_bgr(bgra, 1, 2, "bgra8", 8) == bytes([1, 2, 3, 4, 5, 6])
    assert images.to_bgr(bytes([7, 9]), 1, 2, "mono8", 2) == bytes([7, 7, 7, 9, 9, 9])
    assert images.to_bgr(rgb, 1, 2, "bayer_rggb8", 6) is None
    assert images.to_bgr(rgb[:5], 1, 2, "rgb8", 6) is None  # truncated data


def test_resize_matches_bilinear_formula():
    rnd = np.random.default_rng(2)
    h, w, nw, nh = 12, 16, 8, 6
    img = rnd.integers(0, 256, size=(h, w, 3), dtype=np.uint8)
    got = np.frombuffer(images.resize_bilinear(img.tobytes(), h, w, nw, nh), dtype=np.uint8).reshape(nh, nw, 3)
    for y in range(nh):
        for x in range(nw):
            sx = min(max((x + 0.5) * w / nw - 0.5, 0), w - 1)
            sy = min(max((y + 0.5) * h / nh - 0.5, 0), h - 1)
            x0, y0 = int(math.floor(sx)), int(math.floor(sy))
            x1, y1 = min(x0 + 1, w - 1), min(y0 + 1, h - 1)
            a, b = sx - x0, sy - y0
            v = ((1 - a) * (1 - b) * img[y0, x0] + a * (1 - b) * img[y0, x1]
                 + (1 - a) * b * img[y1, x0] + a * b * img[y1, x1])
            assert np.array_equal(got[y, x], np.floor(v.astype(np.float64) + 0.5).astype(np.uint8))


@pytest.mark.parametrize("h,w", [(2, 4), (3, 5), (6, 8), (1, 1)])
def test_bmp_round_trip(h, w):
    px = np.arange(h * w * 3, dtype=np.uint8).tobytes()
    enc = images.bmp_encode(px, h, w)
    assert images.bmp_decode(enc) == (h, w, px)
    assert images.bmp_decode(enc[:-1]) is None  # truncated
    assert images.bmp_decode(b"") is None


def test_spark_image_source_reads_written_bmp(spark, tmp_path):
    px = np.arange(3 * 5 * 3, dtype=np.uint8)
    (tmp_path / "a.bmp").write_bytes(images.bmp_encode(px.tobytes(), 3, 5))
    img = spark.read.format("image").load(str(tmp_path)).select("image.*").first()
    assert (img.height, img.width, img.nChannels) == (3, 5, 3)
    assert bytes(img.data) == px.tobytes()


@pytest.mark.parametrize("n", [100, 301, 150])
def test_dataset_write_then_read(spark, tmp_path, n):
    rows = spark.createDataFrame(stored_rows(n), STORED)
    path = str(tmp_path / "ds")
    record.write_dataset(dataset.dataset_rows(rows), path)
    back = {r.sample_idx: r for r in dataset.dataset_scan(spark.read.parquet(path).withColumn(
        "stamp", F.timestamp_micros("stamp_us")), ("camera_left_small",)).collect()}
    assert len(back) == n
    for i in (0, 3, 20, 40, 63, n - 1):
        assert bytes(back[i].camera_left_small.data)[0] == (1 + i) % 256
    if n > 255:
        assert bytes(back[255].camera_left_small.data)[0] == 0  # 256 wraps to 0
    chunks = dataset.chunk_pack(rows).orderBy("chunk_id").collect()
    assert [c.rows for c in chunks] == [min(100, n - 100 * k) for k in range(len(chunks))]
    assert sum(c.rows for c in chunks) == n


def test_uint8_wrap_truncates_then_wraps(spark):
    df = spark.createDataFrame([([255.0, 256.0, 257.9, -1.0, 2.7, -2.7, float("nan")],)], "v array<double>")
    assert df.select(dataset.uint8_wrap(F.col("v")).alias("w")).first().w == [255, 0, 1, 255, 2, 254, 0]


def test_append_continues_positions(spark, tmp_path):
    path = str(tmp_path / "append")
    first = spark.createDataFrame([(1, i, i * 10) for i in range(3)], "recording_id long, sample_idx long, stamp_us long")
    record.append_samples(spark, first, path, "a")
    record.append_samples(spark, first, path, "b")
    with pytest.raises(record.BatchAlreadyAppended):
        record.append_samples(spark, first, path, "b")
    idx = sorted(r.sample_idx for r in spark.read.parquet(path).collect())
    assert idx == list(range(6))


def test_header_check_agrees_with_decoder(spark):
    # Made-up files: valid BMPs, then truncated, re-headered and junk variants.
    import struct

    rnd = np.random.default_rng(9)
    blobs = [b"", b"BM", b"hello, not an image", images.bmp_encode(bytes(3 * 5 * 3), 3, 5)]
    for _ in range(150):
        h, w = int(rnd.integers(1, 7)), int(rnd.integers(1, 9))
        good = bytearray(images.bmp_encode(rnd.integers(0, 256, h * w * 3, dtype=np.uint8).tobytes(), h, w))
        kind = int(rnd.integers(0, 6))
        if kind == 1:
            good = good[: int(rnd.integers(0, len(good)))]
        elif kind == 2:
            struct.pack_into("<H", good, 28, int(rnd.choice([8, 24, 32])))
        elif kind == 3:
            struct.pack_into("<i", good, 22, -h if rnd.random() < 0.5 else 0)
        elif kind == 4:
            struct.pack_into("<I", good, 10, int(rnd.integers(0, 80)))
        elif kind == 5:
            struct.pack_into("<i", good, 18, int(rnd.integers(-3, 12)))
        blobs.append(bytes(good))
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, content binary")
    got = {r.i: r.ok for r in df.select("i", images.bmp_header_valid(F.col("content")).alias("ok")).collect()}
    assert got == {i: images.bmp_decode(b) is not None for i, b in enumerate(blobs)}
    assert 0 < sum(got.values()) < len(blobs)


def test_channel_select_follows_the_configuration(spark):
    specs = spark.createDataFrame(
        [(1, "c", 0, "arm1_jp", "t", "m", "float64", [6], 100, "gzip", "joint_positions", None),
         (2, "c", 1, "arm1_cp", "t", "m", "float64", [4, 4], 100, "gzip", "pose_matrix", None),
         (3, "dup", 0, "arm1_cp", "t", "m", "float64", [4, 4], 100, "gzip", "pose_matrix", None),
         (4, "dup", 1, "arm1_cp", "t", "m", "float64", [4, 4], 100, "gzip", "pose_matrix", None)],
        "spec_id long, config_name string, position int, channel string, topic string, msg_type string, "
        "dtype string, shape array<int>, chunk_rows int, compression string, decoder string, resize_to array<int>")
    recs = spark.createDataFrame([(7, "c"), (8, "other")], "recording_id long, config_name string")
    stored = spark.createDataFrame(stored_rows(3) + stored_rows(2, rec=8), STORED)
    out = dataset.channel_select(stored, specs, recs, "c")
    assert out.columns == ["recording_id", "sample_idx", "arm1_jp", "arm1_cp"]
    assert sorted(r.sample_idx for r in out.collect()) == [0, 1, 2]
    with pytest.raises(ValueError):
        dataset.channel_select(stored, specs, recs, "dup")
