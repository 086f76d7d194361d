"""Rectified frames equal a pixel-by-pixel calculation; calibrations follow camera, robot and time."""

import math
import random

from logs import messages, ts
from kinesync.plans.rectify import frame_rectify
from kinesync.sources.messages import CAM_LEFT, CAM_RIGHT
from kinesync.tables import SCHEMAS

W, H = 7, 5
LENS = dict(width=70, height=50, fx=60.0, fy=55.0, cx=33.0, cy=26.0)
DIST = [-0.6, 0.2, 0.02, -0.03, 0.1]


def by_hand(data, dist):
    """The rectified frame, one pixel and channel at a time."""
    k1, k2, p1, p2, k3 = dist
    out = bytearray()
    pixel = lambda r, c, ch: data[(r * W + c) * 3 + ch] if 0 <= r < H and 0 <= c < W else 0
    for r in range(H):
        for c in range(W):
            x = ((c + 0.5) * LENS["width"] / W - 0.5 - LENS["cx"]) / LENS["fx"]
            y = ((r + 0.5) * LENS["height"] / H - 0.5 - LENS["cy"]) / LENS["fy"]
            r2 = x * x + y * y
            d = 1 + k1 * r2 + k2 * r2**2 + k3 * r2**3
            u = LENS["fx"] * (x * d + 2 * p1 * x * y + p2 * (r2 + 2 * x * x)) + LENS["cx"]
            v = LENS["fy"] * (y * d + p1 * (r2 + 2 * y * y) + 2 * p2 * x * y) + LENS["cy"]
            sc, sr = (u + 0.5) * W / LENS["width"] - 0.5, (v + 0.5) * H / LENS["height"] - 0.5
            c0, r0 = math.floor(sc), math.floor(sr)
            a, b = sc - c0, sr - r0
            for ch in range(3):
                value = ((1 - b) * ((1 - a) * pixel(r0, c0, ch) + a * pixel(r0, c0 + 1, ch))
                         + b * ((1 - a) * pixel(r0 + 1, c0, ch) + a * pixel(r0 + 1, c0 + 1, ch)))
                out.append(math.floor(value + 0.5))
    return bytes(out)


def test_frames_equal_a_calculation_by_pixel(spark):
    rnd = random.Random(3)
    frame = lambda: (H, W, "bgr8", W * 3, bytes(rnd.randrange(256) for _ in range(H * W * 3)))
    first, later, right, early, broken = frame(), frame(), frame(), frame(), (H, W, "bgr8", W * 3, b"short")
    log = [dict(msg_id=1, topic=CAM_LEFT, stamp_us=1_000, image=first), dict(msg_id=1, topic=CAM_LEFT, stamp_us=1_000, image=first),
           dict(msg_id=2, topic=CAM_LEFT, stamp_us=2_000, image=later), dict(msg_id=3, topic=CAM_RIGHT, stamp_us=1_500, image=right),
           dict(msg_id=4, topic=CAM_RIGHT, stamp_us=500, image=early), dict(msg_id=5, topic=CAM_LEFT, stamp_us=1_000, image=broken),
           dict(msg_id=6, topic=CAM_LEFT, stamp_us=None, image=first)]
    recordings = spark.createDataFrame([(1, "r", "arm", "c", "o", ts(0), None, None)], SCHEMAS["robot_recordings"])
    calibration = lambda i, camera, start, dist: (i, "arm", camera, ts(start), *LENS.values(), dist, None)
    calibrations = spark.createDataFrame([calibration(1, "cam_left", 0, DIST), calibration(2, "cam_left", 2_000, None),
                                          calibration(3, "cam_right", 1_000, [0.0, 0.0, 9.0, 0.0, 0.0])], SCHEMAS["camera_calibrations"])
    got = {r.msg_id: (r.calib_id, r.data) for r in frame_rectify(messages(spark, log), recordings, calibrations).collect()}
    assert got == {1: (1, by_hand(first[4], DIST)), 2: (2, later[4]), 3: (3, by_hand(right[4], [0, 0, 9.0, 0, 0])), 4: (None, None)}
    assert got[1][1] != first[4]
