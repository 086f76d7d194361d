"""Datasets per recording, raw exports read back, and marked frames, on small inputs made up for the tests."""

import numpy as np
import pytest

from kinesync.functions.images import bmp_decode, bmp_encode
from kinesync.plans.pose_overlay import pose_overlay
from kinesync.plans.raw_import import COLUMNS, import_raw, store_samples
from kinesync.plans.recording_datasets import claim, read_recording, recording_datasets, safe_name
from kinesync.sources.messages import ARM1_JOINTS, ARM1_POSE, CAM_LEFT
from kinesync.tables import SCHEMAS
from logs import messages, ts

UNIT = [1.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 1.0]


def _log(spark, samples):
    """Frames, poses and joints of each recording 100 ms apart; every sample has its own shade and joint values."""
    rows = []
    for recording, n in samples.items():
        for i in range(n):
            at, first = 1_000_000 + 100_000 * i, 1_000 * recording + 10 * i
            shade = bytes([recording, i, 7]) * 48
            rows += [{"msg_id": first, "topic": CAM_LEFT, "image": {"height": 6, "width": 8, "encoding": "bgr8", "step": 24, "data": shade}},
                     {"msg_id": first + 1, "topic": ARM1_POSE, "pose": {"position": dict(x=float(i), y=0.0, z=0.0), "orientation": dict(x=0.0, y=0.0, z=0.0, w=1.0)}},
                     {"msg_id": first + 2, "topic": ARM1_JOINTS, "joints": {"name": None, "position": [float(i)] * 6, "velocity": None, "effort": None}}]
            for r in rows[-3:]:
                r |= {"recording_id": recording, "stamp_us": at}
    return messages(spark, rows)


def _recordings(spark, names):
    rows = [(i, name, "rig", "c", "dataset", ts(1_000_000 + i), None, None) for i, name in names.items()]
    return spark.createDataFrame(rows, SCHEMAS["robot_recordings"])


def _files(folder):
    return {str(p.relative_to(folder)): p.read_bytes() for p in folder.rglob("*") if p.is_file()}


def test_each_recording_has_its_own_folder_that_no_other_takes(spark, tmp_path):
    names = {1: "../up/a", 2: "Trial", 3: " trial ", 4: "_x=1 é%", 5: "empty", 6: "."}
    log, table = _log(spark, {1: 3, 2: 2, 3: 4, 4: 1, 6: 2}), _recordings(spark, names)
    run = lambda **more: {r.recording_id: r for r in recording_datasets(spark, log, table, str(tmp_path / "out"), **more).collect()}
    first = run()
    assert {i: (r.folder, r.status, r.samples) for i, r in first.items()} == {
        1: ("../up/a", "created", 3), 2: ("Trial", "created", 2), 3: ("trial", "refused", 0), 4: ("_x=1 é%", "created", 1), 6: (".", "created", 2)}
    assert (first[1].first_stamp_us, first[1].last_stamp_us, first[3].last_stamp_us) == (1_000_000, 1_200_000, None)
    assert {p.name for p in (tmp_path / "out").iterdir()} == {safe_name(r.folder) for i, r in first.items() if i != 3} | {"_taken"}
    rows = read_recording(spark, str(tmp_path / "out"), "Trial").orderBy("sample_idx").collect()
    assert [(r.recording_id, r.sample_idx, r.stamp_us, bytes(r.camera_left_small[:3]), r.arm1_cp[3], r.arm1_jp) for r in rows] == [
        (2, i, 1_000_000 + 100_000 * i, bytes([2, i, 7]), float(i), [float(i)] * 6) for i in range(2)]

    before = _files(tmp_path / "out")
    assert {(r.status, r.samples) for r in run().values()} == {("refused", 0)}
    assert _files(tmp_path / "out") == before
    assert {r.status for r in run(overwrite=True).values()} == {"created"}
    assert read_recording(spark, str(tmp_path / "out"), "../up/a").count() == 3


def test_names_stay_apart_and_a_claim_has_one_owner(tmp_path):
    from pyarrow import fs

    names = ["a/b", "a%2Fb", "a_b", ".a", "_a", "a.", "a ", "x" * 300, "x" * 299, "é" * 90, "a=b"]
    assert len({safe_name(n) for n in names}) == len(names)
    assert all(len(safe_name(n)) <= 200 and "/" not in safe_name(n) and safe_name(n)[0] not in "._" for n in names)
    path = str(tmp_path / "taken" / "a")
    assert [claim(fs.LocalFileSystem(), path, o) for o in ("one", "two", "one")] == [True, False, True]


def _line(i, values):
    return ",".join(map(str, [i, *values]))


def _export(spark):
    """An export of recording 1 with indices 0 to 4, of which 2 lacks its joints and 3 its frame."""
    pose, joint = "/out/r1/pose_data.csv", "/out/r1/joint_data.csv"
    rows = [(pose, 0, "header")] + [(pose, i + 1, _line(i, UNIT)) for i in range(5)] + [(pose, 9, _line(1, [2.0] * 16)), (pose, 10, "1,2")]
    rows += [(joint, 0, "header")] + [(joint, i + 1, _line(i, [i] * 6)) for i in (0, 1, 3, 4)]
    lines = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], SCHEMAS["export_lines"])
    frame = lambda shade: bmp_encode(bytes([shade, 0, 9]) * 12 * 16, 12, 16)
    frames = [(f"/out/r1/imgs/left/camera_l_0000{i}.bmp", frame(i)) for i in (0, 1, 2, 4)]
    frames += [("/out/r1/imgs/left/camera_l_00003.bmp", frame(3)[:-1]), ("/out/r1/imgs/right/camera_r_00003.bmp", frame(3)), ("/z/r1/imgs/left/camera_l_00004.bmp", frame(99))]
    return lines, spark.createDataFrame([(p, None, len(c), c) for p, c in frames], SCHEMAS["export_frames"])


def test_an_export_is_imported_once(spark, tmp_path):
    lines, frames = _export(spark)
    old = (1, 6, ts(5), None, UNIT, [0.0] * 7)
    path = str(tmp_path / "data")
    store_samples(spark, spark.createDataFrame([old, old], SCHEMAS["stored_samples"]), path)
    left_out = import_raw(spark, lines, frames, path)
    assert sorted((r.source_idx, r.missing) for r in left_out.collect()) == [(2, ["joints"]), (3, ["frame"])]
    rows = [tuple(r) for r in spark.read.parquet(path).select(*COLUMNS).orderBy("sample_idx").collect()]
    small = lambda shade: bytes([shade, 0, 9]) * 48
    assert rows == [(1, 6, None, 5, None, UNIT, [0.0] * 7), (1, 7, 0, None, small(0), UNIT, [0.0] * 6),
                    (1, 8, 1, None, small(1), [2.0] * 16, [1.0] * 6), (1, 9, 4, None, small(99), UNIT, [4.0] * 6)]
    import_raw(spark, lines, frames, path)
    assert [tuple(r) for r in spark.read.parquet(path).select(*COLUMNS).orderBy("sample_idx").collect()] == rows


@pytest.mark.parametrize("x, place", [(0.0, (6, 8)), (0.6, (6, 12)), (5.0, None)])
def test_the_instrument_is_marked_where_it_appears(spark, tmp_path, x, place):
    pose = list(UNIT)
    pose[3], pose[11] = x, 1.0
    lines = [("/out/r1/pose_data.csv", 1, _line(0, pose))] * 2 + [("/out/r2/pose_data.csv", 1, _line(0, pose))]
    lines = spark.createDataFrame([(k, *r) for k, r in enumerate(lines)], SCHEMAS["export_lines"])
    content = bmp_encode(bytes(range(192)) * 3, 12, 16)
    frames = spark.createDataFrame([(f"/out/r{i}/imgs/left/camera_l_00000.bmp", None, 1, content) for i in (1, 2, 3)], SCHEMAS["export_frames"])
    # A sensor of 160 x 120 pixels with the optical axis in its middle; recording 2 has no calibration.
    camera = spark.createDataFrame([(1, "rig", "cam_left", ts(0), 160, 120, 75.0, 75.0, 80.0, 60.0, None, UNIT)], SCHEMAS["camera_calibrations"])
    recordings = spark.createDataFrame([(i, "n", robot, "c", "raw", ts(9), None, None) for i, robot in ((1, "rig"), (2, "other"))], SCHEMAS["robot_recordings"])
    rows = {r.recording_id: r for r in pose_overlay(spark, frames, lines, recordings, camera, str(tmp_path)).collect()}
    want = np.frombuffer(bytes(range(192)) * 3, np.uint8).reshape(12, 16, 3).copy()
    assert (rows[2].poses, rows[2].visible, bytes(rows[2].marked)) == (1, 0, want.tobytes())
    if place:
        want[place] = (0, 0, 255)
    assert set(rows) == {1, 2} and (rows[1].poses, rows[1].visible) == (2, 2 if place else 0)
    assert bytes(rows[1].marked) == want.tobytes() == bmp_decode((tmp_path / rows[1].file).read_bytes())[2]
