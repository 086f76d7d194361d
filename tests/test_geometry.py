"""Geometry columns against NumPy on random poses, including singular and half-turn cases."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinesync.functions.geometry import (as_array, elems, matmul4, quat_to_matrix, with_inverse, with_projection,
                                         with_rotation_vector)


def quat_matrix(p, q):
    x, y, z, w = q
    r = np.array([[w*w + x*x - y*y - z*z, 2*(x*y - w*z), 2*(x*z + w*y)],
                  [2*(x*y + w*z), w*w - x*x + y*y - z*z, 2*(y*z - w*x)],
                  [2*(x*z - w*y), 2*(y*z + w*x), w*w - x*x - y*y + z*z]])
    m = np.eye(4)
    m[:3, :3] = r
    m[:3, 3] = p
    return m


def rodrigues(r):
    """Rotation matrix of an axis-angle vector."""
    th = np.linalg.norm(r)
    if th < 1e-15:
        return np.eye(3)
    k = r / th
    kx = np.array([[0, -k[2], k[1]], [k[2], 0, -k[0]], [-k[1], k[0], 0]])
    return np.eye(3) + math.sin(th) * kx + (1 - math.cos(th)) * kx @ kx


def random_poses(n, seed=3):
    rnd = np.random.default_rng(seed)
    out = []
    for _ in range(n):
        q = rnd.normal(size=4)
        q = q / np.linalg.norm(q) * rnd.uniform(0.98, 1.02)  # not exactly unit, as logged
        out.append((rnd.normal(size=3).tolist(), q.tolist()))
    return out


@pytest.fixture(scope="module")
def poses(spark):
    rows = [(i, {"x": p[0], "y": p[1], "z": p[2]}, {"x": q[0], "y": q[1], "z": q[2], "w": q[3]})
            for i, (p, q) in enumerate(random_poses(40))]
    schema = ("id int, position struct<x:double,y:double,z:double>, "
              "orientation struct<x:double,y:double,z:double,w:double>")
    return rows, spark.createDataFrame(rows, schema)


def test_quaternion_to_matrix(poses):
    rows, df = poses
    got = {r.id: np.array(r.m).reshape(4, 4) for r in
           df.select("id", as_array(quat_to_matrix(F.col("position"), F.col("orientation"))).alias("m")).collect()}
    for i, p, q in rows:
        want = quat_matrix([p["x"], p["y"], p["z"]], [q["x"], q["y"], q["z"], q["w"]])
        assert np.allclose(got[i], want, atol=1e-12)


def test_inverse_times_matrix_is_identity(spark, poses):
    rows, df = poses
    m = df.select("id", as_array(quat_to_matrix(F.col("position"), F.col("orientation"))).alias("m"))
    inv = with_inverse(m, "m", "inv")
    prod = inv.select("id", "m", as_array(matmul4(elems(F.col("inv")), elems(F.col("m")))).alias("p"))
    for r in prod.collect():
        assert np.allclose(np.array(r.p).reshape(4, 4), np.eye(4), atol=1e-9)
        assert np.allclose(np.array(r.m).reshape(4, 4) @ np.linalg.inv(np.array(r.m).reshape(4, 4)), np.eye(4))


def test_singular_inverse_is_null(spark):
    sing = [1.0, 2.0, 3.0, 0.0, 2.0, 4.0, 6.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 1.0]
    df = spark.createDataFrame([(sing,)], "m array<double>")
    assert with_inverse(df, "m", "inv").first().inv is None


def test_rotation_vector_round_trips(spark, poses):
    rows, df = poses
    unit = df.select("id", F.struct(
        *[(F.col(f"orientation.{c}") / F.sqrt(sum(F.col(f"orientation.{k}") ** 2 for k in "xyzw"))).alias(c)
          for c in "xyzw"]).alias("q"), "position")
    m = unit.select("id", as_array(quat_to_matrix(F.col("position"), F.col("q"))).alias("m"))
    for r in with_rotation_vector(m, "m", "rvec").collect():
        rot = np.array(r.m).reshape(4, 4)[:3, :3]
        assert np.allclose(rodrigues(np.array(r.rvec)), rot, atol=1e-9)
        assert np.linalg.norm(r.rvec) <= math.pi + 1e-12


def test_rotation_vector_identity_and_half_turn(spark):
    ident = np.eye(4).flatten().tolist()
    half = np.diag([1.0, -1.0, -1.0, 1.0]).flatten().tolist()  # half turn about x
    df = spark.createDataFrame([(0, ident), (1, half)], "id int, m array<double>")
    got = {r.id: np.array(r.rvec) for r in with_rotation_vector(df, "m", "rvec").collect()}
    assert np.allclose(got[0], [0, 0, 0])
    assert np.allclose(got[1], [math.pi, 0, 0])


def test_projection_matches_brown_model(spark):
    rnd = np.random.default_rng(5)
    rows = []
    for i in range(30):
        pt = [float(rnd.uniform(-0.2, 0.2)), float(rnd.uniform(-0.2, 0.2)), float(rnd.uniform(-0.5, 2.0))]
        dist = rnd.normal(scale=0.05, size=5).tolist() if i % 3 else None
        rows.append((i, pt, dist))
    df = spark.createDataFrame(rows, "id int, p array<double>, dist array<double>")
    fx, fy, cx, cy = 800.0, 790.0, 320.0, 240.0
    p = elems(F.col("p"), 3)
    out = with_projection(df, p, F.lit(fx), F.lit(fy), F.lit(cx), F.lit(cy), F.col("dist"))
    for r in out.collect():
        X, Y, Z = r.p
        if Z <= 0:
            assert r.u is None and r.v is None
            continue
        k1, k2, p1, p2, k3 = r.dist or [0.0] * 5
        x, y = X / Z, Y / Z
        r2 = x * x + y * y
        d = 1 + k1 * r2 + k2 * r2 ** 2 + k3 * r2 ** 3
        u = fx * (x * d + 2 * p1 * x * y + p2 * (r2 + 2 * x * x)) + cx
        v = fy * (y * d + p1 * (r2 + 2 * y * y) + 2 * p2 * x * y) + cy
        assert r.u == pytest.approx(u, rel=1e-12) and r.v == pytest.approx(v, rel=1e-12)
