"""Rigid-body geometry as native Column expressions.

Matrices are row-major lists of 16 Columns, so every formula stays inside
whole-stage code generation: no Python runs per row. Conventions: metres,
quaternion (x, y, z, w), not normalised; a pose is [R t; 0 0 0 1].

Formulas that reuse an intermediate value many times (the determinant, the
camera-frame point) are evaluated in stages: each stage adds named columns
that the next stage reads. Column names are compared case-insensitively, so
stage names differ in more than case. The optimizer keeps a stage separate when inlining
it would repeat an expensive expression, so expression trees stay small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Mat = list  # 16 Columns, row-major


def elems(arr: Column, n: int = 16) -> list[Column]:
    """The first ``n`` values of an array; null past its end."""
    return [F.try_element_at(arr, F.lit(i + 1)) for i in range(n)]


def as_array(m: list[Column]) -> Column:
    return F.array(*m)


def stage(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add named columns in one projection."""
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def named(prefix: str, n: int) -> list[Column]:
    return [F.col(f"{prefix}{i}") for i in range(n)]


def quat_to_matrix(position: Column, orientation: Column) -> Mat:
    """Row-major 4x4 of the unnormalised quaternion rotation and the position."""
    x, y, z, w = (orientation[c] for c in ("x", "y", "z", "w"))
    px, py, pz = (position[c] for c in ("x", "y", "z"))
    one, zero = F.lit(1.0), F.lit(0.0)
    return [
        w * w + x * x - y * y - z * z, 2 * (x * y - w * z), 2 * (x * z + w * y), px,
        2 * (x * y + w * z), w * w - x * x + y * y - z * z, 2 * (y * z - w * x), py,
        2 * (x * z - w * y), 2 * (y * z + w * x), w * w - x * x - y * y + z * z, pz,
        zero, zero, zero, one,
    ]


def det3(m: Mat) -> Column:
    a, b, c, d, e, f, g, h, i = m[0], m[1], m[2], m[4], m[5], m[6], m[8], m[9], m[10]
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def with_inverse(df: DataFrame, arr_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: row-major inverse [A⁻¹ -A⁻¹t; 0 1] of a 16-value affine transform.

    A⁻¹ comes from cofactors. Null when the array does not hold 16 values or
    det A is 0.
    """
    arr = F.col(arr_col)
    df = stage(df, {f"_h{i}": e for i, e in enumerate(elems(arr))})
    m = named("_h", 16)
    df = stage(df, {"_det": det3(m)})
    a, b, c, d, e, f, g, h, i = m[0], m[1], m[2], m[4], m[5], m[6], m[8], m[9], m[10]
    det = F.col("_det")
    cof = [e * i - f * h, c * h - b * i, b * f - c * e,
           f * g - d * i, a * i - c * g, c * d - a * f,
           d * h - e * g, b * g - a * h, a * e - b * d]
    df = stage(df, {f"_v{k}": F.when(det != 0, x / det) for k, x in enumerate(cof)})
    v = named("_v", 9)
    t = [m[3], m[7], m[11]]
    ti = [-(v[3 * r] * t[0] + v[3 * r + 1] * t[1] + v[3 * r + 2] * t[2]) for r in range(3)]
    zero, one = F.lit(0.0), F.lit(1.0)
    out = [v[0], v[1], v[2], ti[0], v[3], v[4], v[5], ti[1], v[6], v[7], v[8], ti[2], zero, zero, zero, one]
    ok = (F.size(arr) == 16) & (det != 0)
    df = df.withColumn(out_col, F.when(ok, as_array(out)))
    return df.drop(*[f"_h{k}" for k in range(16)], "_det", *[f"_v{k}" for k in range(9)])


def matmul4(a: Mat, b: Mat) -> Mat:
    return [sum((a[4 * r + k] * b[4 * k + c] for k in range(1, 4)), a[4 * r] * b[c])
            for r in range(4) for c in range(4)]


def transform_point(m: Mat, p: list[Column]) -> list[Column]:
    """m · (p, 1) for a point p."""
    return [m[4 * r] * p[0] + m[4 * r + 1] * p[1] + m[4 * r + 2] * p[2] + m[4 * r + 3] for r in range(3)]


def translation(m: Mat) -> list[Column]:
    return [m[3], m[7], m[11]]


def with_rotation_vector(df: DataFrame, arr_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: axis-angle vector θ·n of the 3x3 block of a 16-value pose, θ in [0, π].

    a = (R21-R12, R02-R20, R10-R01), θ = atan2(|a|, trace R - 1), n = a/|a|.
    When |a| < 1e-12: zero if trace R > 0, else θ = π with n from (R + I)/2,
    its largest-magnitude component positive.
    """
    m = elems(F.col(arr_col))
    r00, r01, r02, r10, r11, r12, r20, r21, r22 = m[0], m[1], m[2], m[4], m[5], m[6], m[8], m[9], m[10]
    df = stage(df, {"_ax": r21 - r12, "_ay": r02 - r20, "_az": r10 - r01, "_tr": r00 + r11 + r22,
                    # Half turn: the columns of B = (R + I)/2 are multiples of n n^T.
                    "_b00": (r00 + 1) / 2, "_b11": (r11 + 1) / 2, "_b22": (r22 + 1) / 2,
                    "_b01": (r01 + r10) / 4, "_b02": (r02 + r20) / 4, "_b12": (r12 + r21) / 4})
    ax, ay, az, tr = F.col("_ax"), F.col("_ay"), F.col("_az"), F.col("_tr")
    df = stage(df, {"_n": F.sqrt(ax * ax + ay * ay + az * az)})
    norm = F.col("_n")
    df = stage(df, {"_th": F.atan2(norm, tr - 1)})
    b00, b11, b22, b01, b02, b12 = (F.col(c) for c in ("_b00", "_b11", "_b22", "_b01", "_b02", "_b12"))
    pick0 = (b00 >= b11) & (b00 >= b22)
    pick1 = ~pick0 & (b11 >= b22)
    df = stage(df, {"_c0": F.when(pick0, b00).when(pick1, b01).otherwise(b02),
                    "_c1": F.when(pick0, b01).when(pick1, b11).otherwise(b12),
                    "_c2": F.when(pick0, b02).when(pick1, b12).otherwise(b22)})
    c = named("_c", 3)
    df = stage(df, {"_cn": F.sqrt(c[0] * c[0] + c[1] * c[1] + c[2] * c[2])})
    cn, th = F.col("_cn"), F.col("_th")
    zero = F.lit(0.0)
    comps = []
    for k, a in enumerate((ax, ay, az)):
        half = F.when(cn > 0, F.lit(math.pi) * c[k] / cn).otherwise(zero)
        comps.append(F.when(norm >= 1e-12, th * a / norm).when(tr > 0, zero).otherwise(half))
    df = df.withColumn(out_col, F.array(*comps))
    return df.drop("_ax", "_ay", "_az", "_tr", "_b00", "_b11", "_b22", "_b01", "_b02", "_b12", "_n", "_th",
                   "_c0", "_c1", "_c2", "_cn")


def with_projection(df: DataFrame, point: list[Column], fx: Column, fy: Column, cx: Column, cy: Column,
                    dist: Column, u_col: str = "u", v_col: str = "v") -> DataFrame:
    """Add pixel columns of a camera-frame point: pinhole model with (k1, k2, p1, p2, k3) distortion.

    Null when the point is not in front of the camera (Z <= 0) or any value is NaN.
    """
    k1, k2, p1, p2, k3 = dist_terms(dist)
    df = stage(df, {"_camx": point[0], "_camy": point[1], "_camz": point[2], "_fx": fx, "_fy": fy, "_cx": cx, "_cy": cy,
                    "_k1": k1, "_k2": k2, "_p1": p1, "_p2": p2, "_k3": k3})
    X, Y, Z = F.col("_camx"), F.col("_camy"), F.col("_camz")
    front = (Z > 0) & ~F.isnan(Z)
    df = stage(df, {"_nx": F.when(front, X / Z), "_ny": F.when(front, Y / Z)})
    x, y = F.col("_nx"), F.col("_ny")
    df = stage(df, {"_r2": x * x + y * y})
    r2 = F.col("_r2")
    k1, k2, p1, p2, k3 = (F.col(c) for c in ("_k1", "_k2", "_p1", "_p2", "_k3"))
    df = stage(df, {"_d": 1 + k1 * r2 + k2 * r2 * r2 + k3 * r2 * r2 * r2})
    d = F.col("_d")
    u = F.col("_fx") * (x * d + 2 * p1 * x * y + p2 * (r2 + 2 * x * x)) + F.col("_cx")
    v = F.col("_fy") * (y * d + p1 * (r2 + 2 * y * y) + 2 * p2 * x * y) + F.col("_cy")
    df = stage(df, {"_u": u, "_v": v})
    ok = front & ~F.isnan(F.col("_u")) & ~F.isnan(F.col("_v"))
    df = df.withColumn(u_col, F.when(ok, F.col("_u"))).withColumn(v_col, F.when(ok, F.col("_v")))
    return df.drop("_camx", "_camy", "_camz", "_fx", "_fy", "_cx", "_cy", "_k1", "_k2", "_p1", "_p2", "_k3",
                   "_nx", "_ny", "_r2", "_d", "_u", "_v")


def dist_terms(dist: Column) -> list[Column]:
    """(k1, k2, p1, p2, k3) of a five-term distortion array; null counts as zeros."""
    return [F.coalesce(F.try_element_at(dist, F.lit(i + 1)), F.lit(0.0)) for i in range(5)]
