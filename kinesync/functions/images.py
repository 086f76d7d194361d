"""Pixel work: conversion to BGR, bilinear resize, channel swap and BMP files.

Each frame is a NumPy view of its bytes; the UDFs below receive Arrow
batches of frames, so the per-frame Python cost is one call, never one per
pixel. Frames are small previews in the log; full-size frames go through the
same code with bounded batch sizes.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes per pixel of each encoding that converts to 8-bit BGR.
CHANNELS = {"bgr8": 3, "rgb8": 3, "bgra8": 4, "rgba8": 4, "mono8": 1}
BMP_HEADER_BYTES = 54


def to_bgr(data: bytes, height: int, width: int, encoding: str, step: int) -> bytes | None:
    """Row-major BGR bytes of an image message, or None when it cannot be converted."""
    ch = CHANNELS.get(encoding)
    if ch is None or data is None or height is None or width is None or step is None:
        return None
    if step != width * ch or len(data) != height * step or height < 0 or width < 0:
        return None
    px = np.frombuffer(data, dtype=np.uint8).reshape(height, width, ch)
    if encoding == "bgr8":
        out = px
    elif encoding == "rgb8":
        out = px[:, :, ::-1]
    elif encoding == "bgra8":
        out = px[:, :, :3]
    elif encoding == "rgba8":
        out = px[:, :, 2::-1]
    else:
        out = np.repeat(px, 3, axis=2)
    return np.ascontiguousarray(out).tobytes()


def _axis(n_src: int, n_dst: int):
    i = np.arange(n_dst, dtype=np.float64)
    s = (i + 0.5) * (n_src / n_dst) - 0.5
    s = np.clip(s, 0, n_src - 1)
    i0 = np.floor(s).astype(np.int64)
    i1 = np.minimum(i0 + 1, n_src - 1)
    return i0, i1, s - i0


def resize_bilinear(bgr: bytes, height: int, width: int, new_width: int, new_height: int) -> bytes:
    """Bilinear resize with half-pixel centres, clamped at the edges, rounded half up.

    Sizes are (width, height); the aspect ratio is not kept.
    """
    img = np.frombuffer(bgr, dtype=np.uint8).reshape(height, width, 3).astype(np.float64)
    x0, x1, a = _axis(width, new_width)
    y0, y1, b = _axis(height, new_height)
    a = a[None, :, None]
    b = b[:, None, None]
    top = (1 - a) * img[y0][:, x0] + a * img[y0][:, x1]
    bottom = (1 - a) * img[y1][:, x0] + a * img[y1][:, x1]
    val = (1 - b) * top + b * bottom
    return np.floor(val + 0.5).clip(0, 255).astype(np.uint8).tobytes()


def swap_rb(bgr: bytes) -> bytes:
    """Swap the first and third byte of every 3-byte pixel (BGR <-> RGB)."""
    px = np.frombuffer(bgr, dtype=np.uint8).reshape(-1, 3)
    return np.ascontiguousarray(px[:, ::-1]).tobytes()


def bmp_encode(bgr: bytes, height: int, width: int) -> bytes:
    """A 24-bit uncompressed bottom-up BMP of row-major BGR pixels."""
    stride = (width * 3 + 3) // 4 * 4
    px = np.frombuffer(bgr, dtype=np.uint8).reshape(height, width * 3)
    rows = np.zeros((height, stride), dtype=np.uint8)
    rows[:, : width * 3] = px[::-1]
    body = rows.tobytes()
    size = BMP_HEADER_BYTES + len(body)
    header = struct.pack("<2sIHHI", b"BM", size, 0, 0, BMP_HEADER_BYTES)
    info = struct.pack("<IiiHHIIiiII", 40, width, height, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    return header + info + body


def bmp_decode(content: bytes):
    """(height, width, row-major BGR bytes) of a complete 24-bit uncompressed BMP, else None."""
    if content is None or len(content) < BMP_HEADER_BYTES or content[:2] != b"BM":
        return None
    offset = struct.unpack_from("<I", content, 10)[0]
    info_size, width, height, planes, bits, compression = struct.unpack_from("<IiiHHI", content, 14)
    if info_size < 40 or bits != 24 or compression != 0 or width <= 0 or height == 0 or planes != 1:
        return None
    h = abs(height)
    stride = (width * 3 + 3) // 4 * 4
    if offset < BMP_HEADER_BYTES or offset + stride * h > len(content):
        return None
    rows = np.frombuffer(content, dtype=np.uint8, count=stride * h, offset=offset).reshape(h, stride)
    px = rows[:, : width * 3]
    if height > 0:
        px = px[::-1]
    return h, width, np.ascontiguousarray(px).tobytes()


# -- Arrow-batched UDFs ---------------------------------------------------------

@F.pandas_udf(T.BinaryType())
def to_bgr_udf(data: pd.Series, height: pd.Series, width: pd.Series, encoding: pd.Series,
               step: pd.Series) -> pd.Series:
    return pd.Series([to_bgr(d, int(h), int(w), e, int(s)) if d is not None and not pd.isna(h)
                      and not pd.isna(w) and not pd.isna(s) else None
                      for d, h, w, e, s in zip(data, height, width, encoding, step)], dtype=object)


@F.pandas_udf(T.BinaryType())
def resize_udf(bgr: pd.Series, height: pd.Series, width: pd.Series, new_width: pd.Series,
               new_height: pd.Series) -> pd.Series:
    return pd.Series([resize_bilinear(b, int(h), int(w), int(nw), int(nh)) if b is not None else None
                      for b, h, w, nw, nh in zip(bgr, height, width, new_width, new_height)], dtype=object)


@F.pandas_udf(T.BinaryType())
def small_bgr_udf(data: pd.Series, height: pd.Series, width: pd.Series, encoding: pd.Series, step: pd.Series,
                  new_width: pd.Series, new_height: pd.Series) -> pd.Series:
    """``resize_udf`` of ``to_bgr_udf`` in one call: nested, each would keep a Python process and its batches per task."""
    out = []
    for d, h, w, e, s, nw, nh in zip(data, height, width, encoding, step, new_width, new_height):
        whole = d is not None and not pd.isna(h) and not pd.isna(w) and not pd.isna(s)
        bgr = to_bgr(d, int(h), int(w), e, int(s)) if whole else None
        out.append(None if bgr is None else resize_bilinear(bgr, int(h), int(w), int(nw), int(nh)))
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.BinaryType())
def swap_rb_udf(bgr: pd.Series) -> pd.Series:
    return pd.Series([swap_rb(b) if b is not None else None for b in bgr], dtype=object)


@F.pandas_udf(T.BinaryType())
def bmp_encode_udf(bgr: pd.Series, height: pd.Series, width: pd.Series) -> pd.Series:
    return pd.Series([bmp_encode(b, int(h), int(w)) if b is not None else None
                      for b, h, w in zip(bgr, height, width)], dtype=object)


BMP_INFO = T.StructType([
    T.StructField("valid", T.BooleanType()), T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("pixel_sum", T.LongType()),
    T.StructField("bgr", T.BinaryType()),
])


@F.pandas_udf(BMP_INFO)
def bmp_decode_udf(content: pd.Series) -> pd.DataFrame:
    valid, hs, ws, sums, pix = [], [], [], [], []
    for c in content:
        r = bmp_decode(c)
        if r is None:
            valid.append(False)
            hs.append(None)
            ws.append(None)
            sums.append(None)
            pix.append(None)
        else:
            h, w, px = r
            valid.append(True)
            hs.append(h)
            ws.append(w)
            sums.append(int(np.frombuffer(px, dtype=np.uint8).sum(dtype=np.int64)))
            pix.append(px)
    return pd.DataFrame({"valid": valid, "height": pd.array(hs, dtype="Int32"),
                         "width": pd.array(ws, dtype="Int32"), "pixel_sum": pd.array(sums, dtype="Int64"),
                         "bgr": pix})


def weighted_byte_sum(data: bytes) -> int:
    """Position-weighted byte sum, a compact fingerprint of a frame for comparisons."""
    a = np.frombuffer(data, dtype=np.uint8).astype(np.int64)
    return int((a * np.arange(1, len(a) + 1, dtype=np.int64)).sum())


# -- JVM-side header checks -----------------------------------------------------

def _le(content: Column, offset: int, n: int) -> Column:
    """Unsigned little-endian integer of ``n`` bytes at 0-based ``offset`` of a binary column."""
    digits = [F.hex(F.substring(content, offset + i + 1, 1)) for i in reversed(range(n))]
    return F.conv(F.concat(*digits), 16, 10).cast("long")


def _signed32(v: Column) -> Column:
    return F.when(v >= F.lit(1 << 31), v - F.lit(1 << 32)).otherwise(v)


def bmp_header_valid(content: Column) -> Column:
    """Whether binary ``content`` is a complete 24-bit uncompressed BMP, from its 54-byte header and length.

    The same test as :func:`bmp_decode`, as Column expressions: only the
    header is examined, so pixels never leave the JVM.
    """
    length = F.octet_length(content)
    offset = _le(content, 10, 4)
    info_size = _le(content, 14, 4)
    width = _signed32(_le(content, 18, 4))
    height = _signed32(_le(content, 22, 4))
    planes = _le(content, 26, 2)
    bits = _le(content, 28, 2)
    compression = _le(content, 30, 4)
    h = F.abs(height)
    stride = F.floor((width * 3 + 3) / 4) * 4
    ok = ((length >= BMP_HEADER_BYTES) & (F.substring(content, 1, 2) == F.lit(b"BM"))
          & (info_size >= 40) & (bits == 24) & (compression == 0) & (width > 0) & (height != 0) & (planes == 1)
          & (offset >= BMP_HEADER_BYTES)
          & (offset + stride * h <= length))
    return F.coalesce(F.when(length >= BMP_HEADER_BYTES, ok), F.lit(False))
