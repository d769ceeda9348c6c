"""PNG decoding, image kernels and attribution maps against direct NumPy definitions."""

from __future__ import annotations

import datetime
import os
import struct
import tempfile
import zlib

import numpy as np
import pytest

from labelforge.functions import tensors
from labelforge.operators import audit
from labelforge.sources import tables


def _png_with_filters(rgba: np.ndarray, kinds: list[int]) -> bytes:
    """Encode RGBA rows with the given filter types, to exercise every unfilter path."""
    h, w, _ = rgba.shape
    bpp = 4
    raw = rgba.reshape(h, w * bpp).astype(int)
    out = b""
    prev = np.zeros(w * bpp, dtype=int)
    for y in range(h):
        kind = kinds[y % len(kinds)]
        line = raw[y]
        enc = np.zeros_like(line)
        for x in range(w * bpp):
            a = line[x - bpp] if x >= bpp else 0
            b = prev[x]
            c = prev[x - bpp] if x >= bpp else 0
            if kind == 0:
                pred = 0
            elif kind == 1:
                pred = a
            elif kind == 2:
                pred = b
            elif kind == 3:
                pred = (a + b) // 2
            else:
                p = a + b - c
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
            enc[x] = (line[x] - pred) % 256
        out += bytes([kind]) + bytes(enc.astype(np.uint8))
        prev = line

    def chunk(t, body):
        return struct.pack(">I", len(body)) + t + body + struct.pack(">I", zlib.crc32(t + body) & 0xFFFFFFFF)

    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 6, 0, 0, 0)) + chunk(
        b"IDAT", zlib.compress(out)
    ) + chunk(b"IEND", b"")


def test_resample_weights():
    m = tensors.resample_matrix(48, 16)
    assert m.shape == (16, 48)
    assert np.allclose(m.sum(axis=1), 1.0)
    up = tensors.resample_matrix(4, 16)
    assert np.allclose(up.sum(axis=1), 1.0)


def _cam_reference(acts, grads, size):
    c, h, w = acts.shape
    weights = grads.reshape(c, -1).mean(axis=1)
    cam = np.maximum(0.0, (weights[:, None, None] * acts).sum(axis=0))
    up = tensors.bilinear(cam, size, size)
    return tensors.min_max(up).ravel()


def test_formats_not_read_are_named_but_not_corrupt(spark):
    # Made-up bytes: a JPEG header and a broken file.
    now = datetime.datetime(2026, 1, 1)
    rows = [("file:/d/train/A/x.jpg", b"\xff\xd8\xff\xe0", 4, now), ("file:/d/train/A/y.png", b"<html>", 6, now)]
    files = spark.createDataFrame(rows, "path string, content binary, length long, modification_time timestamp")
    assert [r["path"] for r in audit.corrupt_images(files, "file:/d/").collect()] == ["file:/d/train/A/y.png"]
    labelled = audit.labelled_files(files, "file:/d/", check_images=True)
    assert audit.audit_summary(labelled).first()["corrupted_or_unreadable_images"] == 1
    named = {r["file_name"]: (r["is_valid_image"], r["image_error"]) for r in audit.file_inventory(labelled).collect()}
    assert named["x.jpg"] == (True, "unsupported image format: jpeg") and not named["y.png"][0]
