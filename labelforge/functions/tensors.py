"""NumPy kernels for image tensors, applied inside Arrow batches.

Tensors are CHW float arrays.  These are the only per-pixel Python steps; everything around
them (selection, labelling, parameters, joins) is Spark.
"""

from __future__ import annotations

import numpy as np

#: Per-channel normalisation constants (red, green, blue) of the ImageNet-trained backbones.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)


def resample_matrix(n: int, size: int) -> np.ndarray:
    """``size × n`` weights of antialiased linear resampling along one axis.

    Output ``i`` is centred at ``(i + 0.5)·n/size``; input pixel ``j`` (centre ``j + 0.5``) gets
    a triangle weight of half-width ``max(n/size, 1)``; each row sums to 1.
    """
    scale = n / size
    support = max(scale, 1.0)
    centres = (np.arange(size) + 0.5) * scale
    pixels = np.arange(n) + 0.5
    w = np.maximum(0.0, 1.0 - np.abs(pixels[None, :] - centres[:, None]) / support)
    sums = w.sum(axis=1, keepdims=True)
    sums[sums == 0] = 1.0
    return w / sums


def resize(chw: np.ndarray, size: int) -> np.ndarray:
    """Resize every channel to ``size × size``, ignoring the aspect ratio."""
    _, h, w = chw.shape
    rh, rw = resample_matrix(h, size), resample_matrix(w, size)
    return np.matmul(np.matmul(rh, chw), rw.T)


def normalize(chw01: np.ndarray) -> np.ndarray:
    """``(x − mean)/std`` per channel for values already in [0, 1]."""
    mean = np.asarray(CHANNEL_MEANS)[:, None, None]
    std = np.asarray(CHANNEL_STDS)[:, None, None]
    return (chw01 - mean) / std


def affine_nearest(chw: np.ndarray, angle_deg: float, tx: float, ty: float, scale: float) -> np.ndarray:
    """Rotate by ``angle_deg`` about the centre, scale, then shift by ``(tx, ty)`` pixels.

    Each output pixel samples its nearest source pixel through the inverse map; pixels that
    fall outside are zero.
    """
    _, h, w = chw.shape
    theta = np.deg2rad(angle_deg)
    cos, sin = np.cos(theta), np.sin(theta)
    ys, xs = np.mgrid[0:h, 0:w]
    px = xs + 0.5 - w / 2.0 - tx
    py = ys + 0.5 - h / 2.0 - ty
    sx = (cos * px + sin * py) / scale + w / 2.0
    sy = (-sin * px + cos * py) / scale + h / 2.0
    ix, iy = np.floor(sx).astype(int), np.floor(sy).astype(int)
    inside = (ix >= 0) & (ix < w) & (iy >= 0) & (iy < h)
    out = np.zeros_like(chw)
    out[:, inside] = chw[:, iy[inside], ix[inside]]
    return out


def adjust(chw01: np.ndarray, brightness: float, contrast: float) -> np.ndarray:
    """Scale brightness, then blend with the mean grey level by ``contrast``; clipped to [0, 1]."""
    x = np.clip(chw01 * brightness, 0.0, 1.0)
    grey = 0.299 * x[0] + 0.587 * x[1] + 0.114 * x[2]
    return np.clip((x - grey.mean()) * contrast + grey.mean(), 0.0, 1.0)


def bilinear(map2d: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize with half-pixel centres, source coordinates clamped to the edges."""
    h, w = map2d.shape

    def axis(n_in: int, n_out: int):
        src = np.clip((np.arange(n_out) + 0.5) * n_in / n_out - 0.5, 0, n_in - 1)
        lo = np.floor(src).astype(int)
        hi = np.minimum(lo + 1, n_in - 1)
        return lo, hi, src - lo

    y0, y1, fy = axis(h, out_h)
    x0, x1, fx = axis(w, out_w)
    top = map2d[y0][:, x0] * (1 - fx) + map2d[y0][:, x1] * fx
    bottom = map2d[y1][:, x0] * (1 - fx) + map2d[y1][:, x1] * fx
    return top * (1 - fy)[:, None] + bottom * fy[:, None]


def min_max(values: np.ndarray) -> np.ndarray:
    """Scale to [0, 1]; a constant input becomes zeros."""
    lo, hi = float(values.min()), float(values.max())
    if hi - lo == 0:
        return np.zeros_like(values, dtype=float)
    return (values - lo) / (hi - lo)


# Jet colour map, as piecewise-linear (position, value) control points per channel.
JET_POINTS = {
    "red": ((0.0, 0.0), (0.35, 0.0), (0.66, 1.0), (0.89, 1.0), (1.0, 0.5)),
    "green": ((0.0, 0.0), (0.125, 0.0), (0.375, 1.0), (0.64, 1.0), (0.91, 0.0), (1.0, 0.0)),
    "blue": ((0.0, 0.5), (0.11, 1.0), (0.34, 1.0), (0.65, 0.0), (1.0, 0.0)),
}


def jet_palette(levels: int = 256) -> np.ndarray:
    """A ``levels × 3`` RGB table in [0, 1], interpolated from :data:`JET_POINTS`."""
    x = np.linspace(0.0, 1.0, levels)
    channels = []
    for name in ("red", "green", "blue"):
        pos, val = zip(*JET_POINTS[name])
        channels.append(np.interp(x, pos, val))
    return np.stack(channels, axis=1)


def overlay(rgb_hwc: np.ndarray, heat: np.ndarray, alpha: float = 0.40) -> np.ndarray:
    """Blend a jet-coloured heatmap (values in [0, 1]) over an 8-bit RGB image; returns uint8."""
    palette = jet_palette()
    idx = np.clip((heat * 255).astype(int), 0, 255)
    coloured = palette[idx]
    mixed = np.clip((1 - alpha) * rgb_hwc / 255.0 + alpha * coloured, 0.0, 1.0)
    return (mixed * 255).astype(np.uint8)
