"""Separable bicubic resampling with convolution weights as matrices.

Each axis is resampled with a bicubic kernel (a = -0.5) sampled at pixel
centres; when shrinking, the kernel is widened by the scale factor so every
input pixel contributes (an antialiasing filter). Weights of each output pixel
are normalised to sum to 1. The horizontal pass runs first and both passes are
rounded to 8 bits, so a same-size resize is the identity and a constant image
stays constant.
"""

from __future__ import annotations

import functools

import numpy as np

# Bicubic convolution kernel parameter and support radius.
CUBIC_A = -0.5
CUBIC_SUPPORT = 2.0


def _cubic(x: np.ndarray) -> np.ndarray:
    x = np.abs(x)
    a = CUBIC_A
    near = ((a + 2.0) * x - (a + 3.0)) * x * x + 1.0
    far = (((x - 5.0) * x + 8.0) * x - 4.0) * a
    return np.where(x < 1.0, near, np.where(x < 2.0, far, 0.0))


@functools.lru_cache(maxsize=256)
def resample_matrix(in_size: int, out_size: int) -> np.ndarray:
    """(out_size, in_size) matrix mapping one axis of an image to its resampled axis."""
    scale = in_size / out_size
    filter_scale = max(scale, 1.0)
    support = CUBIC_SUPPORT * filter_scale
    m = np.zeros((out_size, in_size), dtype=np.float64)
    for i in range(out_size):
        centre = (i + 0.5) * scale
        lo = max(int(centre - support + 0.5), 0)
        hi = min(int(centre + support + 0.5), in_size)
        taps = np.arange(lo, hi)
        w = _cubic((taps - centre + 0.5) / filter_scale)
        total = w.sum()
        if total != 0.0:
            w = w / total
        m[i, lo:hi] = w
    m.setflags(write=False)
    return m


def _round8(x: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(x + 0.5), 0, 255).astype(np.uint8)


def resize_rgb(rgb: np.ndarray, height: int, width: int) -> np.ndarray:
    """Stretch an (h, w, 3) uint8 image to (height, width, 3) without crop or padding."""
    h, w, _ = rgb.shape
    out = rgb
    if w != width:
        mx = resample_matrix(w, width)
        out = _round8(np.einsum("hwc,xw->hxc", out.astype(np.float64), mx, optimize=True))
    if h != height:
        my = resample_matrix(h, height)
        out = _round8(np.einsum("hwc,yh->ywc", out.astype(np.float64), my, optimize=True))
    return np.ascontiguousarray(out)


def cell_means(rgb: np.ndarray, grid: int) -> np.ndarray:
    """Mean of each channel over a grid x grid partition of a square image.

    Result index is ``(row * grid + column) * 3 + channel``.
    """
    h, w, c = rgb.shape
    if h % grid or w % grid:
        raise ValueError(f"image side {h}x{w} is not a multiple of {grid}")
    cells = rgb.reshape(grid, h // grid, grid, w // grid, c).astype(np.float64).mean(axis=(1, 3))
    return cells.reshape(-1)

