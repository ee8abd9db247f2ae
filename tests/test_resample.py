"""Bicubic stretching against a direct per-pixel evaluation of its definition."""

from __future__ import annotations

import math

import numpy as np

from pomona.functions.resample import resize_rgb


def _kernel(x: float) -> float:
    a = -0.5
    x = abs(x)
    if x < 1:
        return (a + 2) * x**3 - (a + 3) * x**2 + 1
    if x < 2:
        return a * x**3 - 5 * a * x**2 + 8 * a * x - 4 * a
    return 0.0


def _axis(values: np.ndarray, out_size: int) -> np.ndarray:
    """Resample the last axis of a float array by the definition, rounding to 8 bits."""
    n = values.shape[-1]
    scale = n / out_size
    widen = max(scale, 1.0)
    out = np.zeros(values.shape[:-1] + (out_size,))
    for i in range(out_size):
        centre = (i + 0.5) * scale
        lo = max(int(centre - 2 * widen + 0.5), 0)
        hi = min(int(centre + 2 * widen + 0.5), n)
        ws = [_kernel((j - centre + 0.5) / widen) for j in range(lo, hi)]
        total = sum(ws)
        acc = sum(w * values[..., j] for w, j in zip(ws, range(lo, hi)))
        out[..., i] = acc / total
    return np.clip(np.floor(out + 0.5), 0, 255)


def _by_definition(rgb: np.ndarray, h: int, w: int) -> np.ndarray:
    horiz = _axis(rgb.transpose(0, 2, 1).astype(float), w).transpose(0, 2, 1)
    vert = _axis(horiz.transpose(1, 2, 0), h).transpose(2, 0, 1)
    return vert.astype(np.uint8)


def test_matches_definition_when_growing_and_shrinking():
    rng = np.random.default_rng(5)
    for shape, size in [((7, 5, 3), (12, 9)), ((30, 17, 3), (8, 11)), ((10, 10, 3), (10, 10))]:
        rgb = rng.integers(0, 256, shape, dtype=np.uint8)
        diff = np.abs(resize_rgb(rgb, *size).astype(int) - _by_definition(rgb, *size).astype(int))
        # Sums taken in another order may round a value sitting on .5 the other way.
        assert diff.max() <= 1
        assert (diff == 0).mean() > 0.99


def test_laws():
    rng = np.random.default_rng(6)
    same = rng.integers(0, 256, (224, 224, 3), dtype=np.uint8)
    assert np.array_equal(resize_rgb(same, 224, 224), same)
    flat = np.full((31, 77, 3), 201, dtype=np.uint8)
    assert np.all(resize_rgb(flat, 224, 224) == 201)
    wide = np.zeros((10, 40, 3), dtype=np.uint8)
    wide[:, 20:] = 255
    out = resize_rgb(wide, 224, 224)
    assert out.shape == (224, 224, 3)
    assert out[:, 0].max() == 0 and out[:, -1].min() == 255
    assert math.isclose(float((out[:, :, 0] > 127).mean()), 0.5, abs_tol=0.01)
