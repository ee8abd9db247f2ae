"""Decoding of test-built images: every PNG colour type and filter, interlacing, BMP, failures."""

from __future__ import annotations

import numpy as np
import pytest

from pomona.functions.codecs import decode, failure_reason, sniff_format, try_decode
from tests.imagegen import bmp_bytes, interlaced_png, png_bytes

RNG = np.random.default_rng(3)


@pytest.mark.parametrize("ftype", [0, 1, 2, 3, 4])
def test_png_rgb_every_filter(ftype):
    rgb = RNG.integers(0, 256, (9, 13, 3), dtype=np.uint8)
    channels, out = decode(png_bytes(rgb, ftype))
    assert channels == 3
    assert np.array_equal(out, rgb)


def test_png_rgba_drops_alpha():
    rgba = RNG.integers(0, 256, (5, 7, 4), dtype=np.uint8)
    channels, out = decode(png_bytes(rgba, 4))
    assert channels == 4
    assert np.array_equal(out, rgba[:, :, :3])


def test_png_grey_is_replicated():
    grey = RNG.integers(0, 256, (6, 4), dtype=np.uint8)
    channels, out = decode(png_bytes(grey, 3))
    assert channels == 1
    assert np.array_equal(out, np.repeat(grey[:, :, None], 3, axis=2))


def test_png_grey_alpha():
    la = RNG.integers(0, 256, (3, 5, 2), dtype=np.uint8)
    channels, out = decode(png_bytes(la, 1))
    assert channels == 1
    assert np.array_equal(out[:, :, 0], la[:, :, 0])


def test_png_one_bit_grey_scales_to_8_bits():
    bits = RNG.integers(0, 2, (4, 11), dtype=np.uint8)
    _, out = decode(png_bytes(bits, 0, depth=1))
    assert np.array_equal(out[:, :, 0], bits * 255)


def test_png_palette():
    palette = RNG.integers(0, 256, (4, 3), dtype=np.uint8)
    idx = RNG.integers(0, 4, (5, 6), dtype=np.uint8)
    channels, out = decode(png_bytes(idx, 2, palette=palette))
    assert channels == 3
    assert np.array_equal(out, palette[idx])


def test_png_interlaced():
    rgb = RNG.integers(0, 256, (11, 10, 3), dtype=np.uint8)
    _, out = decode(interlaced_png(rgb))
    assert np.array_equal(out, rgb)


def test_bmp():
    rgb = RNG.integers(0, 256, (5, 3, 3), dtype=np.uint8)
    channels, out = decode(bmp_bytes(rgb))
    assert channels == 3
    assert np.array_equal(out, rgb)


def test_failures_have_reasons():
    good = png_bytes(RNG.integers(0, 256, (8, 8, 3), dtype=np.uint8))
    assert failure_reason(good) is None
    assert failure_reason(good[: len(good) // 2]) == "truncated"
    assert failure_reason(good[:-12]) == "truncated"
    # Made-up bytes that are not an image.
    assert failure_reason(b"Uploaded by a test, not an image") == "not_an_image"
    assert failure_reason(b"") == "not_an_image"
    assert try_decode(b"\xff\xd8\xff\xe0 cut") is None
    assert sniff_format(b"GIF89a....") == "gif"


def _jvm_jpeg(spark, rgb: np.ndarray, progressive: bool = False) -> tuple[bytes, np.ndarray]:
    """Encode with the JVM's JPEG writer and decode with its reader, for expected pixels."""
    jvm = spark._jvm
    kind = jvm.java.awt.image.BufferedImage
    h, w, _ = rgb.shape
    img = kind(w, h, kind.TYPE_INT_RGB)
    for y in range(h):
        for x in range(w):
            r, g, b = (int(v) for v in rgb[y, x])
            img.setRGB(x, y, (r << 16) | (g << 8) | b)
    out = jvm.java.io.ByteArrayOutputStream()
    writer = jvm.javax.imageio.ImageIO.getImageWritersByFormatName("jpeg").next()
    param = writer.getDefaultWriteParam()
    if progressive:
        param.setProgressiveMode(jvm.javax.imageio.ImageWriteParam.MODE_DEFAULT)
    stream = jvm.javax.imageio.ImageIO.createImageOutputStream(out)
    writer.setOutput(stream)
    writer.write(None, jvm.javax.imageio.IIOImage(img, None, None), param)
    stream.close()
    data = bytes(out.toByteArray())
    back = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(data))
    ref = np.zeros((h, w, 3), dtype=np.int32)
    for y in range(h):
        for x in range(w):
            v = back.getRGB(x, y)
            ref[y, x] = [(v >> 16) & 255, (v >> 8) & 255, v & 255]
    return data, ref


@pytest.mark.parametrize("progressive", [False, True])
def test_jpeg_matches_the_jvm_decoder(spark, progressive):
    from pomona.functions.jpeg import decode_baseline

    rng = np.random.default_rng(9)
    for h, w in [(16, 16), (23, 37), (40, 9)]:
        yy, xx = np.mgrid[0:h, 0:w]
        smooth = np.stack([128 + 100 * np.sin(xx / 5), 128 + 100 * np.cos(yy / 7), (xx * 7 + yy * 3) % 256], 2)
        rgb = np.clip(smooth + rng.normal(0, 20, (h, w, 3)), 0, 255).astype(np.uint8)
        data, ref = _jvm_jpeg(spark, rgb, progressive)
        assert (b"\xff\xc2" in data) == progressive
        channels, out = decode_baseline(data)
        assert channels == 3 and out.shape == (h, w, 3)
        assert np.abs(out.astype(int) - ref).max() <= 2
        assert failure_reason(data) is None
        assert failure_reason(data[: len(data) // 2]) == "truncated"


def test_gif_global_local_and_interlaced():
    from tests.imagegen import gif_bytes

    palette = RNG.integers(0, 256, (16, 3), dtype=np.uint8)
    for local, interlace in [(False, False), (True, False), (False, True)]:
        idx = RNG.integers(0, 16, (19, 23), dtype=np.uint8)
        channels, out = decode(gif_bytes(idx, palette, local=local, interlace=interlace))
        assert channels == 3
        assert np.array_equal(out, palette[idx])
    big = RNG.integers(0, 16, (90, 120), dtype=np.uint8)
    assert np.array_equal(decode(gif_bytes(big, palette))[1], palette[big])
    data = gif_bytes(big, palette)
    assert failure_reason(data[: len(data) // 2]) == "truncated"
