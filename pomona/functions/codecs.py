"""Image codecs used inside Arrow-batched tasks.

Spark's own image source decodes files in the JVM, but it cannot read a bytes
column. These helpers decode the common lossless formats from bytes with
``zlib`` and NumPy so that decoding runs on the executors, one Arrow batch at a
time. Every decoder returns the stored channel count and 8-bit RGB pixels
(grey replicated to three channels, alpha dropped).
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

# Leading signature bytes of the formats recognised by content.
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
JPEG_SIGNATURE = b"\xff\xd8\xff"
GIF_SIGNATURES = (b"GIF87a", b"GIF89a")
BMP_SIGNATURE = b"BM"


class DecodeError(ValueError):
    """The bytes are not a complete image of a supported format."""


def sniff_format(data: bytes) -> str:
    """Format named by the leading signature: png, jpeg, gif, bmp or unknown."""
    if data.startswith(PNG_SIGNATURE):
        return "png"
    if data.startswith(JPEG_SIGNATURE):
        return "jpeg"
    if data[:6] in GIF_SIGNATURES:
        return "gif"
    if data.startswith(BMP_SIGNATURE):
        return "bmp"
    return "unknown"


def decode(data: bytes) -> tuple[int, np.ndarray]:
    """Decode image bytes to ``(stored_channels, rgb)`` with ``rgb`` of shape (h, w, 3), uint8."""
    fmt = sniff_format(data)
    if fmt == "png":
        return _decode_png(data)
    if fmt == "gif":
        return _decode_gif(data)
    if fmt == "bmp":
        return _decode_bmp(data)
    if fmt == "jpeg":
        from pomona.functions.jpeg import decode_jpeg

        return decode_jpeg(data)
    raise DecodeError("not_an_image")


def try_decode(data: bytes | None) -> tuple[int, np.ndarray] | None:
    """Like :func:`decode` but returns None for bytes that do not decode."""
    if not data:
        return None
    try:
        return decode(bytes(data))
    except (DecodeError, zlib.error, struct.error, ValueError, IndexError, KeyError):
        return None


def failure_reason(data: bytes | None) -> str | None:
    """None when the bytes decode, else 'truncated' (known signature) or 'not_an_image'."""
    if try_decode(data) is not None:
        return None
    return "not_an_image" if sniff_format(bytes(data or b"")) == "unknown" else "truncated"


def to_rgb(pixels: np.ndarray) -> np.ndarray:
    """(h, w, c) uint8 with c in 1..4 to (h, w, 3): grey replicated, alpha dropped."""
    c = pixels.shape[2]
    if c == 3:
        return pixels
    if c == 4:
        return np.ascontiguousarray(pixels[:, :, :3])
    grey = pixels[:, :, :1]
    return np.ascontiguousarray(np.repeat(grey, 3, axis=2))


# ---------------------------------------------------------------- PNG

# Channels per PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
_PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Adam7 interlace passes: (x start, y start, x step, y step).
_ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


def _png_chunks(data: bytes):
    pos = len(PNG_SIGNATURE)
    end = len(data)
    while True:
        if pos + 8 > end:
            raise DecodeError("truncated")
        length, ctype = struct.unpack(">I4s", data[pos : pos + 8])
        if pos + 12 + length > end:
            raise DecodeError("truncated")
        yield ctype, data[pos + 8 : pos + 8 + length]
        pos += 12 + length
        if ctype == b"IEND":
            return


def _unfilter(raw: memoryview, height: int, stride: int, bpp: int) -> np.ndarray:
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.uint8)
    pos = 0
    for y in range(height):
        ftype = raw[pos]
        line = np.frombuffer(raw[pos + 1 : pos + 1 + stride], dtype=np.uint8)
        if line.size != stride:
            raise DecodeError("truncated")
        pos += 1 + stride
        if ftype == 0:
            cur = line.copy()
        elif ftype == 1:
            lanes = line.reshape(-1, bpp) if stride % bpp == 0 else None
            if lanes is not None:
                cur = np.cumsum(lanes, axis=0, dtype=np.uint8).reshape(-1)
            else:
                cur = _sequential(line, prev, bpp, 1)
        elif ftype == 2:
            cur = line + prev
        elif ftype in (3, 4):
            cur = _sequential(line, prev, bpp, ftype)
        else:
            raise DecodeError("bad filter")
        out[y] = cur
        prev = cur
    return out


def _sequential(line: np.ndarray, prev: np.ndarray, bpp: int, ftype: int) -> np.ndarray:
    cur = bytearray(line.tobytes())
    up = prev.tobytes()
    for x in range(len(cur)):
        a = cur[x - bpp] if x >= bpp else 0
        b = up[x]
        if ftype == 1:
            pred = a
        elif ftype == 3:
            pred = (a + b) >> 1
        else:
            c = up[x - bpp] if x >= bpp else 0
            p = a + b - c
            pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
            pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
        cur[x] = (cur[x] + pred) & 0xFF
    return np.frombuffer(bytes(cur), dtype=np.uint8)


def _png_samples(rows: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Unpack unfiltered scanlines to (h, w, channels) samples scaled to 8 bits."""
    h = rows.shape[0]
    if depth == 8:
        return rows[:, : width * channels].reshape(h, width, channels)
    if depth == 16:
        return rows[:, : width * channels * 2].reshape(h, width, channels, 2)[..., 0]
    bits = np.unpackbits(rows, axis=1)[:, : width * channels * depth]
    bits = bits.reshape(h, width * channels, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint16)
    return (bits * weights).sum(axis=2).astype(np.uint16).reshape(h, width, channels)


def _decode_png(data: bytes) -> tuple[int, np.ndarray]:
    header = None
    palette = None
    idat = []
    for ctype, body in _png_chunks(data):
        if ctype == b"IHDR":
            header = struct.unpack(">IIBBBBB", body[:13])
        elif ctype == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"IDAT":
            idat.append(body)
    if header is None or not idat:
        raise DecodeError("truncated")
    width, height, depth, ctype, _, _, interlace = header
    if width == 0 or height == 0 or ctype not in _PNG_CHANNELS:
        raise DecodeError("bad header")
    channels = _PNG_CHANNELS[ctype]
    raw = memoryview(zlib.decompress(b"".join(idat)))
    bpp = max(1, channels * depth // 8)

    def decode_pass(buf, pos, w, h):
        stride = (w * channels * depth + 7) // 8
        need = h * (stride + 1)
        rows = _unfilter(buf[pos : pos + need], h, stride, bpp)
        return _png_samples(rows, w, channels, depth), pos + need

    if interlace == 0:
        samples, _ = decode_pass(raw, 0, width, height)
    else:
        samples = np.zeros((height, width, channels), dtype=np.uint16)
        pos = 0
        for x0, y0, dx, dy in _ADAM7:
            w = (width - x0 + dx - 1) // dx if width > x0 else 0
            h = (height - y0 + dy - 1) // dy if height > y0 else 0
            if w == 0 or h == 0:
                continue
            part, pos = decode_pass(raw, pos, w, h)
            samples[y0::dy, x0::dx] = part
    if ctype == 3:
        if palette is None:
            raise DecodeError("missing palette")
        rgb = palette[np.clip(samples[:, :, 0], 0, len(palette) - 1)]
        return 3, np.ascontiguousarray(rgb.astype(np.uint8))
    if depth < 8:
        samples = samples * (255 // ((1 << depth) - 1))
    pixels = samples.astype(np.uint8)
    # Stored channels follow the colour model: grey (with or without alpha) is 1,
    # RGB is 3 and RGB with alpha is 4.
    if ctype in (0, 4):
        return 1, to_rgb(pixels[:, :, :1])
    return channels, to_rgb(pixels)


# ---------------------------------------------------------------- BMP


def _decode_bmp(data: bytes) -> tuple[int, np.ndarray]:
    if len(data) < 54:
        raise DecodeError("truncated")
    offset = struct.unpack("<I", data[10:14])[0]
    header_size = struct.unpack("<I", data[14:18])[0]
    if header_size < 40:
        raise DecodeError("unsupported")
    width, height, _, bits, compression = struct.unpack("<iiHHI", data[18:34])
    if compression not in (0, 3) or bits not in (8, 24, 32) or width <= 0 or height == 0:
        raise DecodeError("unsupported")
    flip = height > 0
    height = abs(height)
    stride = ((width * bits + 31) // 32) * 4
    if offset + stride * height > len(data):
        raise DecodeError("truncated")
    rows = np.frombuffer(data, dtype=np.uint8, count=stride * height, offset=offset).reshape(height, stride)
    if bits == 8:
        colours = struct.unpack("<I", data[46:50])[0] or 256
        table = np.frombuffer(data, dtype=np.uint8, count=colours * 4, offset=14 + header_size).reshape(-1, 4)
        rgb = table[rows[:, :width]][:, :, 2::-1]
        channels = 3
    else:
        nb = bits // 8
        px = rows[:, : width * nb].reshape(height, width, nb)
        rgb = px[:, :, 2::-1]
        channels = 4 if bits == 32 and compression == 3 else 3
    if flip:
        rgb = rgb[::-1]
    return channels, np.ascontiguousarray(rgb)


# ---------------------------------------------------------------- GIF


def _lzw_decode(data: bytes, min_size: int, npixels: int) -> np.ndarray:
    clear = 1 << min_size
    stop = clear + 1
    size = min_size + 1
    table = [bytes([i]) for i in range(clear)] + [b"", b""]
    out = bytearray()
    prev = None
    bitpos = 0
    total = len(data) * 8
    while bitpos + size <= total and len(out) < npixels:
        byte = bitpos >> 3
        chunk = int.from_bytes(data[byte : byte + 4], "little")
        code = (chunk >> (bitpos & 7)) & ((1 << size) - 1)
        bitpos += size
        if code == clear:
            size = min_size + 1
            table = table[: clear + 2]
            prev = None
            continue
        if code == stop:
            break
        if code < len(table):
            entry = table[code]
            if prev is not None:
                table.append(prev + entry[:1])
        elif prev is not None and code == len(table):
            entry = prev + prev[:1]
            table.append(entry)
        else:
            raise DecodeError("bad lzw code")
        out += entry
        prev = entry
        if len(table) == (1 << size) and size < 12:
            size += 1
    if len(out) < npixels:
        raise DecodeError("truncated")
    return np.frombuffer(bytes(out[:npixels]), dtype=np.uint8)


def _decode_gif(data: bytes) -> tuple[int, np.ndarray]:
    if len(data) < 13:
        raise DecodeError("truncated")
    width, height, flags = struct.unpack("<HHB", data[6:11])
    pos = 13
    palette = None
    if flags & 0x80:
        n = 3 * (2 << (flags & 7))
        palette = np.frombuffer(data[pos : pos + n], dtype=np.uint8).reshape(-1, 3)
        pos += n
    while pos < len(data):
        marker = data[pos]
        if marker == 0x21:
            pos += 2
            while pos < len(data) and data[pos]:
                pos += data[pos] + 1
            pos += 1
        elif marker == 0x2C:
            left, top, w, h, iflags = struct.unpack("<HHHHB", data[pos + 1 : pos + 10])
            pos += 10
            if iflags & 0x80:
                n = 3 * (2 << (iflags & 7))
                palette = np.frombuffer(data[pos : pos + n], dtype=np.uint8).reshape(-1, 3)
                pos += n
            if palette is None:
                raise DecodeError("missing palette")
            min_size = data[pos]
            pos += 1
            blocks = bytearray()
            while True:
                if pos >= len(data):
                    raise DecodeError("truncated")
                n = data[pos]
                pos += 1
                if n == 0:
                    break
                if pos + n > len(data):
                    raise DecodeError("truncated")
                blocks += data[pos : pos + n]
                pos += n
            indices = _lzw_decode(bytes(blocks), min_size, w * h).reshape(h, w)
            if iflags & 0x40:
                order = list(range(0, h, 8)) + list(range(4, h, 8)) + list(range(2, h, 4)) + list(range(1, h, 2))
                fixed = np.empty_like(indices)
                fixed[order] = indices
                indices = fixed
            canvas = np.zeros((height, width, 3), dtype=np.uint8)
            frame = palette[np.clip(indices, 0, len(palette) - 1)]
            canvas[top : top + h, left : left + w] = frame[: max(0, height - top), : max(0, width - left)]
            # Only a file that ends with the trailer counts as complete.
            if data.rstrip(b"\x00")[-1:] != b"\x3b":
                raise DecodeError("truncated")
            return 3, canvas
        elif marker == 0x3B:
            break
        else:
            raise DecodeError("bad block")
    raise DecodeError("truncated")
