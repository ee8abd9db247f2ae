"""Small image encoders for building test inputs (PNG and BMP written from arrays)."""

from __future__ import annotations

import struct
import zlib

import numpy as np


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _filter_rows(raw: np.ndarray, bpp: int, ftype: int) -> bytes:
    out = bytearray()
    prev = np.zeros(raw.shape[1], dtype=np.int32)
    for row in raw.astype(np.int32):
        left = np.concatenate([np.zeros(bpp, dtype=np.int32), row[:-bpp]])
        upleft = np.concatenate([np.zeros(bpp, dtype=np.int32), prev[:-bpp]])
        if ftype == 0:
            f = row
        elif ftype == 1:
            f = row - left
        elif ftype == 2:
            f = row - prev
        elif ftype == 3:
            f = row - (left + prev) // 2
        else:
            p = left + prev - upleft
            pa, pb, pc = np.abs(p - left), np.abs(p - prev), np.abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, upleft))
            f = row - pred
        out.append(ftype)
        out += (f % 256).astype(np.uint8).tobytes()
        prev = row
    return bytes(out)


def png_bytes(pixels: np.ndarray, ftype: int = 0, depth: int = 8, palette: np.ndarray | None = None) -> bytes:
    """Encode (h, w) grey, (h, w, 2|3|4) or palette-index images as PNG."""
    if palette is not None:
        ctype, channels = 3, 1
    else:
        channels = 1 if pixels.ndim == 2 else pixels.shape[2]
        ctype = {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    h, w = pixels.shape[:2]
    data = pixels.reshape(h, w * channels)
    if depth < 8:
        bits = np.unpackbits(data.astype(np.uint8)[:, :, None], axis=2)[:, :, 8 - depth:]
        packed = np.packbits(bits.reshape(h, -1), axis=1)
        raw = _filter_rows(packed, 1, ftype)
    else:
        raw = _filter_rows(data.astype(np.uint8), channels, ftype)
    out = b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, depth, ctype, 0, 0, 0))
    if palette is not None:
        out += _chunk(b"PLTE", palette.astype(np.uint8).tobytes())
    out += _chunk(b"IDAT", zlib.compress(raw)) + _chunk(b"IEND", b"")
    return out


def interlaced_png(rgb: np.ndarray) -> bytes:
    """Adam7-interlaced RGB PNG."""
    passes = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))
    raw = b""
    for x0, y0, dx, dy in passes:
        sub = rgb[y0::dy, x0::dx]
        if sub.size == 0:
            continue
        raw += _filter_rows(sub.reshape(sub.shape[0], -1), 3, 0)
    h, w = rgb.shape[:2]
    return (
        b"\x89PNG\r\n\x1a\n"
        + _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 1))
        + _chunk(b"IDAT", zlib.compress(raw))
        + _chunk(b"IEND", b"")
    )


def bmp_bytes(rgb: np.ndarray) -> bytes:
    """24-bit bottom-up BMP."""
    h, w, _ = rgb.shape
    stride = (w * 3 + 3) // 4 * 4
    rows = b""
    for y in range(h - 1, -1, -1):
        line = rgb[y, :, ::-1].astype(np.uint8).tobytes()
        rows += line + b"\x00" * (stride - len(line))
    header = struct.pack("<2sIHHI", b"BM", 54 + len(rows), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(rows), 2835, 2835, 0, 0)
    return header + info + rows


def _lzw(indices: np.ndarray, min_size: int) -> bytes:
    """GIF LZW encoding with a clear code at the start and whenever the table fills."""
    clear, stop = 1 << min_size, (1 << min_size) + 1
    codes = []
    table = {bytes([i]): i for i in range(clear)}
    size = min_size + 1
    nxt = stop + 1
    sizes = []
    codes.append(clear)
    sizes.append(size)
    w = b""
    for v in indices.tolist():
        wc = w + bytes([v])
        if wc in table:
            w = wc
            continue
        codes.append(table[w])
        sizes.append(size)
        if nxt < 4096:
            table[wc] = nxt
            nxt += 1
            if nxt - 1 == (1 << size) and size < 12:
                size += 1
        else:
            codes.append(clear)
            sizes.append(size)
            table = {bytes([i]): i for i in range(clear)}
            size = min_size + 1
            nxt = stop + 1
        w = bytes([v])
    if w:
        codes.append(table[w])
        sizes.append(size)
    codes.append(stop)
    sizes.append(size)
    acc, nbits, out = 0, 0, bytearray()
    for c, s in zip(codes, sizes):
        acc |= c << nbits
        nbits += s
        while nbits >= 8:
            out.append(acc & 0xFF)
            acc >>= 8
            nbits -= 8
    if nbits:
        out.append(acc & 0xFF)
    return bytes(out)


def gif_bytes(indices: np.ndarray, palette: np.ndarray, local: bool = False, interlace: bool = False) -> bytes:
    """Single-frame GIF of palette indices (h, w) with a 2**n-entry palette."""
    h, w = indices.shape
    bits = int(np.log2(len(palette))) - 1
    table = palette.astype(np.uint8).tobytes()
    head = b"GIF89a" + struct.pack("<HHBBB", w, h, 0 if local else 0x80 | bits, 0, 0)
    if not local:
        head += table
    rows = indices
    if interlace:
        order = list(range(0, h, 8)) + list(range(4, h, 8)) + list(range(2, h, 4)) + list(range(1, h, 2))
        rows = indices[order]
    flags = (0x80 | bits if local else 0) | (0x40 if interlace else 0)
    desc = b"\x2c" + struct.pack("<HHHHB", 0, 0, w, h, flags) + (table if local else b"")
    min_size = max(2, bits + 1)
    data = _lzw(rows.reshape(-1).astype(np.uint8), min_size)
    blocks = b"".join(bytes([len(data[i : i + 255])]) + data[i : i + 255] for i in range(0, len(data), 255))
    return head + desc + bytes([min_size]) + blocks + b"\x00" + b"\x3b"
