"""JPEG decoding with NumPy, used inside Arrow-batched tasks.

Covers Huffman-coded JPEG, sequential and progressive (SOF0/SOF1/SOF2,
8-bit samples: spectral selection, successive approximation, end-of-band
runs), with one or three components, any sampling factors, restart
intervals and interleaved or per-component scans. Chroma planes subsampled
by two are upsampled with the triangle filter common JPEG libraries apply by
default; colours follow the JFIF YCbCr to RGB transform. When Pillow is
installed on the workers it is used instead.
"""

from __future__ import annotations

import io
import math
import struct

import numpy as np

from pomona.functions.codecs import DecodeError

try:  # An optional codec; absent in minimal installs.
    from PIL import Image as _Image
except ImportError:
    _Image = None

# Natural (row-major) position of the k-th coefficient in zig-zag order.
ZIGZAG = np.array(
    [
        0, 1, 8, 16, 9, 2, 3, 10, 17, 24, 32, 25, 18, 11, 4, 5,
        12, 19, 26, 33, 40, 48, 41, 34, 27, 20, 13, 6, 7, 14, 21, 28,
        35, 42, 49, 56, 57, 50, 43, 36, 29, 22, 15, 23, 30, 37, 44, 51,
        58, 59, 52, 45, 38, 31, 39, 46, 53, 60, 61, 54, 47, 55, 62, 63,
    ]
)

# Start-of-frame markers of the Huffman processes decoded here: baseline, extended, progressive.
HUFFMAN_FRAMES = (0xC0, 0xC1, 0xC2)
# Other start-of-frame markers: lossless and arithmetic-coded processes.
OTHER_FRAMES = (0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF)


def _dct_basis() -> np.ndarray:
    c = np.zeros((8, 8))
    for u in range(8):
        scale = math.sqrt(0.5) if u == 0 else 1.0
        for x in range(8):
            c[u, x] = scale * math.cos((2 * x + 1) * u * math.pi / 16) / 2
    return c


_BASIS = _dct_basis()


class _Huffman:
    """Canonical Huffman table as 16-bit lookahead arrays (length, symbol)."""

    def __init__(self, counts: bytes, symbols: bytes):
        self.length = [0] * 65536
        self.symbol = [0] * 65536
        code = 0
        k = 0
        for bits in range(1, 17):
            for _ in range(counts[bits - 1]):
                lo = code << (16 - bits)
                hi = (code + 1) << (16 - bits)
                self.length[lo:hi] = [bits] * (hi - lo)
                self.symbol[lo:hi] = [symbols[k]] * (hi - lo)
                code += 1
                k += 1
            code <<= 1


def _windows(segment: bytes) -> list[int]:
    """16-bit big-endian window starting at every bit position (1-padded at the end)."""
    raw = np.frombuffer(segment, dtype=np.uint8)
    bits = np.unpackbits(raw).astype(np.int64)
    bits = np.concatenate([bits, np.ones(32, dtype=np.int64)])
    n = len(bits) - 16
    w = np.zeros(n, dtype=np.int64)
    for k in range(16):
        w = (w << 1) | bits[k : k + n]
    return w.tolist()


def _extend(v: int, t: int) -> int:
    return v - (1 << t) + 1 if v < (1 << (t - 1)) else v


def _unstuff(scan: bytes) -> list[bytes]:
    """Entropy-coded data split at restart markers, with stuffed zero bytes removed."""
    segments = []
    out = bytearray()
    i = 0
    n = len(scan)
    while i < n:
        b = scan[i]
        if b == 0xFF and i + 1 < n:
            nxt = scan[i + 1]
            if nxt == 0x00:
                out.append(0xFF)
                i += 2
                continue
            if 0xD0 <= nxt <= 0xD7:
                segments.append(bytes(out))
                out = bytearray()
                i += 2
                continue
        out.append(b)
        i += 1
    segments.append(bytes(out))
    return segments


def _scan_end(data: bytes, pos: int) -> int:
    """Offset of the first marker after entropy-coded data starting at ``pos``."""
    n = len(data)
    while True:
        i = data.find(b"\xff", pos)
        if i < 0 or i + 1 >= n:
            raise DecodeError("truncated")
        nxt = data[i + 1]
        if nxt == 0x00 or 0xD0 <= nxt <= 0xD7:
            pos = i + 2
            continue
        return i


def _scan_units(comps, frame, scan_comps):
    """Blocks of a scan in coding order, grouped by minimum coded unit."""
    hmax = max(c["h"] for c in comps.values())
    vmax = max(c["v"] for c in comps.values())
    width, height = frame
    if len(scan_comps) == 1:
        comp = comps[scan_comps[0][0]]
        bw = math.ceil(math.ceil(width * comp["h"] / hmax) / 8)
        bh = math.ceil(math.ceil(height * comp["v"] / vmax) / 8)
        return [[(scan_comps[0], r, c)] for r in range(bh) for c in range(bw)]
    mx = math.ceil(width / (8 * hmax))
    my = math.ceil(height / (8 * vmax))
    units = []
    for r in range(my):
        for c in range(mx):
            blocks = []
            for sc in scan_comps:
                comp = comps[sc[0]]
                for v in range(comp["v"]):
                    for h in range(comp["h"]):
                        blocks.append((sc, r * comp["v"] + v, c * comp["h"] + h))
            units.append(blocks)
    return units


class _Reader:
    """Bit reader over one restart segment, with the decoding state of a scan."""

    def __init__(self, segment: bytes):
        self.w = _windows(segment)
        self.limit = len(self.w)
        self.pos = 0
        self.eobrun = 0

    def symbol(self, table: _Huffman) -> int:
        if self.pos >= self.limit:
            raise DecodeError("truncated")
        v = self.w[self.pos]
        self.pos += table.length[v]
        return table.symbol[v]

    def bits(self, n: int) -> int:
        if n == 0:
            return 0
        if self.pos >= self.limit:
            raise DecodeError("truncated")
        v = self.w[self.pos] >> (16 - n)
        self.pos += n
        return v


def _dc_first(rd, block, dct, pred, cid, al):
    t = rd.symbol(dct)
    diff = _extend(rd.bits(t), t) if t else 0
    pred[cid] += diff
    block[0] = pred[cid] << al


def _ac_first(rd, block, act, ss, se, al):
    if rd.eobrun > 0:
        rd.eobrun -= 1
        return
    k = ss
    while k <= se:
        rs = rd.symbol(act)
        run, size = rs >> 4, rs & 15
        if size == 0:
            if run < 15:
                rd.eobrun = (1 << run) - 1 + rd.bits(run)
                return
            k += 16
            continue
        k += run
        if k > 63:
            raise DecodeError("bad coefficient run")
        block[k] = _extend(rd.bits(size), size) << al
        k += 1


def _refine(block, k, p1, m1):
    if block[k] & p1 == 0:
        block[k] += p1 if block[k] >= 0 else m1


def _ac_refine(rd, block, act, ss, se, al):
    p1, m1 = 1 << al, -1 << al
    k = ss
    if rd.eobrun <= 0:
        while k <= se:
            rs = rd.symbol(act)
            run, size = rs >> 4, rs & 15
            value = 0
            if size:
                value = p1 if rd.bits(1) else m1
            elif run != 15:
                rd.eobrun = (1 << run) + rd.bits(run)
                break
            while k <= se:
                if block[k] != 0:
                    if rd.bits(1):
                        _refine(block, k, p1, m1)
                else:
                    run -= 1
                    if run < 0:
                        break
                k += 1
            if value and k <= se:
                block[k] = value
            k += 1
    if rd.eobrun > 0:
        while k <= se:
            if block[k] != 0 and rd.bits(1):
                _refine(block, k, p1, m1)
            k += 1
        rd.eobrun -= 1


def _decode_scan(scan_bytes, comps, frame, scan_comps, dc, ac, restart, spectral=(0, 63, 0, 0)):
    ss, se, ah, al = spectral
    units = _scan_units(comps, frame, scan_comps)
    segments = _unstuff(scan_bytes)
    per_segment = restart if restart else len(units)
    baseline = ss == 0 and se == 63 and ah == 0 and al == 0
    for seg_index, start in enumerate(range(0, len(units), per_segment)):
        if seg_index >= len(segments):
            raise DecodeError("truncated")
        rd = _Reader(segments[seg_index])
        pred = {sc[0]: 0 for sc in scan_comps}
        for unit in units[start : start + per_segment]:
            for (cid, td, ta), r, c in unit:
                block = comps[cid]["coef"].setdefault((r, c), [0] * 64)
                if baseline:
                    _dc_first(rd, block, dc[td], pred, cid, 0)
                    _ac_first(rd, block, ac[ta], 1, 63, 0)
                elif ss == 0:
                    if ah == 0:
                        _dc_first(rd, block, dc[td], pred, cid, al)
                    elif rd.bits(1):
                        block[0] |= 1 << al
                elif ah == 0:
                    _ac_first(rd, block, ac[ta], ss, se, al)
                else:
                    _ac_refine(rd, block, ac[ta], ss, se, al)


def _upsample2(plane: np.ndarray, axis: int) -> np.ndarray:
    """Double one axis with the triangle filter (edge samples replicated)."""
    p = np.moveaxis(plane, axis, -1).astype(np.int32)
    left = np.concatenate([p[..., :1], p[..., :-1]], axis=-1)
    right = np.concatenate([p[..., 1:], p[..., -1:]], axis=-1)
    even = (3 * p + left + 1) >> 2
    odd = (3 * p + right + 2) >> 2
    out = np.stack([even, odd], axis=-1).reshape(p.shape[:-1] + (2 * p.shape[-1],))
    return np.moveaxis(out, -1, axis)


def _upsample_h2v2(plane: np.ndarray) -> np.ndarray:
    p = plane.astype(np.int32)
    above = np.concatenate([p[:1], p[:-1]], axis=0)
    below = np.concatenate([p[1:], p[-1:]], axis=0)
    rows = []
    for nbr in (above, below):
        cs = 3 * p + nbr
        left = np.concatenate([cs[:, :1], cs[:, :-1]], axis=1)
        right = np.concatenate([cs[:, 1:], cs[:, -1:]], axis=1)
        even = (3 * cs + left + 8) >> 4
        odd = (3 * cs + right + 7) >> 4
        rows.append(np.stack([even, odd], axis=-1).reshape(cs.shape[0], -1))
    return np.stack(rows, axis=1).reshape(2 * p.shape[0], -1)


def _plane(comp: dict, qt: np.ndarray, width: int, height: int, hmax: int, vmax: int) -> np.ndarray:
    cw = math.ceil(width * comp["h"] / hmax)
    ch = math.ceil(height * comp["v"] / vmax)
    bw = math.ceil(cw / 8) if hmax == comp["h"] else math.ceil(width / (8 * hmax)) * comp["h"]
    bh = math.ceil(ch / 8) if vmax == comp["v"] else math.ceil(height / (8 * vmax)) * comp["v"]
    bw = max(bw, math.ceil(cw / 8))
    bh = max(bh, math.ceil(ch / 8))
    coef = np.zeros((bh, bw, 64), dtype=np.float64)
    for (r, c), block in comp["coef"].items():
        if r < bh and c < bw:
            coef[r, c, ZIGZAG] = block
    coef *= qt[None, None, :]
    spatial = np.einsum("ux,rcuv,vy->rcxy", _BASIS, coef.reshape(bh, bw, 8, 8), _BASIS, optimize=True)
    pixels = np.clip(np.floor(spatial + 128.5), 0, 255)
    image = pixels.transpose(0, 2, 1, 3).reshape(bh * 8, bw * 8)[:ch, :cw]
    fx, fy = hmax // comp["h"], vmax // comp["v"]
    if fx == 2 and fy == 2:
        image = _upsample_h2v2(image)
    else:
        if fx == 2:
            image = _upsample2(image, 1)
        elif fx > 1:
            image = np.repeat(image, fx, axis=1)
        if fy == 2:
            image = _upsample2(image, 0)
        elif fy > 1:
            image = np.repeat(image, fy, axis=0)
    return image[:height, :width].astype(np.float64)


def _to_rgb(y: np.ndarray, cb: np.ndarray, cr: np.ndarray) -> np.ndarray:
    cb = cb - 128.0
    cr = cr - 128.0
    r = y + np.floor(1.402 * cr + 0.5)
    g = y + np.floor(-0.34414 * cb - 0.71414 * cr + 0.5)
    b = y + np.floor(1.772 * cb + 0.5)
    return np.clip(np.stack([r, g, b], axis=2), 0, 255).astype(np.uint8)


def decode_baseline(data: bytes) -> tuple[int, np.ndarray]:
    """Decode a Huffman-coded JPEG (sequential or progressive) to (stored_channels, rgb)."""
    if not data.startswith(b"\xff\xd8"):
        raise DecodeError("not_an_image")
    pos = 2
    quant = {}
    dc, ac = {}, {}
    comps = {}
    frame = None
    restart = 0
    scanned = False
    n = len(data)
    while True:
        while pos < n and data[pos] == 0xFF and pos + 1 < n and data[pos + 1] == 0xFF:
            pos += 1
        if pos + 2 > n:
            raise DecodeError("truncated")
        if data[pos] != 0xFF:
            raise DecodeError("bad marker")
        marker = data[pos + 1]
        pos += 2
        if marker == 0xD9:
            break
        if marker in (0x01, 0xD8) or 0xD0 <= marker <= 0xD7:
            continue
        if pos + 2 > n:
            raise DecodeError("truncated")
        length = struct.unpack(">H", data[pos : pos + 2])[0]
        if pos + length > n:
            raise DecodeError("truncated")
        seg = data[pos + 2 : pos + length]
        pos += length
        if marker == 0xDB:
            i = 0
            while i < len(seg):
                pq, tq = seg[i] >> 4, seg[i] & 15
                size = 128 if pq else 64
                vals = np.frombuffer(seg[i + 1 : i + 1 + size], dtype=">u2" if pq else np.uint8)
                table = np.zeros(64)
                table[ZIGZAG] = vals.astype(np.float64)
                quant[tq] = table
                i += 1 + size
        elif marker in HUFFMAN_FRAMES:
            precision, height, width, ncomp = struct.unpack(">BHHB", seg[:6])
            if precision != 8 or ncomp not in (1, 3) or width == 0 or height == 0:
                raise DecodeError("unsupported jpeg")
            for k in range(ncomp):
                cid, hv, tq = seg[6 + 3 * k : 9 + 3 * k]
                comps[cid] = {"h": hv >> 4, "v": hv & 15, "tq": tq, "coef": {}, "order": k}
            frame = (width, height)
        elif marker in OTHER_FRAMES:
            raise DecodeError("unsupported jpeg coding")
        elif marker == 0xC4:
            i = 0
            while i < len(seg):
                tc, th = seg[i] >> 4, seg[i] & 15
                counts = seg[i + 1 : i + 17]
                total = sum(counts)
                table = _Huffman(counts, seg[i + 17 : i + 17 + total])
                (ac if tc else dc)[th] = table
                i += 17 + total
        elif marker == 0xDD:
            restart = struct.unpack(">H", seg[:2])[0]
        elif marker == 0xDA:
            if frame is None:
                raise DecodeError("scan before frame")
            ns = seg[0]
            scan_comps = [(seg[1 + 2 * k], seg[2 + 2 * k] >> 4, seg[2 + 2 * k] & 15) for k in range(ns)]
            ss, se, approx = seg[1 + 2 * ns], seg[2 + 2 * ns], seg[3 + 2 * ns]
            end = _scan_end(data, pos)
            _decode_scan(data[pos:end], comps, frame, scan_comps, dc, ac, restart, (ss, se, approx >> 4, approx & 15))
            scanned = True
            pos = end
    if not scanned or frame is None:
        raise DecodeError("truncated")
    width, height = frame
    hmax = max(c["h"] for c in comps.values())
    vmax = max(c["v"] for c in comps.values())
    ordered = sorted(comps.values(), key=lambda c: c["order"])
    planes = [_plane(c, quant[c["tq"]], width, height, hmax, vmax) for c in ordered]
    if len(planes) == 1:
        grey = planes[0].astype(np.uint8)
        return 1, np.repeat(grey[:, :, None], 3, axis=2)
    return 3, _to_rgb(*planes)


def decode_jpeg(data: bytes) -> tuple[int, np.ndarray]:
    """Decode JPEG bytes to (stored_channels, rgb)."""
    if _Image is not None:
        try:
            img = _Image.open(io.BytesIO(data))
            img.load()
        except Exception as exc:
            raise DecodeError("truncated") from exc
        channels = 1 if img.mode in ("L", "LA") else (4 if "A" in img.mode else 3)
        return channels, np.asarray(img.convert("RGB"), dtype=np.uint8)
    return decode_baseline(data)
