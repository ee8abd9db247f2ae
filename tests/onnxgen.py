"""A hand-encoded ONNX model for tests: per-image channel means over height and width.

The model is made up for the tests; it is written with the protobuf wire
format directly so no ONNX package is needed.
"""

from __future__ import annotations


def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _field(num: int, wire: int) -> bytes:
    return _varint((num << 3) | wire)


def _bytes(num: int, payload: bytes) -> bytes:
    return _field(num, 2) + _varint(len(payload)) + payload


def _int(num: int, value: int) -> bytes:
    return _field(num, 0) + _varint(value)


def _tensor_type(dims: list) -> bytes:
    shape = b"".join(
        _bytes(1, _bytes(2, d.encode()) if isinstance(d, str) else _int(1, d)) for d in dims
    )
    return _bytes(1, _int(1, 1) + _bytes(2, shape))


def _value_info(name: str, dims: list) -> bytes:
    return _bytes(1, name.encode()) + _bytes(2, _tensor_type(dims))


def channel_mean_model(size: int, output: str = "pooled") -> bytes:
    """ONNX model: input ``x`` (N, size, size, 3) float, output (N, 3) = mean over axes 1 and 2."""
    axes = _bytes(1, b"axes") + b"".join(_int(8, a) for a in (1, 2)) + _int(20, 7)
    keep = _bytes(1, b"keepdims") + _int(3, 0) + _int(20, 2)
    node = _bytes(1, b"x") + _bytes(2, output.encode()) + _bytes(4, b"ReduceMean") + _bytes(5, axes) + _bytes(5, keep)
    graph = (
        _bytes(1, node)
        + _bytes(2, b"pool")
        + _bytes(11, _value_info("x", ["N", size, size, 3]))
        + _bytes(12, _value_info(output, ["N", 3]))
    )
    return _int(1, 7) + _bytes(8, _bytes(1, b"") + _int(2, 13)) + _bytes(7, graph)
