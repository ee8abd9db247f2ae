"""Backbone inference: ship a frozen model to the executors and embed images in batches.

A backbone is a small object with an ``input_size`` and a ``predict`` method
mapping a stack of normalised images (n x size x size x 3, float32 in -1..1)
to named outputs. Its weights are broadcast once; each Python worker builds
the model from the broadcast on first use and keeps it for later tasks.
Preprocessing (decode, RGB, bicubic stretch, normalise) is fused with
inference inside one ``mapInArrow`` task so the large tensors never cross
into the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.codecs import failure_reason, try_decode
from pomona.functions.resample import cell_means, resize_rgb
from pomona.layout import INPUT_SIZE

# Largest number of weight values collected to the driver for broadcasting.
MAX_MODEL_VALUES = 50_000_000
# Images stacked into one predict call.
DEFAULT_MODEL_BATCH = 32


@dataclass
class GridProjectionBackbone:
    """Stand-in backbone: 4 x 4 cell means of the normalised image times a projection.

    ``features = clip(cells @ grid_proj, 0, 6)`` with cells indexed
    ``(row * 4 + column) * 3 + channel``; ``logits = features @ head + head_bias``.
    """

    grid_proj: np.ndarray
    head: np.ndarray | None = None
    head_bias: np.ndarray | None = None
    input_size: int = INPUT_SIZE
    grid: int = 4

    @property
    def width(self) -> int:
        return int(self.grid_proj.shape[1])

    def cells(self, images_u8: np.ndarray) -> np.ndarray:
        """Cell means of normalised pixels, from a uint8 stack (n, s, s, 3)."""
        return np.stack([cell_means(img, self.grid) for img in images_u8]) / 127.5 - 1.0

    def predict(self, images_u8: np.ndarray) -> dict[str, np.ndarray]:
        feats = np.clip(self.cells(images_u8) @ self.grid_proj, 0.0, 6.0)
        out = {"features": feats}
        if self.head is not None:
            logits = feats @ self.head
            if self.head_bias is not None:
                logits = logits + self.head_bias
            out["logits"] = logits
        return out


def load_grid_backbone(weights: DataFrame) -> GridProjectionBackbone:
    """Build the stand-in backbone from a ``layer, shape, values`` table.

    The weight table is model-sized, not data-sized; its value count is checked
    against :data:`MAX_MODEL_VALUES` before it is brought to the driver.
    """
    total = weights.agg(F.sum(F.size("values"))).first()[0] or 0
    if total > MAX_MODEL_VALUES:
        raise ValueError(f"model has {total} values, above the broadcast limit {MAX_MODEL_VALUES}")
    arrays = {}
    for row in weights.select("layer", "shape", "values").collect():
        arrays[row.layer] = np.asarray(row["values"], dtype=np.float64).reshape(row["shape"])
    if "grid_proj" not in arrays:
        raise ValueError("weight table has no grid_proj layer")
    return GridProjectionBackbone(
        grid_proj=arrays["grid_proj"], head=arrays.get("head"), head_bias=arrays.get("head_bias")
    )


class OnnxBackbone:
    """A user-supplied ONNX model (for example MobileNetV2 cut before its classifier).

    ``model_bytes`` is the serialised model, ``output`` the name of the pooled
    feature output. Input is NHWC float32 in -1..1 unless ``nchw`` is set.
    """

    def __init__(self, model_bytes: bytes, output: str, input_size: int = INPUT_SIZE, nchw: bool = False):
        self.model_bytes = model_bytes
        self.output = output
        self.input_size = input_size
        self.nchw = nchw
        self._session = None

    def __getstate__(self):
        state = dict(self.__dict__)
        state["_session"] = None
        return state

    def predict(self, images_u8: np.ndarray) -> dict[str, np.ndarray]:
        if self._session is None:
            import onnxruntime as ort

            opts = ort.SessionOptions()
            opts.intra_op_num_threads = 1
            self._session = ort.InferenceSession(self.model_bytes, opts)
        x = images_u8.astype(np.float32) / np.float32(127.5) - np.float32(1.0)
        if self.nchw:
            x = np.transpose(x, (0, 3, 1, 2))
        name = self._session.get_inputs()[0].name
        (out,) = self._session.run([self.output], {name: x})
        return {"features": out.reshape(out.shape[0], -1).astype(np.float64)}


def broadcast_model(spark: SparkSession, model) -> object:
    """Ship a model to the executors once."""
    return spark.sparkContext.broadcast(model)


def _worker_model(handle):
    """The broadcast model; PySpark unpickles a broadcast once per worker process."""
    return handle.value


def featurize_images(
    files: DataFrame,
    model_handle,
    passthrough: tuple[str, ...] = ("path", "label"),
    output: str = "features",
    keep_failures: bool = False,
    model_batch: int = DEFAULT_MODEL_BATCH,
) -> DataFrame:
    """Embed every decodable ``content`` with the broadcast backbone.

    Output: the passthrough columns, ``features array<float>`` and, when
    ``keep_failures`` is set, rows for undecodable files with null features and
    a ``reason``. One output row per input row, in input order.
    """
    in_schema = {f.name: f.dataType.simpleString() for f in files.schema.fields}
    pass_ddl = [(n, in_schema[n]) for n in passthrough]
    ddl = ", ".join([f"`{n}` {t}" for n, t in pass_ddl] + [f"`{output}` array<float>"])
    if keep_failures:
        ddl += ", reason string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _worker_model(model_handle)
        size = model.input_size
        for batch in batches:
            for start in range(0, batch.num_rows, model_batch):
                part = batch.slice(start, model_batch)
                contents = part.column("content").to_pylist()
                stacked, ok, reasons = [], [], []
                for raw in contents:
                    decoded = try_decode(raw)
                    if decoded is None:
                        ok.append(False)
                        reasons.append(failure_reason(raw))
                    else:
                        stacked.append(resize_rgb(decoded[1], size, size))
                        ok.append(True)
                        reasons.append(None)
                feats = []
                if stacked:
                    pred = model.predict(np.stack(stacked))[output].astype(np.float32)
                    feats = list(pred)
                it = iter(feats)
                values = [next(it) if good else None for good in ok]
                mask = np.array(ok) if not keep_failures else np.ones(len(ok), dtype=bool)
                cols = {n: part.column(n).filter(pa.array(mask)) for n in passthrough}
                kept_values = [v for v, m in zip(values, mask) if m]
                cols[output] = pa.array(
                    [None if v is None else v.tolist() for v in kept_values], type=pa.list_(pa.float32())
                )
                if keep_failures:
                    cols["reason"] = pa.array(reasons, type=pa.string())
                yield pa.RecordBatch.from_pydict(cols)

    needed = list(dict.fromkeys([*passthrough, "content"]))
    return files.select(*needed).mapInArrow(run, ddl)
