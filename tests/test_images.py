"""Image jobs over a store table built by the test, checked against NumPy computations."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest

from pomona.functions.codecs import decode
from pomona.functions.resample import resize_rgb
from pomona.plans import extraction, inventory
from tests.imagegen import png_bytes

R = "s3a://img-lake-q7/fruit-dataset/fruit-images"
RNG = np.random.default_rng(11)


def _grid_proj() -> np.ndarray:
    i = np.arange(48)[:, None]
    j = np.arange(1280)[None, :]
    return ((((i + 1) * (j + 3) * 37 + i * i) % 101) - 50) / 64.0


def _store_rows():
    t0 = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
    rgb = RNG.integers(0, 256, (30, 20, 3), dtype=np.uint8)
    grey = RNG.integers(0, 256, (16, 16), dtype=np.uint8)
    rgba = RNG.integers(0, 256, (12, 40, 4), dtype=np.uint8)
    old = RNG.integers(0, 256, (8, 8, 3), dtype=np.uint8)
    new = RNG.integers(0, 256, (9, 7, 3), dtype=np.uint8)
    good = png_bytes(rgb)
    rows = [
        (f"{R}/Training/Apple Braeburn/0_100.jpg", t0, good),
        (f"{R}/Training/Apple Braeburn/0_100.jpg", t0, good),
        (f"{R}/Training/Café 50%/3.jpg", t0, png_bytes(grey, 1)),
        (f"{R}/Training/Pear/deep/1.jpg", t0, png_bytes(rgba, 4)),
        (f"{R}/Training/root.jpg", t0, png_bytes(rgb, 2)),
        # Made-up bytes standing in for a corrupt upload.
        (f"{R}/Training/Pear/bad.jpg", t0, b"Uploaded notes, not an image"),
        (f"{R}/Training/Pear/cut.jpg", t0, good[:100]),
        (f"{R}/Training/Pear/v.jpg", t0, png_bytes(old)),
        (f"{R}/Training/Pear/v.jpg", t0 + dt.timedelta(days=3), png_bytes(new, 4)),
        (f"{R}/Training/Apple Braeburn/UP.JPG", t0, good),
        (f"{R}/Training/Pear/empty.jpg", t0, b""),
        (f"{R}/Training/Pear/_h.jpg", t0, good),
        (f"{R}/Training/Pear/.h.jpg", t0, good),
        (f"{R}/Training/_tmp/4.jpg", t0, good),
        (f"{R}/Test/Pear/9.jpg", t0, good),
    ]
    pixels = {
        f"{R}/Training/Apple Braeburn/0_100.jpg": (3, rgb),
        f"{R}/Training/Café 50%/3.jpg": (1, np.repeat(grey[:, :, None], 3, axis=2)),
        f"{R}/Training/Pear/deep/1.jpg": (4, rgba[:, :, :3]),
        f"{R}/Training/root.jpg": (3, rgb),
        f"{R}/Training/Pear/v.jpg": (3, new),
    }
    return rows, pixels


@pytest.fixture(scope="module")
def store(spark):
    rows, pixels = _store_rows()
    folder = tempfile.mkdtemp(prefix="pomona-store-")
    df = spark.createDataFrame(
        [(p, t, len(c), bytearray(c)) for p, t, c in rows],
        "path string, modification_time timestamp, length bigint, content binary",
    )
    df.coalesce(2).write.parquet(os.path.join(folder, "image_files.parquet"))
    weights = spark.createDataFrame(
        [("grid_proj", [48, 1280], _grid_proj().reshape(-1).tolist())],
        "layer string, shape array<int>, values array<float>",
    )
    weights.write.parquet(os.path.join(folder, "model_weights.parquet"))
    return folder, pixels


def test_extracted_features_match_numpy(spark, store):
    folder, pixels = store
    got = {r.path: r for r in extraction.extract_image_features(spark, folder).collect()}
    assert set(got) == set(pixels)
    w = _grid_proj()
    for path, (_, rgb) in pixels.items():
        img = resize_rgb(rgb, 224, 224).astype(np.float64) / 127.5 - 1.0
        cells = np.zeros(48)
        for row in range(4):
            for col in range(4):
                block = img[row * 56:(row + 1) * 56, col * 56:(col + 1) * 56]
                for ch in range(3):
                    cells[(row * 4 + col) * 3 + ch] = block[:, :, ch].mean()
        expect = np.clip(cells @ w, 0, 6)
        assert np.allclose(np.array(got[path].features), expect, atol=1e-4)
        assert got[path].label == path.split("/")[-2]


def test_listing_rules(spark, store):
    folder, pixels = store
    listed = {r.path for r in inventory.scan_split(spark, folder, split="Training").collect()}
    assert listed == set(pixels) | {f"{R}/Training/Pear/bad.jpg", f"{R}/Training/Pear/cut.jpg"}
    labels = {r.path: r.label for r in inventory.label_images_from_path(spark, folder).collect()}
    assert labels[f"{R}/Training/root.jpg"] == "Training"
    assert labels[f"{R}/Training/Pear/deep/1.jpg"] == "deep"
    assert inventory.count_distinct_labels(spark, folder).first().labels == 5


def test_decode_matches_generated_bytes():
    rgb = RNG.integers(0, 256, (4, 4, 3), dtype=np.uint8)
    assert np.array_equal(decode(png_bytes(rgb))[1], rgb)


def test_onnx_backbone_extraction(spark, store):
    from pomona.plans.extraction import extract_mobilenet_features
    from tests.onnxgen import channel_mean_model

    folder, pixels = store
    model_dir = tempfile.mkdtemp(prefix="pomona-model-")
    model_path = os.path.join(model_dir, "pool.onnx")
    with open(model_path, "wb") as fh:
        fh.write(channel_mean_model(224, output="pooled"))
    got = {r.path: r for r in extract_mobilenet_features(spark, folder, model_path, output="pooled").collect()}
    assert set(got) == set(pixels)
    for path, (_, rgb) in pixels.items():
        expect = (resize_rgb(rgb, 224, 224).astype(np.float64) / 127.5 - 1.0).mean(axis=(0, 1))
        assert np.allclose(got[path].features, expect, atol=1e-5)


def test_whole_flow_outputs_agree(spark, store):
    import glob as globmod

    folder, pixels = store
    summary = extraction.image_tree_to_components(spark, folder).first()
    features = spark.read.parquet(summary.features_path)
    reduced = spark.read.parquet(summary.reduced_path)
    parts = globmod.glob(os.path.join(summary.csv_path.replace("file:", ""), "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0]) as fh:
        lines = fh.read().splitlines()
    assert lines[0].split(",")[:3] == ["label", "f_0", "f_1"] and len(lines[0].split(",")) == 51
    assert features.count() == reduced.count() == len(lines) - 1 == summary.images == len(pixels)
    assert summary.classes == 5 and summary.original_dim == 1280 and summary.pca_dim == 50
    x = np.array([r.features for r in features.orderBy("path").collect()], dtype=np.float64)
    std = x.std(axis=0, ddof=1)
    z = np.where(std > 0, (x - x.mean(axis=0)) / np.where(std > 0, std, 1), 0.0)
    vals = np.linalg.eigvalsh(np.cov(z, rowvar=False))[::-1]
    assert abs(summary.variance_pct - round(100 * vals[:50].sum() / vals.sum(), 2)) < 0.05
    quarantined = spark.read.parquet(summary.features_path.rsplit("/", 1)[0] + "/quarantine").count()
    assert quarantined == 2
    report = spark.read.parquet(summary.features_path.rsplit("/", 1)[0] + "/report").first()
    assert (report.images, report.classes, report.feature_rows, report.quarantined) == (len(pixels) + 2, 5, len(pixels), 2)


def test_partition_profile_covers_every_listed_image(spark, store):
    folder, pixels = store
    rows = extraction.partition_profile(spark, folder).collect()
    assert sum(r.images for r in rows) == len(pixels) + 2
    assert len(rows) <= spark.sparkContext.defaultParallelism
