"""The whole flow from a real image folder, started from the command line."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pomona.sources.store import list_image_folder, without_scheme
from tests.imagegen import png_bytes


def _image(seed: int) -> bytes:
    return png_bytes(np.random.default_rng(seed).integers(0, 256, (9, 7, 3), np.uint8))


def _folder(base) -> dict[str, bytes]:
    """Made-up images in classes with awkward names, among files that aren't images of the training split."""
    files = {f"Training/{label}/{k}_100.jpg": _image(7 * k + n) for n, label in enumerate(["Figue 50%", "a=b c ", "Pêche", "%41"]) for k in range(4)}
    files["Training/Pêche/deep/er/1_100.jpg"] = files["Training/Pêche/1_100.jpg"]
    others = ["Training/Pêche/5.JPG", "Training/_tmp/1.jpg", "Training/.x/1.jpg", "Training/Pêche/_1.jpg", "Training/_a=1/2.jpg", "Test/Pêche/1.jpg"]
    broken = {"Training/Pêche/cut.jpg": _image(1)[:60], "Training/Pêche/empty.jpg": b""}
    for name, data in (files | dict.fromkeys(others, _image(3)) | broken).items():
        path = os.path.join(base, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(data)
    return files


def test_locations_lose_scheme_and_authority():
    found = [without_scheme(x) for x in ("file:/a/b", "file:///a/b", "s3a://a/a/b", "viewfs://store/a/b", "/a:/b")]
    assert found == ["/a/b", "/a/b", "/a/b", "/a/b", "/a:/b"]


def test_relative_folders_are_refused(spark):
    with pytest.raises(ValueError, match="absolute"):
        list_image_folder(spark, "images")
