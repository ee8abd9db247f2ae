"""Path rules: parent segments, globs, hidden segments and label normalisation."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from pomona.functions.paths import glob_regex, has_hidden_segment, parent_segment
from pomona.plans.inventory import normalize_label


def test_parent_segment(spark):
    urls = ["http://h/a/b?x", "http://h/a/", "no-slash", None, "/x", "a/b/c.jpg"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r.s for r in df.select(parent_segment(F.col("url")).alias("s")).collect()]
    assert got == ["a", "a", None, None, "", "b"]


def test_glob_is_case_sensitive_and_whole_name():
    rx = re.compile(glob_regex("*.jpg"))
    assert rx.match("a.jpg") and rx.match(".jpg")
    assert not rx.match("a.JPG") and not rx.match("a.jpeg") and not rx.match("a.jpg.txt")
    assert re.compile(glob_regex("?.png")).match("x.png")
    assert not re.compile(glob_regex("?.png")).match("xy.png")


def test_hidden_segments(spark):
    rels = ["Training/a/b.jpg", "Training/_tmp/b.jpg", "Training/a/.b.jpg", "_x.jpg"]
    df = spark.createDataFrame([(r,) for r in rels], "rel string")
    got = [r.h for r in df.select(has_hidden_segment(F.col("rel")).alias("h")).collect()]
    assert got == [False, True, True, True]


def test_label_normalisation():
    assert normalize_label("Fig  Amber ") == "fig amber"
    assert normalize_label("Pe\u0301che") == normalize_label("P\u00e9che")
    assert normalize_label(None) is None
