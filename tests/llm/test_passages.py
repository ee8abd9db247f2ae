"""Repeated passages against a plain count of every passage."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from pomona.llm import passages

SCHEMA = "doc_id long, text string, row int, data string, start int"


def _prose(seed: int, words: int, vocabulary: int = 300) -> str:
    random = np.random.default_rng(seed)
    return " ".join(f"wörd{k}" for k in random.integers(0, vocabulary, words))


def _texts() -> list[str | None]:
    """Made-up texts with copies, near copies, common passages, runs of one letter and periods."""
    shared = _prose(1, 90)
    texts = [None, "", "short", "a" * 900, "a" * 400, "a" * 399, "ab" * 300, _prose(2, 3000), _prose(2, 3000), _prose(2, 2999) + " end"]
    texts += [_prose(10 + k, 60 + 9 * k) + " " + shared + "." * k + _prose(50 + k, 40) for k in range(12)]
    long = _prose(3, 400)
    texts += [long[: 300 * k] + "#" + long[300 * k :] for k in range(5)]
    return texts + [_prose(4, 200) + _prose(5, 30) + _prose(4, 200), shared[:400], shared[1:400]]


def _expected(texts: list[str | None], length: int) -> list[tuple]:
    data = [(text or "").encode() for text in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i + 1 : i + length + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        kept = bytes(np.frombuffer(d, np.uint8)[~gone[1:-1]])
        out.append((len(d), list(zip(edges[::2], edges[1::2])), kept))
    return out


@pytest.mark.parametrize("length, together", [(400, 4096), (400, 1), (37, 4096), (37, 3)])
def test_removes_what_occurs_twice(spark, length, together):
    texts = _texts()
    docs = spark.createDataFrame([(k, text, 1, "x", 2) for k, text in enumerate(texts)], SCHEMA).repartition(3)
    found = {r.doc_id: r for r in passages.remove_repeated_passages(docs, match_bytes=length, together=together).collect()}
    assert len(found) == len(texts)
    for k, (size, removed, kept) in enumerate(_expected(texts, length)):
        assert (found[k].n_bytes, [tuple(s) for s in found[k].removed], bytes(found[k].kept)) == (size, removed, kept), k


def test_no_documents(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).isEmpty()
