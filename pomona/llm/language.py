"""Language identification with error-correcting output codes.

Every language has a codeword of signs. For each place of the codewords a
binary classifier over hashed byte trigrams tells the languages with a plus
from those with a minus. A text gets the language whose codeword loses least
against the classifiers' margins, weighted by how well each classifier tells
its two sides apart, so one wrong bit does not decide.

The classifiers are log-odds of trigram frequencies. Those are summed over all
training texts by Spark; only one count per language and trigram bin reaches
the driver, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1 << 16
SLICE_BYTES = 1 << 21
MAX_LANGUAGES = 500
UNKNOWN = "und"
#: A text is ambiguous if its second language loses less than this more than its first.
AMBIGUITY = 1.0

#: Lower-cases A-Z and turns every other ASCII character into a space.
_LETTERS = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint32)


def _trigram_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, trigram bins, start of each row in them) for runs of rows, or parts of one long row."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ", null_handling="replace").cast(pa.large_string())
    offsets = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset : padded.offset + len(padded) + 1]
    data = np.frombuffer(padded.buffers()[2], np.uint8) if len(padded) else np.zeros(0, np.uint8)

    def bins(start: int, end: int) -> np.ndarray:
        x = _LETTERS[data[start:end]]
        return ((x[:-2] * 65536 + x[1:-1] * 256 + x[2:]) * np.uint32(2654435761)) >> np.uint32(16)

    row = 0
    while row < len(padded):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        start, end = int(offsets[row]), int(offsets[last])
        if last == row + 1:
            for at in range(start, max(end - 2, start + 1), SLICE_BYTES):
                yield row, bins(at, min(at + SLICE_BYTES + 2, end)), np.zeros(1, np.int64)
        else:
            yield row, bins(start, end), offsets[row:last] - start
        row = last


def _trigram_counts(labelled: DataFrame) -> DataFrame:
    """(``lang``, ``bin``, ``count``) over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in set(langs):
                own = counts.setdefault(lang, np.zeros(BINS, np.int64))
                for _, bins, _ in _trigram_slices(batch["text"].filter(pa.array(langs == lang))):
                    own += np.bincount(bins, minlength=BINS)
        for lang, own in counts.items():
            some = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(some)), pa.array(some.astype(np.int32)), pa.array(own[some])], names=["lang", "bin", "count"]
            )

    found = labelled.select("lang", "text").mapInArrow(count, "lang string, bin int, count long")
    return found.groupBy("lang", "bin").agg(F.sum("count").alias("count"))


def codewords(count: int) -> np.ndarray:
    """Signs by language (rows) and bit: all ways to split up to five languages, else a fixed random code."""
    if count <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(count - 1, 0)) if -1 in rest]
        return np.array(splits, np.int8).reshape(-1, count).T
    random, bits = np.random.default_rng(0), int(np.ceil(10 * np.log2(count)))
    codes = (random.choice(np.array([1, -1], np.int8), (count, bits)) for _ in range(50))
    distance = lambda code: ((bits - code.astype(int) @ code.T.astype(int)) + 2 * bits * np.eye(count, dtype=int)).min()
    return max((c for c in codes if (abs(c.sum(axis=0, dtype=int)) < count).all()), key=distance)


class LanguageModel:
    """Codewords and their binary classifiers, from one row of trigram counts per language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        self.codes = codewords(len(languages)).astype(np.float32)
        shares = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BINS)
        plus, minus = self.codes == 1, self.codes == -1
        weights = np.log((shares.T @ plus) / plus.sum(axis=0)) - np.log((shares.T @ minus) / minus.sum(axis=0))
        expected = shares @ weights
        low = np.where(plus, expected, np.inf).min(axis=0)
        high = np.where(minus, expected, -np.inf).max(axis=0)
        gap = np.maximum((low - high) / 2, 1e-3)
        self.weights = ((weights - (low + high) / 2) / gap).astype(np.float32)
        self.trust = (gap / gap.mean() if len(gap) else gap).astype(np.float32)

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Mean margin of every classifier for each text."""
        sums, sizes = np.zeros((len(texts), self.weights.shape[1])), np.zeros(len(texts))
        for row, bins, starts in _trigram_slices(texts):
            ends = np.r_[starts[1:], len(bins) + 2] - 2
            some = ends > starts
            # Trigrams that reach into the next text lie between a row's end and the next start.
            cuts = np.stack([starts[some], ends[some]], axis=1).ravel()
            scored = np.concatenate([self.weights[bins], np.zeros((1, self.weights.shape[1]), np.float32)])
            rows = row + np.flatnonzero(some)
            if len(rows):
                sums[rows] += np.add.reduceat(scored, cuts, axis=0)[::2]
                sizes[rows] += (ends - starts)[some]
        return sums / np.maximum(sizes, 1)[:, None]

    def losses(self, texts: pa.Array) -> np.ndarray:
        """Weighted loss of every language's codeword for each text."""
        margins = np.clip(self.margins(texts), -4, 4)
        return np.stack([(self.trust * np.logaddexp(0, -2 * code * margins)).sum(axis=1) for code in self.codes], axis=1)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Learn from all rows with a language; None if there are none."""
    rows = labelled.select(F.col(f"`{lang_col}`").alias("lang"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    found = _trigram_counts(rows.where("lang is not null")).toPandas()
    languages = sorted(found["lang"].unique())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{len(languages)} languages; at most {MAX_LANGUAGES} can be told apart")
    if not languages:
        return None
    table = np.zeros((len(languages), BINS))
    table[found["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy(), found["bin"].to_numpy()] = found["count"]
    return LanguageModel(languages, table)


def identify(docs: DataFrame, model: LanguageModel | None, text: Column) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, from the whole text alone.

    Null texts and texts without a letter are ``und`` with score 0, as is
    every text if no language was learned. Columns that have the name of a
    result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        names, scores, close = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts), bool)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if model is not None and lettered.any():
            losses = model.losses(texts.filter(pa.array(lettered)))
            ranked = np.sort(losses, axis=1)
            names[lettered] = np.array(model.languages, object)[losses.argmin(axis=1)]
            scores[lettered] = 1 / np.exp(ranked[:, :1] - ranked).sum(axis=1)
            close[lettered] = ranked[:, 1] - ranked[:, 0] < AMBIGUITY if ranked.shape[1] > 1 else False
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores), pa.array(close)], names=["lang_pred", "score", "ambiguous"])

    results = ("lang_pred", "score", "ambiguous")
    others = [F.col(f"`{name}`") for name in docs.columns if name not in results]
    return docs.select(*others, predict(text).alias("a result")).select(*others, "`a result`.*")
