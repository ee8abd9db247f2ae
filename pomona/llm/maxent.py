"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class in the context, times the
word's share of its class. Classes are the most frequent words, one each, and
groups of words with the same ending. Their softmax has hashed features of the
context: the word before, the words two and three places back (skips), and the
pair of classes before. Shares within a class follow the word counts, which is
the maximum-entropy solution without context features.

Counts cover all training texts. The softmax is trained in rounds: every task
takes gradient steps over its own texts from the common weights, and Spark
averages what the tasks have learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomona.llm.texts import lower_ascii, split_words, stored

CLASSES = 32
SINGLE_WORDS = 12
BINS = 1 << 13
FREQUENT_WORDS = 1 << 16
ROUNDS = 2
STEP_TOKENS = 1 << 12
SLICE_TOKENS = 1 << 16
STEP_SIZE = 0.5
LOG10 = np.log(10)


def word_codes(text: Column) -> Column:
    """A text's tokens, and one for its end, as integers: a hash of the word, with its ending's group in the low bits."""
    groups = CLASSES - SINGLE_WORDS
    words = F.concat(split_words(lower_ascii(text)), F.array(F.lit("\n")))
    ending = lambda w: F.pmod(F.xxhash64(F.right(w, F.lit(2))), F.lit(groups)) + SINGLE_WORDS
    return F.transform(words, lambda w: F.xxhash64(w).bitwiseAND(F.lit(-CLASSES)).bitwiseOR(ending(w)))


class Vocabulary:
    """The frequent words by code with their counts and classes, and the size of each class."""

    def __init__(self, frequent: pd.DataFrame, class_sizes: dict[int, int]):
        frequent = frequent.sort_values("code")
        self.codes = frequent["code"].to_numpy(np.int64)
        self.counts = frequent["count"].to_numpy(np.int64)
        self.classes = (self.codes & (CLASSES - 1)).astype(np.int64)
        sizes = np.ones(CLASSES)
        for group, size in class_sizes.items():
            sizes[group] += size
        for number, k in enumerate(np.lexsort((self.codes, -self.counts))[:SINGLE_WORDS]):
            sizes[self.classes[k]] -= self.counts[k] + 1
            sizes[number] += self.counts[k] + 1
            self.classes[k] = number
        self.log_sizes = np.log(sizes)

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 if the word isn't a frequent one) and class of each code."""
        if not len(self.codes):
            return np.full(len(codes), -1), codes & (CLASSES - 1)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[at] == codes
        return np.where(known, self.counts[at], -1), np.where(known, self.classes[at], codes & (CLASSES - 1))


def _features(codes: np.ndarray, classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Feature bins (tokens x 4) of every token's context within its own text."""
    places = np.arange(len(codes)) - np.repeat(starts, np.diff(np.r_[starts, len(codes)]))
    out = np.empty((len(codes), 4), np.int32)
    for k in (1, 2, 3):
        back = np.where(places >= k, np.r_[np.zeros(k, np.int64), codes[:-k]], 0).view(np.uint64)
        out[:, k - 1] = ((back + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(51)
    one = np.where(places >= 1, np.r_[0, classes[:-1]], CLASSES)
    two = np.where(places >= 2, np.r_[0, 0, classes[:-2]], CLASSES)[: len(codes)]
    out[:, 3] = (((one * (CLASSES + 1) + two + 1).astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(51)
    return out


def _log_softmax(bias: np.ndarray, weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    scores = bias + weights[features[:, 0]]
    for k in range(1, features.shape[1]):
        scores += weights[features[:, k]]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _slices(lists: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, codes, start of each row in them) for runs of whole texts."""
    offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
    row = 0
    while row < len(lists):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_TOKENS, "right")) - 1)
        yield row, values[offsets[row] : offsets[last]], offsets[row:last].astype(np.int64) - offsets[row]
        row = last


def _descend(weights: np.ndarray, visits: np.ndarray, bias: np.ndarray, features: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step on the log-likelihood of the tokens' classes; often seen bins move less."""
    errors = -np.exp(_log_softmax(bias, weights, features))
    errors[np.arange(len(classes)), classes] += 1
    visits += np.bincount(features.ravel(), minlength=len(visits))
    rates = (STEP_SIZE / features.shape[1] / np.sqrt(10 + visits)).astype(np.float32)
    columns = np.arange(errors.shape[1])
    for bins in features.T:
        places = bins[:, None] * errors.shape[1] + columns
        np.add.at(weights.reshape(-1), places.ravel(), (errors * rates[bins][:, None]).ravel())


class MaxEnt:
    """A trained model: vocabulary, class weights by feature bin, and the counts behind the unigram baseline."""

    def __init__(self, vocabulary: Vocabulary, tokens: int, words: int):
        self.vocabulary, self.tokens, self.words = vocabulary, tokens, words
        self.bias = (vocabulary.log_sizes - np.log(np.exp(vocabulary.log_sizes).sum())).astype(np.float32)
        self.weights = np.zeros((BINS, CLASSES), np.float32)


def _trained_round(texts: DataFrame, model: MaxEnt) -> np.ndarray:
    """The mean of the weights that tasks reach over their own texts, by how much each saw of a bin."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    names = [f"w{k}" for k in range(CLASSES)]

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights, visits = model.weights.copy(), np.zeros(BINS)
        for batch in batches:
            for _, codes, starts in _slices(batch["codes"]):
                _, classes = model.vocabulary.look_up(codes)
                features = _features(codes, classes, starts)
                for at in range(0, len(codes), STEP_TOKENS):
                    _descend(weights, visits, model.bias, features[at : at + STEP_TOKENS], classes[at : at + STEP_TOKENS])
        seen = np.flatnonzero(visits)
        learned = (weights[seen] * visits[seen, None]).T.astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(visits[seen]), *map(pa.array, learned)], names=["bin", "visits", *names])

    schema = "bin long, visits double, " + ", ".join(f"{name} double" for name in names)
    sums = texts.select("codes").mapInArrow(descend, schema).groupBy("bin").agg(*(F.sum(c).alias(c) for c in ("visits", *names)))
    found = sums.toPandas()
    weights = model.weights.copy()
    weights[found["bin"]] = found[names].to_numpy() / found[["visits"]].to_numpy()
    return weights


def encoded(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents as ``codes``, their whole texts as word codes, and ``doc``, all other columns; stored for all later passes."""
    others = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != text_col))
    return stored(docs.select(others.alias("doc"), word_codes(F.col(f"`{text_col}`")).alias("codes")), "word-codes")


def train(texts: DataFrame, id_col: str = "doc_id") -> tuple[MaxEnt, DataFrame]:
    """The model and the table of all word counts (``code``, ``count``) from ``encoded`` training texts."""
    codes = texts.select("codes", F.pmod(F.xxhash64(f"doc.`{id_col}`"), F.lit(ROUNDS)).alias("round"))
    counts = stored(codes.select(F.explode("codes").alias("code")).groupBy("code").count(), "word-counts")
    # The least count that leaves at most FREQUENT_WORDS words, from the number of words by count.
    steps = counts.groupBy("count").agg(F.count("*").alias("words")).orderBy(F.desc("count")).limit(FREQUENT_WORDS).toPandas()
    enough = steps[steps["words"].cumsum() <= FREQUENT_WORDS]
    least = int(enough["count"].min()) if len(enough) else 1 << 62
    frequent = counts.where(F.col("count") >= least).toPandas()
    group = F.col("code").bitwiseAND(F.lit(CLASSES - 1)).alias("group")
    groups = counts.groupBy(group).agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).collect()
    vocabulary = Vocabulary(frequent, {r.group: r.tokens + r.words for r in groups})
    model = MaxEnt(vocabulary, sum(r.tokens for r in groups), sum(r.words for r in groups))
    for number in range(ROUNDS if model.tokens else 0):
        model.weights = _trained_round(codes.where(F.col("round") == number), model)
    return model, counts


def score(texts: DataFrame, model: MaxEnt, counts: DataFrame) -> DataFrame:
    """Log10 probabilities of ``encoded`` whole texts, end token included, beside their other columns.

    Null and empty texts are just the end token; if nothing was learned, every
    token is unknown. Columns that have the name of a result are replaced.
    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    (unigrams with one added to each count) and ``score`` (the model). Frequent
    words are looked up in the tasks; the counts of all others are joined.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("n_known long, logs double, classes double, rare array<bigint>")
    def look_up(texts: pa.Array) -> pa.Array:
        model = shared.value
        known, logs, classed = (np.zeros(len(texts)) for _ in range(3))
        rare, sizes = [], np.zeros(len(texts), np.int64)
        for row, codes, starts in _slices(texts):
            found, classes = model.vocabulary.look_up(codes)
            rows = slice(row, row + len(starts))
            known[rows] = np.add.reduceat(found >= 0, starts, dtype=np.int64)
            logs[rows] = np.add.reduceat(np.log10(np.maximum(found, 0) + 1), starts)
            rare.append(codes[found < 0])
            sizes[rows] = np.add.reduceat(found < 0, starts, dtype=np.int64)
            features, chosen = _features(codes, classes, starts), np.empty(len(codes))
            for at in range(0, len(codes), SLICE_TOKENS):
                part = classes[at : at + SLICE_TOKENS]
                logits = _log_softmax(model.bias, model.weights, features[at : at + SLICE_TOKENS])
                chosen[at : at + SLICE_TOKENS] = logits[np.arange(len(part)), part] - model.vocabulary.log_sizes[part]
            classed[rows] = np.add.reduceat(chosen, starts) / LOG10
        offsets = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
        lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *rare])))
        return pa.StructArray.from_arrays([pa.array(known.astype(np.int64)), pa.array(logs), pa.array(classed), lists], names=["n_known", "logs", "classes", "rare"])

    rows = texts.withColumn("n_tokens", F.size("codes").cast("long"))
    rows = rows.withColumn("found", look_up("codes")).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows.drop("codes"), "scored-texts")
    rare = rows.select("row", F.explode("found.rare").alias("code")).join(counts, "code")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs"))
    logs = F.col("found.logs") + F.coalesce("more_logs", F.lit(0.0))
    space = float(np.log10(model.tokens + model.words + 1))
    results = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("found.n_known") + F.coalesce("more", F.lit(0)),
        "base_score": logs - F.col("n_tokens") * space,
        "score": logs + F.col("found.classes"),
    }
    others = [F.col(f"doc.`{name}`") for name in texts.schema["doc"].dataType.names if name not in results]
    return rows.join(rare, "row", "left").select(*others, *(column.alias(name) for name, column in results.items()))
