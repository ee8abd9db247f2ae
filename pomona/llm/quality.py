"""Document quality rules with verdicts on whole hosts.

Each document is measured and held against a few rules. The failures are
summed by host, the host's failure rate is shrunk towards the rate of all
hosts with a beta prior estimated from the hosts themselves, and documents of
hosts that mostly publish failing text are rejected with them. A host with few
documents says little about itself, so the prior keeps its documents safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomona.llm.texts import SPACE_CHARS, split_words, stored, whole_text

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOLS_PER_WORD = 0.5
MAX_DUP_LINE_SHARE = 0.5
MAX_HOST_FAILURE_RATE = 0.5


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside any window of five that occurs twice or more."""
    # Each step is a column of its own: an expression inside a lambda would run once per element.
    last = F.col("n_words") - WINDOW
    hashes = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW)))
    )
    docs = docs.withColumn("hashes", F.when(last >= 0, hashes).otherwise(F.array().cast("array<bigint>")))
    ordered = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    docs = docs.withColumn("ordered", F.when(repeats, ordered))
    same = lambda x, k: F.coalesce(F.get("ordered", k)["h"] == x["h"], F.lit(False))
    found = F.filter("ordered", lambda x, k: same(x, k - 1) | same(x, k + 1))
    docs = docs.withColumn("starts", F.sort_array(F.transform(found, lambda x: x["i"])))
    covered = F.transform("starts", lambda x, k: F.least(F.coalesce(F.get("starts", k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0))).drop("hashes", "ordered", "starts")


def measured(docs: DataFrame, text: Column) -> DataFrame:
    """Add the counts of each whole text: words, their characters, symbols, repeated lines and words."""
    whole = whole_text(text)
    docs = docs.withColumn("words", split_words(text)).withColumn("n_words", F.size("words"))
    docs = _repeated_words(docs).drop("words")
    docs = docs.withColumn("lines", F.filter(F.split(whole, "\n"), lambda x: F.translate(x, SPACE_CHARS, "") != ""))
    return docs.withColumns(
        {
            "n_words": F.col("n_words").cast("long"),
            "word_chars": F.length(F.translate(whole, SPACE_CHARS, "")).cast("long"),
            "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        }
    ).drop("lines")


def _rules() -> dict[str, Column]:
    return {
        "too_short": F.col("n_words") < MIN_WORDS,
        "repetitive": F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT,
        "symbol_heavy": F.col("n_symbols") > F.col("n_words") * MAX_SYMBOLS_PER_WORD,
        "repeated_lines": F.col("n_dup_lines") > F.col("n_lines") * MAX_DUP_LINE_SHARE,
    }


def _beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Moments of the hosts' failure rates as a beta distribution (one row reaches the driver)."""
    sums = hosts.agg(
        F.count("*").alias("k"),
        F.sum("docs").alias("n"),
        F.sum("failed").alias("f"),
        F.sum(F.col("docs").cast("double") * F.col("docs")).alias("nn"),
        F.sum(F.col("failed").cast("double") * F.col("failed") / F.col("docs")).alias("ff"),
    ).first()
    if not sums.n:
        return 0.5, 0.5
    mean = min(max(sums.f / sums.n, 1e-6), 1 - 1e-6)
    spread = sums.ff - sums.n * mean * mean  # sum of docs * (rate - mean)^2
    noise = mean * (1 - mean)
    room = sums.n - sums.nn / sums.n - (sums.k - 1)
    alike = (spread - (sums.k - 1) * noise) / (noise * room) if room > 0 else 0.5
    strength = 1 / min(max(alike, 1e-3), 0.5) - 1
    return mean * strength, (1 - mean) * strength


def host_verdicts(judged: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per known host: documents, failures by rule, shrunken rate and ``host_rejected``."""
    rules = _rules()
    failed = [F.count_if(rule).alias(name) for name, rule in rules.items()]
    any_failed = F.greatest(*(rule.cast("int") for rule in rules.values())) == 1
    hosts = stored(
        judged.where("host is not null")
        .groupBy("host")
        .agg(F.count("*").alias("docs"), F.count_if(any_failed).alias("failed"), *failed),
        "host-failures",
    )
    alpha, beta = _beta_prior(hosts)
    rate = (F.col("failed") + alpha) / (F.col("docs") + alpha + beta)
    return hosts.withColumn("failure_rate", rate).withColumn("host_rejected", rate > max_rate)


def _judged(measured_docs: DataFrame, name: str, max_rate: float) -> DataFrame:
    rules = _rules()
    table = stored(measured_docs.withColumn("base_failed", rules["too_short"] | rules["repetitive"]), name)
    rejected = stored(host_verdicts(table, max_rate).where("host_rejected").select("host", "host_rejected"), "rejected-hosts")
    kept = ~F.col("base_failed") & F.col("host_rejected").isNull()
    return table.join(rejected, "host", "left").withColumn("kept", kept)


def quality_report(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Counts and verdict of every document, one row each.

    ``base_failed``: fewer than ten words, or over a fifth of the words lie in
    repeated windows of five. ``kept`` is false for those and for documents of
    rejected hosts. A null text has no words; documents without a host are
    judged on their own. Repeated rows are judged, and returned, separately.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    judged = _judged(measured(slim, F.col("text")).drop("text"), "quality-measures", max_rate)
    return judged.select(
        F.col("id").alias(id_col),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
    )


def keep_good(
    docs: DataFrame, text_col: str = "text", host_col: str = "source", max_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """The documents that pass their own rules and whose host isn't rejected, with all their columns."""
    rows = docs.select(F.struct("*").alias("doc"))
    rows = rows.select("doc", F.col(f"doc.`{host_col}`").alias("host"))
    return _judged(measured(rows, F.col(f"doc.`{text_col}`")), "quality-documents", max_rate).where("kept").select("doc.*")
