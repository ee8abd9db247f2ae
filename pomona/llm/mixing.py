"""Mix sources to target weights along a curriculum.

Each source has a weight schedule over training time, 0 to 1. Its integral is
the source's share of the mix; its shape says when the words are wanted. A
document's place in its source's stream of words is turned into a training
position by inverting the source's cumulative demand, and the mix is the
documents sorted by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pomona.llm.texts import split_words, stored

#: (time, weight) knots joined by straight lines. Sources take the schedules in turn; the integrals are 5, 2 and 1.
SCHEDULES = (((0.0, 6.0), (1.0, 4.0)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 0.0), (0.5, 1.0), (1.0, 2.0)))
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0
#: Documents are ordered by a hash of this many bits, which is narrowed down by some of them at a time.
ORDER_BITS, STEP_BITS = 63, 16
#: Stretches of a source's stream whose words are counted to place its documents.
KNOT_BITS = 6


def _integrals(knots: Sequence[tuple[float, float]]) -> list[float]:
    sums = [0.0]
    for (t0, w0), (t1, w1) in zip(knots, knots[1:]):
        sums.append(sums[-1] + (t1 - t0) * (w0 + w1) / 2)
    return sums


def demand_time(share: Column, knots: Sequence[tuple[float, float]]) -> Column:
    """The time at which ``share`` (0 to 1) of a schedule's whole demand has been consumed."""
    sums = _integrals(knots)
    wanted = share * sums[-1]
    time = F.lit(float(knots[-1][0]))
    for (t0, w0), (t1, w1), before, after in reversed(list(zip(knots, knots[1:], sums, sums[1:]))):
        slope = (w1 - w0) / (t1 - t0)
        over = F.greatest(wanted - before, F.lit(0.0))
        root = F.sqrt(F.greatest(w0 * w0 + 2 * slope * over, F.lit(0.0)))
        # The root of w0 * x + slope * x^2 / 2 = over, in the form that also holds for a flat line.
        step = F.when(over > 0, 2 * over / (w0 + root)).otherwise(0.0)
        time = F.when(wanted <= after, F.least(t0 + step, F.lit(t1))).otherwise(time)
    return time


def source_targets(
    sizes: DataFrame, schedules=SCHEDULES, total_share: float = TOTAL_SHARE, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Add ``turn`` (which schedule) and ``target`` to one row per source (``key``, ``source_size``).

    Sources share ``total_share`` of all words by weight. No target exceeds
    ``max_repeats`` times its source; what a capped source leaves is shared
    again by weight. The windows below run over one row per source.
    """
    weights = F.array(*(F.lit(_integrals(knots)[-1]) for knots in schedules))
    by_name = Window.orderBy("key")
    ranked = sizes.withColumn("turn", ((F.row_number().over(by_name) - 1) % len(schedules)).cast("int"))
    ranked = ranked.withColumns({"weight": F.get(weights, F.col("turn")), "cap": F.col("source_size") * float(max_repeats)})
    everything = Window.partitionBy()
    so_far = Window.orderBy(F.col("cap") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.sum("cap").over(so_far) + F.col("cap") / F.col("weight") * (
        F.sum("weight").over(everything) - F.sum("weight").over(so_far)
    )
    total = F.sum("source_size").over(everything) * float(total_share)
    ranked = ranked.withColumns({"total": total, "capped": filled <= total * (1 + 1e-12)})
    left = F.col("total") - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.least(left * F.col("weight") / open_weight, F.col("cap")))
    return ranked.select("key", "source_size", "turn", target.alias("target"))


def _last_documents(slim: DataFrame, sources: DataFrame) -> DataFrame:
    """Where each source's last pass ends: ``last`` (a document's order) and ``last_share`` (how much of it is taken).

    Stretches of the source are counted, then parts of the one in which the
    pass ends, and so on, so that no task ranks a large source.
    """
    wanted = sources.where("part > 0").select("key", F.lit(0).cast("long").alias("prefix"), F.col("part").alias("left"))
    levels = [*range(ORDER_BITS, 0, -STEP_BITS), 0]
    for above, bits in zip(levels, levels[1:]):
        rows = slim.withColumn("prefix", F.shiftright("order", above) if above < ORDER_BITS else F.lit(0).cast("long"))
        parts = rows.join(wanted, ["key", "prefix"]).groupBy("key", "left", F.shiftright("order", bits).alias("prefix"))
        parts = parts.agg(F.sum("size").alias("words"))
        earlier = Window.partitionBy("key").orderBy("prefix").rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        ends = parts.where((F.col("before") < F.col("left")) & (F.col("left") <= F.col("before") + F.col("words")))
        wanted = stored(ends.select("key", "prefix", (F.col("left") - F.col("before")).alias("left"), "words"), "mix-ends")
        last = wanted.select("key", F.col("prefix").alias("last"), (F.col("left") / F.col("words")).alias("last_share"))
        wanted = wanted.drop("words")
    return last


def planned(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    schedules=SCHEDULES,
    total_share: float = TOTAL_SHARE,
    max_repeats: float = MAX_REPEATS,
    carried: Column | None = None,
) -> DataFrame:
    """Every document with its ``size``, its source's ``source_size`` and ``target``, and what the mix takes of it.

    ``positions`` has one training position for each time the mix takes the
    document whole. All documents are taken the whole number of times that
    fits the target; the rest of the target goes to the first documents in a
    fixed random order (``order``), and ends within the last of them, of which
    ``part_words`` are taken, at ``part_position``. The order depends on ids
    and texts only, so reruns agree; rows that repeat both are taken alike.
    Null texts have no words, documents without a source form a source of
    their own, and a source without words is not taken. ``doc`` holds
    ``carried``, by default all columns.
    """
    text, source = F.col(f"`{text_col}`"), F.col(f"`{source_col}`")
    rows = docs.select(
        (F.struct("*") if carried is None else carried).alias("doc"),
        F.size(split_words(text)).cast("long").alias("size"),
        F.when(source.isNull(), "null").otherwise(F.concat(F.lit("="), source.cast("string"))).alias("key"),
        F.shiftrightunsigned(F.xxhash64(F.col(f"`{id_col}`"), text), 64 - ORDER_BITS).alias("order"),
    )
    # Everything is planned on sizes alone, so that texts move once, into training order.
    slim = stored(rows.select("key", "order", "size"), "mix-sizes")
    knots = slim.groupBy("key", F.shiftright("order", ORDER_BITS - KNOT_BITS).cast("int").alias("knot")).agg(F.sum("size").alias("words"))
    words = F.map_from_entries(F.collect_list(F.struct("knot", "words")))
    sizes = stored(knots.groupBy("key").agg(F.sum("words").alias("source_size"), words.alias("words")), "mix-sources")
    # One row per source, however large it is: its words up to each stretch tell where a document stands.
    count = lambda knot: F.coalesce(F.try_element_at("words", knot), F.lit(0).cast("long"))
    numbers = F.transform(F.sequence(F.lit(0), F.lit((1 << KNOT_BITS) - 1)), count)
    before = F.transform(F.sequence(F.lit(0), F.lit(1 << KNOT_BITS)), lambda n: F.aggregate(F.slice("numbers", 1, n), F.lit(0).cast("long"), lambda a, b: a + b))
    curves = sizes.withColumn("numbers", numbers).select("key", before.alias("before"))
    sources = source_targets(sizes.select("key", "source_size"), schedules, total_share, max_repeats)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    sources = sources.withColumn("passes", passes)
    sources = stored(sources.withColumn("part", F.col("target") - F.col("passes") * F.col("source_size")), "mix-targets")
    plan = sources.join(curves, "key").join(_last_documents(slim, sources), "key", "left")
    rows = rows.join(stored(plan, "mix-plan"), "key")
    last_part = F.when(F.col("order") == F.col("last"), F.round(F.col("size") * F.col("last_share")).cast("long"))
    in_part = F.when(F.col("order") < F.col("last"), F.col("size")).otherwise(F.coalesce(last_part, F.lit(0)))
    rows = rows.withColumn("in_part", F.when(F.col("size") > 0, in_part).otherwise(0))
    whole = F.col("in_part") == F.col("size")
    rows = rows.withColumns({
        "copies": F.when(F.col("target") > 0, F.col("passes") + (whole & (F.col("order") <= F.coalesce("last", F.lit(-1)))).cast("int")).otherwise(0),
        "part_words": F.when(whole, 0).otherwise(F.col("in_part")),
    })
    knot = F.shiftright("order", ORDER_BITS - KNOT_BITS).cast("int")
    # Hashes are spread evenly, so a document's hash tells its place within its stretch.
    within = F.col("order").bitwiseAND((1 << (ORDER_BITS - KNOT_BITS)) - 1) / float(1 << (ORDER_BITS - KNOT_BITS))
    start, end = F.get("before", knot), F.get("before", knot + 1)
    rows = rows.withColumn("place", start + within * (end - start))

    def position(copy: Column) -> Column:
        share = F.least((copy * F.col("source_size") + F.col("place")) / F.col("target"), F.lit(1.0))
        times = [F.when(F.col("turn") == k, demand_time(share, knots)) for k, knots in enumerate(schedules)]
        return F.coalesce(*times)

    positions = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), position))
    return rows.select(
        "doc", "order", "size", "source_size", "target", "copies", "part_words",
        F.coalesce(positions, F.array().cast("array<double>")).alias("positions"),
        F.when(F.col("part_words") > 0, position(F.col("passes"))).alias("part_position"),
    )


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word."""
    parts = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.array_join(F.slice(parts, 1, count.cast("int")), "")


def mixed(docs: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """The mix itself: documents with all their columns, repeated as planned, sorted by training position.

    Of the document in which a source's last pass ends, only the first words are there.
    """
    plan = planned(docs, text_col=text_col, **settings)
    whole = F.transform("positions", lambda p: F.struct(p.alias("position"), F.lit(0).cast("long").alias("words")))
    part = F.when(F.col("part_words") > 0, F.array(F.struct(F.col("part_position").alias("position"), F.col("part_words").alias("words"))))
    taken = plan.select("doc", "order", F.explode(F.concat(whole, F.coalesce(part, F.array().cast(PLACES)))).alias("place"))
    text = F.col(f"doc.`{text_col}`")
    cut = F.when(F.col("place.words") > 0, first_words(text, F.col("place.words"))).otherwise(text)
    columns = [cut.alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns]
    return taken.orderBy("place.position", "order").select(*columns)


PLACES = "array<struct<position: double, words: bigint>>"


def mixture_report(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """One row per document, in training order: its size, its source's target and the words the mix takes of it."""
    plan = planned(docs, id_col=id_col, carried=F.col(f"`{id_col}`"), **settings)
    taken = (F.col("copies") * F.col("size") + F.col("part_words")).alias("taken")
    first = F.coalesce(F.get("positions", F.lit(0)), "part_position")
    return plan.orderBy(first, "order").select(F.col("doc").alias(id_col), "size", "source_size", "target", taken)
