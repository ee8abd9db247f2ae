"""Repair conversations so that user and assistant take turns.

A repaired conversation may open with a system turn; then user and assistant
alternate, and the assistant has the last word. Turns are kept, given the
other role, deleted, or inserted without text, at the least total cost.

The costs are found from the end of a conversation to its start. Only about
every square root of its length, the costs of the four possible states are
written down. On the way back, one stretch between two such checkpoints at a
time is computed again, and the first of the cheapest edits is taken. A long
conversation needs memory for a letter per turn and for these few states.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from pomona.llm.texts import SPACE_CHARS, stored

DELETE_COST, RENAME_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5
#: Turns whose letters are joined before a conversation is put together.
BLOCK_BITS = 12
#: Shorter conversations of the same form are solved once.
SHORT = 64

# What the repaired conversation ends with so far.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_SPEAKER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# A turn's form is a letter: its role (system, user, assistant, other) plus four times its fault (none, blank, duplicate, truncated).
FORMS = "abcdefghijklmnop"
# Edits: Delete, Keep, name a turn User or Assistant, insert a user or an assistant turn.
NAMED, INSERTED = {USER: "U", ASSISTANT: "A"}, {USER: "u", ASSISTANT: "a"}


def _choices(form: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of every edit that uses up a turn, in the order of their initials."""
    fault, role = divmod(FORMS.index(form), 4)
    found = [("D", DELETE_COST, state)]
    if fault in (0, 3):
        extra = TRUNCATED_COST if fault else 0
        speaker = NEXT_SPEAKER[state]
        if role + 1 == speaker or (role == 0 and state == START):
            found.append(("K", extra, role + 1))
        found.append((NAMED[speaker], RENAME_COST + extra, speaker))
    return found


CHOICES = {form: [_choices(form, state) for state in range(4)] for form in FORMS}


def _with_inserts(costs: list[float]) -> list[float]:
    for _ in range(2):
        costs = [min(cost, INSERT_COST + costs[NEXT_SPEAKER[state]]) for state, cost in enumerate(costs)]
    return costs


def _costs_before(form: str, after: list[float]) -> list[float]:
    return _with_inserts([min(cost + after[then] for _, cost, then in choices) for choices in CHOICES[form]])


def least_edits(forms: str) -> tuple[int, list[str]]:
    """The least cost of a repair and its edits, a string per turn; what is inserted at the end goes with the last turn."""
    step = isqrt(len(forms)) + 1
    costs = _with_inserts([0, float("inf"), float("inf"), 0])
    checkpoints = {len(forms): costs}
    for at in range(len(forms) - 1, -1, -1):
        costs = _costs_before(forms[at], costs)
        if at % step == 0:
            checkpoints[at] = costs
    total, state, edits = int(costs[START]), START, []
    for start in range(0, len(forms), step):
        end = min(start + step, len(forms))
        block = [checkpoints[end]]
        for at in range(end - 1, start - 1, -1):
            block.append(_costs_before(forms[at], block[-1]))
        for at in range(start, end):
            here, after = block[end - at], block[end - at - 1]
            edit = ""
            while True:
                left = here[state]
                tight = [(name, then) for name, cost, then in CHOICES[forms[at]][state] if cost + after[then] == left]
                speaker = NEXT_SPEAKER[state]
                # Insert comes after Delete and before all others.
                if (not tight or tight[0][0] != "D") and INSERT_COST + here[speaker] == left:
                    edit, state = edit + INSERTED[speaker], speaker
                    continue
                edit, state = edit + tight[0][0], tight[0][1]
                break
            edits.append(edit)
    while state in (SYSTEM, USER):
        state = NEXT_SPEAKER[state]
        edits[-1] += INSERTED[state]
    return total, edits


@lru_cache(maxsize=1 << 14)
def _edits_of_short(forms: str) -> tuple[int, list[str]]:
    return least_edits(forms)


@F.arrow_udf(StructType([StructField("cost", LongType()), StructField("edits", ArrayType(StringType()))]))
def _edits(blocks: pa.Array) -> pa.Array:
    """The least cost of each conversation, and its edits joined by block."""
    found = []
    for parts in blocks.to_pylist():
        forms = "".join(parts)
        cost, edits = (_edits_of_short if len(forms) < SHORT else least_edits)(forms)
        ends, joined = 0, []
        for part in parts:
            joined.append("".join(edits[ends : ends + len(part)]))
            ends += len(part)
        found.append({"cost": cost, "edits": joined})
    return pa.array(found, pa.struct([("cost", pa.int64()), ("edits", pa.list_(pa.string()))]))


def _occurrences(text: Column, letters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, letters, ""))


def ordered_turns(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Store all turns, numbered (``row``) by conversation and place in it.

    Turns come in the order of their numbers, those without one first; equal
    numbers are ordered by role, then text. A null role or text counts as one
    space. The sort spreads a long conversation over several tasks, also where
    its turns are all the same.
    """
    rows = turns.select(
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{turn_col}`").alias("turn"),
        F.coalesce(F.col(f"`{role_col}`"), F.lit(" ")).alias("role"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit(" ")).alias("text"),
        F.monotonically_increasing_id().alias("tie"),
    )
    rows = rows.orderBy("id", "turn", "role", "text", "tie").drop("tie")
    return stored(rows.withColumn("row", F.monotonically_increasing_id()), "ordered-turns")


def repair_plans(ordered: DataFrame) -> DataFrame:
    """One row per conversation of :func:`ordered_turns`: its faults, the cost of the repair and its edits.

    ``gaps`` counts missing turn numbers. Each turn counts as ``blank``,
    ``duplicate`` (role and text were there before) or ``truncated`` (doesn't
    end a sentence), whichever comes first. ``illegal`` counts neighbours that
    may not follow each other. ``audit`` has the edits' initials (Keep, Rename,
    Delete, Insert). ``conversation`` is the row of its first turn, and
    ``blocks`` has the first row and the edits of each stretch of turns.
    """
    trimmed = F.rtrim("text", F.lit(SPACE_CHARS))
    slim = ordered.select(
        "id", "turn", "row", F.left("role", F.lit(1)).alias("initial"),
        F.sha2(F.concat_ws("\0", F.length("role").cast("string"), "role", "text"), 256).alias("content"),
        (trimmed == "").alias("blank"), (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    # First turns are found by row number, so that a text that is repeated endlessly burdens no single task.
    first = slim.groupBy("id", "content").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    slim = slim.join(first, "row", "left")
    fault = F.when(F.col("blank"), 1).when(F.col("first").isNull(), 2).when(F.col("truncated"), 3).otherwise(0)
    role = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    form = F.substring(F.lit(FORMS), (fault * 4 + role + 1).cast("int"), F.lit(1))
    slim = slim.withColumn("turns", F.struct("row", form.alias("form")))
    blocks = slim.groupBy("id", F.shiftright("row", BLOCK_BITS).alias("block")).agg(
        F.min("row").alias("first"), F.array_sort(F.collect_list("turns")).alias("turns"),
    )
    blocks = blocks.select("id", F.struct("first", F.array_join("turns.form", "").alias("forms")).alias("part"))
    plans = blocks.groupBy("id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    plans = plans.withColumns({"found": _edits(F.col("parts.forms")), "forms": F.array_join("parts.forms", "")})
    numbers = ordered.groupBy("id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    roles = F.translate("forms", FORMS, "suao" * 4)
    # Looking ahead keeps each second role for the next pair.
    legal = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    plans = plans.select(
        "id",
        *(_occurrences(F.col("forms"), FORMS[4 * k : 4 * k + 4]).cast("long").alias(name) for k, name in enumerate(("blank", "duplicate", "truncated"), 1)),
        (F.length("forms") - 1 - legal).cast("long").alias("illegal"),
        "found.cost",
        F.translate(F.array_join("found.edits", ""), "UAua", "RRII").alias("audit"),
        F.col("parts")[0]["first"].alias("conversation"),
        F.arrays_zip(F.col("parts.first").alias("first"), F.col("found.edits").alias("edits")).alias("blocks"),
    )
    numbers = numbers.withColumnRenamed("id", "same_id")
    return plans.join(numbers, F.col("id").eqNullSafe(F.col("same_id"))).drop("same_id")


def repaired_turns(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that remain or are new: ``conversation``, ``row`` and ``place`` (their order), ``role``, ``text``."""
    blocks = plans.select("conversation", F.explode("blocks").alias("block"))
    edits = F.regexp_extract_all(F.col("block.edits"), F.lit("[ua]*[DKUA]([ua]+$)?"), F.lit(0))
    edits = blocks.select("conversation", "block.first", F.posexplode(edits).alias("at", "edits"))
    edits = edits.select("conversation", (F.col("first") + F.col("at")).alias("row"), "edits").where("edits <> 'D'")
    rows = ordered.select("row", "role", "text").join(edits, "row")
    rows = rows.select("*", F.posexplode(F.split("edits", "")).alias("place", "edit")).where("edit not in ('D', '')")
    speaker = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text"))
    return rows.select("conversation", "row", "place", speaker.alias("role"), text.alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        found = []
        for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if conversation == current:
                digest.update(b"\n")
            else:
                if digest:
                    found.append((current, digest.hexdigest()))
                current, digest = conversation, sha256()
            digest.update(line.encode())
        yield pa.RecordBatch.from_pydict({"conversation": [c for c, _ in found], "sha256": [d for _, d in found]}, DIGESTS)
    if digest:
        yield pa.RecordBatch.from_pydict({"conversation": [current], "sha256": [digest.hexdigest()]}, DIGESTS)


DIGESTS = pa.schema([("conversation", pa.int64()), ("sha256", pa.string())])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conversation`` and the ``sha256`` of its lines ``role:text``.

    A digest reads its text in order, so each conversation is read by one task,
    which holds one batch of turns at a time.
    """
    lines = repaired.select("conversation", F.concat_ws(":", "role", "text").alias("line"), "row", "place")
    lines = lines.repartition("conversation").sortWithinPartitions("conversation", "row", "place")
    return lines.select("conversation", "line").mapInArrow(_digests, "conversation bigint, sha256 string")


def repair_report(turns: DataFrame, id_col: str = "conv_id", **columns) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the repaired text.

    See :func:`repair_plans` for the columns. ``repaired_sha256`` covers the
    repaired lines ``role:text``; a conversation that loses all turns has the
    digest of an empty text. Turns without a conversation form one of their
    own, and an empty table gives an empty result.
    """
    ordered = ordered_turns(turns, id_col, **columns)
    plans = stored(repair_plans(ordered), "repair-plans")
    digests = conversation_digests(repaired_turns(ordered, plans))
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return plans.join(digests, "conversation", "left").select(
        F.col("id").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", digest
    )
