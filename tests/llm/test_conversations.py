"""Conversation repair against an exhaustive search of all edits."""

from __future__ import annotations

import re
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pytest

from pomona.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, id int, row int, place int"
LEGAL = re.compile("(s?(ua)+)?")


def _first_of_the_cheapest(turns: list[tuple[str, bool, bool]]) -> tuple[int, str, str]:
    """(cost, audit, roles) by trying edits in order of cost, then initials; turns are (initial, must go, truncated)."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heappop(waiting)
        if at == len(turns) and LEGAL.fullmatch(roles):
            return cost, audit, roles
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        heappush(waiting, (cost + 5, audit + "I", at, roles + "u"))
        heappush(waiting, (cost + 5, audit + "I", at, roles + "a"))
        if at < len(turns):
            role, must_go, truncated = turns[at]
            heappush(waiting, (cost + 2, audit + "D", at + 1, roles))
            if not must_go:
                heappush(waiting, (cost + 5 * truncated, audit + "K", at + 1, roles + role))
                heappush(waiting, (cost + 1 + 5 * truncated, audit + "R", at + 1, roles + "u"))
                heappush(waiting, (cost + 1 + 5 * truncated, audit + "R", at + 1, roles + "a"))


def _expected(turns: list[tuple]) -> tuple:
    turns = [(n, role if role is not None else " ", text if text is not None else " ") for n, role, text in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("b" if not end else "d" if (role, text) in seen else "t" if end not in ".!?" else "")
        seen.add((role, text))
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    known = [(role[:1] or "?", f in ("b", "d"), f == "t") for (_, role, _), f in zip(turns, faults)]
    cost, audit, roles = _first_of_the_cheapest(known)
    lines, rest, at = [], iter(turns), 0
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[roles[at]]}:{text}")
        at += 1
    illegal = sum(p not in ("su", "ua", "au") for p in pairs)
    counts = [faults.count(f) for f in "bdt"]
    return (gaps, *counts, illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def _conversations() -> dict:
    """Made-up chats with random roles, gaps, blanks, repeats and cut sentences."""
    random = np.random.default_rng(3)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Hello.", "Yes! \n", "No", "Why? ü😀", "", " \t", None, "a\nb.", "Sure."]
    pick = lambda options: options[random.integers(len(options))]
    chats = {k: [(pick([None, 0, 1, 2, 3, 7]), pick(roles), pick(texts)) for _ in range(random.integers(1, 8))] for k in range(150)}
    chats[None] = [(1, "user", "Hi."), (1, "user", "Hi."), (2, "assistant", "Ho.")]
    return chats


def test_report_matches_an_exhaustive_search(spark):
    chats = _conversations()
    rows = [(k, *turn, 1, 2, 3) for k, turns in chats.items() for turn in turns]
    found = conversations.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(found) == len(chats)
    assert {r[0]: tuple(r[1:]) for r in found} == {k: _expected(turns) for k, turns in chats.items()}


@pytest.mark.parametrize("seed", range(3))
def test_edits_of_long_conversations_use_checkpoints_right(seed):
    forms = "".join(np.random.default_rng(seed).choice(list("abcdeimno"), 300))
    cost, edits = conversations.least_edits(forms)
    known = [("suao"[conversations.FORMS.index(f) % 4].replace("o", "?"), f in "efghijkl", f in "mnop") for f in forms]
    wanted, audit = _by_full_table(known)
    assert (cost, "".join(edits).translate(str.maketrans("UAua", "RRII"))) == (wanted, audit)


def _by_full_table(turns):
    """The same search with the best (cost, audit) of every state kept for every turn."""
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}

    def inserts(best):
        for _ in range(3):
            best = {s: min(v, (best[follow[s]][0] + 5, "I" + best[follow[s]][1])) for s, v in best.items()}
        return best

    never = (10**9, "")
    best = inserts({"": (0, ""), "s": never, "u": never, "a": (0, "")})
    for role, must_go, truncated in reversed(turns):
        before = {}
        for s in best:
            options = [(best[s][0] + 2, "D" + best[s][1])]
            if not must_go:
                if role == follow[s] or (role == "s" and s == ""):
                    options.append((best[role][0] + 5 * truncated, "K" + best[role][1]))
                options.append((best[follow[s]][0] + 1 + 5 * truncated, "R" + best[follow[s]][1]))
            before[s] = min(options)
        best = inserts(before)
    return best[""]


def test_conversation_spread_over_many_tasks(spark):
    turns = [(k, "user" if k % 2 == 0 else "assistant", "Same." if k % 3 else f"Text {k}.") for k in range(9000)]
    rows = [(1, *turn, 0, 0, 0) for turn in turns]
    (found,) = conversations.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    seen = {t[1:] for t in turns}
    assert found.duplicate == len(turns) - len(seen) and found.gaps == 0 and found.illegal == 0
    assert len(found.audit.replace("I", "")) == len(turns)


def test_no_turns(spark):
    assert conversations.repair_report(spark.createDataFrame([], SCHEMA)).isEmpty()
