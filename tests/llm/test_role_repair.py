"""Conversation repair against a search over all edits. All turns are made up."""

import hashlib
import random
import re
from functools import cache

from churnspark.llm.role_repair import Parses, conversation_sha256, repair_plans, repaired_turns


def cheapest(turns):
    """Least (cost, audit) over every way to edit ``(symbol, must_go, cut_off)`` turns."""
    def fits(before, role):
        return role in {"start": "su", "s": "u", "u": "a", "a": "u"}[before]

    def add(tail, cost, edit):
        return tail and (tail[0] + cost, edit + tail[1])

    @cache
    def rest(at, before, inserts):
        # ``before``: the role before this place, or start
        found = []
        if at == len(turns) and before in ("start", "a"):
            found.append((0, ""))
        if inserts:
            for role in "ua":
                if fits(before, role):
                    found.append(add(rest(at, role, inserts - 1), 2, "I"))
        if at < len(turns):
            symbol, must_go, cut_off = turns[at]
            found.append(add(rest(at + 1, before, inserts), 3, "D"))
            if not must_go:
                for role, cost, edit in ((symbol, 0, "K"), ("u", 2, "R"), ("a", 2, "R")):
                    if fits(before, role):
                        found.append(add(rest(at + 1, role, inserts), cost + cut_off, edit))
        return min((f for f in found if f), default=None)

    return rest(0, "start", len(turns) + 2)


def test_parses_find_the_cheapest_edits():
    rng = random.Random(5)
    for _ in range(1500):
        turns = tuple((rng.choice("suuaaax"), rng.random() < 0.15, rng.random() < 0.2) for _ in range(rng.randrange(9)))
        parses = Parses()
        for turn in turns:
            parses.read(*turn)
        assert parses.best() == cheapest(turns), turns


def test_long_conversations_keep_all_edits():
    parses = Parses()
    for _ in range(10_001):
        parses.read("u", False, False)
    cost, audit = parses.best()
    assert (cost, len(audit)) == (10_002, 10_002)
    assert audit == "KI" + "KR" * 5_000


ROWS = [  # conv_id, turn, role, text: made up for this test
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
    (2, 1, "user", "One."), (2, 1, "user", "One."), (2, 4, "assistant", "Two"), (2, 5, "user", " \t"),
    (3, None, None, "No role."), (3, None, "assistant", None), (3, 7, "user", "Seven."),
]


def test_plans_and_repaired_turns(spark):
    turns = spark.createDataFrame(ROWS, "conv_id bigint, turn bigint, role string, text string").selectExpr(
        "*", "'x' AS audit", "'y' AS fault", "1 AS place")
    plans = repair_plans(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 1, 7, "KDKD"), 3: (0, 1, 0, 0, 1, 7, "RDR")}
    rows = repaired_turns(turns, plans)
    texts: dict = {}
    for r in sorted(rows.collect(), key=lambda r: (r["conv_id"], r["place"])):
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert texts[1] == ["system:Be kind.", "user:Hello?", "assistant:Hello!"]
    assert texts[2] == ["user:One.", "assistant:Two"]
    assert texts[3] == ["user:No role.", "assistant:Seven."]
    digests = {r[0]: r[1] for r in conversation_sha256(rows).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}
    for lines in texts.values():
        assert re.fullmatch(r"(s?(ua)+)?", "".join(line[0] for line in lines))


def test_an_empty_table_has_no_plans(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    plans = repair_plans(turns)
    assert plans.count() == 0
    assert repaired_turns(turns, plans).count() == 0
