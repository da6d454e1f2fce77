"""Repairs against every possible edit of short conversations. All conversations are made up for the tests."""

import random
import re
from functools import cache
from itertools import product

from pyspark.sql import functions as F

from skyledger.llm.conversation_repair import repair_conversations, repair_report

TURNS = "conv_id bigint, turn bigint, role string, text string"
COST = {"K": 0, "R": 1, "D": 2, "I": 5}


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost and initials of the best edits, by trying all with up to two insertions in a row."""
    gaps = ["", "u", "a", "ua", "au"]
    options = []
    for (_, role, _), fault in zip(rows, faults(rows)):
        keep = [] if fault in ("blank", "duplicate") else [("K", role[:1] or "?"), ("R", "u"), ("R", "a")]
        extra = 5 if fault == "truncated" else 0
        options.append([(2, "D", "")] + [(COST[e] + extra, e, r) for e, r in keep])
    best = None
    for edits in product(*options):
        for inserted in product(gaps, repeat=len(rows) + 1):
            roles = "".join(g + e[2] for g, e in zip(inserted, edits)) + inserted[-1]
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "".join("I" * len(g) + e[1] for g, e in zip(inserted, edits)) + "I" * len(inserted[-1])
                found = (sum(e[0] for e in edits) + 5 * sum(map(len, inserted)), audit)
                best = min(best or found, found)
    return best


def report(spark, conversations):
    turns = [(i, *row) for i, rows in enumerate(conversations) for row in rows]
    return {r.conv_id: r for r in repair_report(repair_conversations(spark.createDataFrame(turns, TURNS))).collect()}


def test_short_conversations_get_the_cheapest_edits(spark):
    made = random.Random(1)
    texts = ["", " ", "Yes.", "No!", "cut off", "half a", "Why?"]
    conversations = [
        [(turn, made.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]), made.choice(texts)) for turn in range(made.randint(1, 3))]
        for _ in range(60)
    ]
    found = report(spark, conversations)
    for i, rows in enumerate(conversations):
        assert (found[i].cost, found[i].audit) == cheapest(rows), rows


def by_endings(roles, truncated):
    """The best edits of a long conversation, from its end to its start."""
    steps = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}

    @cache
    def best(at, state, inserted=False):
        found = [(0, "")] if at == len(roles) and state in ("", "a") else []
        if at < len(roles):
            cost, rest = best(at + 1, state)
            found.append((cost + 2, "D" + rest))
            for role in "sua":
                edit = "K" if role == roles[at] else "R"
                if (state, role) in steps and (edit == "K" or role != "s"):
                    cost, rest = best(at + 1, role)
                    found.append((cost + COST[edit] + 5 * truncated[at], edit + rest))
        if not inserted:
            cost, rest = best(at, "a" if state == "u" else "u", True)
            found.append((cost + 5, "I" + rest))
        return min(found, default=(10**9, ""))

    return best(0, "")


def test_long_conversations(spark):
    made = random.Random(2)
    names = {"u": "user", "a": "assistant", "s": "system"}
    kinds = ["".join(made.choice("uas") for _ in range(200)), "u" * 150, "ua" * 100, "s" + "a" * 131, "a" * 64, "au" * 96 + "a"]
    cut = [[made.random() < 0.1 for _ in roles] for roles in kinds]
    conversations = [
        [(i, names[r], f"text {i}" + ("" if t else ".")) for i, (r, t) in enumerate(zip(roles, truncated))] for roles, truncated in zip(kinds, cut)
    ]
    found = report(spark, conversations)
    for i, (roles, truncated) in enumerate(zip(kinds, cut)):
        assert (found[i].cost, found[i].audit) == by_endings(roles, tuple(truncated)), roles


def test_edits_give_the_repaired_turns_in_order(spark):
    rows = [(4, "assistant", "Late."), (None, "system", "Be kind."), (1, "user", "Hello."), (1, "user", "Hello."), (7, "assistant", "")]
    edits = repair_conversations(spark.createDataFrame([(1, *r) for r in rows], TURNS)).collect()
    assert [(e.edit, e.fault, e.turn, e.new_role, e.text) for e in edits] == [
        ("K", None, None, "system", "Be kind."), ("K", None, 1, "user", "Hello."), ("D", "duplicate", 1, None, "Hello."),
        ("K", None, 4, "assistant", "Late."), ("D", "blank", 7, None, ""),
    ]
    row = report(spark, [rows])[0]
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal, row.cost, row.audit) == (4, 1, 1, 0, 2, 4, "KKDKD")
    joined = F.sha2(F.lit("system:Be kind.\nuser:Hello.\nassistant:Late."), 256)
    assert row.repaired_sha256 == spark.range(1).select(joined).first()[0]


def test_nulls_and_no_rows(spark):
    rows = spark.createDataFrame([(None, None, None, None), (None, 2, "user", None), (3, 1, None, "x.")], TURNS)
    found = {r.conv_id: r for r in repair_report(repair_conversations(rows.withColumn("fault", F.lit(1)))).collect()}
    assert (found[None].audit, found[None].blank, found[3].audit, found[3].gaps) == ("DD", 2, "D", 0)
    assert repair_report(repair_conversations(rows.limit(0))).collect() == []
