"""Conversation repair against a search of all edits, on made-up chat turns."""

import heapq
import random

from pyspark.sql import functions as F

from caudal.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(rows):
    """Of each turn: b blank, d duplicate, t truncated or nothing."""
    seen, out = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        out.append("b" if not end else "d" if (role, text) in seen else "" if end[-1] in ".!?" else "t")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, edits and turns of the repair that costs least, the least edits of equal ones."""
    found, queue, done = faults(rows), [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, last, kept = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, list(kept)
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in ("user", "assistant"):
            if role[0] in NEXT[last]:
                heapq.heappush(queue, (cost + 3, audit + "I", at, role[0], (*kept, (role, ""))))
        if at < len(rows):
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, last, kept))
            _, own, text = rows[at]
            cut = 3 * (found[at] == "t")
            for role, edit, price in ((own, "K", 0), ("user", "R", 3), ("assistant", "R", 3)):
                if found[at] not in ("b", "d") and role and role[0] in NEXT[last]:
                    heapq.heappush(queue, (cost + cut + price, audit + edit, at + 1, role[0], (*kept, (role, text))))


def numbers(rows):
    turns = [t for t, _, _ in rows if t is not None]
    starts = [role[:1] for _, role, _ in rows]
    return ((max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0), *(faults(rows).count(f) for f in "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:])))


def repaired(spark, talks):
    table = spark.createDataFrame([(i, *row, "x") for i, rows in talks.items() for row in rows], SCHEMA)
    table = table.orderBy(F.rand(1)).repartition(5)
    audits = conversations.audit_conversations(table).checkpoint()
    turns = {i: [] for i in talks}
    for row in conversations.repaired_turns(table, audits).collect():
        turns[row["conv_id"]].append((row["role"], row["text"]))
        assert row["position"] == len(turns[row["conv_id"]])
    return {r["conv_id"]: r for r in audits.collect()}, turns


def test_cheapest_repair(spark):
    rng = random.Random(6)
    texts = ["Hello.", "why?", "cut off", "  ", "", "Fine! \n", "é."]
    talks = {i: [(turn + rng.choice([0, 0, 0, 2]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                  rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}{rng.choice('.?x')}")
                 for turn in range(0, 3 * rng.randint(1, 8), 3)] for i in range(150)}
    audits, turns = repaired(spark, talks)
    for i, rows in talks.items():
        cost, audit, kept = cheapest(rows)
        assert (audits[i]["cost"], audits[i]["audit"], turns[i]) == (cost, audit, kept)
        assert tuple(audits[i][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")) == numbers(rows)


def test_nulls_and_repeated_rows(spark):
    hello, reply = ("user", "Hello."), ("assistant", "Hi")
    audits, turns = repaired(spark, {
        1: [(None, *hello), (None, *hello), (2, *reply), (2, *reply)], 2: [(1, None, None)], 3: [(None, None, "Hello.")]})
    assert (audits[1]["audit"], audits[1]["cost"], audits[1]["gaps"], turns[1]) == ("KDKD", 11, 0, [hello, reply])
    assert (audits[2]["audit"], audits[2]["blank"], turns[2]) == ("D", 1, [])
    assert (audits[3]["audit"], audits[3]["cost"]) == ("D", 4)


def test_long_and_common_conversations(spark):
    talk = [(i, "user" if i % 2 else "assistant", f"{i}.") for i in range(1, 20_001)]
    short = [(0, "user", "Same."), (1, "assistant", "Same!")]
    audits, turns = repaired(spark, {0: talk} | {i: short for i in range(1, 400)})
    assert audits[0]["cost"] == 0 and len(turns[0]) == 20_000 and audits[0]["audit"] == "K" * 20_000
    assert all(audits[i]["audit"] == "KK" and len(turns[i]) == 2 for i in range(1, 400))


def test_no_conversations(spark):
    assert repaired(spark, {}) == ({}, {})
