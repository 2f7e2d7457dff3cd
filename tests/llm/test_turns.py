"""Repair of conversations against trying every sequence of edits. All turns are made up for the tests."""

import functools
import random
import re

from pyspark.sql import functions as F

from statline.llm.turns import edit_cost, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, copy int, edit string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND = re.compile(r"(s?(ua)+)?")


def least_edits(turns):
    """(cost, edits) for turns given as (initial, must go, truncated), ties to the alphabetically first."""
    @functools.cache
    def rest(i, last, inserted):
        ways = []
        if i == len(turns):
            if last in ("", "a"):
                ways.append((0, ""))
        else:
            initial, must_go, truncated = turns[i]
            after = lambda edit, cost, role: (lambda r: ways.append((cost + r[0], edit + r[1])))(rest(i + 1, role, 0))
            after("D", 3, last)
            if not must_go:
                if initial and initial in NEXT[last]:
                    after("K", truncated, initial)
                after("R", 2 + truncated, "a" if last == "u" else "u")
        if inserted < 3:
            cost, edits = rest(i, "a" if last == "u" else "u", inserted + 1)
            ways.append((2 + cost, "I" + edits))
        return min(ways, default=(999, ""))
    return rest(0, "", 0)


def expected(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""))
    seen, faults = set(), []
    for _, role, text in turns:
        words = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, edits = least_edits(tuple(((t[1] or "")[:1], f in ("blank", "duplicate"), int(f == "truncated")) for t, f in zip(turns, faults)))
    return cost, edits, [f for f in faults if f]


def test_edits_equal_an_exhaustive_search(spark):
    chance = random.Random(4)
    texts = ["Yes.", "No!", "Cut off", "", " \n", None, "Why?\n", "Fine. ", "a" * 5000 + "."]
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "", None, "sys"]
    conversations = {c: [(chance.choice([None, *range(9)]), chance.choice(roles), chance.choice(texts) if chance.random() < 0.4 else f"{k}.")
                         for k in range(chance.randrange(1, 13))] for c in range(300)}
    conversations[None] = [(1, "user", "Hello."), (1, "user", "Hello."), (2, "assistant", "Hi.")]
    conversations[777] = [(k, "user" if k % 2 == 0 else "assistant", f"{k}." if k % 50 else f"{k}") for k in range(25_000)]
    rows = [(c, *turn, 1, "e") for c, turns in conversations.items() for turn in turns]
    chance.shuffle(rows)
    repaired = repair_turns(spark.createDataFrame(rows, SCHEMA).repartition(3)).withColumn("cost", edit_cost()).orderBy("conv_id", "place").collect()
    found = {}
    for row in repaired:
        found.setdefault(row["conv_id"], []).append(row)
    assert found.keys() == conversations.keys()
    for c, edits in found.items():
        assert [e["place"] for e in edits] == list(range(len(edits)))
        assert SOUND.fullmatch("".join(e["role"][0] for e in edits if e["edit"] != "D"))
        assert sum(e["edit"] != "I" for e in edits) == len(conversations[c])
        if c == 777:
            assert (sum(e["cost"] for e in edits), {e["edit"] for e in edits}) == (500, {"K"})
            continue
        cost, letters, faults = expected(conversations[c])
        assert (sum(e["cost"] for e in edits), "".join(e["edit"] for e in edits)) == (cost, letters), conversations[c]
        assert [e["fault"] for e in edits if e["fault"]] == faults


def test_edits_change_only_what_they_name(spark):
    turns = [(1, 1, "assistant", "First."), (1, 2, "assistant", "Second."), (1, 3, "user", "Third."), (1, 5, "user", "")]
    rows = repair_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy("place").collect()
    assert [(r["edit"], r["turn"], r["role"], r["text"], r["misplaced"]) for r in rows] == [
        ("R", 1, "user", "First.", False), ("K", 2, "assistant", "Second.", True), ("K", 3, "user", "Third.", False),
        ("D", 5, "user", "", True), ("I", None, "assistant", "", False)]


def test_no_turns(spark):
    assert repair_turns(spark.createDataFrame([], SCHEMA)).where(F.col("edit") == "K").count() == 0
