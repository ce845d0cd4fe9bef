"""Cheapest repairs against a search over all edits.  All turns are made up."""

from __future__ import annotations

import itertools
import random
import re

from playmart.llm.turn_repair import COSTS, EditTree, apply_edits, cheapest_edits, first_faults, repair_conversations


def all_edits(turns, most_inserts=2):
    """Cost and audit of the best edits, from every combination of them."""
    found = []
    inserts = [""] + ["I" * k for k in range(1, most_inserts + 1)]
    for edits in itertools.product("DKR", repeat=len(turns)):
        for gaps in itertools.product(inserts, repeat=len(turns) + 1):
            audit = gaps[0] + "".join(e + g for e, g in zip(edits, gaps[1:]))
            cost = sum(COSTS[e] for e in audit)
            kept = [(t, e) for t, e in zip(turns, edits) if e != "D"]
            if any(fault in ("blank", "duplicate") for (_, fault), _ in kept):
                continue
            cost += 5 * sum(fault == "truncated" for (_, fault), _ in kept)
            # An edited turn can take either speaker.
            rest, choices = iter(turns), []
            for e in audit:
                initial = None if e == "I" else next(rest)[0]
                if e != "D":
                    choices.append([initial] if e == "K" else ["u", "a"])
            if any(re.fullmatch("(s?(ua)+)?", "".join(roles)) for roles in itertools.product(*choices)):
                found.append((cost, audit))
    return min(found)


def test_equals_search_over_all_edits():
    rng = random.Random(11)
    for size, count in ((0, 1), (1, 12), (2, 40), (3, 30)):
        for _ in range(count):
            turns = [(rng.choice("suuaax "), rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(size)]
            assert cheapest_edits(turns) == all_edits(turns), turns


def test_edit_lists_compare_like_strings():
    rng = random.Random(5)
    tree, texts = EditTree(), [""]
    for _ in range(1500):
        parent = max(0, len(texts) - 1 - int(rng.expovariate(0.4)))
        tree.add(parent, edit := rng.choice("DK"))
        texts.append(texts[parent] + edit)
    for _ in range(3000):
        (x, e), (y, f) = [(rng.randrange(len(texts)), rng.choice("DIKR")) for _ in range(2)]
        a, b = texts[x] + e, texts[y] + f
        if not a.startswith(b) and not b.startswith(a):
            assert tree.before(x, e, y, f) == (a < b)
    assert all(tree.text(n) == t for n, t in enumerate(texts))


def test_equal_hashes_are_proven():
    tree = EditTree()
    x, y = tree.add(0, "D"), tree.add(0, "K")
    tree.hashes[x] = tree.hashes[y]
    assert not tree.equal(x, y) and tree.before(x, "K", y, "D")


def test_faults_and_edits():
    turns = [("user", "Hi."), ("user", "Hi."), ("assistant", "Half a"), ("assistant", " \t"), ("user", "漢字！"), ("assistant", "Yes! \n")]
    assert first_faults(turns) == [None, "duplicate", "truncated", "blank", "truncated", None]
    assert apply_edits(turns, "KDDDDK") == [("user", "Hi."), ("assistant", "Yes! \n")]
    assert apply_edits(turns, "KDRDKI") == [("user", "Hi."), ("assistant", "Half a"), ("user", "漢字！"), ("assistant", "")]


def test_conversations(spark):
    rows = [
        (1, 0, "user", "Who?", "x"), (1, 1, "assistant", "Me.", "x"),
        (2, 5, "assistant", "B.", "x"), (2, None, "user", "A.", "x"), (2, 8, "user", "Cut", "x"),
        (3, None, None, None, "x"),
        (None, 1, "system", "Be brief.", "x"), (None, 2, "system", "Be brief.", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, cost string")
    got = {r.conv_id: r[1:] for r in repair_conversations(turns).collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KK", [("user", "Who?"), ("assistant", "Me.")])
    assert got[2] == (2, 0, 0, 1, 0, 2, "KKD", [("user", "A."), ("assistant", "B.")])
    assert got[3] == (0, 1, 0, 0, 0, 2, "D", [])
    assert got[None] == (0, 0, 1, 0, 1, 4, "DD", [])
    assert repair_conversations(turns.limit(0)).count() == 0


def test_very_long_conversation():
    n = 20_000
    turns = [("u" if k % 2 == 0 else "a", None) for k in range(n)]
    assert cheapest_edits(turns) == (0, "K" * n)
    # All turns are the user's, so every second one changes hands.
    assert cheapest_edits([("u", None)] * n) == (n // 2, "KR" * (n // 2))
