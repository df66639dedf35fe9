"""Conversation repair against a search through all edits."""

import hashlib
import random
import re

import pytest

from loomkit.llm import conversations as repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit int"
BLANKS = " \t\n\v\f\r"


def cheapest(turns):
    """Least (cost, audit, repaired) of all edits of (role, text, fault)."""
    best = [None]

    def go(i, cost, audit, kept):
        if best[0] and cost > best[0][0]:
            return
        initials = "".join(role[:1] for role, _ in kept)
        if i == len(turns):
            if re.fullmatch("(s?(ua)+)?", initials):
                best[0] = min(best[0] or (99, ""), (cost, audit, kept))
        else:
            role, text, fault = turns[i]
            go(i + 1, cost + 2, audit + "D", kept)
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if role:
                    go(i + 1, cost + extra, audit + "K", [*kept, (role, text)])
                for new in ("user", "assistant"):
                    go(i + 1, cost + extra + 1, audit + "R", [*kept, (new, text)])
        for new in ("user", "assistant"):
            go(i, cost + 5, audit + "I", [*kept, (new, "")])

    best[0] = (2 * len(turns), "D" * len(turns), [])
    go(0, 0, "", [])
    return best[0]


def expected(rows):
    rows = sorted(
        ((turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in rows),
        key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest()),
    )
    seen, turns = set(), []
    for _, role, text in rows:
        visible = text.rstrip(BLANKS)
        fault = "" if visible[-1:] in (".", "!", "?") else "truncated"
        turns.append((role, text, "blank" if not visible else "duplicate" if (role, text) in seen else fault))
        seen.add((role, text))
    numbers = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    count = [sum(fault == kind for _, _, fault in turns) for kind in ("blank", "duplicate", "truncated")]
    initials = [role[:1] for role, _, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, kept = cheapest(turns)
    text = "\n".join(f"{role}:{text}" for role, text in kept)
    return (gaps, *count, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_search_through_all_edits(spark, seed):
    # Turns made up for this test.
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool", "pairs"]
    texts = ["Fine.", "Well?", "Good! ", "cut off", "é.", "", " \n", None, "a ", "So.\x85"]
    rows = []
    for conv in range(150):
        for i in range(rng.randrange(1, 6)):
            text = rng.choice(texts) if rng.random() < 0.5 else f"Text {i}."
            rows.append((conv, rng.choice([i, i, i, i + 1, None]), rng.choice(roles), text, 1))
    found = repair.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.range(152).withColumnRenamed("id", "conv_id"))
    found = {r[0]: tuple(r[1:]) for r in found.collect()}
    for conv in range(152):
        assert found[conv] == expected([r[1:4] for r in rows if r[0] == conv]), [r for r in rows if r[0] == conv]


def test_repaired_turns_come_in_order(spark):
    # Turns made up for this test.
    rows = [(1, 3, "user", "And you?", 0), (1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hello.", 0), (1, 2, "user", "Hi!", 0), (2, 0, "user", "", 0)]
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = repair.plan_repairs(turns)
    assert {r.conv_id: (r.cost, r.audit) for r in plans.collect()} == {1: (3, "KDKR"), 2: (2, "D")}
    assert [tuple(r) for r in repair.apply_repairs(turns, plans).orderBy("position").collect()] == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "And you?"),
    ]


def test_long_conversation(spark):
    turns = spark.range(200_000).selectExpr("7L AS conv_id", "id AS turn", "'user' AS role", "concat('Text ', id, '.') AS text")
    found = repair.repair_report(turns, turns).collect()
    assert [(r.cost, len(r.audit), r.audit[:4], r.illegal) for r in found] == [(100_000, 200_000, "KRKR", 199_999)]


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair.repair_report(empty, empty).count() == 0
