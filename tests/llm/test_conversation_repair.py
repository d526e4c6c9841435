"""Repairs of small made-up conversations against a search over all repairs."""

import heapq
import random
import re

import pytest

from revpulse.llm.conversation_repair import plan_repairs, repair_report, repair_turns

TURNS = "conv_id bigint, turn bigint, role string, text string, audit string"
WHITE = " \t\n\x0b\x0c\r"


def faults_of(turns):
    seen, faults = set(), []
    for role, text in turns:
        bare = text.rstrip(WHITE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest(turns):
    """Try repairs in the order of cost and letters until one gives a whole conversation."""
    faults = faults_of(turns)
    waiting, seen = [(0, "", 0, ())], set()
    while waiting:
        cost, audit, place, made = heapq.heappop(waiting)
        roles = "".join(role[:1] for role, _ in made)
        state = (place, roles[-1:], roles == "s")
        if state in seen:
            continue
        seen.add(state)
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, made
        for role in ("user", "assistant"):
            if re.fullmatch("s?(ua)*u?", roles + role[0]):
                heapq.heappush(waiting, (cost + 3, audit + "I", place, (*made, (role, ""))))
        if place == len(turns):
            continue
        role, text = turns[place]
        heapq.heappush(waiting, (cost + 4, audit + "D", place + 1, made))
        if faults[place] in ("blank", "duplicate"):
            continue
        more = 3 * (faults[place] == "truncated")
        for letter, new in (("K", role), ("R", "user"), ("R", "assistant")):
            if re.fullmatch("s?(ua)*u?", roles + new[:1]) and new:
                heapq.heappush(waiting, (cost + more + 3 * (letter == "R"), audit + letter, place + 1, (*made, (new, text))))


def made_up(rng, most):
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", "sales"]
    texts = ["Yes.", "No!", "Perhaps", " \n", "", "Why?\t", "And then", "So it is."] + [f"Number {i}." for i in range(20)]
    return [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, most))]


@pytest.mark.parametrize("chunk", [1, 3, 256])
def test_equals_search(spark, chunk):
    rng = random.Random(chunk)
    conversations = {c: made_up(rng, 14) for c in range(80)}
    conversations[99] = made_up(rng, 60)
    rows = [(c, i * (1 + (c == 7)), *turn, "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS)
    plan = plan_repairs(turns, chunk)
    repaired = {}
    for r in sorted(repair_turns(turns, plan, chunk).collect()):
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    report = {r["conv_id"]: r for r in repair_report(plan).collect()}
    assert set(report) == set(conversations)
    for c, given in conversations.items():
        cost, audit, made = cheapest(given)
        row, faults = report[c], faults_of(given)
        assert (row["cost"], row["audit"], repaired.get(c, [])) == (cost, audit, list(made)), given
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(given, given[1:]))
        assert row["gaps"] == (len(given) - 1 if c == 7 else 0)


def test_odd_turns(spark):
    """NULL turns come first, repeated rows are repeats, and rows without a conversation count nowhere."""
    rows = [(1, 2, "assistant", "b.", "x"), (1, None, "user", "a.", "x"), (1, 2, "assistant", "b.", "x"), (None, 1, "user", "a.", "x"), (2, None, None, None, "x")]
    turns = spark.createDataFrame(rows, TURNS)
    found = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["cost"], r["audit"]) for r in repair_report(plan_repairs(turns)).collect()}
    assert found == {1: (0, 0, 1, 4, "KKD"), 2: (0, 1, 0, 4, "D")}
    empty = plan_repairs(turns.limit(0))
    assert repair_report(empty).count() == repair_turns(turns.limit(0), empty).count() == 0
