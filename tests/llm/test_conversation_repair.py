"""Conversation repair against a table of all partial repairs; all turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from hirelens.llm.conversation_repair import WINDOW_TURNS, edited_turns, repair_report, repaired_turns

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string"


def fault_names(turns):
    seen, found = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def best_repair(turns, faults):
    """(cost, edits, repaired turns), filled in from the last turn backwards for every state."""
    best = {}

    def offer(i, state, *repair):
        if (i, state) not in best or repair[:2] < best[i, state][:2]:
            best[i, state] = repair
            return True

    for i in range(len(turns), -1, -1):
        for state, after in FOLLOWS.items():
            if i == len(turns):
                if state in ("", "a"):
                    offer(i, state, 0, "", ())
                continue
            _, role, text = turns[i]
            if (i + 1, state) in best:
                cost, edits, rest = best[i + 1, state]
                offer(i, state, cost + 4, "D" + edits, rest)
            if faults[i] in (None, "truncated"):
                extra = 3 if faults[i] else 0
                for new in after:
                    if (i + 1, new) in best:
                        cost, edits, rest = best[i + 1, new]
                        if role[:1] == new:
                            offer(i, state, cost + extra, "K" + edits, ((role, text), *rest))
                        if new in ROLES:
                            offer(i, state, cost + extra + 3, "R" + edits, ((ROLES[new], text), *rest))
        changed = True
        while changed:
            changed = False
            for state, after in FOLLOWS.items():
                for new in after:
                    if new in ROLES and (i, new) in best:
                        cost, edits, rest = best[i, new]
                        changed |= bool(offer(i, state, cost + 3, "I" + edits, ((ROLES[new], ""), *rest)))
    return best[0, ""]


def random_turns(rng, n):
    roles = ["user", "assistant", "system", "tool", " "]
    return [(k, rng.choices(roles, (6, 6, 2, 1, 1))[0], rng.choice(["Yes.", "No", "", f"Line {k}.", f"Part {k}"])) for k in range(n)]


def test_every_repair_is_the_cheapest_and_first_in_order():
    rng = random.Random(5)
    for n in [*range(9)] * 60 + [WINDOW_TURNS - 1, WINDOW_TURNS, WINDOW_TURNS + 1, 5 * WINDOW_TURNS]:
        turns = random_turns(rng, n)
        faults = fault_names(turns)
        rows = list(edited_turns((*t, f) for t, f in zip(turns, faults)))
        _, edits, repaired = best_repair(turns, faults)
        assert "".join(r[4] for r in rows) == edits
        assert tuple((r[5], r[2]) for r in rows if r[5]) == repaired


def test_report_matches_the_table_of_repairs(spark):
    rng = random.Random(8)
    talks = {c: random_turns(rng, n) for c, n in enumerate([1, 2, 3, 5, 8, 130])}
    rows = [(c, *t) for c, turns in talks.items() for t in turns]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in repair_report(repaired_turns(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got.keys() == talks.keys()
    for c, turns in talks.items():
        faults = fault_names(turns)
        cost, edits, repaired = best_repair(turns, faults)
        text = "\n".join(f"{role}:{text}" for role, text in repaired)
        assert (got[c].cost, got[c].audit, got[c].repaired_sha256) == (cost, edits, hashlib.sha256(text.encode()).hexdigest())
        assert [got[c][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]


def test_odd_turns(spark):
    rows = [
        (1, None, "user", "First?"), (1, 4, "assistant", "Then."), (1, 4, "assistant", "Then."), (1, 9, None, None),  # null turn, copy, nulls
        (None, 1, "user", "Who?"), (None, 2, "assistant", "x" * 300_000 + "."),
        (3, None, "system", "Only."),
    ]
    table = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA + ", position string")
    got = {r.conv_id: r for r in repair_report(repaired_turns(table)).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].illegal, got[1].cost, got[1].audit) == (4, 1, 1, 2, 8, "KKDD")
    assert (got[None].cost, got[None].audit, got[None].gaps) == (0, "KK", 0)
    assert (got[3].cost, got[3].audit) == (4, "D")
    assert got[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert repair_report(repaired_turns(table.where("false"))).collect() == []
