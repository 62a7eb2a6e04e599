"""Conversation repair against a search through all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re

from flowcube.llm import structure

TURNS = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """Cost, initials and result of the best edits, found by trying all of them."""
    best = None

    def go(i, cost, edits, out):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] if r[:1] in ("s", "u", "a") else "?" for r, _ in out)):
            best = min(best or (cost, edits, out), (cost, edits, out))
        if len(out) < len(rows) + 2:
            for role in ("user", "assistant"):
                go(i, cost + 3, edits + "I", [*out, (role, "")])
        if i < len(rows):
            role, text, fault = rows[i]
            go(i + 1, cost + 4, edits + "D", out)
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                go(i + 1, cost + more, edits + "K", [*out, (role, text)])
                for new in ("user", "assistant"):
                    go(i + 1, cost + more + 3, edits + "R", [*out, (new, text)])

    limit = 4 * len(rows)
    best = (limit, "D" * len(rows), [])
    go(0, 0, "", [])
    return best


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        last = text.rstrip(structure.WHITESPACE)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(1)
    rows = []
    for conv in (*range(160), None):
        for turn in sorted(rng.sample(range(9), rng.randint(1, 5))):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice([f"Well {turn}.", f"Well {turn}.\n", f"And {turn}", "Same!", "", " \t", None])
            rows += [(conv, rng.choice([turn] * 9 + [None]), role, text)] * rng.choice([1, 1, 1, 2])
    edits = structure.repair_structure(spark.createDataFrame(rows, TURNS).repartition(5))
    got = {r.conv_id: r for r in structure.summarize_repairs(edits).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        own = sorted((x[1:] for x in rows if x[0] == conv), key=lambda x: (x[0] is not None, x[0] or 0, x[1] or " ", x[2] or " " if x[2] != "" else ""))
        marked = faults(own)
        cost, audit, out = cheapest(marked)
        assert (r.cost, r.audit) == (cost, audit), (own, r)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
        turns = [t for t, _, _ in own if t is not None]
        assert r.gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        kinds = [f for _, _, f in marked]
        assert (r.blank, r.duplicate, r.truncated) == tuple(kinds.count(k) for k in ("blank", "duplicate", "truncated"))
        initials = [role[:1] for role, _, _ in marked]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    assert structure.repair_structure(spark.createDataFrame([], TURNS)).count() == 0


def plain_viterbi(rows):
    """The best edits with whole texts of initials for every survivor."""
    ways = {0: (0, "")}
    for role, _, fault in rows:
        after = {}
        for state, (cost, text) in ways.items():
            for to, price, initials in structure._MOVES[role[:1], fault][state]:
                after[to] = min(after.get(to, (1 << 60, "")), (cost + price, text + initials))
        ways = after
    return min((cost + 3 * n, text + "I" * n) for state, n in ((0, 0), (1, 2), (2, 1), (3, 0)) if state in ways for cost, text in [ways[state]])


def test_long_conversations_settle_as_they_go():
    rng = random.Random(2)
    for odd in (0.05, 0.5, 1.0):
        rows = []
        for i in range(3_000):
            role = rng.choice(["user", "assistant", "system"]) if rng.random() < odd else ("user", "assistant")[i % 2]
            rows.append((role, f"{i}.", rng.choice([None, None, "truncated", "duplicate"]) if rng.random() < odd else None))
        repair, out, most = structure.Repair(1), [], 0
        for i, (role, text, fault) in enumerate(rows):
            out += repair.add(i, role, text, fault)
            most = max(most, len(repair.open))
        out += repair.finish()
        letters = {"keep": "K", "relabel": "R", "delete": "D", "insert": "I"}
        assert (sum(r[-1] for r in out), "".join(letters[r[2]] for r in out)) == plain_viterbi([(r, t, f) for r, t, f in rows])
        assert most < 500
        assert re.fullmatch("(s?(ua)+)?", "".join(r[6][0] for r in out if r[6] is not None))


def test_rows_that_never_settle_stay_exact():
    # Every row needs another role, and leaving out the first one costs the same as leaving out the last.
    repair, rows = structure.Repair(1), [("", f"{i}.", None) for i in range(2_001)]
    out = [e for i, row in enumerate(rows) for e in repair.add(i, *row)] + repair.finish()
    letters = {"keep": "K", "relabel": "R", "delete": "D", "insert": "I"}
    assert (sum(r[-1] for r in out), "".join(letters[r[2]] for r in out)) == plain_viterbi(rows)
