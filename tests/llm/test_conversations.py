"""Repair of conversations against a search through all edits, on made-up messages."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from caregraph.llm import conversations
from caregraph.llm.conversations import Message


def plain_repair(messages):
    """Cheapest edits by comparing whole strings of letters in every state, without a tree."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    def inserted(states):
        for _ in range(4):
            for s, (cost, letters, out) in list(states.items()):
                for to in follow[s].replace("s", ""):
                    new = (cost + 3, letters + "I", (*out, {"u": "user:", "a": "assistant:"}[to]))
                    states[to] = min(states.get(to, new), new)
        return states

    states = inserted({"": (0, "", ())})
    for m in messages:
        new = {}
        for s, (cost, letters, out) in states.items():
            more = 3 * (m.fault == "truncated")
            steps = [(s, (cost + 4, letters + "D", out))]
            if m.fault not in ("blank", "duplicate"):
                steps += [(to, (cost + more + 3, letters + "R", (*out, f"{'user' if to == 'u' else 'assistant'}:{m.text}"))) for to in follow[s].replace("s", "")]
                steps += [(to, (cost + more, letters + "K", (*out, f"{m.role}:{m.text}"))) for to in follow[s] if m.role[:1] == to]
            for to, path in steps:
                new[to] = min(new.get(to, path), path)
        states = inserted(new)
    return min(states[s] for s in ("", "a") if s in states)


def spoken(edits):
    return tuple(f"{e.role}:{e.message.text if e.message else ''}" for e in edits if e.kind != "D")


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(2)
    for _ in range(4000):
        said = [Message(i, rng.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]), f"t{i}",
                        rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for i in range(rng.randint(0, 14))]
        edits = list(conversations.repaired(said))
        _, letters, out = plain_repair(said)
        assert ("".join(e.kind for e in edits), spoken(edits)) == (letters, out), said


def test_edits_are_written_while_the_conversation_runs():
    """Made-up endless conversation: edits must come out long before its end, also after undecided stretches."""
    read = 0

    def said():
        nonlocal read
        for i in range(60_000):
            read += 1
            yield Message(i, ("user", "assistant")[i % 2], "x.", "blank" if i % 1000 > 900 else None)

    behind = max(read - place for place, _ in enumerate(conversations.repaired(said())))
    assert behind < 200


def plain_report(rows):
    """All columns of the report from one conversation's ``(turn, role, text)`` rows."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, said = set(), []
    for t, r, x in rows:
        marks = re.findall(r"[^\x20\x09-\x0D]", x)
        said.append(Message(t, r, x, "blank" if not marks else "duplicate" if (r, x) in seen else None if marks[-1] in ".!?" else "truncated"))
        seen.add((r, x))
    turns = {t for t, _, _ in rows if t is not None}
    cost, letters, out = plain_repair(said)
    first = [m.role[:1] for m in said]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(sum(m.fault == f for m in said) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:], strict=False)), cost, letters,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_reports_equal_plain_rule(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, *range(40)]), rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", None]),
             rng.choice([None, "", " \t", "Yes.", "No! ", "and so", "Why?", "long. " * 500, "tab\x0b"])) for _ in range(400)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"again": F.lit(1), "_n": F.lit(2)})
    want = {c: plain_report([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert {r[0]: tuple(r[1:]) for r in conversations.repair_reports(turns).collect()} == want
    edits = conversations.repair_conversations(turns).collect()
    assert {c: "".join(e.edit for e in sorted(edits, key=lambda e: e.place) if e.conv_id == c) for c in want} == {c: w[6] for c, w in want.items()}
    assert sum(e.edit != "I" for e in edits) == len(rows)
    assert conversations.repair_reports(turns.limit(0)).count() == 0
