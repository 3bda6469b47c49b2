"""Repair conversations into an optional system message and whole pairs of user and assistant messages.

The cheapest edits are found by a Viterbi search over the initial of the last role kept. Paths are
kept as a tree of edits with counts of their uses. As soon as all paths that survive share their
first edits, these are final: they leave the tree and are written. So memory follows the longest
stretch that is still undecided, not the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}

#: Costs of the edits; keeping a message is free.
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3

#: The role initial that an inserted or changed message takes after each last one ("" at the start).
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}

#: A path may take over any other one's future by an insertion and a deletion, or two insertions.
CATCH_UP = max(INSERT + DELETE, 2 * INSERT)


class Message(NamedTuple):
    """A row of a conversation and its first fault: blank, duplicate, truncated or none."""

    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit:
    """An edit after ``parent``; ``uses`` counts the later edits and the surviving paths that hold it."""

    __slots__ = ("kind", "message", "parent", "role", "uses")

    def __init__(self, kind: str, role: str | None, message: Message | None, parent: Edit | None):
        self.kind, self.role, self.message, self.parent, self.uses = kind, role, message, parent, 0


class Path(NamedTuple):
    """The best edits that end in one state. Paths of equal cost compare by ``order``, then by ``inserted``.

    ``order`` is the place of the path's edits, up to the last message read, among those of all
    paths. It decides all later comparisons of the same two, so edits aren't read again.
    """

    cost: int
    order: tuple | int
    inserted: int
    last: Edit


def hold(edit: Edit | None) -> None:
    """Add a use of an edit; with its first one it joins the tree, and so uses the edit before it."""
    while edit:
        edit.uses += 1
        edit = edit.parent if edit.uses == 1 else None


def drop(edit: Edit | None) -> None:
    """Give up a use of an edit; with its last one it leaves the tree."""
    while edit:
        edit.uses -= 1
        edit = None if edit.uses else edit.parent


def with_insertions(paths: dict[str, Path]) -> dict[str, Path]:
    """The paths, and those that go on by inserted messages where this is cheaper."""
    for state in ("", "s", "u", "a"):
        if state in paths:
            p, to = paths[state], FOLLOWS[state]
            if to not in paths or (p.cost + INSERT, p.order, p.inserted + 1) < paths[to][:3]:
                paths[to] = Path(p.cost + INSERT, p.order, p.inserted + 1, Edit("I", ROLES[to], None, p.last))
    return paths


def after_message(paths: dict[str, Path], message: Message) -> dict[str, Path]:
    """The best path to each state once ``message`` is kept, given another role or deleted."""
    best: dict[str, tuple] = {}
    for state, p in paths.items():
        steps = [("D", state, None, DELETE)]
        if message.fault not in ("blank", "duplicate"):
            more = UNFINISHED if message.fault else 0
            steps.append(("R", FOLLOWS[state], ROLES[FOLLOWS[state]], REROLE + more))
            if message.role[:1] == FOLLOWS[state] or state == "" and message.role[:1] == "s":
                steps.append(("K", message.role[:1], message.role, more))
        for kind, to, role, cost in steps:
            offer = (p.cost + cost, (p.order, "I" * p.inserted + kind), kind, role, p.last)
            if to not in best or offer[:2] < best[to][:2]:
                best[to] = offer
    limit = min(b[0] for b in best.values()) + CATCH_UP
    orders = sorted(b[1] for b in best.values())
    return {s: Path(cost, orders.index(order), 0, Edit(kind, role, message, last))
            for s, (cost, order, kind, role, last) in best.items() if cost <= limit}


def repaired(messages: Iterable[Message]) -> Iterator[Edit]:
    """The cheapest edits of a conversation in order; of several, those whose initials come first in ASCII order."""
    root = Edit("", None, None, None)
    paths: dict[str, Path] = {}

    def replace(new: dict[str, Path]) -> None:
        nonlocal paths
        for p in new.values():
            hold(p.last)
        for p in paths.values():
            drop(p.last)
        paths = new

    def decided() -> Iterator[Edit]:
        nonlocal root
        if root.uses > 1:
            return
        line, edit = [], next(iter(paths.values())).last
        while edit is not root:
            line.append(edit)
            edit = edit.parent
        while line and root.uses == 1:
            root = line.pop()
            root.parent = None
            yield root

    replace(with_insertions({"": Path(0, 0, 0, root)}))
    for message in messages:
        replace(with_insertions(after_message(paths, message)))
        yield from decided()
    replace({"end": min((paths[s] for s in ("", "a") if s in paths), key=lambda p: p[:3])})
    yield from decided()


def _messages(rows: Iterable[tuple]) -> Iterator[Message]:
    before = None
    for turn, role, text, again in rows:
        end = text.rstrip(SPACE)[-1:]
        copy = again or before == (turn, role, text)
        yield Message(turn, role, text, "blank" if not end else "duplicate" if copy else "truncated" if end not in ".!?" else None)
        before = turn, role, text


def _by_conversation(turns: DataFrame, make: Callable[[object, Iterator[Edit]], Iterator[dict]], columns: dict[str, pa.DataType],
                     schema: str) -> DataFrame:
    """What ``make`` returns for the edits of each conversation, which one task reads in order."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    copy = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    copies = (rows.groupBy(F.col("conv_id").alias("_conv"), copy.alias("_copy")).agg(F.min(place)["turn"].alias("_first"), F.count("*").alias("_n"))
              .filter("_n > 1"))
    again = F.col("_n").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_first"))
    rows = (rows.join(copies, F.col("conv_id").eqNullSafe(F.col("_conv")) & (copy == F.col("_copy")), "left")
            .select("conv_id", "turn", "role", "text", again.alias("again"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        ids = first.schema.field("conv_id").type

        def read() -> Iterator[tuple]:
            for batch in [first], batches:
                for b in batch:
                    yield from zip(*(c.to_pylist() for c in b.columns), strict=True)

        made = (row for conv, part in groupby(read(), lambda r: r[0]) for row in make(conv, repaired(_messages(r[1:] for r in part))))
        while some := list(islice(made, 2000)):
            yield pa.RecordBatch.from_pylist(some, pa.schema({"conv_id": ids} | columns))

    return rows.mapInArrow(run, StructType([rows.schema["conv_id"], *StructType.fromDDL(schema).fields]))


def _edited(conv: object, edits: Iterator[Edit]) -> Iterator[dict]:
    for place, e in enumerate(edits):
        m = e.message or Message(None, None, "", None)
        yield {"conv_id": conv, "place": place, "edit": e.kind, "fault": m.fault, "turn": m.turn, "role_before": m.role, "role": e.role, "text": m.text}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation of ``turns (conv_id, turn, role, text)``, one row each.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (an empty message inserted), in the
    order of ``place``; the repaired conversation is all rows but the deleted ones. ``fault`` is a
    message's first of: blank, duplicate (its role and text came before), truncated (it doesn't end a
    sentence). Blank messages and duplicates always go.

    Messages come in the order of their turn, a missing one first, then of role and text. A null role
    or text counts as empty; rows without a ``conv_id`` are one conversation. Other columns are not
    read. No rows give none. A conversation is read by one task, however long it is.
    """
    text, number = pa.string(), pa.int64()
    return _by_conversation(turns, _edited, {"place": number, "edit": text, "fault": text, "turn": number, "role_before": text, "role": text, "text": text},
                            "place long, edit string, fault string, turn long, role_before string, role string, text string")


def _report(conv: object, edits: Iterator[Edit]) -> Iterator[dict]:
    count = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
    audit, digest, kept = bytearray(), hashlib.sha256(), 0
    low = high = last = initial = None
    turns = 0
    for e in edits:
        audit += e.kind.encode()
        count["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[e.kind]
        if m := e.message:
            if m.fault:
                count[m.fault] += 1
            count["cost"] += UNFINISHED if m.fault == "truncated" and e.kind != "D" else 0
            count["illegal"] += initial is not None and initial + m.role[:1] not in ("su", "ua", "au")
            initial = m.role[:1]
            if m.turn is not None:
                turns += m.turn != last
                low, high, last = m.turn if low is None else low, m.turn, m.turn
        if e.kind != "D":
            digest.update(f"{chr(10) if kept else ''}{e.role}:{m.text if m else ''}".encode())
            kept += 1
    yield {"conv_id": conv, "gaps": high - low + 1 - turns if turns else 0, **count, "audit": audit.decode(), "repaired_sha256": digest.hexdigest()}


def repair_reports(turns: DataFrame) -> DataFrame:
    """What ``repair_conversations`` finds and does, one row per conversation.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` count faults; ``illegal`` counts neighbours whose roles can't follow each other.
    ``audit`` holds the edits' letters, ``cost`` their sum, and ``repaired_sha256`` is the digest of
    the repaired ``role:text`` lines. Odd rows are treated as there.
    """
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return _by_conversation(turns, _report, dict.fromkeys(names, pa.int64()) | {"audit": pa.string(), "repaired_sha256": pa.string()},
                            ", ".join(f"{n} long" for n in names) + ", audit string, repaired_sha256 string")
