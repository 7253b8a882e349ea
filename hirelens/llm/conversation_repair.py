"""Repairing the structure of conversations with the fewest edits.

A well-formed conversation is empty, or has user and assistant turns in
alternation that end with the assistant, after at most one system turn.  Every
turn is kept (K), given another role (R) or deleted (D), and empty turns may be
inserted (I).  A repair is the lightest derivation of a well-formed conversation:

* an item says that the first ``i`` turns are dealt with and what role may come next;
* a deduction extends an item by one edit and adds the edit's cost;
* an agenda pops items by (cost, edits so far).  An edit never makes that pair
  smaller, so an item is final when it is popped (Knuth's generalisation of
  Dijkstra's algorithm), and the search ends with the first complete item.

Among equally cheap repairs the one whose letters come first wins.  Of two of
them for the same turns none begins with the other, as further letters could
only be insertions, which cost; so the order of partial repairs carries over to
whole ones.

A conversation streams through one task in order of its turns.  Edits on which
all open items agree are settled and leave at once, so memory holds few turns
however long the conversation is.

Defined results: a null role or text counts as one space; turns without a
number come first, and turns with equal numbers are in order of role, then
text; repeated turns are duplicates, which go; conversations without an id are
one conversation; other columns are left out; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
from collections import deque
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.text import WHITE_SPACE

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
FAULTS = ("blank", "duplicate", "truncated")
# Turns that one search covers before settled edits leave.
WINDOW_TURNS = 64
_BATCH_TURNS = 2048

# What the repaired conversation holds so far: nothing, only a system turn, or a user's or an assistant's turn last.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_NEXT_ROLE = ("user", "user", "assistant", "user")
_COMPLETE = (_EMPTY, _ASSISTANT)

Items = dict[int, tuple[int, str]]


def lightest_repairs(items: Items, turns: list[tuple[str, str | None]], last: bool) -> Items:
    """The lightest (cost, edits) for each state after ``turns`` (role, fault), from the items before them.

    With ``last`` no turns follow, and only the best complete item is returned.
    """
    agenda = [(cost, edits, 0, state) for state, (cost, edits) in items.items()]
    heapify(agenda)
    final: set[tuple[int, int]] = set()
    found: Items = {}
    while agenda:
        cost, edits, i, state = heappop(agenda)
        if (i, state) in final:
            continue
        final.add((i, state))
        following = _AFTER[state][_NEXT_ROLE[state][0]]
        heappush(agenda, (cost + INSERT_COST, edits + "I", i, following))
        if i == len(turns):
            if last and state in _COMPLETE:
                return {state: (cost, edits)}
            found[state] = cost, edits
            continue
        role, fault = turns[i]
        heappush(agenda, (cost + DELETE_COST, edits + "D", i + 1, state))
        if fault in (None, "truncated"):
            kept = cost + (TRUNCATED_COST if fault else 0)
            heappush(agenda, (kept + REROLE_COST, edits + "R", i + 1, following))
            if role[:1] in _AFTER[state]:
                heappush(agenda, (kept, edits + "K", i + 1, _AFTER[state][role[:1]]))
    return found


def edited_turns(turns: Iterable[tuple]) -> Iterator[tuple]:
    """(turn, role, text, fault, edit, new_role) for the turns (turn, role, text, fault) of one conversation.

    Inserted turns have no number, role or fault, and an empty text;
    deleted ones have no new role.
    """
    items: Items = {_EMPTY: (0, "")}
    waiting: deque[tuple] = deque()
    state = _EMPTY

    def settle(edits: str) -> Iterator[tuple]:
        nonlocal state
        for edit in edits:
            if edit == "I":
                turn = (None, None, "", None)
            else:
                turn = waiting.popleft()
            role = None if edit == "D" else turn[1] if edit == "K" else _NEXT_ROLE[state]
            if role is not None:
                state = _AFTER[state][role[0]]
            yield *turn, edit, role

    window: list[tuple[str, str | None]] = []
    for turn in turns:
        waiting.append(turn)
        window.append((turn[1], turn[3]))
        if len(window) == WINDOW_TURNS:
            items = lightest_repairs(items, window, False)
            agreed = os.path.commonprefix([edits for _, edits in items.values()])
            yield from settle(agreed)
            items = {s: (cost, edits[len(agreed):]) for s, (cost, edits) in items.items()}
            window = []
    (_, edits), = lightest_repairs(items, window, True).values()
    yield from settle(edits)


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """(id, its rows without the id) for each run of equal ids in the first column; a run must be read before the next."""
    rows = (row for batch in batches for k in range(0, len(batch), _BATCH_TURNS)
            for row in zip(*[column.to_pylist() for column in batch.slice(k, _BATCH_TURNS).columns]))
    ahead = next(rows, None)

    def run(conversation: object) -> Iterator[tuple]:
        nonlocal ahead
        while ahead is not None and ahead[0] == conversation:
            yield ahead[1:]
            ahead = next(rows, None)

    while ahead is not None:
        yield ahead[0], run(ahead[0])


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == _BATCH_TURNS:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault), a conversation's turns together and in order.

    ``fault`` is the first that holds of: blank, duplicate (role and text seen
    earlier in the conversation) and truncated (ends without a full stop,
    exclamation or question mark).
    """
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    end = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    seen = F.expr("row_number() over (partition by conv_id, role, text order by turn)") > 1
    fault = (F.when(end == "", "blank").when(seen, "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    # One exchange by conversation serves the window and the order of turns.
    return (rows.repartition("conv_id").select("*", fault.alias("fault"))
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (conv_id, turn, role, text) and every inserted one, with its edit.

    Columns: conv_id, position (from 0, in order), turn, role, text, fault,
    edit (K, R, D or I) and new_role, which is null for deleted turns.  The
    repaired conversations are the rows with a new role.  A conversation's rows
    are in order within one partition.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field(0), ("position", pa.int64()), ("turn", pa.int64()), *[
            (c, pa.string()) for c in ("role", "text", "fault", "edit", "new_role")]])
        stream = (batch for part in ((first,), batches) for batch in part)
        yield from _batches(((conversation, k, *row) for conversation, found in _conversations(stream)
                             for k, row in enumerate(edited_turns(found))), schema)

    return ordered_turns(turns).mapInArrow(
        run, f"conv_id {kind}, position bigint, turn bigint, role string, text string, fault string, edit string, new_role string")


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repaired_turns``: its faults, and what the repair did.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count turns by fault; ``illegal``
    counts neighbouring turns whose roles may not follow each other; ``cost`` is
    the repair's, ``audit`` its edits in order.  ``repaired_sha256`` is the hash
    of the repaired ``role:text`` lines.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    counts = ("gaps", *FAULTS, "illegal", "cost")

    def report(turns: Iterator[tuple]) -> tuple:
        n = dict.fromkeys(counts, 0)
        edits: list[str] = []
        digest = hashlib.sha256()
        number = before = None
        line_break = b""
        for _, turn, role, text, fault, edit, new_role in turns:
            edits.append(edit)
            n["cost"] += {"K": 0, "R": REROLE_COST, "D": DELETE_COST, "I": INSERT_COST}[edit]
            if edit != "I":
                if fault:
                    n[fault] += 1
                    n["cost"] += TRUNCATED_COST if fault == "truncated" and edit != "D" else 0
                if turn is not None:
                    n["gaps"] += max(0, turn - number - 1) if number is not None else 0
                    number = turn
                n["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
            if new_role is not None:
                digest.update(line_break + f"{new_role}:{text}".encode())
                line_break = b"\n"
        return *n.values(), "".join(edits), digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field(0), *[(c, pa.int64()) for c in counts],
                            ("audit", pa.string()), ("repaired_sha256", pa.string())])
        stream = (batch for part in ((first,), batches) for batch in part)
        yield from _batches(((conversation, *report(found)) for conversation, found in _conversations(stream)), schema)

    return repaired.mapInArrow(run, f"conv_id {kind}, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired_sha256 string")
