"""Conversations repaired to a legal order of turns at the lowest cost, and rendered.

Legal is an optional system turn, then user and assistant in turn, the user
first. A turn may be merged into the one before, given another role, or have an
empty turn put before it; each has a cost, and dynamic programming over the
states of the legal order finds the cheapest repair of the whole conversation.

Long conversations are handled in parts. For a part it is enough to know the
lowest cost from each state before it to each state after it; these small tables
are chained per conversation, and then every part is repaired on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Roles that may follow each state; "" is the start.
NEXT = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
STATES = tuple(NEXT)
ENDS = ("user", "assistant")
MERGE, RELABEL, INSERT = 1, 2, 3
FAR = 1 << 40

#: A part of a conversation is closed once it has so many characters.
PART_CHARS = 4_000_000


def _steps(role: str | None) -> dict[str, list[tuple[int, str, str]]]:
    """Ways to take a turn of ``role`` from each state: (cost, new state, action)."""
    steps: dict[str, list[tuple[int, str, str]]] = {}
    for state in STATES:
        found: dict[str, tuple[int, str, str]] = {}
        for to in ROLES:
            relabel = 0 if to == role else RELABEL
            ways = [(relabel, to, "keep" if to == role else "relabel")] if to in NEXT[state] else []
            if to == state:
                ways.append((MERGE + relabel, to, "merge"))
            ways += [(INSERT + relabel, to, f"insert {e}") for e in NEXT[state] if to in NEXT[e]]
            if ways:
                found[to] = min(ways, key=lambda w: w[0])
        steps[state] = list(found.values())
    return steps


STEPS = {role: _steps(role) for role in (*ROLES, None)}


def lowest_costs(roles: list[str | None], entry: dict[str, int]) -> list[dict[str, tuple[int, str, str]]]:
    """For each turn: the cheapest (cost, state before, action) per state after it."""
    table, costs = [], entry
    for role in roles:
        row: dict[str, tuple[int, str, str]] = {}
        for state, cost in costs.items():
            for more, to, action in STEPS.get(role, STEPS[None])[state]:
                if to not in row or cost + more < row[to][0]:
                    row[to] = (cost + more, state, action)
        table.append(row)
        costs = {to: way[0] for to, way in row.items()}
    return table


def repair(roles: list[str | None], entry: str = "", leave: str | None = None) -> tuple[int, list[tuple[str, str]]]:
    """The lowest cost and (action, role) per turn, from one state to another or to any end."""
    table = lowest_costs(roles, {entry: 0})
    if not table:
        return 0, []
    state = leave or min((s for s in ENDS if s in table[-1]), key=lambda s: table[-1][s][0])
    cost, actions = table[-1][state][0], []
    for row in reversed(table):
        _, before, action = row[state]
        actions.append((action, state))
        state = before
    return cost, actions[::-1]


def render(texts: list[str], actions: list[tuple[str, str]], first: bool, last: bool) -> str:
    """The turns as text; parts of a conversation can be joined as they are.

    A turn is closed where the next one opens. Markers inside a text are broken
    up, so that it can't open or close a turn.
    """
    out, is_open = [], not first
    for text, (action, role) in zip(texts, actions):
        text = text.replace("<|im_", "<| im_")
        if action == "merge":
            out.append("\n" + text)
            continue
        opened = [(action.split()[1], "")] if action.startswith("insert") else []
        for name, words in [*opened, (role, text)]:
            out.append(("<|im_end|>\n" if is_open else "") + f"<|im_start|>{name}\n{words}")
            is_open = True
    return "".join([*out, "<|im_end|>\n" if last and is_open else ""])


_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_PART = "conv_id long, turn long, tie long, number int, turns array<struct<role: string, text: string>>"


def conversation_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Turns in order, gathered into parts of up to ``part_turns``.

    Rows are ranged by conversation and turn, so that one long conversation is
    spread over many tasks. (turn, tie, number) orders the parts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part: list[dict] = []
        head, number, chars = (None, None, None), 0, 0
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if part and (row["conv_id"] != head[0] or len(part) >= part_turns or chars >= PART_CHARS):
                    out.append((*head, number, part))
                    part, number, chars = [], number + 1, 0
                if not part:
                    head = (row["conv_id"], row["turn"], row["tie"])
                part.append({"role": row["role"], "text": row["text"]})
                chars += len(row["text"])
            yield table(out)
        yield table([(*head, number, part)] if part else [])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), _TURNS)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)],
            ["conv_id", "turn", "tie", "number", "turns"])

    keys = ["conv_id", "turn", "tie"]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.xxhash64("role", "text").alias("tie"), F.lower(F.trim("role")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(run, _PART)


def _chain(parts: pd.DataFrame) -> pd.DataFrame:
    """States before and after each part of one conversation, at the lowest cost."""
    parts = parts.sort_values(["turn", "tie", "number"], ignore_index=True)
    costs, table = {"": 0}, []
    for flat in parts["costs"]:
        row: dict[str, tuple[int, str]] = {}
        for i, more in enumerate(flat):
            before, after = STATES[i // len(STATES)], STATES[i % len(STATES)]
            if before in costs and more < FAR and costs[before] + more < row.get(after, (FAR,))[0]:
                row[after] = (costs[before] + more, before)
        table.append(row)
        costs = {s: c for s, (c, _) in row.items()}
    state = min((s for s in ENDS if s in costs), key=lambda s: costs[s])
    states = [state]
    for row in reversed(table):
        states.append(row[states[-1]][1])
    states.reverse()
    return parts[["conv_id", "turn", "tie", "number"]].assign(
        part=range(len(parts)), entry=states[:-1], leave=states[1:], last=[*[False] * (len(parts) - 1), True])


def repaired_conversations(turns: DataFrame, part_turns: int = 512) -> DataFrame:
    """conv_id, part, turns, cost, actions and rendered text of every conversation.

    ``turns`` has conv_id, turn, role and text. A conversation of up to
    ``part_turns`` is one row; the parts of a longer one, joined in order, are its text.
    Turns are ordered by ``turn`` (nulls first), those with equal numbers by a
    hash of their content. Null texts are empty turns, unknown and null roles
    are relabelled, repeated rows are turns like others, and rows without a
    conv_id make up one conversation.
    """
    parts = conversation_parts(turns, part_turns).checkpoint()
    key = ["conv_id", "turn", "tie", "number"]
    long = parts.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        F.col("conv_id").alias("_conv"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv"))

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = []
            for roles in batch.column("roles").to_pylist():
                ends = [lowest_costs(roles, {s: 0})[-1] for s in STATES]
                flat.append([end.get(s, (FAR,))[0] for end in ends for s in STATES])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(k) for k in key], pa.array(flat, pa.list_(pa.int64()))], [*key, "costs"])

    tables = parts.join(long, same, "left_semi").select(*key, F.col("turns.role").alias("roles")).mapInArrow(
        costs, "conv_id long, turn long, tie long, number int, costs array<long>")
    states = tables.groupBy("conv_id").applyInPandas(
        _chain, "conv_id long, turn long, tie long, number int, part int, entry string, leave string, last boolean")
    states = states.select(*[F.col(k).alias(f"_{k}") for k in key], "part", "entry", "leave", "last")
    matched = parts.join(states, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key], "left").select(
        "conv_id", "turns", F.coalesce("part", F.lit(0)).alias("part"), F.coalesce("entry", F.lit("")).alias("entry"),
        "leave", F.coalesce("last", F.lit(True)).alias("last"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                cost, actions = repair([t["role"] for t in row["turns"]], row["entry"], row["leave"])
                text = render([t["text"] for t in row["turns"]], actions, row["part"] == 0, row["last"])
                rows.append({"conv_id": row["conv_id"], "part": row["part"], "turns": len(actions), "cost": cost,
                             "actions": [a for a, _ in actions], "rendered": text})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("turns", pa.int32()), ("cost", pa.int64()),
                        ("actions", pa.list_(pa.string())), ("rendered", pa.string())])
    return matched.mapInArrow(
        run, "conv_id long, part int, turns int, cost long, actions array<string>, rendered string")
