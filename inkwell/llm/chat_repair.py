"""Chat transcripts repaired at minimum cost into a legal order of turns.

Legal is: an optional system turn, then user and assistant in turn, an assistant
last. Dynamic programming over these states chooses, turn by turn, to append it,
merge it into the turn before, relabel it, or insert an empty turn ahead of it.

The cost of a stretch of turns is a small matrix from state to state, and matrices
of consecutive stretches combine. So a very long conversation is repaired in parts:
the matrices fix the states at the cuts, then every part is repaired on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from inkwell.llm.common import broadcast_if_small, stored
from inkwell.session import ship_package

ROLES = ("start", "system", "user", "assistant")
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, INSERT, RELABEL, NAME = 1.0, 2.0, 3.0, 0.5
END = 3


class Step(NamedTuple):
    cost: float
    inserted: tuple[int, ...]
    merged: bool


def _steps(role: int) -> dict[tuple[int, int], Step]:
    """The cheapest way to take a turn of ``role`` (0: unknown) from one state to another."""
    best: dict[tuple[int, int], Step] = {}
    for before in range(4):
        options = [(before, Step(MERGE, (), True))] if before else []
        for first in NEXT[before]:
            options.append((first, Step(0, (), False)))
            for second in NEXT[first]:
                options.append((second, Step(INSERT, (first,), False)))
        for after, step in options:
            change = 0 if after == role else RELABEL if role else NAME
            step = step._replace(cost=step.cost + change)
            if (before, after) not in best or step < best[before, after]:
                best[before, after] = step
    return best


STEPS = [_steps(role) for role in range(4)]
MATRIX = np.array([[[STEPS[r][a, b].cost if (a, b) in STEPS[r] else np.inf for b in range(4)] for a in range(4)]
                   for r in range(4)])


def closing(state: int) -> tuple[int, ...]:
    """Empty turns to insert after the last turn so that an assistant ends."""
    return {0: (), 1: (2, 3), 2: (3,), 3: ()}[state]


CLOSING_COST = np.array([INSERT * len(closing(s)) for s in range(4)])


def stretch_cost(roles: list[int]) -> np.ndarray:
    """Least cost from each state before the turns to each state after them."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + MATRIX[role][None, :, :]).min(axis=1)
    return total


def cheapest_states(matrices: list[np.ndarray], entry: int = 0, leave: int | None = None) -> list[int]:
    """The states along the cheapest path, ``entry`` first. It ends in ``leave``, or in
    the state that is cheapest to close the conversation from."""
    costs, back = np.full(4, np.inf), []
    costs[entry] = 0
    for matrix in matrices:
        options = costs[:, None] + matrix
        back.append(options.argmin(axis=0))
        costs = options.min(axis=0)
    states = [int((costs + CLOSING_COST).argmin()) if leave is None else leave]
    for before in reversed(back):
        states.append(int(before[states[-1]]))
    return states[::-1]


def repair(roles: list[int], entry: int = 0, leave: int | None = None) -> list[tuple[int, Step]]:
    """(new role, step) for each turn of a stretch between two states."""
    states = cheapest_states([MATRIX[r] for r in roles], entry, leave)
    return [(after, STEPS[role][before, after]) for role, before, after in zip(roles, states, states[1:])]


def render(texts: list[str | None], turns: list[tuple[int, Step]], entry: int = 0, ends: bool = True) -> str:
    """The repaired turns between role markers; parts of one conversation simply follow
    each other. Markers that stand in a text are broken up, so they stay text."""
    out: list[str] = []
    is_open = entry != 0

    def begin(role: int) -> None:
        nonlocal is_open
        out.append(("\n<|end|>\n" if is_open else "") + f"<|{ROLES[role]}|>\n")
        is_open = True

    for text, (role, step) in zip(texts, turns):
        for empty in step.inserted:
            begin(empty)
        if step.merged:
            out.append("\n")
        else:
            begin(role)
        out.append((text or "").replace("<|", "< |"))
    if ends and turns:
        for empty in closing(turns[-1][0]):
            begin(empty)
        out.append("\n<|end|>\n")
    return "".join(out)


def _sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Runs of equal (conversation, lone, part) in sorted batches, without rows that
    repeat the one before them."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    for key, run in groupby(rows(), key=lambda r: r[:3]):
        turns: list[tuple] = []
        for row in run:
            if not turns or row[3:5] != turns[-1][3:5]:
                turns.append(row)
        yield key, turns


def _part_states(ordered: DataFrame, partitioned: tuple[str, ...]) -> DataFrame:
    """(conversation, part, entry, leave) for the parts of conversations that have
    several; ``leave`` is NULL for the last part."""
    spans = ordered.groupBy("conversation").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b")
    spans = broadcast_if_small(stored(ordered.sparkSession, spans.select("conversation"), "long-conversations"))
    slim = ordered.select("conversation", "lone", "part", "at", "tie", "role").join(spans, "conversation")

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conversation, _, part), turns in _sorted_groups(batches):
            matrix = stretch_cost([t[5] for t in turns]).ravel().tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([conversation], kind), pa.array([part], pa.int64()), pa.array([matrix], pa.list_(pa.float64()))],
                ["conversation", "part", "costs"])

    def chain(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        states = cheapest_states([np.reshape(c, (4, 4)) for c in parts["costs"]])
        leave = [*states[1:-1], None]
        return pd.DataFrame({"conversation": parts["conversation"], "part": parts["part"],
                             "entry": states[:-1], "leave": pd.array(leave, "Int32")})

    name = ordered.schema["conversation"].dataType.simpleString()
    kind = to_arrow_type(ordered.schema["conversation"].dataType)
    return (slim.repartition(*partitioned).sortWithinPartitions(*partitioned, "at", "tie")
            .mapInArrow(costs, f"conversation {name}, part long, costs array<double>")
            .groupBy("conversation").applyInPandas(chain, f"conversation {name}, part long, entry int, leave int"))


def repair_conversations(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text", part_turns: int = 512) -> DataFrame:
    """One row per conversation: ``conversation``, ``text`` (rendered), ``turns``, ``merged``,
    ``relabelled``, ``inserted``.

    Long conversations are repaired in parts of ``part_turns`` turn numbers, which are then
    joined. Turns of one number are ordered by a hash; a row that is repeated exactly counts once. A NULL
    turn number counts as 0. Unknown and NULL roles take the role that fits best.
    A row without a conversation id is a conversation of its own. NULL texts are empty.
    """
    ship_package(turns.sparkSession)
    number = F.coalesce(F.col(turn_col), F.lit(0)).cast("long")
    role = F.lower(F.trim(F.col(role_col)))
    tie = F.xxhash64(role_col, text_col)
    ordered = turns.select(
        F.col(conversation_col).alias("conversation"),
        F.when(F.col(conversation_col).isNull(), F.xxhash64(turn_col, tie)).alias("lone"),
        F.floor(number / part_turns).alias("part"), number.alias("at"), tie.alias("tie"),
        F.coalesce(F.array_position(F.array(*map(F.lit, ROLES[1:])), role), F.lit(0)).cast("int").alias("role"),
        F.col(text_col).alias("text"))
    keys = ("conversation", "lone", "part")
    states = broadcast_if_small(stored(turns.sparkSession, _part_states(ordered, keys), "part-states"))
    located = (ordered.join(states, ["conversation", "part"], "left")
               .select(*keys, "at", "tie", "role", "text", "entry", "leave"))
    kind = to_arrow_type(ordered.schema["conversation"].dataType)
    names = [*keys, "text", "turns", "merged", "relabelled", "inserted"]
    kinds = [kind, pa.int64(), pa.int64(), pa.string(), *[pa.int64()] * 4]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        for (conversation, lone, part), rows in _sorted_groups(batches):
            roles, entry, leave = [r[5] for r in rows], rows[0][7] or 0, rows[0][8]
            repaired = repair(roles, entry, leave)
            extra = closing(repaired[-1][0]) if leave is None else ()
            done.append((conversation, lone, part, render([r[6] for r in rows], repaired, entry, leave is None), len(rows),
                         sum(step.merged for _, step in repaired),
                         sum(new != old for (new, _), old in zip(repaired, roles)),
                         sum(len(step.inserted) for _, step in repaired) + len(extra)))
            if len(done) == 256:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
                done = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)

    schema = ordered.select(*keys, "text").schema
    for name in names[4:]:
        schema = schema.add(name, "long")
    parts = located.repartition(*keys).sortWithinPartitions(*keys, "at", "tie").mapInArrow(write, schema)
    in_order = F.array_sort(F.collect_list(F.struct("part", "text")))
    return parts.groupBy("conversation", "lone").agg(
        F.array_join(F.transform(in_order, lambda p: p["text"]), "").alias("text"), *[F.sum(n).alias(n) for n in names[4:]]).drop("lone")
