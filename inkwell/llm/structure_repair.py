"""Repair of the structure of conversations: which turns to keep, relabel, delete or add.

A turn is reduced to one symbol, its role and its first fault, and a conversation to the
string of its symbols. A sound conversation is empty, or an optional system turn followed
by pairs of a user and an assistant turn. The cheapest way to a sound end depends only on
the symbols still to come and on the state of that grammar, so conversations that end
alike share the work: the distinct strings are sorted from their ends, which puts equal
endings next to each other, and each ending is a node whose costs are computed once.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm.common import SPACE, stored
from inkwell.session import ship_package

ROLES = "sua"  # initials of system, user and assistant; any other role is "-"
FAULTS = ("none", "blank", "duplicate", "truncated")
SYMBOLS = "abcdefghijklmnop"  # role by role, each with the four faults
TURN_OF = {symbol: ((ROLES + "-")[i // 4], FAULTS[i % 4]) for i, symbol in enumerate(SYMBOLS)}

# Grammar states: at the start, after a system, a user and an assistant turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
WANTED = "uuau"
FULL_ROLE = {"u": "user", "a": "assistant"}
DELETE, INSERT, RELABEL, TRUNCATED = 4, 3, 3, 3
PACKED = 4096

Node = list[tuple[int, str]]  # by grammar state: the cost to the end and the next edit


def _with_inserts(costs: Node) -> Node:
    for _ in range(2):  # more than two empty turns in a row never pay
        costs = [min(cost, (INSERT + costs[NEXT[state][WANTED[state]]][0], "I")) for state, cost in enumerate(costs)]
    return costs


END = _with_inserts([(0, ""), (99, ""), (99, ""), (0, "")])


def node_before(symbol: str, after: Node) -> Node:
    """The node of an ending that has one more turn in front. Edits are Delete, Insert,
    Keep and Relabel; of equally cheap ones the first by letter is taken."""
    role, fault = TURN_OF[symbol]
    left = TRUNCATED if fault == "truncated" else 0
    costs = []
    for state, moves in enumerate(NEXT):
        options = [(DELETE + after[state][0], "D")]
        if fault in ("none", "truncated"):
            options.append((RELABEL + left + after[moves[WANTED[state]]][0], "R"))
            if role in moves:
                options.append((left + after[moves[role]][0], "K"))
        costs.append(min(options))
    return _with_inserts(costs)


def edits(signature: str, nodes: list[Node]) -> tuple[str, list[dict]]:
    """The edits as letters, and the turns that they leave: the position of each in the
    conversation (none if inserted) and its new role (none if kept). ``nodes[k]`` is the
    node of the last ``k`` symbols."""
    state, position, letters, turns = 0, 0, [], []
    while edit := nodes[len(signature) - position][state][1]:
        letters.append(edit)
        position += edit != "I"
        if edit != "D":
            role = TURN_OF[signature[position - 1]][0] if edit == "K" else WANTED[state]
            turns.append({"position": None if edit == "I" else position, "new_role": None if edit == "K" else FULL_ROLE[role]})
            state = NEXT[state][role]
    return "".join(letters), turns


COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
PLAN = pa.schema([("signature", pa.string()), *[(name, pa.int64()) for name in COUNTS], ("audit", pa.string()),
                  ("kept", pa.list_(pa.struct([("position", pa.int64()), ("new_role", pa.string())])))])
PLAN_DDL = (f"signature string, {', '.join(f'{name} long' for name in COUNTS)}, audit string, "
            "kept array<struct<position:long,new_role:string>>")


def plan_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plans for signatures that come sorted by their reversed text. Only the nodes of the
    current signature are held."""
    nodes, last = [END], ""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            rows = []
            for signature in batch.column(0).slice(start, 1000).to_pylist():
                backwards = signature[::-1]
                shared = len(commonprefix([last, backwards]))
                del nodes[shared + 1:]
                for symbol in backwards[shared:]:
                    nodes.append(node_before(symbol, nodes[-1]))
                last = backwards
                audit, kept = edits(signature, nodes)
                roles, faults = zip(*map(TURN_OF.get, signature))
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(roles))
                rows.append({"signature": signature, **{f: 0 for f in FAULTS}, **Counter(faults), "illegal": illegal,
                             "cost": nodes[-1][0][0], "audit": audit, "kept": kept})
            yield pa.RecordBatch.from_pylist(rows, PLAN)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with their ``position`` (from 1, by turn number, role and text), whether
    their number is ``new`` there, and their ``symbol``."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    end = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(end == "", 1).when(F.row_number().over(copies) > 1, 2)
             .when(~F.substring(end, -1, 1).isin(".", "!", "?"), 3).otherwise(0))
    role = F.when(F.col("role") == "", 0).otherwise(F.instr(F.lit(ROLES), F.substring("role", 1, 1)))
    role = F.when(role > 0, role - 1).otherwise(len(ROLES))
    return (turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
            .withColumn("position", F.row_number().over(order).cast("long"))
            .withColumn("new", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)))
            .withColumn("symbol", F.substring(F.lit(SYMBOLS), role * 4 + fault + 1, F.lit(1))))


def _joined(parts: str, by: str, value: str):
    """The strings ``value`` of a group, one after the other in the order ``by``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(by, value))), lambda s: s[value]), "").alias(parts)


def plan_repairs(ordered: DataFrame) -> DataFrame:
    """One row per conversation of ``ordered_turns``: ``gaps`` in its turn numbers, turns by
    fault, ``illegal`` neighbours, the ``cost`` and letters (``audit``) of the cheapest
    edits, and the turns ``kept`` by them."""
    spark = ordered.sparkSession
    ship_package(spark)
    pack = F.floor(F.col("position") / PACKED).alias("pack")
    # A long conversation is packed to one byte a turn before it is brought together.
    packs = ordered.groupBy("conv_id", pack).agg(
        _joined("symbols", "position", "symbol"), F.min("turn").alias("first"), F.max("turn").alias("last"), F.count_if("new").alias("numbers"))
    gaps = F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps")
    conversations = stored(spark, packs.groupBy("conv_id").agg(_joined("signature", "pack", "symbols"), gaps), "signatures")
    by_ending = F.reverse("signature")
    distinct = conversations.select("signature").distinct().repartitionByRange(by_ending).sortWithinPartitions(by_ending)
    plans = stored(spark, distinct.mapInArrow(plan_edits, PLAN_DDL), "repair-plans")
    return conversations.join(plans, "signature").drop("signature")


def apply_repairs(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations turn by turn: ``conv_id, place, role, text``. Kept turns
    keep their text, inserted ones have none. Turns are joined one by one, so a very long
    conversation is spread over many tasks."""
    kept = plans.select("conv_id", F.posexplode("kept").alias("place", "turn")).select("conv_id", "place", "turn.*").alias("k")
    same = F.expr("k.conv_id <=> t.conv_id and k.position = t.position")
    return kept.join(ordered.alias("t"), same, "left").select(
        "k.conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if digest is None or conv_id != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((batch.schema[0].type, pa.string()))],
                                         ["conv_id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema[0].type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines. A digest has to be taken in order,
    so a conversation is read by one task, but row by row and never held whole."""
    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    return rows.mapInArrow(_hash_lines, f"conv_id {dict(turns.dtypes)['conv_id']}, sha256 string")


def audit_structure(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``): ``gaps``, turns
    by first fault (``blank``, ``duplicate``, ``truncated``), ``illegal`` neighbours, ``cost``
    and ``audit`` of the cheapest repair and ``repaired_sha256`` of the repaired lines.

    A NULL role or text counts as one space, NULL turn numbers come first, turns with equal
    numbers are taken by role and text, repeated rows are duplicates, and turns without a
    ``conv_id`` form one conversation. No turns give no rows; other columns are ignored."""
    ordered = stored(turns.sparkSession, ordered_turns(turns), "turns")
    plans = stored(turns.sparkSession, plan_repairs(ordered), "repairs")
    digests = conversation_digests(apply_repairs(ordered, plans)).alias("d")
    empty = hashlib.sha256().hexdigest()
    return plans.alias("p").join(digests, F.expr("p.conv_id <=> d.conv_id"), "left").select(
        "p.conv_id", "gaps", *COUNTS, "audit", F.coalesce("sha256", F.lit(empty)).alias("repaired_sha256"))
