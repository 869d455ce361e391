"""Repair of conversations whose turns are damaged, by the cheapest edits.

A repaired conversation may open with a system message; then user and
assistant take turns, and an assistant has the last word. Messages without
text and repeated ones must go. The rest may stay (free), get the role that is
due (1) or go (2); one that breaks off costs 5 more unless it goes, and an
empty message put in costs 5. Of equally cheap repairs the one whose edits
come first in the alphabet is taken: Delete, Insert, Keep, Rerole.

What a conversation still costs depends on the role before it: a vector of
four numbers. Less a constant, few such vectors exist, so their changes over
every block of four messages are worked out once. A conversation is read from
its end block by block in that table; then each block is expanded from its
right edge to find the edits from left to right.

Messages are sorted across tasks, so a conversation may be of any length. Only
one letter per message is gathered in one place; texts stay where they are.

Messages are ordered by turn, null first, then by role and text; exact copies
are counted once before they are moved. A null role or text is read as empty.
Conversations keep their id only; other columns are ignored. An empty table
gives an empty table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.steps import saved

BLOCK = 4
#: Roles by initial; any other role comes fourth. A message is written as a letter from A on: four times its role, plus
#: 1 if it breaks off, 2 if it is a duplicate, 3 if it is blank.
ROLES = "sua"
#: A role of three or another one, whole or truncated; last a message that must go.
KINDS = 9
#: States: nothing yet, after system, after user, after assistant. The role that is due in each leads to:
DUE = (2, 2, 3, 2)
#: Positions that one run of messages may span.
RUN_BITS = 12

def _kept(state: int, role: int) -> int | None:
    """The state after a message that keeps its role, if it may stand there."""
    allowed = (state == 0, state != 2, state == 2, False)
    return role + 1 if allowed[role] else None


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(c, 5 + costs[DUE[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


def _before(after: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """Least cost from each state on, for a message and what comes after it."""
    costs = [2 + c for c in after]
    if kind < KINDS - 1:
        role, broken = divmod(kind, 2)
        for state in range(4):
            kept = _kept(state, role)
            stays = [after[kept]] if kept else []
            costs[state] = min(costs[state], *(5 * broken + c for c in [*stays, 1 + after[DUE[state]]]))
    return _with_inserts(costs)


END = _with_inserts([0, 99, 99, 0])


@cache
def _tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All cost vectors whose least cost is 0, and for one message and for a block of them the vector before it and the cost added."""
    vectors, steps = [END], []
    for vector in vectors:
        steps.append([])
        for kind in range(KINDS):
            before = _before(vector, kind)
            shifted = tuple(c - min(before) for c in before)
            if shifted not in vectors:
                vectors.append(shifted)
            steps[-1].append((vectors.index(shifted), min(before)))
    one, one_cost = (np.array([[s[i] for s in row] for row in steps]) for i in (0, 1))
    block, cost = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), np.int64)
    for _ in range(BLOCK):
        # The message put before those so far becomes the highest digit of the block's number.
        cost = (cost[:, None, :] + one_cost[block].transpose(0, 2, 1)).reshape(len(vectors), -1)
        block = one[block].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, one, one_cost, block, cost


@lru_cache(maxsize=1 << 16)
def _trace(kinds: bytes, edge: int, state: int) -> tuple[tuple[str, ...], tuple[str, ...], int]:
    """Edits and resulting messages for each of ``kinds``, with the cost vector right of them and the state before them.

    A message is written ``.`` if it stays, ``U`` or ``A`` under a new role;
    ``u`` and ``a`` are empty ones put in.
    """
    costs = [_tables()[0][edge]]
    for kind in reversed(kinds):
        costs.append(_before(costs[-1], kind))
    edits, messages = [], []
    for i, kind in enumerate(kinds):
        here, after = costs[len(kinds) - i], costs[len(kinds) - i - 1]
        done = made = ""
        while here[state] != 2 + after[state] and here[state] == 5 + here[DUE[state]]:
            state = DUE[state]
            done, made = done + "I", made + "ua"[state - 2]
        if here[state] == 2 + after[state]:
            done += "D"
        else:
            role, broken = divmod(kind, 2)
            kept = _kept(state, role)
            if kept and here[state] == 5 * broken + after[kept]:
                state, done, made = kept, done + "K", made + "."
            else:
                state = DUE[state]
                done, made = done + "R", made + "UA"[state - 2]
        edits.append(done)
        messages.append(made)
    return tuple(edits), tuple(messages), state


def cheapest_edits(kinds: bytes) -> tuple[int, list[str], list[str]]:
    """The least cost of repairing messages of these kinds, the edits at each message and what becomes of it.

    Both lists end with what is put in behind the last message.
    """
    vectors, one, one_cost, block, block_cost = _tables()
    rest = len(kinds) % BLOCK
    digits = np.frombuffer(kinds, np.uint8)[rest:].reshape(-1, BLOCK).astype(np.int64)
    parts, edge, cost = [], 0, 0
    for i, number in reversed(list(enumerate((digits @ KINDS ** np.arange(BLOCK)[::-1]).tolist()))):
        parts.append((kinds[rest + i * BLOCK : rest + (i + 1) * BLOCK], edge))
        cost += int(block_cost[edge, number])
        edge = int(block[edge, number])
    parts.append((kinds[:rest], edge))
    for kind in reversed(kinds[:rest]):
        cost += int(one_cost[edge, kind])
        edge = int(one[edge, kind])

    edits, messages, state = [], [], 0
    for part, right in reversed(parts):
        done, made, state = _trace(part, right, state)
        edits += done
        messages += made
    end = ("", "")
    while END[state]:
        state = DUE[state]
        end = end[0] + "I", end[1] + "ua"[state - 2]
    return cost + vectors[edge][0], [*edits, end[0]], [*messages, end[1]]


def _ordered(messages: DataFrame) -> DataFrame:
    """Distinct messages in the order of their conversation, with a rising ``pos`` and their number of copies."""
    texts = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    distinct = messages.select("conv_id", "turn", *texts).groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    spread = distinct.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64)))
    ordered = spread.sortWithinPartitions("conv_id", "turn", "role", "text")
    return saved(ordered.withColumn("pos", F.monotonically_increasing_id()), "conversation-order")


def _letters(ordered: DataFrame) -> DataFrame:
    """One row per conversation with its runs of letters, one letter per distinct message."""
    body = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    message = F.md5(F.concat(F.char_length("role"), F.lit(":"), "role", "text"))
    firsts = ordered.groupBy("conv_id", message.alias("message")).agg(F.min("pos").alias("first")).select("first")
    fault = (
        F.when(F.col("blank"), 3).when(F.col("first").isNull(), 2).when(F.col("broken"), 1).otherwise(0)
    )
    role = F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, ROLES)), F.left("role", F.lit(1))), F.lit(0)), F.lit(4)) - 1
    light = ordered.select(
        "conv_id", "turn", "copies", "pos", role.alias("role"), (body == "").alias("blank"),
        (~F.right(body, F.lit(1)).isin(".", "!", "?")).alias("broken"),
    )
    marked = light.join(firsts, F.col("pos") == F.col("first"), "left").select(
        "conv_id", F.struct("pos", "turn", "copies", F.char(65 + 4 * F.col("role") + fault).alias("letter")).alias("m")
    )
    run = marked.groupBy("conv_id", F.shiftright("m.pos", RUN_BITS)).agg(F.sort_array(F.collect_list("m")).alias("m"))
    turns = F.array_compact("m.turn")
    runs = run.select("conv_id", F.struct(
        F.get("m.pos", F.lit(0)).alias("first"), F.array_join("m.letter", "").alias("letters"),
        F.transform(F.filter("m", lambda m: m["copies"] > 1), lambda m: F.struct(m["pos"].alias("pos"), m["copies"].alias("copies"))).alias("copied"),
        F.array_min(turns).alias("low"), F.array_max(turns).alias("high"), F.size(F.array_distinct(turns)).alias("turns"),
    ).alias("run"))
    return runs.groupBy("conv_id").agg(F.sort_array(F.collect_list("run")).alias("runs"))


REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "made array<struct<first: long, messages: array<string>>>"
)


def _report(runs: list[dict]) -> dict:
    """Faults and cheapest repair of one conversation."""
    letters = np.frombuffer("".join(r["letters"] for r in runs).encode(), np.uint8) - 65
    roles, faults = letters // 4, letters % 4
    copies = np.ones(len(letters), np.int64)
    start = 0
    for run in runs:
        for copied in run["copied"]:
            copies[start + copied["pos"] - run["first"]] = copied["copies"]
        start += len(run["letters"])
    kinds = np.where(faults > 1, KINDS - 1, 2 * roles + faults).astype(np.uint8)
    cost, edits, messages = cheapest_edits(kinds.tobytes())

    repeats = int(copies.sum()) - len(copies)
    extra = np.where(faults == 3, 0, copies - 1).sum()
    legal = ((roles[:-1] != 2) & (roles[1:] == roles[:-1] + 1)) | ((roles[:-1] == 2) & (roles[1:] == 1))
    numbered = [r for r in runs if r["turns"]]
    seen = sum(r["turns"] for r in numbered) - sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
    made, start = [], 0
    for run in runs:
        end = start + len(run["letters"])
        made.append({"first": run["first"], "messages": messages[start:end]})
        start = end
    made[-1]["messages"][-1] += messages[-1]
    return {
        "gaps": numbered[-1]["high"] - numbered[0]["low"] + 1 - seen if numbered else 0,
        "blank": int(copies[faults == 3].sum()), "duplicate": int(copies[faults == 2].sum() + extra),
        "truncated": int((faults == 1).sum()), "illegal": int((~legal).sum()) + repeats, "cost": cost + 2 * repeats,
        "audit": "".join(e + "D" * (n - 1) for e, n in zip(edits, copies.tolist())) + edits[-1], "made": made,
    }


def repair(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations of ``messages`` (conv_id, turn, role, text).

    Returns a report with one row per conversation: turn numbers that are
    missing between its first and last (``gaps``), messages that are blank,
    duplicate or else truncated, neighbours whose roles may not follow each
    other (``illegal``), the ``cost`` of the repair and the initials of its
    edits (``audit``). The second table holds the repaired messages, whose
    order in a conversation is that of ``pos`` and ``part``.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"conv_id": r["conv_id"], **_report(r["runs"])} for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema)

    ordered = _ordered(messages)
    made = pa.list_(pa.struct([("first", pa.int64()), ("messages", pa.list_(pa.string()))]))
    numbers = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([*((n, pa.int64()) for n in numbers), ("audit", pa.string()), ("made", made)])
    reports = saved(_letters(ordered).mapInArrow(report, REPORT), "conversation-reports")

    runs = reports.select(F.explode("made").alias("run"))
    fates = runs.select(F.posexplode("run.messages").alias("k", "fate"), "run.first").where("fate != ''")
    fates = fates.select((F.col("first") + F.col("k")).alias("pos"), "fate")
    each = ordered.join(fates, "pos").select("conv_id", "pos", "role", "text", F.posexplode(F.split("fate", "")).alias("part", "fate"))
    repaired = each.where("fate != ''").select(
        "conv_id", "pos", "part", _new_role(F.lower("fate")).alias("role"),
        F.when(F.col("fate").isin("u", "a"), "").otherwise(F.col("text")).alias("text"),
    )
    return reports.drop("made"), repaired


def _new_role(initial: Column) -> Column:
    return F.when(initial == "u", "user").when(initial == "a", "assistant").otherwise(F.col("role"))


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every conversation, written as one ``role:text`` per message with a line break between them.

    A digest needs the bytes in order, so a conversation's messages pass one
    task; they stream through it and are not held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            ids, out = batch["conv_id"].to_pylist(), []
            for conv_id, line in zip(ids, batch["line"]):
                if digest and conv_id == current:
                    digest.update(b"\n")
                else:
                    if digest:
                        out.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                digest.update(line.as_py())
            yield rows(out)
        if digest:
            yield rows([(current, digest.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        ids, texts = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string())], ["conv_id", "repaired_sha256"])

    line = F.concat("role", F.lit(":"), "text").cast("binary").alias("line")
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "pos", "part")
    return ordered.select("conv_id", line).mapInArrow(run, "conv_id long, repaired_sha256 string")
