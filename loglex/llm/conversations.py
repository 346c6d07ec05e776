"""Repairing the structure of conversations with the cheapest edits.

A sound conversation has at most one system turn, at its start, and then user
and assistant turns in pairs. Turns can be kept (K), given the other role (R),
deleted (D) or inserted (I).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglex.llm.batches import with_computed
from loglex.workspace import fresh_path

SPACES = " \t\n\x0b\x0c\r"

#: What the repaired part of a conversation ends with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The next end, by end and initial of the role that follows; all else is out of order.
FOLLOWS = {
    (NOTHING, "s"): SYSTEM,
    (NOTHING, "u"): USER,
    (SYSTEM, "u"): USER,
    (ASSISTANT, "u"): USER,
    (USER, "a"): ASSISTANT,
}
COMPLETE = (NOTHING, ASSISTANT)
LEGAL = {"su", "ua", "au"}
DELETE, INSERT, REROLE, UNFINISHED = 3, 2, 2, 1

REPAIR = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "edits array<struct<place:int,turn_no:int,role:string>>"
)


def _edits(turn: tuple[str, str] | None, end: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits open at a turn (role initial, fault) in ASCII order: letter, cost, turns used up, new end."""
    wanted = "a" if end == USER else "u"
    if turn:
        yield "D", DELETE, 1, end
    yield "I", INSERT, 0, FOLLOWS[end, wanted]
    if turn and turn[1] not in ("blank", "duplicate"):
        unfinished = UNFINISHED if turn[1] == "truncated" else 0
        if (end, turn[0]) in FOLLOWS:
            yield "K", unfinished, 1, FOLLOWS[end, turn[0]]
        yield "R", REROLE + unfinished, 1, FOLLOWS[end, wanted]


def suffix_bounds(turns: list[tuple[str, str]]) -> list[list[int]]:
    """The least that repairing the turns from each one on costs, by what stands before them."""
    far = DELETE * (len(turns) + 2)
    bounds = [[0 if end in COMPLETE else far for end in range(4)]]
    for turn in [None, *reversed(turns)]:
        after = bounds[-1]
        now = list(after) if turn is None else [far] * 4
        for _ in range(3):  # two inserted turns in a row are the most that help
            for end in range(4):
                for _, cost, used, to in _edits(turn, end):
                    now[end] = min(now[end], cost + (after if used else now)[to])
        bounds.append(now)
    return bounds[:0:-1]


def cheapest_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that put ``turns`` in order; the ASCII-least letters at a tie.

    Depth-first branch and bound on an explicit stack. The next edit tried is
    the one with the lowest bound, then the least letter, so of two equally
    cheap repairs the one met first is the one to keep. A branch ends once its
    bound no longer beats the best repair found, or once its turn and end were
    reached at no higher cost before.
    """
    bounds = suffix_bounds(turns)
    best: tuple[int, tuple | None] | None = None
    reached: dict[tuple[int, int], int] = {}
    stack: list[tuple[int, int, int, tuple | None]] = [(0, NOTHING, 0, None)]
    while stack:
        at, end, cost, trail = stack.pop()
        if best and cost + bounds[at][end] >= best[0] or reached.get((at, end), cost + 1) <= cost:
            continue
        reached[at, end] = cost
        if at == len(turns) and end in COMPLETE:
            best = cost, trail
            continue
        ways = [
            (cost + price + bounds[at + used][to], letter, at + used, to, cost + price)
            for letter, price, used, to in _edits(turns[at] if at < len(turns) else None, end)
        ]
        stack += [(to_turn, to, spent, (letter, trail)) for _, letter, to_turn, to, spent in sorted(ways, reverse=True)]
    letters = []
    cost, trail = best
    while trail:
        letters.append(trail[0])
        trail = trail[1]
    return cost, "".join(reversed(letters))


def repaired_turns(turns: list[tuple[str, str]], audit: str) -> list[dict]:
    """The turns after the edits ``audit``: place, number of the turn kept (null if inserted), new role (null if kept)."""
    out, at, end = [], 0, NOTHING
    for letter in audit:
        if letter != "D":
            initial = turns[at][0] if letter == "K" else "a" if end == USER else "u"
            end = FOLLOWS[end, initial]
            role = None if letter == "K" else "user" if end == USER else "assistant"
            out.append({"place": len(out), "turn_no": None if letter == "I" else at, "role": role})
        at += letter != "I"
    return out


def _repair(conversations: pa.Array) -> tuple[list, ...]:
    """The fields of ``REPAIR`` for each conversation, a list of (number, turn, role initial, fault)."""
    out = []
    for rows in conversations.to_pylist():
        rows.sort(key=lambda r: r["number"])
        turns = [(r["initial"], r["fault"]) for r in rows]
        numbers = {r["turn"] for r in rows} - {None}
        faults = [t[1] for t in turns]
        cost, audit = cheapest_repair(turns)
        out.append(
            (
                max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                sum(a[0] + b[0] not in LEGAL for a, b in zip(turns, turns[1:], strict=False)),
                cost,
                audit,
                repaired_turns(turns, audit),
            )
        )
    return tuple(zip(*out, strict=True)) if out else ([],) * 8


def repair_conversations(
    rows: DataFrame, conversation: str, turn: str, role: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Audit every conversation and repair it with the cheapest edits.

    Returns two tables. The first has a row per conversation: ``gaps`` in the
    turn numbers; turns that are ``blank``, a ``duplicate`` of an earlier one,
    or ``truncated`` (no closing mark), by their first fault; ``illegal``
    neighbours; ``cost`` and ``audit``, the letters of the edits. The second
    holds the repaired turns: conversation, ``place`` from 0, ``role``, ``text``.

    Turns come in the order of ``turn``, nulls first, then of role and text.
    Null roles and texts count as a space: such a text is blank, such a role
    is never in order. Blank and duplicate turns are always deleted. Other
    columns are ignored.

    Texts stay where they are while repairs are sought: a conversation is
    gathered as a few bytes per turn, about as much as its audit takes.
    """
    spark = rows.sparkSession
    named = rows.select(
        F.col(conversation).alias("_conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    )
    number = F.row_number().over(Window.partitionBy("_conversation").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    # one shuffle by conversation serves both windows
    seen = F.row_number().over(Window.partitionBy("_conversation", "role", "text").orderBy("number"))
    inner = F.rtrim("text", F.lit(SPACES))
    path = fresh_path(spark, "turns")
    named.withColumn("number", number - 1).withColumn("_seen", seen).select(
        "_conversation",
        "number",
        "turn",
        "role",
        "text",
        F.when(inner == "", "blank")
        .when(F.col("_seen") > 1, "duplicate")
        .when(~F.right(inner, F.lit(1)).isin(".", "!", "?"), "truncated")
        .alias("fault"),
    ).write.parquet(path)
    turns = spark.read.parquet(path)

    brief = F.struct("number", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    gathered = turns.groupBy("_conversation").agg(F.collect_list(brief).alias("_turns"))
    path = fresh_path(spark, "repairs")
    with_computed(gathered, "_turns", REPAIR, lambda: _repair, ["_conversation"]).write.parquet(path)
    repairs = spark.read.parquet(path)

    edits = repairs.select(F.col("_conversation").alias("_of"), F.explode("edits").alias("e")).select("_of", "e.*")
    same = F.col("_of").eqNullSafe(F.col("_conversation")) & (F.col("turn_no") == F.col("number"))
    repaired = edits.join(turns.select("_conversation", "number", F.col("role").alias("_role"), "text"), same, "left")
    return (
        repairs.drop("edits").withColumnRenamed("_conversation", conversation),
        repaired.select(
            F.col("_of").alias(conversation),
            "place",
            F.coalesce("role", "_role").alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ),
    )


def conversation_digests(repaired: DataFrame, conversation: str) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in the order of ``place``.

    Turns stream through the hash in order, so a task never holds a whole conversation.
    """
    schema = f"`{conversation}` {repaired.schema[conversation].dataType.simpleString()}, repaired_sha256 string"
    kind = repaired.select(conversation).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        pending, hashed = [], None
        for batch in batches:
            done = []
            for name, place, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    done += [(n, h.hexdigest()) for n, h in pending]
                    hashed = hashlib.sha256()
                    pending = [(name, hashed)]
                else:
                    hashed.update(b"\n")
                hashed.update(line.encode())
            yield _digests(done, to_arrow_type(kind[0].dataType), conversation)
        yield _digests([(n, h.hexdigest()) for n, h in pending], to_arrow_type(kind[0].dataType), conversation)

    lines = repaired.select(conversation, "place", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition(conversation).sortWithinPartitions(conversation, "place").mapInArrow(run, schema)


def _digests(rows: list[tuple], kind: pa.DataType, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], [name, "repaired_sha256"]
    )
