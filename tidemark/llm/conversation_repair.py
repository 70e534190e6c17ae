"""Cheapest repair of damaged conversations.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns by turns, the assistant last. Every turn of a damaged one can be
kept, given to the speaker who is due, or deleted, and empty turns can be put in.
Each edit has a cost. The places before, between and after the turns, times the
speaker heard last, make a lattice whose cheapest way from start to end is the repair.

The cheapest way is found by an auction. Nodes have prices, which never exceed their
true distance to the end. A path grows from a node along an arc that the prices
explain exactly; where there is none, the last node raises its price to its best
offer and the path draws back by one. Nodes near the end go first, so later paths
soon meet settled prices and the work grows with the length of the conversation.
With all prices settled, every arc that they explain exactly lies on a cheapest way,
and following the first such edit by name gives the repair that comes first in
alphabetical order.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5

# Who was heard last: nobody, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
FINAL = (START, ASSISTANT)
KEPT = {(START, "s"): SYSTEM} | {(last, "ua"[due - USER]): due for last, due in DUE.items()}
# A turn that has to go, in the shape of a conversation.
LOST = "-"

Node = tuple[int, int]
Arc = tuple[str, int, Node]


def audits(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation (``conv_id, turn, role, text``).

    Turns are taken by ``turn``, NULLs first; equal ones by role and text. A NULL role
    or text counts as one space. A turn's first fault counts: *blank* (nothing but
    white space), *duplicate* (role and text occurred earlier in the conversation) or
    *truncated* (the last character isn't ``.``, ``!`` or ``?``).

    Edits and their costs: Keep 0, Rerole to user or assistant 1, Delete 2 (a must for
    blank and duplicate turns), Insert an empty user or assistant turn 5. A truncated
    turn that stays costs 5 more.

    Returns one row per conv_id: gaps (numbers missing between the first and last
    turn), the turns with each fault, illegal (neighbouring turns whose roles can't
    follow each other), cost, audit (the initials of the edits in order) and turns
    (of the repair: the place of the old turn or NULL, and the role if it is new).
    Rows without a conv_id make one conversation. Only a character of each turn is
    ever gathered in one place, never the texts.
    """
    faulty = _faulty(conversations)
    ordered = F.array_sort(F.collect_list(F.struct("place", "mark")))
    found = faulty.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if("is_illegal").alias("illegal"),
        F.array_join(F.transform(ordered, lambda turn: turn["mark"]), "").alias("shape"),
    )
    repairs = F.pandas_udf(_repairs, "cost long, audit string, turns array<struct<place:int,role:string>>")
    return found.withColumn("repair", repairs("shape")).select("*", "repair.*").drop("shape", "repair")


def repaired(conversations: DataFrame, audited: DataFrame) -> DataFrame:
    """Turns of the repaired conversations: conv_id, place (from 0), role and text.

    ``audited`` is what :func:`audits` returned for the same conversations.
    """
    turns = audited.select(F.col("conv_id").alias("id"), F.posexplode("turns").alias("position", "new"))
    old = _placed(conversations)
    return turns.join(old, F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("new.place") == F.col("place")), "left").select(
        F.col("id").alias("conv_id"),
        F.col("position").alias("place"),
        F.coalesce("new.role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _placed(conversations: DataFrame) -> DataFrame:
    """Number the turns of each conversation from 0."""
    filled = conversations.select(
        "conv_id", "turn", *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return filled.withColumn("place", F.row_number().over(order) - 1)


def _faulty(conversations: DataFrame) -> DataFrame:
    """Each turn's fault, its mark in the shape, and whether it can't follow the one before."""
    bare = F.rtrim(F.col("text"), F.lit(BLANKS))
    repeats = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    before = F.lag("initial").over(Window.partitionBy("conv_id").orderBy("place"))
    fault = (
        F.when(bare == "", "blank")
        .when(F.row_number().over(repeats) > 1, "duplicate")
        .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return (
        _placed(conversations)
        .withColumn("initial", F.left("role", F.lit(1)))
        .withColumn("fault", fault)
        .withColumn("is_illegal", before.isNotNull() & ~F.concat(before, "initial").isin("su", "ua", "au"))
        .withColumn("mark", _mark())
    )


def _mark() -> Column:
    """One character for all a repair needs to know: the speaker, in capitals if truncated."""
    speaker = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    return (
        F.when(F.col("fault").isin("blank", "duplicate"), LOST)
        .when(F.col("fault") == "truncated", F.upper(speaker))
        .otherwise(speaker)
    )


def _repairs(shapes: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([repair(shape) for shape in shapes], columns=["cost", "audit", "turns"])


# ------------------------------------------------------------------------ auction
@lru_cache(maxsize=10_000)
def repair(shape: str) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost, edits and turns of the cheapest repair of a conversation of this shape."""
    prices = settled_prices(shape)
    node: Node | None = (0, START)
    audit, turns = [], []
    while True:
        edit, _, after = min(arc for arc in arcs(shape, node) if arc[1] + prices[arc[2]] == prices[node])
        if not edit:
            return prices[0, START], "".join(audit), turns
        audit.append(edit)
        if edit != "D":
            turns.append((None if edit == "I" else node[0], None if edit == "K" else NAMES[after[1]]))
        node = after


def arcs(shape: str, node: Node) -> list[Arc]:
    """Edits possible at a node, their costs and where they lead."""
    place, last = node
    due = DUE[last]
    found: list[Arc] = [("I", INSERT, (place, due))]
    if place == len(shape):
        if last in FINAL:
            found.append(("", 0, (place + 1, START)))
        return found
    found.append(("D", DELETE, (place + 1, last)))
    mark = shape[place]
    if mark != LOST:
        more = UNFINISHED if mark.isupper() else 0
        found.append(("R", REROLE + more, (place + 1, due)))
        if (last, mark.lower()) in KEPT:
            found.append(("K", more, (place + 1, KEPT[last, mark.lower()])))
    return found


def settled_prices(shape: str) -> dict[Node, int]:
    """The distance of every node to the end, found by auctions from the last place on."""
    end = (len(shape) + 1, START)
    prices = {end: 0}
    settled = {end}
    least = 0
    for place in range(len(shape), -1, -1):
        # Nobody is nearer to the end than the nearest of the next place.
        prices |= {(place, last): least for last in DUE}
        for last in DUE:
            path = [(place, last)]
            while path[-1] not in settled:
                node = path[-1]
                offer, after = min((cost + prices[to], to) for _, cost, to in arcs(shape, node))
                if prices[node] < offer:
                    prices[node] = offer
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(after)
            settled.update(path)
        least = min(prices[place, last] for last in DUE)
    return prices
