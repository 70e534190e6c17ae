"""Chat transcripts without the logged snapshots that a longer one continues.

A chat service often logs a conversation again after every turn. Rolling hashes
over the turns identify each conversation and all its beginnings; an anti-join
drops those that are a beginning of another, and the rest are rendered. All
steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Turn numbers that are hashed and rendered together; bounds the rows of one group.
PART_TURNS = 256
STATE = ["turns", "first_hash", "second_hash"]


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) no other continues.

    Returns conv_id, n_turns and copies, the number of conversations with the
    very same turns; the smallest conv_id stands for them. Turns are equal when
    number, role and text are (NULLs equal each other). Repeated rows count once
    and rows without a conv_id are left out.
    """
    states = _states(turns)
    whole = (
        states.where("turns = all_turns").groupBy(*STATE).agg(
            F.min("conv_id").alias("conv_id"), F.count_distinct("conv_id").alias("copies")
        )
    )
    beginnings = states.where("turns < all_turns").select(*STATE).distinct()
    return whole.join(beginnings, STATE, "left_anti").select(
        "conv_id", F.col("turns").alias("n_turns"), "copies"
    )


def rendered(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Training text of the given conversations, in parts of at most PART_TURNS turn numbers.

    Returns conv_id, part (numbered by turn) and text. Joined in order, the parts
    of a conversation are its transcript. A turn opens with its role and ends with
    a marker; markers inside a text are broken up so that no text can forge a turn.
    """
    content = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), content.alias("text"))
    line = lambda t: F.concat(F.lit("<|im_start|>"), t.role, F.lit("\n"), t.text, F.lit("<|im_end|>\n"))
    return (
        turns.join(conversations.select("conv_id"), "conv_id", "left_semi")
        .groupBy("conv_id", _part().alias("part"))
        .agg(F.array_sort(F.collect_set(turn)).alias("turns"))
        .select("conv_id", "part", F.array_join(F.transform("turns", line), "").alias("text"))
    )


def chat_report(spark: SparkSession, root: str) -> DataFrame:
    """Rendered transcripts of the maximal ``conversations``."""
    turns = spark.read.parquet(f"{root}/conversations.parquet")
    return rendered(turns, maximal_conversations(turns))


def _part() -> F.Column:
    return F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1)).cast("long")


def _states(turns: DataFrame) -> DataFrame:
    """The rolling hash of every conversation after each of its turns.

    Hashes of single turns are combined by exclusive or, first within a part and
    then over the parts before it, so that no conversation is one task's work.
    """
    content = [F.col(name) for name in ("turn", "role", "text")]
    known = [F.isnull(column) for column in content]
    hashes = (
        turns.where("conv_id is not null")
        .select(
            "conv_id",
            F.coalesce("turn", F.lit(-1)).alias("turn"),
            _part().alias("part"),
            F.xxhash64(F.lit(1), *known, *content).alias("one"),
            F.xxhash64(F.lit(2), *known, *content).alias("two"),
        )
        .distinct()
    )
    within = Window.partitionBy("conv_id", "part").orderBy("turn")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        hashes.groupBy("conv_id", "part")
        .agg(F.count("*").alias("n"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"))
        .select(
            "conv_id",
            "part",
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
            F.coalesce(F.bit_xor("one").over(before), F.lit(0)).alias("one_before"),
            F.coalesce(F.bit_xor("two").over(before), F.lit(0)).alias("two_before"),
            F.sum("n").over(Window.partitionBy("conv_id")).alias("all_turns"),
        )
    )
    rolling = hashes.select(
        "conv_id",
        "part",
        F.count("*").over(within).alias("n"),
        F.bit_xor("one").over(within).alias("one"),
        F.bit_xor("two").over(within).alias("two"),
    )
    return rolling.join(parts, ["conv_id", "part"]).select(
        "conv_id",
        "all_turns",
        (F.col("n") + F.col("n_before")).alias("turns"),
        F.col("one").bitwiseXOR(F.col("one_before")).alias("first_hash"),
        F.col("two").bitwiseXOR(F.col("two_before")).alias("second_hash"),
    )
