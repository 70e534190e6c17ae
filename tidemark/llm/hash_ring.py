"""Training shards from a consistent-hash ring with bounded loads.

Shards own virtual nodes spread over a ring of slots. A document belongs to the
next node clockwise of its own slot. A shard takes no more than its quota; what
it can't take continues clockwise to the next node whose shard has room. Shard
sizes differ by one row at most, and a new shard mostly takes rows from others.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

RING_SLOTS = 1 << 16
VIRTUAL_NODES = 128
SHARDS = 8


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard of every row of ``docs`` (``doc_id``, ``text``) and its place there.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32 (NULL
    without a text), shard and slot, which numbers the rows of a shard from 0. A
    row without a doc_id finds its way by its text. Only the number of rows per
    ring slot, a fixed number of counts, reaches the driver.
    """
    by_id = F.xxhash64(F.col("doc_id").cast("string"))
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(by_id).alias("_hash"),
    ).withColumn("_place", F.pmod("_hash", F.lit(RING_SLOTS)).cast("int"))
    counts = docs.select(
        F.pmod(
            F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(by_id), F.lit(RING_SLOTS)
        ).cast("int").alias("place")
    ).groupBy("place").count()
    plan = docs.sparkSession.createDataFrame(
        _shares({row.place: row["count"] for row in counts.collect()}, shards), PLAN
    )
    order = Window.partitionBy("_place").orderBy("_hash", "doc_id", "text_crc32", "size")
    rank = (F.row_number().over(order) - 1).cast("long")
    return (
        rows.withColumn("_rank", rank)
        .join(
            F.broadcast(plan),
            (F.col("_place") == F.col("place"))
            & (F.col("_rank") >= F.col("first"))
            & (F.col("_rank") < F.col("after")),
        )
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            (F.col("_rank") - F.col("first") + F.col("offset")).alias("slot"),
        )
    )


def shards_report(spark: SparkSession, root: str) -> DataFrame:
    """Eight training shards of ``documents`` whose row counts differ by one at most."""
    return sharded(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


PLAN = T.StructType(
    [
        T.StructField("place", T.IntegerType()),
        T.StructField("first", T.LongType()),
        T.StructField("after", T.LongType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)


def _shares(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each ring slot go to which shard, and where they start there."""
    nodes = sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{node}") % RING_SLOTS, shard)
        for shard in range(shards)
        for node in range(VIRTUAL_NODES)
    )
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    quota = list(room)
    plan, left, at = [], [], 0

    def take(place: int, first: int, count: int, shard: int) -> int:
        taken = min(count, room[shard])
        if taken:
            plan.append((place, first, first + taken, shard, quota[shard] - room[shard]))
            room[shard] -= taken
        return taken

    for place, count in sorted(counts.items()):
        while at < len(nodes) and nodes[at][0] < place:
            at += 1
        taken = take(place, 0, count, nodes[at % len(nodes)][1])
        if taken < count:
            left.append((place, taken, count, at))
    for place, first, count, at in left:
        while first < count:
            at += 1
            first += take(place, first, count - first, nodes[at % len(nodes)][1])
    return plan
