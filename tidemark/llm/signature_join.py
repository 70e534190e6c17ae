"""Near-duplicate groups from an inverted join of MinHash signatures.

A signature holds 64 coordinates. Two documents agree on a coordinate with a
probability equal to the Jaccard similarity of their four-word shingles, so those
with a similarity of 0.8 agree on about 51 of 64, and on fewer than
``LEAST_AGREED`` about once in a million pairs.

1. Documents with equal shingle sets become one class.
2. Every class is posted under its coordinates. Classes whose postings are shared
   too rarely for ``LEAST_AGREED`` agreements leave. The others keep a prefix of
   their rarest shared postings, in which any two classes that agree often enough
   meet at least once.
3. Short posting lists are merged into pairs. Their other agreements are not merged
   but looked up in the signatures, and pairs with enough of them stay. Long lists
   would make pairs with the square of their length; their members are only
   gathered around one of them.
4. What hangs together now is a cluster of possible links. The members of a cluster
   meet in blocks of bounded size, where all links are confirmed on full shingle
   sets and only enough of them to connect a component leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import fresh_location
from tidemark.llm.words import WordNumbers, mixed, runs_of, slices
from tidemark.operators.components import connected_components
from tidemark.sinks.scratch import Scratch, stored

SHINGLE_WORDS = 4
# Two sets link when LINK_WHOLE * intersection >= LINK_PARTS * union.
LINK_PARTS, LINK_WHOLE = 80, 100
COORDINATES = 64
LEAST_AGREED = 34
# Posting lists up to this length are merged into pairs.
SHORT_LIST = 64
# A block holds about this many text bytes, each document counting DOCUMENT_BYTES more.
BLOCK_BYTES = 8 << 20
DOCUMENT_BYTES = 4096
# Numbers in one piece of the table of shingles and their holders.
TABLE_CELLS = 4 << 20

_TURNS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def signature_groups(docs: DataFrame) -> DataFrame:
    """Near-duplicate component of every document of ``docs`` (``doc_id``, ``text``).

    Documents link when the sets of their four-word shingles (ASCII letters
    lower-cased) have a Jaccard similarity of 0.8 or more. Returns one row per
    input row: doc_id, n_shingles (size of the set), component_id (the smallest
    doc_id reachable through links) and kept (whether that is the row's own id).

    A text of fewer than four words is one shingle. A NULL text, or one without
    words, has none and links with nothing. Each row of a repeated doc_id gets the
    component of its own text; rows without a doc_id get neither a component nor
    ``kept``, and link nothing. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with Scratch(spark, "signature-join") as scratch:
        signed = scratch.store(
            docs.mapInPandas(
                _signed,
                "doc_id long, n_shingles long, bytes long, high long, low long, coordinates array<long>",
            ),
            "signed",
        )
        classes = scratch.store(
            signed.where("high is not null and doc_id is not null")
            .groupBy("high", "low")
            # Equal sets have equal signatures, so any of them will do.
            .agg(F.min("doc_id").alias("first_id"), F.max("bytes").alias("bytes"), F.first("coordinates").alias("coordinates"))
            .withColumn("node", F.monotonically_increasing_id()),
            "classes",
        )
        near = scratch.store(_near(classes, scratch), "near")
        clusters = scratch.store(connected_components(near, scratch), "clusters")
        links = scratch.store(_confirmed(docs, classes, clusters), "links")
        labels = scratch.store(connected_components(links, scratch), "labels")
        labelled = classes.join(labels, "node", "left").select(
            "high", "low", "first_id", F.coalesce("label", "node").alias("label")
        )
        smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
        groups = labelled.join(smallest, "label").select("high", "low", "component_id")
        component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
        result = (
            signed.select("doc_id", "n_shingles", "high", "low")
            .join(groups, ["high", "low"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )
        return stored(result, fresh_location(spark, "signature-groups"))


def signature_groups_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table by their MinHash signatures."""
    return signature_groups(spark.read.parquet(f"{root}/documents.parquet"))


# --------------------------------------------------------------------- signatures
def shingle_set(text: str | None, numbers: WordNumbers) -> np.ndarray:
    """The distinct four-word shingles of a text as sorted numbers."""
    if text is None:
        return np.empty(0, np.uint64)
    words = numbers.of(text.encode().lower().split())
    return np.unique(runs_of(words, min(SHINGLE_WORDS, len(words)) or SHINGLE_WORDS))


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each coordinate, the smallest number its own shuffle gives any shingle."""
    lows = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    spread = mixed(shingles)
    for start in range(0, len(spread), 4096):
        np.minimum(lows, (spread[start : start + 4096, None] * _TURNS).min(axis=0), out=lows)
    return lows


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    numbers = WordNumbers()
    for batch in slices(batches):
        sets = [shingle_set(text, numbers) for text in batch["text"]]
        digests = np.array([_digest(s) for s in sets], np.int64).reshape(-1, 2)
        sizes = np.array([len(s) for s in sets])
        out = pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": sizes})
        out["bytes"] = batch["text"].str.len().fillna(0).astype("int64")
        for name, column in (("high", 0), ("low", 1)):
            out[name] = pd.array(digests[:, column], "Int64")
            out.loc[sizes == 0, name] = pd.NA
        out["coordinates"] = [signature(s).view(np.int64) if len(s) else None for s in sets]
        yield out


def _digest(shingles: np.ndarray) -> np.ndarray:
    return np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64)


# ------------------------------------------------------------------- inverted join
def _near(classes: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs (u, v) that connect all classes with at least ``LEAST_AGREED`` agreements."""
    postings = classes.select("node", F.explode("coordinates").alias("key"))
    lists = (
        postings.groupBy("key")
        .agg(F.count(F.lit(1)).alias("holders"), F.min("node").alias("first"))
        .where("holders > 1")
    )
    shared = postings.join(lists, "key").groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("holders", "key", "first"))).alias("shared")
    )
    # Rarest first, two classes with enough agreements meet before either has fewer
    # postings left than they need.
    prefix = F.slice("shared", F.lit(1), F.size("shared") - F.lit(LEAST_AGREED - 1))
    prefixes = scratch.store(
        shared.where(F.size("shared") >= LEAST_AGREED)
        .select("node", F.explode(prefix).alias("posting"))
        .select("node", "posting.*"),
        "prefixes",
    )
    short = prefixes.where(F.col("holders") <= SHORT_LIST)
    pairs = (
        short.select("key", F.col("node").alias("u"))
        .join(short.select("key", F.col("node").alias("v")), "key")
        .where("u < v")
        .select("u", "v")
        .distinct()
    )
    for side in "uv":
        signatures = classes.select(F.col("node").alias(side), F.col("coordinates").alias(f"of_{side}"))
        pairs = pairs.join(signatures, side)
    agreed = F.size(F.array_intersect("of_u", "of_v"))
    long = prefixes.where(F.col("holders") > SHORT_LIST).select(F.col("node").alias("u"), F.col("first").alias("v"))
    return pairs.where(agreed >= LEAST_AGREED).select("u", "v").unionByName(long.distinct())


# ----------------------------------------------------------------- confirmed links
def _confirmed(docs: DataFrame, classes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links (u, v) between classes of one cluster, enough to connect their components."""
    weight = F.col("bytes") + F.lit(DOCUMENT_BYTES)
    members = classes.join(clusters, "node").select(
        F.col("first_id").alias("doc_id"), "node", "high", weight.alias("weight"), F.col("label").alias("cluster")
    )
    return docs.join(meetings(members), "doc_id").groupBy("room").applyInPandas(_linked, "u long, v long")


def meetings(members: DataFrame) -> DataFrame:
    """Let all members of a cluster meet, in groups of bounded size.

    A cluster is dealt into blocks by the sum of its members' ``weight`` in bytes, and
    every two blocks meet once. Returns a row of ``members`` (``node``, ``cluster``,
    ``weight`` and others) for each ``meeting`` it takes part in and its ``room``,
    which holds several small meetings.
    """
    blocks = members.groupBy("cluster").agg(
        F.sum("weight").alias("sum"), F.ceil(F.sum("weight") / BLOCK_BYTES).alias("blocks")
    )
    # Every block is sent to each other one.
    sent = blocks.agg(F.sum(F.col("sum") * F.greatest(F.col("blocks") - 1, F.lit(1)))).first()[0]
    rooms = (sent or 0) // BLOCK_BYTES + 1
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    # A block that is not alone meets each other one; one of those visits covers its own pairs.
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: b != F.col("own"))
    ))
    return (
        members.join(blocks.drop("sum"), "cluster")
        .withColumn("own", own)
        .withColumn("other", other)
        .withColumn("meeting", F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("room", F.pmod("meeting", F.lit(rooms)))
        .drop("cluster", "weight", "blocks", "own", "other")
    )


def _linked(room: pd.DataFrame) -> pd.DataFrame:
    numbers = WordNumbers()
    found = []
    for _, meeting in room.groupby("meeting", sort=False):
        nodes, sets = [], []
        # A class may come in several copies, and with other texts of a repeated doc_id.
        seen = set()
        for node, high, text in zip(meeting["node"], meeting["high"], meeting["text"]):
            if node not in seen:
                shingles = shingle_set(text, numbers)
                if len(shingles) and _digest(shingles)[0] == high:
                    seen.add(node)
                    nodes.append(node)
                    sets.append(shingles)
        if len(nodes) > 1:
            nodes = np.array(nodes, np.int64)
            first = components_of(links_between(sets))
            moved = first != np.arange(len(nodes))
            found.append(pd.DataFrame({"u": nodes[moved], "v": nodes[first[moved]]}))
    return pd.concat(found) if found else pd.DataFrame({"u": [], "v": []}, dtype="int64")


def links_between(sets: list[np.ndarray], parts: int = LINK_PARTS) -> np.ndarray:
    """Which of the sets link with which, as a square table.

    Two sets link when LINK_WHOLE * intersection >= parts * union.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    everything = np.concatenate(sets)
    order = np.argsort(everything, kind="stable")
    everything, owners = everything[order], owners[order]
    begins = np.append(True, everything[1:] != everything[:-1])
    # Shingles with one holder are shared by none.
    several = ~(begins & np.append(begins[1:], True))
    column = np.cumsum(begins[several]) - 1
    owners = owners[several]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, TABLE_CELLS // len(sets))
    edges = np.searchsorted(column, np.arange(0, column[-1] + 1 + width, width)) if len(column) else [0]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            holds = np.zeros((len(sets), column[end - 1] - column[start] + 1), np.float32)
            holds[owners[start:end], column[start:end] - column[start]] = 1
            common += holds @ holds.T
    # Row by row, since whole numbers of full width would double the memory.
    return np.array([
        row.astype(np.int64) * (LINK_WHOLE + parts) >= (size + sizes) * parts
        for size, row in zip(sizes, common)
    ])


def components_of(linked: np.ndarray) -> np.ndarray:
    """The first member of each one's component, from a square table of links."""
    first = np.full(len(linked), -1)
    for start in range(len(linked)):
        if first[start] < 0:
            first[start] = start
            edge = np.array([start])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(axis=0) & (first < 0))
                first[edge] = start
    return first
