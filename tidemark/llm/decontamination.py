"""Benchmark passages in training documents, found through an FM-index per shard.

A shard is the text a task handles at a time. Its index holds every stretch of
benchmark vocabulary long enough for a test phrase; all phrases are searched
backwards at once. Benchmarks larger than one broadcast are searched in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import fresh_location
from tidemark.llm.fm_index import FMIndex
from tidemark.llm.words import slices
from tidemark.sinks.scratch import stored

PHRASE_WORDS = 13
# A document is contaminated when at least one word in this many is hit.
WORDS_PER_HIT = 20
# Benchmark text searched for in one pass; bounds what is sent to the tasks.
BLOCK_BYTES = 4 << 20
OWN_COLUMNS = ("n_words", "n_hit", "passages", "items")

# ASCII letters in lower case; every other ASCII character but digits parts words.
_LETTERS = bytes(
    code if code > 127 or chr(code).isdigit() or chr(code).islower()
    else code + 32 if chr(code).isupper()
    else 32
    for code in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and any other characters above ASCII."""
    return [] if text is None else text.encode().translate(_LETTERS).split()


class _Phrases:
    """Distinct phrases of benchmark texts and the items each belongs to."""

    def __init__(self, rows: list[tuple[object, str | None]]):
        self.symbols: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in rows:
            words = [self.symbols.setdefault(w, len(self.symbols) + 1) for w in words_of(text)]
            width = min(PHRASE_WORDS, len(words))
            for start in range(len(words) - width + 1 if words else 0):
                items = owners.setdefault(tuple(words[start : start + width]), set())
                if item_id is not None:
                    items.add(str(item_id))
        by_length: dict[int, list] = {}
        for phrase, items in owners.items():
            by_length.setdefault(len(phrase), []).append((phrase, sorted(items)))
        self.groups = [
            (length, np.array([phrase for phrase, _ in found]), [items for _, items in found])
            for length, found in sorted(by_length.items())
        ]
        self.shortest = min(by_length, default=0)


class _Symbols(dict):
    def __missing__(self, word: bytes) -> int:
        return 0


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Where the 13-word phrases of ``benchmark`` (``item_id``, ``text``) occur in ``docs``.

    Keeps the given columns of ``docs`` (all by default) and adds n_words, n_hit
    (words inside an occurrence), passages (merged pairs of 32-bit word numbers:
    first word, word after the last) and items (sorted ids whose phrases occur);
    input columns of those names are replaced. An item of fewer than 13 words is
    one phrase; a text without words has none. Hits of an item without an id
    count, but the item is not named. One row per input row.
    """
    spark = docs.sparkSession
    # Repeated rows would all fall into one block and add no phrase.
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // BLOCK_BYTES) + 1
    kept = [c for c in columns or docs.columns if c not in OWN_COLUMNS]
    rows = docs.select(
        *kept,
        *([] if "text" in kept else ["text"]),
        F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"),
        F.lit(b"").alias("passages"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in range(blocks):
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        phrases = _Phrases([tuple(row) for row in items.where(in_block).collect()])
        shared = spark.sparkContext.broadcast(phrases)
        last = block == blocks - 1
        schema = rows.select(*kept, *OWN_COLUMNS).schema if last else rows.schema
        rows = rows.mapInPandas(_searching(shared, schema.names), schema)
        if not last:
            rows = stored(rows, fresh_location(spark, "benchmark-block"))
    return rows


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents; the others stay as they are."""
    places = {name: f"column_{number}" for number, name in enumerate(docs.columns) if name != "text"}
    clean = benchmark_overlap(docs.withColumnsRenamed(places), benchmark).where(~is_contaminated())
    return clean.select(*(F.col(places.get(name, name)).alias(name) for name in docs.columns))


def is_contaminated() -> F.Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") * WORDS_PER_HIT >= F.col("n_words"))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each row of ``documents`` repeats the ``benchmark`` table, and which items."""
    overlap = benchmark_overlap(
        spark.read.parquet(f"{root}/documents.parquet"),
        spark.read.parquet(f"{root}/benchmark.parquet"),
        columns=("doc_id",),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def _searching(shared, names: list[str]):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        phrases = shared.value
        symbols = _Symbols(phrases.symbols)
        for batch in slices(batches):
            yield _search_shard(batch, phrases, symbols)[names]

    return search


def _search_shard(batch: pd.DataFrame, phrases: _Phrases, symbols: _Symbols) -> pd.DataFrame:
    texts = []
    for text in batch["text"]:
        words = words_of(text)
        texts.append(np.fromiter(map(symbols.__getitem__, words), np.int64, len(words)))
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths + 1) - lengths - 1
    # One separator after each document; words outside the benchmark part passages too.
    whole = np.zeros(int(lengths.sum()) + len(texts), np.int64)
    for start, text in zip(starts, texts):
        whole[start : start + len(text)] = text
    covered = np.zeros(len(whole) + 1, np.int64)
    items: dict[int, set[str]] = {}
    text, places = _stretches(whole, phrases.shortest)
    if len(text):
        index = FMIndex(text)
        for length, group, owners in phrases.groups:
            found, positions = index.find(group)
            positions = places[positions]
            np.add.at(covered, positions, 1)
            np.add.at(covered, positions + length, -1)
            docs = np.searchsorted(starts, positions, side="right") - 1
            for pair in np.unique(docs * len(group) + found).tolist():
                doc, phrase = divmod(pair, len(group))
                items.setdefault(doc, set()).update(owners[phrase])
    inside = np.cumsum(covered[:-1]) > 0

    hits, passages = [], []
    for start, length, before in zip(starts, lengths, batch["passages"]):
        mine = inside[start : start + length].copy()
        for first, after in np.frombuffer(before, np.int32).reshape(-1, 2):
            mine[first:after] = True
        hits.append(int(np.count_nonzero(mine)))
        edges = np.flatnonzero(np.diff(mine.astype(np.int8), prepend=0, append=0))
        passages.append(edges.astype(np.int32).tobytes())
    names = [
        sorted(items.get(number, set()).union(before)) for number, before in enumerate(batch["items"])
    ]
    return batch.assign(n_words=lengths, n_hit=hits, passages=passages, items=names)


def _stretches(whole: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of benchmark words that can hold a phrase, each with a closing 0.

    Also returns the position every kept symbol had.
    """
    edges = np.flatnonzero(np.diff(whole > 0, prepend=False, append=False))
    first, after = edges[::2], edges[1::2]
    long_enough = (after - first >= shortest) & (shortest > 0)
    marks = np.zeros(len(whole) + 1, np.int64)
    marks[first[long_enough]] += 1
    # Documents end with a separator, so a stretch always has a 0 behind it.
    marks[after[long_enough] + 1] -= 1
    places = np.flatnonzero(np.cumsum(marks[:-1]) > 0)
    return whole[places], places
