"""Removal of passages of 50 words or more that earlier documents already hold.

Fixed blocks anchor the search. Every document is cut into blocks of 25 words,
and each of its rolling 25-word windows looks for an equal block in another
document. Any 50 words in a row hold one whole block, so no repeat is missed.
Hits are then extended: the 50-word windows around a hit are looked up with all
their words, and windows whose words also start in a document with a smaller id
join into maximal repeated passages.

Only a part of the documents has hits, and fewer still lose words. A small table of
flags tells most of the others apart where they are read, so their texts are not
shuffled.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import fresh_location, session_conf
from tidemark.llm import packed
from tidemark.llm.words import SMALL_BATCHES, runs_of, slices, word_numbers
from tidemark.sinks.scratch import Scratch, stored

WINDOW_WORDS = 50
BLOCK_WORDS = WINDOW_WORDS // 2
# Text bytes in one part of the texts stored by document.
PART_BYTES = 32 << 20
# Flags by text hash are kept in at most 2^18 rows of 64 each, a few megabytes.
FLAG_ROW_BITS = 18
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
KEY = ["doc_id", "text_hash"]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that documents with smaller ids hold.

    Returns (doc_id, text_hash, passages) for the documents that have any;
    ``passages`` packs pairs of 32-bit word numbers: first word, word after the
    last. ``text_hash`` is Spark's xxhash64 of the text and tells rows of a
    repeated doc_id apart. Rows without a text or a doc_id neither lose words nor
    make others lose any. Words are compared as they are, case included.
    """
    spark = docs.sparkSession
    with Scratch(spark, "repeated-passages") as scratch, session_conf(spark, SMALL_BATCHES):
        return stored(_passages(_hashed(docs), scratch), fresh_location(spark, "repeated-passages"))


def _hashed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")


def _passages(texts: DataFrame, scratch: Scratch) -> DataFrame:
    texts = texts.where("doc_id is not null and text is not null")
    buckets = packed.bucket_count(texts)
    hits = scratch.store(_block_hits(texts, buckets).dropDuplicates(KEY), "hits")
    likely, _ = _told_apart(texts, hits)
    return _repeated_windows(likely.join(hits, KEY), buckets).dropDuplicates(KEY)


def _told_apart(texts: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts`` in two parts: rows that may be among ``found``, and rows that are not.

    Every text hash in ``found`` sets one of 2^24 flags. Other hashes that share a flag
    with one come into the first part too, so that part still has to be joined.
    """
    row = F.shiftrightunsigned("text_hash", 64 - FLAG_ROW_BITS).alias("flag_row")
    flags = found.groupBy(row).agg(F.expr("bit_or(shiftleft(1L, cast(text_hash & 63 as int)))").alias("flags"))
    flagged = texts.withColumn("flag_row", row).join(F.broadcast(flags), "flag_row", "left")
    likely = F.expr("doc_id is not null and coalesce(getbit(flags, cast(text_hash & 63 as int)), 0) = 1")
    return flagged.where(likely).select(*texts.columns), flagged.where(~likely).select(*texts.columns)


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the passages cut out of ``text``; other texts stay as they are.

    ``docs`` is read twice.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [
                text if spans is None else _cut(text, np.frombuffer(spans, np.int32))
                for text, spans in zip(batch["text"], batch["passages"])
            ]
            yield batch.drop(columns=["passages", "text_hash"]).assign(text=texts)

    likely, others = _told_apart(docs.withColumn("text_hash", F.xxhash64("text")), passages)
    joined = likely.join(passages, KEY, "left").select(*docs.columns, "text_hash", "passages")
    return others.select(*docs.columns).union(joined.mapInPandas(cut, docs.schema))


def repeated_passages_report(spark: SparkSession, root: str) -> DataFrame:
    """Words each row of ``documents`` has and loses, with a digest of those it keeps.

    Texts are joined twice, with the hits and with the passages found, so they are
    stored by document first and cross the network only once.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    with Scratch(spark, "kept-words") as scratch, session_conf(spark, SMALL_BATCHES):
        parts = packed.bucket_count(docs, of_bytes=PART_BYTES)
        texts = scratch.store_by(_hashed(docs), "texts", KEY, parts)
        passages = scratch.store(_passages(texts, scratch), "passages")
        return stored(_kept_words(texts, passages), fresh_location(spark, "kept-words"))


def kept_words(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the SHA-256 of the kept words, joined by spaces."""
    return _kept_words(_hashed(docs), passages)


def _kept_words(texts: DataFrame, passages: DataFrame) -> DataFrame:
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["passages"]):
                words = [] if text is None else text.encode().split()
                kept = words
                if spans is not None:
                    bounds = np.frombuffer(spans, np.int32).tolist()
                    starts, ends = [0, *bounds[1::2]], [*bounds[::2], len(words)]
                    kept = [word for a, b in zip(starts, ends) for word in words[a:b]]
                sha = hashlib.sha256(b" ".join(kept)).hexdigest()
                rows.append((len(words), len(words) - len(kept), sha))
            counts = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])
            yield counts.assign(doc_id=batch["doc_id"].astype("Int64").array)

    joined = texts.join(passages, KEY, "left").select("doc_id", "text", "passages")
    return joined.mapInPandas(
        digest, "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )


def _cut(text: str, bounds: np.ndarray) -> str:
    """Remove the words of each passage and the white space after them."""
    whole = text.encode()
    starts = [match.start() for match in WORD.finditer(whole)] + [len(whole)]
    kept, at = [], 0
    for first, after in bounds.reshape(-1, 2):
        kept.append(whole[at : starts[first]])
        at = starts[after]
    return b"".join([*kept, whole[at:]]).decode()


class _Slice:
    """The words of several documents in a row, smallest doc_id first."""

    def __init__(self, batch: pd.DataFrame):
        batch = batch.sort_values(KEY)
        words = [word_numbers(text.encode()) for text in batch["text"]]
        self.batch = batch
        self.words = np.concatenate(words)
        self.lengths = np.array([len(w) for w in words])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.doc = np.repeat(np.arange(len(words)), self.lengths)
        self.ids = batch["doc_id"].to_numpy(np.int64)
        self.hashes = batch["text_hash"].to_numpy(np.int64)
        self.name = xxhash.xxh64_intdigest(self.ids.tobytes() + self.hashes.tobytes()) >> 1

    def windows(self, length: int) -> np.ndarray:
        """Positions where ``length`` words of one document start."""
        last = self.starts + self.lengths - length
        places = np.arange(len(self.words))
        return places[places <= last[self.doc]]

    def layout(self) -> np.ndarray:
        return np.stack([self.ids, self.hashes, self.starts, self.lengths]).astype(np.int64)


def _spans(inside: np.ndarray, layout: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Runs of marked positions for each document that has any, counted from its start."""
    for doc_id, text_hash, start, length in layout.T.tolist():
        marked = inside[start : start + length]
        if marked.any():
            edges = np.flatnonzero(np.diff(marked.astype(np.int8), prepend=0, append=0))
            yield doc_id, text_hash, edges.astype(np.int32).tobytes()


def _spread(marked: np.ndarray, before: int, after: int) -> np.ndarray:
    """Positions from ``before`` ahead of a marked one to ``after`` behind it."""
    size = len(marked)
    steps = np.zeros(size + 1, np.int32)
    places = np.flatnonzero(marked)
    np.add.at(steps, np.maximum(places - before, 0), 1)
    np.add.at(steps, np.minimum(places + after + 1, size), -1)
    return np.cumsum(steps[:-1]) > 0


# ------------------------------------------------------------------ blocks and probes
def _block_hits(texts: DataFrame, buckets: int) -> DataFrame:
    """Word positions at which 25 words equal a block of another document.

    Windows that repeat within a slice count as hits at once and are sent on
    only once; a window that turns out to be no repeat is dropped in the next step.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in slices(batches):
            part = _Slice(batch)
            places = part.windows(BLOCK_WORDS)
            places = places[part.lengths[part.doc[places]] >= WINDOW_WORDS]
            if len(places) == 0:
                continue
            keys = runs_of(part.words, BLOCK_WORDS)[places]
            is_block = (places - part.starts[part.doc[places]]) % BLOCK_WORDS == 0
            order = np.argsort(keys, kind="stable")
            ordered = keys[order]
            heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
            times = np.diff(np.append(heads, len(ordered)))
            known = places[order[np.repeat(times, times) > 1]]
            blocks = np.maximum.reduceat(is_block[order], heads)
            # A window known to repeat needs no answer: its place is past the end.
            asked = np.where(times > 1, len(part.words), places[order[heads]])
            entries = 2 * asked + blocks
            turn = np.argsort(entries, kind="stable")
            summary = np.append(part.layout().ravel(), known).astype(np.int64)
            head = np.array([len(part.ids)], np.int64)
            yield (
                part.name,
                head.tobytes() + summary.tobytes(),
                packed.pack(ordered[heads][turn], entries[turn], buckets),
            )

    def meet(parts: list[tuple[bytes, bytes]]) -> Iterator[tuple]:
        codes, rows, entries = packed.unpack(parts)
        order = np.argsort(codes)
        ordered = codes[order]
        heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        times = np.diff(np.append(heads, len(ordered)))
        has_block = np.maximum.reduceat(entries[order] & 1, heads) > 0
        hit = order[np.repeat((times > 1) & has_block, times)]
        yield from packed.by_row(rows[hit], entries[hit] >> 1)

    def sum_up(summary: bytes, answers: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        values = np.frombuffer(summary, np.int64)
        layout, known = np.split(values[1:], [4 * values[0]])
        layout = layout.reshape(4, -1)
        hits = np.zeros(int(layout[2:, -1].sum()) + 1, bool)
        hits[known] = True
        for places, _ in answers:
            hits[places] = True
        return pd.DataFrame(_spans(hits[:-1], layout), columns=[*KEY, "hits"])

    return packed.exchange(
        texts, send, meet, sum_up, buckets, "doc_id long, text_hash long, hits binary"
    )


# ----------------------------------------------------------------- extension of hits
def _repeated_windows(texts: DataFrame, buckets: int) -> DataFrame:
    """Words covered by 50-word windows that also start in a smaller document.

    Only windows that hold a hit are looked up. The smallest document of a
    slice asks for all of the slice's copies of a window.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in slices(batches):
            part = _Slice(batch)
            near = np.zeros(len(part.words), bool)
            for start, hits in zip(part.starts, part.batch["hits"]):
                for first, after in np.frombuffer(hits, np.int32).reshape(-1, 2):
                    near[max(0, start + first - BLOCK_WORDS) : start + after] = True
            places = part.windows(WINDOW_WORDS)
            places = places[near[places]]
            if len(places) == 0:
                continue
            keys = runs_of(part.words, WINDOW_WORDS)[places]
            _, firsts, where = np.unique(keys, return_index=True, return_inverse=True)
            first = places[firsts][where]
            # In a later document of the slice the window is a repeat for certain;
            # in the same document it shares the fate of its first place.
            later = part.ids[part.doc[places]] > part.ids[part.doc[first]]
            same = ~later & (places != first)
            asked = np.sort(firsts)
            owners = part.ids[part.doc[places[asked]]]
            summary = [
                np.array([len(part.ids), later.sum()]),
                part.layout().ravel(),
                places[later],
                places[same],
                first[same],
            ]
            yield (
                part.name,
                np.concatenate(summary).astype(np.int64).tobytes(),
                _with_owners(keys[asked], places[asked], owners, buckets),
            )

    def meet(parts: list[tuple[bytes, bytes]]) -> Iterator[tuple]:
        halves = [(codes[: len(codes) // 2], places) for codes, places in parts]
        owners = np.concatenate(
            [np.frombuffer(codes[len(codes) // 2 :], np.int64) for codes, _ in parts]
        )
        codes, rows, places = packed.unpack(halves, whole=True)
        order = np.lexsort([owners, codes])
        ordered, owners = codes[order], owners[order]
        heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        smallest = np.repeat(owners[heads], np.diff(np.append(heads, len(ordered))))
        hit = order[owners > smallest]
        yield from packed.by_row(rows[hit], places[hit])

    def sum_up(summary: bytes, answers: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        values = np.frombuffer(summary, np.int64)
        docs, certain = values[:2]
        layout, later, rest = np.split(values[2:], [4 * docs, 4 * docs + certain])
        layout = layout.reshape(4, -1)
        starts = np.zeros(int(layout[2:, -1].sum()), bool)
        starts[later] = True
        for places, _ in answers:
            starts[places] = True
        same, first = rest.reshape(2, -1)
        starts[same] = starts[first]
        covered = _spread(starts, 0, WINDOW_WORDS - 1)
        return pd.DataFrame(_spans(covered, layout), columns=[*KEY, "passages"])

    return packed.exchange(
        texts, send, meet, sum_up, buckets, "doc_id long, text_hash long, passages binary"
    )


def _with_owners(
    keys: np.ndarray, places: np.ndarray, owners: np.ndarray, buckets: int
) -> Iterator[tuple[int, bytes, bytes]]:
    """Packed entries whose codes are followed by the doc_id each entry belongs to."""
    for bucket, codes, steps in packed.pack(keys, places, buckets, whole=True):
        _, _, here = packed.unpack([(codes, steps)], whole=True)
        mine = owners[np.searchsorted(places, here)]
        yield bucket, codes + mine.astype(np.int64).tobytes(), steps
