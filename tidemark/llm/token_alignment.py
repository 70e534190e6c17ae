"""Alignment of two tokenizers over a corpus, through shared word boundaries.

Each text is encoded whole by a byte-level BPE tokenizer (A) and by a SentencePiece
model (B). Wherever both have a token end before a token that starts with a space,
the text is cut into windows, so a window is a word or a few. A task aligns every
different window once, whatever number of texts repeat it, and remembers the result
under its token ids.

Within a window, the places where tokens of both end part it into groups. All A
tokens of a group are linked with all its B tokens. How many documents link two ids
tells which B ids usually stand for an A id.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.config import fresh_location
from tidemark.llm.words import slices
from tidemark.sinks.scratch import Scratch, stored

# Text bytes encoded at once, and different windows remembered, by one task.
SLICE_BYTES = 1 << 20
REMEMBERED_WINDOWS = 200_000
# A group with more links than this is linked by its different ids.
LARGE_GROUP = 1 << 12
# How byte-level BPE vocabularies part a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = (
    "place long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
    "groups_sha256 string, pairs array<long>, times array<long>"
)


def token_alignment(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Align the tokens of every document of ``docs`` (``doc_id``, ``text``).

    ``byte_bpe`` is the path of a byte-level BPE tokenizer in JSON, ``pieces`` that of
    a SentencePiece model that puts a space before each text; A gets that space too.
    Both files must be readable by every executor. The names of special tokens within
    a text are encoded as ordinary text.

    Returns one row per input row: doc_id; n_a and n_b, its tokens; n_groups;
    n_links, its linked token pairs; n_best, those whose pair of ids is linked in as
    many documents as any with that A id; count_sum, those numbers of documents
    summed up over the links; and groups_sha256 of the groups, written as ids:
    ``a1,a2|b1;a3|b2,b3``.

    Texts that are NULL or empty, or that one of the tokenizers changes, have no
    tokens: their counts are 0 and the hash is an empty string. A repeated row counts
    as one more document. Other columns are ignored.
    """
    spark = docs.sparkSession

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = Windows(_byte_tokens(byte_bpe), _piece_tokens(pieces))
        for batch in slices(batches, most=SLICE_BYTES):
            yield windows.aligned(batch)

    numbered = docs.select(
        F.monotonically_increasing_id().alias("place"), F.col("doc_id").cast("long").alias("doc_id"), "text"
    )
    with Scratch(spark, "token-alignment") as scratch:
        aligned = scratch.store(numbered.mapInPandas(align, ALIGNED), "aligned")
        n_pieces = len(_piece_tokens(pieces).tokens)
        counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
        counts = scratch.store(counts.withColumn("a", F.floor(F.col("pair") / n_pieces)), "counts")
        highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
        rated = scratch.store(
            counts.join(highest, "a").select(
                "pair", "documents", (F.col("documents") == F.col("highest")).cast("long").alias("best")
            ),
            "rated",
        )
        # Spark broadcasts the rated pairs while they are small and joins by pair beyond.
        links = aligned.select("place", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
        sums = (
            links.select("place", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
            .join(rated, "pair")
            .groupBy("place")
            .agg(
                F.sum(F.col("times") * F.col("best")).alias("n_best"),
                F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
            )
        )
        result = aligned.drop("pairs", "times").join(sums, "place", "left").select(
            "doc_id", "n_a", "n_b", "n_groups", "n_links",
            F.coalesce("n_best", F.lit(0)).alias("n_best"),
            F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
            "groups_sha256",
        )
        return stored(result, fresh_location(spark, "token-alignment"))


def token_alignment_report(spark: SparkSession, root: str) -> DataFrame:
    """Aligned tokens of the ``documents`` table, with the tokenizers in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment(
        spark.read.parquet(f"{root}/documents.parquet"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )


class Windows:
    """Alignments of the different windows a task has met, numbered as they came."""

    def __init__(self, one: Tokens, two: Tokens) -> None:
        self.one, self.two = one, two
        self.clear()

    def clear(self) -> None:
        self.numbers = Numbers()
        self.texts: list[str] = []
        # Links of window n are those from starts[n] to starts[n + 1].
        self.starts = np.zeros(1, np.int64)
        self.pairs = self.times = np.empty(0, np.int64)

    def aligned(self, batch: pd.DataFrame) -> pd.DataFrame:
        """One row of ``ALIGNED`` for each text of a slice."""
        if len(self.texts) > REMEMBERED_WINDOWS:
            self.clear()
        texts = [text or "" for text in batch["text"]]
        encoded = self.one.encode([" " + text for text in texts]), self.two.encode(texts)
        found, counts = zip(*map(self.of, texts, *encoded))
        self.align_new()
        out = pd.DataFrame(counts, columns=["n_a", "n_b", "n_groups"])
        pairs, times = self.linked(found)
        out["n_links"] = [int(each.sum()) for each in times]
        out["groups_sha256"] = [
            sha256(";".join(map(self.texts.__getitem__, windows)).encode()).hexdigest() if windows else ""
            for windows in found
        ]
        out.insert(0, "place", batch["place"])
        out.insert(1, "doc_id", batch["doc_id"].astype("Int64"))
        return out.assign(pairs=pairs, times=times)

    def of(self, text: str, ids_a: list[int], ids_b: list[int]) -> tuple[list[int], tuple[int, int, int]]:
        """Numbers of the windows of a text, in order, and its counts of tokens and groups."""
        one, two = self.one, self.two
        # A byte-level vocabulary gives back every text; pieces may change it.
        if not text or two.joined(ids_b) != b" " + text.encode():
            return [], (0, 0, 0)
        ids_a, ids_b = np.array(ids_a, np.int32), np.array(ids_b, np.int32)
        last_a, last_b = common_ends(one.sizes[ids_a], two.sizes[ids_b])
        # Both end here; an anchor also has a space next. The last end closes the text.
        spaced = one.spaced[ids_a[last_a[:-1] + 1]] & two.spaced[ids_b[last_b[:-1] + 1]]
        anchors = np.append(np.flatnonzero(spaced), len(last_a) - 1)
        stop_a, stop_b = last_a[anchors] + 1, last_b[anchors] + 1
        # A window is named by its A ids followed by its B ids, which are below zero here.
        named = np.empty(len(ids_a) + len(ids_b), np.int32)
        size_a, size_b = np.diff(stop_a, prepend=0), np.diff(stop_b, prepend=0)
        named[np.arange(len(ids_a)) + np.repeat(stop_b - size_b, size_a)] = ids_a
        named[np.arange(len(ids_b)) + np.repeat(stop_a, size_b)] = ~ids_b
        whole, stops = named.tobytes(), ((stop_a + stop_b) * 4).tolist()
        windows = [whole[start:stop] for start, stop in zip([0, *stops], stops)]
        return list(map(self.numbers.__getitem__, windows)), (len(ids_a), len(ids_b), len(last_a))

    def align_new(self) -> None:
        """Part all windows that are new since the last call into groups and link their tokens."""
        new = list(islice(self.numbers, len(self.texts), None))
        if not new:
            return
        named = np.frombuffer(b"".join(new), np.int32).astype(np.int64)
        ids_a, ids_b = named[named >= 0], ~named[named < 0]
        sizes = np.array([len(window) // 4 for window in new])
        # Windows end where both sides do, so one after the other they keep their groups.
        last_a, last_b = common_ends(self.one.sizes[ids_a], self.two.sizes[ids_b])
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        window = np.repeat(np.arange(len(new)), sizes)[named >= 0][last_a]

        groups = np.arange(len(last_a))
        large = size_a * size_b > LARGE_GROUP
        linked = np.repeat(np.where(large, 0, size_b), size_a)
        firsts = np.repeat(last_b + 1 - size_b, size_a) - (np.cumsum(linked) - linked)
        pairs = np.repeat(ids_a, linked) * len(self.two.tokens) + ids_b[np.arange(linked.sum()) + np.repeat(firsts, linked)]
        times = np.ones(len(pairs), np.int64)
        owners = np.repeat(np.repeat(window, size_a), linked)
        for group in groups[large]:
            # Equal ids are counted first, so a long run of one character stays small.
            each_a, times_a = np.unique(ids_a[last_a[group] + 1 - size_a[group] : last_a[group] + 1], return_counts=True)
            each_b, times_b = np.unique(ids_b[last_b[group] + 1 - size_b[group] : last_b[group] + 1], return_counts=True)
            more = (each_a[:, None] * len(self.two.tokens) + each_b).ravel()
            pairs, times = np.append(pairs, more), np.append(times, (times_a[:, None] * times_b).ravel())
            owners = np.append(owners, np.full(len(more), window[group]))
        if large.any():
            order = np.argsort(owners, kind="stable")
            pairs, times, owners = pairs[order], times[order], owners[order]
        ends = self.starts[-1] + np.cumsum(np.bincount(owners, minlength=len(new)))
        self.starts = np.append(self.starts, ends)
        self.pairs, self.times = np.append(self.pairs, pairs), np.append(self.times, times)

        # Tokens in written order: by group, A before B, each followed by its mark.
        marks_a, marks_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        marks_a[last_a], marks_b[last_b] = 1, 2
        order = np.argsort(np.append(np.repeat(groups * 2, size_a), np.repeat(groups * 2 + 1, size_b)), kind="stable")
        written = np.append(ids_a * 3 + marks_a, ids_b * 3 + marks_b)[order].tolist()
        written = list(map(_marked, written))
        stop = np.cumsum(sizes).tolist()
        self.texts.extend("".join(written[start:end])[:-1] for start, end in zip([0, *stop], stop))

    def linked(self, found: tuple[list[int], ...]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The different linked pairs of each text and how often each occurs."""
        windows = np.fromiter(chain.from_iterable(found), np.int64)
        owners = np.repeat(np.arange(len(found)), [len(each) for each in found])
        sizes = self.starts[windows + 1] - self.starts[windows]
        places = np.arange(sizes.sum()) + np.repeat(self.starts[windows] - (np.cumsum(sizes) - sizes), sizes)
        most = len(self.one.tokens) * len(self.two.tokens)
        keys = np.repeat(owners, sizes) * most + self.pairs[places]
        order = np.argsort(keys)
        keys, times = keys[order], self.times[places[order]]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.add.reduceat(times, first) if len(first) else times
        owners, pairs = np.divmod(keys[first], most)
        cuts = np.searchsorted(owners, np.arange(1, len(found)))
        return np.split(pairs, cuts), np.split(times, cuts)


class Numbers(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: bytes) -> int:
        number = self[key] = len(self)
        return number


@lru_cache(maxsize=400_000)
def _marked(token: int) -> str:
    """An id and what follows it: a comma, or the end of a group's A or B side."""
    return f"{token // 3}{',|;'[token % 3]}"


def common_ends(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of both sides, given by their sizes, that end at the same byte."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    at = np.searchsorted(ends_b, ends_a)
    same = ends_b[at] == ends_a
    return np.flatnonzero(same), at[same]


# --------------------------------------------------------------------- tokenizers
class Tokens:
    """A tokenizer's encoding function with the bytes of each of its tokens."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]) -> None:
        self.encode = encode
        self.tokens = tokens
        self.lengths = [len(token) for token in tokens]
        self.sizes = np.array(self.lengths)
        self.spaced = np.array([token.startswith(b" ") for token in tokens])

    def joined(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _byte_tokens(path: str) -> Tokens:
    """A byte-level BPE tokenizer whose ids follow the order of its merges.

    Such a vocabulary is its own table of merge ranks, which encodes several times
    faster than the list of merges.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    characters = _byte_characters()
    special = {name for name in model["vocab"] if not all(c in characters for c in name)}
    merged = [model["vocab"][m if isinstance(m, str) else "".join(m)] for m in (
        m.replace(" ", "") if isinstance(m, str) else m for m in model["merges"]
    )]
    if special or merged != sorted(merged):
        raise ValueError(f"{path} is no byte-level vocabulary in the order of its merges")
    known = set(merged)
    ranks = {
        bytes(characters[c] for c in name): number
        for name, number in model["vocab"].items()
        if len(name) == 1 or number in known
    }
    encoding = tiktoken.Encoding("byte-bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        tokens[number] = token
    return Tokens(lambda texts: list(map(encoding.encode_ordinary, texts)), tokens)


def _byte_characters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in order,
    have the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(others)}


@lru_cache(maxsize=2)
def _piece_tokens(path: str) -> Tokens:
    model = SentencePieceProcessor(model_file=path)
    tokens = []
    for number in range(model.get_piece_size()):
        piece = model.id_to_piece(number)
        if model.is_byte(number):
            tokens.append(bytes([int(piece[3:5], 16)]))
        else:
            tokens.append(piece.replace("\u2581", " ").encode())
    return Tokens(lambda texts: model.encode(texts, num_threads=1), tokens)
