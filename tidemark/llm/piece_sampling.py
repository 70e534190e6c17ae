"""Sampled SentencePiece segmentations that decode to the exact text.

Training on varying segmentations of a text makes a model robust. Every way to
cut a text into vocabulary pieces is a path through its piece lattice. Forward
filtering sums the weights of all paths that end at each position; backward
sampling then draws one path with probability proportional to its weight.

The random numbers depend on the row's key alone, so a rerun, another
partitioning or a lost executor gives the same pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from math import log

import numpy as np
import pandas as pd
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import mixed, slices

MODEL_FILE = "piece_bpe_32k.model"
# No vocabulary piece reaches over the ends of such a stretch.
STRETCH = re.compile(r"\n| *[^ \n]+| +")
# Stretches drawn together.
BLOCK = 1 << 14
# Text bytes sampled at once; the lattice of new stretches takes a few hundred times as much memory.
SLICE_BYTES = 1 << 18
# Positions of the lattice kept for later slices, which bounds its memory.
REMEMBERED_POSITIONS = 1 << 20
# Log weight of a single byte, for characters without a piece of their own.
BYTE_WEIGHT = -20.0


@dataclass(frozen=True)
class Pieces:
    """The vocabulary of a SentencePiece model: log weight and bytes of each piece."""

    weights: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    contents: tuple[bytes, ...]

    @cached_property
    def tree(self) -> _Tree:
        """Built once in every process that draws pieces."""
        return _Tree(self.weights)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation, without the space put before it."""
        return b"".join(map(self.contents.__getitem__, ids.tolist())).decode()[1:]


def load_pieces(path: str | None = None) -> Pieces:
    """Read a model file; by default the one in the folder TOKENIZER_DIR names.

    A unigram model holds log probabilities. The scores of a merge-based model
    are ranks, which give weights by Zipf's law.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    weights, contents, byte_ids = {}, [], []
    scores = [model.get_score(number) for number in range(model.get_piece_size())]
    ranked = all(score == int(score) for score in scores)
    for number, score in enumerate(scores):
        piece = model.id_to_piece(number).replace("▁", " ")
        if model.is_byte(number):
            byte_ids.append(number)
            contents.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(number) or model.is_unknown(number) or model.is_unused(number):
            contents.append(b"")
        else:
            if len(STRETCH.findall(piece)) != 1:
                raise ValueError(f"piece {number} of {path} reaches over a word end")
            # Runs of spaces carry a huge negative score instead of a rank.
            weights[piece] = (number, -log(2 - score) if ranked else score)
            contents.append(piece.encode())
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no byte pieces, so it cannot encode every text")
    return Pieces(weights, tuple(byte_ids), tuple(contents))


def with_sampled_pieces(docs: DataFrame, pieces: Pieces, seed: int = 0) -> DataFrame:
    """Add ``piece_ids`` to ``docs``: one sampled segmentation of each row's ``text``.

    ``doc_id`` and ``seed`` choose the sample; rows without a doc_id share one
    stream. NULL texts get NULL, empty ones an empty list. An input column named
    piece_ids is replaced.
    """
    kept = docs.drop("piece_ids")
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = _Sampler(shared.value, seed)
        for batch in slices(batches, most=SLICE_BYTES):
            yield batch.assign(piece_ids=sampler.segment(batch["doc_id"], batch["text"]))

    schema = kept.withColumn("piece_ids", F.array().cast("array<int>")).schema
    schema["piece_ids"].nullable = True
    return kept.mapInPandas(sample, schema)


def sampled_pieces_report(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """A sampled segmentation of every row of ``documents`` and whether it decodes to the text."""
    pieces = load_pieces()
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    shared = spark.sparkContext.broadcast(pieces)

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = _Sampler(shared.value, seed)
        for batch in slices(batches, most=SLICE_BYTES):
            found = sampler.segment(batch["doc_id"], batch["text"])
            same = [
                None if ids is None else text == shared.value.decode(ids)
                for text, ids in zip(batch["text"], found)
            ]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].array,
                    "n_pieces": pd.array([None if ids is None else len(ids) for ids in found], "Int64"),
                    "lossless": pd.array(same, "boolean"),
                    "piece_ids": found,
                }
            )

    return docs.mapInPandas(
        check, "doc_id long, n_pieces long, lossless boolean, piece_ids array<int>"
    )


class _Tree:
    """The characters of all pieces as a tree: a node and a character lead to a node.

    Each node has a row of cells from its lowest to its highest next character. The
    rows lie side by side, so a step is a look into one cell.
    """

    def __init__(self, weights: dict[str, tuple[int, float]]):
        nodes = {"": 0}
        for piece in weights:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        steps = sorted((nodes[part[:-1]], ord(part[-1]), node) for part, node in nodes.items() if part)
        parent, code, node = np.array(steps, np.int64).T
        heads = np.flatnonzero(np.diff(parent, prepend=-1))
        widths = code[np.append(heads[1:], len(code)) - 1] - code[heads] + 1
        # The first and the last cell belong to no node.
        self.row = np.zeros(len(nodes), np.int64)
        self.row[parent[heads]] = 1 + np.cumsum(widths) - widths - code[heads]
        self.holder = np.full(widths.sum() + 2, -1, np.int32)
        self.holder[self.row[parent] + code] = parent
        self.next = np.zeros(len(self.holder), np.int32)
        self.next[self.row[parent] + code] = node
        self.piece = np.full(len(nodes), -1)
        self.weight = np.zeros(len(nodes))
        for piece, (number, weight) in weights.items():
            self.piece[nodes[piece]], self.weight[nodes[piece]] = number, weight

    def step(self, node: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which nodes go on with their character, and where those lead."""
        cell = self.row[node] + codes
        goes_on = np.flatnonzero(self.holder.take(cell, mode="clip") == node)
        return goes_on, self.next[cell[goes_on]]


class _Numbers(dict):
    """Numbers stretches in the order in which they are first asked for."""

    def __missing__(self, stretch: str) -> int:
        number = self[stretch] = len(self)
        return number


class _Sampler:
    """Draws segmentations for many texts at once.

    The lattices of all distinct stretches lie side by side in flat arrays, so
    each step works on every stretch or occurrence together. Most stretches come
    again in later texts, so their lattices are kept while there is room.
    """

    def __init__(self, pieces: Pieces, seed: int):
        self.seed = seed
        self.unknown = len(pieces.contents)
        self.byte_ids = np.array(pieces.byte_ids)
        self.tree = pieces.tree
        self._forget()

    def segment(self, keys: pd.Series, texts: pd.Series) -> list[np.ndarray | None]:
        """One segmentation per text."""
        stretches: list[str] = []
        lengths = []
        for text in texts:
            before = len(stretches)
            if text:
                stretches += STRETCH.findall(" " + text)
            lengths.append(len(stretches) - before)
        ids, counts = np.empty(0, np.int32), np.empty(0, np.int64)
        if stretches:
            which = self._numbered(stretches)
            streams = self._streams(keys, np.array(lengths))
            ids, counts = self._spelled(*self._draw(which, streams))
        ends = np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(lengths, dtype=np.int64))]
        return [
            None if text is None else ids[first:after]
            for text, first, after in zip(texts, ends[:-1], ends[1:])
        ]

    def _streams(self, keys: pd.Series, lengths: np.ndarray) -> np.ndarray:
        """A random number of its own for each stretch of each row."""
        names = [f"{self.seed}:{'' if pd.isna(key) else int(key)}" for key in keys]
        seeds = np.array([xxhash.xxh64_intdigest(name) for name in names], np.uint64)
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return mixed(np.repeat(seeds, lengths) + mixed(within.astype(np.uint64) + np.uint64(1)))

    def _edges(self, codes: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece that fits at a character: its place, length, number and weight.

        ``after`` is the end of the stretch each character belongs to.
        """
        at, node, length = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0
        found = []
        while len(at):
            goes_on, node = self.tree.step(node, codes[at + length])
            at, length = at[goes_on], length + 1
            ends = np.flatnonzero(self.tree.piece[node] >= 0)
            here = node[ends]
            found.append((at[ends], np.full(len(here), length), self.tree.piece[here], self.tree.weight[here]))
            inside = np.flatnonzero(at + length < after[at])
            at, node = at[inside], node[inside]
        alone = np.ones(len(codes), bool)
        alone[found[0][0]] = False
        alone = np.flatnonzero(alone)
        ones = np.ones(len(alone), np.int64)
        found.append((alone, ones, self.unknown + codes[alone], BYTE_WEIGHT * ones))
        return tuple(np.concatenate(column) for column in zip(*found))

    def _forget(self) -> None:
        self.numbers = _Numbers()
        # Where each stretch starts and ends among the positions.
        self.origin, self.last = np.empty(0, np.int64), np.empty(0, np.int64)
        # The first edge into each position; chance, start and piece of each edge.
        self.lattice = np.empty(0, np.int32), np.empty(0), np.empty(0, np.int32), np.empty(0, np.int32)

    def _numbered(self, stretches: list[str]) -> np.ndarray:
        """The number of each stretch in the lattice, which grows by those it lacks."""
        if len(self.lattice[0]) > REMEMBERED_POSITIONS:
            self._forget()
        known = len(self.numbers)
        which = np.fromiter(map(self.numbers.__getitem__, stretches), np.int64, len(stretches))
        if len(self.numbers) > known:
            self._grow(list(islice(self.numbers, known, None)))
        return which

    def _grow(self, stretches: list[str]) -> None:
        """Add the lattices of new stretches."""
        sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
        codes = np.frombuffer("".join(stretches).encode("utf-32-le"), np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place, length, piece, weight = self._edges(codes, np.cumsum(sizes)[owner])

        # A stretch of n characters has n + 1 positions. Edges are ordered by how far
        # from the start of their stretch they end, then by the position they end at.
        origin = np.cumsum(sizes + 1) - sizes - 1
        start = place + owner[place]
        end = start + length
        depth = end - origin[owner[place]]
        order = np.argsort((depth * (len(codes) + len(sizes)) + end) * (length.max() + 1) + length)
        start, end, piece, weight = start[order], end[order], piece[order], weight[order]
        groups = np.flatnonzero(np.diff(end, prepend=-1))
        into = np.zeros(len(codes) + len(sizes), np.int64)
        chance = self._filtered(start, end, weight, np.cumsum(np.bincount(depth)), len(into))

        positions, edges = len(self.lattice[0]), len(self.lattice[1])
        into[end[groups]] = groups + edges
        self.origin = np.append(self.origin, origin + positions)
        self.last = np.append(self.last, origin + sizes + positions)
        grown = into, chance, start + positions, piece
        self.lattice = tuple(np.append(old, new.astype(old.dtype)) for old, new in zip(self.lattice, grown))

    def _draw(self, which: np.ndarray, streams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of every occurrence in ``which`` and how many each has."""
        # Blocks of occurrences small enough for the processor's cache.
        blocks = [
            self._walked(
                self.origin[which[low : low + BLOCK]],
                self.last[which[low : low + BLOCK]],
                streams[low : low + BLOCK],
                self.lattice,
            )
            for low in range(0, len(which), BLOCK)
        ]
        return tuple(np.concatenate(column) for column in zip(*blocks))

    @staticmethod
    def _walked(
        origin: np.ndarray, at: np.ndarray, streams: np.ndarray, lattice: tuple[np.ndarray, ...]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backward sampling: walk from the end of each stretch to its start."""
        into, chance, start, piece = lattice
        walking = np.arange(len(at))
        counts = np.zeros(len(at), np.int64)
        steps = []
        while len(walking):
            turn = mixed(streams + np.uint64(len(steps) + 1))
            drawn = (turn >> np.uint64(11)) * 2.0**-53
            edge = into[at]
            behind = np.flatnonzero(chance[edge] <= drawn)
            while len(behind):
                edge[behind] += 1
                behind = behind[chance[edge[behind]] <= drawn[behind]]
            steps.append((walking, piece[edge]))
            counts[walking] += 1
            at = start[edge]
            going = np.flatnonzero(at > origin)
            walking, at, origin, streams = walking[going], at[going], origin[going], streams[going]
        ends = np.cumsum(counts)
        ids = np.empty(ends[-1], np.int64)
        for number, (drawn, found) in enumerate(steps):
            ids[ends[drawn] - 1 - number] = found
        return ids, counts

    @staticmethod
    def _filtered(
        start: np.ndarray, end: np.ndarray, weight: np.ndarray, bounds: np.ndarray, positions: int
    ) -> np.ndarray:
        """Forward filtering: the chance that a path through a position came along an edge.

        Chances add up over the edges into a position, so the last one is 1.
        ``bounds`` parts the edges by distance from the start of their stretch.
        """
        total = np.zeros(positions)
        chance = np.empty(len(end))
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if low == high:
                continue
            paths = total[start[low:high]] + weight[low:high]
            ends = end[low:high]
            heads = np.flatnonzero(np.diff(ends, prepend=-1))
            times = np.diff(np.append(heads, len(ends)))
            most = np.maximum.reduceat(paths, heads)
            share = np.exp(paths - np.repeat(most, times))
            sums = np.add.reduceat(share, heads)
            total[ends[heads]] = most + np.log(sums)
            share /= np.repeat(sums, times)
            for number in range(1, times.max()):
                later = heads[times > number] + number
                share[later] += share[later - 1]
            share[heads + times - 1] = 1
            chance[low:high] = share
        return chance

    def _spelled(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their bytes."""
        odd = np.flatnonzero(ids >= self.unknown)
        if len(odd) == 0:
            return ids.astype(np.int32), counts
        codes, where = np.unique(ids[odd] - self.unknown, return_inverse=True)
        spellings = [self.byte_ids[list(chr(code).encode())] for code in codes.tolist()]
        widths = np.ones(len(ids), np.int64)
        widths[odd] = np.array([len(spelling) for spelling in spellings])[where]
        ends = np.cumsum(widths)
        out = np.repeat(ids, widths)
        table = np.array([np.resize(spelling, 4) for spelling in spellings])
        for number in range(4):
            has = widths[odd] > number
            out[(ends - widths)[odd[has]] + number] = table[where[has], number]
        bounds = np.append(0, ends)[np.append(0, np.cumsum(counts))]
        return out.astype(np.int32), np.diff(bounds)
