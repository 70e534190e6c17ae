"""Compact exchange of numbered positions between tasks.

Operators that look for repeated word sequences send one entry for nearly every
word of the corpus through a shuffle. Packed arrays carry an entry in about six
bytes instead of a row of its own. A *slice* is the text one task handles at a
time; entries of one slice that fall into the same bucket travel together.

An exchange has three steps: tasks send the entries of their slices to buckets,
each bucket compares what it got and answers the slices, and every slice sums up
its answers. A slice is named after its content, so the input must give the same
rows when a lost task runs again, as stored tables do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text bytes whose entries meet in one bucket; bounds the memory of its task.
BUCKET_BYTES = 6 << 20

ENTRIES = "bucket int, slice long, codes binary, places binary"
ANSWERS = "slice long, summary binary, places binary, counts binary"


def exchange(
    docs: DataFrame,
    send: Callable[[Iterator[pd.DataFrame]], Iterator[tuple[int, bytes, Iterable[tuple]]]],
    meet: Callable[[list[tuple[bytes, bytes]]], Iterable[tuple[int, np.ndarray, np.ndarray]]],
    sum_up: Callable[[bytes, list[tuple[np.ndarray, np.ndarray]]], pd.DataFrame],
    buckets: int,
    schema: str,
) -> DataFrame:
    """Let slices of ``docs`` find what they share with each other.

    ``send`` yields the name of a slice, a summary kept for its last step and
    its packed entries. ``meet`` gets the packed rows of one bucket and yields
    answers: the number of the row, places and a count for each place.
    ``sum_up`` turns the summary and answers of a slice into rows of ``schema``.
    """

    def sending(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name, summary, entries in send(batches):
            rows = [(number, name, codes, places) for number, codes, places in entries]
            # Summaries travel beside the entries, in buckets of their own.
            rows.append((-1 - name % buckets, name, summary, None))
            yield pd.DataFrame(rows, columns=["bucket", "slice", "codes", "places"])

    def meeting(group: pd.DataFrame) -> pd.DataFrame:
        if group["bucket"].iat[0] < 0:
            rows = [(name, summary, None, None) for name, summary in zip(group["slice"], group["codes"])]
        else:
            names = group["slice"].to_numpy()
            rows = [
                (names[number], None, places.astype(np.uint32).tobytes(), counts.astype(np.uint32).tobytes())
                for number, places, counts in meet(list(zip(group["codes"], group["places"])))
            ]
        return pd.DataFrame(rows, columns=["slice", "summary", "places", "counts"])

    def summing(group: pd.DataFrame) -> pd.DataFrame:
        is_summary = group["summary"].notna()
        answers = [
            (np.frombuffer(places, np.uint32), np.frombuffer(counts, np.uint32))
            for places, counts in zip(group["places"][~is_summary], group["counts"][~is_summary])
        ]
        return sum_up(group["summary"][is_summary].iat[0], answers)

    return (
        docs.mapInPandas(sending, ENTRIES)
        .groupBy("bucket")
        .applyInPandas(meeting, ANSWERS)
        .groupBy("slice")
        .applyInPandas(summing, schema)
    )


def by_row(rows: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Answers from places of many packed rows: each place once, with its count."""
    found, counts = np.unique(rows.astype(np.int64) << 32 | places, return_counts=True)
    rows, places = found >> 32, found & 0xFFFFFFFF
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(rows))):
        yield int(rows[start]), places[start:end], counts[start:end]


def bucket_count(docs: DataFrame, column: str = "text", of_bytes: int = BUCKET_BYTES) -> int:
    """Buckets needed for all texts, from their total length."""
    total = docs.agg(F.sum(F.octet_length(column).cast("double"))).first()[0]
    return int((total or 0) // of_bytes) + 1


def pack(
    keys: np.ndarray, places: np.ndarray, buckets: int, whole: bool = False
) -> Iterator[tuple[int, bytes, bytes]]:
    """Split entries into buckets by key; ``places`` must not decrease.

    Within a bucket a key keeps 32 of its bits unless ``whole``, so a bucket may
    now and then take two keys for one. Callers confirm what they find.
    """
    bucket = (keys % np.uint64(buckets)).astype(np.uint32)
    order = np.argsort(bucket, kind="stable")
    codes = (keys if whole else (keys >> np.uint64(32)).astype(np.uint32))[order]
    places = places[order].astype(np.int64)
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    start = 0
    for number, end in enumerate(ends.tolist()):
        if end > start:
            steps = np.diff(places[start:end], prepend=0)
            narrow = np.uint16 if steps.max() < 1 << 16 else np.uint32
            yield number, codes[start:end].tobytes(), steps.astype(narrow).tobytes()
        start = end


def unpack(
    parts: list[tuple[bytes, bytes]], whole: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, the number of their packed row and their places, for all rows of a bucket."""
    codes = [np.frombuffer(part, np.uint64 if whole else np.uint32) for part, _ in parts]
    places = []
    for keys, (_, steps) in zip(codes, parts):
        narrow = np.uint16 if len(steps) == 2 * len(keys) else np.uint32
        places.append(np.cumsum(np.frombuffer(steps, narrow), dtype=np.int64))
    rows = np.repeat(np.arange(len(parts)), [len(keys) for keys in codes])
    return np.concatenate(codes), rows, np.concatenate(places)
