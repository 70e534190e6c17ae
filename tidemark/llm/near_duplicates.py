"""Exact near-duplicate join: documents whose five-word shingles overlap by 75 %.

The join finds every pair with ``intersection / union >= 0.75`` and returns the
groups those links connect. It never compares all pairs of a large group:

1. Documents with equal shingle sets become one class.
2. An extended prefix of each set is looked up across the corpus. A document
   linked to another shares a known number of prefix shingles with it, so the
   many documents that share fewer with all others leave here.
3. Near copies gather around centres (one of the documents with a common minimal
   hash) in a few rounds, each link confirmed by an exact comparison.
4. Only links between the groups found so far are still missing. A document with
   such a link shares three quarters of its shingles with other groups; the rest,
   most members of large groups included, leave here.
5. The remaining links are found through a prefix index. Shingles are ordered by
   the number of groups that hold them, rare first. A rare shingle is a key of its
   own; frequent ones are only indexed as pairs, for which the prefix is one
   shingle longer. Documents with a common key gather once more. Then keys connect
   centres, not their members, and the triangle inequality of the Jaccard
   distance tells which members still need a look. Those meet in blocks of bounded
   size, where all of them are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import fresh_location, session_conf
from tidemark.llm import packed
from tidemark.llm.signature_join import DOCUMENT_BYTES, components_of, links_between, meetings
from tidemark.llm.words import SMALL_BATCHES, distinct, mixed, runs_of, slices, word_numbers
from tidemark.operators.components import connected_components
from tidemark.sinks.scratch import Scratch, stored

SHINGLE_WORDS = 5
# Two sets link when LINK_PARTS * union <= LINK_WHOLE * intersection.
LINK_PARTS, LINK_WHOLE = 75, 100
FARTHEST = 1 - LINK_PARTS / LINK_WHOLE
# A shingle held by more groups than this is frequent and indexed in pairs.
FREQUENT_CENTRES = 16
# Independent minimal hashes through which near copies find their centre.
GATHERING_KEYS = 4
GATHERING_ROUNDS = 2
# Further rounds in which documents gather through the keys of the prefix index.
KEY_ROUNDS = 1


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of every document of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: doc_id, n_shingles (size of the set of
    five-word shingles, ASCII letters lower-cased) and component_id, the
    smallest doc_id reachable through links. A text of fewer than five words is
    one shingle. A NULL text, or one without words, has none and links with
    nothing. Each row of a repeated doc_id gets the component of its own text;
    rows without a doc_id get no component. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with Scratch(spark, "near-duplicates") as scratch, session_conf(spark, SMALL_BATCHES):
        sets = scratch.store(
            docs.mapInPandas(_fingerprints, "doc_id long, n_shingles long, high long, low long"),
            "fingerprints",
        )
        classes = scratch.store(
            sets.where("high is not null and doc_id is not null")
            .groupBy("high", "low")
            .agg(F.min("doc_id").alias("first_id")),
            "classes",
        )
        links = _links(docs, classes, scratch)
        labels = connected_components(links, scratch)
        groups = classes.join(labels, classes.first_id == labels.node, "left").select(
            "high", "low", F.coalesce("label", "first_id").alias("group_id")
        )
        result = sets.join(groups, ["high", "low"], "left").select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias(
                "component_id"
            ),
        )
        return stored(result, fresh_location(spark, "near-duplicates"))


def near_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))


# ------------------------------------------------------------------ shingle sets
def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as sorted numbers."""
    if text is None:
        return np.empty(0, np.uint64)
    words = word_numbers(text.encode().lower())
    return distinct(runs_of(words, min(SHINGLE_WORDS, len(words)) or SHINGLE_WORDS))


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in slices(batches):
        sets = [shingle_set(text) for text in batch["text"]]
        digests = b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets)
        halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
        sizes = np.array([len(s) for s in sets])
        out = pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": sizes})
        for name, column in (("high", 0), ("low", 1)):
            out[name] = pd.array(halves[:, column], "Int64")
            out.loc[sizes == 0, name] = pd.NA
        yield out


def _least_shared(size: int) -> int:
    """Shingles a set of this size shares with any set it links to."""
    return -(-size * LINK_PARTS // LINK_WHOLE)


def _extended_prefix(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """The first shingles of a sorted set, and how many of them any linked set has there too.

    A set of ``n`` shingles gives its first ``n - least_shared(n) + n // 8``. A
    linked set gives as many by its own size, at least three quarters of this one,
    so the two prefixes have at least ``least_shared(n) // 8`` shingles in common
    (one for small sets).
    """
    least = _least_shared(len(shingles))
    return shingles[: len(shingles) - least + max(1, len(shingles) // 8)], max(1, least // 8)


# ------------------------------------------------- documents that may have a partner
def _promising(docs: DataFrame, buckets: int) -> DataFrame:
    """Documents that share enough of their extended prefix with other documents."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in slices(batches):
            batch = batch.dropna().sort_values("doc_id", ignore_index=True)
            prefixes, ids, needs, seen = [], [], [], set()
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text)
                digest = xxhash.xxh3_128_digest(shingles.tobytes())
                if len(shingles) == 0 or digest in seen:
                    continue
                seen.add(digest)
                prefix, need = _extended_prefix(shingles)
                prefixes.append(prefix)
                ids.append(doc_id)
                needs.append(need)
            if not ids:
                continue
            keys = np.concatenate(prefixes)
            owners = np.repeat(np.arange(len(ids)), [len(p) for p in prefixes])
            # Shingles that repeat within the slice are counted here and sent once,
            # so a bucket gets a common shingle once per slice, not once per document.
            _, where, times = np.unique(keys, return_inverse=True, return_counts=True)
            known = times[where] > 1
            counts = np.bincount(owners[known], minlength=len(ids))
            first = np.zeros(len(keys), bool)
            first[np.unique(where, return_index=True)[1]] = True
            places = np.where(known, len(ids), owners)[first]
            order = np.argsort(places, kind="stable")
            ids = np.array(ids, np.int64)
            name = xxhash.xxh64_intdigest(ids.tobytes()) >> 1
            summary = np.stack([ids, counts, np.array(needs)]).astype(np.int64).tobytes()
            yield name, summary, packed.pack(keys[first][order], places[order], buckets)

    def meet(parts: list[tuple[bytes, bytes]]) -> Iterator[tuple]:
        codes, rows, owners = packed.unpack(parts)
        order = np.argsort(codes)
        same = codes[order][1:] == codes[order][:-1]
        shared = order[np.append(same, False) | np.append(False, same)]
        yield from packed.by_row(rows[shared], owners[shared])

    def sum_up(summary: bytes, answers: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        ids, counts, needs = np.frombuffer(summary, np.int64).reshape(3, -1)
        sums = np.append(counts, 0)
        for owners, found in answers:
            sums[owners] += found
        return pd.DataFrame({"doc_id": ids[sums[:-1] >= needs]})

    return packed.exchange(docs, send, meet, sum_up, buckets, "doc_id long")


# ------------------------------------------------------------------------- links
def _links(docs: DataFrame, classes: DataFrame, scratch: Scratch) -> DataFrame:
    """Enough confirmed links (u, v) between classes to connect every component."""
    promising = scratch.store(_promising(docs, packed.bucket_count(docs)), "promising")
    chosen = scratch.store(
        promising.join(classes, promising.doc_id == classes.first_id, "left_semi").distinct(),
        "chosen",
    )
    items = scratch.store(docs.join(chosen, "doc_id", "left_semi"), "items")

    signatures = scratch.store(_signatures(items), "signatures")
    near = None

    def gather(pairs: DataFrame, number: int) -> None:
        """Add the links among ``pairs`` to those found."""
        nonlocal near
        possible = scratch.store(_possible(pairs, signatures), "gathered")
        linked = _compared(possible, items).where(_is_link()).select(
            "a", "b", _distance(), F.lit(number).alias("round")
        )
        linked = scratch.store(linked, "near")
        near = linked if near is None else near.unionByName(linked)

    def stars_of(near: DataFrame) -> DataFrame:
        """Group and centre of every chosen document, and its distance from the centre."""
        centres = near.groupBy("a").agg(F.min(F.struct("round", "b", "distance")).alias("to"))
        groups = connected_components(near.select(F.col("a").alias("u"), F.col("b").alias("v")), scratch)
        stars = (
            chosen.join(centres, chosen.doc_id == centres.a, "left")
            .join(groups, chosen.doc_id == groups.node, "left")
            .select(
                "doc_id",
                F.coalesce("label", "doc_id").alias("group"),
                F.coalesce("to.b", "doc_id").alias("centre"),
                F.coalesce("to.distance", F.lit(0.0)).alias("radius"),
            )
        )
        return scratch.store(stars, "stars")

    for number in range(GATHERING_ROUNDS):
        gather(_gathered(items, number), number)
    stars = stars_of(near)
    indexed = scratch.store(_indexed(items, stars, scratch), "indexed")
    for number in range(GATHERING_ROUNDS, GATHERING_ROUNDS + KEY_ROUNDS):
        gather(_gathered_by_key(_placed(indexed, stars), number), number)
        stars = stars_of(near)
    placed = _placed(indexed, stars)
    several = placed.groupBy("key").agg(F.min("group").alias("one"), F.max("group").alias("two")).where("one != two")
    keys = scratch.store(placed.join(several, "key", "left_semi"), "keys")
    found = near.select(F.col("a").alias("u"), F.col("b").alias("v"))
    possible = scratch.store(_possible(_centre_pairs(keys), signatures), "possible")
    checked = scratch.store(_compared(possible, items), "centres")
    found = found.unionByName(checked.where(_is_link()).select(F.col("a").alias("u"), F.col("b").alias("v")))
    reach = F.lit(FARTHEST + 1e-9) + F.col("reach_a") + F.col("reach_b")
    undecided = checked.where(~_is_link() & (_distance() <= reach)).select(F.col("a").alias("u"), F.col("b").alias("v"))
    if undecided.isEmpty():
        return found
    return found.unionByName(scratch.store(_member_links(undecided, keys, items, scratch), "members"))


def _is_link() -> F.Column:
    return F.col("shared") * LINK_WHOLE >= F.col("total") * LINK_PARTS


def _distance() -> F.Column:
    return (1 - F.col("shared") / F.col("total")).alias("distance")


def parities(shingles: np.ndarray) -> np.ndarray:
    """A bit for each of at least four times as many bins as shingles: odd or even count."""
    width = max(64, 1 << (4 * len(shingles) - 1).bit_length()) if len(shingles) else 64
    return np.packbits(np.bincount((shingles % np.uint64(width)).astype(np.int64), minlength=width) & 1)


def most_shared(size_a: int, bits_a: np.ndarray, size_b: int, bits_b: np.ndarray) -> int:
    """An upper bound of the shingles two sets share, from their parities.

    A bin whose parity differs holds a shingle that only one of the sets has.
    The longer row of bins is folded to the length of the other.
    """
    if len(bits_a) > len(bits_b):
        bits_a, bits_b = bits_b, bits_a
    folded = np.bitwise_xor.reduce(bits_b.reshape(-1, len(bits_a)), axis=0)
    return (size_a + size_b - int(np.bitwise_count(folded ^ bits_a).sum())) // 2


def _signatures(items: DataFrame) -> DataFrame:
    """Set size and parities of every item."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            sets = [shingle_set(text) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "size": [len(shingles) for shingles in sets],
                    "bits": [parities(shingles).tobytes() for shingles in sets],
                }
            )

    return items.mapInPandas(sign, "doc_id long, size int, bits binary")


def _possible(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Pairs whose parities leave room for a link, of themselves or within their reach."""

    def filtered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = (batch[name] for name in ("size_a", "bits_a", "size_b", "bits_b", "reach_a", "reach_b"))
            keep = []
            for size_a, bits_a, size_b, bits_b, reach_a, reach_b in zip(*columns):
                bits = np.frombuffer(bits_a, np.uint8), np.frombuffer(bits_b, np.uint8)
                shared = min(size_a, size_b, most_shared(size_a, bits[0], size_b, bits[1]))
                distance = 1 - shared / (size_a + size_b - shared)
                keep.append(distance <= FARTHEST + reach_a + reach_b + 1e-9)
            yield batch.loc[keep, ["a", "b", "reach_a", "reach_b"]]

    sides = [
        signatures.select(F.col("doc_id").alias(s), F.col("size").alias(f"size_{s}"), F.col("bits").alias(f"bits_{s}"))
        for s in "ab"
    ]
    return (
        pairs.join(sides[0], "a")
        .join(sides[1], "b")
        .mapInPandas(filtered, "a long, b long, reach_a double, reach_b double")
    )


def _compared(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Exact size of the intersection and union of each pair of items (``a``, ``b``)."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last: dict[str, tuple] = {"text_a": (None, None), "text_b": (None, None)}

        def of(side: str, text: str) -> np.ndarray:
            if last[side][0] != text:
                last[side] = (text, shingle_set(text))
            return last[side][1]

        for batch in batches:
            shared, total = [], []
            for text_a, text_b in zip(batch["text_a"], batch["text_b"]):
                one, two = of("text_a", text_a), of("text_b", text_b)
                both = np.concatenate([one, two])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                shared.append(common)
                total.append(len(both) - common)
            yield batch.drop(columns=["text_a", "text_b"]).assign(shared=shared, total=total)

    # Pairs are few, so most texts need not move.
    texts = [
        items.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}")).join(pairs.select(s), s, "left_semi")
        for s in "ab"
    ]
    joined = pairs.join(texts[0], "a").join(texts[1], "b")
    columns = [f for f in joined.schema if not f.name.startswith("text_")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns)
    return joined.mapInPandas(compare, f"{schema}, shared long, total long")


def _gathered(items: DataFrame, number: int) -> DataFrame:
    """Pairs of an item and one of those with the same minimal hash.

    Round 0 chooses the smallest id, later ones another item each.
    """
    turns = mixed(np.arange(1, GATHERING_KEYS + 1, dtype=np.uint64) + np.uint64(number * GATHERING_KEYS))

    def minimal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            keys = []
            for text in batch["text"]:
                shingles = shingle_set(text)
                lows = [mixed(shingles ^ turn).min() ^ turn for turn in turns]
                keys.append(np.array(lows, np.uint64).view(np.int64))
            yield pd.DataFrame({"a": batch["doc_id"], "keys": keys})

    rows = items.mapInPandas(minimal, "a long, keys array<long>").select(
        "a", F.explode("keys").alias("key")
    )
    turn = F.xxhash64(F.lit(number), "a") if number else F.col("a")
    chosen = rows.groupBy("key").agg(F.min(F.struct(turn.alias("turn"), "a")).alias("to"))
    pairs = rows.join(chosen, "key").select("a", F.col("to.a").alias("b")).where("a != b").distinct()
    return pairs.select("a", "b", F.lit(0.0).alias("reach_a"), F.lit(0.0).alias("reach_b"))


def _gathered_by_key(keys: DataFrame, number: int) -> DataFrame:
    """Pairs of an item and, for each of its keys, one that has it too, if of another group."""
    turn = F.xxhash64(F.lit(number), "key", "doc_id").alias("turn")
    chosen = keys.groupBy("key").agg(F.min(F.struct(turn, "doc_id", "group")).alias("to"))
    pairs = keys.join(chosen, "key").where(F.col("group") != F.col("to.group"))
    return pairs.select(
        F.col("doc_id").alias("a"), F.col("to.doc_id").alias("b"), F.lit(0.0).alias("reach_a"), F.lit(0.0).alias("reach_b")
    ).distinct()


def _indexed(items: DataFrame, stars: DataFrame, scratch: Scratch) -> DataFrame:
    """Index keys of every item that may link with another group.

    Beside them stand its set size, how many of its shingles other groups hold
    (``sharable``) and how many of those are frequent. Buckets count the groups that
    hold a shingle. Two shingles taken for one there get the same count in every
    set, so linked sets still order their shingles alike.
    """
    limit = FREQUENT_CENTRES
    buckets = packed.bucket_count(items)
    grouped = scratch.store(items.join(stars.select("doc_id", "group"), "doc_id"), "grouped")

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in slices(batches):
            batch = batch.sort_values("doc_id", kind="stable")
            sets = [shingle_set(text) for text in batch["text"]]
            sizes = np.array([len(shingles) for shingles in sets])
            shingles, groups = np.concatenate(sets), np.repeat(batch["group"].to_numpy(np.int64), sizes)
            if len(shingles) == 0:
                continue
            # A bucket gets a shingle once for each group of the slice; its first place asks for all.
            order = np.lexsort([groups, shingles])
            ordered, owners = shingles[order], groups[order]
            begins = np.append(True, (ordered[1:] != ordered[:-1]) | (owners[1:] != owners[:-1]))
            first = order[np.flatnonzero(begins)[np.cumsum(begins) - 1]]
            asked = np.sort(order[begins])
            layout = np.append(batch["doc_id"].to_numpy(np.int64), sizes)
            rest = np.append(order[~begins], first[~begins])
            summary = np.concatenate([[len(sets), len(shingles)], layout, shingles.view(np.int64), rest])
            name = xxhash.xxh64_intdigest(summary.tobytes()) >> 1
            yield name, summary.tobytes(), _with_groups(shingles[asked], asked, groups[asked], buckets)

    def meet(parts: list[tuple[bytes, bytes]]) -> Iterator[tuple]:
        codes, rows, places = packed.unpack([(codes[: len(codes) // 3], steps) for codes, steps in parts])
        groups = np.concatenate([_joined(codes[len(codes) // 3 :]) for codes, _ in parts])
        order = np.lexsort([groups, codes])
        ordered, groups = codes[order], groups[order]
        begins = np.append(True, ordered[1:] != ordered[:-1])
        other = begins | np.append(True, groups[1:] != groups[:-1])
        heads = np.flatnonzero(begins)
        holders = np.add.reduceat(other, heads, dtype=np.int64)[np.cumsum(begins) - 1]
        several = holders > 1
        order, holders = order[several], holders[several]
        turn = np.argsort(rows[order], kind="stable")
        order, holders = order[turn], holders[turn]
        starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
        for start, end in zip(starts, np.append(starts[1:], len(order))):
            yield int(rows[order[start]]), places[order[start:end]], holders[start:end]

    def sum_up(summary: bytes, answers: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        values = np.frombuffer(summary, np.int64)
        docs, total = values[:2]
        ids, sizes, shingles, rest = np.split(values[2:], np.cumsum([docs, docs, total]))
        holders = np.zeros(total, np.int64)
        for places, counts in answers:
            holders[places] = counts
        again, first = rest.reshape(2, -1)
        holders[again] = holders[first]
        rows = []
        for doc_id, size, end in zip(ids.tolist(), sizes.tolist(), np.cumsum(sizes).tolist()):
            held, mine = holders[end - size : end], shingles[end - size : end].view(np.uint64)
            shared = np.flatnonzero(held)
            if size and len(shared) >= _least_shared(size):
                # Shingles come in order, so those with as many holders stay in it.
                shared = shared[np.argsort(held[shared], kind="stable")]
                frequent = mine[shared[held[shared] > limit]]
                rows.append((doc_id, size, len(shared), *_keys_of(mine[shared], frequent, size - len(shared))))
        return pd.DataFrame(rows, columns=["doc_id", "size", "sharable", "keys", "pair_keys", "frequent"])

    return packed.exchange(
        grouped, send, meet, sum_up, buckets,
        "doc_id long, size int, sharable int, keys array<long>, pair_keys array<long>, frequent int",
    )


def _placed(indexed: DataFrame, stars: DataFrame) -> DataFrame:
    """A row for each index key of an item, with the item's group and centre."""
    rows = indexed.join(stars, "doc_id")
    columns = ["doc_id", "size", "group", "centre", "radius"]
    # Sets that meet in a pair of frequent shingles have no rare one in common.
    return rows.select(*columns, "sharable", F.explode("keys").alias("key")).unionByName(
        rows.select(*columns, F.col("frequent").alias("sharable"), F.explode("pair_keys").alias("key"))
    )


def _with_groups(
    keys: np.ndarray, places: np.ndarray, groups: np.ndarray, buckets: int
) -> Iterator[tuple[int, bytes, bytes]]:
    """Packed entries whose codes are followed by the group each entry belongs to.

    The first bytes of all groups come first, then the second ones and so on, since
    the higher ones are mostly alike and then take no room in a shuffle.
    """
    for bucket, codes, steps in packed.pack(keys, places, buckets):
        here = packed.unpack([(codes, steps)])[2]
        mine = groups[np.searchsorted(places, here)]
        yield bucket, codes + mine.view(np.uint8).reshape(-1, 8).T.tobytes(), steps


def _joined(groups: bytes) -> np.ndarray:
    """Groups from their bytes as ``_with_groups`` orders them."""
    return np.frombuffer(groups, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def _keys_of(shingles: np.ndarray, frequent: np.ndarray, alone: int = 0) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys of the rare shingles of the prefix, keys of pairs of frequent ones, and their number.

    In an order with rare shingles first, two linked sets have their first
    common shingle in the prefix of length ``n - least_shared(n) + 1``. If it is
    frequent, all common ones are, and the first two lie in a prefix longer by one.
    ``shingles`` come in the common order. The set has ``alone`` more that no other
    group holds; they are the rarest, and no use as keys.
    """
    is_frequent = np.isin(shingles, frequent, assume_unique=True)
    rare, common = shingles[~is_frequent], shingles[is_frequent]
    size = len(shingles) + alone
    prefix = size - _least_shared(size) + 1 - alone
    pairs = np.empty(0, np.uint64)
    if len(rare) < prefix:
        first = common[: prefix + 1 - len(rare)]
        one, two = np.triu_indices(len(first), 1)
        pairs = mixed(first[one] + mixed(first[two]))
    return rare[:prefix].view(np.int64), pairs.view(np.int64), len(common)


def _centre_pairs(keys: DataFrame) -> DataFrame:
    """Pairs of centres with a key in common and how far their members reach.

    Items already connected need no comparison, so centres meet only for members
    of different groups.
    """
    groups = keys.groupBy("key", "group", "centre").agg(
        F.max("radius").alias("reach"),
        F.min("size").alias("least"),
        F.max("size").alias("most"),
        F.max("sharable").alias("sharable"),
    )
    columns = ("centre", "group", "reach", "least", "most", "sharable")
    one = groups.select("key", *(F.col(c).alias(f"{c}_a") for c in columns))
    two = groups.select("key", *(F.col(c).alias(f"{c}_b") for c in columns))
    # A set shares no more than its size, so linked sets are of similar size.
    similar = (F.col("most_a") * LINK_WHOLE >= F.col("least_b") * LINK_PARTS) & (
        F.col("most_b") * LINK_WHOLE >= F.col("least_a") * LINK_PARTS
    )
    # What they can share at all must be enough for a link.
    shared = F.least("sharable_a", "sharable_b")
    enough = shared * (LINK_WHOLE + LINK_PARTS) >= (F.col("least_a") + F.col("least_b")) * LINK_PARTS
    return (
        one.join(two, "key")
        .where((F.col("centre_a") < F.col("centre_b")) & (F.col("group_a") != F.col("group_b")) & similar & enough)
        .groupBy(F.col("centre_a").alias("a"), F.col("centre_b").alias("b"))
        .agg(F.max("reach_a").alias("reach_a"), F.max("reach_b").alias("reach_b"))
    )


def _member_links(undecided: DataFrame, keys: DataFrame, items: DataFrame, scratch: Scratch) -> DataFrame:
    """Links (u, v) that connect the members of undecided pairs of centres.

    All members of centres that hang together meet, and enough of their links to
    connect each component leave the task.
    """
    clusters = scratch.store(connected_components(undecided, scratch), "clusters")
    members = (
        keys.select("doc_id", "centre").distinct()
        .join(clusters, F.col("centre") == F.col("node"))
        .select("doc_id", F.col("label").alias("cluster"))
    )
    weights = items.groupBy("doc_id").agg((F.sum(F.octet_length("text")) + DOCUMENT_BYTES).alias("weight"))
    members = members.join(weights, "doc_id").withColumn("node", F.col("doc_id"))

    def linked(room: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"u": [], "v": []}, dtype="int64")]
        for _, meeting in room.groupby("meeting", sort=False):
            ids = meeting["doc_id"].to_numpy(np.int64)
            first = components_of(links_between([shingle_set(t) for t in meeting["text"]], LINK_PARTS))
            moved = first != np.arange(len(ids))
            found.append(pd.DataFrame({"u": ids[moved], "v": ids[first[moved]]}))
        return pd.concat(found)

    dealt = meetings(scratch.store(members, "dealt"))
    return items.join(dealt, "doc_id").groupBy("room").applyInPandas(linked, "u long, v long")
