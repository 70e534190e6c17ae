"""Toxicity scores from how well two zstandard dictionaries compress a text.

One dictionary holds what toxic texts say and others don't, the other the most
common words of ordinary text. A window is one word between spaces, repeated so
that it is long enough to compress. Where the toxic dictionary saves about
half of a word's bytes against the ordinary one, the window speaks for toxicity.
A logistic curve fitted on labelled texts turns the number of such windows into
a score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Labelled rows used for training, those with the smallest hash of their id.
TRAINING_ROWS = 20_000
ORDINARY_WORDS = 1_000
TOXIC_WORDS = 2_000
# A toxic word is this many times as common in toxic texts as in others. It occurs
# in three of them or more; chance alone asks for more as their number grows.
TIMES_AS_COMMON = 8
# Smallest share of toxic texts that hold a toxic word. Copies make the words of a
# single text look telling, so training keeps the share that predicts best.
LEAST_SHARES = (0.0, 0.01, 0.015, 0.02, 0.03, 0.05)
SAVED_SHARE = 0.45
REPEATS = 4
REJECT_AT = 0.3
REMEMBERED_WORDS = 300_000

_LETTERS = bytes(
    code if code > 127 or chr(code).islower() else code + 32 if chr(code).isupper() else 32
    for code in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return [] if text is None else text.encode().translate(_LETTERS).split()


@dataclass(frozen=True)
class Dictionaries:
    """Words of toxic and of ordinary texts, the most telling ones last."""

    toxic: tuple[bytes, ...]
    ordinary: tuple[bytes, ...]

    def counter(self) -> Callable[[str | None], tuple[int, int]]:
        """A function from a text to its number of toxic windows and of all windows."""
        toxic, ordinary = _content(self.toxic), _content(self.ordinary)
        shorter, longer = _compressor(toxic), _compressor(ordinary)
        pieces = {toxic[i : i + 4] for i in range(len(toxic) - 3)}

        class Verdicts(dict):
            def __missing__(self, word: bytes) -> bool:
                if len(self) >= REMEMBERED_WORDS:
                    self.clear()
                window = b" " + word + b" "
                # Without four bytes in common the toxic dictionary saves nothing.
                verdict = any(window[i : i + 4] in pieces for i in range(len(window) - 3))
                if verdict:
                    window = (b" " + word) * REPEATS + b" "
                    saved = len(longer.compress(window)) - len(shorter.compress(window))
                    verdict = saved >= SAVED_SHARE * len(word)
                self[word] = verdict
                return verdict

        verdicts = Verdicts()

        def count(text: str | None) -> tuple[int, int]:
            words = words_of(text)
            return sum(map(verdicts.__getitem__, words)), len(words)

        return count


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    weights: tuple[float, ...]

    def score(self, text: F.Column) -> F.Column:
        """Probability between 0 and 1 that a text is toxic; NULL counts as empty."""

        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            count = self.dictionaries.counter()
            for texts in batches:
                counts = np.array([count(text) for text in texts]).reshape(-1, 2)
                yield pd.Series(_logistic(_features(counts) @ np.array(self.weights)))

        return F.pandas_udf(scores, "double")(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1.

    At most TRAINING_ROWS labelled rows are used, whatever the size of the tables.
    The curve is fitted on word counts from dictionaries of the other half of the
    rows, so it isn't misled by words that only mark a training text. Without
    labelled texts of both kinds every score is the share of toxic ones (0 if none).
    """
    sample = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_ROWS)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).alias("half")
    words = _word_counts(texts.select("text", "toxic", half))

    folds = [[_dictionaries(words, [1 - fold], share) for fold in (0, 1)] for share in LEAST_SHARES]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = [[fold.counter() for fold in pair] for pair in folds]
        for batch in batches:
            for share, pair in zip(LEAST_SHARES, counters):
                rows = [pair[fold](text) for fold, text in zip(batch["half"], batch["text"])]
                counts = pd.DataFrame(rows, columns=["found", "words"])
                yield counts.assign(toxic=batch["toxic"].array, share=share)

    counts = (
        texts.select("text", "toxic", half)
        .mapInPandas(count, "found long, words long, toxic int, share double")
        .toPandas()
    )
    fits = []
    for share in LEAST_SHARES:
        rows = counts[counts["share"] == share]
        found, toxic = rows[["found", "words"]].to_numpy(), rows["toxic"].to_numpy()
        weights = _fitted(found, toxic)
        fits.append((_loss(_features(found), toxic, np.array(weights)), share, weights))
    _, share, weights = min(fits)
    return ToxicityModel(_dictionaries(words, [0, 1], share), weights)


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned without the held-out quarter of ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    score = training_model(docs, spark.read.parquet(f"{root}/labels.parquet")).score(F.col("text"))
    return docs.select("doc_id", is_held_out("doc_id").alias("held_out"), score.alias("score")).select(
        "*", (F.col("score") >= REJECT_AT).cast("int").alias("predicted")
    )


def training_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model that has seen no held-out label."""
    return fit_toxicity(docs, labels.where(~is_held_out("doc_id")))


def is_held_out(doc_id: str) -> F.Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def _content(words: tuple[bytes, ...]) -> bytes:
    # zstandard needs some bytes and never starts a match in the last eight of them.
    return b" " + b" ".join(words) + b" " * 9


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=15,
        hash_log=12,
        chain_log=12,
        search_log=4,
        min_match=4,
        target_length=16,
        strategy=zstandard.STRATEGY_LAZY2,
        write_content_size=0,
        write_checksum=0,
        write_dict_id=0,
    )
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)


def _word_counts(texts: DataFrame) -> pd.DataFrame:
    """How many texts of each half and kind hold a word: the words a dictionary may take."""

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # The empty word counts the texts themselves.
            words = [[b"", *set(words_of(text))] for text in batch["text"]]
            yield batch.drop(columns="text").assign(words=words)

    kinds = {f"texts_{half}_{toxic}": (half, toxic) for half in (0, 1) for toxic in (0, 1)}
    counts = (
        texts.mapInPandas(distinct, "toxic int, half long, words array<binary>")
        .select("toxic", "half", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            *(
                F.count_if((F.col("half") == half) & (F.col("toxic") == toxic)).alias(name)
                for name, (half, toxic) in kinds.items()
            )
        )
    )
    toxic = F.col("texts_0_1") + F.col("texts_1_1")
    ordinary = F.col("texts_0_0") + F.col("texts_1_0")
    most_common = counts.orderBy(F.desc(ordinary), "word").limit(2 * ORDINARY_WORDS)
    telling = (
        counts.where(toxic >= 3)
        .orderBy(F.desc(toxic / (ordinary + 1)), F.desc(toxic), "word")
        .limit(10 * TOXIC_WORDS)
    )
    return most_common.union(telling).distinct().toPandas()


def _dictionaries(words: pd.DataFrame, halves: list[int], least_share: float) -> Dictionaries:
    toxic = sum(words[f"texts_{half}_1"] for half in halves)
    ordinary = sum(words[f"texts_{half}_0"] for half in halves)
    names = words["word"].map(bytes)
    total = names == b""
    n_toxic, n_ordinary = int(toxic[total].sum()), int(ordinary[total].sum())
    telling = (
        ~total
        & (toxic >= max(3, n_toxic**0.5 / 5, n_toxic * least_share))
        & (toxic * n_ordinary >= TIMES_AS_COMMON * (ordinary + 0.5) * n_toxic)
    )

    def best(counts: pd.Series, most: int) -> tuple[bytes, ...]:
        ranked = pd.DataFrame({"count": counts, "name": names[counts.index]})
        return tuple(ranked.sort_values(["count", "name"])["name"].tail(most))

    plain = ordinary[~total & ~telling & (ordinary > 0)]
    return Dictionaries(best(toxic[telling], TOXIC_WORDS), best(plain, ORDINARY_WORDS))


def _features(counts: np.ndarray) -> np.ndarray:
    found, words = counts[:, 0], counts[:, 1]
    share = found / (words + 30)
    return np.stack([np.ones(len(counts)), np.log1p(found), np.minimum(found, 2), np.sqrt(share)], axis=1)


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def _loss(features: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    """Negative log-likelihood of the labels."""
    return float(np.logaddexp(0, np.where(toxic == 1, -1, 1) * (features @ weights)).sum())


def _fitted(counts: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression with a light penalty, by Newton's method."""
    weights = np.zeros(4)
    if len(toxic) == 0 or toxic.min() == toxic.max():
        weights[0] = 30.0 if len(toxic) and toxic.min() == 1 else -30.0
        return tuple(weights.tolist())
    features = _features(counts)
    penalty = np.diag([0.01, 0.1, 0.1, 0.1])

    def loss(weights: np.ndarray) -> float:
        return _loss(features, toxic, weights) + float(weights @ penalty @ weights / 2)

    for _ in range(50):
        chance = _logistic(features @ weights)
        slope = features.T @ (chance - toxic) + penalty @ weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + penalty
        step = np.linalg.solve(curve, slope)
        # On texts the counts tell apart fully, a whole step may lead away.
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
    return tuple(weights.tolist())
