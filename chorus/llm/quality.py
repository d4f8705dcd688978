"""Quality scores from supervised subword embeddings.

A text is the mean of learned vectors for its words and character n-grams,
which are hashed to a fixed number of places.  A softmax layer turns the mean
into the probabilities of the two labels.  Vectors and layer are trained
together by stochastic gradient descent.

The layer is linear, so each place's vector can be multiplied by it once,
after training.  Scoring then looks up one number per word or n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.llm.shared import in_small_batches
from chorus.session import stored

# Words and n-grams are hashed to so many bits; the first two places are for the text's end and repeated words.
FEATURE_BITS = 17
TEXT_END, REPEATED = 0, 1
NGRAMS = (3, 4)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Bytes taken at a time, which bounds memory on long texts.
PART = 1 << 20
# Every byte of a word is multiplied by the power for its place in the word.
POWERS = np.cumprod(np.full(256, 0x100000001B3, np.uint64))
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _place(codes: np.ndarray) -> np.ndarray:
    """Places of 64-bit codes, by their product's highest bits."""
    return ((codes * FACTOR) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _words(data: np.ndarray) -> np.ndarray:
    """Places of the words; a word that repeats the one before it has the same place whatever it is."""
    inside = np.r_[False, ~SPACE[data], False]
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    if not len(starts):
        return np.zeros(0, np.int64)
    lengths = ends - starts
    taken = inside[1:-1]
    offset = np.flatnonzero(taken) - np.repeat(starts, lengths)
    codes = np.add.reduceat((data[taken].astype(np.uint64) + np.uint64(1)) * POWERS[offset & 255],
                            np.r_[0, np.cumsum(lengths)[:-1]])
    places = _place(codes)
    places[1:][codes[1:] == codes[:-1]] = REPEATED
    return places


def features(text: str | None) -> Iterator[np.ndarray]:
    """Places of a text's end, words and character n-grams (over bytes, spaces included), part by part."""
    yield np.array([TEXT_END])
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    for start in range(0, len(data), PART):
        part = data[start:start + PART]
        yield _words(part)
        wide = part.astype(np.uint64)
        for n in NGRAMS:
            codes = np.full(max(0, len(part) - n + 1), n, np.uint64)
            for k in range(n if len(codes) else 0):
                codes = codes << np.uint64(8) | wide[k:len(part) - n + k + 1]
            yield _place(codes)


@dataclass
class QualityModel:
    """Per place the evidence for label 1: its vector times the difference of the layer's two columns."""

    evidence: np.ndarray

    def score(self, text: str | None) -> float:
        """The probability of label 1, from 0 to 1; a null text counts as empty."""
        total, count = 0.0, 0
        for places in features(text):
            total += float(self.evidence[places].sum(dtype=np.float64))
            count += len(places)
        return float(1 / (1 + np.exp(-np.clip(total / count, -30, 30))))


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 16, steps: int = 20_000,
        rate: float = 0.1, seed: int = 7) -> QualityModel:
    """Train vectors of ``size`` numbers on texts, each given as its places and how often it has them.

    Each step moves the text's mean vector by ``rate`` times its gradient,
    however many words the text has.  All texts are used in turn, as often as
    ``steps`` allows, while the rate falls to zero.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << FEATURE_BITS, size)).astype(np.float32)
    layer = np.zeros((size, 2), np.float32)
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-steps // len(texts)))])[:steps] if texts else []
    for step, k in enumerate(order):
        places, counts = texts[k]
        share = (counts / counts.sum()).astype(np.float32)
        mean = share @ vectors[places]
        odds = np.exp(mean @ layer - (mean @ layer).max())
        error = odds / odds.sum() - np.eye(2, dtype=np.float32)[labels[k]]
        now = np.float32(rate * (1 - step / steps))
        gradient = layer @ error
        layer -= now * np.outer(mean, error)
        vectors[places] -= np.outer(share * (now / (share @ share)), gradient)
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows_per_label: int = 2_000,
          doc_id: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit a model on the documents that have the label 0 or 1 in ``labels``; null labels are left out.

    About ``rows_per_label`` documents of each label are used, chosen by a hash
    of their id; that bounds training at any input size.  Workers turn their
    whole texts into places with counts, of which a text has at most
    ``2 ** FEATURE_BITS``, and one task trains on them.  Without labelled
    documents every text scores 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    known = known.distinct().join(docs.select(F.col(doc_id).alias("id")), "id", "left_semi")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    chosen = known.where(F.lit(False))
    for value, size in sizes.items():
        chosen = chosen.unionByName(known.where((F.col("label") == value) & (draw < rows_per_label / size)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [np.unique(np.concatenate(list(features(x))), return_counts=True) for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch["id"], batch["label"], pa.array([p.astype("<i4").tobytes() for p, _ in counted], pa.binary()),
                pa.array([n.astype("<i4").tobytes() for _, n in counted], pa.binary())], ["id", "label", "places", "counts"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("places", "counts", "label")))]
        texts = [(np.frombuffer(places, "<i4"), np.frombuffer(counts, "<i4")) for places, counts, _ in rows]
        model = fit(texts, np.array([row[2] for row in rows], np.int64))
        yield pa.RecordBatch.from_pydict({"evidence": [model.evidence.astype("<f4").tobytes()]})

    kind = docs.schema[doc_id].dataType.simpleString()
    texts = in_small_batches(docs).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    texts = texts.join(F.broadcast(chosen), "id")  # about 2 * rows_per_label distinct ids, so no text is shuffled
    counted = texts.select("id", "label", "text").mapInArrow(count, f"id {kind}, label int, places binary, counts binary")
    model = stored(counted.repartition(1).sortWithinPartitions("id", "label", "places").mapInArrow(learn, "evidence binary"))
    learned = model.first()
    return QualityModel(np.frombuffer(learned["evidence"], "<f4")) if learned else fit([], np.zeros(0, np.int64))


def quality(text: str | Column, model: QualityModel) -> Column:
    """The score of a text column."""
    return F.pandas_udf(lambda texts: pd.Series([model.score(x) for x in texts], dtype="float64"), "double")(text)
