"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  For each bit one binary classifier
over hashed byte trigrams tells the languages with a 1 from those with a 0.
A text gets the language whose codeword fits the classifiers' margins best,
so a few wrong bits are corrected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.llm.shared import in_small_batches
from chorus.session import stored

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
OTHERS = re.compile(r"[\W\d_]+")
# Trigrams are hashed to so many bits; positions are looked up so many at a time.
FEATURE_BITS = 16
LOOKED_UP = 1 << 20
# Below this lead of the best codeword over the next one, a prediction counts as ambiguous.
AMBIGUOUS = 0.02


def features(text: str) -> np.ndarray:
    """Hashed trigrams of the lower-cased letters, with one space for whatever lies between words."""
    data = np.frombuffer(f" {OTHERS.sub(' ', text.lower()).strip()} ".encode("utf-8", "replace"), np.uint8)
    data = data.astype(np.uint32)
    codes = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return (codes * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)


def codewords(classes: int, seed: int = 5) -> np.ndarray:
    """A row of +1 and -1 per class, with rows far apart.

    Up to six classes get every way of splitting them in two.  More classes
    get random splits, the best of 200 tries by least distance.
    """
    if classes <= 6:
        splits = np.arange(1, max(1, 2 ** (classes - 1)))
        return np.array([(splits >> k & 1) * 2 - 1 for k in range(classes)]).reshape(classes, -1)
    rng, length = np.random.default_rng(seed), int(np.ceil(10 * np.log2(classes)))
    tries = (rng.choice([-1, 1], (classes, length)) for _ in range(200))
    return max(tries, key=lambda code: -(code @ code.T - np.eye(classes) * 2 * length).max())


@dataclass
class LanguageModel:
    """Languages, their codewords, the bit classifiers' weights per feature, and each bit's trust per language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """For each bit, the mean evidence of the text's trigrams for a 1."""
        found = features(text)
        total = np.zeros(self.weights.shape[1])
        for start in range(0, len(found), LOOKED_UP):
            total += self.weights[found[start:start + LOOKED_UP]].sum(axis=0)
        return total / max(1, len(found))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score from 0 to 1, ambiguous); ``und`` without letters or without a model."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        loss = (self.trust * np.exp(-self.code * self.margins(text))).sum(axis=1)
        order = np.argsort(loss, kind="stable")
        score = float(1 - loss[order[0]] / loss[order[1]])
        return self.languages[order[0]], score, score < AMBIGUOUS


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = 10_000,
          doc_id: str = "doc_id") -> LanguageModel:
    """Fit a model on labelled texts, null labels left out.

    About ``rows_per_language`` texts of each language are read whole: that
    bounds the cost of training at any input size.  They are chosen by a hash of
    id and text, so copies of a text are drawn one by one.  The bit
    classifiers are naive Bayes on trigram counts that Spark sums by language.
    A second look at the same texts tells how often each bit is right for
    each language, which weighs its loss.
    """
    labelled = in_small_batches(labelled).where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy(F.col(lang).alias("lang")).agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((1 << FEATURE_BITS, 0)), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, rows_per_language / sizes[k]))])
    sample = stored(labelled.where(F.pmod(F.xxhash64(doc_id, text), F.lit(1 << 30)) < share[F.col(lang)] * (1 << 30))
                    .select(F.col(text).alias("text"), F.col(lang).alias("lang")))
    place = {k: i for i, k in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), 1 << FEATURE_BITS), np.int64)
        for batch in batches:
            for body, name in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                totals[place[name]] += np.bincount(features(body), minlength=1 << FEATURE_BITS)
        which, feature = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(which.astype(np.int32)), pa.array(feature.astype(np.int32)),
                                          pa.array(totals[which, feature])], ["which", "feature", "n"])

    counts = np.zeros((len(languages), 1 << FEATURE_BITS))
    summed = (sample.mapInArrow(count, "which int, feature int, n bigint")
              .groupBy("which", "feature").agg(F.sum("n").alias("n")).toPandas())
    counts[summed["which"], summed["feature"]] = summed["n"]
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    ones, zeros = (code > 0).astype(float), (code < 0).astype(float)
    weights = np.log(shares.T @ ones / ones.sum(axis=0)) - np.log(shares.T @ zeros / zeros.sum(axis=0))
    model = LanguageModel(languages, code, weights.astype(np.float32), np.ones(code.shape))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right, seen = np.zeros(code.shape, np.int64), np.zeros(len(languages), np.int64)
        for batch in batches:
            for body, name in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                right[place[name]] += code[place[name]] * model.margins(body) > 0
                seen[place[name]] += 1
        which, bit = np.indices(code.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (which, bit, right, np.repeat(seen, code.shape[1]))],
                                         ["which", "bit", "n", "seen"])

    hits = (sample.mapInArrow(check, "which bigint, bit bigint, n bigint, seen bigint")
            .groupBy("which", "bit").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")).toPandas())
    trust = np.ones(code.shape)
    trust[hits["which"], hits["bit"]] = (hits["n"] + 1) / (hits["seen"] + 2)
    model.trust = trust / trust.sum(axis=1, keepdims=True) if trust.size else trust
    return model


def language(text: str | Column, model: LanguageModel) -> Column:
    """The prediction for a text column: a struct of lang_pred, score and ambiguous."""
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(x) for x in texts], columns=["lang_pred", "score", "ambiguous"])

    return F.pandas_udf(predict, "lang_pred string, score double, ambiguous boolean")(text)


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept from training: every fifth by the CRC-32 of its id."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % 5 == 0
