"""Language identification by averaged embeddings of hashed subwords and a linear softmax.

A text is the average of the embeddings of its byte 2-, 3- and 4-grams. The embeddings and
the softmax are trained together by stochastic gradient descent on a bounded sample of
labelled rows; scores are calibrated on rows kept out of the training, and so is the score
below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.llm.words import LOWER, pieces, text_bytes

ORDERS = (2, 3, 4)
UNKNOWN = "und"
#: Letters stay (ASCII ones lower-cased, and all bytes beyond ASCII); any other byte is a space.
_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


@dataclass(frozen=True)
class Settings:
    """``sample_rows`` bounds the different texts learned from, for each language, and
    ``sample_chars`` the length of a text that may be in the sample; predictions read all
    of every text. ``reject_rate`` is the share of known-language texts that may be rejected."""

    buckets: int = 1 << 16
    dimensions: int = 16
    sample_rows: int = 400
    sample_chars: int = 50_000
    epochs: int = 12
    rate: float = 20.0
    reject_rate: float = 0.001


@dataclass
class LanguageModel:
    """``weights``: what each subword adds to each language's score, the product of its
    embedding and the softmax weights; a last row of zeros stands for no subword."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float
    least_score: float

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The most likely language of each text, by number, and its calibrated probability."""
        buckets, offsets = subwords(texts, len(self.weights) - 1)
        shares = _averages(self.weights, buckets, offsets)
        chance = _softmax(self.sharpness * (shares + self.bias))
        return chance.argmax(axis=1), chance.max(axis=1)


def subwords(texts: pa.Array, buckets: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each order, the bucket of the n-gram that begins at each byte; ``buckets`` itself where it would leave the text."""
    data, offsets = text_bytes(texts)
    data = _LETTERS[data].astype(np.uint64)
    gram, out = data.copy(), []
    ends = offsets[1:][np.diff(offsets) > 0]
    for order in range(2, max(ORDERS) + 1):
        gram[: len(data) - order + 1] |= data[order - 1 :] << np.uint64(8 * (order - 1))
        if order in ORDERS:
            found = (((gram + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % buckets
            for back in range(1, order):
                found[ends[ends >= back] - back] = buckets
            out.append(found)
    return out, offsets


def _averages(table: np.ndarray, buckets: list[np.ndarray], offsets: np.ndarray) -> np.ndarray:
    """The mean of ``table`` over the subwords of each text."""
    total = np.zeros((len(offsets) - 1, table.shape[1]), np.float64)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        for found in buckets:
            total[filled] += np.add.reduceat(table[found], offsets[:-1][filled], axis=0, dtype=np.float64)
    return total / np.maximum(1, len(buckets) * np.diff(offsets))[:, None]


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _snippets(texts: list[str], labels: np.ndarray, random: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Several cuts of each text, from a few characters to a few hundred, so that short texts are learned too."""
    cuts, kinds = [], []
    for text, label in zip(texts, labels.tolist(), strict=True):
        for size in (12, 40, 120, 400):
            start = int(random.integers(0, max(1, len(text) - size)))
            cuts.append(text[start : start + size])
            kinds.append(label)
    return cuts, np.array(kinds, np.int64)


def train(texts: list[str], labels: list[str], settings: Settings = Settings()) -> LanguageModel:
    """Fit, then calibrate on every fifth text."""
    random = np.random.default_rng(11)
    languages = sorted(set(labels))
    kinds = np.searchsorted(languages, labels) if labels else np.zeros(0, np.int64)
    embed = random.normal(0, 0.1, (settings.buckets + 1, settings.dimensions)).astype(np.float32)
    embed[-1] = 0
    softmax = random.normal(0, 0.1, (settings.dimensions, len(languages)))
    bias = np.zeros(len(languages))
    held = np.arange(len(texts)) % 5 == 4
    cuts, wanted = _snippets([t for t, h in zip(texts, held, strict=True) if not h], kinds[~held], random)
    for epoch in range(settings.epochs if len(languages) > 1 else 0):
        rate = settings.rate * (1 - epoch / settings.epochs)
        order = random.permutation(len(cuts))
        for begin in range(0, len(order), 64):
            rows = order[begin : begin + 64]
            buckets, offsets = subwords(pa.array([cuts[i] for i in rows], pa.string()), settings.buckets)
            mean = _averages(embed, buckets, offsets)
            error = _softmax(mean @ softmax + bias)
            error[np.arange(len(rows)), wanted[rows]] -= 1
            error /= len(rows)
            size = np.diff(offsets)
            back = np.repeat(rate * (error @ softmax.T) / np.maximum(1, len(buckets) * size)[:, None], size, axis=0)
            softmax -= 0.05 * rate * (mean.T @ error)
            bias -= 0.05 * rate * error.sum(axis=0)
            for found in buckets:
                np.subtract.at(embed, found, back.astype(np.float32))
            embed[-1] = 0
    model = LanguageModel(languages, (embed @ softmax).astype(np.float32), bias, 1.0, 0.0)
    return _calibrated(model, [t for t, h in zip(texts, held, strict=True) if h], kinds[held], settings.reject_rate)


def _calibrated(model: LanguageModel, texts: list[str], kinds: np.ndarray, reject_rate: float) -> LanguageModel:
    """Choose the sharpness under which the held-out labels are most likely, and the least accepted score."""
    if not texts or len(model.languages) < 2:
        return model
    buckets, offsets = subwords(pa.array(texts, pa.string()), len(model.weights) - 1)
    scores = _averages(model.weights, buckets, offsets) + model.bias
    loss = {s: -np.log(_softmax(s * scores)[np.arange(len(kinds)), kinds] + 1e-12).mean() for s in 2.0 ** np.arange(-4, 5, 0.5)}
    model.sharpness = float(min(loss, key=loss.get))
    chance = _softmax(model.sharpness * scores)
    model.least_score = float(np.quantile(chance.max(axis=1), reject_rate))
    return model


def fit(labelled: DataFrame, settings: Settings = Settings()) -> LanguageModel:
    """Learn from rows ``text, lang``. Rows without either are left out. Of each language,
    different texts are drawn by their hash, about ``sample_rows`` at most."""
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    rows = rows.where(F.length("text") <= settings.sample_chars)
    texts = rows.select("lang", F.xxhash64("text").alias("text")).distinct()
    counts = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not counts:
        return train([], [], settings)
    chance = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(settings.sample_rows / n)) for lang, n in counts.items()])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < chance * (1 << 30))
    drawn = drawn.dropDuplicates(["text", "lang"]).toPandas().sort_values(["text", "lang"])
    drawn = drawn.sample(frac=1, random_state=5)
    return train(drawn["text"].tolist(), drawn["lang"].tolist(), settings)


def _predict(model: LanguageModel, text_at: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at)
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            for begin, stop in pieces(texts, 1 << 19):
                best[begin:stop], score[begin:stop] = model.predict(texts.slice(begin, stop - begin))
            readable = batch.column(-1).to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            names = np.array([*model.languages, UNKNOWN], object)[np.where(readable, best, len(model.languages))]
            score = np.where(readable, score, 0.0)
            rejected = ~readable | (score < model.least_score)
            found = [pa.array(names, pa.string()), pa.array(score), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*batch.schema.names[:-1], "lang_pred", "score", "rejected"])

    return run


def languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, its calibrated ``score`` from 0 to 1, and ``rejected``.

    A text that is null or has no letter is ``und`` with score 0 and rejected; so is every
    text if the model has learned no language. Columns of these names are replaced.
    """
    own = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    readable: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*own, readable.alias("rejected"))
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(_predict(model, own.index("text")), f"{schema}, lang_pred string, score double, rejected boolean")
