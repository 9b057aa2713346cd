"""A convolutional classifier of toxic text, trained in numpy.

Words and their stems are hashed to embeddings, so that inflected forms are caught. Filters over one, two and three words in a row, each reduced to its
largest value in the text, feed a logistic output. A threshold for each language, told from the text
itself, shifts the score so that 0.5 always separates the classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseaudit.llm.common import fresh_name, group_starts
from caseaudit.llm.training import COMMON_WORDS, word_hashes

BUCKETS = 1 << 15
DIMENSIONS = 8
FILTERS = 4
WIDTHS = (1, 2, 3)
#: Buckets found in fewer training texts share bucket 0, so no text is learned by heart.
LEAST_TEXTS = 3
#: Words that are filtered at once.
CHUNK = 1 << 13
#: Bytes of a word's stems.
STEMS = (5, 7)


@dataclass
class ToxicityModel:
    """Trained weights. ``thresholds`` holds a logit for each language of ``COMMON_WORDS`` and, last, for none."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each width: width x dimensions x filters
    bias: np.ndarray
    output: np.ndarray
    intercept: float
    thresholds: np.ndarray

    def score(self, texts: Iterable[bytes]) -> np.ndarray:
        """For each text a number from 0 to 1; from 0.5 on it counts as toxic."""
        table = self.embeddings.astype(np.float32)
        filters = np.concatenate([f for w in self.filters for f in w], axis=1).astype(np.float32)
        scores, held = [], []
        for text in texts:
            held.append(_buckets(text))
            if sum(map(len, held)) > CHUNK:
                scores.append(self._scored(held, table, filters))
                held = []
        scores.append(self._scored(held, table, filters))
        return np.concatenate(scores)

    def _scored(self, words: list[np.ndarray], table: np.ndarray, filters: np.ndarray) -> np.ndarray:
        if not words:
            return np.empty(0)
        hidden = np.maximum(_pooled(words, table, filters) + self.bias, 0)
        logits = hidden @ self.output + self.intercept - self.thresholds[[language(w) for w in words]]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _buckets(text: bytes) -> np.ndarray:
    """Buckets of each word and its stems, with unknown words at the end so that every filter fits from each word on."""
    words = (word_hashes(text, STEMS) % (BUCKETS - 1) + 1).astype(np.int32)
    return np.pad(words, ((0, max(WIDTHS) - 1 + (not len(words))), (0, 0)))


def _pooled(words: list[np.ndarray], table: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Each filter's largest value over each whole text."""
    lengths = np.array([len(w) for w in words])
    text = np.repeat(np.arange(len(words)), lengths)
    for k in range(1, max(WIDTHS)):
        text[np.cumsum(lengths) - k] = len(words)  # what starts in the end of a text counts for none
    words = np.concatenate(words)
    best = np.full((len(lengths) + 1, FILTERS * len(WIDTHS)), -np.inf, np.float32)
    for at in range(0, len(words) - max(WIDTHS) + 1, CHUNK):
        part = words[at : at + CHUNK + max(WIDTHS) - 1]
        n = len(part) - max(WIDTHS) + 1
        values = sum(table[part[:, k]] for k in range(part.shape[1])) @ filters
        found, column = np.zeros((n, best.shape[1]), np.float32), 0
        for k, width in enumerate(WIDTHS):
            for j in range(width):
                found[:, k * FILTERS : (k + 1) * FILTERS] += values[j : j + n, column : column + FILTERS]
                column += FILTERS
        starts = group_starts(text[at : at + n])
        of = text[at + starts]
        best[of] = np.maximum(best[of], np.maximum.reduceat(found, starts))
    return best[:-1]


def _common() -> np.ndarray:
    table = np.zeros((BUCKETS, len(COMMON_WORDS)), np.int32)
    for k, words in enumerate(COMMON_WORDS.values()):
        table[_buckets(" ".join(words).encode())[:, 0], k] = 1
    return table


_COMMON = _common()


def language(words: np.ndarray) -> int:
    """Place in ``COMMON_WORDS`` of the language with most common words, or one past the end for none."""
    counts = _COMMON[words[:, 0]].sum(0)
    return int(counts.argmax()) if counts.any() else len(COMMON_WORDS)


def train(texts: list[bytes], labels: np.ndarray, *, epochs: int = 6, rate: float = 0.05, seed: int = 0) -> ToxicityModel:
    """Fits the network to labelled texts and the thresholds to a fifth of them that it didn't see.

    Without texts of both labels every score is the same: below 0.5, or 0.5 if all are toxic.
    """
    rng = np.random.default_rng(seed)
    words = [_buckets(t) for t in texts]
    cut = len(texts) - len(texts) // 5
    model = ToxicityModel(
        rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)) for w in WIDTHS],
        np.zeros(FILTERS * len(WIDTHS)), rng.normal(0, 0.3, FILTERS * len(WIDTHS)), 0.0, np.zeros(len(COMMON_WORDS) + 1),
    )
    if len(set(labels[:cut])) < 2:
        model.output[:] = 0
        model.intercept = 0.0 if len(labels) and labels.all() else -1.0
        return model

    # Where the first coordinate starts at a word's log odds, filters see from the start what tells texts apart.
    seen = np.zeros((2, BUCKETS))
    for w, y in zip(words[:cut], labels):
        seen[int(y), np.unique(w)] += 1
    share = (seen + 0.5) / (np.array([[np.sum(labels[:cut] == 0)], [np.sum(labels[:cut] == 1)]]) + 1)
    known = seen.sum(0) >= LEAST_TEXTS
    known[0] = False
    model.embeddings[:, 0] = np.where(known, np.log(share[1] / share[0]) / 2, 0)
    model.embeddings[~known] = 0
    for w in model.filters:
        w[:, 0] = 1 / len(w)
    model.output = np.abs(model.output)

    parts = [model.embeddings, *model.filters, model.bias, model.output]
    squares = [np.full(p.shape, 1e-3) for p in parts]

    def step(which: int, at, gradient: np.ndarray) -> None:
        np.add.at(squares[which], at, gradient**2)
        np.add.at(parts[which], at, -rate * gradient / np.sqrt(squares[which][at]))

    for _ in range(epochs):
        for k in rng.permutation(cut):
            found, places = [], []
            x = model.embeddings[words[k]].sum(1)
            for w in model.filters:
                n = len(x) - max(WIDTHS) + 1
                values = sum(x[j : j + n] @ w[j] for j in range(len(w)))
                places.append(values.argmax(0))
                found.append(values.max(0))
            hidden = np.maximum(np.concatenate(found) + model.bias, 0)
            error = 1 / (1 + np.exp(-np.clip(hidden @ model.output + model.intercept, -30, 30))) - labels[k]
            if abs(error) < 0.01:
                continue
            back = error * model.output * (hidden > 0)
            step(len(parts) - 1, slice(None), error * hidden)
            step(len(parts) - 2, slice(None), back)
            model.intercept -= rate * 0.1 * error
            for v, w in enumerate(model.filters):
                g = back[v * FILTERS : (v + 1) * FILTERS]
                at = places[v][None, :] + np.arange(len(w))[:, None]  # width x filters
                inputs = x[at]
                up = g[None, :, None] * w.transpose(0, 2, 1)
                step(v + 1, slice(None), (inputs * g[None, :, None]).transpose(0, 2, 1))
                buckets = words[k][at]
                learned = known[buckets]
                step(0, buckets[learned], np.broadcast_to(up[:, :, None], (*buckets.shape, DIMENSIONS))[learned])
    model.thresholds = _thresholds(model, texts[cut:], words[cut:], labels[cut:])
    return model


def _thresholds(model: ToxicityModel, texts: list[bytes], words: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The logit that best separates the labels, by language; languages with few texts lean on all texts."""
    scores = model.score(texts)
    logits = np.log(np.maximum(scores, 1e-12) / np.maximum(1 - scores, 1e-12))
    of = np.array([language(w) for w in words])

    def best(mask: np.ndarray, start: float) -> float:
        x, y = logits[mask], labels[mask]
        if min(np.sum(y == 0), np.sum(y == 1)) < 10:
            return start
        edges = np.sort(np.append(x, start))
        tried = np.append((edges[1:] + edges[:-1]) / 2, start)
        balance = np.array([(np.mean(x[y == 1] >= t) + np.mean(x[y == 0] < t)) / 2 for t in tried])
        good = tried[balance >= balance.max() - 1e-9]
        return float(np.median(good))

    every = best(np.ones(len(of), bool), 0.0)
    return np.array([best(of == k, every) for k in range(len(COMMON_WORDS) + 1)])


def toxicity_scores(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text; all rows and columns stay.

    Null texts score like empty ones. A score of 0.5 or more means toxic.
    """
    return docs.withColumn(score_col, scorer(model)(F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")))


def scorer(model):
    """A column function for ``model.score``."""

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.score(x.as_py() for x in text), pa.float64())

    return score


def drop_toxic(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that score 0.5 or more."""
    score = fresh_name(docs, "score")
    return toxicity_scores(docs, model, text_col=text_col, score_col=score).where(F.col(score) < 0.5).drop(score)
