"""Text quality from a linear-chain conditional random field over a document's lines.

Every line is good or bad. What speaks for either is measured on the line and on its two
neighbours; a transition weight lets labels carry on from line to line. Forward-backward gives
each line's probability of being good, and their mean, weighted by length, is the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapis.llm.text import map_texts

#: Classes of bytes whose share in a line is a feature: capitals, digits, blanks, the marks of
#: ordinary prose, other marks, and bytes outside ASCII. Class 0 is lower-case letters.
_CLASSES = 7
_CLASS = np.zeros(256, np.uint8)
for _k, _members in enumerate((range(65, 91), range(48, 58), b" \t\r", b".,;:'\"?()-"), 1):
    _CLASS[list(_members)] = _k
_CLASS[[b for b in range(128) if not _CLASS[b] and not 97 <= b < 123]] = 5
_CLASS[128:] = 6

OWN_FEATURES = _CLASSES - 1 + 6


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with its neighbours', each line's bytes, and each text's lines.

    Lines end at a line feed; an empty text has one empty line.
    """
    sizes, lines, own = [], [], []
    for text in texts:
        seen: set[str] = set()
        parts = text.split("\n")
        sizes.append(len(parts))
        for line in parts:
            found = line.split()
            n = len(found)
            own.append((n > 0, n and len(set(found)) / n, len(line) / max(n, 1), line in seen and n > 0, line[-1:] in ".!?:"))
            seen.add(line)
        lines.append(text)
    data = np.frombuffer("\n".join(lines).encode("utf-8", "replace"), np.uint8)
    ends = np.append(np.flatnonzero(data == 10), len(data))
    starts = np.append(0, ends[:-1] + 1)
    length = (ends - starts).astype(np.float64)
    line_of = np.repeat(np.arange(len(ends)), np.diff(np.append(starts, len(data) + 1)))[: len(data)]
    counts = np.bincount(line_of * _CLASSES + _CLASS[data], minlength=len(ends) * _CLASSES)
    counts = counts.reshape(-1, _CLASSES).astype(np.float64)
    counts[: len(ends) - 1, 5] -= 1  # the line feed itself
    extra = np.array(own, np.float64)
    extra[:, 2] = np.log1p(extra[:, 2])
    x = np.column_stack([counts[:, 1:] / np.maximum(length, 1)[:, None], extra, np.log1p(length) / 5])
    count = np.array(sizes)
    first = np.append(0, np.cumsum(count)[:-1])
    before, after = np.roll(x, 1, 0), np.roll(x, -1, 0)
    before[first] = 0
    after[first + count - 1] = 0
    return np.column_stack([np.ones(len(x)), x, before, after]), length, count


def forward_backward(unary: np.ndarray, count: np.ndarray, change: np.ndarray):
    """Probabilities of label 1 for each line, of each pair of labels, and the log-likelihoods' norm.

    ``unary`` is how much each line speaks for label 1, in logits; ``change[a, b]`` the weight of b
    after a. All sequences advance together, one line a step, the longest ones first.
    """
    first = np.append(0, np.cumsum(count)[:-1])
    order = np.argsort(-count, kind="stable")
    start, size = first[order], count[order]
    half = np.clip(unary, -60, 60) / 2
    own = np.exp(np.column_stack([-half, half]))
    step = np.exp(change)
    alpha, beta = np.empty_like(own), np.ones_like(own)
    longest = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(longest), side="left")  # sequences longer than t
    for t in range(longest):
        at = start[: active[t]] + t
        a = own[at] * (alpha[at - 1] @ step) if t else own[at]
        alpha[at] = a / a.sum(1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = start[: active[t + 1]] + t
        b = (own[at + 1] * beta[at + 1]) @ step.T
        beta[at] = b / b.sum(1, keepdims=True)
    p = alpha * beta
    p /= p.sum(1, keepdims=True)
    inner = np.ones(len(unary), bool)
    inner[first] = False
    at = np.flatnonzero(inner)
    pair = alpha[at - 1][:, :, None] * step * (own[at] * beta[at])[:, None, :]
    pair /= pair.sum((1, 2), keepdims=True)
    return p[:, 1], pair


@dataclass(frozen=True)
class LineField:
    """A trained field: feature scaling, line weights and label transitions."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    change: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """Length-weighted mean probability of good lines; empty lines weigh one byte."""
        x, length, count = line_features(texts)
        good, _ = forward_backward(((x - self.centre) / self.scale) @ self.weights, count, self.change)
        first = np.append(0, np.cumsum(count)[:-1])
        weight = length + 1
        return np.clip(np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first), 0, 1)


def train(texts: list[str], labels: list[int], steps: int = 300, rate: float = 0.05, ridge: float = 1e-3) -> LineField:
    """Fit a field by gradient ascent (Adam) on the conditional likelihood.

    Each line carries its document's label. Every document weighs the same, however many lines
    it has. Without any labelled text all scores are one half.
    """
    width = 1 + 3 * OWN_FEATURES
    if not texts:
        return LineField(np.zeros(width), np.ones(width), np.zeros(width), np.zeros((2, 2)))
    x, _, count = line_features(texts)
    centre, scale = x.mean(0), x.std(0) + 1e-3
    centre[0], scale[0] = 0, 1
    x = (x - centre) / scale
    y = np.repeat(np.array(labels, np.float64), count)
    weight = np.repeat(1 / count, count) / len(count)
    inner = np.ones(len(y), bool)
    inner[np.append(0, np.cumsum(count)[:-1])] = False
    at = np.flatnonzero(inner)
    target = np.zeros((len(at), 2, 2))
    target[np.arange(len(at)), y[at - 1].astype(int), y[at].astype(int)] = 1
    theta = np.zeros(width + 4)
    mean, var = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, steps + 1):
        p, pair = forward_backward(x @ theta[:width], count, theta[width:].reshape(2, 2))
        grad = np.append(x.T @ ((y - p) * weight), ((target - pair) * weight[at][:, None, None]).sum(0)) - ridge * theta
        mean, var = 0.9 * mean + 0.1 * grad, 0.999 * var + 0.001 * grad**2
        theta += rate * (mean / (1 - 0.9**k)) / (np.sqrt(var / (1 - 0.999**k)) + 1e-8)
    return LineField(centre, scale, theta[:width], theta[width:].reshape(2, 2))


def fit_quality(documents: DataFrame, labels: DataFrame, learn_from: Column, max_documents: int = 4000) -> LineField:
    """Train on at most ``max_documents`` labelled documents, chosen by a hash of their ids.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or 1);
    ``learn_from`` is a condition on ``doc_id``. The bound is on the classifier's training rows
    alone; scoring covers every text.
    """
    chosen = (
        labels.filter(learn_from & F.col("quality").isin(0, 1))
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", F.coalesce("text", F.lit("")).alias("text"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(max_documents).collect()
    )
    return train([r.text for r in rows], [r.quality for r in rows])


def score_quality(documents: DataFrame, field: LineField, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` with ``score``, from 0 (bad) to 1 (good), of every whole text.

    Null texts score as empty ones. Repeated rows stay repeated.
    """
    shared = documents.sparkSession.sparkContext.broadcast(field)
    return map_texts(
        documents, keep, F.col("text"), {"score": (T.DoubleType(), pa.float64())},
        lambda: lambda texts: [shared.value.score(texts)],
    )
