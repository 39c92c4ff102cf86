"""Periodic runs: stretches of a text in which the same words come round again and again.

A run with period ``p`` reads the same ``p`` words further on. Periods are taken by dyadic scales. At
a scale of ``t`` words, a string synchronising set holds positions that are picked by the hashes of
the words near them alone, so equal surroundings are picked alike. Two picked positions with equal
contexts propose their distance as a period, and the stretch around them tells whether it is one.
Such a set leaves out stretches that are highly periodic themselves. Those are known by then: the
smallest periods are found by comparing words directly, and two stretches of one small period that
meet propose the periods that span both.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapis.llm.text import map_texts, mix

#: A run has at least this many words, and its period at least twice.
SHORTEST_RUN = 12

#: Periods below three times this scale are found by comparing words directly.
FIRST_SCALE = 4

#: Bytes of a text split into words at once.
PIECE = 1 << 22

_BLANK = re.compile(rb"[ \t-\r]")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.uint64(2**64 - 1)

RUN = "array<struct<start:long,length:long,period:long>>"


class Words:
    """The words of several texts as numbers, each text ended by a number that occurs nowhere else."""

    def __init__(self, texts: Iterable[str]):
        self.known: dict[bytes, int] = {}
        found = [self._numbers(text.encode()) for text in texts]
        self.size = np.array([len(x) for x in found], np.int64)
        # Longest texts first: larger scales then need only a prefix.
        self.order = np.argsort(-self.size, kind="stable")
        parts = [part for k in self.order for part in (found[k], np.array([-1 - k]))]
        self.numbers = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        self.start = np.zeros(len(found), np.int64)
        self.start[self.order] = np.append(0, np.cumsum(self.size[self.order] + 1))[:-1]
        self.spelt = list(self.known)

    def _numbers(self, data: bytes) -> np.ndarray:
        known, out, at = self.known, [], 0
        while at < len(data):
            cut = _BLANK.search(data, at + PIECE)
            end = cut.start() if cut else len(data)
            out.append(np.fromiter((known.setdefault(w, len(known)) for w in data[at:end].split()), np.int64))
            at = end
        return np.concatenate(out) if out else np.zeros(0, np.int64)

    def reach(self, least: int) -> int:
        """How many leading numbers hold all texts of at least that many words."""
        n = int((self.size >= least).sum())
        return int((self.size[self.order[:n]] + 1).sum())

    def written(self, text: int, kept: np.ndarray) -> bytes:
        """The text's words where ``kept`` holds, joined by one blank."""
        chosen = self.numbers[self.start[text] : self.start[text] + self.size[text]][kept]
        parts = (chosen[k : k + PIECE // 64].tolist() for k in range(0, len(chosen), PIECE // 64))
        return b" ".join(b" ".join(map(self.spelt.__getitem__, part)) for part in parts)


class _Stretches:
    """How far two places of a string agree, in either direction, for many pairs of places at once."""

    def __init__(self, numbers: np.ndarray):
        self.numbers = numbers
        self.powers = np.full(len(numbers) + 1, _BASE)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.zeros(len(numbers) + 1, np.uint64)
        np.cumsum(mix(numbers.view(np.uint64)) * self.powers[:-1], out=self.sums[1:])

    def _same(self, at: np.ndarray, gap: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[at]) * self.powers[gap] == self.sums[end + gap] - self.sums[at + gap]

    def around(self, at: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the stretch around each place that agrees with what lies ``gap`` further on."""
        low, high = at.copy(), len(self.numbers) - gap
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self._same(at, gap, middle)
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        end, low, high = low, np.zeros_like(at), at.copy()
        while (low < high).any():
            middle = (low + high) // 2
            fits = self._same(middle, gap, at)
            low, high = np.where(fits, low, middle + 1), np.where(fits, middle, high)
        # Hashes may agree by chance; the words themselves decide.
        for k in np.flatnonzero(end - low >= gap):
            a, b, p = low[k], end[k], gap[k]
            other = np.flatnonzero(self.numbers[a:b] != self.numbers[a + p : b + p]) + a
            low[k] = max([a, *(other[other < at[k]] + 1)])
            end[k] = min([b, *other[other >= at[k]]])
        return low, end


def _direct(numbers: np.ndarray, period: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and ends of stretches that repeat at once with this period."""
    same = np.concatenate([[False], numbers[:-period] == numbers[period:], [False]])
    edge = np.flatnonzero(same[1:] != same[:-1])
    start, end = edge[::2], edge[1::2]
    long = end - start >= period
    return start[long], end[long] + period


def _picked(names: np.ndarray, runs: np.ndarray, scale: int) -> np.ndarray:
    """The synchronising set: positions whose name, or that a scale further on, is the least between."""
    start, end, period = runs
    dense = (period <= scale // 3) & (end - start >= scale)
    change = np.zeros(len(names) + 1, np.int32)
    np.add.at(change, start[dense], 1)
    np.add.at(change, end[dense] - scale + 1, -1)
    names = np.where(np.cumsum(change[:-1]) > 0, _NEVER, names)
    least, width = names, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least != _NEVER) & ((names[:-scale] == least) | (names[scale:] == least)))


def _equal_contexts(at: np.ndarray, context: np.ndarray, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances of picked positions with equal contexts, from 3 to below 6 scales apart.

    Equal contexts that are picked lie over a third of a scale apart, so few lie between such two.
    """
    order = np.argsort(context, kind="stable")
    at, context, step = at[order], context[order], 1
    while step < len(at):
        gap = at[step:] - at[:-step]
        near = (context[step:] == context[:-step]) & (gap < 6 * scale)
        if not near.any():
            return
        near &= gap >= 3 * scale
        yield at[:-step][near], gap[near]
        step += 1


def _meeting(numbers: np.ndarray, runs: np.ndarray, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods that span two meeting stretches of one small period."""
    long = runs[:, (runs[2] <= scale // 3) & (runs[1] - runs[0] >= 3 * scale)]
    start, end, period = long[:, np.lexsort((long[0], long[2]))]
    meets = (period[1:] == period[:-1]) & (start[1:] <= end[:-1]) & (start[1:] > end[:-1] - period[1:])
    for k in np.flatnonzero(meets):
        gap = np.arange(3 * scale, min(6 * scale, end[k] - start[k] + 1, end[k + 1] - start[k + 1] + 1))
        gap = gap[numbers[end[k] - gap] == numbers[end[k]]]
        yield end[k] - gap, gap


def find_runs(words: Words) -> np.ndarray:
    """All runs of the texts: rows of starts, ends and smallest periods, by places in ``words.numbers``."""
    numbers = words.numbers
    runs = np.zeros((3, 0), np.int64)

    def add(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
        # A stretch has the multiples of its smallest period too; the first that is listed stays.
        both = np.concatenate([runs, [start, end, period]], 1)
        both = both[:, np.lexsort((both[2], both[1], both[0]))]
        new = np.ones(both.shape[1], bool)
        new[1:] = (both[:2, 1:] != both[:2, :-1]).any(0)
        return both[:, new]

    for period in range(1, 3 * FIRST_SCALE):
        part = numbers[: words.reach(max(2 * period, FIRST_SCALE))]
        if len(part) > period:
            start, end = _direct(part, period)
            runs = add(start, end, np.full(len(start), period))
    scale, names = 1, mix(numbers.view(np.uint64))
    stretches = None
    while reach := words.reach(6 * max(scale, FIRST_SCALE)):
        numbers, names = numbers[:reach], names[: reach - scale + 1]
        longer = mix(names[:-scale] * _BASE + names[scale:])
        if scale >= FIRST_SCALE:
            at = _picked(names, runs[:, runs[0] < reach], scale)
            found = [*_equal_contexts(at, longer[at], scale), *_meeting(numbers, runs[:, runs[0] < reach], scale)]
            if sum(len(at) for at, _ in found):
                at, gap = np.unique(np.concatenate(found, 1), axis=1)
                if stretches is None:
                    stretches = _Stretches(numbers)
                start, end = stretches.around(at, gap)
                long = end - start >= gap
                runs = add(start[long], end[long] + gap[long], gap[long])
        scale, names = 2 * scale, longer
    return runs[:, runs[1] - runs[0] >= SHORTEST_RUN]


def periodic_runs(documents: DataFrame, keep: Iterable[Column | str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of every row with ``n_words``, ``runs`` and ``collapsed``.

    Words are what ASCII white space leaves between, compared exactly. ``runs`` has every longest
    stretch of at least ``SHORTEST_RUN`` words that holds its smallest period at least twice: its first
    word's number from 0, its length and its period, by start, then period. ``collapsed`` is the text
    without what repeats: each run keeps its first period unless another run drops it; words are joined
    by one blank. A null text is empty: it has no words, no runs and an empty ``collapsed``.
    """
    fields = {
        "n_words": (T.LongType(), pa.int64()),
        "runs": (T._parse_datatype_string(RUN), pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
        "collapsed": (T.StringType(), pa.string()),
    }

    def run(texts: list[str]):
        words = Words(texts)
        start, end, period = found = find_runs(words)
        change = np.zeros(len(words.numbers) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, end, -1)
        kept = np.cumsum(change[:-1]) == 0
        text = words.order[np.searchsorted(words.start[words.order], start, "right") - 1]
        order = np.lexsort((period, start, text))
        start, end, period = found[:, order]
        offsets = np.append(0, np.cumsum(np.bincount(text, minlength=len(texts))))
        values = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.start[text[order]], end - start, period)], ["start", "length", "period"])
        left = [words.written(k, kept[words.start[k] : words.start[k] + words.size[k]]) for k in range(len(texts))]
        return words.size, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values), pa.array(left, pa.binary()).cast(pa.string())

    return map_texts(documents, keep, F.col("text"), fields, lambda: run)
