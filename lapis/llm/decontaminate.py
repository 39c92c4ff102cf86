"""Finding and removing passages of test items in training texts.

The items' words are put in a generalised suffix automaton: one small graph that accepts every run
of words of every item. Reading a document word by word, it tells at each word how many of the
last words stand together in some item. Runs of ``window`` words, or a whole shorter item, are hits.
"""

from __future__ import annotations

from array import array
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapis.llm.text import map_texts, merge_spans, stored, words

WINDOW = 10

#: The words of :func:`lapis.llm.text.words` in a text's own letters.
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

#: Item text held in one automaton, which takes some 50 bytes for each. More items take further passes, one
#: after the other, so that neither the driver nor a task ever holds more than one automaton.
BYTES_AT_ONCE = 2_000_000

SPANS = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
]))
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class ItemAutomaton:
    """Generalised suffix automaton over the words of items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = array("i", [-1]), array("i", [0])
        coded = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in item]) for name, item in items if item]
        for _, item in coded:
            state = 0
            for word in item:
                state = self._extend(state, word)
        #: Items by the state that stands for one of their windows, or for the whole short item.
        self.items: dict[int, set[str | None]] = {}
        self.whole: dict[int, int] = {}
        for name, item in coded:
            state = 0
            for k, word in enumerate(item, 1):
                state = self.next[state][word]
                if k >= window:
                    self.items.setdefault(self._holding(state, window), set()).add(name)
            if len(item) < window:
                state = self._holding(state, len(item))
                self.whole[state] = len(item)
                self.items.setdefault(state, set()).add(name)
        pairs = {a * (len(self.vocabulary) + 1) + b for _, item in coded for a, b in zip(item, item[1:], strict=False)}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.likely = np.zeros(1 << 22, bool)  # spares most pairs the search
        self.likely[self.pairs & (len(self.likely) - 1)] = True
        self.single = np.zeros(len(self.vocabulary) + 1, bool)
        self.single[[item[0] for _, item in coded if len(item) == 1]] = True

    def _extend(self, last: int, word: int) -> int:
        """Add one word after the state ``last``; the state of the longer run."""
        there = self.next[last].get(word)
        if there is not None:
            return there if self.length[there] == self.length[last] + 1 else self._split(last, word, there)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        state = last
        while state != -1 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state != -1:
            there = self.next[state][word]
            self.link[new] = there if self.length[there] == self.length[state] + 1 else self._split(state, word, there)
        return new

    def _split(self, state: int, word: int, there: int) -> int:
        """Give the shorter runs of ``there`` a state of their own."""
        new = len(self.next)
        self.next.append(dict(self.next[there]))
        self.length.append(self.length[state] + 1)
        self.link.append(self.link[there])
        self.link[there] = new
        while state != -1 and self.next[state].get(word) == there:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _holding(self, state: int, size: int) -> int:
        """The state that stands for the last ``size`` words of the runs of ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def find(self, found: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Spans of words inside occurrences (end exclusive, merged), and the items they are from.

        Only stretches whose neighbouring words are also neighbours in an item are streamed
        through the automaton; no occurrence leaves such a stretch.
        """
        known, n = self.vocabulary.get, len(self.vocabulary)
        codes = np.fromiter(map(known, found, repeat(n)), np.int64, len(found))
        joined = np.zeros(len(codes) + 1, bool)
        if len(self.pairs) and len(codes) > 1:
            pair = codes[:-1] * (n + 1) + codes[1:]
            at = np.flatnonzero(self.likely[pair & (len(self.likely) - 1)])
            joined[at + 1] = self.pairs[np.minimum(np.searchsorted(self.pairs, pair[at]), len(self.pairs) - 1)] == pair[at]
        edges = np.flatnonzero(~joined)
        least = min([self.window, *self.whole.values()])
        long = np.diff(edges) >= least
        if least == 1:
            long = (np.diff(edges) > 1) | self.single[codes[edges[:-1]]]
        spans: list[tuple[int, int]] = []
        items: set[str | None] = set()
        for start, end in zip(edges[:-1][long].tolist(), edges[1:][long].tolist(), strict=True):
            self._stream(codes[start:end].tolist(), start, spans, items)
        return spans, items

    def _stream(self, codes: list[int], offset: int, spans: list[tuple[int, int]], items: set[str | None]) -> None:
        state = size = 0
        for at, word in enumerate(codes, offset + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                size += 1
            hit = 0
            if size >= self.window:
                holder = self._holding(state, self.window)
                items |= self.items[holder]
                hit = self.window
            if self.whole:
                holder = state
                while holder > 0:
                    whole = self.whole.get(holder, 0)
                    if whole and whole <= size:
                        items |= self.items[holder]
                        hit = max(hit, whole)
                    holder = self.link[holder]
            if hit:
                start = at - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))


def find_items(documents: DataFrame, items: DataFrame, window: int = WINDOW, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` with what of ``items`` (``item_id``, ``text``) occurs in each document's ``text``.

    ``n_words``: its words; ``hits``: spans of words inside occurrences of ``window`` consecutive
    item words, or of a whole item of fewer; ``items``: those items' ids as sorted strings. Null
    and empty texts have no words. Items without words are never found; of those without id only the
    words are.
    """
    context = documents.sparkSession.sparkContext
    rows = items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // BYTES_AT_ONCE))
    found, columns = documents.select(*keep, F.col("text").alias("_text")), list(keep)
    for k in range(passes):
        part = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        automaton = context.broadcast(ItemAutomaton([(name, words(text)) for name, text in part], window))
        fields = {"n_words": (T.LongType(), pa.int64())} if not k else {}
        fields |= {f"_hits{k}": (SPANS, _SPANS), f"_items{k}": (T.ArrayType(T.StringType()), pa.list_(pa.string()))}
        found = map_texts(found, [*columns, *["_text"] * (k < passes - 1)], F.col("_text"), fields, lambda a=automaton, k=k: _finder(a.value, not k))
        columns += fields
        if k < passes - 1:
            found = stored(found, "hits")
            automaton.destroy()
    hits, names = (F.concat(*(F.col(f"_{x}{k}") for k in range(passes))) for x in ("hits", "items"))
    return found.select(
        *keep, "n_words",
        (merge_spans(hits) if passes > 1 else hits).alias("hits"),
        F.array_sort(F.array_distinct(names)).alias("items"),
    )


def _finder(automaton: ItemAutomaton, count: bool):
    def find(texts: list[str]):
        sizes, hits, names = [], [], []
        for text in texts:
            found = words(text)
            spans, items = automaton.find(found)
            sizes.append(len(found))
            hits.append([{"start": a, "end": b} for a, b in spans])
            names.append([name for name in items if name is not None])
        return [sizes, hits, names] if count else [hits, names]

    return find


def remove_items(documents: DataFrame, items: DataFrame, window: int = WINDOW, max_share: float = 0.5) -> DataFrame:
    """``documents`` without passages of ``items``.

    Hit spans are cut out of ``text``, from the first byte of their first word to the last of their
    last. A document more than ``max_share`` of whose words are hit is removed whole. Every other
    text, null ones too, stays as it is.
    """
    # The row travels whole, so its columns may have any names.
    rows = documents.select(F.struct(*documents.columns).alias("_row"), "text")
    found = find_items(rows, items, window, keep=("_row",))
    found = found.filter(contaminated_words(F.col("hits")) <= max_share * F.col("n_words"))
    text = F.col("_row.text")
    # Cut by expressions: a second Python step in these tasks would need as many workers again.
    left = F.when(F.size("hits") > 0, _without(text, F.col("hits"))).otherwise(text).alias("text")
    return found.select(*(left if c == "text" else F.col("_row")[c].alias(c) for c in documents.columns))


def _without(text: Column, spans: Column) -> Column:
    """``text`` without these spans of words; what stands before and after them stays."""
    def kept(parts: Column) -> Column:
        between, found = parts["between"], parts["found"]
        return F.array_join(F.zip_with(
            F.concat(F.array(F.lit(0)), spans["end"]), F.concat(spans["start"], F.array(F.size(found))),
            lambda start, end: F.concat(
                F.array_join(F.zip_with(F.slice(between, start + 1, end - start), F.slice(found, start + 1, end - start), lambda gap, word: F.concat(gap, word)), ""),
                F.get(between, end),
            ),
        ), "")

    # An array of one, so that the text is taken apart once and not for every span.
    parts = F.struct(F.split(text, _WORD, -1).alias("between"), F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)).alias("found"))
    return F.transform(F.array(parts), kept)[0]


def contaminated_words(hits: Column | str) -> Column:
    """How many words the spans of ``find_items`` cover."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
