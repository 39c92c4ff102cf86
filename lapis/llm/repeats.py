"""Removing every byte string of a given length that occurs more than once in a corpus.

Sorting all suffixes of a large corpus would move each byte hundreds of times. Instead every window
of ``length`` bytes is represented by an anchor, the span of half that length inside it with the
smallest hash: equal windows have equal anchors in the same place. Anchors that occur once are done
with. Where an anchor's whole surroundings (its frame) occur again, they repeat as a whole. What is
left are suffixes that start at repeated anchors in differing surroundings. Those are sorted: tasks
write sorted runs in which each suffix leaves out what it shares with the one before, and runs are
merged by loser trees that compare strings only beyond the prefix they are known to share. The
common prefixes of neighbours, with the common endings of what stands before them, tell which
windows occur again. An anchor with more suffixes than one task should take (a passage that very many
texts quote) is not merged: the windows around it are counted by their hashes, in any number of tasks.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapis.llm.text import SpanHash, content_key, distinct_texts, map_texts, spread, stored

LENGTH = 400

#: Bytes of a text looked at together; longer texts are taken in overlapping pieces.
PIECE = 1 << 23

#: Suffixes merged in one task, and the most with one anchor.
SUFFIXES_AT_ONCE = 20_000

_FRAME = {"start": pa.int64(), "windows": pa.int32(), "before": pa.int32(), "anchor": pa.int64(), "frame": pa.int64()}


def frames(data: bytes, length: int = LENGTH) -> list[np.ndarray]:
    """Runs of windows with the same anchor, as columns.

    ``start``: the first window's start; ``windows``: how many there are, one byte apart;
    ``before``: from that start to the anchor; ``anchor``, ``frame``: hashes of the anchor and of
    all bytes of these windows.
    """
    size, parts = length // 2, []
    for base in range(0, max(0, len(data) - length + 1), PIECE):
        piece = data[base : base + PIECE + length - 1]
        spans = SpanHash(piece)
        gram = spans.every(size)
        place = np.arange(len(gram), dtype=np.uint64)
        low = np.uint64((1 << 24) - 1)
        # Of equal hashes the last one counts, wherever the window lies in a text.
        best = _sliding_min((gram & ~low) | (low - place), length - size + 1)
        at = (low - (best & low)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        last = np.append(first[1:], len(at))
        at = at[first]
        parts.append([first + base, last - first, at - first, gram[at].view(np.int64), spans.of(first, last - 1 + length).view(np.int64)])
    return [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 5


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    n = len(values)
    grid = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    grid[:n] = values
    grid = grid.reshape(-1, width)
    ahead = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(grid, 1).ravel()
    return np.minimum(ahead[: n - width + 1], behind[width - 1 : n])


def _shared(a: bytes, b: bytes, known: int) -> int:
    """The length of the common prefix of two strings that share ``known`` bytes at least."""
    return known + len(os.path.commonprefix([a[known:], b[known:]]))


def front_coded(suffixes: list[tuple[bytes, tuple]]) -> list[tuple[int, bytes, tuple]]:
    """A sorted run; of each suffix only what follows its common prefix with the one before."""
    run, last = [], b""
    for suffix, about in sorted(suffixes):
        same = _shared(last, suffix, 0)
        run.append((same, suffix[same:], about))
        last = suffix
    return run


def merge_runs(runs: list[list[tuple[int, bytes, tuple]]]) -> Iterator[tuple[int, bytes, tuple]]:
    """All suffixes of front-coded runs in order, each with its common prefix with the one before.

    A loser tree: each inner node keeps the loser of its match. ``same`` of a run's head is what it
    shares with the suffix returned last; the head that shares more is smaller, and only heads that
    share equally much are compared, from there on.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    sources = [iter(run) for run in runs]
    head: list[bytes | None] = [b""] * len(runs) + [None] * (width - len(runs))
    same, about = [0] * width, [()] * width

    def advance(k: int) -> None:
        entry = next(sources[k], None) if k < len(sources) else None
        if entry is None:
            head[k], same[k] = None, -1
        else:
            same[k], rest, about[k] = entry
            head[k] = head[k][: same[k]] + rest

    def play(a: int, b: int) -> tuple[int, int]:
        """The smaller head's run, then the other, whose ``same`` becomes what it shares with it."""
        if same[a] != same[b]:
            return (a, b) if same[a] > same[b] else (b, a)
        if head[a] is None:
            return a, b
        both = _shared(head[a], head[b], same[a])
        if (head[a][both:], a) > (head[b][both:], b):
            a, b = b, a
        same[b] = both
        return a, b

    for k in range(width):
        advance(k)
    level, losers = list(range(width)), [0] * width
    node = width
    while len(level) > 1:
        node //= 2
        results = [play(level[2 * k], level[2 * k + 1]) for k in range(node)]
        level = [a for a, _ in results]
        losers[node : 2 * node] = [b for _, b in results]
    winner = level[0]
    while head[winner] is not None:
        yield same[winner], head[winner], about[winner]
        advance(winner)
        node = (winner + width) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_windows(ordered: list[tuple[int, bytes, bytes]], length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """For suffixes that start with the same anchor, which windows around it occur again.

    ``ordered``: the common prefix with the suffix before, the suffix, and what stands before it.
    Returns runs of windows by the first and last distance from their start to the anchor. A window
    occurs again if another has the same bytes after and before the anchor's start; both are read
    off the common prefixes, and endings, of neighbours in sorted order.
    """
    n = len(ordered)
    after = np.array([same for same, _, _ in ordered])
    left = [before[::-1] for _, _, before in ordered]
    by_left = sorted(range(n), key=left.__getitem__)
    before = np.array([0] + [_shared(left[a], left[b], 0) for a, b in zip(by_left, by_left[1:], strict=False)])
    most = min(length - length // 2, max(map(len, left)))
    again = np.zeros((most + 1, n), bool)
    rows = max(1, 4_000_000 // n)
    for low in range(0, most + 1, rows):
        away = np.arange(low, min(low + rows, most + 1))[:, None]
        group = np.cumsum(after < length - away, 1) * (n + 1)
        # What is too short for a window starts and ends its own group, as neighbours share less.
        group[:, by_left] += np.cumsum(before < np.maximum(away, 0), 1)
        order = np.argsort(group, 1, kind="stable")
        ranked = np.take_along_axis(group, order, 1)
        equal = ranked[:, 1:] == ranked[:, :-1]
        found = np.zeros_like(ranked, bool)
        found[:, 1:] |= equal
        found[:, :-1] |= equal
        np.put_along_axis(again[low : low + rows], order, found, 1)
    out = []
    for column in again.T:
        edges = np.flatnonzero(np.diff(column, prepend=False, append=False)).tolist()
        out.append([(a, b - 1) for a, b in zip(edges[::2], edges[1::2], strict=True)])
    return out


def _merge(table: pa.Table, length: int) -> pa.Table:
    """Merge the runs sent to one task; spans of repeated bytes by anchor and frame."""
    found: dict[str, list] = {"anchor": [], "frame": [], "begin": [], "end": []}

    def close(group: list) -> None:
        if len(group) > 1:
            windows = repeated_windows([(same, suffix, about[2]) for same, suffix, about in group], length)
            for (_, _, (anchor, frame, before)), runs in zip(group, windows, strict=True):
                for near, far in runs:
                    for name, value in zip(found, (anchor, frame, len(before) - far, len(before) - near + length), strict=True):
                        found[name].append(value)

    group: list = []
    for entry in merge_runs([pickle.loads(run) for run in table["run"].to_pylist()]):
        if entry[0] < length // 2:
            close(group)
            group = []
        group.append(entry)
    close(group)
    return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})


def _runs(length: int, parts: int):
    """Sorted runs of the suffixes at the given places of texts, one for each receiving task."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sent: dict[int, list] = {}
            for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True):
                data = text.encode("utf-8", "replace")
                for p in places:
                    at = p["start"] + p["before"]
                    about = (p["anchor"], p["frame"], data[p["start"] : at])
                    sent.setdefault(p["anchor"] % parts, []).append((data[at : p["start"] + p["windows"] - 1 + length], about))
            for part, suffixes in sent.items():
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "run": pa.array([pickle.dumps(front_coded(suffixes))], pa.binary())})

    return run


def _window_hashes(length: int):
    """For each given place of a text, the hashes of all windows there."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True):
                data = text.encode("utf-8", "replace")
                found = [SpanHash(data[p["start"] : p["start"] + p["windows"] - 1 + length]).every(length).view(np.int64) for p in places]
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array([p["anchor"] for p in places], pa.int64()), "frame": pa.array([p["frame"] for p in places], pa.int64()),
                    "windows": pa.array(found, pa.list_(pa.int64())),
                })

    return run


def _counted(texts: DataFrame, length: int) -> DataFrame:
    """Spans of repeated bytes by anchor and frame, as ``_merge`` gives them, for crowded anchors."""
    hashes = stored(texts.mapInArrow(_window_hashes(length), "anchor long, frame long, windows array<long>"), "windows")
    windows = hashes.select("anchor", "frame", F.posexplode("windows").alias("at", "window"))
    again = windows.groupBy("window").agg(F.count("*").alias("n")).filter("n > 1").select("window")
    run = F.col("at") - F.row_number().over(Window.partitionBy("anchor", "frame").orderBy("at"))
    return (
        windows.join(spread(again), "window").withColumn("run", run).groupBy("anchor", "frame", "run")
        .agg(F.min("at").cast("long").alias("begin"), (F.max("at") + length).cast("long").alias("end")).drop("run")
    )


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``content`` (a text's key) with ``spans`` of bytes inside windows that occur more than once.

    Texts without such bytes are not returned. Copies of a text each count.
    """
    kind = T.ArrayType(T.StructType([T.StructField(n, T.IntegerType() if k == pa.int32() else T.LongType()) for n, k in _FRAME.items()]))

    def start():
        def run(texts: list[str]):
            found = [frames(text.encode("utf-8", "replace"), length) for text in texts]
            offsets = np.append(0, np.cumsum([len(x[0]) for x in found])).astype(np.int32)
            columns = [pa.array(np.concatenate(x), k) for x, k in zip(zip(*found, strict=True), _FRAME.values(), strict=True)]
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, names=list(_FRAME)))]

        return run

    key = content_key(F.col("text")).alias("content")
    long = documents.filter(F.octet_length("text") >= length)
    every = stored(map_texts(long, [key], F.col("text"), {"frames": (kind, pa.list_(pa.struct(list(_FRAME.items()))))}, start), "frames")
    every = every.select("content", F.inline("frames"))
    common = every.groupBy("anchor").count().filter("count > 1").select("anchor")
    every = stored(every.join(spread(common), "anchor"), "repeated")
    place = F.struct("content", "start", "windows", "before")
    kinds = every.groupBy("anchor", "frame").agg(F.count("*").alias("n"), F.min(place).alias("place"))
    mixed = kinds.groupBy("anchor").agg((F.count("*") > SUFFIXES_AT_ONCE).alias("crowded"), F.count("*").alias("kinds")).filter("kinds > 1").drop("kinds")
    places = stored(kinds.join(spread(mixed), "anchor").select("anchor", "crowded", "frame", "place.*"), "places")
    parts = max(1, -(-places.filter("not crowded").count() // SUFFIXES_AT_ONCE))

    def texts(which: str) -> DataFrame:
        place = F.struct("anchor", "frame", "start", "windows", "before")
        wanted = places.filter(which).groupBy("content").agg(F.collect_list(place).alias("places"))
        return distinct_texts(long).join(wanted, "content").select("text", "places")

    runs = texts("not crowded").mapInArrow(_runs(length, parts), "part int, run binary")
    partly = runs.groupBy("part").applyInArrow(lambda table: _merge(table, length), "anchor long, frame long, begin long, end long")
    if places.filter("crowded").limit(1).count():
        partly = partly.union(_counted(texts("crowded"), length))
    whole = kinds.filter("n > 1").select("anchor", "frame", F.lit(0).cast("long").alias("begin"), (F.col("place.windows") - 1 + length).cast("long").alias("end"))
    found = every.join(partly.union(whole), ["anchor", "frame"])
    span = F.struct((F.col("start") + F.col("begin")).alias("start"), (F.col("start") + F.col("end")).alias("end"))
    return found.groupBy("content").agg(F.collect_set(span).alias("spans"))


def _cut(text: str, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """What is left of a text, how many bytes are not, and from how many places."""
    data = text.encode("utf-8", "replace")
    kept, last, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if start > last or not runs:
            kept.append(data[last:start])
            runs += 1
        last = max(last, end)
    left = b"".join([*kept, data[last:]])
    return left, len(data) - len(left), runs


def remove_repeats(documents: DataFrame, length: int = LENGTH, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` with ``kept``, the UTF-8 bytes of ``text`` that lie in no repeated string.

    Every occurrence of a string of ``length`` bytes that starts at two places or more, in any
    documents, is removed; overlaps count and strings are judged on the texts as given.
    ``n_removed`` are the bytes, ``n_spans`` the runs removed. Null and empty texts keep no bytes.
    """
    spans = spread(repeated_spans(documents, length)).withColumnRenamed("content", "_content")
    rows = documents.select(*keep, F.col("text").alias("_body"), content_key(F.col("text")).alias("_content")).join(spans, "_content", "left")
    fields = {"kept": (T.BinaryType(), pa.binary()), "n_removed": (T.LongType(), pa.int64()), "n_spans": (T.LongType(), pa.int64())}
    return map_texts(rows, keep, F.col("_body"), fields, lambda: lambda texts, spans: list(zip(*map(_cut, texts, spans), strict=True)), more=(F.col("spans"),))
