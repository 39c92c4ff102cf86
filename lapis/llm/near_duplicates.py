"""Near duplicates: a join of texts whose word shingles are similar enough, and classes of them.

Each text gets a label in each of several prefix tries: a sorted key of shingle minima, one to a level.
Texts whose labels in some trie begin alike are candidates. Matching starts with whole labels. How many
tries a pair meets in tells how similar it is, and so how many such pairs meet nowhere; prefixes are
shortened until the share found is the one asked for. Candidates are gathered into clusters, in which
pairs are compared by their whole sets of shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapis.llm.components import components
from lapis.llm.text import SpanHash, content_key, distinct_texts, map_texts, mix, orderable, prepared_words, release_memory, spread, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 32

#: Levels of a trie, a byte of the label each.
DEPTH = 8

#: Shingles compared in one task; larger clusters are compared in blocks of this many.
SHINGLES_AT_ONCE = 1_000_000

#: Bytes of a text whose words are hashed at once.
PIECE = 1 << 18


def shingles(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the runs of ``size`` words; a shorter text is one run."""
    data, at, before, parts = prepared_words(text), 0, [], []
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        found, at = before + data[at:end].split(), end
        if len(found) >= size or (found and at == len(data) and not parts):
            length = np.array([len(w) for w in found])
            last = np.cumsum(length + 1) - 1
            start, k = last - length, min(size, len(found)) - 1
            parts.append(np.unique(SpanHash(b" ".join(found)).of(start[: len(start) - k], last[k:])))
        before = found[-(size - 1) :] if size > 1 else []
    return np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def meeting(similarity: float, depth: int, trees: int = TREES) -> float:
    """How surely two texts of this similarity have a common prefix of ``depth`` levels in some trie."""
    return 1 - (1 - similarity**depth) ** trees


def share_found(met: dict[int, int], similarity: float, depth: int) -> float:
    """The share of similar pairs that prefixes of ``depth`` levels find, judged by those they found.

    ``met`` counts pairs by the number of tries they meet in. A pair that was found with probability ``p``
    stands for ``1 / p`` pairs.
    """
    close = {(tries / TREES) ** (1 / depth): n for tries, n in met.items()}
    close = {s: n for s, n in close.items() if s >= similarity}
    return sum(close.values()) / sum(n / meeting(s, depth) for s, n in close.items()) if close else 1.0


class PrefixForest:
    """The labels of texts in each trie: 64 bits, a byte for each level from the root down."""

    def __init__(self):
        seeds = mix(np.arange(1, 2 * DEPTH * TREES + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1, 1)
        self.factor, self.shift = seeds[0] | np.uint32(1), seeds[1]

    def labels(self, found: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factor), 2**32 - 1, np.uint32)
        high = (found >> np.uint64(32)).astype(np.uint32)
        for k in range(0, len(high), 2048):
            np.minimum(least, (high[k : k + 2048] * self.factor + self.shift).min(1), out=least)
        return least.astype(np.uint8).reshape(TREES, DEPTH).view(">i8").astype(np.int64)[:, 0]


def _signatures(documents: DataFrame) -> DataFrame:
    """``content``, its number of shingles, and its ``labels``, for each document with words."""
    fields = {"size": (T.LongType(), pa.int64()), "labels": (T.ArrayType(T.LongType()), pa.list_(pa.int64()))}

    def start():
        forest = PrefixForest()

        def run(texts: list[str]):
            found = [shingles(text) for text in texts]
            return [len(x) for x in found], [forest.labels(x) if len(x) else [] for x in found]

        return run

    return map_texts(documents, [content_key(F.col("text")).alias("content")], F.col("text"), fields, start).filter("size > 0")


def _candidates(found: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all texts with a common prefix, as long as the recall allows."""
    labels = found.select("content", F.posexplode("labels").alias("tree", "label"))
    for depth in range(DEPTH, 0, -1):
        nodes = labels.select("content", F.xxhash64("tree", F.shiftrightunsigned("label", 8 * (DEPTH - depth))).alias("node"))
        shared = nodes.groupBy("node").agg(F.min("content").alias("least"), F.max("content").alias("most")).filter("least != most")
        links = nodes.join(spread(shared), "node").filter("content != least").groupBy(F.col("content").alias("a"), F.col("least").alias("b")).agg(F.count("*").alias("tries"))
        links = stored(links, "candidates")
        met = {r.tries: r.n for r in links.groupBy("tries").agg(F.count("*").alias("n")).collect()}
        if share_found(met, similarity, depth) >= recall:
            break
    return links.select("a", "b")


def _compare(table: pa.Table, similarity: float) -> pa.Table:
    """For each text of a block pair: how many others it is similar to, and one of its component."""
    content, block = table["content"].to_pylist(), table["block"].to_numpy()
    sets = [shingles(text) for text in table["text"].to_pylist()]
    size, n = np.array([len(s) for s in sets]), len(sets)
    owner = np.repeat(np.arange(n), size)
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(number, kind="stable")
    holders, held = owner[order], np.bincount(number)
    first, place = np.append(0, np.cumsum(held)[:-1]), np.append(0, np.cumsum(size))
    within = table["low"][0].as_py() == table["high"][0].as_py()
    links, root = np.zeros(n, np.int64), np.arange(n)
    for i in range(n):
        mine = number[place[i] : place[i + 1]]
        mine = mine[held[mine] > 1]
        count = held[mine]
        at = np.repeat(first[mine] - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
        both = np.bincount(holders[at], minlength=n)
        similar = both >= similarity * (size[i] + size - both) - 1e-9
        similar[i] = False
        if not within:
            similar &= block != block[i]
        links[i] = similar.sum()
        if links[i]:
            joined = np.unique(root[np.append(np.flatnonzero(similar), i)])
            root[np.isin(root, joined)] = joined[0]
    some = np.flatnonzero(links)
    del sets, number, order, holders, owner
    release_memory()
    return pa.table({
        "content": pa.array([content[i] for i in some], pa.binary()),
        "other": pa.array([content[root[i]] for i in some], pa.binary()),
        "links": pa.array(links[some], pa.int64()),
    })


def similar_texts(documents: DataFrame, similarity: float = SIMILARITY, recall: float = 0.999) -> DataFrame:
    """The join: texts by their key ``content``, with ``root`` and ``n_links``.

    ``n_links`` counts the other texts whose Jaccard similarity by sets of shingles is at least
    ``similarity``; ``root`` is the same for all texts that links connect. Texts without links are
    not returned. Pairs are counted where they are compared and never listed. ``recall`` is the share of
    similar pairs that are compared at least, as judged by those found. With the default similarity a pair
    just at it is compared with a probability of 0.997 or more.
    """
    found = stored(_signatures(documents).dropDuplicates(["content"]), "signatures")
    clusters = components(_candidates(found, similarity, recall))
    clusters = clusters.union(clusters.select("root", "root").distinct()).toDF("content", "cluster")
    clusters = clusters.join(found.select("content", "size"), "content")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.sum("size") / SHINGLES_AT_ONCE).cast("int").alias("blocks"))
    members = (
        clusters.join(spread(blocks), "cluster")
        .withColumn("block", F.pmod(F.xxhash64("content"), "blocks").cast("int"))
        .join(distinct_texts(documents), "content")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "content", "text")
    )
    compared = stored(
        members.groupBy("cluster", "low", "high")
        .applyInArrow(lambda table: _compare(table, similarity), "content binary, other binary, links long"),
        "compared",
    )
    counts = compared.groupBy("content").agg(F.sum("links").alias("n_links"))
    roots = components(compared.select(F.col("content").alias("a"), F.col("other").alias("b")))
    return (
        counts.join(roots.withColumnRenamed("node", "content"), "content", "left")
        .select("content", F.coalesce("root", "content").alias("root"), "n_links")
    )


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` of every row with its ``class_id``, ``n_links`` and ``n_copies``.

    A class has all rows whose texts are equal or connected by links; its id is its smallest
    ``doc_id``. ``n_links`` counts the other texts that are similar to the row's, ``n_copies`` the
    rows with the same text, this one included. Null texts are copies of empty ones.
    """
    rows = documents.select("doc_id", content_key(F.col("text")).alias("content"))
    texts = rows.groupBy("content").agg(F.min("doc_id").alias("least"), F.count("*").alias("n_copies"))
    texts = texts.join(similar_texts(documents, similarity), "content", "left").select(
        "content", "least", "n_copies", F.coalesce("root", "content").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    texts = stored(texts, "texts")
    classes = texts.groupBy("root").agg(F.min("least").alias("class_id"))
    return rows.join(texts.join(spread(classes), "root"), "content").select("doc_id", "class_id", "n_links", "n_copies")


def keep_one_of_each(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` with one row of each class: that with the smallest ``doc_id``.

    Rows without an id come last. Of rows with the same id and text, the smallest by the other columns that
    can be sorted stays. Copies are compared before they are exchanged, so a text with very many sends few
    rows.
    """
    columns = documents.columns
    others = [f.name for f in documents.schema if f.name not in ("doc_id", "text") and orderable(f.dataType)]
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id")
    first = documents.groupBy(content_key(F.col("text")).alias("_content")).agg(
        F.min_by(F.struct(*columns), F.struct(place, F.struct(F.lit(0).alias("_"), *others))).alias("_row")
    )
    ids = documents.groupBy(content_key(F.col("text")).alias("content")).agg(F.min(place).alias("least"))
    linked = similar_texts(documents, similarity).join(ids, "content")
    best = linked.groupBy("root").agg(F.min(F.struct("least", "content")).alias("best"))
    dropped = linked.join(spread(best), "root").filter("content != best.content").select(F.col("content").alias("_content"))
    return first.join(dropped, "_content", "left_anti").select("_row.*").select(*columns)
