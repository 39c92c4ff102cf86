"""Helpers that the text operators share: content keys, Arrow batches of texts, words, hashes."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapis.sources.storage import new_work_root

#: Texts handed to Python code at once; a batch's working set is a few times its text.
ROWS_AT_ONCE = 512

#: Bytes of words: digits, lower-case letters and everything outside ASCII. The rest become blanks.
_WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else 32 for b in range(256))


def content_key(text: Column) -> Column:
    """16 bytes of the text's SHA-256; equal exactly for equal texts. A null text is empty."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def distinct_texts(documents: DataFrame) -> DataFrame:
    """Every different ``text`` once, with its key as ``content``.

    Copies are dropped before the exchange and again after it, so no task receives more than one
    copy of a text from each other task.
    """
    text = F.coalesce("text", F.lit(""))
    return documents.select(content_key(text).alias("content"), text.alias("text")).dropDuplicates(["content"])


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder that all executors share, and read again."""
    path = f"{new_work_root(df.sparkSession, 'llm')}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """``df``, just aggregated by a key that it is joined by next, dealt over all tasks once more.

    Otherwise the join takes over the aggregate's partitions, and Spark cannot split the other side's
    rows where very many have the same key.
    """
    return df.hint("rebalance")


def in_fold(doc_id: Column, folds: int = 5) -> Column:
    """Whether a row belongs to the held-out fold: the CRC-32 of its id leaves no remainder.

    A row without an id is held out: nothing is learnt from it.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(True))


def release_memory() -> None:
    """Return memory that is no longer used to the system: Spark keeps a Python worker for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def orderable(kind: T.DataType) -> bool:
    """Whether Spark can sort values of this type: all but maps, variants and what holds them."""
    if isinstance(kind, T.StructType):
        return all(orderable(f.dataType) for f in kind)
    return orderable(kind.elementType) if isinstance(kind, T.ArrayType) else not isinstance(kind, (T.MapType, T.VariantType))


def map_texts(
    df: DataFrame,
    keep: Iterable[Column | str],
    text: Column,
    fields: dict[str, tuple[T.DataType, pa.DataType]],
    start: Callable[[], Callable[..., Iterable]],
    more: tuple[Column, ...] = (),
) -> DataFrame:
    """Columns ``keep`` with new columns that Python code computes from each text.

    ``start`` runs once in every task and returns a function from a list of texts, and a list for
    each column of ``more``, to one list or array for each of ``fields``. Null texts arrive as
    empty ones. Rows are never regrouped, so a lost task is simply run again.
    """
    given = [F.coalesce(text, F.lit("")), *more]
    rows = df.select(*keep, *(c.alias(f"_given{k}") for k, c in enumerate(given)))
    kinds, kept = [arrow for _, arrow in fields.values()], len(rows.columns) - len(given)
    schema = T.StructType(rows.schema.fields[:kept] + [T.StructField(n, s) for n, (s, _) in fields.items()])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                made = compute(*(c.to_pylist() for c in part.columns[kept:]))
                new = [x if isinstance(x, pa.Array) else pa.array(x, type=kind) for x, kind in zip(made, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:kept], *new], names=names)
                part = made = new = None
            batch = None
        del compute
        release_memory()

    return rows.mapInArrow(run, schema)


def merge_spans(spans: Column) -> Column:
    """Sorted spans (structs of ``start`` and an exclusive ``end``) with overlapping ones joined."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (
            F.when((F.size(done) > 0) & (span["start"] <= last["end"]), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
            .otherwise(F.concat(done, F.array(span)))
        )

    return F.aggregate(F.array_sort(spans), F.filter(spans, lambda _: F.lit(False)), add)


def prepared_words(text: str) -> bytes:
    """The text as UTF-8 with A-Z lowered and blanks for all that belongs to no word."""
    return text.encode("utf-8", "replace").lower().translate(_WORD_BYTES)


def words(text: str) -> list[bytes]:
    """The text's words as UTF-8: runs of digits, letters and non-ASCII characters, A-Z lowered."""
    return prepared_words(text).split()


class SpanHash:
    """64-bit hashes of any spans of a byte string, from one pass over it.

    The prefix sums of ``byte * base**position`` (modulo 2**64) give the hash of a span by one
    subtraction; dividing by the base's power at its start makes it independent of the position.
    """

    _base = 0x9E3779B97F4A7C15
    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        cls = type(self)
        if len(cls._powers) <= len(data):
            size = 1 << (len(data) + 1).bit_length()
            cls._powers = self._series(self._base, size)
            cls._inverses = self._series(pow(self._base, -1, 1 << 64), size)
        values = np.frombuffer(data, np.uint8).astype(np.uint64)
        values += np.uint64(1)
        values *= self._powers[: len(data)]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=self._sums[1:])

    @staticmethod
    def _series(base: int, size: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverses[start])

    def every(self, size: int) -> np.ndarray:
        """The hashes of all spans of ``size`` bytes, by their start."""
        n = len(self._sums) - size
        return mix((self._sums[size:] - self._sums[:n]) * self._inverses[:n])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))
