"""Byte-level byte-pair encoding of many words at once, and decoding.

The different words of a batch of texts are laid end to end as bytes. An index from each mergeable
pair to its places lets every merge be applied to all words together, in the order of the ranks; a
merge looks again only at the pairs beside it. Words met before keep their tokens, also for later
tasks of the same Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapis.llm.languages import read_pieces
from lapis.llm.text import map_texts

#: How the vocabulary's authors cut texts before merging: contractions, then runs of letters, of
#: digits and of other marks with a blank before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as ``\s`` of :mod:`regex` has it; that of :mod:`re`, which is quicker, has four characters more.
BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Every match of ``SPLIT`` lies inside one match of this, which is quicker and often repeats.
_CHUNK = re.compile(f" ?[^{BLANKS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]")
_SPLIT = regex.compile(SPLIT)

#: Tokens of some of the chunks met last are kept: about this many, twice, which takes some 200 MB. Words merged together.
CHUNKS_KEPT = 400_000
WORDS_AT_ONCE = 5000


class ByteEncoder:
    """Encodes texts with a vocabulary of byte strings, given in the order of their ranks.

    Tokens are 32-bit integers, kept as the bytes of their arrays.
    """

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = pieces
        self.ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.first = np.array([[self.ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)])
        self.pairs: dict[int, int] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The tokens of each word: always the lowest-ranked pair is merged first, from the left."""
        data = np.frombuffer(b"".join(words), np.uint8)
        ends, size = np.cumsum([len(w) for w in words]), len(data)
        # rank: of the pair that starts at each place; before, after: a token's neighbours.
        start_rank = np.append(self.first[data[:-1], data[1:]], -1)
        start_rank[ends - 1] = -1
        near = np.arange(-1, size + 1)
        near[np.append(0, ends[:-1])] = -1
        token, rank, before = self.single[data].tolist(), start_rank.tolist(), near[:-2].tolist()
        near = np.arange(1, size + 1)
        near[ends - 1] = -1
        after = near.tolist()
        order = np.argsort(start_rank, kind="stable")
        order = order[np.searchsorted(start_rank[order], 0) :]
        cuts = np.flatnonzero(np.diff(start_rank[order], prepend=-1))
        queue = start_rank[order][cuts].tolist()  # ascending, and so a heap
        places = dict(zip(queue, (x.tolist() for x in np.split(order, cuts[1:])), strict=False))
        ranks, pieces, pairs = self.ranks, self.pieces, self.pairs
        while queue:
            now = heappop(queue)
            here = places.pop(now)
            if len(here) > 1:
                here.sort()
            for k, i in enumerate(here):
                if rank[i] != now:
                    continue
                j = after[i]
                right, left = after[j], before[i]
                token[i], token[j], rank[i], rank[j], after[i] = now, -1, -1, -1, right
                lower = False
                if right >= 0:
                    before[right] = i
                for at, pair in ((i, (now << 32) + token[right] if right >= 0 else -1), (left, (token[left] << 32) + now if left >= 0 else -1)):
                    if pair < 0:
                        continue
                    r = pairs.get(pair)
                    if r is None:
                        r = pairs[pair] = ranks.get(pieces[pair >> 32] + pieces[pair & 0xFFFFFFFF], -1)
                    rank[at] = r
                    if r >= 0:
                        if r in places:
                            places[r].append(at)
                        else:
                            places[r] = [at]
                            heappush(queue, r)
                        lower = lower or r <= now
                if lower:  # that pair comes before the rest of this word
                    if now in places:
                        places[now] += here[k + 1 :]
                    else:
                        places[now] = here[k + 1 :]
                        heappush(queue, now)
                    break
        tokens = np.array(token, np.int32)
        left = np.append(0, np.cumsum(tokens >= 0))[np.append(0, ends)] * 4
        flat = tokens[tokens >= 0].tobytes()
        return [flat[a:b] for a, b in pairwise(left.tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The tokens of each text."""
        if len(self.known) > CHUNKS_KEPT:
            self.known, self.older = {}, self.known
        chunks = [_CHUNK.findall(text) for text in texts]
        new = {}
        for chunk in set(chain.from_iterable(chunks)).difference(self.known):
            tokens = self.older.get(chunk)
            if tokens is None:
                new[chunk] = _SPLIT.findall(chunk)
            else:
                self.known[chunk] = tokens
        words = list(set(chain.from_iterable(new.values())))
        found: dict[str, bytes] = {}
        for k in range(0, len(words), WORDS_AT_ONCE):
            part = words[k : k + WORDS_AT_ONCE]
            found |= zip(part, self.encode_words([w.encode("utf-8", "replace") for w in part]), strict=True)
        for chunk, parts in new.items():
            self.known[chunk] = b"".join(map(found.__getitem__, parts))
        return [b"".join(map(self.known.__getitem__, c)) for c in chunks]


@lru_cache(maxsize=1)
def shared_encoder(pieces: tuple[bytes, ...]) -> ByteEncoder:
    """The encoder of this process; Spark runs many tasks in one, and each finds the words of those before."""
    return ByteEncoder(pieces)


def encode_texts(documents: DataFrame, ranks: str, keep: tuple[str, ...] = ("doc_id",), decode: bool = False) -> DataFrame:
    """``keep`` with ``ids``, the tokens of every whole ``text``; null texts are empty.

    ``ranks`` is the path of a rank file on the driver. With ``decode`` the ids are also decoded,
    into ``decoded``, the text's UTF-8 bytes.
    """
    pieces = documents.sparkSession.sparkContext.broadcast(tuple(read_pieces(ranks)))
    fields = {"ids": (T.ArrayType(T.IntegerType()), pa.list_(pa.int32()))}
    if decode:
        fields["decoded"] = (T.BinaryType(), pa.binary())

    def start():
        encoder, table = shared_encoder(pieces.value), pa.array(pieces.value, pa.binary())

        def run(texts: list[str]):
            ids = encoder.encode(texts)
            offsets = pa.array(np.append(0, np.cumsum([len(x) // 4 for x in ids])).astype(np.int32))
            flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
            out = [pa.ListArray.from_arrays(offsets, flat)]
            return [*out, pc.binary_join(pa.ListArray.from_arrays(offsets, table.take(flat)), pa.scalar(b"", pa.binary()))] if decode else out

        return run

    return map_texts(documents, keep, F.col("text"), fields, start)


def decode_ids(encoded: DataFrame, ranks: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` with ``decoded``, the bytes that ``ids`` stand for; null ids give no bytes."""
    pieces = encoded.sparkSession.sparkContext.broadcast(read_pieces(ranks))

    def start():
        get = pieces.value.__getitem__
        return lambda _, ids: [[b"".join(map(get, x or ())) for x in ids]]

    return map_texts(encoded, keep, F.lit(""), {"decoded": (T.BinaryType(), pa.binary())}, start, more=(F.col("ids"),))
