"""Language identification by unigram pieces, summed over every way to cut a word into them.

A language is a probability for each piece of a fixed public vocabulary of byte strings. A word's
probability is the sum over all its segmentations, which a forward pass gives without listing them;
a text's is the product over its words. The pieces' probabilities are learnt by
expectation-maximisation from words counted by language.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapis.llm.text import map_texts, mix

UNDETERMINED = "und"
#: Scores of this many words are kept in a task.
WORDS_KEPT = 150_000
WORDS_AT_ONCE = 2000
#: A text is foreign to its likeliest language if its letters are this many times as surprising as is
#: usual there, and by so much (as a logarithm) beyond that as a name or two in a short text is not.
TIMES_USUAL = 2
SPARED = 50

#: Longer runs of letters are cut into words of this many. Such words have at most 65 bytes, so
#: with each byte worth ``LIFT`` no sum of products leaves the range of a double.
_LETTERS = re.compile(r"[^\W\d_]{1,16}")
LIFT = 1e4


def read_pieces(path: str) -> list[bytes]:
    """The byte strings of a rank file: a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def longest_in_word(pieces: list[bytes]) -> int:
    """The bytes of the longest piece that a word, with the blank before it, can hold."""
    text = {p: p.decode("utf-8", "ignore").removeprefix(" ") for p in pieces}
    return max((len(p) for p, t in text.items() if t == t.lower() and _LETTERS.fullmatch(t)), default=1)


def text_words(text: str) -> list[str]:
    """Lower-case runs of letters."""
    return _LETTERS.findall(text.lower())


class PieceLanguages:
    """Piece probabilities by language, and the sums over segmentations that they give."""

    def __init__(self, pieces: list[bytes], languages: list[str]):
        self.longest = longest_in_word(pieces)
        self.pieces = list(dict.fromkeys([*(bytes([b]) for b in range(256)), *(p for p in pieces if 0 < len(p) <= self.longest)]))
        self.languages = languages
        # ``p`` has the probabilities, times ``LIFT`` for each byte. One more row with probability 0
        # stands for strings that are no piece.
        self.lift = LIFT ** np.array([*map(len, self.pieces), 0], np.float64)[:, None]
        p = np.full((len(self.pieces) + 1, max(1, len(languages))), 1 / len(self.pieces))
        p[-1] = 0
        self.p = p * self.lift
        keys = np.array([self._keys(np.frombuffer(p, np.uint8)[None])[-1][0, 0] for p in self.pieces])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.likely = np.zeros(1 << 22, bool)  # spares most strings the search
        self.likely[self.keys & np.uint64(len(self.likely) - 1)] = True

    def _keys(self, data: np.ndarray) -> list[np.ndarray]:
        """64-bit hashes of all spans of rows of bytes: a matrix by start for each length."""
        wide, out = data.astype(np.uint64) + np.uint64(1), []
        for size in range(1, min(self.longest, data.shape[1]) + 1):
            out.append(mix((out[-1][:, :-1] if out else np.uint64(size)) + wide[:, size - 1 :]))
        return out

    def _lattice(self, words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """For each length, the piece that starts at each byte of each word; and the words' bytes."""
        data = [b" " + w.encode("utf-8", "replace") for w in words]
        size = np.array([len(d) for d in data])
        width = int(size.max())
        grid = np.frombuffer(b"".join(d.ljust(width, b"\0") for d in data), np.uint8).reshape(len(data), width)
        pieces = []
        for keys in self._keys(grid):
            found = np.full(keys.shape, len(self.pieces))
            maybe = np.nonzero(self.likely[keys & np.uint64(len(self.likely) - 1)])
            at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
            found[maybe] = np.where(self.keys[at] == keys[maybe], self.order[at], len(self.pieces))
            pieces.append(found)
        return pieces, size

    def _sums(self, pieces: list[np.ndarray], size: np.ndarray) -> np.ndarray:
        """Sums over all segmentations of the words' beginnings, times ``LIFT`` for each byte."""
        total = np.zeros((int(size.max()) + 1, len(size), self.p.shape[1]))
        total[0] = 1
        for end in range(1, len(total)):
            for k in range(1, min(end, len(pieces)) + 1):
                total[end] += total[end - k] * self.p[pieces[k - 1][:, end - k]]
        return total

    def word_scores(self, found: list[str]) -> np.ndarray:
        """Log-probabilities of words (rows) in each language (columns)."""
        out = np.zeros((len(found), self.p.shape[1]))
        order = sorted(range(len(found)), key=lambda k: len(found[k]))
        for a in range(0, len(order), WORDS_AT_ONCE):  # words of like length share a grid
            rows = order[a : a + WORDS_AT_ONCE]
            pieces, size = self._lattice([found[k] for k in rows])
            out[rows] = np.log(self._sums(pieces, size)[size, np.arange(len(size))]) - size[:, None] * np.log(LIFT)
        return out

    def learn(self, counts: dict[str, dict[str, int]], rounds: int = 3, smoothing: float = 0.1) -> PieceLanguages:
        """Fit to ``counts[word][language]`` by expectation-maximisation."""
        found = sorted(counts, key=len)
        column = {name: k for k, name in enumerate(self.languages)}
        for _ in range(rounds if found else 0):
            expected = np.full(self.p.shape, smoothing)
            for a in range(0, len(found), WORDS_AT_ONCE):
                part = found[a : a + WORDS_AT_ONCE]
                weight = np.zeros((len(part), len(column)))
                for k, word in enumerate(part):
                    for name, n in counts[word].items():
                        weight[k, column[name]] = n
                self._expect(*self._lattice(part), weight, expected)
            expected[-1] = 0
            self.p = expected / expected.sum(0) * self.lift
        return self

    def _expect(self, pieces: list[np.ndarray], size: np.ndarray, weight: np.ndarray, expected: np.ndarray) -> None:
        """Add how often each piece is used, over all segmentations of words with these weights."""
        before = self._sums(pieces, size)
        after, words = np.zeros_like(before), np.arange(len(size))
        after[size, words] = weight / before[size, words]
        for start in range(len(before) - 2, -1, -1):
            for k in range(1, min(len(before) - 1 - start, len(pieces)) + 1):
                piece = pieces[k - 1][:, start]
                part = self.p[piece] * after[start + k]
                after[start] += part
                for c in range(weight.shape[1]):
                    expected[:, c] += np.bincount(piece, part[:, c] * before[start, :, c], len(expected))


class Classifier:
    """Labels texts; scores of words met before are kept, up to ``WORDS_KEPT`` of them."""

    def __init__(self, model: PieceLanguages):
        self.model, self.known = model, {}
        self.table = np.zeros((0, model.p.shape[1]))

    def _totals(self, texts: list[str]) -> Iterator[tuple[list[str], np.ndarray | None]]:
        """Each text's words and log-probabilities by language; without letters or languages, None."""
        found = [text_words(text) for text in texts]
        if len(self.known) > WORDS_KEPT:
            self.known, self.table = {}, self.table[:0]
        new = list({w for ws in found for w in ws if w not in self.known})
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.table = np.concatenate([self.table, self.model.word_scores(new)])
        for ws in found:
            if not self.model.languages or not any(c.isalpha() for w in ws for c in w):
                yield ws, None
            else:
                yield ws, self.table[np.fromiter(map(self.known.__getitem__, ws), np.int64, len(ws))].sum(0)

    def __call__(self, texts: list[str]) -> tuple[list[str], list[float]]:
        labels, scores = [], []
        for _, total in self._totals(texts):
            if total is None:
                labels.append(UNDETERMINED)
                scores.append(0.0)
                continue
            best = int(total.argmax())
            labels.append(self.model.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        return labels, scores

    def surprise(self, texts: list[str]) -> tuple[list[str], list[float], list[int]]:
        """Labels, minus the log-probability in that language, and the letters and word starts."""
        labels, surprise, letters = [], [], []
        for ws, total in self._totals(texts):
            labels.append(UNDETERMINED if total is None else self.model.languages[int(total.argmax())])
            surprise.append(0.0 if total is None else -float(total.max()))
            letters.append(sum(map(len, ws)) + len(ws))
        return labels, surprise, letters


def _training_rows(documents: DataFrame, learn_from: Column, max_documents: int) -> tuple[list[str], Column]:
    """The languages of ``lang``, and a condition that about ``max_documents`` of each one's documents meet."""
    usable = learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull()
    sizes = {r.lang: r["count"] for r in documents.filter(usable).groupBy("lang").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    wanted = F.lit(False)
    for name, n in sizes.items():
        wanted |= (F.col("lang") == name) & (place < max_documents / n)
    return sorted(sizes), F.coalesce(usable & wanted, F.lit(False))


def training_documents(documents: DataFrame, learn_from: Column, max_documents: int = 1000) -> Column:
    """Whether :func:`fit_languages`, called with the same arguments, learns from a document."""
    return _training_rows(documents, learn_from, max_documents)[1]


def fit_languages(documents: DataFrame, pieces: list[bytes], learn_from: Column, max_documents: int = 1000) -> PieceLanguages:
    """Learn every language of ``lang`` from about ``max_documents`` of its documents.

    The documents are chosen by a hash of ``doc_id``, in each language the same share of those that
    meet ``learn_from``. The bound is on the classifier's training rows alone.
    """
    names, chosen = _training_rows(documents, learn_from, max_documents)
    rows = documents.filter(chosen)
    model = PieceLanguages(pieces, names)
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    split = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{1,16}"), F.lit(0))).alias("word")
    for r in rows.select("lang", split).groupBy("lang", "word").count().toLocalIterator():
        counts[r.word][r.lang] = r["count"]
    return model.learn(counts)


def identify_languages(documents: DataFrame, model: PieceLanguages, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` with ``lang_pred`` and ``score``, its probability among the learnt languages.

    A text that is null or has no letter is ``und`` with score 0, as is every text if no language
    was learnt. Equally likely languages give the first by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    fields = {"lang_pred": (T.StringType(), pa.string()), "score": (T.DoubleType(), pa.float64())}
    return map_texts(documents, keep, F.col("text"), fields, lambda: Classifier(shared.value))


def _surprise(documents: DataFrame, model: PieceLanguages, keep: tuple[str, ...]) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(model)
    fields = {"_best": (T.StringType(), pa.string()), "_surprise": (T.DoubleType(), pa.float64()), "_letters": (T.LongType(), pa.int64())}
    return map_texts(documents, keep, F.col("text"), fields, lambda: Classifier(shared.value).surprise)


def usual_surprise(documents: DataFrame, model: PieceLanguages, learnt_from: Column) -> dict[str, float]:
    """By language, the surprise per letter, to a thousandth, of the median document that is labelled with it.

    Every document counts but those that the model has learnt from, as they surprise it less.
    """
    rows = documents.filter(~learnt_from & F.col("lang").isNotNull() & F.col("text").isNotNull())
    found = _surprise(rows, model, ("lang",)).filter(F.col("_best") == F.col("lang"))
    # Documents are counted by value first, so the median needs few rows however many there are.
    each = found.groupBy("lang", F.round(F.col("_surprise") / F.col("_letters"), 3).alias("each")).count()
    return {r.lang: r.usual for r in each.groupBy("lang").agg(F.percentile("each", 0.5, F.col("count")).alias("usual")).collect()}


def keep_languages(documents: DataFrame, model: PieceLanguages, usual: dict[str, float]) -> DataFrame:
    """``documents`` without those that have no letters or are foreign to every learnt language.

    ``usual`` is the usual surprise per letter by language; in a language without one, all stay.
    """
    row = documents.select(F.struct(*documents.columns).alias("_row"), "text")
    foreign = F.col("_best") == UNDETERMINED
    for name, each in usual.items():
        foreign |= (F.col("_best") == name) & (F.col("_surprise") > TIMES_USUAL * each * F.col("_letters") + SPARED)
    return _surprise(row, model, ("_row",)).filter(~foreign).select("_row.*")
