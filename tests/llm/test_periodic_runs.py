import random

import numpy as np
import pytest

from lapis.llm import periodic_runs
from lapis.llm.periodic_runs import Words, find_runs


def brute(words):
    """All runs by comparing every word with that of every distance."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        k = 0
        while k + p < len(words):
            end = k
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end - k >= p and end + p - k >= 12:
                found.setdefault((k, end + p), p)
            k = max(end, k) + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def left(words, runs):
    gone = {k for s, n, p in runs for k in range(s + p, s + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def texts(rng):
    """Words with copies of their own stretches, and strings that are periodic at several levels."""
    yield from ([], ["a"], ["a"] * 11, ["a"] * 12, ["a", "b"] * 100 + ["a"] + ["a", "b"] * 100)
    yield ["a"] * 40 + ["b"] + ["a"] * 40 + ["b"] + ["a"] * 39
    fibonacci = [["a"], ["a", "b"]]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield fibonacci[-1]
    yield ["ab"[k.bit_count() % 2] for k in range(700)]
    for _ in range(250):
        words = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randrange(1, 40))]
        while len(words) < rng.choice((30, 100, 400)):
            start = rng.randrange(len(words))
            words += words[start : start + rng.randrange(1, 90)] * rng.randrange(1, 4)
            if rng.random() < 0.4:
                words[rng.randrange(len(words))] = rng.choice("abx")
        yield words


def test_runs_equal_brute_force():
    given = list(texts(random.Random(4)))
    words = Words(map(" ".join, given))
    start, end, period = find_runs(words)
    for k, text in enumerate(given):
        own = (start >= words.start[k]) & (start < words.start[k] + max(1, len(text)))
        assert sorted(zip(start[own] - words.start[k], (end - start)[own], period[own])) == brute(text), text


def test_equal_hashes_do_not_make_runs(monkeypatch):
    """The words decide even where all hashes are alike."""
    monkeypatch.setattr(periodic_runs._Stretches, "_same", lambda self, at, gap, end: np.ones(len(at), bool))
    text = [str(k) for k in range(30)] + [str(k % 17) for k in range(60)] + [str(k) for k in range(100, 130)]
    start, end, period = find_runs(Words([" ".join(text)]))
    assert list(zip(start, end - start, period)) == brute(text)


@pytest.mark.parametrize("piece", [periodic_runs.PIECE, 64])
def test_collapsed_documents(documents, monkeypatch, piece):
    monkeypatch.setattr(periodic_runs, "PIECE", piece)
    given = [w for w in texts(random.Random(5))][:60]
    rows = [(k, "\t" + " \n".join(w) + "  ") for k, w in enumerate(given)]
    rows += [(1000, None), (1001, " \t"), (1002, "um\u00a0dois três " * 9), (1000, None)]
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(documents(rows)).collect()}
    for k, words in enumerate(given):
        assert (got[k].n_words, [tuple(r) for r in got[k].runs]) == (len(words), brute(words))
        assert got[k].collapsed == left(words, brute(words))
    assert [(got[k].n_words, got[k].runs, got[k].collapsed) for k in (1000, 1001)] == [(0, [], "")] * 2
    # A no-break space belongs to a word.
    assert (got[1002].n_words, got[1002].collapsed) == (18, "um\u00a0dois três")
    assert periodic_runs.periodic_runs(documents([])).count() == 0


def test_long_text():
    """A stretch of 30,000 words that comes twice, and one word that fills the rest."""
    rng = np.random.default_rng(1)
    half = list(map(str, rng.integers(0, 50_000, 30_000)))
    start, end, period = find_runs(Words([" ".join(half + half + ["x"] * 50_000)]))
    assert list(zip(start, end - start, period)) == [(0, 60_000, 30_000), (60_000, 50_000, 1)]
