import random
from collections import Counter

from lapis.llm import repeats


def brute(texts, length):
    """The bytes left, counted by every string of the length."""
    data = [(t or "").encode() for t in texts]
    seen, out = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1)), []
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        out.append((bytes(b for b, g in zip(d, gone) if not g), sum(gone), len(bytes(gone).replace(b"\0", b" ").split())))
    return out


def test_merged_runs_are_sorted_and_know_their_common_prefixes():
    rng = random.Random(8)
    for _ in range(200):
        found = [("".join(rng.choice("ab") for _ in range(rng.randrange(12))).encode(), (k,)) for k in range(rng.randrange(30))]
        parts = rng.randrange(1, 7)
        merged, last = list(repeats.merge_runs([repeats.front_coded(found[k::parts]) for k in range(parts)])), b""
        assert [s for _, s, _ in merged] == sorted(s for s, _ in found)
        for same, suffix, _ in merged:
            assert same == repeats._shared(last, suffix, 0)
            last = suffix


def test_removal_equals_brute_force(documents, monkeypatch):
    rng = random.Random(9)
    base = ["".join(rng.choice("abcdé ") for _ in range(90)) for _ in range(6)]
    texts = [None, "", "short", "ab" * 60, *base[:2], base[0]]
    for _ in range(60):
        text = list(rng.choice(base) + rng.choice(["", *base]))
        for _ in range(rng.randrange(6)):
            text[rng.randrange(len(text))] = rng.choice("abcd")
        texts.append("".join(text))
    counted, count = [], repeats._counted
    monkeypatch.setattr(repeats, "_counted", lambda *given: counted.append(1) or count(*given))
    # Long texts are taken in pieces; anchors with more than the given suffixes are counted, not merged.
    for piece, most in ((repeats.PIECE, 1000), (50, 40), (repeats.PIECE, 3)):
        monkeypatch.setattr(repeats, "PIECE", piece)
        monkeypatch.setattr(repeats, "SUFFIXES_AT_ONCE", most)
        got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.remove_repeats(documents(enumerate(texts)), length=20).collect()}
        assert [got[k] for k in range(len(texts))] == brute(texts, 20)
    assert counted
    assert repeats.remove_repeats(documents([])).count() == 0
    assert [r.n_removed for r in repeats.remove_repeats(documents([(None, "x" * 500)] * 2)).collect()] == [500, 500]
