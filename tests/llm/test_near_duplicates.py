import random

from lapis.llm import near_duplicates
from lapis.llm.components import components
from lapis.llm.text import words


def shingle_set(text):
    found = words(text or "")
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def sample():
    """Families of near copies of different closeness, exact copies and odd rows."""
    rng = random.Random(10)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    texts = [None, "", "", "one", "One!", "two words"]
    for _ in range(25):
        base = [word() for _ in range(rng.randrange(6, 120))]
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            texts += [" ".join(copy)] * rng.randrange(1, 3)
    return texts


def brute(texts):
    """Classes and links by comparing all pairs."""
    sets, root = [shingle_set(t) for t in texts], list(range(len(texts)))
    links = [set() for _ in texts]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            same = (texts[i] or "") == (texts[j] or "")
            if same or (a and b and len(a & b) >= 0.8 * len(a | b)):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
                if not same:
                    links[i].add(texts[j] or "")
    return [(r, len(x), sum((t or "") == (u or "") for u in texts)) for r, x, t in zip(root, links, texts, strict=True)]


def test_classes_and_links_equal_all_pairs(documents, monkeypatch):
    texts = sample()
    for size in (near_duplicates.SHINGLES_AT_ONCE, 60):  # whole clusters, and blocks of them
        monkeypatch.setattr(near_duplicates, "SHINGLES_AT_ONCE", size)
        got = {r.doc_id: (r.class_id, r.n_links, r.n_copies) for r in near_duplicates.near_duplicate_classes(documents(enumerate(texts))).collect()}
        assert [got[k] for k in range(len(texts))] == brute(texts)
    kept = near_duplicates.keep_one_of_each(documents(enumerate(texts))).collect()
    assert len(kept) == len({c for c, _, _ in brute(texts)})
    assert near_duplicates.near_duplicate_classes(documents([])).count() == 0
    assert near_duplicates.keep_one_of_each(documents([(None, None), (None, None), (1, "a")])).count() == 2


def test_one_row_stays_whatever_else_it_holds(spark):
    """A map cannot be sorted; a row without an id stays only if no copy has one."""
    rows = [(None, "a b c", {"k": 1}, "x"), (7, "a b c", {"k": 2}, "y"), (7, "a b c", {"k": 3}, "x"), (None, "else", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, notes map<string,int>, content string")
    assert sorted(map(str, near_duplicates.keep_one_of_each(table).collect())) == sorted(map(str, [table.collect()[k] for k in (2, 3)]))


def test_shingles_of_pieces(monkeypatch):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["a", "Bc", "def,", "é"]) for _ in range(n)) for n in (0, 1, 3, 4, 5, 6, 40, 300)]
    whole = [near_duplicates.shingles(t) for t in texts]
    assert [len(x) for x in whole] == [len(shingle_set(t)) for t in texts]
    for size in (1, 2, 50):
        monkeypatch.setattr(near_duplicates, "PIECE", size)
        assert all((near_duplicates.shingles(t) == x).all() for t, x in zip(texts, whole))


def test_prefixes_get_shorter_until_enough_is_found():
    """Pairs that meet in most tries are found by whole labels; many that barely meet need shorter prefixes."""
    close, far = {32: 1000, 28: 500}, {6: 1000}
    assert near_duplicates.share_found(close, 0.8, 8) > 0.9999
    assert near_duplicates.share_found(far, 0.8, 8) < 0.999 < near_duplicates.share_found({8: 1000}, 0.8, 7)
    assert near_duplicates.share_found({}, 0.8, 8) == near_duplicates.share_found({1: 9}, 0.8, 8) == 1


def test_components_of_paths_and_cycles(spark):
    rng = random.Random(11)
    links = [(k, k + 1) for k in range(40)] + [(100, 103), (103, 101), (101, 100), (7, 7)] + [(200, k) for k in range(201, 230)]
    rng.shuffle(links)
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 41)} | {101: 100, 103: 100} | {k: 200 for k in range(201, 230)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
