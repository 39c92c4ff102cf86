import random

from lapis.llm import decontaminate
from lapis.llm.text import words


def brute(text, items, window):
    """Every window of every item at every word of the text."""
    found, hit, names = words(text or ""), set(), set()
    for name, item in items:
        item = words(item or "")
        size = min(window, len(item))
        for k in range(len(item) - size + 1 if item else 0):
            for at in range(len(found) - size + 1):
                if found[at : at + size] == item[k : k + size]:
                    hit |= set(range(at, at + size))
                    names.add(str(name))
    return len(found), len(hit), sorted(names)


def test_hits_equal_brute_force(spark, documents, monkeypatch):
    rng = random.Random(4)
    line = lambda n: " ".join(rng.choice(["a", "B", "c,", "é"]) for _ in range(n))
    items = [(k, line(rng.randrange(0, 9))) for k in range(12)] + [(12, "unique"), (13, None), (13, line(7)), (14, "A b C a b")]
    rows = [(k, line(rng.randrange(60))) for k in range(60)] + [(100, None), (101, ""), (None, "unique!"), (102, "a b " * 20_000), (102, "a b")]
    table = spark.createDataFrame(items, "item_id long, text string")
    for size in (decontaminate.BYTES_AT_ONCE, 40):  # one automaton, and several
        monkeypatch.setattr(decontaminate, "BYTES_AT_ONCE", size)
        got = decontaminate.find_items(documents(rows), table, window=5).select(
            "doc_id", "n_words", decontaminate.contaminated_words("hits").alias("n"), "items").collect()
        small = sorted((str(r.doc_id), r.n_words, r.n, list(r["items"])) for r in got if r.n_words < 1000)
        assert small == sorted((str(k), *brute(t, items, 5)) for k, t in rows if len(t or "") < 1000)
        assert [r.n_words for r in got if r.n_words >= 1000] == [40_000]


def test_passages_are_cut_and_mostly_copied_documents_dropped(spark, documents):
    item = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [(1, f"Before, {item.upper()}! After it come many other words that stay as they are in here."), (2, item), (3, None), (4, "Clean  text.")]
    got = {r.doc_id: r.text for r in decontaminate.remove_items(documents(rows), items).collect()}
    assert got == {1: "Before, ! After it come many other words that stay as they are in here.", 3: None, 4: "Clean  text."}
    assert decontaminate.remove_items(documents(rows), items.limit(0)).count() == 4


def test_items_without_id_are_hit_and_cut_but_not_listed(spark, documents, monkeypatch):
    items = spark.createDataFrame([(None, "one two three four five"), (7, "two three four five six"), (None, "lone")], "item_id long, text string")
    rows = [(1, "Here: one two three four five six. Then more words follow, so that most of it stays."), (2, "A lone word among others."), (3, "clean")]
    for size in (decontaminate.BYTES_AT_ONCE, 20):  # one automaton, and several
        monkeypatch.setattr(decontaminate, "BYTES_AT_ONCE", size)
        got = decontaminate.find_items(documents(rows), items, window=5).select("doc_id", decontaminate.contaminated_words("hits").alias("n"), "items").collect()
        assert {r.doc_id: (r.n, r["items"]) for r in got} == {1: (6, ["7"]), 2: (1, []), 3: (0, [])}
    left = {r.doc_id: r.text for r in decontaminate.remove_items(documents(rows), items, window=5).collect()}
    assert left == {1: "Here: . Then more words follow, so that most of it stays.", 2: "A  word among others.", 3: "clean"}


def test_passages_are_found_and_cut_with_one_python_worker_for_a_task(spark, documents, capsys):
    items = spark.createDataFrame([(1, "é two three four"), (2, "six 7even")], "item_id long, text string")
    rows = [
        (1, "É TWO"), (2, "x é TWO-three, four"), (3, "é two three four; and five (six 7EVEN) follow \U0001f600 here,\nthen 1 more six  7even."),
        (4, ""), (5, "..."), (6, "six 7even six 7even a b c d e f"), (7, None),
    ]
    left = decontaminate.remove_items(documents(rows), items, max_share=0.8)
    left.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert {r.doc_id: r.text for r in left.collect()} == {
        1: "É TWO", 2: "x ", 3: "; and five () follow \U0001f600 here,\nthen 1 more .", 4: "", 5: "...", 6: " a b c d e f", 7: None,
    }
