import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from lapis.llm.languages import LIFT, Classifier, PieceLanguages, fit_languages, identify_languages, read_pieces, training_documents, usual_surprise


def test_word_scores_sum_over_every_segmentation():
    pieces = [b" a", b"ab", b"b", b"ba", b" ab", b"abab"]
    model = PieceLanguages(pieces, ["x", "y"]).learn({"abab": {"x": 5}, "ba": {"y": 3, "x": 1}, "a": {"y": 1}})
    chance = {p: model.p[k] / LIFT ** len(p) for k, p in enumerate(model.pieces)}
    np.testing.assert_allclose(sum(chance.values()), 1)

    def every(data):
        return 1.0 if not data else sum(chance[data[:k]] * every(data[k:]) for k in range(1, len(data) + 1) if data[:k] in chance)

    found = ["a", "abab", "babba", "é"]
    np.testing.assert_allclose(np.exp(model.word_scores(found)), [every(b" " + w.encode()) for w in found])


def test_long_pieces_count():
    piece = " соответственн".encode()
    short, long = (PieceLanguages([b"a", *more], ["x"]) for more in ([], [piece]))
    assert len(piece) == 27 and long.longest == 27
    assert long.word_scores(["соответственно"])[0, 0] > short.word_scores(["соответственно"])[0, 0] + 50


def test_held_out_languages(spark, documents, tokenizers):
    rng = random.Random(5)
    common = {"en": "the and that with for this from have".split(), "de": "der und nicht mit für eine auch sich".split()}
    rows = [(k, (lang := ("en", "de")[k % 2]), " ".join(rng.choices(common[lang], k=9))) for k in range(200)]
    table = spark.createDataFrame([*rows, (500, None, "und"), (501, "en", None)], "doc_id long, lang string, text string")
    model = fit_languages(table, read_pieces(f"{tokenizers}/byte_bpe_multi_50k.tiktoken"), F.col("doc_id") < 100)
    odd = [(900, None), (901, ""), (902, "12 -- 34"), (None, "the"), (903, "und" * 100_000), (903, "und" * 100_000), (904, "日本語")]
    got = identify_languages(documents([(k, t) for k, _, t in rows] + odd), model).collect()
    assert len(got) == 207 and all(0 <= r.score <= 1 for r in got)
    assert all(r.lang_pred == ("en", "de")[r.doc_id % 2] for r in got if r.doc_id is not None and r.doc_id < 200)
    assert all((r.lang_pred == "und") == (r.doc_id in (900, 901, 902)) for r in got)


def test_nothing_learnt():
    assert Classifier(PieceLanguages([b"a"], []))(["text"]) == (["und"], [0.0])


def test_only_texts_in_learnt_languages_are_kept(spark, tokenizers):
    rng = random.Random(6)
    common = {"en": "the and that with for this from have".split(), "de": "der und nicht mit für eine auch sich".split()}
    clean = [(k, (lang := ("en", "de")[k % 2]), " ".join(rng.choices(common[lang], k=(1, 3, 9, 40, 2000)[k % 5]))) for k in range(200)]
    # Random letters, made up for the test.
    noise = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(3, 10))) for _ in range(n)) for n in (5, 20, 300, 3000)]
    foreign = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.", "Все люди рождаются свободными и равными в своем достоинстве и правах."]
    short = [(900, None, "the Matterhorn"), (901, None, "mit Anna")]
    gone = [(1000 + k, None, t) for k, t in enumerate([*noise, *foreign, "12 -- 34", "", None])]
    table = spark.createDataFrame([*clean, *short, *gone], "doc_id long, lang string, text string")
    got = corpus_pipeline.keep_known_languages(spark, table, "")
    assert got.columns == table.columns
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == [*clean, *short]


def test_usual_surprise_is_that_of_all_other_documents(spark, tokenizers):
    """Most documents are strange, but not those that a choice of 1000 by hash would take."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    text = F.when(place < 0.4, "the and that").otherwise("xq zzk jwv")
    table = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang")).withColumn("text", text)
    learnt = table.select((F.col("doc_id") + 5000).alias("doc_id"), "lang", F.lit("the and that").alias("text"))
    documents, learn_from = table.union(learnt), F.col("doc_id") >= 5000
    model = fit_languages(documents, read_pieces(f"{tokenizers}/byte_bpe_multi_50k.tiktoken"), learn_from)
    _, (surprise,), (letters,) = Classifier(model).surprise(["xq zzk jwv"])
    # Training texts that were not learnt from count too, and make plain texts the majority.
    assert usual_surprise(table, model, F.lit(False)) == {"en": round(surprise / letters, 3)}
    assert usual_surprise(documents, model, training_documents(documents, learn_from))["en"] < surprise / letters / 2
