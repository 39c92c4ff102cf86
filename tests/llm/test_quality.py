import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from lapis.llm import quality


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    count, unary, change = np.array([3, 1, 4]), rng.normal(size=8), rng.normal(size=(2, 2))
    got, pair = quality.forward_backward(unary, count, change)
    at, pairs = 0, []
    for n in count:
        total, ones, both = 0.0, np.zeros(n), np.zeros((n - 1, 2, 2))
        for y in itertools.product((0, 1), repeat=int(n)):
            p = np.exp(sum(unary[at + k] * v for k, v in enumerate(y)) + sum(change[a, b] for a, b in itertools.pairwise(y)))
            total += p
            ones += p * np.array(y)
            for k, (a, b) in enumerate(itertools.pairwise(y)):
                both[k, a, b] += p
        np.testing.assert_allclose(got[at : at + n], ones / total)
        pairs.append(both / total)
        at += n
    np.testing.assert_allclose(pair, np.concatenate(pairs))


def test_held_out_texts_are_told_apart(spark, documents):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeioustrn") for _ in range(rng.randrange(2, 9)))
    good = lambda: "\n".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(rng.randrange(1, 6)))
    bad = lambda: "\n".join(" | ".join(word().upper() + "##" for _ in range(12)) for _ in range(rng.randrange(1, 6)))
    rows = [(k, (good if k % 3 else bad)()) for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0), 0) for k in range(300)], "doc_id long, quality int, toxic int")
    field = quality.fit_quality(documents(rows), labels, F.col("doc_id") < 200)
    odd = [(900, None), (901, ""), (None, "Some text here."), (902, "x" * 300_000), (902, "x" * 300_000), (903, "\n" * 5000)]
    got = quality.score_quality(documents(rows + odd), field).collect()
    assert len(got) == 306 and all(0 <= r.score <= 1 for r in got)
    assert all((r.score > 0.5) == (r.doc_id % 3 > 0) for r in got if r.doc_id is not None and 200 <= r.doc_id < 300)
    assert len({r.score for r in got if r.doc_id in (900, 901)}) == 1


def test_without_labels_every_text_scores_one_half(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    field = quality.fit_quality(documents([(1, "a")]), labels, F.lit(True))
    assert [r.score for r in quality.score_quality(documents([(1, "a\nb")]), field).collect()] == [0.5]
    assert quality.score_quality(documents([]), field).count() == 0
