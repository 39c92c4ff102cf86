import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lapis.llm import manifest

SCHEMA = "doc_id long, lang string, text string, leaf int"


def sha(text):
    return sha256(text.encode()).hexdigest()


def written(*values):
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def levels(nodes):
    """A tree's levels, from the leaves to its one root."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][k : k + 8])) for k in range(0, len(out[-1]), 8)])
    return out


def path(tree, at):
    """What lies beside a leaf's way to the root."""
    for nodes in tree[:-1]:
        run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
        yield at % 8, "".join(run[: at % 8] + run[at % 8 + 1 :])
        at //= 8


def brute(rows):
    langs = {}
    for doc, lang, text in rows:
        langs.setdefault(lang, []).append((doc is not None, doc or 0, sha(written(doc, lang, text))))
    order = sorted(langs, key=lambda v: (v is not None, (v or "").encode()))
    trees = {lang: levels([leaf for _, _, leaf in sorted(langs[lang])]) for lang in order}
    top = levels([trees[lang][-1][0] for lang in order])
    return sorted(
        (leaf, trees[lang][-1][0], top[-1][0], [*path(trees[lang], k), *path(top, n)])
        for n, lang in enumerate(order) for k, leaf in enumerate(trees[lang][0])
    )


def build(table):
    return manifest.build_manifest(table, manifest.digest(["doc_id", "lang", "text"]), F.col("lang"), ["doc_id"], ["doc_id", "text"])


@pytest.mark.parametrize("height", [1, 4])
def test_proofs_equal_a_tree_built_at_once(spark, monkeypatch, height):
    """With blocks of 8 nodes, trees take several rounds; with larger ones they take one."""
    monkeypatch.setattr(manifest, "LEVELS", height)
    rng = random.Random(3)
    sizes = {"pt": 600, None: 64, "": 9, "é": 8, "en": 1, "-": 2, **{f"x{k}": 1 for k in range(12)}}
    rows = [(k * 7 % 5003, lang, rng.choice([None, "", "Aé", "b" * 300])) for k, lang in enumerate(x for x, n in sizes.items() for _ in range(n))]
    rows += [(None, "pt", "no id"), (4, "pt", "again"), (4, "pt", "again")]
    rng.shuffle(rows)
    table = build(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(5))
    table = table.withColumn("changed", manifest.digest(["doc_id", F.lit("pt"), F.lit("else")]))
    got = table.select("*", manifest.folded(F.col("leaf"), F.col("proof")).alias("own"), manifest.folded(F.col("changed"), F.col("proof")).alias("other")).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got) == brute(rows)
    assert all(r.own == r.root != r.other for r in got)


def test_single_row_and_empty_table(spark):
    one = spark.createDataFrame([(5, None, None, 0)], SCHEMA)
    leaf = sha("1:5--")
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in build(one).collect()] == [(leaf, leaf, leaf, [])]
    assert build(one.limit(0)).count() == 0
