import random

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from lapis.llm import byte_bpe, token_counts
from lapis.llm.languages import read_pieces

ODD = [None, "", "  a  b\n\n c\t\x1cd\x85 e​ f  ", "'s't'LL don't  I'll", "a" * 200_000, "日本語 12345 \U0001F600́", "<s> </s> <|endoftext|>"]


def test_encoding_equals_the_public_library_and_decodes(documents, tokenizers):
    path, rng = f"{tokenizers}/byte_bpe_multi_50k.tiktoken", random.Random(6)
    ranks = {p: k for k, p in enumerate(read_pieces(path))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + ["".join(rng.choice(" \n\tabcde'12.,é　日") for _ in range(rng.randrange(60))) for _ in range(1500)]
    encoded = byte_bpe.encode_texts(documents(enumerate(texts)), path, decode=True).cache()
    for r in encoded.collect():
        text = texts[r.doc_id] or ""
        assert bytes(r.decoded) == text.encode()
        if len(text) < 1000:  # the library takes very long for one endless word
            assert r.ids == library.encode_ordinary(text), repr(text)
    again = byte_bpe.decode_ids(encoded, path).collect()
    assert {r.doc_id: bytes(r.decoded) for r in again} == {k: (t or "").encode() for k, t in enumerate(texts)}
    assert byte_bpe.encode_texts(documents([]), path).count() == 0


def test_merges_follow_the_lowest_rank_even_if_it_appears_late():
    pieces = [bytes([b]) for b in range(256)] + [b"abc", b"bc", b"ab", b"ca"]
    ranks = {p: k for k, p in enumerate(pieces)}
    library = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(7)
    found = ["".join(rng.choice("abc") for _ in range(rng.randrange(1, 14))) for _ in range(3000)]
    got = byte_bpe.ByteEncoder(pieces).encode_words([w.encode() for w in found])
    assert [np.frombuffer(g, np.int32).tolist() for g in got] == [library.encode_ordinary(w) for w in found]


def test_counts_equal_the_libraries_and_are_cached(spark, documents, tokenizers, tmp_path, monkeypatch):
    rows = [(k % 9, t) for k, t in enumerate(ODD + ["two copies"] * 5)] + [(None, "no id")]
    for name in ("piece_bpe_32k.model", "byte_bpe_50k.json"):
        path, cache = f"{tokenizers}/{name}", str(tmp_path / name)
        if name.endswith(".model"):
            library = sentencepiece.SentencePieceProcessor(model_file=path)
            count = lambda t, f=library: len(f.encode(t))
        else:
            count = lambda t, f=Tokenizer.from_file(path): len(f.encode(t, add_special_tokens=False).ids)
        expected = sorted((str(k), len((t or "").encode()), count(t or "")) for k, t in rows)
        for _ in range(2):
            got = token_counts.count_tokens(documents(rows), path, cache).collect()
            assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == expected
            assert spark.read.parquet(cache).count() == len({t or "" for _, t in rows})  # each text once, also after two runs
        assert token_counts.count_tokens(documents([]), path, cache).count() == 0


def test_white_space_is_that_of_the_split_pattern():
    import re

    import regex
    from lapis.llm.byte_bpe import BLANKS

    every = "".join(map(chr, range(0x110000)))
    assert re.findall(f"[{BLANKS}]", every) == regex.findall(r"\s", every)


def test_tasks_of_one_process_share_the_words_they_met(monkeypatch):
    pieces = tuple(bytes([b]) for b in range(256)) + (b"ab", b"abc")
    first = byte_bpe.shared_encoder(pieces).encode(["abc ab", "cab"])
    monkeypatch.setattr(byte_bpe.ByteEncoder, "encode_words", lambda *_: pytest.fail("merged again"))
    assert byte_bpe.shared_encoder(tuple(list(pieces))).encode(["abc ab", "cab"]) == first
    assert [np.frombuffer(x, np.int32).tolist() for x in first] == [[257, 32, 256], [99, 256]]
