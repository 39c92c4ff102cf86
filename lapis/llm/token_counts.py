"""Token counts with a cache of texts counted before.

The cache is a Parquet table of text digest, tokenizer digest and count. A run joins its texts'
digests to the cache, encodes each different missing text once, and appends what it counted.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapis.llm.text import content_key, distinct_texts, map_texts, spread
from lapis.sources.storage import exists

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"


def tokenizer_digest(path: str) -> str:
    """SHA-256 of the tokenizer's file and the version of the library that reads it."""
    with open(path, "rb") as file:
        return hashlib.sha256(_library(path).__version__.encode() + b"\0" + file.read()).hexdigest()


def _library(path: str):
    if path.endswith(".model"):
        import sentencepiece as library
    else:
        import tokenizers as library
    return library


def load_counter(name: str, data: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts, without any added special tokens."""
    library = _library(name)
    if name.endswith(".model"):
        model = library.SentencePieceProcessor(model_proto=data)
        return lambda texts: [len(model.encode(text)) for text in texts]
    model = library.Tokenizer.from_str(data.decode())
    model.no_truncation()
    model.no_padding()
    return lambda texts: [len(model.encode(text, add_special_tokens=False).ids) for text in texts]


def count_tokens(documents: DataFrame, tokenizer: str, cache: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text; null texts are empty.

    ``tokenizer`` is the path of a ``.model`` (sentencepiece) or ``.json`` (tokenizers) file on the
    driver, ``cache`` a folder that all executors share. A null text has the digest of an empty one;
    nothing else is normalised, as any other change could change a count. A task that is run again
    after a loss counts the same; if two runs append the same text, either row serves.
    """
    spark = documents.sparkSession
    digest = tokenizer_digest(tokenizer)
    with open(tokenizer, "rb") as file:
        model = spark.sparkContext.broadcast((os.path.basename(tokenizer), file.read()))

    def known() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache) if exists(spark, cache) else spark.createDataFrame([], CACHE_SCHEMA)
        return rows.filter(F.col("tokenizer") == digest).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    def start():
        count = load_counter(*model.value)
        return lambda texts: [count(texts)]

    missing = distinct_texts(documents).join(known(), "content", "left_anti")
    counted = map_texts(missing, ["content"], F.col("text"), {"n_tokens": (T.LongType(), pa.int64())}, start)
    counted.select(F.lit(digest).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache)
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(*keep, F.octet_length(text).cast("long").alias("n_bytes"), content_key(text).alias("_content"))
    found = spread(known()).withColumnRenamed("content", "_content")
    return rows.join(found, "_content").select(*keep, "n_bytes", "n_tokens")
