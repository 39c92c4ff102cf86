"""From raw documents to token ids: the stages that turn a corpus into training data.

Each stage takes what the one before kept, as written to the shared folder, and returns a table
with the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapis.llm import byte_bpe, decontaminate, languages, near_duplicates, secrets
from lapis.llm.jobs import ENCODING, tokenizer_file
from lapis.llm.text import in_fold, stored
from lapis.sources.storage import new_work_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those in none of the languages that ``lang`` names."""
    learn_from = ~in_fold(F.col("doc_id"))
    model = languages.fit_languages(docs, languages.read_pieces(tokenizer_file(ENCODING)), learn_from)
    usual = languages.usual_surprise(docs, model, languages.training_documents(docs, learn_from))
    return languages.keep_languages(docs, model, usual)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of documents, and drop those that mostly consist of them."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return _measured(decontaminate.remove_items(docs, items))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every credential."""
    return _measured(secrets.redact_secrets(docs, f"{new_work_root(spark, 'secrets')}/ledger"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with its id, language and source."""
    return byte_bpe.encode_texts(docs, tokenizer_file(ENCODING), keep=("doc_id", "lang", "source"))


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as long as the text now is."""
    return docs.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns))


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", remove_benchmarks),
    ("secret scans", redact_secrets),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "documents")
    return docs
