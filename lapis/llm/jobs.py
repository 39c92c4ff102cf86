"""Jobs that apply each text operator to a folder of tables, ``<folder>/<table>.parquet``.

Results carry digests and counts in place of texts, ids and spans where those would be large.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapis.llm import byte_bpe, decontaminate, inner_products, languages, near_duplicates, neighbours, quality, repeats, secrets, token_counts, warc
from lapis.llm.text import in_fold
from lapis.sources.storage import new_work_root

ENCODING = "byte_bpe_multi_50k.tiktoken"
COUNTED = "piece_bpe_32k.model"
GOOD_ENOUGH = 0.3
TOKEN_LIMIT = 4096

#: Vector components are rounded down to a whole number of these parts, so that products are exact.
PARTS_OF_ONE = 1024


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from labels outside the held-out fold."""
    documents = _table(spark, sf_dir, "documents")
    field = quality.fit_quality(documents, _table(spark, sf_dir, "labels"), ~in_fold(F.col("doc_id")))
    return quality.score_quality(documents, field).select(
        "doc_id", in_fold(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"),
    )


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    found = decontaminate.find_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    hit = decontaminate.contaminated_words(F.col("hits"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learnt from documents outside the held-out fold."""
    documents = _table(spark, sf_dir, "documents")
    model = languages.fit_languages(documents, languages.read_pieces(tokenizer_file(ENCODING)), ~in_fold(F.col("doc_id")))
    return languages.identify_languages(documents, model).select("doc_id", in_fold(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens each document has, and whether that is over the limit."""
    cache = f"{new_work_root(spark, 'token-counts')}/cache"
    counts = token_counts.count_tokens(_table(spark, sf_dir, "documents"), tokenizer_file(COUNTED), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur more than once."""
    left = repeats.remove_repeats(_table(spark, sf_dir, "documents").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")), keep=("doc_id", "n_bytes"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's tokens and of what they decode to."""
    encoded = byte_bpe.encode_texts(_table(spark, sf_dir, "documents"), tokenizer_file(ENCODING), decode=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The credentials in each document, by kind and place."""
    ledger = f"{new_work_root(spark, 'secrets')}/ledger"
    found = secrets.find_secrets(_table(spark, sf_dir, "documents"), ledger)
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    return found.select(
        "doc_id", *(secrets.count_kind(F.col("findings"), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(secrets.written(F.col("findings"), tuple(kinds)), 256).alias("base_sha256"), secrets.written(F.col("findings")).alias("spans"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates of each document, and how many texts it is similar to."""
    return near_duplicates.near_duplicate_classes(_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pages written to web archives and read back, with what their captures say of the payload."""
    archive = f"{new_work_root(spark, 'archives')}/warc"
    warc.write_captures(_table(spark, sf_dir, "pages"), archive)
    page = lambda fields: F.nullif(F.element_at(fields, "page_id"), F.lit("")).cast("long")
    revisit = F.col("type") == "revisit"
    return warc.assemble_captures(warc.read_records(spark, archive)).select(
        page(F.col("metadata")).alias("page_id"),
        F.when(revisit, F.col("revisits.size")).otherwise(F.col("size")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("digest", "^sha1:", "")).otherwise(F.col("sha1")).alias("payload_digest"),
        F.col("type").alias("record_type"), page(F.col("revisits.metadata")).alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return neighbours.nearest(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def largest_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten other vectors with the largest inner products of every hundredth vector, in fixed point."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", inner_products.fixed_point(F.col("embedding"), PARTS_OF_ONE).alias("vector"))
    return inner_products.top_products(vectors, F.col("vec_id") % 100 == 0)
