"""From fetched responses to finished tables in one job that can be stopped and started again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapis import schemas
from lapis.operators.cleaning import normalize_industry
from lapis.operators.quality import table_controls
from lapis.plans.ingest_jobs import FEED_TABLES, ingest_feeds, land_bulletins, read_payloads
from lapis.plans.pipeline import Pipeline, published_marts, run_transform_job
from lapis.sources.reference import market_reference
from lapis.sources.storage import new_work_root, publish_table, read_bronze, read_published

BRONZE = (*(table for table, _, _ in FEED_TABLES.values()), "bulletin_bronze")


def refresh_from_payloads(spark: SparkSession, source_dir: str, out_root: str | None = None, markets: DataFrame | None = None) -> DataFrame:
    """Land all five feeds, build every table from what was landed, and report rows and control totals.

    ``out_root`` gets the landed batches in ``bronze`` and the tables in ``marts``. A further call lands only
    what is missing and replaces the tables; without ``out_root`` a new folder is used. Responses are the
    only source: a feed that failed has no rows. Without any trade row the job fails. ``markets`` defaults
    to the library's own list.
    """
    root = (out_root or new_work_root(spark, "refresh")).rstrip("/")
    bronze, built = f"{root}/bronze", f"{root}/marts"
    land_bulletins(spark, source_dir, bronze)
    ingest_feeds(read_payloads(spark, source_dir), bronze)
    landed = {name: read_bronze(spark, bronze, name, schemas.TABLES[name]) for name in BRONZE}
    pipeline = Pipeline.from_bronze_root(spark, bronze, market_reference(spark) if markets is None else markets)
    run_transform_job(pipeline, built)
    industry = normalize_industry(landed["industry_bronze"])
    publish_table(industry, built, "industry")
    return table_controls(spark, landed | {"industry": read_published(spark, built, "industry", industry.schema)} | published_marts(spark, built))
