"""The bronze → silver → gold → metrics chain as lazily built DataFrames.

:class:`Pipeline` holds the landed inputs and builds each downstream table on first use. It does
not run anything by itself (apart from the size checks of the small join sides); jobs decide what
to publish. :func:`run_transform_job` is the batch job that publishes every table in order,
each one read back from storage by the next stage so that lineage stays short and a lost
executor never recomputes the whole chain.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapis import schemas
from lapis.operators import cleaning, marts, metrics, quality
from lapis.sources.snapshots import TableSet, commit_set, current_set
from lapis.sources.storage import exists, list_dirs, new_work_root, publish_table, read_bronze, read_table, read_version

BRONZE_TABLES = ("trade_bronze", "fx_bronze", "production_bronze", "bulletin_bronze")


class MissingInput(RuntimeError):
    """A required landed table is absent or empty."""


@dataclass
class Pipeline:
    """Landed inputs and the tables derived from them, each built once on first use."""

    spark: SparkSession
    trade_bronze: DataFrame
    fx_bronze: DataFrame
    production_bronze: DataFrame
    bulletin_bronze: DataFrame
    markets: DataFrame
    raw_keywords: tuple[str, ...] = field(default=metrics.RAW_PRODUCT_KEYWORDS)
    published: frozenset[str] = frozenset()

    # ---- construction -------------------------------------------------------------------

    @classmethod
    def from_source_dir(cls, spark: SparkSession, source_dir: str, latest_only: bool = False) -> Pipeline:
        """Inputs stored as ``<source_dir>/<table>.parquet`` files (batch id as a column), or
        landed there by the ingest as folders of batches.

        With ``latest_only`` each bronze table contributes only its most recently landed batch,
        so re-landed history is not counted twice.
        """
        src = source_dir.rstrip("/")
        if not any(exists(spark, f"{src}/trade_bronze{end}") for end in (".parquet", "")):
            raise MissingInput(f"no landed trade table under {src}")

        def read(name: str) -> DataFrame:
            path = f"{src}/{name}.parquet"
            if not exists(spark, path):
                return read_bronze(spark, src, name, schemas.TABLES[name], latest_only=latest_only)
            df = read_table(spark, src, name, schemas.TABLES[name])
            return quality.latest_batch(df) if latest_only and name in BRONZE_TABLES else df

        return cls(
            spark,
            read("trade_bronze"),
            read("fx_bronze"),
            read("production_bronze"),
            read("bulletin_bronze"),
            read("markets"),
        )

    @classmethod
    def from_bronze_root(
        cls, spark: SparkSession, bronze_root: str, markets: DataFrame, latest_only: bool = False
    ) -> Pipeline:
        """Inputs landed by the ingest jobs as batch folders under ``bronze_root``."""

        def read(name: str) -> DataFrame:
            return read_bronze(spark, bronze_root, name, schemas.TABLES[name], latest_only=latest_only)

        return cls(spark, read("trade_bronze"), read("fx_bronze"), read("production_bronze"),
                   read("bulletin_bronze"), markets)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Pipeline:
        """The marts that a transform published under ``folder``, or else its landed tables.

        Over published marts, a table that was not published is built from those that were; if that
        is not possible, :class:`MissingInput` is raised.
        """
        if current_set(spark, folder) is None:
            if any(n in list_dirs(spark, folder) for n, _ in TRANSFORM_STAGES):
                raise MissingInput(f"no transform has published all its tables under {folder}")
            return cls.from_source_dir(spark, folder)
        p = cls.__new__(cls)
        marts_there = published_marts(spark, folder)
        p.__dict__.update(marts_there, spark=spark, raw_keywords=metrics.RAW_PRODUCT_KEYWORDS, published=frozenset(marts_there))
        return p

    def __getattr__(self, name: str):
        if name in (*BRONZE_TABLES, "markets"):
            raise MissingInput(f"{name} is needed, and only published tables are there")
        raise AttributeError(name)

    def materialize(self, *names: str) -> Pipeline:
        """Write the named tables once as Parquet, for jobs that read them several times.

        They go to the shared checkpoint folder, so later reads take only the columns and years they
        need and do not depend on executors that may be lost. Tables read from published marts stay
        as they are.
        """
        for name in names:
            if name not in self.published:
                df = getattr(self, name)
                path = publish_table(df, new_work_root(self.spark, "marts"), name, PARTITIONING.get(name))
                self.__dict__[name] = read_version(self.spark, path, df.schema)
        return self

    def exports_by(self, *dims: str) -> DataFrame:
        """Export value by some dimensions of the exports mart, for figures that need no others.

        Published marts are read as they are. Otherwise silver trade is summed by just these columns and
        written once, without building the mart.
        """
        if "exports" in self.published:
            return self.exports.select(*dims, "value_usd")
        df = self.trade.groupBy(*dims).agg(F.sum("value_usd").alias("value_usd"))
        return read_version(self.spark, publish_table(df, new_work_root(self.spark, "sums"), "exports"), df.schema)

    # ---- silver ---------------------------------------------------------------------------

    @cached_property
    def trade(self) -> DataFrame:
        return cleaning.repair_price_outliers(self.trade_bronze)

    @cached_property
    def fx_monthly(self) -> DataFrame:
        return cleaning.monthly_fx(self.fx_bronze)

    @cached_property
    def production(self) -> DataFrame:
        return cleaning.production_by_substance(self.production_bronze)

    @cached_property
    def bulletin(self) -> DataFrame:
        return cleaning.normalize_bulletin(self.bulletin_bronze)

    # ---- gold -----------------------------------------------------------------------------

    @cached_property
    def exports(self) -> DataFrame:
        return marts.convert_currency(self.trade, self.fx_monthly)

    @cached_property
    def annual_totals(self) -> DataFrame:
        return marts.annual_totals(self.exports)

    @cached_property
    def ranking(self) -> DataFrame:
        return marts.rank_destinations(self.exports)

    @cached_property
    def prices(self) -> DataFrame:
        return marts.product_prices(self.bulletin)

    # ---- metrics --------------------------------------------------------------------------

    @cached_property
    def hhi_destination(self) -> DataFrame:
        return metrics.hhi_destination(self.exports)

    @cached_property
    def hhi_product(self) -> DataFrame:
        return metrics.hhi_product(self.exports)

    @cached_property
    def seasonality(self) -> DataFrame:
        return metrics.seasonality(self.exports)

    @cached_property
    def vulnerability(self) -> DataFrame:
        return metrics.vulnerability_index(self.hhi_destination, self.hhi_product, self.seasonality)

    @cached_property
    def presence(self) -> DataFrame:
        return metrics.latest_presence(self.exports)

    @cached_property
    def opportunities(self) -> DataFrame:
        return metrics.opportunity_score(metrics.match_markets(self.markets, self.presence))

    @cached_property
    def appreciation(self) -> DataFrame:
        return metrics.price_appreciation(self.prices, self.raw_keywords)

    @cached_property
    def upgrading(self) -> DataFrame:
        return metrics.upgrading_ratio(self.appreciation)

    @cached_property
    def reconciliation(self) -> DataFrame:
        return quality.reconcile_totals(self.trade_bronze, self.exports)


# Published tables of the transform job with the stage that builds each from a pipeline whose
# upstream tables have already been published. Tables of one wave depend only on earlier waves,
# so each wave is published by concurrent Spark jobs.
TRANSFORM_WAVES: tuple[tuple[tuple[str, Callable[[Pipeline], DataFrame]], ...], ...] = (
    (
        ("trade", lambda p: p.trade),
        ("fx_monthly", lambda p: p.fx_monthly),
        ("production", lambda p: p.production),
        ("bulletin", lambda p: p.bulletin),
    ),
    (
        ("exports", lambda p: p.exports),
        ("prices", lambda p: p.prices),
    ),
    (
        ("annual_totals", lambda p: p.annual_totals),
        ("ranking", lambda p: p.ranking),
        ("hhi_destination", lambda p: p.hhi_destination),
        ("hhi_product", lambda p: p.hhi_product),
        ("seasonality", lambda p: p.seasonality),
        ("presence", lambda p: p.presence),
        ("appreciation", lambda p: p.appreciation),
        ("reconciliation", lambda p: p.reconciliation),
    ),
    (
        ("vulnerability", lambda p: p.vulnerability),
        ("opportunities", lambda p: p.opportunities),
        ("upgrading", lambda p: p.upgrading),
    ),
)
TRANSFORM_STAGES = tuple(stage for wave in TRANSFORM_WAVES for stage in wave)
PRICE_TABLES = ("prices", "appreciation", "upgrading")
# Tables written partitioned, so that year filters prune files.
PARTITIONING = {"exports": ["year"]}


_INHERITED_PROPERTIES = (
    "spark.jobGroup.id",
    "spark.job.description",
    "spark.job.interruptOnCancel",
    "spark.scheduler.pool",
)


def _published_pipeline(p: Pipeline, done: dict[str, DataFrame]) -> Pipeline:
    """A pipeline whose already-published tables are the ones read back from storage."""
    q = Pipeline(p.spark, p.trade_bronze, p.fx_bronze, p.production_bronze, p.bulletin_bronze,
                 p.markets, p.raw_keywords)
    q.__dict__.update(done)
    return q


def run_transform_job(
    pipeline: Pipeline,
    out_root: str,
    on_published: Callable[[str, str], None] | None = None,
    max_concurrent_jobs: int = 4,
) -> DataFrame:
    """Publish every silver, gold and metric table as one set, then report the row count of each.

    Fails when there are no trade rows, or none that is valid. Without bulletin rows the price tables
    are skipped and the rest still runs. Readers see the new tables once all are written; after a stop
    they still have the previous set, and the job can simply be started again. ``on_published(name,
    path)`` is called after each table is written.
    """
    spark = pipeline.spark
    if pipeline.trade_bronze.limit(1).count() == 0:
        raise MissingInput("the bronze trade table has no rows")
    if pipeline.trade_bronze.filter(cleaning.trade_is_valid()).isEmpty():
        raise MissingInput("the bronze trade table has no valid rows")
    tables = TableSet(out_root.rstrip("/"))
    has_bulletins = pipeline.bulletin_bronze.limit(1).count() > 0
    done = publish_stages(pipeline, tables, {}, has_bulletins, on_published, max_concurrent_jobs)
    commit_set(spark, tables)
    return quality.table_row_counts(spark, {n: done[n] for n, _ in TRANSFORM_STAGES if n in done})


def publish_stages(
    pipeline: Pipeline,
    tables: TableSet,
    done: dict[str, DataFrame],
    has_bulletins: bool,
    on_published: Callable[[str, str], None] | None = None,
    max_concurrent_jobs: int = 4,
) -> dict[str, DataFrame]:
    """Write the tables that ``done`` lacks, add them to the set ``tables``, and return all, read back.

    Every stage reads its inputs back from the tables already written, which keeps lineage short.
    Independent tables are written by up to ``max_concurrent_jobs`` concurrent Spark jobs.
    """
    spark, done = pipeline.spark, dict(done)
    # Jobs started from worker threads keep the caller's job group, description and scheduler
    # pool, so cancelling the caller's group also stops them.
    sc = spark.sparkContext
    inherited = {k: sc.getLocalProperty(k) for k in _INHERITED_PROPERTIES}

    def publish(name: str, build: Callable[[Pipeline], DataFrame], inputs: dict[str, DataFrame]):
        for key, value in inherited.items():
            if value is not None:
                sc.setLocalProperty(key, value)
        df = build(_published_pipeline(pipeline, inputs))
        path = publish_table(df, tables.root, name, PARTITIONING.get(name))
        if on_published is not None:
            on_published(name, path)
        return name, path, df.schema

    with ThreadPoolExecutor(max_workers=max_concurrent_jobs) as pool:
        for wave in TRANSFORM_WAVES:
            stages = [(n, b) for n, b in wave if n not in done and (has_bulletins or n not in PRICE_TABLES)]
            inputs = dict(done)
            futures = [pool.submit(publish, n, b, inputs) for n, b in stages]
            # Every table of the wave is waited for; the first failure is raised afterwards.
            wait(futures)
            for f in futures:
                name, path, schema = f.result()
                tables.add(name, schema, path)
                done[name] = read_version(spark, path, schema)
    return done


def published_marts(spark: SparkSession, root: str, names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """The tables of the newest complete set under ``root``, all from the same run.

    Raises :class:`MissingInput` when no set is complete, or when it lacks one of ``names``.
    """
    tables = current_set(spark, root)
    if tables is None:
        raise MissingInput(f"no transform has published all its tables under {root}")
    missing = [n for n in names or () if n not in tables.folders]
    if missing:
        raise MissingInput(f"{missing[0]} was not published under {root}")
    return {n: tables.read(spark, n) for n in names or tables.folders}


def query_marts(spark: SparkSession, root: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run an ad hoc SQL statement with bound (named) arguments over the published marts.

    Each published table is visible under its own name. Arguments are bound by Spark, never
    spliced into the text, and errors are raised rather than turned into empty results.
    """
    for name, df in published_marts(spark, root).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})

